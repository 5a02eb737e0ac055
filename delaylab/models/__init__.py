"""Feature preprocessing, the three delay classifiers, hyperparameter search and model bundles."""
