-- Validation figures at every threshold.
SELECT * EXCLUDE holdout FROM metrics_per_threshold WHERE holdout = 'validation'
