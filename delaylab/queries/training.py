"""Build the processed table, then train, tune and compare delay models on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylab.models.base import Learner
from delaylab.models.boosting import Boosting
from delaylab.models.experiment import Experiment
from delaylab.models.forest import Forest
from delaylab.models.logistic import Logistic
from delaylab.models.search import Search
from delaylab.operators.registry import TOP_COLUMNS
from delaylab.operators.sampling import SEED
from delaylab.plans import diagnose, train
from delaylab.plans.profile import write_profile
from delaylab.plans.score import RequestSources, score_with_bundles
from delaylab.plans.workflow import Workflow
from delaylab.queries import tables
from delaylab.session import run_in_parallel
from delaylab.sources.csv_tables import export_csv, read_processed


def _build_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[Experiment, str]:
    """Rebuild the processed table and return its experiment and models directory."""
    out_dir = tables.resolve_output_dir(spark, out_dir)
    return (
        Experiment.load(spark, tables.write_processed_table(spark, data_dir, out_dir)),
        f"{out_dir}/models",
    )


def _build_and_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    learner: Learner,
    search_config: Search | None = None,
    top_k: int | None = None,
) -> train.Trained:
    experiment, models_dir = _build_experiment(spark, data_dir, out_dir)
    return train.train_model(experiment, learner, models_dir, search_config, top_k)


def fit_logistic_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the logistic model and return its odds ratios. Its bundle records convergence status."""
    return _build_and_train(spark, data_dir, out_dir, Logistic()).model.odds_ratios()


def train_logistic_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and publish the untuned logistic model and return its test set predictions."""
    return (
        _build_and_train(spark, data_dir, out_dir, Logistic())
        .decisions()
        .drop("holdout", "threshold")
    )


def train_from_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the flights with origin weather, then profile and train using only the CSV export."""
    out_dir = tables.resolve_output_dir(spark, out_dir)
    export_dir = f"{out_dir}/export"
    models_dir = f"{out_dir}/models"
    export_csv(tables.processed(spark, data_dir, ["origin"]), export_dir)
    _, trained = run_in_parallel(
        spark,
        [
            lambda: write_profile(spark, export_dir, f"{out_dir}/report"),
            lambda: train.train_model(
                Experiment.load(spark, export_dir), Logistic(), models_dir
            ),
        ],
    )
    return trained.decisions().drop("holdout", "threshold")


def walk_forward_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the baseline on each quarter after training it on all earlier flights."""
    path = tables.write_processed_table(
        spark, data_dir, tables.resolve_output_dir(spark, out_dir)
    )
    return diagnose.walk_forward(read_processed(spark, path))


def train_random_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and publish a random forest and return its validation and test predictions."""
    return _build_and_train(spark, data_dir, out_dir, Forest()).decisions()


def train_gradient_boosting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and publish gradient-boosted trees and return their validation and test predictions."""
    return _build_and_train(spark, data_dir, out_dir, Boosting()).decisions()


def boosting_early_stopping(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the gradient boosting learning curve, with early stopping on held-out loss."""
    experiment, _ = _build_experiment(spark, data_dir, out_dir)
    return experiment.fit(Boosting()).learning_curve()


def tune_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate 15 regularization settings, then refit and publish the best model."""
    return _build_and_train(spark, data_dir, out_dir, Logistic(), Search()).candidates()


def tune_random_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate 12 random forest configurations, then refit and publish the best model."""
    return _build_and_train(spark, data_dir, out_dir, Forest(), Search()).candidates()


def tune_gradient_boosting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate 12 gradient boosting configurations, then refit and publish the best model."""
    return _build_and_train(spark, data_dir, out_dir, Boosting(), Search()).candidates()


def select_top_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top_k: int = TOP_COLUMNS,
) -> DataFrame:
    """Rank source columns by random forest importance and report test F1 using the ``top_k``."""
    return _build_and_train(
        spark, data_dir, out_dir, Forest(), top_k=top_k
    ).ranked_features()


def permutation_importances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    repeats: int = diagnose.REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Train and publish boosted trees, then rank features by test set permutation importance."""
    experiment, models_dir = _build_experiment(spark, data_dir, out_dir)
    trained = train.train_model(experiment, Boosting(), models_dir)
    return diagnose.permutation_importances(
        experiment, models_dir, trained.model_id, repeats, seed
    )


def train_tree_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and publish a random forest and boosted trees on one split and compare test metrics."""
    experiment, models_dir = _build_experiment(spark, data_dir, out_dir)
    return train.train_and_compare(experiment, [Forest(), Boosting()], models_dir)


def weather_ablation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure how much origin and destination weather features improve the logistic baseline."""
    return train.weather_ablation(*_build_experiment(spark, data_dir, out_dir))


def score_itineraries_by_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and publish all three models, then score each request with the model it specifies."""
    out_dir = tables.resolve_output_dir(spark, out_dir)
    experiment, models_dir = _build_experiment(spark, data_dir, out_dir)
    train.train_and_compare(
        experiment, [Logistic(), Forest(), Boosting()], models_dir, top_k=None
    )
    return score_with_bundles(
        spark, RequestSources.in_folder(data_dir), models_dir, out_dir
    ).scored


def rebuild_retrain_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build, profile, train and score in order, skipping stages completed in ``out_dir``."""
    return Workflow(spark, data_dir, tables.resolve_output_dir(spark, out_dir)).run()
