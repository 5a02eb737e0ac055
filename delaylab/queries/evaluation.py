"""Evaluation queries for saved models, based on stored predictions and registry entries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.operators import evaluation, registry, thresholds
from delaylab.operators.thresholds import ThresholdRange
from delaylab.plans.score import backtest
from delaylab.queries import tables
from delaylab.sources.inputs import MODEL_BUNDLES, MODEL_TERMS, PREDICTIONS
from delaylab.sources.outputs import Table

AUDITED_RANGES = {
    "default": ThresholdRange(),
    "wide": ThresholdRange(0.005, 0.995, 199),
}

_MODEL_KEYS = ["bundle_id"]
_HOLDOUT_KEYS = ["bundle_id", "holdout"]


def _load_scored_flights(
    spark: SparkSession,
    data_dir: str,
    holdout: str | None = None,
    flights: DataFrame | None = None,
) -> DataFrame:
    predictions = PREDICTIONS.load(spark, data_dir).drop("scored_at")
    if holdout:
        predictions = predictions.filter(F.col("holdout") == holdout)
    return evaluation.join_actuals(
        predictions, tables.clean(spark, data_dir) if flights is None else flights
    )


def _write_json(rows: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    spark = rows.sparkSession
    path = f"{tables.resolve_output_dir(spark, out_dir)}/{name}"
    return Table(spark, path, file_format="json").replace(rows)


def binary_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute confusion matrix counts and metrics per model and holdout; also write them as JSON."""
    return _write_json(
        evaluation.binary_metrics(_load_scored_flights(spark, data_dir), _HOLDOUT_KEYS),
        out_dir,
        "metrics",
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's per-class test metrics, with macro and weighted averages."""
    return evaluation.classification_report(
        _load_scored_flights(spark, data_dir, "test"), _MODEL_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's validation metrics at 51 thresholds from 0.20 to 0.70."""
    sweep = thresholds.threshold_sweep(
        _load_scored_flights(spark, data_dir, "validation"), _MODEL_KEYS
    )
    sweep_pct = sweep.withColumn(
        "threshold", F.rint(100 * F.col("threshold")).cast("int")
    )
    return sweep_pct.withColumnRenamed("threshold", "threshold_pct")


def tune_decision_threshold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select each model's threshold by validation F1, evaluate it on the test set and write JSON."""
    return _write_json(
        thresholds.select_best_thresholds(
            _load_scored_flights(spark, data_dir), _MODEL_KEYS
        ),
        out_dir,
        "thresholds",
    )


def audit_threshold_range(
    spark: SparkSession,
    data_dir: str,
    ranges: Mapping[str, ThresholdRange] = AUDITED_RANGES,
) -> DataFrame:
    """Compare each model's best threshold per range with an exhaustive search over its scores."""
    return thresholds.audit_threshold_ranges(
        _load_scored_flights(spark, data_dir), "bundle_id", ranges
    )


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and holdout, for threshold-independent comparison."""
    return evaluation.roc_auc(_load_scored_flights(spark, data_dir), _HOLDOUT_KEYS)


def error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's test errors by carrier, hour and origin weather."""
    scored = _load_scored_flights(
        spark, data_dir, "test", tables.processed(spark, data_dir, ["origin"])
    )
    return evaluation.errors_by_segment(scored, _MODEL_KEYS)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's probabilities and expected delay minutes with test set actuals."""
    return evaluation.calibration(
        _load_scored_flights(spark, data_dir, "test"), _MODEL_KEYS
    )


def backtest_stored_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the saved linear model's scores for all historical flights; return monthly metrics."""
    scores_path = f"{tables.resolve_output_dir(spark, out_dir)}/flight_scores"
    return backtest(
        tables.processed(spark, data_dir), MODEL_TERMS.path_in(data_dir), scores_path
    )


def resolve_model_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each saved model's readiness, threshold and inputs, and each run's default model."""
    return registry.resolve_bundles(MODEL_BUNDLES.load(spark, data_dir))


def compare_saved_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each run's models by saved metrics. The JSON output is rounded to three decimals."""
    comparison = registry.compare_bundles(MODEL_BUNDLES.load(spark, data_dir))
    rounded = {
        name: F.round(name, 3) for name, dtype in comparison.dtypes if dtype == "double"
    }
    _write_json(comparison.withColumns(rounded), out_dir, "comparison")
    return comparison


def top_encoded_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 encoded features for each saved model that has feature importances."""
    return registry.get_top_inputs(MODEL_BUNDLES.load(spark, data_dir))


def column_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each saved model's feature importances by source column."""
    return registry.column_importances(MODEL_BUNDLES.load(spark, data_dir))


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored prediction's risk band, advice, expected delay minutes and display text."""
    return registry.banded_predictions(
        PREDICTIONS.load(spark, data_dir), MODEL_BUNDLES.load(spark, data_dir)
    )
