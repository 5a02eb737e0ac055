"""Evaluation metrics for scored flights with a ``probability`` and an ``is_delayed`` label.

``group_cols`` lists the columns that identify a model or holdout set; it may be empty. Every
metric pre-aggregates rows to counts before its first shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.functions.cells import finite_or_null
from delaylab.functions.metrics import (
    COUNTS,
    DEFAULT_THRESHOLD,
    RATIOS,
    confusion_counts,
    figures,
)
from delaylab.functions.risk import expected_minutes
from delaylab.functions.times import whole_hour
from delaylab.functions.weather import weather_condition
from delaylab.operators.ordering import with_running_aggregate


def get_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return deduplicated predictions that have a finite probability."""
    scored = predictions.withColumn("probability", finite_or_null(F.col("probability")))
    return scored.filter(F.col("probability").isNotNull()).distinct()


def join_actuals(predictions: DataFrame, flights: DataFrame) -> DataFrame:
    """Join valid predictions to cleaned flights on ``row_id``.

    Each prediction matches at most one flight. Adaptive query execution handles the skew if a
    flight is scored many times.
    """
    return get_valid_predictions(predictions).join(flights, "row_id")


def compute_confusion_counts(
    scored: DataFrame,
    group_cols: Sequence[Column | str],
    threshold: float = DEFAULT_THRESHOLD,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute tp, fp, fn and tn per group, plus any ``extra_aggs``."""
    return scored.groupBy(*group_cols).agg(
        *confusion_counts(F.col("probability") >= threshold),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def binary_metrics(
    scored: DataFrame, group_cols: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, delay rate, accuracy, precision, recall and F1."""
    counts = compute_confusion_counts(scored, group_cols, threshold)
    return counts.select(
        *group_cols, *figures("n"), *COUNTS, *figures("delay_rate", *RATIOS)
    )


def classification_report(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages."""
    metric_names = ("precision", "recall", "f1")
    class_metrics = compute_confusion_counts(scored, group_cols).select(
        *group_cols,
        *figures("n", "accuracy"),
        F.struct(*figures(*metric_names, "support", positive=0)).alias("on_time"),
        F.struct(*figures(*metric_names, "support", positive=1)).alias("delayed"),
    )
    on_time = F.col("on_time")
    delayed = F.col("delayed")
    n = F.col("n")

    def build_report_row(
        label: str, delayed_weight: Column | float, support: Column
    ) -> Column:
        weighted_metrics = [
            (
                (1 - delayed_weight) * on_time[name] + delayed_weight * delayed[name]
            ).alias(name)
            for name in metric_names
        ]
        return F.struct(
            F.lit(label).alias("label"), *weighted_metrics, support.alias("support")
        )

    report_rows = F.array(
        build_report_row("0", 0.0, on_time["support"]),
        build_report_row("1", 1.0, delayed["support"]),
        build_report_row("macro", 0.5, n),
        build_report_row("weighted", F.try_divide(delayed["support"], n), n),
    )
    return class_metrics.select(*group_cols, F.inline(report_rows), "accuracy")


def errors_by_segment(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute metrics by carrier, departure hour and origin weather. Requires processed columns."""
    segments = {
        "carrier": F.col("op_carrier"),
        "hour": F.lpad(whole_hour(F.col("dep_hour")).cast("string"), 2, "0"),
        "weather": weather_condition("origin"),
    }
    id_cols = [*group_cols, "probability", "is_delayed"]
    long_df = scored.withColumns(segments).unpivot(
        id_cols, list(segments), "dimension", "segment"
    )
    keys = [*group_cols, "dimension", "segment"]
    return binary_metrics(long_df, keys).drop("delay_rate", "accuracy")


def calibration(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compare predicted and observed delay rates and minutes in ten probability bins.

    Requires ``arr_delay``.
    """
    probability = F.col("probability")
    is_delayed = F.col("is_delayed") == 1
    bin_index = F.greatest(F.lit(0.0), F.least(F.lit(9.0), probability * 10)).cast(
        "int"
    )
    return scored.groupBy(*group_cols, bin_index.alias("bin")).agg(
        F.count("*").alias("n"),
        F.avg(probability).alias("mean_probability"),
        F.avg("is_delayed").alias("delay_rate"),
        F.avg(F.when(is_delayed, F.col("arr_delay"))).alias("mean_actual_minutes"),
        F.avg(F.when(is_delayed, expected_minutes(probability))).alias(
            "mean_expected_minutes"
        ),
    )


def roc_auc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC: the probability that a delayed flight outscores an on-time one.

    Ties count as half. The metric is threshold-independent and is null unless both classes occur.
    """
    delayed = F.col("delayed")
    on_time = F.col("on_time")
    counts_by_score = scored.groupBy(*group_cols, "probability").agg(
        F.sum("is_delayed").alias("delayed"),
        F.sum(1 - F.col("is_delayed")).alias("on_time"),
    )
    mann_whitney_u = F.sum(delayed * (F.col("running") - on_time / 2))
    return (
        with_running_aggregate(
            counts_by_score, group_cols, ["probability"], F.sum, "on_time"
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(delayed + on_time).alias("n"),
            F.sum(delayed).alias("n_delayed"),
            F.try_divide(
                mann_whitney_u, F.sum(delayed).cast("double") * F.sum(on_time)
            ).alias("roc_auc"),
        )
    )
