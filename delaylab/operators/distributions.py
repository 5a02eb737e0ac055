"""Summary statistics, outliers and box plots of numeric features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylab.functions.cells import finite_or_null
from delaylab.functions.times import year_month
from delaylab.operators.projection import unpivot_features
from delaylab.operators.quantiles import quantile, rank_values
from delaylab.session import create_local_dataframe

SUMMARY_FEATURES = (
    "dep_hour",
    "month",
    "day_of_week",
    "distance",
    "w_tmax",
    "w_prcp",
    "w_wspd",
)
OUTLIER_FEATURES = ("dep_hour", "distance", "w_tmax", "w_prcp")
CORRELATION_FEATURES = (
    "dep_hour",
    "month",
    "day_of_week",
    "distance",
    "w_tmax",
    "w_prcp",
    "is_delayed",
)
STATISTICS = ("n_values", "mean", "std", "min_value", "q25", "q50", "q75", "max_value")
PERCENTILES = (1, 25, 50, 75, 99)

_IQR_MULTIPLIER = 1.5
# Values within this tolerance of an IQR fence are inliers, so rounding cannot create outliers.
_FENCE_TOLERANCE = 1e-9
# A KLL sketch of this size has a rank error of 0.0002 at 99% confidence. That is a fifth of the
# documented error bound, so the bound holds in practice.
_SKETCH_SIZE = 16384


def compute_distributions(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute exact statistics for each non-empty feature in a single scan of ``df``.

    The result is the input to ``describe``, ``outliers`` and ``box_plots``.
    """
    ranked = rank_values(unpivot_features(df, features), ["feature"])
    value = F.col("value")
    n = F.col("n")
    total = F.col("total")
    margin = _IQR_MULTIPLIER * (F.col("q75") - F.col("q25"))
    feature_stats = (
        ranked.groupBy("feature", "total")
        .agg(
            (F.sum(value * n) / total).alias("mean"),
            quantile(0.25).alias("q25"),
            quantile(0.5).alias("q50"),
            quantile(0.75).alias("q75"),
        )
        .withColumns(
            {"lower_bound": F.col("q25") - margin, "upper_bound": F.col("q75") + margin}
        )
        .withColumnRenamed("total", "n_values")
    )
    is_low_outlier = value < F.col("lower_bound") - _FENCE_TOLERANCE
    is_high_outlier = value > F.col("upper_bound") + _FENCE_TOLERANCE
    inlier_value = F.when(~is_low_outlier & ~is_high_outlier, value)
    raw_sum_of_squares = F.sum(n * F.pow(value - F.col("mean"), 2))
    sum_of_squares = F.when(F.min(value) < F.max(value), raw_sum_of_squares).otherwise(
        0.0
    )
    # Safe to broadcast: one row per feature.
    return (
        ranked.select("feature", "value", "n")
        .join(F.broadcast(feature_stats), "feature")
        .groupBy(*feature_stats.columns)
        .agg(
            F.sqrt(F.try_divide(sum_of_squares, F.col("n_values") - 1)).alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.least(F.min(inlier_value), F.col("q25")).alias("whisker_low"),
            F.greatest(F.max(inlier_value), F.col("q75")).alias("whisker_high"),
            F.sum(F.when(is_low_outlier, n).otherwise(0)).alias("n_below"),
            F.sum(F.when(is_high_outlier, n).otherwise(0)).alias("n_above"),
        )
    )


def describe(stats: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return count, mean, sample stddev, min, max and quartiles, including for empty features."""
    feature_names = create_local_dataframe(
        stats.sparkSession, [[name] for name in features], "feature STRING"
    )
    summary = feature_names.join(stats, "feature", "left").select(
        "feature", *STATISTICS
    )
    return summary.fillna({"n_values": 0})


def _filter_positive_iqr(stats: DataFrame, features: Sequence[str]) -> DataFrame:
    return stats.filter(
        F.col("feature").isin(*features) & (F.col("q25") < F.col("q75"))
    )


def outliers(stats: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by outlier fraction (1.5 * IQR rule), breaking ties by ``features`` order."""
    n_outliers = F.col("n_below") + F.col("n_above")
    outlier_counts = _filter_positive_iqr(stats, features).select(
        "feature",
        "n_values",
        F.col("q25").alias("q1"),
        F.col("q75").alias("q3"),
        "lower_bound",
        "upper_bound",
        n_outliers.alias("n_outliers"),
        (n_outliers / F.col("n_values")).alias("fraction"),
    )
    feature_position = F.array_position(F.lit(list(features)), F.col("feature"))
    rank_window = Window.orderBy(F.desc("fraction"), feature_position)
    return outlier_counts.withColumn("outlier_rank", F.row_number().over(rank_window))


def box_plots(stats: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return quartiles, whiskers and outlier counts for features with a positive IQR."""
    return _filter_positive_iqr(stats, features).select(
        "feature",
        F.col("q25").alias("q1"),
        F.col("q50").alias("median"),
        F.col("q75").alias("q3"),
        "whisker_low",
        "whisker_high",
        "n_below",
        "n_above",
    )


def estimate_quantiles(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate monthly and overall ('all') percentiles with a rank error below 0.001.

    Builds a KLL sketch per month and feature in one pass, then merges the months into 'all'.
    """
    sketches = [
        F.kll_sketch_agg_double(
            finite_or_null(F.col(name).cast("double")), _SKETCH_SIZE
        ).alias(name)
        for name in features
    ]
    merged = (
        df.groupBy(F.trunc("fl_date", "month").alias("period"))
        .agg(*sketches)
        .withColumn(
            "period", F.explode(F.array(year_month(F.col("period")), F.lit("all")))
        )
        .unpivot("period", list(features), "feature", "sketch")
        .groupBy("period", "feature")
        .agg(F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
        .withColumn("n_values", F.kll_sketch_get_n_double("sketch"))
        .filter(F.col("n_values") > 0)
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    pairs = F.arrays_zip(
        F.lit(list(percentiles)).alias("pct"), estimates.alias("estimate")
    )
    long_df = merged.select("*", F.inline(pairs))
    return long_df.select("period", "feature", "pct", "n_values", "estimate")
