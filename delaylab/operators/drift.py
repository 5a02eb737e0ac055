"""Feature drift between scoring requests and a model's training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.operators.ordering import with_running_aggregate
from delaylab.operators.projection import unpivot_features
from delaylab.sources.scratch import materialize

WEATHER_MODES = ("forecast", "scenario")

_DECIMALS = 9
_GROUP_COLUMNS = ["weather_mode", "feature"]


def compute_feature_drift(
    train: DataFrame,
    requests: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Compute drift per feature and request ``weather_mode``. Both inputs should be materialized.

    ``drift`` is the Kolmogorov-Smirnov distance for numeric features (rounded to nine decimals)
    and the total variation distance for categorical ones. ``n_unseen`` counts requests outside the
    training range or categories. Both ignore nulls and are null if either input has no values.
    """
    baseline = _value_counts(train, [], numeric, categorical).withColumnRenamed(
        "count", "trained"
    )
    request_counts = _value_counts(requests, ["weather_mode"], numeric, categorical)
    combined = baseline.withColumn(
        "weather_mode", F.explode(F.lit(list(WEATHER_MODES)))
    ).unionByName(
        request_counts.withColumnRenamed("count", "asked"), allowMissingColumns=True
    )
    counts = materialize(
        combined.groupBy(
            *_GROUP_COLUMNS, F.round("value", _DECIMALS).alias("value"), "code"
        )
        .agg(F.sum("trained").alias("trained"), F.sum("asked").alias("asked"))
        .fillna(0, ["trained", "asked"])
    )
    value = F.col("value")
    train_count = F.col("trained")
    request_count = F.col("asked")
    is_present = value.isNotNull() | F.col("code").isNotNull()

    def sum_if(condition: Column, column: Column) -> Column:
        return F.sum(F.when(condition, column).otherwise(0))

    totals = counts.groupBy(*_GROUP_COLUMNS).agg(
        sum_if(is_present, train_count).alias("n_train"),
        sum_if(is_present, request_count).alias("n_requests"),
        F.try_divide(sum_if(~is_present, train_count), F.sum(train_count)).alias(
            "train_missing_rate"
        ),
        F.try_divide(sum_if(~is_present, request_count), F.sum(request_count)).alias(
            "request_missing_rate"
        ),
        F.min(F.when(train_count > 0, value)).alias("lowest"),
        F.max(F.when(train_count > 0, value)).alias("highest"),
    )
    # Safe to broadcast: one row per feature and weather mode.
    frequency_diffs = (
        counts.join(F.broadcast(totals), _GROUP_COLUMNS)
        .filter(is_present & (F.col("n_train") > 0) & (F.col("n_requests") > 0))
        .withColumn(
            "gap", train_count / F.col("n_train") - request_count / F.col("n_requests")
        )
    )
    is_unseen = F.coalesce(
        ~value.between(F.col("lowest"), F.col("highest")), train_count == 0
    )
    drift = F.when(F.count(value) > 0, F.max(F.abs("running"))).otherwise(
        F.sum(F.abs("gap")) / 2
    )
    distances = (
        with_running_aggregate(
            frequency_diffs, _GROUP_COLUMNS, ["value", "code"], F.sum, "gap"
        )
        .groupBy(*_GROUP_COLUMNS)
        .agg(drift.alias("drift"), sum_if(is_unseen, request_count).alias("n_unseen"))
    )
    groups_with_requests = totals.filter(
        F.col("request_missing_rate").isNotNull()
    ).drop("lowest", "highest")
    return groups_with_requests.join(distances, _GROUP_COLUMNS, "left")


def _value_counts(
    df: DataFrame,
    group_cols: list[str],
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Count each numeric ``value`` or categorical ``code`` per feature, including nulls."""
    categories = df.unpivot(group_cols, list(categorical), "feature", "code")
    long_df = unpivot_features(df, numeric, *group_cols).unionByName(
        categories, allowMissingColumns=True
    )
    return long_df.groupBy(*group_cols, "feature", "value", "code").count()
