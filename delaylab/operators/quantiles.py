"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
instead pre-aggregates value counts before the shuffle and ranks them across partitions, so any
quantile can be computed as an ordinary aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.operators.ordering import with_running_aggregate


def rank_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one ranked row per group and distinct non-null ``value``.

    ``n`` is the value's frequency, ``below`` the count of smaller values and ``total`` the group's
    non-null count. Group the result by ``keys`` and ``total`` to use this module's aggregates.
    """
    non_null_df = df.filter(F.col("value").isNotNull())
    return rank_value_counts(value_counts(non_null_df, keys), keys)


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys, "value").agg(F.count("*").alias("n"))


def rank_value_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``rank_values`` result from precomputed ``value_counts`` of non-null values."""
    ranked = with_running_aggregate(counts, keys, ["value"], F.sum, "n")
    return ranked.withColumn("below", F.col("running") - F.col("n")).drop("running")


def value_at(place: Column) -> Column:
    """Return an aggregate for the value at 0-based index ``place`` in the group's sorted values."""
    return F.max(F.when(F.col("below") <= place, F.col("value")))


def quantile(
    share: float, size: Column | None = None, at: Callable[[Column], Column] = value_at
) -> Column:
    """Return an aggregate for the linearly interpolated value at index ``share * (size - 1)``.

    Override ``size`` and ``at`` to use a sorted sequence other than the group's own values.
    """
    index = share * ((F.col("total") if size is None else size) - 1)
    lower = at(F.floor(index))
    upper = at(F.ceil(index))
    return lower + (upper - lower) * (index - F.floor(index))
