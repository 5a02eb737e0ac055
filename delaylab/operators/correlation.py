"""Pearson correlations between columns with missing values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylab.sources.scratch import ship_code

# The cost per row is quadratic in the number of features.
MAX_FEATURES = 63

_MOMENTS = (
    "n",
    "a_mean",
    "b_mean",
    "aa",
    "ab",
    "bb",
    "a_low",
    "a_high",
    "b_low",
    "b_high",
)


def correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Correlate each ``feature_a`` with itself and with every earlier ``feature_b``.

    Each pair uses its ``n_pairs`` pairwise-complete rows; ``r`` is null if either feature is
    constant over them. Means and co-moments are computed per batch in a single pass and then
    merged, because one aggregate per pair would be too wide for Spark's code generation.
    """
    if len(features) > MAX_FEATURES:
        raise ValueError(f"At most {MAX_FEATURES} features can be correlated at once")
    a = F.col("a")
    b = F.col("b")
    names = F.lit(list(features))
    n = F.when(F.col("n") > 0, F.col("n").cast("bigint"))
    pair_window = Window.partitionBy(a, b)

    def compute_mean_shift(i: str) -> Column:
        mean = F.col(f"{i}_mean")
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    def comoment(i: str, j: str) -> Column:
        return F.sum(F.col(i + j) + n * F.col(f"{i}_shift") * F.col(f"{j}_shift"))

    def has_variance(i: str) -> Column:
        low, high = (F.when(n > 0, F.col(f"{i}_{bound}")) for bound in ("low", "high"))
        return F.min(low) < F.max(high)

    r = F.try_divide(
        comoment("a", "b"), F.sqrt(comoment("a", "a")) * F.sqrt(comoment("b", "b"))
    )
    pairs = (
        _compute_batch_moments(df, features)
        .withColumns(
            {"a_shift": compute_mean_shift("a"), "b_shift": compute_mean_shift("b")}
        )
        .groupBy(a, b)
        .agg(
            F.coalesce(F.sum(n), F.lit(0)).alias("n_pairs"),
            F.when(has_variance("a") & has_variance("b"), r).alias("r"),
        )
    )
    is_perfect = (a == b) | (F.abs("r") > 1)
    return pairs.select(
        names[a].alias("feature_a"),
        names[b].alias("feature_b"),
        "n_pairs",
        F.when(is_perfect, F.signum("r")).otherwise(F.col("r")).alias("r"),
    )


def _compute_batch_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, means, co-moments and min/max per batch and pair of feature indices."""
    ship_code(df.sparkSession)
    values = df.select(*(F.col(name).cast("double").alias(name) for name in features))
    # Append an all-null row so every pair appears in the output even if the input is empty.
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    schema = ", ".join(
        ["a BIGINT", "b BIGINT", *(f"{name} DOUBLE" for name in _MOMENTS)]
    )
    return values.unionByName(null_row, allowMissingColumns=True).mapInArrow(
        _summarise_batches, schema
    )


def _summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite, (a, b) = np.isfinite(values), np.tril_indices(len(values))
        moments, is_accurate = _compute_vectorized_moments(values, is_finite, a, b)
        for pair in np.flatnonzero(~is_accurate):
            i, j = a[pair], b[pair]
            moments[:, pair] = _compute_pair_moments(
                values[i], values[j], is_finite[i] & is_finite[j]
            )
        yield pa.record_batch([a, b, *moments], names=["a", "b", *_MOMENTS])


@np.errstate(all="ignore")
def _compute_vectorized_moments(
    values: np.ndarray, is_finite: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the moments of all pairs, computed from column dot products, and an accuracy mask.

    A pair is accurate if both columns vary enough over its rows to avoid catastrophic cancellation.
    Min and max are taken over whole columns, since they only need to show that the values vary.
    """
    mask = is_finite.astype(np.float64)
    column_means = np.where(is_finite, values, 0).sum(axis=1) / mask.sum(axis=1)
    centred = np.where(is_finite, values - column_means[:, None], 0)
    factors = [(mask, mask), (centred, mask), (centred**2, mask), (centred, centred)]
    n, sums, squares, products = (
        np.vecdot(left[:, None], right) for left, right in factors
    )
    shifts = sums / n
    means = column_means[:, None] + shifts
    sq_deviations = squares - sums * shifts
    low = np.where(is_finite, values, np.inf).min(axis=1, initial=np.inf)
    high = np.where(is_finite, values, -np.inf).max(axis=1, initial=-np.inf)
    comoments = (
        sq_deviations[a, b],
        (products - sums * shifts.T)[a, b],
        sq_deviations[b, a],
    )
    moments = [
        n[a, b],
        means[a, b],
        means[b, a],
        *comoments,
        low[a],
        high[a],
        low[b],
        high[b],
    ]
    is_accurate = (sq_deviations > squares / 2) & (
        sq_deviations > np.finfo(np.float64).tiny
    )
    return np.array(moments), is_accurate[a, b] & is_accurate[b, a]


def _compute_pair_moments(
    a: np.ndarray, b: np.ndarray, both_finite: np.ndarray
) -> tuple[float, ...]:
    a, b = a[both_finite], b[both_finite]
    if not len(a):
        return (0.0,) * len(_MOMENTS)
    means = (a.mean(), b.mean())
    bounds = (a.min(), a.max(), b.min(), b.max())
    a, b = a - means[0], b - means[1]
    return len(a), *means, a @ a, a @ b, b @ b, *bounds


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the full symmetric correlation matrix, with one row per ordered feature pair."""
    a, b = F.col("feature_a"), F.col("feature_b")
    ordered_pairs = F.array_distinct(F.array(F.array(a, b), F.array(b, a)))
    symmetric = correlations(df, features).withColumn("pair", F.explode(ordered_pairs))
    pair = F.col("pair")
    return symmetric.select(
        pair[0].alias("feature_a"), pair[1].alias("feature_b"), "n_pairs", "r"
    )
