"""Test that lookups, scaling and pruning avoid unnecessary passes over the data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylab.models.preparation import numeric_scaling
from delaylab.operators import correlation, joins
from delaylab.session import estimate_size_bytes
from delaylab.sources.scratch import materialize
from tests.samples import collect_sorted_tuples


def test_broadcast_lookup_skips_skew_detection(spark, configure, monkeypatch):
    squares_df = materialize(spark.range(1000).selectExpr("id AS n", "id * id AS n2"))
    calls = []
    configure(
        "spark.sql.autoBroadcastJoinThreshold", str(2 * estimate_size_bytes(squares_df))
    )
    monkeypatch.setattr(
        joins, "_salts_of_hot_buckets", lambda *args: calls.append(args)
    )
    joined_df = joins.with_lookup(
        spark.range(9), squares_df, {"n": F.col("id")}, "square", F.col("id")
    )
    assert (
        collect_sorted_tuples(joined_df, "square.n2") == [(i * i,) for i in range(9)]
        and not calls
    )


def test_scaling_reads_each_row_once(spark):
    read_count = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize([[1.0], [3.0], [None], [5.0]], 2)
    train_df = spark.createDataFrame(
        rdd.map(lambda row: read_count.add(1) or row), "x DOUBLE"
    )
    assert collect_sorted_tuples(numeric_scaling(train_df, ["x"])) == [
        ("x", 1, 3, 3, 1)
    ]
    assert read_count.value == 4


def test_vectorized_moments_match_pairwise_or_flag_catastrophic_cancellation():
    values = np.random.default_rng(2).normal(size=(4, 200))
    values[0, 0], values[1, 0], values[3] = 1e15, np.nan, 0.1
    finite_mask = np.isfinite(values)
    pairs = np.tril_indices(4)
    moments, accurate_mask = correlation._compute_vectorized_moments(
        values, finite_mask, *pairs
    )
    for a, b, actual, is_accurate in zip(*pairs, moments.T, accurate_mask, strict=True):
        assert is_accurate == (a != 3 and (a, b) != (1, 0))
        if is_accurate:
            expected = correlation._compute_pair_moments(
                values[a], values[b], finite_mask[a] & finite_mask[b]
            )
            assert actual[:6] == pytest.approx(expected[:6], rel=1e-12)
