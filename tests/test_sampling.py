import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from delaylab.operators import sampling
from delaylab.operators.weather import KeySample


def make_labelled_df(spark, n):
    return spark.range(n).select(
        F.col("id").alias("row_id"),
        (F.col("id") % 7 < 2).cast("int").alias("is_delayed"),
    )


def compute_reference_split(rows):
    """Map each row ID to its expected split by sorting each class by hash and slicing it."""
    sorted_rows = sorted(
        rows, key=lambda row: hashlib.md5(f"42:{row.row_id}".encode()).hexdigest()
    )
    ids_by_class = [
        [row.row_id for row in sorted_rows if row.is_delayed == label]
        for label in (0, 1)
    ]
    split_by_id = {}
    for split, twentieths in (("test", 4), ("validation", 3), ("fit", 20)):
        n = len(ids_by_class[0]) + len(ids_by_class[1])
        size = math.ceil(n * twentieths / 20)
        n_delayed = (2 * size * len(ids_by_class[1]) + n) // (2 * n) if n else 0
        for label, count in enumerate((size - n_delayed, n_delayed)):
            split_by_id |= dict.fromkeys(ids_by_class[label][:count], split)
            del ids_by_class[label][:count]
    return split_by_id


@pytest.mark.parametrize("n", [0, 1, 3, 10, 30_000])
def test_stratified_split_matches_sort_based_reference(spark, n):
    rows = sampling.stratified_split(make_labelled_df(spark, n)).collect()
    split_names = {
        ("test", False): "test",
        ("train", True): "validation",
        ("train", False): "fit",
    }
    actual = {row.row_id: split_names[row.split, row.is_validation] for row in rows}
    assert actual == compute_reference_split(rows)


def test_exact_sample_is_independent_of_pass_count(spark, monkeypatch):
    df = make_labelled_df(spark, 30_000)
    two_pass_sample = set(sampling.exact_sample(df, 1234).collect())
    monkeypatch.setattr(sampling, "_DIGITS_PER_PASS", 1)
    assert set(sampling.exact_sample(df, 1234).collect()) == two_pass_sample


def test_sample_is_exact_uniform_and_independent_of_partitioning(spark):
    df = make_labelled_df(spark, 30_000)
    sample = set(sampling.exact_sample(df, 5000).collect())
    assert len(sample) == 5000
    assert set(sampling.exact_sample(df.repartition(9), 5000).collect()) == sample
    assert set(sampling.exact_sample(df, 5000, seed=1).collect()) != sample
    decile_counts = Counter(row.row_id // 3000 for row in sample)
    assert all(400 < decile_counts[decile] < 600 for decile in range(10))


@pytest.mark.parametrize(
    ("size", "drawn"), [(0, 0), (49, 49), (50, 50), (99, 50), (None, 50)]
)
def test_sample_size_edge_cases(spark, size, drawn):
    assert sampling.exact_sample(make_labelled_df(spark, 50), size).count() == drawn


def test_invalid_split_fraction_raises(spark):
    with pytest.raises(ValueError, match="Shares"):
        sampling.stratified_split(make_labelled_df(spark, 5), test_share=1.5)


@pytest.mark.usefixtures("like_a_cluster")
def test_fold_sizes_per_class_differ_by_at_most_one_row(spark):
    sizes = Counter(
        (row.is_delayed, row.fold)
        for row in sampling.with_folds(make_labelled_df(spark, 700)).collect()
    )
    assert [sizes[0, fold] for fold in range(3)] == [167, 167, 166]
    assert [sizes[1, fold] for fold in range(3)] == [67, 67, 66]


def test_key_sample_is_independent_of_key_frequency(spark):
    base_df = spark.range(400).select(
        F.col("id").cast("string").alias("origin"),
        F.lit("HUB").alias("dest"),
        F.lit("2024-01-01").cast("date").alias("fl_date"),
    )
    hot_keys_df = (
        base_df.filter("origin < '2'")
        .withColumn("copy", F.explode(F.lit([0] * 50)))
        .drop("copy")
    )
    sampled_keys = set(KeySample(base_df, 100).keys.collect())
    assert Counter(key.leg for key in sampled_keys) == {"origin": 100, "dest": 1}
    assert (
        set(KeySample(base_df.union(hot_keys_df), 100).keys.collect()) == sampled_keys
    )
