"""Test the generic operators against brute-force references on data with skewed keys."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from delaylab.functions.geo import EARTH_RADIUS_KM, MILES_PER_KM
from delaylab.operators.correlation import correlation_matrix
from delaylab.operators.joins import as_of_join, with_lookup
from delaylab.operators.nearest import find_nearest_site
from delaylab.operators.ordering import with_position, with_running_aggregate
from delaylab.operators.quantiles import quantile, rank_values
from tests.samples import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def chance():
    return random.Random(7)


def make_skewed_keys(rng, n):
    return rng.choices(["hub", "a", "b", None], weights=[12, 4, 1, 1], k=n)


def compute_max_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_positions_are_consecutive_across_partitions(table, chance):
    rows = list(zip(make_skewed_keys(chance, 500), range(500), strict=True))
    numbered_df = with_position(
        table("key STRING, id INT", rows), [F.asc_nulls_last("key"), "id"]
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row))
    assert collect_sorted_tuples(numbered_df, "position", "key", "id") == [
        (i, *row) for i, row in enumerate(sorted_rows, 1)
    ]


def test_with_position_handles_empty_input(table):
    assert with_position(table("id INT", []), ["id"]).collect() == []


def test_running_sum_distributes_single_group_across_partitions(spark):
    df = spark.range(1000).withColumn("key", F.lit("hub"))
    summed_df = with_running_aggregate(df, ["key"], ["id"], F.sum, "id").cache()
    assert collect_sorted_tuples(summed_df, "id", "running", "total") == [
        (i, i * (i + 1) // 2, 499500) for i in range(1000)
    ]
    assert compute_max_partition_share(summed_df) < 0.6


def test_quantiles_match_numpy(table, chance):
    rows = [
        (key, chance.choice([0.0, None, chance.gauss(0, 9)]))
        for key in make_skewed_keys(chance, 900)
    ]
    rows.append(("single", 4.0))
    levels = [0, 0.25, 0.5, 0.9, 1]
    ranked_df = rank_values(table("key STRING, value DOUBLE", rows), ["key"])
    actual = (
        ranked_df.groupBy("key", "total").agg(F.array(*map(quantile, levels))).collect()
    )
    assert len(actual) == 5
    for key, total, quantiles in actual:
        values = [
            value for row_key, value in rows if row_key == key and value is not None
        ]
        assert (total, quantiles) == (
            len(values),
            pytest.approx(np.quantile(values, levels)),
        )


def test_as_of_join_returns_max_value_at_or_before_timestamp(table, chance):
    def make_events(n):
        return [
            (key, chance.randrange(40), i)
            for i, key in enumerate(make_skewed_keys(chance, n))
        ]

    left_rows = make_events(300)
    right_rows = make_events(60)
    joined_df = as_of_join(
        table("key STRING, at INT, id INT", left_rows),
        table("key STRING, at INT, fact INT", right_rows),
        ["key"],
        "at",
        "fact",
    )
    assert collect_sorted_tuples(joined_df, "id", "fact") == [
        (
            i,
            max(
                (
                    value
                    for right_key, right_ts, value in right_rows
                    if right_key == key and right_ts <= ts
                ),
                default=None,
            ),
        )
        for key, ts, i in left_rows
    ]


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_lookup_is_broadcast_only_below_threshold(
    spark, table, configure, capsys, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    join_key = F.when(F.col("id") > 1, "hub").when(F.col("id") == 1, "other")
    lookup_df = table("code STRING, name STRING", [("hub", "Hub"), ("unused", None)])
    joined_df = with_lookup(
        spark.range(1000), lookup_df, {"code": join_key}, "airport", F.col("id")
    )
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (threshold != "-1")
    assert collect_sorted_tuples(joined_df, "id", "airport.name") == [
        (i, "Hub" if i > 1 else None) for i in range(1000)
    ]
    assert compute_max_partition_share(joined_df) < 0.4


@pytest.mark.usefixtures("like_a_cluster")
def test_lookup_without_hot_keys_is_not_replicated(spark, capsys):
    squares_df = spark.range(1000).select(
        F.col("id").cast("int").alias("n"), F.expr("id * id AS n2")
    )
    joined_df = with_lookup(
        spark.range(1000), squares_df, {"n": F.col("id")}, "square", F.col("id")
    )
    joined_df.explain()
    assert "explode" not in capsys.readouterr().out
    assert collect_sorted_tuples(joined_df, "square.n2") == [
        (i * i,) for i in range(1000)
    ]


def test_correlations_match_pandas(table, chance):
    def make_row():
        x = chance.gauss(0, 1)
        nullable = chance.choice([None, math.nan, -x + chance.random()])
        partly_constant = (
            0.1 if nullable is not None and not math.isnan(nullable) else x
        )
        return x, 1e9 + x + chance.random(), nullable, partly_constant, 0.1, None

    columns = ["x", "far_from_zero", "gappy", "partly_flat", "flat", "empty"]
    rows = [make_row() for _ in range(400)]
    pandas_df = pd.DataFrame(rows, columns=columns, dtype=float)
    df = table(", ".join(f"{name} DOUBLE" for name in columns), rows)
    matrix = correlation_matrix(df, columns).collect()
    assert len(matrix) == len(columns) ** 2
    for a, b, n_pairs, r in matrix:
        expected = pandas_df.corr()[a][b]
        assert n_pairs == (pandas_df[a] + pandas_df[b]).count()
        assert r == (
            None if math.isnan(expected) else pytest.approx(expected, abs=1e-6)
        )


def compute_haversine_miles(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = np.radians(a), np.radians(b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    half_chord = math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    return 2 * math.asin(half_chord) * EARTH_RADIUS_KM * MILES_PER_KM


@pytest.mark.parametrize("sites_per_cell", [3, 1000])
def test_nearest_site_matches_brute_force(table, chance, sites_per_cell):
    def sample_uniform(n):
        return [(chance.uniform(-90, 90), chance.uniform(-180, 180)) for _ in range(n)]

    def sample_clustered(n):
        return [(chance.gauss(40, 0.02), chance.gauss(-100, 0.02)) for _ in range(n)]

    sites = [
        *sample_uniform(15),
        *sample_clustered(150),
        (10.0, -179.9),
        (10.0, 179.0),
        (5.0, 5.0),
        (5.0, 5.0),
    ]
    points = [
        *sample_uniform(150),
        *sample_clustered(40),
        (10.0, 179.9),
        (90.0, 0.0),
        (5.0, 5.0),
        (0.0, 180.0),
    ]
    invalid_coords = [(None, 1.0), (math.nan, 1.0), (-999.0, -999.0)]
    nearest_df = find_nearest_site(
        table(
            "point INT, lat DOUBLE, lon DOUBLE",
            [(i, *coords) for i, coords in enumerate(points + invalid_coords)],
        ),
        table(
            "site INT, lat DOUBLE, lon DOUBLE",
            [(i, *coords) for i, coords in enumerate(sites + invalid_coords)],
        ),
        "point",
        "site",
        sites_per_cell,
    )
    expected = [
        min((compute_haversine_miles(point, site), i) for i, site in enumerate(sites))
        for point in points
    ]
    assert collect_sorted_tuples(nearest_df) == [
        (i, site, pytest.approx(miles)) for i, (miles, site) in enumerate(expected)
    ]


def test_nearest_site_returns_no_rows_without_valid_sites(table):
    points_df = table("point INT, lat DOUBLE, lon DOUBLE", [(1, 0.0, 0.0)])
    sites_df = table("site INT, lat DOUBLE, lon DOUBLE", [(1, None, 0.0)])
    assert find_nearest_site(points_df, sites_df, "point", "site").collect() == []


def test_correlations_merge_batches_without_per_pair_aggregates(
    spark, configure, capsys
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    exprs = [
        f"IF(id < {20 * i}, NULL, id + 200 * sin(id * {i})) AS x{i}" for i in range(15)
    ]
    df = spark.range(600, numPartitions=3).selectExpr(*exprs)
    matrix_df = correlation_matrix(df, df.columns)
    expected = df.toPandas().corr()
    matrix_df.explain()
    assert "covar_pop" not in capsys.readouterr().out
    actual = {(a, b): r for a, b, _, r in matrix_df.collect()}
    assert actual == pytest.approx(expected.stack().to_dict(), abs=1e-12)
