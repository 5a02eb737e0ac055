"""Test the projection index against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from delaylab.llm.kd_tree import KdTree, tree_order
from delaylab.llm.neighbours import (
    RandomProjection,
    ProjectionIndex,
    Shard,
    chi_square_quantile,
)
from delaylab.llm.queries import load, nearest_neighbours
from tests.llm.corpora import with_conflicting_columns
from tests.samples import collect_sorted_tuples

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def compute_recall(results, vectors, query_ids):
    """Return the recall@10 of ``results``, asserting that the reported distances are exact."""
    hits = 0
    for query_id in query_ids:
        distances = {
            i: math.dist(vectors[query_id], vector)
            for i, vector in vectors.items()
            if i != query_id
        }
        neighbours = [row for row in results if row[0] == query_id]
        assert [row[1] for row in neighbours] == list(range(1, 11))
        assert [row[3] for row in neighbours] == pytest.approx(
            sorted(distances[row[2]] for row in neighbours)
        )
        hits += len(
            {row[2] for row in neighbours}
            & set(sorted(distances, key=distances.get)[:10])
        )
    return hits / 10 / len(query_ids)


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.95, 12, 21.026), (0.5, 7, 6.346)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)


@pytest.mark.parametrize("size", [1, 32, 33, 3000])
def test_kd_tree_yields_all_points_in_distance_order(size):
    points = np.random.default_rng(size).integers(9, size=(size, 4)).astype(float)
    points = points[tree_order(points)]
    query = np.array([1.0, 7.5, 3.0, -2.0])
    indices, distances = map(np.concatenate, zip(*KdTree(points).nearest_first(query)))
    assert sorted(indices) == list(range(size))
    assert (
        list(distances)
        == sorted(distances)
        == list(((points[indices] - query) ** 2).sum(axis=1))
    )


def test_search_stops_early_on_clustered_data():
    rng = np.random.default_rng(1)
    projection = RandomProjection()
    vectors = np.repeat(rng.normal(size=(200, 40)), 100, 0) + rng.normal(
        0, 0.1, (20_000, 40)
    )
    vectors = vectors[tree_order(projection.apply(vectors))]
    shard_data = {
        "ids": np.arange(20_000),
        "vectors": vectors,
        "points": projection.apply(vectors),
    }
    shard = Shard(shard_data, projection)
    ids, _, n_scanned = shard.search(
        0, vectors[0], shard_data["points"][0], k=10, stretch=21.0
    )
    assert n_scanned < 2000
    assert list(ids) == list(
        np.argsort(np.linalg.norm(vectors - vectors[0], axis=1))[1:11]
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_recall_is_high_and_results_are_independent_of_block_size(table):
    vectors = dict(
        enumerate(np.random.default_rng(2).normal(size=(20_000, 16)).tolist())
    )
    embeddings = with_conflicting_columns(table(VECTORS_SCHEMA, vectors.items()))
    index = ProjectionIndex.build(embeddings)
    queries = embeddings.filter("vec_id < 20")
    results = collect_sorted_tuples(index.search(queries))
    assert compute_recall(results, vectors, range(20)) >= 0.95
    assert collect_sorted_tuples(index.search(queries, block_bytes=1000)) == results


def test_search_prunes_most_shards_on_clustered_data(table):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(400, 24)), 40, 0) + rng.normal(
        0, 0.01, (16_000, 24)
    )
    embeddings = table(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = ProjectionIndex.build(
        embeddings, shard_bytes=vectors.nbytes // 32, sample_points=8000
    )
    results = collect_sorted_tuples(index.search(embeddings.filter("vec_id % 400 = 0")))
    assert (
        compute_recall(
            results, dict(enumerate(vectors.tolist())), range(0, 16_000, 400)
        )
        >= 0.95
    )
    shard_points = [
        np.frombuffer(row.points).reshape(-1, 12) for row in index.shards.collect()
    ]
    assert sum(map(len, shard_points)) == 16_000 and max(map(len, shard_points)) < 1000
    query_points = index.projection.apply(vectors[::400])
    kth_distances = np.array(results)[9::10, 3]
    assert (
        np.mean(
            [
                KdTree(points).reaches(query_points) <= 21 * kth_distances**2
                for points in shard_points
            ]
        )
        < 0.25
    )


def test_duplicate_vectors_are_sharded_evenly_regardless_of_partitioning(table):
    distinct_vectors = np.random.default_rng(4).normal(size=(4000, 3)).tolist()
    embeddings = table(
        VECTORS_SCHEMA, enumerate([*distinct_vectors, *[[0.1, 0.7, -0.3]] * 4000])
    )
    shards = collect_sorted_tuples(
        ProjectionIndex.build(embeddings).shards, "shard", "ids"
    )
    assert [len(ids) // 8 for _, ids in shards] == pytest.approx([1000] * 8, rel=0.2)
    assert (
        collect_sorted_tuples(
            ProjectionIndex.build(embeddings.repartition(3)).shards, "shard", "ids"
        )
        == shards
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(table):
    embeddings = table(VECTORS_SCHEMA, [(i, [0.1, 0.7, -0.3]) for i in range(9000)])
    results = ProjectionIndex.build(embeddings).search(
        embeddings.filter("vec_id = 1"), k=3
    )
    assert collect_sorted_tuples(results) == [(1, 1, 0, 0), (1, 2, 2, 0), (1, 3, 3, 0)]


def test_ignores_invalid_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (20, [1.0, 0.0]),
        (21, [4.0, 4.0]),
        (21, [4.0, 4.0]),
        (21, [9.0, 0.0]),
    ]
    embeddings = table(
        VECTORS_SCHEMA, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])]
    )
    assert collect_sorted_tuples(
        ProjectionIndex.build(embeddings).search(embeddings)
    ) == [(20, 1, 21, 5), (21, 1, 20, 5)]


def test_handles_empty_index_or_queries(table):
    non_empty_df = table(VECTORS_SCHEMA, [(1, [1.0])])
    empty_df = table(VECTORS_SCHEMA, [])
    assert ProjectionIndex.build(empty_df).search(non_empty_df).count() == 0
    assert ProjectionIndex.build(non_empty_df).search(empty_df).count() == 0


def test_report_meets_recall_target_on_sample_vectors(spark, data_dir):
    vectors = dict(
        collect_sorted_tuples(
            load(spark, data_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert (
        compute_recall(
            collect_sorted_tuples(nearest_neighbours(spark, data_dir)),
            vectors,
            query_ids,
        )
        >= 0.9
    )
