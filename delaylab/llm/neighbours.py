"""Approximate Euclidean nearest neighbours using stable random projections (Sun et al., 2014).

Vectors are projected onto a few Gaussian directions and indexed by kd-trees. A squared projected
distance is the true squared distance times a chi-square variable. The search scans candidates in
order of projected distance and computes their exact distances. It terminates early once any point
closer than the current k-th neighbour would have been seen with high probability.

The top levels of the tree partition the vectors spatially into shards. Each query searches its
home shard first, then uses the k-th distance found there to prune other shards by the same bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylab.llm.arrays import lengths_to_offsets, mix64, pack_binary, unpack_binary
from delaylab.llm.kd_tree import KdTree, squared_norms, tree_order
from delaylab.llm.tasks import (
    Columns,
    arrow_schema,
    collect_in_blocks,
    map_batches,
    iter_rows,
    select_and_cast,
)
from delaylab.sources.scratch import materialize

_MIN_SHARDS = 8
_DISTANCE_BATCH_SIZE = 512
# Projections of identical vectors can differ by rounding error; tie-breaking needs all of them.
_ROUNDING_TOLERANCE = 1e-20
_SHARDED_VECTORS_SCHEMA = "shard INT, width INT, vec_id BIGINT, vector BINARY"
_SHARDS_SCHEMA = "shard INT, width INT, ids BINARY, vectors BINARY, points BINARY"
_NEIGHBOURS_SCHEMA = "query_id BIGINT, vec_id BIGINT, distance DOUBLE"


@dataclass(frozen=True)
class RandomProjection:
    """Seeded Gaussian projection that uses the same matrix for all vectors of a given width."""

    dimensions: int = 12
    seed: int = 42

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        shape = (vectors.shape[1], self.dimensions)
        return vectors @ np.random.default_rng(self.seed).normal(size=shape)


class ShardRouter:
    """Routes points using a kd-tree built on a sample, with its leaves balanced across shards.

    Points within a leaf are distributed by id hash, so heavily duplicated vectors can span
    multiple shards instead of causing skew.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, n_shards: int):
        self._splits = KdTree(points[tree_order(points)]).splits()
        leaf_sizes = np.bincount(
            self._splits.leaves_of(points), sizes, len(self._splits.axes)
        )
        self._starts = lengths_to_offsets(leaf_sizes) / leaf_sizes.sum()
        self._shards = n_shards

    def shards_of(self, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        leaves = self._splits.leaves_of(points)
        hash_fractions = mix64(ids.view(np.uint64)) / 2.0**64
        positions = (
            self._starts[leaves] + hash_fractions * np.diff(self._starts)[leaves]
        )
        return np.minimum(positions * self._shards, self._shards - 1).astype(np.int32)


class QueryBatch(NamedTuple):
    """Queries of the same width, with their home shards and maximum search distances."""

    ids: np.ndarray
    vectors: np.ndarray
    points: np.ndarray
    homes: np.ndarray
    limits: np.ndarray

    def only(self, mask: np.ndarray) -> QueryBatch:
        return QueryBatch(*(values[mask] for values in self))


@dataclass(frozen=True, eq=False)
class ProjectionIndex:
    """Sharded vector index: ``shards`` has one kd-tree per row; ``router`` maps points to shards.

    Input DataFrames need ``vec_id`` and ``embedding``. A row is dropped if either is null, if the
    vector is empty or all zeros, or if any component is null or non-finite. Vectors are only
    compared with those of the same width. Duplicate ids keep the lexicographically smallest
    vector. Other columns are ignored. An empty index or query set gives an empty result.
    """

    shards: DataFrame
    router: ShardRouter
    projection: RandomProjection = RandomProjection()

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        projection: RandomProjection = RandomProjection(),
        shard_bytes: int = 16 << 20,
        sample_points: int = 1 << 18,
    ) -> ProjectionIndex:
        """Index all valid vectors, fitting the router on a sample of at most ``sample_points``."""
        valid_df = _filter_valid_vectors(vectors)
        totals_df = valid_df.agg(
            F.count("*"), F.count_distinct("vec_id"), F.sum(F.size("embedding"))
        )
        n_rows, n_ids, n_components = totals_df.first()
        if n_ids < n_rows:
            valid_df = _deduplicate_by_id(valid_df)
        n_shards = max(math.ceil(8 * (n_components or 0) / shard_bytes), _MIN_SHARDS)
        # Target half of sample_points so that the limit rarely truncates the sample.
        is_sampled = (
            F.pmod(F.xxhash64("vec_id"), F.lit(2 * n_ids // sample_points + 1)) == 0
        )
        router = _build_router(
            valid_df.filter(is_sampled), projection, sample_points, n_shards
        )
        broadcast_router = vectors.sparkSession.sparkContext.broadcast(router)
        shard_schema = arrow_schema(_SHARDS_SCHEMA)

        def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for width, ids, vectors in _group_by_width(batch):
                    yield {
                        "shard": broadcast_router.value.shards_of(
                            ids, projection.apply(vectors)
                        ),
                        "width": [width] * len(ids),
                        "vec_id": ids,
                        "vector": _pack_matrix_rows(vectors),
                    }

        def build_shard_index(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            ids = rows["vec_id"].to_numpy()
            vectors = unpack_binary(rows["vector"], float).reshape(len(ids), -1)
            points = projection.apply(vectors)
            order = tree_order(points)
            buffers = (values[order].tobytes() for values in (ids, vectors, points))
            return pa.table(
                [[value] for value in (*key, *buffers)], schema=shard_schema
            )

        # Write one file per shard, since searching a shard costs far more than reading it.
        shards_df = (
            map_batches(valid_df, route_to_shards, _SHARDED_VECTORS_SCHEMA)
            .repartitionById(n_shards, "shard")
            .groupBy("shard", "width")
            .applyInArrow(build_shard_index, _SHARDS_SCHEMA)
        )
        return cls(materialize(shards_df), router, projection)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        confidence: float = 0.95,
        block_bytes: int = 32 << 20,
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours of each query.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``distance``. Every true
        neighbour is found with probability at least ``confidence``. Distances are exact, ranks
        start at 1, and ties go to the smaller id. The row with the query's own id is excluded; if
        there are fewer than ``k`` candidates, all are returned. Queries are broadcast in blocks
        of about ``block_bytes``, and each block takes two passes over the index.
        """
        if k < 1 or not 0 < confidence < 1:
            raise ValueError("k must be positive and confidence between 0 and 1")
        stretch = chi_square_quantile(confidence, self.projection.dimensions)

        def search_block(block: pa.Table) -> DataFrame:
            home_results_df = self._visit(
                self._asking(block, {}), k, stretch, at_home=True
            )
            limits = (
                home_results_df.filter(F.col("rank") == k)
                .select("query_id", "distance")
                .collect()
            )
            other_results_df = self._visit(
                self._asking(block, dict(limits)), k, stretch, at_home=False
            )
            return _nearest(home_results_df.union(other_results_df), k)

        row_bytes = 8 * (F.size("embedding") + self.projection.dimensions + 3)
        blocks = collect_in_blocks(
            _deduplicate_by_id(_filter_valid_vectors(queries)),
            row_bytes,
            ["vec_id"],
            block_bytes,
        )
        return reduce(DataFrame.union, map(search_block, blocks))

    def _asking(
        self, block: pa.Table, limits: dict[int, float]
    ) -> dict[int, QueryBatch]:
        queries_by_width = {}
        for width, ids, vectors in _group_by_width(block):
            points = self.projection.apply(vectors)
            max_distances = np.array(
                [limits.get(query_id, np.inf) for query_id in ids.tolist()]
            )
            queries_by_width[width] = QueryBatch(
                ids, vectors, points, self.router.shards_of(ids, points), max_distances
            )
        return queries_by_width

    def _visit(
        self,
        queries_by_width: dict[int, QueryBatch],
        k: int,
        stretch: float,
        at_home: bool,
    ) -> DataFrame:
        """Return each query's top ``k`` from its home shard if ``at_home``, else from the rest."""
        broadcast_queries = self.shards.sparkSession.sparkContext.broadcast(
            queries_by_width
        )
        projection = self.projection

        def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for row in iter_rows(batches):
                if queries := broadcast_queries.value.get(row["width"]):
                    query_mask = (queries.homes == row["shard"]) == at_home
                    yield from Shard(row, projection).search_all(
                        queries, query_mask, k, stretch
                    )

        top_k_df = materialize(
            _nearest(map_batches(self.shards, search_shards, _NEIGHBOURS_SCHEMA), k)
        )
        broadcast_queries.destroy()
        return top_k_df


class Shard:
    """A searchable shard, deserialised from one row of the index."""

    def __init__(self, row: dict, projection: RandomProjection):
        self._projection = projection
        self._ids = np.frombuffer(row["ids"], np.int64)
        self._vectors = np.frombuffer(row["vectors"]).reshape(len(self._ids), -1)
        self._tree = KdTree(np.frombuffer(row["points"]).reshape(len(self._ids), -1))

    def search_all(
        self, queries: QueryBatch, query_mask: np.ndarray, k: int, stretch: float
    ) -> Iterator[Columns]:
        """Run the queries selected by ``query_mask`` whose search radius overlaps this shard."""
        squared_radii = (
            stretch * queries.limits**2
            + _ROUNDING_TOLERANCE * squared_norms(queries.points)
        )
        active_queries = queries.only(
            query_mask & (self._tree.reaches(queries.points) <= squared_radii)
        )
        results = [
            self.search(query_id, vector, point, k, stretch, max_distance)
            for query_id, vector, point, _, max_distance in zip(
                *active_queries, strict=True
            )
        ]
        if results:
            ids, distances, _ = zip(*results, strict=True)
            yield {
                "query_id": np.repeat(
                    active_queries.ids, [len(neighbour_ids) for neighbour_ids in ids]
                ),
                "vec_id": np.concatenate(ids),
                "distance": np.concatenate(distances),
            }

    def search(
        self,
        query_id: int,
        vector: np.ndarray,
        point: np.ndarray,
        k: int,
        stretch: float,
        max_distance: float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Find up to ``k`` nearest neighbours within ``max_distance``.

        Returns their ids, their distances and the number of exact distances computed. The search
        stops once the squared projected distance exceeds ``stretch`` times the square of the
        ``k``-th neighbour's distance, or of ``max_distance`` until ``k`` have been found.
        """
        ids = self._ids[:0]
        distances = np.empty(0)
        n_evaluated = 0
        distance_bound = max_distance
        tolerance = _ROUNDING_TOLERANCE * (point @ point)
        for indices, projected_sq_distances in self._tree.nearest_first(point):
            for start in range(0, len(indices), _DISTANCE_BATCH_SIZE):
                if (
                    projected_sq_distances[start]
                    > stretch * distance_bound**2 + tolerance
                ):
                    return ids, distances, n_evaluated
                batch_indices = indices[start : start + _DISTANCE_BATCH_SIZE]
                exact_distances = np.sqrt(
                    squared_norms(self._vectors[batch_indices] - vector)
                )
                n_evaluated += len(batch_indices)
                is_candidate = (exact_distances <= distance_bound) & (
                    self._ids[batch_indices] != query_id
                )
                if is_candidate.any():
                    ids = np.append(ids, self._ids[batch_indices[is_candidate]])
                    distances = np.append(distances, exact_distances[is_candidate])
                    top_k = np.lexsort((ids, distances))[:k]
                    ids, distances = ids[top_k], distances[top_k]
                    distance_bound = distances[-1] if len(ids) == k else max_distance
        return ids, distances, n_evaluated


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""

    def cdf(value: float) -> float:
        half = value / 2
        exponents = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in exponents
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 200
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = select_and_cast(vectors, vec_id="long", embedding="array<double>")
    # Also rejects NaN (Spark orders it above infinity) and null components (the predicate is null).
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_not_zero = F.exists("embedding", lambda value: value != 0)
    return vectors.dropna().filter(is_finite & is_not_zero)


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return materialize(
        vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def _group_by_width(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the width, ids and vector matrix for each distinct embedding width."""
    widths = pc.list_value_length(rows["embedding"]).to_numpy()
    for width in np.unique(widths).tolist():
        group = rows.filter(widths == width)
        vectors = pc.list_flatten(group["embedding"]).to_numpy().reshape(-1, width)
        yield width, group["vec_id"].to_numpy(), vectors


def _pack_matrix_rows(matrix: np.ndarray) -> pa.Array:
    return pack_binary(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def _build_router(
    sample_df: DataFrame, projection: RandomProjection, max_points: int, n_shards: int
) -> ShardRouter:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for width, ids, vectors in _group_by_width(batch):
                points = _pack_matrix_rows(projection.apply(vectors))
                yield {"vec_id": ids, "width": [width] * len(ids), "point": points}

    projected_df = map_batches(
        sample_df, project, "vec_id BIGINT, width INT, point BINARY"
    )
    sample = projected_df.limit(max_points).toArrow().sort_by("vec_id")
    if not len(sample):
        return ShardRouter(np.zeros((1, projection.dimensions)), np.ones(1), n_shards)
    points = unpack_binary(sample["point"], float).reshape(len(sample), -1)
    return ShardRouter(points, sample["width"].to_numpy(), n_shards)


def _nearest(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    )
    return ranked_df.filter(F.col("rank") <= k)
