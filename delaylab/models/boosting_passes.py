"""Distributed aggregation passes over training data that is binned once and shared across models.

A model's margins depend only on the bins and its trees, so nothing is checkpointed. Instead,
margins are cached and periodically recomputed in one step from the last snapshot (``_milestone``)
or, less often, from the bins, which keeps their lineage short. The blocks are an RDD because they
are NumPy arrays that thousands of passes reuse unchanged.
"""

from __future__ import annotations

import gc
import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from delaylab.models import histogram_trees as kernel

# PySpark's usual storage levels compress cached data, which every pass would have to decompress.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# For larger records, Spark allocates a record-sized buffer on every pass before sending any data.
_RECORD_BYTES = 1 << 18
_REUSED_BYTES = 30 << 20
_SUMS_PER_MERGE = 64
# Number of trees between snapshots, and the maximum number of snapshots chained in one lineage.
_TREES_PER_LINEAGE = 12


def binned_blocks(
    rows: DataFrame, edges: list[list[float]], class_weights: list[float]
) -> RDD:
    """Bin ``rows`` into a cached RDD with one block per partition, keyed by partition index.

    The ``set_aside`` column flags holdout rows, which are excluded from fitting.
    """
    packed = rows.mapInArrow(
        partial(_pack_block, edges, class_weights), "block BINARY"
    ).rdd
    blocks = packed.mapPartitionsWithIndex(
        lambda index, partition: ((index, row.block) for row in partition)
    )
    partitioned = blocks.partitionBy(packed.getNumPartitions()).flatMapValues(
        _split_into_records
    )
    return partitioned.persist(_STORAGE_LEVEL)


class AggregatedProgress(NamedTuple):
    """A model's ``losses`` and ``root`` histogram, summed over all blocks."""

    losses: np.ndarray
    root: np.ndarray


class DistributedBlocks:
    """Executor-side training state of a group of models. Each call runs one pass for them all."""

    def __init__(self, blocks: RDD, is_numeric: np.ndarray, models: Iterable[int]):
        self._blocks = blocks
        self._is_numeric = is_numeric
        self._shape = (3, len(is_numeric), kernel.BINS)
        self._trees = dict.fromkeys(models, np.zeros(0, kernel.TREE))
        self._advance(blocks, 1, self._trees)
        self._milestone = self._progress

    def standings(self) -> dict[int, AggregatedProgress]:
        sums = _total(
            _map_partition_values(self._progress, 1, _losses_and_roots).values()
        )
        return {
            model: AggregatedProgress(
                stats[:4].reshape(2, 2), stats[4:].reshape(self._shape)
            )
            for model, stats in zip(
                self._trees, sums.reshape(len(self._trees), -1), strict=True
            )
        }

    def histograms(
        self, routes: dict[int, list[kernel.NodePath]]
    ) -> dict[int, np.ndarray]:
        block_sums = _map_partition_values(
            self._pairs, 2, partial(_histograms, routes, self._is_numeric)
        )
        sums = _total(block_sums.values())
        ends = np.cumsum([len(paths) for paths in routes.values()])
        return dict(
            zip(
                routes, np.split(sums.reshape(-1, *self._shape), ends[:-1]), strict=True
            )
        )

    def add(self, trees: dict[int, np.ndarray]) -> dict[int, AggregatedProgress]:
        """Append a tree to each model in ``trees`` and drop the other models."""
        self._trees = {
            model: np.append(self._trees[model], tree) for model, tree in trees.items()
        }
        previously_cached = self._cached()
        n_trees = max(map(len, self._trees.values()))
        if n_trees % _TREES_PER_LINEAGE:
            self._advance(self._pairs, 2, trees)
        else:
            self._reach_milestone(n_trees // _TREES_PER_LINEAGE)
        try:
            return self.standings()
        finally:
            for rdd in previously_cached - self._cached():
                rdd.unpersist()

    def close(self) -> None:
        for rdd in self._cached():
            rdd.unpersist()

    def _cached(self) -> set[RDD]:
        return {self._progress, self._milestone}

    def _reach_milestone(self, snapshot_index: int) -> None:
        if snapshot_index % _TREES_PER_LINEAGE:
            new_trees = {
                model: trees[-_TREES_PER_LINEAGE:]
                for model, trees in self._trees.items()
            }
            self._advance(self._paired(self._milestone), 2, new_trees)
        else:
            self._advance(self._blocks, 1, self._trees)
        self._milestone = self._progress

    def _advance(self, start: RDD, n_values: int, trees: dict[int, np.ndarray]) -> None:
        """Apply ``trees`` to ``start`` and cache the resulting progress."""
        progress = _map_partition_values(
            start, n_values, partial(_update_progress, trees, self._is_numeric)
        )
        self._progress = progress.flatMapValues(_split_into_records).persist(
            _STORAGE_LEVEL
        )
        self._pairs = self._paired(self._progress)

    def _paired(self, progress: RDD) -> RDD:
        """Union the co-partitioned RDDs so that each block is followed by its progress."""
        pairs = self._blocks.union(progress)
        pairs.partitioner = self._blocks.partitioner
        return pairs


def _pack_block(
    edges: list[list[float]],
    class_weights: list[float],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bins, labels, is_holdout = [], [], []
    for batch in batches:
        bins.append(kernel.bin_features(batch["numeric_values"], batch["slots"], edges))
        labels.append(batch["is_delayed"].to_numpy().astype(np.uint8))
        is_holdout.append(batch["set_aside"].to_numpy(zero_copy_only=False))
    if bins:
        bins, labels, is_holdout = map(np.hstack, (bins, labels, is_holdout))
        order = np.argsort(is_holdout, kind="stable")
        n_fit = int(np.sum(~is_holdout))
        block = kernel.Block(
            bins.take(order, axis=1), labels[order], class_weights, n_fit
        )
        yield pa.record_batch({"block": [pickle.dumps(block, pickle.HIGHEST_PROTOCOL)]})


def _update_progress(
    trees: dict[int, np.ndarray],
    is_numeric: np.ndarray,
    block: kernel.Block,
    previous: dict[int, kernel.BlockProgress] | None = None,
) -> bytes:
    progress = {}
    for model, model_trees in trees.items():
        margins = (
            np.zeros(len(block.labels)) if previous is None else previous[model].margins
        )
        for start in range(0, len(model_trees), _TREES_PER_LINEAGE):
            tree_batch = model_trees[start : start + _TREES_PER_LINEAGE]
            leaves = kernel.follow_splits(tree_batch, block.bins, is_numeric)
            margins = kernel.add_tree_margins(margins, tree_batch, leaves)
        progress[model] = kernel.BlockProgress.at(block, margins)
    return pickle.dumps(progress, pickle.HIGHEST_PROTOCOL)


def _losses_and_roots(progress: dict[int, kernel.BlockProgress]) -> np.ndarray:
    return np.concatenate(
        [np.append(state.losses, state.root) for state in progress.values()]
    )


def _histograms(
    routes: dict[int, list[kernel.NodePath]],
    is_numeric: np.ndarray,
    block: kernel.Block,
    progress: dict[int, kernel.BlockProgress],
) -> np.ndarray:
    sums = [
        kernel.histograms(block, progress[i], paths, is_numeric)
        for i, paths in routes.items()
    ]
    return np.concatenate(sums, axis=None)


@cache
def _freeze_worker_gc() -> None:
    """Exclude a worker's loaded objects from the full garbage collection after each task."""
    gc.freeze()
    # After freeing a buffer this large, malloc reuses smaller arrays' pages instead of remapping.
    np.empty(_REUSED_BYTES, np.uint8)


def _split_into_records(pickled: bytes) -> Iterator[tuple[bytes, bool]]:
    """Split a pickled value into ``(chunk, is_last)`` records."""
    for start in range(0, len(pickled), _RECORD_BYTES):
        end = start + _RECORD_BYTES
        yield pickled[start:end], end >= len(pickled)


def _deserialize_next(records: Iterator[tuple]) -> object:
    chunks, is_last = [], False
    while not is_last:
        _, (chunk, is_last) = next(records)
        chunks.append(chunk)
    return pickle.loads(b"".join(chunks))


def _map_partition_values(records: RDD, n_values: int, func: Callable) -> RDD:
    """Apply ``func`` to each partition's deserialized values: a block, its progress, or both."""
    return records.mapPartitions(
        partial(_compute_partition, n_values, func), preservesPartitioning=True
    )


def _compute_partition(
    n_values: int, func: Callable, records: Iterator[tuple]
) -> Iterator[tuple]:
    _freeze_worker_gc()
    for block_id, record in records:
        block_records = chain([(block_id, record)], records)
        yield block_id, func(
            *[_deserialize_next(block_records) for _ in range(n_values)]
        )


def _total(block_sums: RDD) -> np.ndarray:
    """Sum one flat array per block, on the driver for few blocks or by ``treeReduce`` for many."""
    depth = math.ceil(math.log(block_sums.getNumPartitions(), _SUMS_PER_MERGE))
    if depth > 1:
        return block_sums.treeReduce(operator.add, depth)
    sizes, indices, values = zip(*block_sums.map(_to_sparse).collect(), strict=True)
    return np.bincount(np.concatenate(indices), np.concatenate(values), sizes[0])


def _to_sparse(dense: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    indices = np.flatnonzero(dense != 0)
    return len(dense), indices.astype(np.int32), dense.take(indices)
