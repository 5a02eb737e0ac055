"""A balanced kd-tree stored in flat arrays, with incremental nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from delaylab.llm.arrays import concat_ranges

LEAF_POINTS = 32
_FIRST_STEP_NODES = 8


def tree_order(points: np.ndarray) -> np.ndarray:
    """Return the permutation that splits each node's points at the median of their widest axis."""
    order = np.arange(len(points))
    bounds = _leaf_bounds(len(points))
    leaves_per_node = len(bounds) - 1
    while leaves_per_node > 1:
        for leaf in range(0, len(bounds) - 1, leaves_per_node):
            start, middle, end = bounds[
                [leaf, leaf + leaves_per_node // 2, leaf + leaves_per_node]
            ]
            node_points = points[order[start:end]]
            axis_values = node_points[:, np.ptp(node_points, axis=0).argmax()]
            order[start:end] = order[start:end][
                np.argpartition(axis_values, middle - start)
            ]
        leaves_per_node //= 2
    return order


class Splits(NamedTuple):
    """The split axis and threshold (the right child's lower bound) of each internal node.

    Index 0 is unused, so the length of both arrays equals the number of leaves.
    """

    axes: np.ndarray
    cuts: np.ndarray

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf each point falls into, numbered left to right."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - len(self.axes)


class KdTree:
    """A kd-tree over points already in ``tree_order``. Node ``i`` has children 2i and 2i + 1."""

    def __init__(self, points: np.ndarray):
        self._points = points
        self._bounds = _leaf_bounds(len(points))
        self._leaves = len(self._bounds) - 1
        self._lows, self._highs = (
            self._corners(reducer) for reducer in (np.minimum, np.maximum)
        )

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all points' row indices and squared distances, nearest first, in growing batches.

        This is the best-first search of Hjaltason and Samet (1999), expanding many nodes per step.
        A point is yielded once no unexpanded node can contain a closer one.
        """
        frontier = np.array([1])
        lower_bounds = np.zeros(1)
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        nodes_per_step = _FIRST_STEP_NODES
        while len(frontier):
            order = np.argsort(lower_bounds)
            expanded = frontier[order[:nodes_per_step]]
            pending = order[nodes_per_step:]
            internal, leaves = (
                expanded[expanded < self._leaves],
                expanded[expanded >= self._leaves],
            )
            children = np.concatenate([2 * internal, 2 * internal + 1])
            box_deltas = query - query.clip(self._lows[children], self._highs[children])
            frontier = np.concatenate([frontier[pending], children])
            lower_bounds = np.concatenate(
                [lower_bounds[pending], squared_norms(box_deltas)]
            )
            if len(leaves):
                starts, ends = (
                    self._bounds[leaves - self._leaves + offset] for offset in (0, 1)
                )
                new_rows = concat_ranges(starts, ends - starts)
                rows = np.concatenate([rows, new_rows])
                distances = np.concatenate(
                    [distances, squared_norms(self._points[new_rows] - query)]
                )
                nodes_per_step *= 2
            is_ready = distances <= lower_bounds.min(initial=np.inf)
            if is_ready.any():
                ready_indices = np.flatnonzero(is_ready)[
                    np.argsort(distances[is_ready])
                ]
                yield rows[ready_indices], distances[ready_indices]
                rows = rows[~is_ready]
                distances = distances[~is_ready]

    def splits(self) -> Splits:
        internal = np.arange(self._leaves)
        axes = (self._highs - self._lows)[internal].argmax(axis=1)
        return Splits(axes, self._lows[2 * internal + 1, axes])

    def reaches(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's squared distance to the root bounding box."""
        return squared_norms(queries - queries.clip(self._lows[1], self._highs[1]))

    def _corners(self, reducer: np.ufunc) -> np.ndarray:
        """Compute the min or max corner of every node's bounding box, bottom-up."""
        levels = [reducer.reduceat(self._points, self._bounds[:-1])]
        while len(levels[0]) > 1:
            levels.insert(0, reducer(levels[0][::2], levels[0][1::2]))
        return np.concatenate([levels[0], *levels])


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _leaf_bounds(points: int) -> np.ndarray:
    n_leaves = 1 << ((points - 1) // LEAF_POINTS).bit_length()
    return np.arange(n_leaves + 1) * points // n_leaves
