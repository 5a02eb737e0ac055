"""Regression trees on binned features: histogram aggregation, tree growing and prediction.

Rows have one column of bins per feature: the quantile bin for a numeric feature, or the one-hot
index for a categorical one. A tree is stored as a list of splits, where split i moves the rows that
go right from an existing leaf into the new leaf i. A row goes right if its numeric bin is above the
threshold or its category matches.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The last bin is reserved for categories not seen during training.
BINS = 256
MAX_LEAVES = 64
TREE = np.dtype(
    [
        ("n_leaves", np.int64),
        ("parent", np.uint8, MAX_LEAVES),
        ("column", np.uint8, MAX_LEAVES),
        ("cut", np.uint8, MAX_LEAVES),
        ("value", np.float64, MAX_LEAVES),
    ]
)

# Sums of multiples of this step are exact, so a model does not depend on partitioning.
_QUANTIZATION_STEP = 2.0**-20
_MIN_HESSIAN = 1e-3
_CHUNK_ROWS = 2048
_SUM_CHUNK_ROWS = 16384
_TRAVERSAL_CHUNK_ROWS = 65536
# Up to these limits, float32 and float64 represent every multiple of the quantization step exactly.
_MAX_EXACT_FLOAT32 = 2**24 * _QUANTIZATION_STEP
_MAX_EXACT_FLOAT64 = 2**53 * _QUANTIZATION_STEP

# The path from the root to a node, as one (column, threshold, is_right) tuple per split.
NodePath = tuple[tuple[int, int, bool], ...]


class Block(NamedTuple):
    """Columnar binned rows. The first ``n_fit`` train the trees; the rest only evaluate loss."""

    bins: np.ndarray
    labels: np.ndarray
    class_weights: list[float]
    n_fit: int


class BlockProgress(NamedTuple):
    """One model's training state on one block: all that it stores on top of the shared bins."""

    margins: np.ndarray
    # Each training row's gradient and hessian as one complex number, so one addition sums both.
    derivatives: np.ndarray
    # Total loss and weight of the training rows, then of the holdout rows.
    losses: np.ndarray
    # The histogram of all training rows, used as the root of the next tree.
    root: np.ndarray

    @classmethod
    def at(cls, block: Block, margins: np.ndarray) -> BlockProgress:
        weights = np.take(block.class_weights, block.labels)
        wrong_class_margins = np.where(block.labels, -margins, margins)
        losses = weights * (
            np.log1p(np.exp(-np.abs(margins))) + np.maximum(wrong_class_margins, 0)
        )
        train = slice(block.n_fit)
        holdout = slice(block.n_fit, None)
        probs = 1 / (1 + np.exp(-margins[train]))
        scales = weights[train] / _QUANTIZATION_STEP
        fits_float32 = max(block.class_weights) <= _MAX_EXACT_FLOAT32
        derivatives = np.empty(
            block.n_fit, np.complex64 if fits_float32 else np.complex128
        )
        derivatives.real = (
            np.rint(scales * (block.labels[train] - probs)) * _QUANTIZATION_STEP
        )
        derivatives.imag = np.rint(scales * probs * (1 - probs)) * _QUANTIZATION_STEP
        return cls(
            margins,
            derivatives,
            np.array(
                [[losses[rows].sum(), weights[rows].sum()] for rows in (train, holdout)]
            ),
            _summed(block.bins[:, train], derivatives, [block.n_fit])[0],
        )


def bin_features(
    numeric_values: pa.Array, slots: pa.Array, edges: list[list[float]]
) -> np.ndarray:
    """Bin encoded rows into an (n_features, n_rows) array. Unseen categories get the last bin."""
    numeric = numeric_values.flatten().to_numpy().reshape(len(slots), -1).T
    categorical = (
        slots.flatten().fill_null(BINS - 1).to_numpy().reshape(len(slots), -1).T
    )
    return np.array([*map(np.searchsorted, edges, numeric), *categorical], np.uint8)


def leaf_masks(trees: np.ndarray, is_numeric: np.ndarray) -> np.ndarray:
    """Build a bitmask of the reachable leaves for each column, bin and tree."""
    masks = np.ones((len(trees), len(is_numeric), BINS), np.uint64)
    tree_ids = np.arange(len(trees))
    bins = np.arange(BINS)
    for leaf in range(1, trees["n_leaves"].max(initial=1)):
        column = trees["column"][:, leaf]
        threshold = trees["cut"][:, leaf, None]
        has_leaf = (trees["n_leaves"] > leaf).astype(np.uint64)
        left_bit = has_leaf << trees["parent"][:, leaf]
        right_bit = has_leaf << np.uint8(leaf)
        masks |= (masks & left_bit[:, None, None]) << (
            leaf - trees["parent"][:, leaf, None, None]
        )
        goes_right = np.where(
            is_numeric[column, None], bins > threshold, bins == threshold
        )
        masks[tree_ids, column] &= ~np.where(
            goes_right, left_bit[:, None], right_bit[:, None]
        )
    return np.ascontiguousarray(masks.transpose(1, 2, 0))


def find_leaves(masks: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index for each tree and row by intersecting the masks of the row's bins."""
    leaves = np.empty((masks.shape[-1], bins.shape[1]), np.uint8)
    for start in range(0, bins.shape[1], _CHUNK_ROWS):
        rows = slice(start, start + _CHUNK_ROWS)
        reachable = masks[0].take(bins[0, rows], axis=0)
        for column_masks, column_bins in zip(masks[1:], bins[1:, rows], strict=True):
            reachable &= column_masks.take(column_bins, axis=0)
        leaves[:, rows] = np.bitwise_count(reachable - np.uint64(1)).T
    return leaves


def follow_splits(
    trees: np.ndarray, bins: np.ndarray, is_numeric: np.ndarray
) -> np.ndarray:
    """Find the same leaves as ``find_leaves`` by traversal. Faster for few trees and many rows."""
    leaves = np.zeros((len(trees), bins.shape[1]), np.uint8)
    for start in range(0, bins.shape[1], _TRAVERSAL_CHUNK_ROWS):
        rows = slice(start, start + _TRAVERSAL_CHUNK_ROWS)
        for tree, leaf_ids in zip(trees, leaves[:, rows], strict=True):
            fields = (
                tree[name][1 : tree["n_leaves"]] for name in ("parent", "column", "cut")
            )
            for leaf, (parent, column, threshold) in enumerate(zip(*fields), start=1):
                goes_right = _goes_right(
                    bins[column, rows], threshold, is_numeric[column]
                ) & (leaf_ids == parent)
                leaf_ids += goes_right.view(np.uint8) * (leaf - parent)
    return leaves


def add_tree_margins(
    margins: np.ndarray, trees: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    for leaf_values, leaf_ids in zip(trees["value"], leaves, strict=True):
        margins = margins + leaf_values.take(leaf_ids)
    return margins


def histograms(
    block: Block,
    progress: BlockProgress,
    routes: Sequence[NodePath],
    is_numeric: np.ndarray,
) -> np.ndarray:
    """Sum gradients, hessians and row counts by column and bin for each node in ``routes``."""
    bins = block.bins[:, : block.n_fit]
    row_masks = {(): np.ones(block.n_fit, bool)}
    for path in routes:
        for depth, (column, threshold, is_right) in enumerate(path):
            if path[: depth + 1] not in row_masks:
                goes_right = _goes_right(bins[column], threshold, is_numeric[column])
                branch_mask = goes_right if is_right else ~goes_right
                row_masks[path[: depth + 1]] = row_masks[path[:depth]] & branch_mask
    node_rows = [np.flatnonzero(row_masks[path]) for path in routes]
    rows = np.concatenate(node_rows)
    sizes = list(map(len, node_rows))
    return _summed(
        block.bins.take(rows, axis=1), progress.derivatives.take(rows), sizes
    )


def _goes_right(bins: np.ndarray, threshold: int, is_numeric: bool) -> np.ndarray:
    return bins > threshold if is_numeric else bins == threshold


def _summed(
    bins: np.ndarray, derivatives: np.ndarray, sizes: Sequence[int]
) -> np.ndarray:
    """Build histograms from rows ordered by node, where ``sizes`` gives each node's row count.

    Each hessian is offset by a value larger than the hessian sum, so the same addition also counts
    the rows. Rows are counted separately only when the offsets would make the sums inexact.
    """
    result = np.zeros((len(sizes), 3, len(bins), BINS))
    node_ids = np.arange(len(sizes), dtype=np.uint16).repeat(sizes)
    for start in range(0, len(derivatives), _SUM_CHUNK_ROWS):
        rows = slice(start, start + _SUM_CHUNK_ROWS)
        values = derivatives[rows].astype(np.complex128)
        count_offset = 2.0 ** int(values.imag.sum()).bit_length()
        use_offset = count_offset * (len(values) + 1) <= _MAX_EXACT_FLOAT64
        values.imag += count_offset * use_offset
        first, last = node_ids[rows][[0, -1]].tolist()
        cells, n_cells = (
            bins[:, rows] + (node_ids[rows] - first) * BINS,
            (last + 1 - first) * BINS,
        )
        sums = np.zeros((len(bins), n_cells), np.complex128)
        for column_sums, column in zip(sums, cells, strict=True):
            np.add.at(column_sums, column.astype(np.intp), values)
        if use_offset:
            counts = np.floor(sums.imag / count_offset)
            sums.imag -= counts * count_offset
        else:
            counts = np.array(
                [np.bincount(column, minlength=n_cells) for column in cells]
            )
        for stat_index, stat in enumerate((sums.real, sums.imag, counts)):
            result[first : last + 1, stat_index] += stat.reshape(
                len(bins), -1, BINS
            ).swapaxes(0, 1)
    return result


@dataclass(eq=False)
class _Node:
    route: NodePath
    totals: np.ndarray
    histogram: np.ndarray | None = None
    gain: float = 0.0
    column: int = 0
    cut: int = 0
    # The left and right children, set once the node has been chosen for a split.
    children: tuple[_Node, _Node] | None = None


@dataclass(frozen=True)
class TreeGrower:
    """Grows a tree leaf-wise (best-first), always choosing the split with the highest gain."""

    is_numeric: np.ndarray
    learning_rate: float
    max_depth: int
    max_leaves: int
    min_leaf_rows: int
    l2: float

    def grow(
        self, histogram: np.ndarray
    ) -> Generator[list[NodePath], np.ndarray, np.ndarray]:
        """Grow a tree from the root histogram, yielding one ``histograms`` request per level.

        Each pass reruns split selection over the nodes evaluated so far, then evaluates the
        resulting children. Only the smaller sibling is aggregated; the larger one is derived by
        histogram subtraction.
        """
        root = _Node((), histogram[:, 0].sum(axis=-1))
        self._measure({root: histogram})
        while True:
            leaves, splits = self._best_first(root)
            pending = [
                node
                for _, node in splits
                if any(map(self._is_unmeasured, node.children))
            ]
            if not pending:
                return self._tree(leaves, splits)
            pairs = [
                sorted(node.children, key=lambda child: child.totals[2])
                for node in pending
            ]
            sums = yield [smaller.route for smaller, _ in pairs]
            node_histograms = {}
            for node, (smaller, larger), histogram in zip(
                pending, pairs, sums, strict=True
            ):
                node_histograms |= {
                    smaller: histogram,
                    larger: node.histogram - histogram,
                }
            self._measure(node_histograms)

    def _best_first(self, root: _Node) -> tuple[list[_Node], list[tuple[int, _Node]]]:
        leaves, gains, splits = [root], [root.gain], []
        while len(leaves) < self.max_leaves and max(gains) > 0:
            parent = gains.index(max(gains))
            node = leaves[parent]
            node.children = left, right = node.children or self._children(node)
            leaves[parent], gains[parent] = left, left.gain
            leaves.append(right)
            gains.append(right.gain)
            splits.append((parent, node))
        return leaves, splits

    def _children(self, node: _Node) -> tuple[_Node, _Node]:
        def make_child(is_right: bool) -> _Node:
            path = (*node.route, (node.column, node.cut, is_right))
            return _Node(
                path, node.histogram[:, node.column] @ (goes_right == is_right)
            )

        goes_right = _goes_right(
            np.arange(BINS), node.cut, self.is_numeric[node.column]
        )
        return make_child(False), make_child(True)

    def _is_unmeasured(self, node: _Node) -> bool:
        can_split = (
            len(node.route) < self.max_depth
            and node.totals[2] >= 2 * self.min_leaf_rows
        )
        return can_split and node.histogram is None

    def _measure(self, node_histograms: Mapping[_Node, np.ndarray]) -> None:
        """Find each node's best split, breaking ties by first column, then lowest bin."""
        nodes = list(filter(self._is_unmeasured, node_histograms))
        n_columns = len(self.is_numeric)
        if not nodes:
            return
        cells = np.stack([node_histograms[node] for node in nodes], axis=1).reshape(
            3, -1
        )
        nonempty = np.flatnonzero(cells[2] > 0)
        starts = nonempty.searchsorted(np.arange(0, cells.shape[1] + 1, BINS))
        totals = np.array([node.totals for node in nodes]).T
        scores = self._split_scores(cells.take(nonempty, axis=1), starts, totals)
        spans = pairwise(starts[::n_columns].tolist())
        for node, parent_score, (start, end) in zip(
            nodes, self._score(totals), spans, strict=True
        ):
            node.histogram, best = (
                node_histograms[node],
                start + scores[start:end].argmax(),
            )
            if scores[best] > -np.inf:
                node.gain = float(scores[best] - parent_score)
                node.column, node.cut = divmod(
                    int(nonempty[best]) % (n_columns * BINS), BINS
                )

    def _split_scores(
        self, sums: np.ndarray, starts: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        """Score a split at each non-empty bin. ``starts`` has the offset of each (node, column)."""
        sizes = np.diff(starts)
        is_numeric = np.tile(self.is_numeric, totals.shape[1])
        totals = totals.repeat(len(self.is_numeric), axis=1)
        increments = sums.copy()
        # Each column sums to its node's totals, so subtracting them resets the cumulative sum.
        increments[:, starts[1:-1]] -= totals[:, :-1]
        child = np.where(is_numeric.repeat(sizes), increments.cumsum(axis=1), sums)
        sibling = totals.repeat(sizes, axis=1) - child
        is_valid = np.minimum(child[2], sibling[2]) >= self.min_leaf_rows
        return np.where(is_valid, self._score(child) + self._score(sibling), -np.inf)

    def _newton_step(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] / np.maximum(sums[1] + self.l2, _MIN_HESSIAN)

    def _score(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] * self._newton_step(sums)

    def _tree(self, leaves: list[_Node], splits: list[tuple[int, _Node]]) -> np.ndarray:
        trees = np.zeros(1, TREE)
        (tree,) = trees
        tree["n_leaves"] = len(leaves)
        for leaf, (parent, node) in enumerate(splits, start=1):
            tree["parent"][leaf], tree["column"][leaf] = parent, node.column
            tree["cut"][leaf] = node.cut
        totals = np.array([leaf.totals for leaf in leaves]).T
        tree["value"][: len(leaves)] = self.learning_rate * self._newton_step(totals)
        return trees


def grow_trees_batched(
    generators: Mapping[int, Generator],
    compute_histograms: Callable[[dict[int, list[NodePath]]], dict[int, np.ndarray]],
) -> dict[int, np.ndarray]:
    """Run all ``TreeGrower.grow`` generators, sharing one ``compute_histograms`` call per level."""
    trees = {}
    histograms_by_model = dict.fromkeys(generators)
    while histograms_by_model:
        requested_paths = {}
        for model, model_histograms in histograms_by_model.items():
            try:
                requested_paths[model] = generators[model].send(model_histograms)
            except StopIteration as exc:
                trees[model] = exc.value
        histograms_by_model = (
            compute_histograms(requested_paths) if requested_paths else {}
        )
    return trees
