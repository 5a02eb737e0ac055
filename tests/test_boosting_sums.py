"""Tests for histograms and leaf assignment against reference results on synthetic binned rows."""

import numpy as np
import pytest

from delaylab.models import histogram_trees as kernel

IS_NUMERIC = np.array([True, True, False])


def make_random_block(n_rows, class_weights=(0.6, 2.5)):
    rng = np.random.default_rng(5)
    bins = rng.integers(0, [[256], [12], [5]], (3, n_rows)).astype(np.uint8)
    return kernel.Block(
        bins, rng.integers(0, 2, n_rows, np.uint8), list(class_weights), n_rows
    )


def make_random_trees(n_trees, n_columns=3):
    rng = np.random.default_rng(6)
    trees = np.zeros(n_trees, kernel.TREE)
    shape = trees["cut"].shape
    trees["n_leaves"] = np.linspace(1, kernel.MAX_LEAVES, n_trees)
    trees["parent"] = rng.random(shape) * np.arange(kernel.MAX_LEAVES)
    trees["column"], trees["cut"] = (
        rng.integers(0, high, shape) for high in (n_columns, 12)
    )
    trees["value"] = rng.normal(size=shape)
    return trees


@pytest.mark.parametrize(("weight", "is_counted_apart"), [(2.5, False), (5000.0, True)])
def test_sums_and_counts_are_accumulated_in_one_pass_when_exact(
    monkeypatch, weight, is_counted_apart
):
    block = make_random_block(40_000, (0.6, weight))
    calls = []
    original_bincount = np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args, **kwargs: calls.append(1) or original_bincount(*args, **kwargs),
    )
    progress = kernel.BlockProgress.at(block, np.linspace(-3, 3, block.n_fit))
    row_stats = (progress.derivatives.real, progress.derivatives.imag, None)
    expected = [
        [original_bincount(column, stat, kernel.BINS) for column in block.bins]
        for stat in row_stats
    ]
    assert np.array_equal(progress.root, expected)
    assert bool(calls) == is_counted_apart


def test_split_traversal_and_leaf_masks_assign_same_leaves():
    trees = make_random_trees(5)
    bins = make_random_block(70_000).bins
    expected = kernel.find_leaves(kernel.leaf_masks(trees, IS_NUMERIC), bins)
    assert np.array_equal(kernel.follow_splits(trees, bins, IS_NUMERIC), expected)


def test_histograms_and_split_evaluation_are_batched_per_level(monkeypatch):
    block, calls = make_random_block(40_000), []
    progress = kernel.BlockProgress.at(block, np.zeros(block.n_fit))

    def make_spy(name, func):
        return lambda *args: calls.append(name) or func(*args)

    def compute_histograms(node_paths):
        return {0: kernel.histograms(block, progress, node_paths[0], IS_NUMERIC)}

    monkeypatch.setattr(kernel, "_summed", make_spy("sum", kernel._summed))
    monkeypatch.setattr(
        kernel.TreeGrower, "_measure", make_spy("measure", kernel.TreeGrower._measure)
    )
    grower = kernel.TreeGrower(
        IS_NUMERIC, 1.0, max_depth=5, max_leaves=32, min_leaf_rows=20, l2=0.0
    )
    trees = kernel.grow_trees_batched(
        {0: grower.grow(progress.root)}, compute_histograms
    )[0]
    assert (calls.count("sum"), calls.count("measure")) == (4, 5)
    (leaves,) = kernel.follow_splits(trees, block.bins, IS_NUMERIC)
    derivatives = (progress.derivatives.real, progress.derivatives.imag)
    leaf_values = np.divide(
        *(np.bincount(leaves, derivative) for derivative in derivatives)
    )
    assert len(leaf_values) > 10 and np.array_equal(
        trees["value"][0, : len(leaf_values)], leaf_values
    )
