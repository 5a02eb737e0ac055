"""Test that tree models avoid redundant computation, using synthetic data."""

from contextlib import closing

import numpy as np

from delaylab.models import boosting_passes
from delaylab.models import histogram_trees as kernel
from delaylab.models.boosting_passes import DistributedBlocks, binned_blocks
from delaylab.sources.scratch import ship_code
from tests import test_models
from tests.samples import collect_sorted_tuples
from tests.test_boosting_sums import make_random_trees

processed = test_models.processed
experiment = test_models.experiment


def test_margins_resume_from_last_checkpoint_and_stay_exact(spark, monkeypatch):
    ship_code(spark)
    applied_counts = []
    is_numeric = np.array([True, False])
    trees = make_random_trees(13, n_columns=2)

    def spy_advance(
        passes, start, n_values, new_trees, advance=DistributedBlocks._advance
    ):
        applied_counts.append(len(new_trees[0]))
        advance(passes, start, n_values, new_trees)

    monkeypatch.setattr(DistributedBlocks, "_advance", spy_advance)
    monkeypatch.setattr(boosting_passes, "_TREES_PER_LINEAGE", 3)
    encoded_df = spark.range(500, numPartitions=2).selectExpr(
        "array(double(id % 13)) AS numeric_values",
        "array(int(id % 5)) AS slots",
        "int(id % 2) AS is_delayed",
        "false AS set_aside",
    )
    ids, margins = np.arange(500), np.zeros(500)
    full_block = kernel.Block(
        np.uint8([ids % 13, ids % 5]), np.uint8(ids % 2), [1.0, 1.0], 500
    )
    blocks = binned_blocks(
        encoded_df, [list(map(float, range(12)))], full_block.class_weights
    )
    try:
        with closing(DistributedBlocks(blocks, is_numeric, [0])) as passes:
            for tree in np.split(trees, len(trees)):
                leaves = kernel.follow_splits(tree, full_block.bins, is_numeric)
                margins = kernel.add_tree_margins(margins, tree, leaves)
                actual = passes.add({0: tree})[0].root
                assert np.array_equal(
                    actual, kernel.BlockProgress.at(full_block, margins).root
                )
    finally:
        blocks.unpersist()
    assert applied_counts == [0, 1, 1, 3, 1, 1, 3, 1, 1, 9, 1, 1, 3, 1]
