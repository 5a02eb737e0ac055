"""Tests for passing cached blocks of synthetic binned rows to gradient boosting tasks."""

import pickle
from contextlib import closing

import numpy as np

from delaylab.models.boosting_passes import DistributedBlocks, binned_blocks
from delaylab.sources.scratch import ship_code


def test_large_blocks_are_cached_in_small_records_and_fully_aggregated(spark):
    ship_code(spark)
    df = spark.range(600_000, numPartitions=3).filter("id < 400000")
    encoded_df = df.selectExpr(
        "array(double(id % 4)) AS numeric_values",
        "array(int(id % 5)) AS slots",
        "int(id % 2) AS is_delayed",
        "false AS set_aside",
    )
    blocks = binned_blocks(encoded_df, [[0.0, 1.0, 2.0]], [1.0, 1.0])
    try:
        assert blocks.map(lambda record: len(pickle.dumps(record))).max() < 300_000
        with closing(
            DistributedBlocks(blocks, np.array([True, False]), [0])
        ) as distributed_blocks:
            (histogram,) = distributed_blocks.histograms({0: [((1, 3, True),)]})[0]
    finally:
        blocks.unpersist()
    assert histogram[:, 0, :4].tolist() == [
        [-10_000, 10_000] * 2,
        [5_000] * 4,
        [20_000] * 4,
    ]
