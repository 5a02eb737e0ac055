"""Distributed row numbering and running aggregates for groups of any size.

A window function sends a whole group to one task. These operators instead range-partition the
rows, process each partition locally, and combine the results using one offset per partition.
Spark samples to choose the range boundaries, so partitions are materialized to keep them stable.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylab.session import create_local_dataframe
from delaylab.sources.scratch import materialize

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1
_ROWS_PER_SLICE = 250_000


def with_position(
    rows: DataFrame,
    order: Sequence[Column | str],
    n_rows: int = 0,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, a global 1-based row number. ``order`` must have no ties.

    Passing ``n_rows`` bounds the rows sorted per task, even if the session has few shuffle
    partitions. Columns in ``drop`` are used only for sorting and are not materialized.
    """
    n_partitions = math.ceil(n_rows / _ROWS_PER_SLICE)
    if n_partitions > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        partitioned = rows.repartitionByRange(n_partitions, *order)
    else:
        partitioned = rows.repartitionByRange(*order)
    ordered = partitioned.sortWithinPartitions(*order).drop(*drop)
    indexed = materialize(
        ordered.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_row": F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
            }
        )
    )
    # Safe to collect: one row per shuffle partition, regardless of table size.
    partition_sizes = dict(sorted(indexed.groupBy("_slice").count().collect()))
    offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=1), strict=False
    )
    return (
        indexed.join(
            create_local_dataframe(
                rows.sparkSession, offsets, "_slice INT, _start BIGINT"
            ),
            "_slice",
        )
        .withColumn("position", F.col("_start") + F.col("_row"))
        .drop("_slice", "_start", "_row")
    )


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a deterministic ``row_id`` based only on row values, unless the column already exists."""
    if "row_id" in rows.columns:
        return rows
    # Duplicate rows may swap IDs. The tiebreaker only serves to spread them across partitions.
    keyed = rows.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("tie")
    )
    numbered = with_position(materialize(keyed), ["row", "tie"])
    return numbered.select(F.col("position").alias("row_id"), "row.*")


def with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[str], Column],
    value_col: str,
) -> DataFrame:
    """Add each group's cumulative (``running``) and overall (``total``) ``value_col`` aggregates.

    ``agg_func`` must be able to merge its own partial results, as sum, min and max can.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_rows = (
        partitioned.groupBy(*keys, "_slice")
        .agg(agg_func(value_col).alias(value_col))
        .select(
            *keys,
            "_slice",
            agg_func(value_col).over(preceding_window).alias(value_col),
            agg_func(value_col).over(total_window).alias("total"),
            F.lit(False).alias("_own"),
        )
    )
    # In each partition, a group starts with a seed row aggregating its preceding partitions.
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_own", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.withColumn("_own", F.lit(True))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                "running": agg_func(value_col).over(running_window),
                "total": F.first("total").over(running_window),
            }
        )
        .filter("_own")
        .drop("_slice", "_own")
    )
