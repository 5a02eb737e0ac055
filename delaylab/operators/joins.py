"""Skew-resistant joins for data with hot keys, such as hub airports."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.operators.ordering import with_running_aggregate
from delaylab.session import estimate_size_bytes

# Join keys are counted in hash buckets to bound the histogram collected to the driver.
_KEY_BUCKETS = 1 << 14
_MAX_TASKS = 1 << 10
# Salted keys are hash-partitioned, so balancing the load takes several salts per task.
_SALTS_PER_TASK = 4
# Size estimates reflect compressed files; the decoded rows are several times larger.
_SIZE_EXPANSION_FACTOR = 4


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table fits the session's broadcast threshold, with a safety margin."""
    return _SIZE_EXPANSION_FACTOR * estimate_size_bytes(
        table
    ) <= _get_broadcast_threshold(table)


def _get_broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def with_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: dict[str, Column],
    output_col: str,
    salt_by: Column,
) -> DataFrame:
    """Left-join ``table``, adding the match as the struct ``output_col`` (null if unmatched).

    ``on`` maps the table's key columns, which must form a unique key, to expressions on ``rows``.
    A small table is broadcast to avoid shuffling ``rows``. Otherwise the join keys in ``rows`` are
    counted first, and hot keys are salted using ``salt_by``, which must vary within each key.
    Only the lookup rows in hot key buckets are replicated.
    """
    keys = [f"_{output_col}_{key}" for key in on]
    lookup_struct = F.struct(*(column for column in table.columns if column not in on))
    left = rows.withColumns(dict(zip(keys, on.values(), strict=True)))
    right = table.select(*on, lookup_struct).toDF(*keys, output_col)
    # Spark auto-broadcasts up to its threshold, so counting keys there would be a wasted scan.
    if fits_broadcast(table) or estimate_size_bytes(right) <= _get_broadcast_threshold(
        table
    ):
        return left.join(F.broadcast(right), keys, "left").drop(*keys)
    cast_keys = (F.col(key).try_cast(right.schema[key].dataType) for key in keys)
    bucket = F.pmod(F.xxhash64(*cast_keys), F.lit(_KEY_BUCKETS))
    if salt_counts := _salts_of_hot_buckets(left, bucket):
        salt_map = F.map_from_arrays(
            F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
        )
        n_salts = F.coalesce(F.try_element_at(salt_map, bucket.cast("int")), F.lit(1))
        keys.append("_salt")
        left = left.withColumn("_salt", F.pmod(F.hash(salt_by), n_salts))
        right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return left.join(right, keys, "left").drop(*keys)


def _salts_of_hot_buckets(rows: DataFrame, bucket: Column) -> dict[int, int]:
    """Return the salt count for each bucket that exceeds the average number of rows per task.

    Streams cannot be counted up front and are not salted; micro-batch size bounds their task size.
    """
    if rows.isStreaming:
        return {}
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    n_tasks = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_TASKS
    )
    rows_per_task = max(sum(bucket_sizes.values()) / n_tasks, 1)
    hot_buckets = {
        key: size for key, size in bucket_sizes.items() if size > rows_per_task
    }
    return {
        key: math.ceil(_SALTS_PER_TASK * size / rows_per_task)
        for key, size in hot_buckets.items()
    }


def filter_to_key_range(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` to the min/max range of each column in ``keys`` for predicate pushdown."""
    key_ranges = keys.agg(
        *(
            F.array(F.min(name), F.max(name)).cast("array<string>")
            for name in keys.columns
        )
    )
    for field, bounds in zip(keys.schema, key_ranges.first(), strict=True):
        low, high = (F.lit(bound).cast(field.dataType) for bound in bounds)
        rows = rows.filter(F.col(field.name).between(low, high))
    return rows


def as_of_join(
    left: DataFrame, right: DataFrame, keys: list[str], time_col: str, value_col: str
) -> DataFrame:
    """Add the maximum ``value_col`` in ``right`` for each left row's keys as of its ``time_col``.

    Unions both inputs into one timeline and takes a running maximum, which avoids a many-to-many
    join on the keys.
    """
    timeline = right.select(
        *keys, time_col, value_col, F.lit(False).alias("_asks")
    ).unionByName(left.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    # Tiebreakers let a burst of left rows with the same timestamp span multiple partitions.
    tiebreakers = [name for name in left.columns if name not in (*keys, time_col)]
    filled = with_running_aggregate(
        timeline, keys, [time_col, "_asks", *tiebreakers], F.max, value_col
    )
    return filled.filter("_asks").select(
        *left.columns, F.col("running").alias(value_col)
    )
