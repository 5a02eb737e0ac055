"""Helpers for parsing and reshaping rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.functions.cells import finite_or_null
from delaylab.session import estimate_size_bytes

# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_REPARTITION_BYTES = 256 << 10


def repartition_small_table(rows: DataFrame) -> DataFrame:
    """Repartition a table that is too small for Spark to split but large enough to parse slowly.

    A few megabytes of Parquet can hold millions of strings. Large tables are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming:
        return rows
    max_repartition_bytes = parallelism * _MIN_SPLIT_BYTES // 2
    needs_repartition = (
        _MIN_REPARTITION_BYTES < estimate_size_bytes(rows) < max_repartition_bytes
    )
    return (
        rows.repartition(parallelism, quoted(rows.columns[0]))
        if needs_repartition
        else rows
    )


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    re-parse a value for every predicate on it. Using a generator blocks this predicate pushdown.
    """
    passthrough_cols = [name for name in rows.columns if name.lower() not in columns]
    parsed = rows.withColumns(columns)
    return parsed.select(
        *map(quoted, passthrough_cols), F.inline(F.array(F.struct(*columns)))
    )


def unpivot_features(
    rows: DataFrame, features: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot numeric columns into ``feature`` and ``value``, keeping missing values as null."""
    wide_df = rows.select(
        *id_cols,
        *(finite_or_null(F.col(name).cast("double")).alias(name) for name in features),
    )
    return wide_df.unpivot(
        wide_df.columns[: len(id_cols)], list(features), "feature", "value"
    )


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Make names unique by appending a numeric suffix to case-insensitive duplicates."""
    seen = {}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in seen
        )
        seen[unique_name.lower()] = unique_name
    return list(seen.values())


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
