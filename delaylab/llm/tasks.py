"""Run NumPy code over texts in chunks of bounded size.

Spark's Arrow batches may hold tens of megabytes of text, and processing a text takes many times
its size in memory. Batches are therefore kept small and split into chunks, so a task's memory
usage is proportional to one chunk, or to one text if that is larger than a chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from delaylab.operators.ordering import with_running_aggregate
from delaylab.sources.scratch import materialize, ship_code

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 2048

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20

Columns = dict[str, Sequence | np.ndarray | pa.Array]


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield slices of ``texts`` within both limits. An oversized text gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(texts):
        stop_by_bytes = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_bytes, "right")
        )
        stop = min(max(stop_by_bytes, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because each may be many megabytes."""
    for batch in batches:
        for i in range(len(batch)):
            yield from batch[i : i + 1].to_pylist()


def select_and_cast(df: DataFrame, **dtypes: str) -> DataFrame:
    """Select the named columns and cast them to the types that a task expects."""
    return df.select(
        *(F.col(name).cast(dtype).alias(name) for name, dtype in dtypes.items())
    )


def collect_in_blocks(
    df: DataFrame, row_size: Column, order_by: Sequence[Column | str], max_bytes: int
) -> Iterator[pa.Table]:
    """Collect rows for broadcast in one or more blocks, each at most a row over ``max_bytes``."""
    if (df.agg(F.sum(row_size)).first()[0] or 0) <= max_bytes:
        yield df.toArrow()
        return
    blocks = with_running_aggregate(
        df.withColumn("bytes", row_size), [], order_by, F.sum, "bytes"
    )
    block_col = F.floor((F.col("running") - F.col("bytes")) / max_bytes)
    blocks = materialize(blocks.select(*df.columns, block_col.alias("block")))
    for (block_id,) in blocks.select("block").distinct().collect():
        yield blocks.where(F.col("block") == block_id).drop("block").toArrow()


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add the columns that ``func`` computes from each chunk of texts, without a shuffle.

    Only the text column is sent to the Python workers.
    """
    _prepare_session(docs.sparkSession)
    fields = arrow_schema(schema)

    def compute_columns(texts: pa.Array) -> pa.Array:
        _release_freed_memory()
        parts = (
            func(texts[chunk])
            for chunk in iter_chunk_slices(texts, max_bytes, max_rows)
        )
        return pa.concat_arrays(
            [pa.record_batch(part, fields).to_struct_array() for part in parts]
        )

    # Mark the UDF nondeterministic so Catalyst does not duplicate it into filters on its result.
    udf = F.arrow_udf(compute_columns, StructType.fromDDL(schema)).asNondeterministic()
    struct_col = fields.names[0]
    return docs.withColumn(struct_col, udf(F.col("text").cast("string"))).withColumns(
        {name: F.col(struct_col)[name] for name in fields.names}
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's batches to zero or more output batches, given as dicts of columns."""
    _prepare_session(df.sparkSession)
    fields = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_freed_memory()
        for columns in func(batches):
            yield pa.record_batch(columns, fields)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
    sized_by: str = "text",
) -> DataFrame:
    """Map each chunk of rows to zero or more output batches."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch[sized_by], max_bytes):
                yield from func(batch[chunk])

    return map_batches(docs, process_partition, schema)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the code to executors and set the Arrow batch byte limit unless already configured."""
    ship_code(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _release_freed_memory() -> None:
    """Release unused memory, or reused workers would retain Arrow's and NumPy's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
