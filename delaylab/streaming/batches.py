"""Exactly-once micro-batch writes, even when Spark replays a batch after a restart.

These jobs set no watermark, because rows can arrive months late and must still be counted.
Deduplication state is therefore stored in tables, and a batch reads only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from delaylab.sources.outputs import Table
from delaylab.sources.scratch import materialize, scratch_scope

_APPENDS_PER_COMPACTION = 32


@dataclass(frozen=True)
class Pace:
    """Trigger settings. A stream processes available data and stops, unless ``every`` is set."""

    every: str | None = None
    files_per_batch: int | None = None


@dataclass(frozen=True)
class Batch:
    """A micro-batch with idempotent writes: each records the batch ID and is skipped on replay."""

    rows: DataFrame
    stream_id: str
    number: int

    def append(self, table: Table, rows: DataFrame) -> None:
        if self._is_new_to(table):
            table.append(rows, stream_id=self.stream_id, batch=self.number)
            compact_if_needed(table)

    def merge(
        self, table: Table, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        if self._is_new_to(table):
            table.merge(rows, combine, stream_id=self.stream_id, batch=self.number)

    def _is_new_to(self, table: Table) -> bool:
        metadata = table.notes
        if metadata.get("stream_id", self.stream_id) != self.stream_id:
            raise RuntimeError(
                f"Another stream wrote {table.root}; was the checkpoint lost?"
            )
        return metadata.get("batch", -1) < self.number


def start(
    stream_df: DataFrame, handler: Callable[[Batch], None], out_dir: str, trigger: Pace
) -> StreamingQuery:
    """Start a query that runs ``handler`` per micro-batch, checkpointing to ``out_dir/checkpoint``."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        # Spark stores the query ID in the checkpoint, so it is stable across restarts.
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            handler(Batch(rows, stream_id, batch_id))

    trigger_kwargs = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**trigger_kwargs)
        .foreachBatch(process_batch)
        .start()
    )


def compact_if_needed(table: Table) -> None:
    """Compact periodically, so the folder count scales with data volume rather than batch count."""
    if table.version % _APPENDS_PER_COMPACTION == 0:
        table.compact()


def filter_new_rows(rows: DataFrame, seen_table: Table, key: str) -> DataFrame:
    """Return rows whose ``key`` is not yet in ``seen_table``. Duplicates must share a partition."""
    if seen_table.exists():
        rows = rows.join(seen_table.read(seen_table.labels_of(rows)), key, "left_anti")
    return materialize(rows)
