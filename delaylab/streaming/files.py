"""Watch a landing folder and load each new flight CSV file exactly once.

Spark's file source skips some file names and fails on others, so the stream serves only as a
polling timer. On each trigger the executors list the folder, and only files missing from the load
log are opened. Files must arrive atomically, for example through a rename.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylab.operators.cleaning import (
    OUTCOME_KEPT,
    clean_parsed_flights,
    cleaning_outcome,
    parse_flights,
)
from delaylab.plans.build import flight_table
from delaylab.session import create_local_dataframe
from delaylab.sources import flight_csv
from delaylab.sources.files import Location
from delaylab.sources.inputs import require_location
from delaylab.sources.landed import read_body_lines
from delaylab.sources.outputs import Table
from delaylab.sources.scratch import materialize, scratch_scope
from delaylab.streaming.batches import Pace, start, compact_if_needed

_LOAD_LOG_SCHEMA = "file_path STRING, n_rows BIGINT, n_clean BIGINT, n_delayed BIGINT"


def watch_flight_files(
    spark: SparkSession, landing_dir: str, out_dir: str, trigger: Pace = Pace()
) -> StreamingQuery:
    """Append the clean rows of each new CSV file to ``clean``, and its counts to ``load_log``."""
    loader = _Loader(require_location(spark, landing_dir, "flight folder"), out_dir)
    timer_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start(
        timer_df, lambda _: loader.catch_up(trigger.files_per_batch), out_dir, trigger
    )


class _Loader:
    """Incremental file loader. A load commits when its rows are appended to ``clean``.

    Log entries are staged first, and their version is stored in the commit metadata of ``clean``,
    so the load log can be recovered after an interruption at any point.
    """

    def __init__(self, folder: Location, out_dir: str):
        spark, self._folder = folder.spark, folder
        self._clean = flight_table(spark, f"{out_dir}/clean")
        self._log = Table(spark, f"{out_dir}/load_log")
        self._staged = Table(spark, f"{out_dir}/staged_log")
        if not self._log.exists():
            self._log.replace(create_local_dataframe(spark, [], _LOAD_LOG_SCHEMA))

    def catch_up(self, files_per_load: int | None) -> None:
        self._finish_log()
        pending_df = flight_csv.list_flight_files(self._folder)
        while True:
            pending_df = materialize(
                pending_df.join(self._log.read(), "file_path", "left_anti")
            )
            n_pending = pending_df.count()
            if n_pending <= (files_per_load or n_pending):
                break
            self._load(pending_df.orderBy("file_path").limit(files_per_load))
        if n_pending:
            self._load(pending_df)

    def _load(self, files_df: DataFrame) -> None:
        with scratch_scope(files_df.sparkSession):
            lines_df = read_body_lines(
                flight_csv.read_file_layouts(files_df, self._folder).drop("header"),
                self._folder,
            )
            parsed_df = materialize(
                parse_flights(flight_csv.parse_raw_rows(lines_df), keep=["file_path"])
            )
            counts_df = files_df.select("file_path").join(
                _count_rows_per_file(parsed_df), "file_path", "left"
            )
            self._staged.replace(counts_df.fillna(0))
            self._clean.append(
                clean_parsed_flights(parsed_df, keep=["file_path"]),
                load=self._staged.version,
            )
        self._finish_log()
        for table in (self._clean, self._log):
            compact_if_needed(table)

    def _finish_log(self) -> None:
        load_id = self._clean.notes.get("load")
        if load_id != self._log.notes.get("load"):
            self._log.append(self._staged.read(), load=load_id)


def _count_rows_per_file(parsed_df: DataFrame) -> DataFrame:
    is_clean = cleaning_outcome() == OUTCOME_KEPT
    return parsed_df.groupBy("file_path").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_clean).alias("n_clean"),
        F.count_if(is_clean & (F.col("is_delayed") == 1)).alias("n_delayed"),
    )
