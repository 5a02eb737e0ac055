"""Streaming ingestion of forecast service responses."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylab.functions.times import year_month
from delaylab.operators.forecasts import (
    latest_forecasts,
    parse_forecasts,
    get_invalid_forecasts,
)
from delaylab.sources.inputs import FORECASTS
from delaylab.sources.outputs import Table
from delaylab.streaming.batches import Batch, Pace, start


def track_latest_forecasts(
    spark: SparkSession, forecasts_path: str, out_dir: str, trigger: Pace = Pace()
) -> StreamingQuery:
    """Upsert valid forecasts into ``latest`` by airport and date; append invalid ones to ``quarantine``."""
    latest_table = Table(
        spark, f"{out_dir}/latest", partition=year_month(F.col("forecast_date"))
    )
    quarantine_table = Table(spark, f"{out_dir}/quarantine")

    def process_batch(batch: Batch) -> None:
        batch.append(quarantine_table, get_invalid_forecasts(batch.rows))
        batch.merge(latest_table, parse_forecasts(batch.rows), latest_forecasts)

    forecast_stream = FORECASTS.stream(spark, forecasts_path, trigger.files_per_batch)
    return start(forecast_stream, process_batch, out_dir, trigger)
