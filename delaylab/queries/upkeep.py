"""Incremental batch and streaming jobs that update tables from a data directory.

Batch jobs load in multiple runs: first the data that landed before a cutoff, then the remainder.
Streaming jobs process all available data and stop. When rerun with the same ``out_dir``, every
job resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from delaylab.functions.times import is_before
from delaylab.operators.cleaning import clean_flights
from delaylab.plans import incremental
from delaylab.plans.build import Geography, processed_path
from delaylab.plans.refresh import refresh_processed
from delaylab.plans.score import RequestSources
from delaylab.queries import tables
from delaylab.sources.inputs import (
    FLIGHTS,
    FORECASTS,
    MODEL_TERMS,
    PREDICTIONS,
    STATION_DAILY,
)
from delaylab.sources.outputs import TARGET_FILE_BYTES, Table
from delaylab.streaming.flights import process_flights, track_daily_rates
from delaylab.streaming.forecasts import track_latest_forecasts
from delaylab.streaming.itineraries import answer_requests, count_request_outcomes
from delaylab.streaming.monitor import monitor_models

CUTOFF = datetime(2024, 6, 13)
# Cutoffs for jobs that load in three runs. The final run has no cutoff and reads all data.
CUTOFFS = (CUTOFF, datetime(2024, 7, 13), None)


def _await_and_read_table(
    spark: SparkSession, query: StreamingQuery, table_path: str
) -> DataFrame:
    query.awaitTermination()
    return Table(spark, table_path).read()


def load_monthly_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Load each delivery into the clean table exactly once and return a summary by flight month."""
    raw_df = FLIGHTS.load(spark, data_dir)
    path = f"{tables.resolve_output_dir(spark, out_dir)}/clean"
    incremental.load_deliveries(raw_df.filter(is_before("landed_at", cutoff)), path)
    return incremental.summarise_loaded_months(
        incremental.load_deliveries(raw_df, path)
    )


def upsert_flight_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Upsert re-sent and corrected rows and return the current version of each flight."""
    raw_df = FLIGHTS.load(spark, data_dir)
    out_dir = tables.resolve_output_dir(spark, out_dir)
    incremental.merge_corrections(
        raw_df.filter(is_before("landed_at", cutoff)), out_dir
    )
    return incremental.merge_corrections(raw_df, out_dir)


def upsert_weather_revisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Upsert late-arriving and revised readings and return the current one per station and day."""
    readings_df = STATION_DAILY.load(spark, data_dir)
    path = f"{tables.resolve_output_dir(spark, out_dir)}/readings"
    is_before_cutoff = is_before("received_at", cutoff)
    incremental.merge_readings(readings_df.filter(is_before_cutoff), path)
    return incremental.merge_readings(readings_df.filter(~is_before_cutoff), path)


def top_up_weather_cache(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Populate the weather cache as of ``cutoff``, backfill missing keys and return the cache."""
    raw_df = FLIGHTS.load(spark, data_dir)
    readings_df = STATION_DAILY.load(spark, data_dir)
    path = f"{tables.resolve_output_dir(spark, out_dir)}/weather_cache"
    airport_stations = Geography.in_folder(data_dir).airport_stations(spark)
    initial_flights_df = clean_flights(raw_df.filter(is_before("landed_at", cutoff)))
    initial_readings_df = readings_df.filter(is_before("received_at", cutoff))
    incremental.backfill_weather_cache(
        initial_flights_df, airport_stations, initial_readings_df, path
    )
    return incremental.backfill_weather_cache(
        clean_flights(raw_df), airport_stations, readings_df, path
    )


def refresh_current_flights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime | None] = CUTOFFS,
) -> DataFrame:
    """Refresh each flight to its latest version and weather, with the run that last changed it."""
    flights_path = FLIGHTS.path_in(data_dir)
    geo_sources = Geography.in_folder(data_dir)
    out_dir = tables.resolve_output_dir(spark, out_dir)
    for cutoff in cutoffs:
        refresh_processed(spark, flights_path, geo_sources, out_dir, cutoff)
    return Table(spark, processed_path(out_dir)).read()


def compact_processed_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime | None] = CUTOFFS,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append deliveries to the processed table and compact it; return its months and files."""
    raw_df = FLIGHTS.load(spark, data_dir)
    weather = tables.weather(spark, data_dir)
    path = processed_path(tables.resolve_output_dir(spark, out_dir))
    for cutoff in cutoffs:
        incremental.append_processed(
            raw_df.filter(is_before("landed_at", cutoff)), weather, path
        )
    return incremental.compact_flights(spark, path, target_bytes)


def stream_processed_flights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The processed table, appended to exactly once per flight row as the rows arrive."""
    out_dir = tables.resolve_output_dir(spark, out_dir)
    query = process_flights(
        spark, FLIGHTS.path_in(data_dir), Geography.in_folder(data_dir), out_dir
    )
    return _await_and_read_table(spark, query, processed_path(out_dir))


def stream_daily_delay_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track daily delay rates per airport, including rows that arrive months late."""
    out_dir = tables.resolve_output_dir(spark, out_dir)
    query = track_daily_rates(spark, FLIGHTS.path_in(data_dir), out_dir)
    return _await_and_read_table(spark, query, f"{out_dir}/daily_rates")


def stream_latest_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the latest valid forecast per airport and day."""
    out_dir = tables.resolve_output_dir(spark, out_dir)
    query = track_latest_forecasts(spark, FORECASTS.path_in(data_dir), out_dir)
    return _await_and_read_table(spark, query, f"{out_dir}/latest")


def stream_score_itineraries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one response per streamed request, with its score or its rejection reasons."""
    out_dir = tables.resolve_output_dir(spark, out_dir)
    query = answer_requests(
        spark,
        RequestSources.in_folder(data_dir),
        MODEL_TERMS.path_in(data_dir),
        out_dir,
    )
    return _await_and_read_table(spark, query, f"{out_dir}/answers").drop(
        "requested_at"
    )


def stream_request_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count streamed requests by day and validation outcome (passed, or each error type)."""
    out_dir = tables.resolve_output_dir(spark, out_dir)
    query = count_request_outcomes(spark, RequestSources.in_folder(data_dir), out_dir)
    return _await_and_read_table(spark, query, f"{out_dir}/outcomes")


def stream_model_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each model's weekly precision, recall and F1 from streamed predictions."""
    out_dir = tables.resolve_output_dir(spark, out_dir)
    query = monitor_models(
        spark, PREDICTIONS.path_in(data_dir), FLIGHTS.path_in(data_dir), out_dir
    )
    return _await_and_read_table(spark, query, f"{out_dir}/weekly")
