"""Incremental batch jobs. Each is idempotent and can be safely interrupted at any point.

A run reads and writes only the affected monthly partitions and commits atomically.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.functions.cells import finite_or_null
from delaylab.functions.times import year_month
from delaylab.functions.weather import FIELDS
from delaylab.operators.cleaning import OUTCOME_KEPT, clean_flights, cleaning_outcome
from delaylab.operators.joins import with_lookup, filter_to_key_range
from delaylab.operators.projection import repartition_small_table
from delaylab.operators.versions import (
    FLIGHT_KEY,
    parse_flight_versions,
    latest_versions,
)
from delaylab.operators.weather import WEATHER_KEY, AirportWeather, get_required_keys
from delaylab.plans.build import flight_table
from delaylab.session import create_local_dataframe
from delaylab.sources.outputs import TARGET_FILE_BYTES, Table
from delaylab.sources.scratch import materialize

log = logging.getLogger(__name__)

DELIVERY_KEY = ("source_file", "landed_at")


def delivery_log(table: Table) -> Table:
    """Return the delivery log. Entries are committed up to the table's last load ID, inclusive."""
    return Table(table.spark, f"{table.root}/_deliveries")


def get_last_load_id(table: Table) -> int:
    return table.notes.get("load", 0)


def stage_new_deliveries(raw: DataFrame, table: Table) -> DataFrame | None:
    """Return rows from deliveries not yet loaded into ``table``, or None if it is up to date.

    New deliveries are logged under the next load ID, which the caller then commits. If the load
    is never committed, the next run ignores and overwrites those entries. Only the two delivery
    key columns are read for previously loaded deliveries.
    """
    log_table = delivery_log(table)
    last_load_id = get_last_load_id(table)
    entries = raw.select(*DELIVERY_KEY, F.lit(last_load_id + 1).alias("load"))
    if log_table.exists():
        entries = entries.union(log_table.read().filter(F.col("load") <= last_load_id))
    deliveries = log_table.replace(
        entries.groupBy(*DELIVERY_KEY).agg(F.min("load").alias("load"))
    )
    new_deliveries = deliveries.filter(F.col("load") > last_load_id)
    if last_load_id and new_deliveries.isEmpty():
        return None
    candidates = repartition_small_table(
        filter_to_key_range(raw, new_deliveries.select(*DELIVERY_KEY))
    )
    join_keys = {name: F.col(name) for name in DELIVERY_KEY}
    joined = with_lookup(
        candidates, new_deliveries, join_keys, "delivery", F.col("row_id")
    )
    return joined.filter(F.col("delivery").isNotNull()).drop("delivery")


def load_deliveries(raw: DataFrame, path: str) -> DataFrame:
    """Clean the new deliveries in ``raw`` and append them to the table at ``path``."""
    table = flight_table(raw.sparkSession, path)
    if (new_rows := stage_new_deliveries(raw, table)) is not None:
        table.append(
            clean_flights(new_rows, keep=["row_id", *DELIVERY_KEY]),
            load=get_last_load_id(table) + 1,
        )
    return table.read()


def append_processed(raw: DataFrame, weather: AirportWeather, path: str) -> None:
    """Clean new deliveries, enrich them with weather and append them to the processed table."""
    table = flight_table(raw.sparkSession, path)
    if (new_rows := stage_new_deliveries(raw, table)) is not None:
        table.append(
            weather.enrich(clean_flights(new_rows)), load=get_last_load_id(table) + 1
        )


def compact_flights(
    spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a flight table; return monthly file counts and row counts read directly from Parquet."""
    table = flight_table(spark, path)
    counts_before = table.file_counts()
    table.compact(target_bytes)
    log.info("Compacted %s; its current rows are at %s", path, table.location())
    file_counts = create_local_dataframe(
        spark,
        [
            (label, counts_before[label], count)
            for label, count in table.file_counts().items()
        ],
        "label STRING, n_files_before BIGINT, n_files_after BIGINT",
    )
    flights = spark.read.parquet(table.location()) if counts_before else table.read()
    group_keys = (
        table.partition.alias("label"),
        F.year("fl_date").alias("year"),
        "month",
    )
    monthly_counts = flights.groupBy(*group_keys).agg(
        F.count("*").alias("n_flights"), F.sum("is_delayed").alias("n_delayed")
    )
    return monthly_counts.join(file_counts, "label").drop("label")


def summarise_loaded_months(flights: DataFrame) -> DataFrame:
    """Return flight, delay and source file counts and the latest landing time per flight month."""
    return flights.groupBy(F.year("fl_date").alias("year"), "month").agg(
        F.count("*").alias("n_flights"),
        F.sum("is_delayed").alias("n_delayed"),
        F.count_distinct("source_file").alias("n_files"),
        F.max("landed_at").alias("last_landed_at"),
    )


def merge_corrections(raw: DataFrame, out_dir: str) -> DataFrame:
    """Run ``merge_versions``; return each flight's latest row with delay, label and version count."""
    label = F.when(cleaning_outcome() == OUTCOME_KEPT, F.col("is_delayed")).alias(
        "is_delayed"
    )
    current = merge_versions(raw, out_dir).read()
    return current.select(*FLIGHT_KEY, "row_id", "arr_delay", label, "n_versions")


def merge_versions(raw: DataFrame, out_dir: str) -> Table:
    """Upsert new deliveries into ``current``, keeping each flight's latest version by ``landed_at``.

    Rows with an incomplete flight key go to ``quarantine`` unchanged. New rows are parsed only
    once. The quarantine table is written first, so it never lags behind ``current``.
    """
    spark = raw.sparkSession
    current = flight_table(spark, f"{out_dir}/current")
    quarantine = Table(spark, f"{out_dir}/quarantine")
    if (new_rows := stage_new_deliveries(raw, current)) is not None:
        parsed = parse_flight_versions(new_rows.withColumn("raw", F.struct("*")), "raw")
        parsed = materialize(
            parsed.withColumn("raw", F.when(~F.col("has_key"), F.col("raw")))
        )
        invalid_rows = stage_new_deliveries(
            parsed.filter(~F.col("has_key")).select("raw.*"), quarantine
        )
        if invalid_rows is not None:
            quarantine.append(invalid_rows, load=get_last_load_id(quarantine) + 1)
        changes = parsed.filter("has_key").drop("raw", "has_key")
        current.merge(changes, latest_versions, load=get_last_load_id(current) + 1)
    return current


def merge_readings(readings: DataFrame, path: str) -> DataFrame:
    """Upsert readings, keeping the most recently received one per station and date."""
    table = Table(readings.sparkSession, path, partition=year_month(F.col("obs_date")))
    values = {field: finite_or_null(F.col(field)) for field in FIELDS}
    table.merge(
        readings.withColumns(values | {"is_revised": F.lit(False)}),
        _get_latest_readings,
    )
    return table.read()


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    is_revised = F.bool_or("is_revised") | (F.min("reading_id") < F.max("reading_id"))
    merged = readings.groupBy("station_id", "obs_date").agg(
        F.max(F.struct("received_at", "reading_id", *FIELDS)).alias("latest"),
        is_revised.alias("is_revised"),
    )
    latest_columns = [
        f"latest.{name}" for name in ("reading_id", "received_at", *FIELDS)
    ]
    return merged.select("station_id", "obs_date", *latest_columns, "is_revised")


def backfill_weather_cache(
    flights: DataFrame, airports: DataFrame, station_daily: DataFrame, path: str
) -> DataFrame:
    """Backfill the uncached airport-date keys in ``flights`` that now have a reading.

    ``airports`` comes from ``airport_stations``. Missing keys are identified first so that only
    their readings are processed. The cache is append-only, and ``filled_in_run`` records the run
    that inserted each row.
    """
    cache = flight_table(flights.sparkSession, path)
    keys = materialize(get_required_keys(flights))
    run_id = cache.notes.get("run", 0) + 1
    if cache.exists():
        keys = materialize(
            keys.join(cache.read(cache.labels_of(keys)), list(WEATHER_KEY), "left_anti")
        )
    new_rows = AirportWeather.for_keys(airports, station_daily, keys).cache_rows(keys)
    cache.append(new_rows.withColumn("filled_in_run", F.lit(run_id)), run=run_id)
    return cache.read()
