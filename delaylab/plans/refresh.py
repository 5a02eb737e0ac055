"""Keep the processed table current as flights are corrected and weather arrives or is revised."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.functions.cells import finite_or_null
from delaylab.functions.times import is_before, year_month
from delaylab.functions.weather import FIELDS, weather_columns
from delaylab.operators.cleaning import clean_parsed_flights
from delaylab.operators.joins import filter_to_key_range
from delaylab.operators.weather import AirportWeather, filter_to_airport_stations
from delaylab.plans.build import Geography, flight_table, processed_path
from delaylab.plans.incremental import merge_versions
from delaylab.sources.inputs import FLIGHTS, STATION_DAILY
from delaylab.sources.scratch import materialize


def refresh_processed(
    spark: SparkSession,
    flights_path: str,
    geo_sources: Geography,
    out_dir: str,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Refresh ``processed`` with the data received before ``cutoff``, or all data if it is None.

    The table holds the latest version of each flight, joined to the latest reading for each day.
    ``changed_in_run`` records the last run that inserted a row or updated its weather. Only monthly
    partitions with new flights or readings are recomputed, and only changed ones are overwritten.
    An interrupted run is invisible to readers. A repeated run is a no-op, as is one whose cutoff
    would exclude readings already in the table.
    """
    table = flight_table(spark, processed_path(out_dir))
    metadata = table.notes
    if cutoff and str(cutoff) <= max(metadata.get("readings", {}).values(), default=""):
        return table.read()
    airports = geo_sources.airport_stations(spark)
    raw = FLIGHTS.read(spark, flights_path).filter(is_before("landed_at", cutoff))
    readings = STATION_DAILY.read(spark, geo_sources.readings).filter(
        is_before("received_at", cutoff)
    )
    versions = merge_versions(raw, out_dir)
    fingerprints = {
        "flights": versions.stamps(),
        "readings": _get_monthly_fingerprints(readings),
    }
    diffs = (
        fingerprints[source].items() ^ metadata.get(source, {}).items()
        for source in fingerprints
    )
    stale_months = {month for diff in diffs for month, _ in diff}
    if not stale_months and metadata.get("cutoff") == str(cutoff):
        return table.read()

    run_id = metadata.get("run", 0) + 1
    flights = clean_parsed_flights(versions.read(stale_months))
    station_daily = filter_to_key_range(
        readings, flights.select(F.col("fl_date").alias("obs_date"))
    )
    station_daily = filter_to_airport_stations(
        station_daily.filter(year_month(F.col("obs_date")).isin(stale_months)), airports
    )
    weather = AirportWeather(airports, _get_latest_readings(station_daily))
    existing_months = stale_months & set(table.stamps())
    # New partitions have no stored rows to compare against, so skip the join and its shuffle.
    enriched = weather.enrich(
        clean_parsed_flights(versions.read(stale_months - existing_months))
    )
    enriched = enriched.withColumn("changed_in_run", F.lit(run_id))
    if existing_months:
        flights_to_refresh = clean_parsed_flights(versions.read(existing_months))
        enriched = enriched.unionByName(
            _reenrich_flights(
                flights_to_refresh, weather, table.read(existing_months), run_id
            )
        )

    def get_changed_months(written: DataFrame) -> set[str]:
        """Find changed months by row count. Earlier-run rows are never new, so deletes show too."""
        counts_before = (
            _count_changes_per_month(table.read(existing_months), run_id)
            if existing_months
            else set()
        )
        return {
            month
            for month, *_ in counts_before ^ _count_changes_per_month(written, run_id)
        }

    table.revise(
        enriched, get_changed_months, run=run_id, cutoff=str(cutoff), **fingerprints
    )
    return table.read()


def _get_monthly_fingerprints(readings: DataFrame) -> dict[str, str]:
    """Return a fingerprint per month, built from its latest ``received_at`` and row count."""
    fingerprint = F.concat_ws(" of ", F.max("received_at"), F.count("*"))
    monthly = readings.groupBy(F.trunc("obs_date", "month").alias("month")).agg(
        fingerprint.alias("stamp")
    )
    return dict(monthly.select(year_month(F.col("month")), "stamp").collect())


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    values = F.struct(*(finite_or_null(F.col(field)).alias(field) for field in FIELDS))
    latest_values = F.max_by(values, F.struct("received_at", "reading_id")).alias(
        "newest"
    )
    latest_readings = readings.groupBy("station_id", "obs_date").agg(latest_values)
    return materialize(latest_readings.select("station_id", "obs_date", "newest.*"))


def _reenrich_flights(
    flights: DataFrame, weather: AirportWeather, stored: DataFrame, run_id: int
) -> DataFrame:
    """Rejoin weather, keeping ``changed_in_run`` if it is unchanged. Other columns are immutable."""
    weather_values = F.array(*weather_columns())
    previous = stored.select("row_id", weather_values, "changed_in_run").toDF(
        "row_id", "as_stored", "run"
    )
    enriched = weather.enrich(flights.join(previous, "row_id", "left"))
    changed_in_run = F.when(
        weather_values == F.col("as_stored"), F.col("run")
    ).otherwise(run_id)
    return enriched.withColumn("changed_in_run", changed_in_run).drop(
        "as_stored", "run"
    )


def _count_changes_per_month(
    flights: DataFrame, run_id: int
) -> set[tuple[str, bool, int]]:
    """Count the rows changed and left unchanged by ``run_id`` in each month."""
    month = F.trunc("fl_date", "month")
    is_changed = F.col("changed_in_run") == run_id
    counts = flights.groupBy(
        month.alias("month"), is_changed.alias("is_changed")
    ).count()
    return set(
        counts.select(year_month(F.col("month")), "is_changed", "count").collect()
    )
