"""The build: raw flights in, the processed table with coordinates and weather out."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.errors import MissingInputError
from delaylab.functions.cells import as_date
from delaylab.functions.times import year_month
from delaylab.functions.weather import LEGS
from delaylab.operators.airports import (
    DEFAULT_COUNTRY,
    airport_lookup,
    build_feed_airport_lookup,
    with_coordinates,
)
from delaylab.operators.cleaning import (
    RAW_COLUMNS,
    clean_flights,
    count_cleaning_outcomes,
    get_rejected_flights,
)
from delaylab.operators.ordering import with_row_ids
from delaylab.operators.projection import deduplicate_names, quoted
from delaylab.operators.sampling import SEED, exact_sample, is_sampled
from delaylab.operators.weather import (
    AirportWeather,
    KeySample,
    airport_stations,
    get_required_keys,
)
from delaylab.session import run_in_parallel
from delaylab.sources.csv_tables import read_airports
from delaylab.sources.flight_csv import read_flight_folder, normalize_feed_columns
from delaylab.sources.inputs import AIRPORTS, STATION_DAILY, STATIONS, read_table
from delaylab.sources.outputs import Table, requires_sort_on_write
from delaylab.sources.scratch import materialize

log = logging.getLogger(__name__)

_OTHER_COLUMNS = "_other_columns"


@dataclass(frozen=True)
class Geography:
    """Paths to the airport list and, if weather is needed, to the stations and their readings."""

    airports: str
    stations: str | None = None
    readings: str | None = None
    country: str = DEFAULT_COUNTRY

    @classmethod
    def in_folder(cls, data_dir: str) -> Geography:
        return cls(
            *(table.path_in(data_dir) for table in (AIRPORTS, STATIONS, STATION_DAILY))
        )

    def by_feed_code(self, spark: SparkSession) -> DataFrame:
        return build_feed_airport_lookup(
            read_airports(spark, self.airports), self.country
        )

    def airport_stations(
        self, spark: SparkSession, lookup: DataFrame | None = None
    ) -> DataFrame:
        """Find the nearest station for each airport in ``lookup`` (default: ``by_feed_code``)."""
        if not (self.stations and self.readings):
            raise MissingInputError(
                "Weather needs the locations of stations and their readings"
            )
        lookup = self.by_feed_code(spark) if lookup is None else lookup
        return airport_stations(lookup, STATIONS.read(spark, self.stations))

    def weather(
        self, spark: SparkSession, lookup: DataFrame | None = None
    ) -> AirportWeather:
        """Build the weather lookups for the airports returned by ``airport_stations``."""
        airports = self.airport_stations(spark, lookup)
        return AirportWeather.prepare(
            airports, STATION_DAILY.read(spark, self.readings)
        )


@dataclass(frozen=True)
class BuildOptions:
    """Build settings. Defaults to a full build; set limits for small, reproducible experiments."""

    weather_legs: Sequence[str] = LEGS
    max_rows: int | None = None
    max_weather_keys: int | None = None
    seed: int = SEED
    # Whether to pass non-required input columns through unchanged.
    keep_other_columns: bool = False


@dataclass(frozen=True)
class BuildResult:
    """The processed table as stored."""

    path: str
    rows: DataFrame
    n_rows: int
    n_columns: int


def flight_table(spark: SparkSession, path: str) -> Table:
    """Return a flight table partitioned by the year and month of the flight date."""
    return Table(spark, path, partition=year_month(F.col("fl_date")))


def processed_path(out_dir: str) -> str:
    return f"{out_dir}/processed"


def publish_airport_lookup(
    spark: SparkSession,
    airports_path: str,
    out_path: str,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Overwrite the lookup table that maps airport codes to coordinates."""
    lookup = airport_lookup(read_airports(spark, airports_path), country)
    return Table(spark, out_path).replace(lookup)


def ingest_files(spark: SparkSession, landing_dir: str, raw_path: str) -> DataFrame:
    """Overwrite the raw table with the CSV rows in ``landing_dir``, each with a ``row_id``."""
    return Table(spark, raw_path).replace(read_flight_folder(spark, landing_dir))


def quarantine_and_count_rows(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine the rows rejected by cleaning, and count all rows by delivery and outcome."""
    quarantined = Table(raw.sparkSession, quarantine_path).replace(
        get_rejected_flights(raw)
    )
    return count_cleaning_outcomes(raw, quarantined)


def build_from_table(
    spark: SparkSession,
    flights_path: str,
    sources: Geography,
    out_dir: str,
    options: BuildOptions = BuildOptions(),
) -> BuildResult:
    """Write ``processed`` and one ``weather_LEG`` cache per leg under ``out_dir``."""
    raw = read_table(spark, flights_path, "flight table")
    return build_from_rows(raw, sources, out_dir, options)


def build_from_rows(
    raw: DataFrame,
    sources: Geography,
    out_dir: str,
    options: BuildOptions = BuildOptions(),
) -> BuildResult:
    """Like ``build_from_table``, but from a DataFrame. Accepts any of the feeds' column aliases."""
    raw = with_row_ids(normalize_feed_columns(raw))
    other_cols = [name for name in raw.columns if name not in ("row_id", *RAW_COLUMNS)]
    keep_cols = ["row_id"]
    if options.keep_other_columns and other_cols:
        raw, keep_cols = raw.withColumn(
            _OTHER_COLUMNS, F.struct(*map(quoted, other_cols))
        ), [*keep_cols, _OTHER_COLUMNS]
    return _build(raw, keep_cols, sources, out_dir, options)


def build_from_files(
    spark: SparkSession,
    landing_dir: str,
    sources: Geography,
    out_dir: str,
    options: BuildOptions = BuildOptions(),
) -> BuildResult:
    """Like ``build_from_table``, but first ingest a directory of CSV files into ``raw``."""
    # Fail fast on a missing airport list, before running the ingest.
    sources.by_feed_code(spark)
    raw = ingest_files(spark, landing_dir, f"{out_dir}/raw")
    return _build(raw, ["row_id", "file_path"], sources, out_dir, options)


def write_weather_caches(
    keys: DataFrame, weather: AirportWeather, out_dir: str, legs: Sequence[str] = LEGS
) -> DataFrame:
    """Overwrite each leg's cache with the weather for its ``keys``; return the caches' union."""
    spark = keys.sparkSession
    cache_rows = materialize(weather.cache_rows(keys))
    writes = [
        partial(
            Table(spark, f"{out_dir}/weather_{leg}").replace,
            cache_rows.filter(F.col("leg") == leg),
        )
        for leg in legs
    ]
    return reduce(DataFrame.union, run_in_parallel(spark, writes))


def build_marked_sample(
    spark: SparkSession,
    flights_path: str,
    sources: Geography,
    out_dir: str,
    options: BuildOptions,
) -> DataFrame:
    """Write a build sampled to the limits in ``options``, and return the full, unsampled build.

    ``in_sample`` flags the written rows, and ``LEG_key_drawn`` those whose weather key was sampled.
    """
    raw = with_row_ids(
        normalize_feed_columns(read_table(spark, flights_path, "flight table"))
    )
    weather = sources.weather(spark)
    legs = options.weather_legs
    flights = materialize(clean_flights(raw))
    in_sample = is_sampled(flights, options.max_rows, options.seed)
    key_sample = _build_key_sample(flights.filter(in_sample), options)
    _write_with_weather(
        flights.filter(in_sample),
        weather,
        out_dir,
        legs,
        key_sample,
        _needs_rebalance(raw),
    )
    flags = {"in_sample": in_sample}
    for leg in legs:
        is_key_sampled = (
            key_sample.has(leg, F.col(leg), F.col("fl_date")) if key_sample else True
        )
        flags[f"{leg}_key_drawn"] = in_sample & is_key_sampled
    return weather.enrich(flights, legs).withColumns(flags)


def _build(
    raw: DataFrame,
    keep_cols: Sequence[str],
    sources: Geography,
    out_dir: str,
    options: BuildOptions,
) -> BuildResult:
    spark = raw.sparkSession
    legs = options.weather_legs
    flights = clean_flights(raw, keep_cols)
    if options.max_rows is not None:
        flights = materialize(exact_sample(flights, options.max_rows, options.seed))
    if not legs:
        enriched = with_coordinates(flights, sources.by_feed_code(spark))
        return _write(enriched, out_dir, _needs_rebalance(raw))
    weather = sources.weather(spark)
    key_sample = _build_key_sample(flights, options)
    return _write_with_weather(
        flights, weather, out_dir, legs, key_sample, _needs_rebalance(raw)
    )


def _needs_rebalance(raw: DataFrame) -> bool:
    """Return whether any input partition spans enough months to need a full sort on write."""
    task_dates = raw.select(
        F.spark_partition_id().alias("task"), F.col("fl_date").cast("string")
    )
    month = year_month(as_date(F.col("fl_date")))
    months_per_task = (
        task_dates.distinct().groupBy("task").agg(F.count_distinct(month).alias("n"))
    )
    (max_months,) = months_per_task.agg(F.max("n")).first()
    return requires_sort_on_write(raw.sparkSession, max_months or 0)


def _build_key_sample(flights: DataFrame, options: BuildOptions) -> KeySample | None:
    if options.max_weather_keys is None:
        return None
    return KeySample(
        flights, options.max_weather_keys, options.seed, options.weather_legs
    )


def _write_with_weather(
    flights: DataFrame,
    weather: AirportWeather,
    out_dir: str,
    legs: Sequence[str],
    key_sample: KeySample | None,
    rebalance: bool,
) -> BuildResult:
    result = _write(weather.enrich(flights, legs, key_sample), out_dir, rebalance)
    # Read the keys from the written table so the raw input is parsed only once.
    keys = key_sample.keys if key_sample else get_required_keys(result.rows, legs)
    write_weather_caches(keys, weather, out_dir, legs)
    return result


def _write(processed: DataFrame, out_dir: str, rebalance: bool) -> BuildResult:
    if _OTHER_COLUMNS in processed.columns:
        base_cols = processed.drop(_OTHER_COLUMNS).columns
        flattened = processed.select(*base_cols, f"{_OTHER_COLUMNS}.*")
        processed = flattened.toDF(*deduplicate_names(flattened.columns))
    table = flight_table(processed.sparkSession, processed_path(out_dir))
    rows = table.replace(processed, rebalance=rebalance)
    result = BuildResult(processed_path(out_dir), rows, rows.count(), len(rows.columns))
    log.info(
        "Wrote %d rows and %d columns to %s",
        result.n_rows,
        result.n_columns,
        table.location(),
    )
    return result
