"""Queries that transform landed files and raw rows into the processed flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylab.operators import cleaning
from delaylab.plans import build
from delaylab.queries import tables
from delaylab.queries.features import FLIGHT_SAMPLE_SIZE
from delaylab.queries.places import WEATHER_KEY_SAMPLE_SIZE
from delaylab.sources import flight_csv
from delaylab.sources.csv_tables import export_csv, read_export
from delaylab.sources.inputs import FLIGHT_FILES, FLIGHTS, read_table

SAMPLE_BUILD_OPTIONS = build.BuildOptions(
    max_rows=FLIGHT_SAMPLE_SIZE, max_weather_keys=WEATHER_KEY_SAMPLE_SIZE
)
EXPORT_COLUMNS = (
    "row_id",
    "dep_hour",
    "month",
    "day_of_week",
    "distance",
    "op_carrier",
    "is_delayed",
    "w_tmax",
    "w_prcp",
    "dw_tmax",
)


def normalize_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the header fields of each landed flight file to normalized column names."""
    files = FLIGHT_FILES.load(spark, data_dir)
    return flight_csv.header_mapping(flight_csv.extract_headers(files))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed file as skipped, empty, complete or missing required columns."""
    files = FLIGHT_FILES.load(spark, data_dir)
    return flight_csv.audit_headers(flight_csv.extract_headers(files))


def parse_flight_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and label every raw row, retaining cancelled and malformed rows for analysis."""
    return cleaning.parse_flights(FLIGHTS.load(spark, data_dir))


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, operated flights with their delay label and time features."""
    return tables.clean(spark, data_dir)


def cleaning_funnel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected rows; count the rows kept and those rejected by each rule per delivery."""
    quarantine_path = f"{tables.resolve_output_dir(spark, out_dir)}/quarantine"
    return build.quarantine_and_count_rows(
        FLIGHTS.load(spark, data_dir), quarantine_path
    )


def flights_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw rows by flight date, with unparseable dates last."""
    return cleaning.rank_by_time(
        read_table(spark, FLIGHTS.path_in(data_dir), "flight table")
    )


def build_processed_flights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return all clean flights with origin and destination coordinates and weather."""
    flights_path = FLIGHTS.path_in(data_dir)
    geo_sources = build.Geography.in_folder(data_dir)
    return build.build_from_table(
        spark, flights_path, geo_sources, tables.resolve_output_dir(spark, out_dir)
    ).rows


def build_sampled_flights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: build.BuildOptions = SAMPLE_BUILD_OPTIONS,
) -> DataFrame:
    """Write a small, seeded sample for experiments; return all flights with sampling flags."""
    flights_path = FLIGHTS.path_in(data_dir)
    geo_sources = build.Geography.in_folder(data_dir)
    out_dir = tables.resolve_output_dir(spark, out_dir)
    return build.build_marked_sample(spark, flights_path, geo_sources, out_dir, options)


def export_processed_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the flights with origin weather as gzip CSV; read back ``EXPORT_COLUMNS``."""
    path = f"{tables.resolve_output_dir(spark, out_dir)}/export"
    export_csv(tables.processed(spark, data_dir, ["origin"]), path)
    return read_export(spark, path, EXPORT_COLUMNS)
