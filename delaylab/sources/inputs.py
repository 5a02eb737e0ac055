"""Input tables with explicit schemas, for batch and streaming reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from delaylab.errors import MissingInputError, require_columns
from delaylab.sources.files import Location
from delaylab.sources.outputs import Table


@dataclass(frozen=True)
class InputTable:
    """An input table's name, schema and optional columns."""

    name: str
    schema: str
    optional: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    def check(self, columns: list[str]) -> None:
        required = [name for name in self.types if name not in self.optional]
        require_columns((name.lower() for name in columns), required, self.name)

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data folder that stores each input as ``NAME.parquet``."""
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read Parquet at ``path``; raise if the path or any required column is missing."""
        location = require_location(spark, path, self.name)
        self.check(spark.read.parquet(location.pattern).columns)
        return spark.read.schema(self.schema).parquet(location.pattern)

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files as they land in the folder ``path``, or replay a single file."""
        location = require_location(spark, path, self.name)
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if location.is_folder():
            return reader.parquet(location.pattern)
        # The file source accepts only folders and globs, so wrap the file name in a glob.
        parent, _, name = location.pattern.rpartition("/")
        return reader.parquet(f"{parent}/{{{name}}}")


def require_location(spark: SparkSession, path: str, description: str) -> Location:
    location = Location(spark, path)
    if not location.exists():
        raise MissingInputError(f"No {description} at {path}")
    return location


def read_table(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read a versioned table published by a job, or plain Parquet written by another tool."""
    location = require_location(spark, path, description)
    table = Table(spark, path)
    if location.is_folder() and (table.exists() or table.superseded_folders()):
        return table.read()
    return spark.read.parquet(location.pattern)


FLIGHTS = InputTable(
    "flights",
    """row_id BIGINT, fl_date STRING, op_carrier STRING, flight_number STRING, tail_num STRING,
    origin STRING, dest STRING, crs_dep_time STRING, dep_time STRING, arr_time STRING,
    arr_delay STRING, cancelled STRING, diverted STRING, distance STRING, source_file STRING,
    landed_at TIMESTAMP_NTZ""",
    optional=("flight_number", "tail_num", "dep_time", "arr_time"),
)
FLIGHT_FILES = InputTable(
    "flight_files", "file_path STRING, landed_at TIMESTAMP_NTZ, content STRING"
)
FLIGHT_ARCHIVES = InputTable(
    "flight_archives", "archive_name STRING, landed_at TIMESTAMP_NTZ, body BINARY"
)
AIRPORTS = InputTable(
    "airports",
    """airport_id BIGINT, airport_name STRING, latitude_deg DOUBLE, longitude_deg DOUBLE,
    iso_country STRING, iata_code STRING""",
    optional=("airport_name",),
)
STATIONS = InputTable("stations", "station_id STRING, lat DOUBLE, lon DOUBLE")
STATION_DAILY = InputTable(
    "station_daily",
    """reading_id BIGINT, station_id STRING, obs_date DATE, tmax DOUBLE, tmin DOUBLE,
    prcp DOUBLE, wspd DOUBLE, received_at TIMESTAMP_NTZ""",
)
ITINERARIES = InputTable(
    "itineraries",
    """request_id BIGINT, requested_at TIMESTAMP_NTZ, model_id STRING, origin STRING,
    dest STRING, carrier STRING, flight_date DATE, dep_time STRING, departure_scenario STRING,
    destination_scenario STRING""",
    optional=("model_id", "carrier", "departure_scenario", "destination_scenario"),
)
FORECASTS = InputTable(
    "forecasts",
    """forecast_id BIGINT, iata_code STRING, forecast_date DATE, fetched_at TIMESTAMP_NTZ,
    payload STRING""",
)
MODEL_TERMS = InputTable(
    "model_terms",
    """term_id BIGINT, term_name STRING, term_kind STRING, input_name STRING,
    categories ARRAY<STRING>, fill_value DOUBLE, center DOUBLE, spread DOUBLE, weight DOUBLE""",
)
MODEL_BUNDLES = InputTable(
    "model_bundles",
    """bundle_id BIGINT, run_id BIGINT, model_id STRING, has_model BOOLEAN,
    features_json STRING, metrics_json STRING, threshold_json STRING, importances_json STRING,
    selection_json STRING""",
)
PREDICTIONS = InputTable(
    "predictions",
    """prediction_id BIGINT, row_id BIGINT, bundle_id BIGINT, holdout STRING,
    probability DOUBLE, scored_at TIMESTAMP_NTZ""",
)
