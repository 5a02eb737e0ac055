"""CSV I/O for tables exchanged with other tools: the airport list and processed flights."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delaylab.errors import MissingInputError, require_columns
from delaylab.functions.cells import as_number
from delaylab.functions.weather import weather_columns
from delaylab.operators.ordering import with_position, with_row_ids
from delaylab.sources.files import Location
from delaylab.sources.flight_csv import parse_header_cells
from delaylab.sources.inputs import AIRPORTS, require_location, read_table
from delaylab.sources.outputs import VersionedOutput, Table
from delaylab.sources.scratch import materialize

# Data types of the non-string columns in the processed table.
PROCESSED_TYPES = {
    "row_id": "long",
    "fl_date": "date",
    **dict.fromkeys(["is_delayed", "month", "day_of_week"], "integer"),
    **dict.fromkeys(["arr_delay", "distance"], "double"),
    **dict.fromkeys(["dep_hour", "dep_hour_sin", "dep_hour_cos"], "double"),
    **dict.fromkeys(["origin_lat", "origin_lon", "dest_lat", "dest_lon"], "double"),
    **dict.fromkeys(weather_columns(), "double"),
}

_CSV_GLOB = "*.{csv,csv.gz}"
_DIALECT = {"header": "true", "escape": '"'}
_SCHEMA_FILE = "_schema.json"
# Limit file size because gzip is not splittable, so a single task reads each file.
_ROWS_PER_FILE = 250_000


def export_csv(rows: DataFrame, path: str) -> None:
    """Publish ``rows`` as gzip CSV with a header. Nulls are blank; empty strings are ``""``."""
    with VersionedOutput(rows.sparkSession, path).new_version() as version_dir:
        rows.write.options(**_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE).csv(
            str(version_dir),
            compression="gzip",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        (version_dir / _SCHEMA_FILE).write_json(rows.schema.jsonValue())


def read_export(
    spark: SparkSession, path: str, wanted: Sequence[str] | None = None
) -> DataFrame:
    """Read a CSV export with its saved schema. Missing ``wanted`` columns are ignored."""
    version_dir = VersionedOutput(spark, path).folder
    schema = StructType.fromJson((version_dir / _SCHEMA_FILE).read_json())
    df = _read_typed_csv(version_dir, schema, lineSep="\n")
    return df.select(*(name for name in wanted or schema.names if name in schema.names))


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read processed flights from a published table or export, or plain Parquet or CSV files."""
    location = require_location(spark, path, "processed table")
    table = Table(spark, path)
    if location.is_folder() and table.exists() and not table.holds_rows():
        location = table.folder
    if location.name.endswith((".csv", ".csv.gz")) or location.holds(_CSV_GLOB):
        return _read_processed_csv(location)
    return read_table(spark, path, "processed table")


def _read_processed_csv(location: Location) -> DataFrame:
    """Read CSVs with types assigned by column name, and materialize to avoid slow gzip rereads.

    Column order may differ between files; each distinct header requires a separate scan.
    """
    lines_df = location.spark.read.text(location.pattern, pathGlobFilter=_CSV_GLOB)
    column_names = parse_header_cells(F.lower("value"))
    is_header = F.lower("value").contains("is_delayed") & F.array_contains(
        column_names, "is_delayed"
    )
    file_headers_df = materialize(
        lines_df.filter(is_header)
        .select(
            "_metadata.file_path",
            column_names.alias("names"),
            F.monotonically_increasing_id(),
        )
        .toDF("_file", "names", "place")
        .groupBy("_file")
        .agg(F.min_by("names", "place").alias("names"))
    )

    def read_files_with_header(header: list[str]) -> DataFrame:
        schema = StructType()
        for name in header:
            schema.add(name, PROCESSED_TYPES.get(name, "string"))
        if len(headers) == 1:
            return _read_typed_csv(location, schema)
        df = _read_typed_csv(location, schema, "PERMISSIVE")
        matching_files_df = file_headers_df.filter(F.col("names") == F.lit(header))
        return df.join(
            matching_files_df,
            df.metadataColumn("_metadata").file_path == matching_files_df["_file"],
            "semi",
        )

    headers = sorted(
        header for (header,) in file_headers_df.select("names").distinct().collect()
    )
    if not headers:
        raise MissingInputError(f"No CSV file with the column is_delayed at {location}")
    dfs = map(read_files_with_header, headers)
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return materialize(with_row_ids(df))


def _read_typed_csv(
    location: Location, schema: StructType, mode: str = "FAILFAST", **options: str
) -> DataFrame:
    # Set nullValue to a sentinel that never occurs; otherwise Spark also reads "" as null.
    return location.spark.read.options(**_DIALECT).csv(
        location.pattern,
        schema,
        pathGlobFilter=_CSV_GLOB,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        mode=mode,
        **options,
    )


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """Read the global airport list from Parquet or CSV. For CSV, assign IDs in line order."""
    if not path.endswith((".csv", ".csv.gz")):
        return AIRPORTS.read(spark, path)
    raw_df = spark.read.options(**_DIALECT).csv(
        require_location(spark, path, "airport list").pattern
    )
    coordinate_cols = ("latitude_deg", "longitude_deg")
    code_cols = ("iso_country", "iata_code")
    require_columns(raw_df.columns, (*coordinate_cols, *code_cols), "The airport list")
    name_cols = [name for name in ("airport_name", "name") if name in raw_df.columns]
    typed_df = raw_df.select(
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "line_order"
        ),
        F.coalesce(*name_cols, F.lit(None).cast("string")).alias("airport_name"),
        *(as_number(F.col(name)).alias(name) for name in coordinate_cols),
        *code_cols,
    )
    numbered_df = with_position(typed_df, ["line_order"]).withColumnRenamed(
        "position", "airport_id"
    )
    return numbered_df.select(*AIRPORTS.types)
