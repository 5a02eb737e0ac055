"""Shared test data and helpers. All flights, locations and readings are synthetic."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from delaylab.session import create_local_dataframe
from delaylab.sources.inputs import FLIGHTS, InputTable

# File names that Spark's built-in readers skip or fail on, plus one regular name.
EDGE_CASE_FILE_NAMES = [
    ".x.csv",
    "2024-01-12T06:00.csv",
    "_dir/deep/x.csv",
    "_x.csv",
    "ok.csv",
]

_DEFAULT_FLIGHT = {
    "fl_date": "2024-01-15",
    "op_carrier": "Q1",
    "flight_number": "7",
    "tail_num": "T1",
    "origin": "AAA",
    "dest": "BBB",
    "crs_dep_time": "930",
    "arr_delay": "0",
    "cancelled": "0",
    "diverted": "0",
    "distance": "500",
    "source_file": "january.csv",
    "landed_at": datetime(2024, 2, 12),
}


class Stopped(Exception):
    """Raised to simulate a killed job."""


def make_input_df(spark: SparkSession, table: InputTable, *rows: dict) -> DataFrame:
    """Create a DataFrame with the input table's schema, filling omitted columns with null."""
    return create_local_dataframe(
        spark, [[row.get(name) for name in table.types] for row in rows], table.schema
    )


def make_raw_flights(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one raw flight per override dict, using defaults for the remaining fields."""
    rows = (
        _DEFAULT_FLIGHT | {"row_id": row_id} | fields
        for row_id, fields in enumerate(overrides, start=1)
    )
    return make_input_df(spark, FLIGHTS, *rows)


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(x is not None, x) for x in row],
    )
