"""Read flight CSV files whose headers differ from file to file.

Spark's CSV reader maps cells by position, which misaligns columns when a folder mixes layouts.
Files are read as plain lines instead, which still splits a large file across many tasks. Each
file's header is parsed once, and its column positions are used to select the cells of every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.errors import MissingInputError, require_columns
from delaylab.functions.cells import trim_whitespace, nullify_null_tokens
from delaylab.operators.cleaning import RAW_COLUMNS
from delaylab.operators.ordering import with_running_aggregate
from delaylab.operators.projection import deduplicate_names, repartition_small_table
from delaylab.session import create_local_dataframe
from delaylab.sources.files import Location
from delaylab.sources.inputs import require_location
from delaylab.sources.landed import (
    BLOCK_BYTES,
    read_body_lines,
    list_files,
    with_header,
)
from delaylab.sources.scratch import materialize

REQUIRED_HEADERS = [name.upper() for name in RAW_COLUMNS]
# Lowercase aliases that feeds use for the required headers, in order of precedence.
HEADER_ALIASES = {
    "flightdate": "FL_DATE",
    "reporting_airline": "OP_CARRIER",
    "iata_code_reporting_airline": "OP_CARRIER",
    "iata_code_marketing_airline": "OP_CARRIER",
    "crsdeptime": "CRS_DEP_TIME",
    "arrdelay": "ARR_DELAY",
    "origin": "ORIGIN",
    "dest": "DEST",
    "cancelled": "CANCELLED",
    "diverted": "DIVERTED",
    "distance": "DISTANCE",
}

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_CELL_PATTERN = r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'


def is_flight_file(path: Column) -> Column:
    """Return whether a path ends in ``.csv`` and is not a readme file."""
    return path.endswith(".csv") & ~path.rlike(r"(?i)(?:^|/)readme[^/]*\z")


def _split_cells(line: Column) -> Column:
    """Split a CSV line into cells, preserving their quotes."""
    quote_aware = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ","))


def _unquote(cell: Column) -> Column:
    inner = F.regexp_replace(cell, r'(?s)^"(.*)"', "$1")
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def canonical_names(raw_names: Column) -> Column:
    """Normalize whitespace in an array of header names and apply the aliases.

    An alias renames only its leftmost match, and only if no column already has the canonical name.
    """

    def apply_alias(names: Column, rule: Column) -> Column:
        match_index = (
            F.array_position(F.transform(names, lambda name: F.lower(name)), rule[0])
            - 1
        )
        is_name_available = ~F.array_contains(names, rule[1])
        return F.transform(
            names,
            lambda name, i: F.when(
                (F.lower(name) == rule[0]) & is_name_available & (i == match_index),
                rule[1],
            ).otherwise(name),
        )

    normalized_names = F.transform(
        raw_names,
        lambda name: F.regexp_replace(
            trim_whitespace(name), r"\p{IsWhite_Space}+", "_"
        ),
    )
    rules = F.array(*(F.lit(list(rule)) for rule in HEADER_ALIASES.items()))
    return F.aggregate(rules, normalized_names.cast("array<string>"), apply_alias)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename a DataFrame's columns using the same rules as for CSV headers."""
    header_df = create_local_dataframe(
        df.sparkSession, [[df.columns]], "names ARRAY<STRING>"
    )
    return df.toDF(*header_df.select(canonical_names(F.col("names"))).first()[0])


def normalize_feed_columns(df: DataFrame) -> DataFrame:
    """Apply ``normalize_columns``, lowercase the ID and required columns, and deduplicate names.

    Required columns are matched case-insensitively, but the canonical spelling takes precedence.
    """
    names = normalize_columns(df).columns
    known_names = ("row_id", *RAW_COLUMNS)
    priority_order = sorted(
        range(len(names)), key=lambda i: names[i] not in REQUIRED_HEADERS
    )
    target_names = [
        names[i].lower() if names[i].lower() in known_names else names[i]
        for i in priority_order
    ]
    name_by_index = dict(
        zip(priority_order, deduplicate_names(target_names), strict=True)
    )
    return df.toDF(*(name_by_index[i] for i in range(len(names))))


def _drop_empty_lines(lines_df: DataFrame) -> DataFrame:
    line = F.col("line")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return lines_df.filter(~line.isin("", "\r")).withColumn("line", stripped_line)


def extract_headers(files_df: DataFrame) -> DataFrame:
    """Return each file's ``file_path`` and the ``header`` extracted from its ``content`` column."""
    header_pattern = rf"\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]*?)\r?(?:\n|\z)"
    header = F.nullif(F.regexp_extract("content", header_pattern, 1), F.lit(""))
    return repartition_small_table(files_df).select("file_path", header.alias("header"))


def parse_header_cells(header: Column) -> Column:
    return F.transform(_split_cells(header), _unquote)


def _column_names() -> Column:
    return canonical_names(parse_header_cells(F.col("header")))


def header_mapping(headers_df: DataFrame) -> DataFrame:
    """Map each raw header name in each flight file to its normalized column name."""
    name_pairs = F.arrays_zip(
        parse_header_cells(F.col("header")).alias("raw"), _column_names().alias("given")
    )
    return (
        headers_df.filter(is_flight_file(F.col("file_path")))
        .select("file_path", F.posexplode(name_pairs).alias("place", "pair"))
        .select(
            "file_path",
            (F.col("place") + 1).alias("position"),
            F.col("pair.raw").alias("raw_name"),
            F.col("pair.given").alias("column_name"),
        )
    )


def audit_headers(headers_df: DataFrame) -> DataFrame:
    """Classify each file as skipped, empty, complete or incomplete (missing required columns)."""
    is_flight = is_flight_file(F.col("file_path"))
    required = F.lit(REQUIRED_HEADERS)
    missing = F.when(
        is_flight, F.coalesce(F.array_except(required, _column_names()), required)
    )
    status = (
        F.when(~is_flight, "skipped")
        .when(F.col("header").isNull(), "empty")
        .when(F.size("missing_columns") == 0, "complete")
        .otherwise("incomplete")
    )
    audited_df = headers_df.withColumn("missing_columns", missing)
    return audited_df.select("file_path", status.alias("status"), "missing_columns")


def audit_folder(spark: SparkSession, path: str) -> DataFrame:
    """Run ``audit_headers`` on the files in a landing folder. Skipped files are not opened."""
    folder = require_location(spark, path, "flight folder")
    is_flight = is_flight_file(F.col("file_path"))
    files_df = materialize(list_files(folder))
    headers_df = with_header(files_df.filter(is_flight), folder)
    return audit_headers(
        headers_df.unionByName(files_df.filter(~is_flight), allowMissingColumns=True)
    )


def list_flight_files(folder: Location) -> DataFrame:
    return list_files(folder).filter(is_flight_file(F.col("file_path")))


def read_file_layouts(files_df: DataFrame, folder: Location) -> DataFrame:
    """Return each file's body offset and the positions (``places``) of its required columns."""

    def find_required_positions(names: Column) -> Column:
        raw_positions = F.transform(
            F.lit(REQUIRED_HEADERS), lambda name: F.array_position(names, name)
        )
        return F.transform(raw_positions, lambda pos: F.when(pos > 0, pos.cast("int")))

    positions = F.transform(F.array(_column_names()), find_required_positions)[0]
    return materialize(with_header(files_df, folder).withColumn("places", positions))


def parse_raw_rows(lines_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse non-empty lines into untrimmed cells using each file's column positions (``places``)."""
    cells_df = _drop_empty_lines(lines_df).withColumn(
        "cells", _split_cells(F.col("line"))
    )
    raw_df = cells_df.select(
        *extra_columns,
        "file_path",
        *(
            _unquote(F.try_element_at("cells", F.col("places")[i])).alias(name)
            for i, name in enumerate(RAW_COLUMNS)
        ),
    )
    return raw_df.withColumns(
        {name: nullify_null_tokens(F.col(name)) for name in RAW_COLUMNS}
    )


def read_flight_folder(
    spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the raw rows of all flight files in a folder and its subfolders in a single pass.

    A line's ``row_id`` is the byte offset it would have if the files were concatenated in path
    order. It is unique, increases in read order and depends only on the files.
    Raises if no flight file has a header, or if a required column is missing from every file.
    """
    folder = require_location(spark, path, "flight folder")
    layouts_df = read_file_layouts(list_flight_files(folder), folder)
    count_exprs = [F.count(F.col("places")[i]) for i in range(len(REQUIRED_HEADERS))]
    n_files, *column_counts = layouts_df.agg(F.count("header"), *count_exprs).first()
    if not n_files:
        raise MissingInputError(f"No flight CSV file with a header under {path}")
    present = [
        name
        for name, count in zip(REQUIRED_HEADERS, column_counts, strict=True)
        if count
    ]
    require_columns(present, REQUIRED_HEADERS, f"Every flight file under {path}")
    offsets_df = with_running_aggregate(
        layouts_df.drop("header"), [], ["file_path"], F.sum, "n_bytes"
    )
    lines_df = read_body_lines(
        materialize(offsets_df.drop("total")), folder, block_bytes
    )
    return parse_raw_rows(
        lines_df,
        (F.col("running") - F.col("n_bytes") + F.col("offset")).alias("row_id"),
    )
