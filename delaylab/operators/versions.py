"""Deduplicate re-sent and corrected flight records, keeping the most recently landed version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.functions.cells import MISSING_CODE, as_code
from delaylab.operators.cleaning import parse_flights

FLIGHT_KEY = ("fl_date", "op_carrier", "flight_number", "origin")

_VERSION_ORDER = ("landed_at", "row_id")


def parse_flight_versions(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse raw rows, setting ``n_versions`` to 1 and flagging complete keys in ``has_key``."""
    has_key = F.col("fl_date").isNotNull()
    for key_col in FLIGHT_KEY[1:]:
        has_key &= ~F.col(key_col).isin(MISSING_CODE, "")
    return (
        parse_flights(raw, [*extra_cols, *_VERSION_ORDER, "flight_number"])
        .withColumn("flight_number", as_code(F.col("flight_number")))
        .withColumns({"n_versions": F.lit(1).cast("bigint"), "has_key": has_key})
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the full latest record for each flight, with its total version count.

    The output can be passed back in as input for incremental merges.
    """
    value_cols = [
        name for name in versions.columns if name not in (*FLIGHT_KEY, "n_versions")
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct(*_VERSION_ORDER)).alias("latest")
    # Repartition first: few flights have multiple versions, so sorting whole input splits for
    # map-side aggregation saves nothing.
    partitioned = versions.repartition(*FLIGHT_KEY)
    merged = partitioned.groupBy(*FLIGHT_KEY).agg(
        latest, F.sum("n_versions").alias("n_versions")
    )
    return merged.select(*FLIGHT_KEY, "latest.*", "n_versions")


def get_latest_flights(raw: DataFrame) -> DataFrame:
    """Return the latest version of each flight in ``raw``, dropping rows with incomplete keys."""
    return latest_versions(parse_flight_versions(raw).filter("has_key").drop("has_key"))
