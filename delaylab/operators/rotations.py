"""Delay propagation across the legs of an aircraft's daily rotation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from delaylab.functions.cells import MISSING_CODE, as_code
from delaylab.functions.times import whole_hour
from delaylab.operators.cleaning import clean_flights
from delaylab.operators.rates import delay_rates


def get_aircraft_legs(raw: DataFrame) -> DataFrame:
    """Return cleaned flights deduplicated by tail number, date and departure minute.

    Keeps the highest ``row_id`` and drops flights without a tail number. Duplicates are aggregated
    before the shuffle, and deduplication also caps each aircraft at 1,440 legs per day.
    """
    flights = clean_flights(raw, keep=["row_id", "tail_num"])
    leg = F.struct("row_id", "origin", "dest", "arr_delay", "is_delayed")
    return (
        flights.withColumn("tail_num", as_code(F.col("tail_num")))
        .filter(~F.col("tail_num").isin(MISSING_CODE, ""))
        .groupBy("tail_num", "fl_date", "dep_hour")
        .agg(F.max_by(leg, "row_id").alias("leg"))
        .select("tail_num", "fl_date", "dep_hour", "leg.*")
    )


def _aircraft_day_window() -> WindowSpec:
    return Window.partitionBy("tail_num", "fl_date").orderBy("dep_hour")


def delay_propagation_rates(legs: DataFrame) -> DataFrame:
    """Compute the delay rate by departure hour and status of the aircraft's prior leg that day."""
    prev_delayed = F.lag("is_delayed").over(_aircraft_day_window())
    prev_status = (
        F.when(prev_delayed == 1, "delayed")
        .when(prev_delayed == 0, "on_time")
        .otherwise("none")
    )
    labeled_legs = legs.withColumns(
        {"dep_h": whole_hour(F.col("dep_hour")), "previous_leg": prev_status}
    )
    return delay_rates(labeled_legs, "dep_h", "previous_leg").drop("n_delayed")


def find_delay_chains(legs: DataFrame) -> DataFrame:
    """Summarize each run of consecutive delayed legs, from first origin to last destination."""
    # Gaps and islands: legs in the same chain share the same running count of on-time legs.
    chain_id = F.sum(1 - F.col("is_delayed")).over(_aircraft_day_window())
    return (
        legs.withColumn("chain", chain_id)
        .filter(F.col("is_delayed") == 1)
        .groupBy("tail_num", "fl_date", "chain")
        .agg(
            F.min_by("row_id", "dep_hour").alias("first_row_id"),
            F.min_by("origin", "dep_hour").alias("first_origin"),
            F.max_by("dest", "dep_hour").alias("last_dest"),
            F.count("*").alias("n_legs"),
            F.sum("arr_delay").alias("total_minutes"),
        )
        .select(
            "first_row_id",
            "tail_num",
            "fl_date",
            "first_origin",
            "last_dest",
            "n_legs",
            "total_minutes",
        )
    )
