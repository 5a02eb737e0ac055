"""Match each request to its most likely flight and that flight's outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.functions.weather import LEGS
from delaylab.operators.itineraries import UNKNOWN_CARRIER
from delaylab.operators.joins import as_of_join

_JOIN_KEYS = ["fl_date", *LEGS, "op_carrier"]


def match_requests_to_flights(trips: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the nearest flight's ``row_id``, ``gap_seconds`` and ``outcome`` per ``request_id``.

    Candidates are parsed ``flights`` with the same date, route and carrier; a trip without a
    carrier matches any carrier. The closest scheduled departure is selected, with ties broken by
    lowest ID. Backward and forward as-of joins avoid a many-to-many join of trips and flights.
    """
    requests = trips.withColumnRenamed("flight_date", "fl_date").select(
        "request_id", *_JOIN_KEYS, _departure_seconds().alias("wanted")
    )
    carriers = F.array_distinct(F.array(F.upper("op_carrier"), F.lit(UNKNOWN_CARRIER)))
    candidate_flights = (
        flights.filter(F.col("dep_hour").isNotNull())
        .withColumns({leg: F.upper(leg) for leg in LEGS})
        .withColumn("op_carrier", F.explode(carriers))
        .join(requests.select(*_JOIN_KEYS).distinct(), _JOIN_KEYS, "left_semi")
    )
    # Negating the times turns the backward as-of join into a forward one.
    direction = F.col("way")
    both_directions = F.explode(F.lit([1, -1]))
    sortable_flight = F.struct(
        "moment",
        F.bitwise_not("row_id").alias("rank"),
        "row_id",
        _flight_outcome().alias("outcome"),
    )
    matches = as_of_join(
        requests.withColumn("way", both_directions).withColumn(
            "moment", direction * F.col("wanted")
        ),
        candidate_flights.withColumn("way", both_directions)
        .withColumn("moment", direction * _departure_seconds())
        .withColumn("flight", sortable_flight),
        [*_JOIN_KEYS, "way"],
        "moment",
        "flight",
    )
    flight = F.col("flight")
    gap = direction * flight["moment"] - F.col("wanted")
    candidate = F.struct(
        F.abs(gap), "flight.row_id", gap.alias("gap_seconds"), "flight.outcome"
    )
    return (
        matches.groupBy("request_id")
        .agg(F.min(F.when(flight.isNotNull(), candidate)).alias("best"))
        .select("request_id", "best.row_id", "best.gap_seconds", "best.outcome")
        .fillna({"outcome": "no_flight"})
    )


def _departure_seconds() -> Column:
    return F.rint(F.col("dep_hour") * 3600).cast("int")


def _flight_outcome() -> Column:
    return (
        F.when(F.col("cancelled") != 0, "cancelled")
        .when(F.col("diverted") != 0, "diverted")
        .when(F.col("arr_delay").isNull(), "unknown")
        .when(F.col("is_delayed") == 1, "delayed")
        .otherwise("on_time")
    )
