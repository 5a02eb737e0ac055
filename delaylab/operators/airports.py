"""Airport reference data: code lookups, coordinates and route distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.errors import require_columns
from delaylab.functions.cells import normalize_code
from delaylab.functions.geo import great_circle_miles, valid_latitude, valid_longitude
from delaylab.functions.weather import LEGS
from delaylab.operators.joins import with_lookup
from delaylab.operators.nearest import find_nearest_site

DEFAULT_COUNTRY = "US"


def airport_lookup(
    airports: DataFrame, country: str | None = DEFAULT_COUNTRY
) -> DataFrame:
    """Return one airport per code, ignoring case and padding. ``country=None`` includes all."""
    return _deduplicate_by_code(airports, normalize_code(F.col("iata_code")), country)


def build_feed_airport_lookup(
    airports: DataFrame, country: str | None = DEFAULT_COUNTRY
) -> DataFrame:
    """Return one airport per raw IATA code, since the flight feed is joined on exact codes."""
    return _deduplicate_by_code(airports, F.col("iata_code"), country)


def _deduplicate_by_code(
    airports: DataFrame, code: Column, country: str | None
) -> DataFrame:
    """Keep the first listed airport (lowest ``airport_id``) per code, since codes get reused."""
    required = [
        "airport_id",
        "iata_code",
        "iso_country",
        "latitude_deg",
        "longitude_deg",
    ]
    require_columns(airports.columns, required, "The airport list")
    if country is not None:
        airports = airports.filter(F.col("iso_country") == country)
    airport = F.struct(
        "airport_id",
        "airport_name",
        valid_latitude(F.col("latitude_deg")).alias("lat"),
        valid_longitude(F.col("longitude_deg")).alias("lon"),
    )
    return (
        airports.filter(code != "")
        .groupBy(code.alias("code"))
        .agg(F.min_by(airport, "airport_id").alias("airport"))
        .select("code", "airport.*")
    )


def find_nearest_stations(airports: DataFrame, stations: DataFrame) -> DataFrame:
    """Find the nearest weather station for each airport that has coordinates."""
    points = airports.withColumnsRenamed(
        {"latitude_deg": "lat", "longitude_deg": "lon"}
    )
    return find_nearest_site(points, stations, "airport_id", "station_id")


def flight_salt() -> Column:
    """Return an expression that varies across an airport's flights, for salting lookup joins."""
    return F.struct("fl_date", "dep_hour", "arr_delay")


def with_coordinates(flights: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add origin and destination coordinates from a lookup of ``code``, ``lat`` and ``lon``."""
    coordinates = lookup.select("code", "lat", "lon")
    for leg in LEGS:
        flights = (
            with_lookup(
                flights, coordinates, {"code": F.col(leg)}, "place", flight_salt()
            )
            .withColumns(
                {f"{leg}_{axis}": F.col("place")[axis] for axis in ("lat", "lon")}
            )
            .drop("place")
        )
    return flights


def with_distance_miles(
    routes: DataFrame, lookup: DataFrame, salt: Column
) -> DataFrame:
    """Add great-circle ``miles``; null if origin equals dest or either has no coordinates."""
    coordinates = lookup.select("code", "lat", "lon")
    origin = normalize_code(F.col("origin"))
    dest = normalize_code(F.col("dest"))
    routes = with_lookup(routes, coordinates, {"code": origin}, "start", salt)
    routes = with_lookup(routes, coordinates, {"code": dest}, "end", salt)
    start, end = F.col("start"), F.col("end")
    miles = great_circle_miles(start["lat"], start["lon"], end["lat"], end["lon"])
    return routes.withColumn("miles", F.when(origin != dest, miles)).drop(
        "start", "end"
    )


def compare_route_distances(flights: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compare each route's great-circle distance with the mean distance reported in the feed."""
    routes = flights.groupBy("origin", "dest").agg(
        F.count("*").alias("n_flights"), F.avg("distance").alias("reported_miles")
    )
    return with_distance_miles(routes, lookup, F.struct("origin", "dest")).select(
        "origin",
        "dest",
        "n_flights",
        "miles",
        "reported_miles",
        F.try_divide("reported_miles", "miles").alias("ratio"),
    )


def find_unmatched_codes(
    sources: dict[str, DataFrame], airports: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return each source's origin and dest codes with no matching coordinates, and the reason."""
    all_codes = None
    for source, df in sources.items():
        source_codes = df.select(
            F.lit(source).alias("source"), F.explode(F.array(*LEGS)).alias("end")
        )
        all_codes = source_codes if all_codes is None else all_codes.union(source_codes)
    counts = all_codes.groupBy(
        "source", normalize_code(F.col("end")).alias("code")
    ).count()
    domestic_lookup = airport_lookup(airports, country).select(
        "code", (F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("is_placed")
    )
    global_lookup = airport_lookup(airports, None).select("code", "airport_id")
    reason = (
        F.when(F.col("code") == "", "blank")
        .when(F.col("is_placed").isNotNull(), "no_coordinates")
        .when(F.col("airport_id").isNotNull(), "foreign")
        .otherwise("unknown")
    )
    return (
        counts.join(domestic_lookup, "code", "left")
        .filter(~F.col("is_placed").eqNullSafe(True))
        .join(global_lookup, "code", "left")
        .select(
            "source", "code", reason.alias("reason"), F.col("count").alias("n_uses")
        )
    )
