"""Queries for airports, routes, weather stations and airport weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylab.operators import airports, weather
from delaylab.operators.sampling import SEED
from delaylab.plans import build
from delaylab.queries import tables
from delaylab.sources.inputs import AIRPORTS, ITINERARIES, STATIONS

WEATHER_KEY_SAMPLE_SIZE = 2500


def build_airport_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return the lookup table from domestic airport code to name and coordinates."""
    path = f"{tables.resolve_output_dir(spark, out_dir)}/airport_lookup"
    return build.publish_airport_lookup(spark, AIRPORTS.path_in(data_dir), path)


def attach_airport_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin and destination coordinates of every clean flight."""
    lookup = airports.build_feed_airport_lookup(AIRPORTS.load(spark, data_dir))
    flights_with_coords = airports.with_coordinates(
        tables.clean(spark, data_dir), lookup
    )
    return flights_with_coords.select(
        "row_id", "origin", "dest", "origin_lat", "origin_lon", "dest_lat", "dest_lon"
    )


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's great-circle distance with the feed's reported distance, in miles."""
    lookup = airports.airport_lookup(AIRPORTS.load(spark, data_dir))
    return airports.compare_route_distances(tables.clean(spark, data_dir), lookup)


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched airport codes in flights and requests, with the reason and usage counts."""
    requests = (
        ITINERARIES.load(spark, data_dir)
        .select("request_id", "origin", "dest")
        .distinct()
    )
    sources = {"flights": tables.clean(spark, data_dir), "itineraries": requests}
    return airports.find_unmatched_codes(sources, AIRPORTS.load(spark, data_dir))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest weather station for every airport in the global airport table."""
    return airports.find_nearest_stations(
        AIRPORTS.load(spark, data_dir), STATIONS.load(spark, data_dir)
    )


def build_weather_cache(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one weather cache per leg, covering the airport-date keys that flights require."""
    flights = tables.clean(spark, data_dir)
    airport_weather = tables.weather(spark, data_dir)
    return build.write_weather_caches(
        weather.get_required_keys(flights),
        airport_weather,
        tables.resolve_output_dir(spark, out_dir),
    )


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather coverage of days and flights per leg and airport, with reasons for gaps."""
    return tables.weather(spark, data_dir).coverage(tables.clean(spark, data_dir))


def approx_weather_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct airport-date keys and routes per month, to size lookups before a build."""
    return weather.estimate_key_counts(tables.clean(spark, data_dir))


def sample_weather_keys(
    spark: SparkSession,
    data_dir: str,
    size: int = WEATHER_KEY_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible sample of ``size`` distinct airport-date keys per leg."""
    return weather.KeySample(tables.clean(spark, data_dir), size, seed).keys
