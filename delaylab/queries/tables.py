"""Derived tables built from a data directory and shared by most queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from delaylab.functions.weather import LEGS
from delaylab.operators.cleaning import clean_flights
from delaylab.operators.weather import AirportWeather
from delaylab.plans.build import Geography, flight_table, processed_path
from delaylab.session import run_in_parallel
from delaylab.sources.inputs import FLIGHTS
from delaylab.sources.scratch import scratch_path


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_flights(FLIGHTS.load(spark, data_dir))


def weather(spark: SparkSession, data_dir: str) -> AirportWeather:
    return Geography.in_folder(data_dir).weather(spark)


def processed(
    spark: SparkSession, data_dir: str, legs: Sequence[str] = LEGS
) -> DataFrame:
    """Return cleaned flights enriched with weather for ``legs``, evaluated lazily."""
    airport_weather, flights_df = run_in_parallel(
        spark, [partial(loader, spark, data_dir) for loader in (weather, clean)]
    )
    return airport_weather.enrich(flights_df, legs)


def write_processed_table(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the processed table under ``out_dir`` without weather caches and return its path."""
    flight_table(spark, processed_path(out_dir)).replace(processed(spark, data_dir))
    return processed_path(out_dir)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or scratch_path(spark, "output")
