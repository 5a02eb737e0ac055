"""Parse and evaluate raw responses from the forecast service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.functions.cells import as_number, normalize_code
from delaylab.functions.json_text import parse_strict_json, get_string
from delaylab.functions.weather import FIELDS
from delaylab.operators.projection import (
    with_columns_computed_once,
    repartition_small_table,
)
from delaylab.operators.weather import AirportWeather

# Forecast horizon in days, where today is day 0.
FORECAST_DAYS = 7
# Maps each field to its array in the payload's "daily" object.
PAYLOAD_ARRAYS = {
    "tmax": "temperature_2m_max",
    "tmin": "temperature_2m_min",
    "prcp": "precipitation_sum",
    "wspd": "wind_speed_10m_max",
}
# Defaults for missing fields, in degrees Celsius below the daily high, mm and km/h respectively.
DEFAULT_DIURNAL_RANGE = 8.0
DEFAULT_PRCP = 0.0
DEFAULT_WSPD = 15.0


def _parse_payload_fields(responses: DataFrame) -> DataFrame:
    string_cols = {
        field: get_string(F.col("_document"), f"$.daily.{array_name}[0]")
        for field, array_name in PAYLOAD_ARRAYS.items()
    }
    payload = parse_strict_json(F.col("payload"), responses.sparkSession)
    parsed = repartition_small_table(responses).withColumn("_document", payload)
    numeric_cols = {field: as_number(F.col(field)) for field in FIELDS}
    return with_columns_computed_once(
        parsed.withColumns(string_cols).drop("_document"), **numeric_cols
    )


def parse_forecasts(responses: DataFrame) -> DataFrame:
    """Parse responses with valid JSON and a daily high into typed, deduplicated rows."""
    return (
        _parse_payload_fields(responses)
        .filter(F.col("tmax").isNotNull())
        .select(
            "forecast_id",
            normalize_code(F.col("iata_code")).alias("airport"),
            "forecast_date",
            "fetched_at",
            "tmax",
            F.coalesce("tmin", F.col("tmax") - DEFAULT_DIURNAL_RANGE).alias("tmin"),
            F.coalesce("prcp", F.lit(DEFAULT_PRCP)).alias("prcp"),
            F.coalesce("wspd", F.lit(DEFAULT_WSPD)).alias("wspd"),
        )
        .distinct()
    )


def get_invalid_forecasts(responses: DataFrame) -> DataFrame:
    """Return the responses rejected by ``parse_forecasts``, unchanged."""
    return (
        _parse_payload_fields(responses)
        .filter(F.col("tmax").isNull())
        .select(*responses.columns)
    )


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest parsed forecast for each airport and date."""
    latest_record = F.max(F.struct("fetched_at", "forecast_id", *FIELDS)).alias(
        "newest"
    )
    latest = forecasts.groupBy("airport", "forecast_date").agg(latest_record)
    columns = ("forecast_id", "fetched_at", *FIELDS)
    return latest.select(
        "airport", "forecast_date", *(f"newest.{name}" for name in columns)
    )


def forecast_accuracy(forecasts: DataFrame, weather: AirportWeather) -> DataFrame:
    """Compare forecasts with the nearest station's observations, by lead time in days and field.

    Models train on observations but score with forecasts, so this measures training-serving skew.
    """
    within_horizon = forecasts.withColumn(
        "lead_days", F.datediff("forecast_date", F.col("fetched_at").cast("date"))
    ).filter(F.col("lead_days").between(0, FORECAST_DAYS))
    pairs = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("forecast"),
            F.col("reading")[field].alias("observed"),
        )
        for field in FIELDS
    ]
    return (
        weather.observed(
            within_horizon,
            F.col("airport"),
            F.col("forecast_date"),
            F.col("forecast_id"),
        )
        .select("lead_days", F.inline(F.array(*pairs)))
        .filter(F.col("observed").isNotNull())
        .groupBy("lead_days", "field")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("forecast").alias("mean_forecast"),
            F.avg("observed").alias("mean_observed"),
            F.avg(F.abs(F.col("forecast") - F.col("observed"))).alias("mean_abs_error"),
        )
    )
