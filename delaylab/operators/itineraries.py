"""Validation, weather enrichment and feature engineering for delay prediction requests.

Requests are evaluated as of their event time (``requested_at``), never processing time, so
replays are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.functions.cells import is_blank, normalize_code
from delaylab.functions.times import (
    calendar_features,
    hour_features,
    hour_of_clock_time,
    is_clock_time,
)
from delaylab.functions.weather import FIELDS, LEGS, leg_weather, scenario_profile
from delaylab.operators.airports import with_distance_miles
from delaylab.operators.forecasts import FORECAST_DAYS
from delaylab.operators.joins import as_of_join

MAX_LEAD_DAYS = 365
UNKNOWN_CARRIER = "UNK"
SCENARIO_COLUMNS = {"origin": "departure_scenario", "dest": "destination_scenario"}
ADVERSE_SCENARIOS = ("Thunderstorm", "Snow", "Rain")
BUSY_MONTHS = (6, 7, 8, 12)
MAX_FACTORS = 6


def _matching_rule_names(**rules: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )


def _uses_forecast() -> Column:
    return F.col("weather_mode") == "forecast"


def _lacks_scenario() -> Column:
    departure, destination = map(F.col, SCENARIO_COLUMNS.values())
    return is_blank(departure) | is_blank(destination)


def deduplicate_requests(itineraries: DataFrame) -> DataFrame:
    """Deduplicate requests, normalize airport codes, and add ``lead_days`` and ``weather_mode``."""
    lead_days = F.datediff("flight_date", F.col("requested_at").cast("date"))
    mode = F.when(lead_days.between(0, FORECAST_DAYS), "forecast").otherwise("scenario")
    airport_codes = {leg: normalize_code(F.col(leg)) for leg in LEGS}
    return itineraries.distinct().withColumns(
        airport_codes | {"lead_days": lead_days, "weather_mode": mode}
    )


def validate(itineraries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Apply ``deduplicate_requests`` and add route ``distance``, ``errors`` and ``is_valid``."""
    origin, dest = F.col("origin"), F.col("dest")
    errors = _matching_rule_names(
        date_out_of_range=~F.coalesce(
            F.col("lead_days").between(0, MAX_LEAD_DAYS), F.lit(False)
        ),
        airport_missing=(origin == "") | (dest == ""),
        same_airport=origin == dest,
        no_distance=F.col("distance").isNull(),
        scenario_missing=~_uses_forecast() & _lacks_scenario(),
        bad_time=~is_clock_time(F.col("dep_time")),
    )
    return (
        with_distance_miles(
            deduplicate_requests(itineraries), lookup, F.col("request_id")
        )
        .withColumnRenamed("miles", "distance")
        .withColumn("errors", errors)
        .withColumn("is_valid", F.size("errors") == 0)
    )


def build_trip_features(validated: DataFrame) -> DataFrame:
    """Return valid requests with all non-weather features, using the training column names."""
    carrier = normalize_code(F.col("carrier"))
    return (
        validated.filter("is_valid")
        .withColumn("dep_hour", hour_of_clock_time(F.col("dep_time")))
        .withColumns(
            hour_features(F.col("dep_hour")) | calendar_features(F.col("flight_date"))
        )
        .withColumn(
            "op_carrier", F.when(carrier != "", carrier).otherwise(UNKNOWN_CARRIER)
        )
    )


def _get_forecasts_as_of_request(
    requests: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return the latest origin and destination forecasts as of each forecast-mode request."""
    forecast_requests = requests.filter(_uses_forecast()).select(
        "request_id",
        F.col("flight_date").alias("forecast_date"),
        F.col("requested_at").alias("moment"),
        *LEGS,
    )
    request_legs = forecast_requests.unpivot(
        ["request_id", "forecast_date", "moment"], list(LEGS), "leg", "airport"
    )
    history = forecasts.filter(F.col("airport") != "").withColumns(
        {
            "moment": F.col("fetched_at"),
            "forecast": F.struct("fetched_at", "forecast_id", *FIELDS),
        }
    )
    joined = as_of_join(
        request_legs, history, ["airport", "forecast_date"], "moment", "forecast"
    )
    return joined.groupBy("request_id").agg(
        *(
            F.max(F.when(F.col("leg") == leg, F.col("forecast"))).alias(
                f"{leg}_forecast"
            )
            for leg in LEGS
        )
    )


def _leg_weather_columns(weather: dict[str, Column]) -> list[Column]:
    return [
        value.alias(name)
        for leg in LEGS
        for name, value in leg_weather(leg, weather[leg]).items()
    ]


def get_forecast_weather(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return weather features and forecast IDs for forecast-mode requests; null if unavailable."""
    leg_forecasts = {leg: F.col(f"{leg}_forecast") for leg in LEGS}
    ids = [
        leg_forecasts[leg]["forecast_id"].alias(f"{leg}_forecast_id") for leg in LEGS
    ]
    return _get_forecasts_as_of_request(requests, forecasts).select(
        "request_id", *ids, *_leg_weather_columns(leg_forecasts)
    )


def get_scenario_weather(requests: DataFrame) -> DataFrame:
    """Return weather features for scenario-mode requests that specify both scenarios."""
    profiles = {
        leg: scenario_profile(F.col(name)) for leg, name in SCENARIO_COLUMNS.items()
    }
    scenario_requests = requests.filter(~_uses_forecast() & ~_lacks_scenario())
    return scenario_requests.select("request_id", *_leg_weather_columns(profiles))


def with_weather(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add the eight weather features from forecasts or scenarios, depending on ``weather_mode``."""
    weather = {}
    for leg, scenario_col in SCENARIO_COLUMNS.items():
        forecast = F.col(f"{leg}_forecast").dropFields("fetched_at", "forecast_id")
        profile = scenario_profile(F.col(scenario_col))
        weather[leg] = F.when(_uses_forecast(), forecast).otherwise(profile)
    joined = requests.join(
        _get_forecasts_as_of_request(requests, forecasts), "request_id", "left"
    )
    return joined.select(*requests.columns, *_leg_weather_columns(weather))


def rule_based_risk_factors() -> Column:
    """Return up to six rule-based risk factors, for models that provide no explanations."""
    departure, destination = (
        F.when(~_uses_forecast(), F.col(name)) for name in SCENARIO_COLUMNS.values()
    )
    factors = _matching_rule_names(
        peak_or_overnight=(F.col("dep_hour") >= 17) | (F.col("dep_hour") <= 6),
        long_route=F.col("distance") > 1500,
        short_route=F.col("distance") < 250,
        adverse_departure=departure.isin(*ADVERSE_SCENARIOS),
        adverse_destination=destination.isin(*ADVERSE_SCENARIOS),
        fog=(departure == "Fog") | (destination == "Fog"),
        carrier=F.col("op_carrier") != UNKNOWN_CARRIER,
        route=F.lit(True),
        busy_season=F.col("month").isin(*BUSY_MONTHS),
    )
    return F.slice(factors, 1, MAX_FACTORS)
