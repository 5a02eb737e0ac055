"""Daily weather fields, origin and destination weather columns, and weather scenarios."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum and minimum temperature (Celsius), precipitation (mm) and wind speed (km/h).
FIELDS = ("tmax", "tmin", "prcp", "wspd")
# Weather column prefix for each leg, keyed by the name of the leg's airport column.
LEG_PREFIXES = {"origin": "w_", "dest": "dw_"}
LEGS = tuple(LEG_PREFIXES)

# Weather values for each scenario label, in FIELDS order.
SCENARIOS = {
    "Clear": (26.0, 14.0, 0.0, 10.0),
    "Cloudy": (18.0, 12.0, 0.0, 18.0),
    "Rain": (16.0, 11.0, 12.0, 22.0),
    "Thunderstorm": (17.0, 13.0, 28.0, 35.0),
    "Snow": (-1.0, -7.0, 4.0, 25.0),
    "Fog": (14.0, 12.0, 0.2, 6.0),
    "Windy": (17.0, 9.0, 0.0, 40.0),
}
DEFAULT_SCENARIO = "Clear"


def weather_columns(legs: Iterable[str] = LEGS) -> list[str]:
    return [LEG_PREFIXES[leg] + field for leg in legs for field in FIELDS]


def leg_weather(leg: str, weather: Column) -> dict[str, Column]:
    """Flatten a weather struct into the prefixed columns for one leg."""
    return {LEG_PREFIXES[leg] + field: weather[field] for field in FIELDS}


def scenario_profile(label: Column) -> Column:
    """Return a scenario's weather struct, using the default if ``label`` has no exact match."""
    entries = [
        F.lit(item)
        for name, values in SCENARIOS.items()
        for item in (name, list(values))
    ]
    profiles = F.create_map(*entries)
    values = F.coalesce(F.try_element_at(profiles, label), profiles[DEFAULT_SCENARIO])
    return F.struct(*(values[index].alias(field) for index, field in enumerate(FIELDS)))


def weather_condition(leg: str) -> Column:
    """Classify the daily weather at the origin or destination as unknown, dry, snow or rain."""
    prcp, tmax = (F.col(LEG_PREFIXES[leg] + field) for field in ("prcp", "tmax"))
    return (
        F.when(prcp.isNull(), "unknown")
        .when(prcp <= 0, "dry")
        .when(tmax <= 0, "snow")
        .otherwise("rain")
    )
