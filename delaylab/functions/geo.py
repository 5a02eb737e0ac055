"""Coordinates and distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MILES_PER_KM = 0.621371


def valid_latitude(degrees: Column) -> Column:
    """Return ``degrees`` if it is a valid latitude; NaN and sentinels like -999 become null."""
    return F.when(F.abs(degrees) <= 90, degrees)


def valid_longitude(degrees: Column) -> Column:
    """Return ``degrees`` if it is a valid longitude; NaN and sentinels like -999 become null."""
    return F.when(F.abs(degrees) <= 180, degrees)


def great_circle_miles(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in miles, or null if any coordinate is null."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    half_chord = F.sqrt(
        haversine(lat_b - lat_a) + cos_lat_product * haversine(lon_b - lon_a)
    )
    central_angle = 2 * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    return central_angle * EARTH_RADIUS_KM * MILES_PER_KM


def unit_vector(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert a point to a 3D unit vector, avoiding discontinuities at the date line and poles."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return {
        "x": F.cos(lat_rad) * F.cos(lon_rad),
        "y": F.cos(lat_rad) * F.sin(lon_rad),
        "z": F.sin(lat_rad),
    }
