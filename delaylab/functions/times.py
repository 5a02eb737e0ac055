"""Time-of-day parsing and calendar features."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_of_hhmm(hhmm: Column) -> Column:
    """Convert a numeric HHMM time to a fractional hour, or null if it is invalid.

    The input is truncated to an integer, and 2400 is treated as invalid.
    """
    hhmm_int = F.when((hhmm > -1) & (hhmm < 2400), hhmm.cast("int"))
    minute = hhmm_int % 100
    return F.when(minute < 60, F.floor(hhmm_int / 100) + minute / 60)


def is_clock_time(text: Column) -> Column:
    """Check whether ``text`` exactly matches ``HH:MM`` or ``HH:MM:SS``."""
    return F.coalesce(
        text.rlike(r"^([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?\z"), F.lit(False)
    )


def hour_of_clock_time(text: Column) -> Column:
    """Convert ``HH:MM`` or ``HH:MM:SS`` to a fractional hour, or null for any other input."""
    hour, minute, second = (
        F.substring(text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    second = F.when(F.length(text) > 5, second).otherwise(0)
    return F.when(is_clock_time(text), hour + minute / 60 + second / 3600)


def hour_features(dep_hour: Column) -> dict[str, Column]:
    """Return the departure hour and its cyclical encoding, which keeps 23:59 close to 00:00."""
    angle = 2 * math.pi * dep_hour / 24
    return {
        "dep_hour": dep_hour,
        "dep_hour_sin": F.sin(angle),
        "dep_hour_cos": F.cos(angle),
    }


def calendar_features(date_col: Column) -> dict[str, Column]:
    """Return the month (1-12) and day of week (Monday is 0)."""
    return {"month": F.month(date_col), "day_of_week": F.weekday(date_col)}


def whole_hour(dep_hour: Column) -> Column:
    return F.floor(dep_hour).cast("int")


def year_month(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(date_col.cast("string"), "-", 2)


def week_start(date_col: Column) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(date_col.cast("date"), "week")


def is_before(column: str, cutoff: datetime | None) -> Column:
    """Check whether a ``timestamp_ntz`` column is before ``cutoff``; always true with no cutoff."""
    if cutoff is None:
        return F.lit(True)
    return F.col(column) < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
