"""Parse raw strings as numbers, dates and codes. Malformed values yield null, not an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Strings that represent null in the source feeds.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")
# Placeholder for a missing carrier, airport or aircraft code.
MISSING_CODE = "nan"

_PADDING = r"\p{IsWhite_Space}*+"
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_YEAR = r"((?!0000)\d{4})"
_ISO_DATE = rf"{_YEAR}-(\d\d)-(\d\d)"
_US_DATE = rf"(\d\d?)/(\d\d?)/{_YEAR}"


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    # Fast path: nearly all values start and end with visible ASCII, and checking for that is much
    # cheaper than trimming.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def is_blank(text: Column) -> Column:
    return F.coalesce(trim_whitespace(text), F.lit("")) == ""


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Infinity minus itself is NaN. Spark's subexpression elimination evaluates a repeated operand
    # once, whereas a CASE branch would re-evaluate it.
    return F.nanvl(value - value + value, F.lit(None))


def _parse_double(cell: Column) -> Column:
    # A direct cast would also accept nan, inf, 20d and hexadecimal notation. Appending e0 restricts
    # it to plain decimals, so only the few remaining values fall back to the slower regex.
    with_exponent = F.when(cell >= "+", F.concat(cell, F.lit("e0")))
    regex_match = F.regexp_extract(cell, rf"^{_PADDING}({_NUMBER}){_PADDING}\z", 1)
    return F.coalesce(with_exponent.try_cast("double"), regex_match.try_cast("double"))


def as_number(cell: Column) -> Column:
    """Parse a decimal number with optional sign and exponent as a finite double."""
    return finite_or_null(_parse_double(cell))


def as_flag(cell: Column) -> Column:
    """Parse a numeric flag, defaulting to 0. Common zero literals bypass the parser."""
    number = finite_or_null(F.when(~cell.isin("0.00", "0.0", "0"), _parse_double(cell)))
    return F.coalesce(number, F.lit(0.0))


def as_date(cell: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` or ``M/d/yyyy`` date, ignoring any trailing time component."""
    date_pattern = (
        rf"(?s)^{_PADDING}(?:(?:{_ISO_DATE}|{_US_DATE})(?:[ T]|{_PADDING}\z))?.*"
    )
    normalized_date = F.when(cell.rlike(rf"^{_ISO_DATE}\z"), cell).otherwise(
        F.regexp_replace(cell, date_pattern, "$1$6-$2$4-$3$5")
    )
    return normalized_date.try_cast("date")


def _has_value(cell: Column) -> Column:
    return ~F.array_contains(F.lit(list(NULL_TOKENS)), cell)


def nullify_null_tokens(cell: Column) -> Column:
    return F.when(_has_value(cell), cell)


def as_code(cell: Column) -> Column:
    """Trim a carrier, airport or aircraft code, preserving case. Defaults to ``MISSING_CODE``."""
    return F.when(_has_value(cell), trim_whitespace(cell)).otherwise(MISSING_CODE)


def normalize_code(text: Column) -> Column:
    """Trim and uppercase a code for lookups and scoring. Null becomes an empty string."""
    return F.upper(F.coalesce(trim_whitespace(text), F.lit("")))
