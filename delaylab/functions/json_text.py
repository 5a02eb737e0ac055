"""Strict JSON parsing for string columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from delaylab.functions.cells import as_number

# Randomly generated per process to avoid collisions with stored data.
_END_SENTINEL = uuid.uuid4().hex


def parse_strict_json(text: Column, spark: SparkSession) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one valid JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the
    text is parsed as the first element of an array whose second element is a sentinel.

    For duplicate keys, the last value wins. Spark only supports this through a config on the
    session that runs the query, so this function enables it on ``spark`` and does not restore it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def unwrap_single_value(wrapped: Column) -> Column:
        is_single_value = F.try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
        return F.when(is_single_value, F.try_variant_get(wrapped, "$[0]", "variant"))

    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))
    return F.transform(F.array(parsed), unwrap_single_value)[0]


def is_object(value: Column) -> Column:
    return F.coalesce(F.to_json(value).startswith("{"), F.lit(False))


def get_number(value: Column, path: str) -> Column:
    """Return the JSON number at ``path``, or null if it is missing or has another type."""
    return as_number(F.to_json(F.try_variant_get(value, path, "variant")))


def get_string(value: Column, path: str) -> Column:
    """Return the value at ``path`` as an unquoted string, regardless of its JSON type."""
    return F.try_variant_get(value, path, "string")


def get_string_array(value: Column, path: str) -> Column:
    """Return the string array at ``path``, or an empty array if it is missing or not an array."""
    strings = F.try_variant_get(value, path, "array<string>")
    return F.coalesce(strings, F.array().cast("array<string>"))
