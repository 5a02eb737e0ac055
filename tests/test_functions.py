"""Test column functions on hand-picked values. The malformed strings are synthetic."""

import math
import random
import re
from contextlib import suppress
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from delaylab.functions import cells, geo, json_text, times

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def results(request, table, configure):
    """Return a helper that applies a column function; results must not depend on ANSI mode."""
    configure("spark.sql.ansi.enabled", request.param)

    def apply(column_fn, values, dtype="STRING"):
        df = table(f"x {dtype}", [[value] for value in values]).repartition(1)
        return dict(df.select("x", column_fn(F.col("x"))).collect())

    return apply


def test_as_number_parses_valid_values_and_returns_null_otherwise(results):
    valid = {
        "+16": 16,
        "5.": 5,
        ".5": 0.5,
        "2.5e1": 25,
        f"\t-3{NO_BREAK_SPACE}": -3,
        "007": 7,
    }
    invalid = [
        "",
        " ",
        None,
        "NA",
        "nan",
        "inf",
        "1,204",
        "20d",
        "0x1p3",
        "1e999",
        "1.2.3",
        "-",
        "1 2",
    ]
    expected = valid | dict.fromkeys(
        [*invalid, "\N{ARABIC-INDIC DIGIT THREE}", "\x015"]
    )
    assert results(cells.as_number, expected) == expected


def test_as_flag_defaults_to_zero_for_invalid_values(results):
    expected = {"0.00": 0, " 1.0": 1, "x": 0, "": 0, None: 0, "-2": -2}
    assert results(cells.as_flag, expected) == expected


def test_as_date_parses_only_iso_and_us_formats(results):
    valid = [
        "2024-02-29",
        " 2024-02-29T10:00",
        "2/29/2024 12:00:00 AM",
        f"02/29/2024{NO_BREAK_SPACE}",
    ]
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-2-9",
        "2024",
        "29/2/2024",
        "2/29/24",
        "0000-01-01",
    ]
    expected = dict.fromkeys(valid, date(2024, 2, 29))
    expected |= dict.fromkeys(
        [*invalid, "2024-02-29x", "2024-02-29\t1", "pending", "", None]
    )
    assert results(cells.as_date, expected) == expected


def mutate_texts(texts, n):
    """Return n distinct strings with up to three random insertions, substitutions or deletions."""
    rng, mutations = random.Random(5), set()
    characters = ["", *"0123456789+-./ \t\x01eEdfxXpT:", NO_BREAK_SPACE]
    while len(mutations) < n:
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 3)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(characters)
                + text[index + rng.randint(0, 1) :]
            )
        mutations.add(text)
    return mutations


def test_as_number_matches_reference_parser(results):
    def parse_number(text):
        text = text.strip(cells.WHITE_SPACE)
        is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
        return float(text) if is_number and math.isfinite(float(text)) else None

    expected = {
        text: parse_number(text)
        for text in mutate_texts(["-12.5", "3e10", "0x1p3", "7"], 8000)
    }
    assert results(cells.as_number, expected) == expected


def test_as_date_matches_reference_parser(results):
    def parse_date(text):
        date_part = re.split("[ T]", text.strip(cells.WHITE_SPACE))[0]
        for pattern, fmt in (
            (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
            (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
        ):
            with suppress(ValueError):
                if re.fullmatch(pattern, date_part):
                    return datetime.strptime(date_part, fmt).date()
        return None

    expected = {
        text: parse_date(text)
        for text in mutate_texts(["2024-02-29", "1/15/2000 9:00"], 20_000)
    }
    assert results(cells.as_date, expected) == expected


def test_as_code_trims_whitespace_and_normalizes_missing_values(results):
    expected = {
        " ab\t": "ab",
        f"AB{NO_BREAK_SPACE}": "AB",
        "  ": "",
        " NA": "NA",
        "9E": "9E",
    }
    expected |= dict.fromkeys(
        [None, "", "NA", "N/A", "NULL", "null", "NaN", "nan"], "nan"
    )
    assert results(cells.as_code, expected) == expected


def test_hhmm_times_convert_to_fractional_hours(results):
    expected = {0.0: 0, -0.5: 0, 930.7: 9.5, 2359.9: 23 + 59 / 60}
    expected |= dict.fromkeys([-5.0, 60.0, 1260.0, 2400.0, 1e99, None])
    assert results(times.hour_of_hhmm, expected, "DOUBLE") == expected


def test_clock_times_convert_to_fractional_hours(results):
    expected = {"00:00": 0, "09:30": 9.5, "23:59:59": 23 + 59 / 60 + 59 / 3600}
    expected |= dict.fromkeys(
        ["9:30", "24:00", "12:60", "12:00:60", "12:00\n", " 12:00", None]
    )
    assert results(times.hour_of_clock_time, expected) == expected


def test_strict_json_parser_accepts_only_well_formed_documents(
    spark, results, configure
):
    configure("spark.sql.variant.allowDuplicateKeys", "false")
    invalid = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},2',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        "",
        None,
    ]
    invalid += ['{"a": 1},"end of the document"', '{"a": "1"}', '{"a": true}']
    expected = {' {"a": 1.5e1}\n': 15, '{"a": 1, "b": 0, "a": 2}': 2} | dict.fromkeys(
        invalid
    )

    def extract_number(text):
        return json_text.get_number(json_text.parse_strict_json(text, spark), "$.a")

    assert results(extract_number, expected) == expected


def test_great_circle_miles(results):
    miles = results(
        lambda lon: geo.great_circle_miles(F.lit(0.0), F.lit(179.0), F.lit(0.0), lon),
        [179.0, -179.0, -1.0, None],
        "DOUBLE",
    )
    assert miles.pop(None) is None
    assert miles == pytest.approx({179.0: 0, -179.0: 138.187, -1.0: 12436.8}, rel=1e-5)
