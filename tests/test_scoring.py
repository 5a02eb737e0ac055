"""Test edge cases in requests and linear scoring. All requests and payloads are synthetic."""

import json
import math
from datetime import date, datetime, timedelta

import pytest

from delaylab.errors import MissingInputError
from delaylab.models.linear import LinearModel
from delaylab.operators import forecasts, itineraries
from delaylab.plans.score import RequestSources, score_with_terms
from delaylab.sources.inputs import FORECASTS, ITINERARIES, MODEL_TERMS
from tests.samples import make_input_df, collect_sorted_tuples

NOON = datetime(2024, 11, 1, 12)


def requests(spark, *overrides):
    defaults = {
        "requested_at": NOON,
        "origin": " aaa",
        "dest": "BBB",
        "dep_time": "09:30",
    }
    defaults |= make_lead_time_override(1)
    return make_input_df(
        spark,
        ITINERARIES,
        *(defaults | {"request_id": i} | row for i, row in enumerate(overrides)),
    )


def make_lead_time_override(days):
    return {"flight_date": NOON.date() + timedelta(days)}


def make_forecasts(spark, *overrides):
    defaults = {
        "iata_code": "aaa ",
        "forecast_date": date(2024, 11, 2),
        "fetched_at": NOON,
    }
    return make_input_df(
        spark,
        FORECASTS,
        *(defaults | {"forecast_id": i} | row for i, row in enumerate(overrides)),
    )


def make_payload_override(**arrays):
    return {
        "payload": json.dumps(
            {"daily": {forecasts.PAYLOAD_ARRAYS[k]: v for k, v in arrays.items()}}
        )
    }


def test_validation_reports_all_errors_per_request(spark, table):
    lookup_df = table(
        "code STRING, lat DOUBLE, lon DOUBLE", [("AAA", 1.0, 1.0), ("BBB", 2.0, 2.0)]
    )
    scenarios = {"departure_scenario": "Hail", "destination_scenario": "Fog"}
    requests_df = requests(
        spark,
        make_lead_time_override(0),
        make_lead_time_override(7),
        make_lead_time_override(8),
        make_lead_time_override(365) | scenarios,
        make_lead_time_override(-1) | scenarios,
        {"origin": None, "dest": " ", "flight_date": None, "dep_time": None},
    )
    all_errors = "date_out_of_range airport_missing same_airport no_distance scenario_missing bad_time"
    validated_df = itineraries.validate(requests_df.union(requests_df), lookup_df)
    assert collect_sorted_tuples(
        validated_df, "request_id", "weather_mode", "errors"
    ) == [
        (0, "forecast", []),
        (1, "forecast", []),
        (2, "scenario", ["scenario_missing"]),
        (3, "scenario", []),
        (4, "scenario", ["date_out_of_range"]),
        (5, "scenario", all_errors.split()),
    ]


def test_missing_forecast_fields_get_defaults_and_zeros_are_preserved(spark):
    raw_df = make_forecasts(
        spark,
        make_payload_override(tmax=[0], tmin=[None, 3], prcp=[], wspd=[True]),
        make_payload_override(tmax=[" 7.5"], tmin=[0], prcp=[1e-9], wspd=[0]),
        make_payload_override(tmax=[None, 9]),
        make_payload_override(tmax=9),
        {"payload": make_payload_override(tmax=[9])["payload"][:-1]},
    )
    parsed = collect_sorted_tuples(
        forecasts.parse_forecasts(raw_df), "forecast_id", "tmax", "tmin", "prcp", "wspd"
    )
    assert parsed == [(0, 0, -8, 0, 15), (1, 7.5, 0, 1e-9, 0)]
    assert (
        collect_sorted_tuples(forecasts.get_invalid_forecasts(raw_df))
        == collect_sorted_tuples(raw_df)[2:]
    )


def test_payload_parsing_keeps_last_duplicate_key_and_rejects_trailing_text(spark):
    duplicate_keys_json = '{"tz":"a","tz":"a","daily":{"temperature_2m_max":[1],"temperature_2m_max":[5]}}'
    payloads = [
        duplicate_keys_json,
        f'{duplicate_keys_json},"end of the document"',
        f"{duplicate_keys_json}]",
    ]
    raw_df = make_forecasts(
        spark.newSession(), *({"payload": payload} for payload in payloads)
    )
    assert collect_sorted_tuples(
        forecasts.parse_forecasts(raw_df), "forecast_id", "tmax"
    ) == [(0, 5)]


def test_forecast_date_filter_is_pushed_down(spark, data_dir, tmp_path, written_plans):
    sources = RequestSources.in_folder(data_dir)
    score_with_terms(spark, sources, MODEL_TERMS.path_in(data_dir), str(tmp_path))
    assert "GreaterThanOrEqual(forecast_date," in written_plans()


def test_scenarios_map_to_fixed_weather_and_risk_factors(spark, table):
    airport_rows = [("AAA", 0.0, 0.0), ("BBB", 0.0, 1.0), ("FAR", 0.0, 30.0)]
    adverse_overrides = {
        "departure_scenario": "Snow",
        "destination_scenario": "Rain",
        "carrier": " q1",
    }
    requests_df = requests(
        spark,
        make_lead_time_override(8)
        | {"departure_scenario": "snow", "destination_scenario": "Fog"},
        make_lead_time_override(40)
        | adverse_overrides
        | {"dest": "FAR", "dep_time": "17:00"},
        make_lead_time_override(7) | adverse_overrides | {"dep_time": "06:00:01"},
    )
    weather_df = itineraries.get_scenario_weather(
        itineraries.deduplicate_requests(requests_df)
    )
    assert collect_sorted_tuples(weather_df) == [
        (0, 26, 14, 0, 10, 14, 12, 0.2, 6),
        (1, -1, -7, 4, 25, 16, 11, 12, 22),
    ]
    validated_df = itineraries.validate(
        requests_df, table("code STRING, lat DOUBLE, lon DOUBLE", airport_rows)
    )
    risk_factors_df = itineraries.build_trip_features(validated_df).select(
        "request_id", itineraries.rule_based_risk_factors()
    )
    assert [
        " ".join(factors) for _, factors in collect_sorted_tuples(risk_factors_df)
    ] == [
        "short_route fog route",
        "peak_or_overnight long_route adverse_departure adverse_destination carrier route",
        "short_route carrier route",
    ]


def test_forecasts_fetched_after_request_are_ignored(spark):
    late_fetch = {"fetched_at": NOON + timedelta(microseconds=1)}
    valid_payload = make_payload_override(tmax=[1])
    raw_df = make_forecasts(
        spark,
        valid_payload,
        valid_payload,
        make_payload_override(),
        valid_payload | late_fetch,
        valid_payload | {"iata_code": " "},
    )
    requests_df = itineraries.deduplicate_requests(requests(spark, {"dest": ""}))
    weather_df = itineraries.get_forecast_weather(
        requests_df, forecasts.parse_forecasts(raw_df)
    )
    assert collect_sorted_tuples(
        weather_df, "origin_forecast_id", "dest_forecast_id"
    ) == [(1, None)]


@pytest.fixture
def small_model(table):
    identity_scaling = (0.0, 0.0, 1.0)
    terms = [
        (1, "intercept", "intercept", None, None, *identity_scaling, 0.5),
        (2, "unknown input", "numeric", "legroom", None, 3.0, 1.0, 0.0, -1.0),
        (3, "Q1", "category", "op_carrier", ["Q1", "Q1"], *identity_scaling, 2.0),
        (4, "any Q", "category", "op_carrier", ["Q1", "Q2"], *identity_scaling, 0.25),
        (5, "no input", "category", None, ["Q1"], *identity_scaling, 9.0),
        (6, "no codes", "category", "origin", None, *identity_scaling, 9.0),
        (7, "weightless", "category", "dest", ["BBB"], *identity_scaling, 0.0),
    ]
    return LinearModel.from_table(table(MODEL_TERMS.schema, terms))


@pytest.fixture
def two_trips(table):
    schema = "request_id BIGINT, op_carrier STRING, origin STRING, dest STRING"
    return table(schema, [(1, "Q1", "AAA", "BBB"), (2, "UNK", "AAA", "CCC")])


def test_every_request_is_scored_or_rejected(spark, data_dir, tmp_path):
    sources = RequestSources.in_folder(data_dir)
    result = score_with_terms(
        spark, sources, MODEL_TERMS.path_in(data_dir), str(tmp_path)
    )
    output_ids_df = result.scored.select("request_id").union(
        result.rejected.select("request_id")
    )
    assert collect_sorted_tuples(output_ids_df) == collect_sorted_tuples(
        ITINERARIES.load(spark, data_dir).select("request_id").distinct()
    )
    assert all(row.errors for row in result.rejected.collect())


def test_scoring_raises_when_model_is_missing(spark, data_dir, tmp_path):
    with pytest.raises(MissingInputError, match="model_terms"):
        score_with_terms(
            spark,
            RequestSources.in_folder(data_dir),
            f"{tmp_path}/absent",
            str(tmp_path),
        )
