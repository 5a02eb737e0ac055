"""Test reports on small synthetic datasets against hand-computed results."""

import math
from datetime import date, datetime

import pytest

from delaylab.models.preparation import feature_availability
from delaylab.operators import airports, rates, rotations
from delaylab.operators import distributions as stats
from delaylab.operators.cleaning import clean_flights
from delaylab.operators.drift import compute_feature_drift
from delaylab.operators.forecasts import forecast_accuracy
from delaylab.operators.matching import match_requests_to_flights
from delaylab.operators.versions import get_latest_flights
from delaylab.operators.weather import AirportWeather
from delaylab.sources.inputs import AIRPORTS, STATION_DAILY
from tests.samples import make_raw_flights, make_input_df, collect_sorted_tuples

DELAYED_FLIGHT = {"arr_delay": "40"}
DAY = date(2024, 1, 15)


@pytest.fixture
def flights(spark):
    return lambda *overrides: clean_flights(make_raw_flights(spark, *overrides))


@pytest.fixture
def world(table):
    airport_rows = [
        (1, "Abroad", 0.0, 0.0, "FR", "EAS"),
        (2, "East", 40.6398, -73.7789, "US", " eas"),
        (3, "Later East", 1.0, 1.0, "US", "EAS"),
        (4, "West", 33.9425, -118.408, "US", "WES"),
        (5, "Lost", 91.0, 5.0, "US", "LOS"),
        (6, "Foreign", 2.0, 2.0, "FR", "FOR"),
        (7, "Nameless", 3.0, 3.0, "US", " "),
    ]
    return table(AIRPORTS.schema, airport_rows)


@pytest.fixture
def weather(spark, table):
    airport_stations = [("AAA", "west"), ("BBB", "mute"), ("CCC", None)]
    reading = {"reading_id": 1, "station_id": "west", "obs_date": DAY, "tmax": 10.0}
    return AirportWeather.prepare(
        table("code STRING, station_id STRING", airport_stations),
        make_input_df(spark, STATION_DAILY, reading),
    )


def test_airport_lookup_keeps_first_domestic_airport_per_code(world):
    assert collect_sorted_tuples(
        airports.airport_lookup(world), "code", "airport_name", "lat"
    ) == [
        ("EAS", "East", 40.6398),
        ("LOS", "Lost", None),
        ("WES", "West", 33.9425),
    ]


def test_route_distance_requires_distinct_airports_with_coordinates(flights, world):
    routes = [("EAS", "WES"), ("wes", "eas")]
    routes += [("EAS", "eas"), ("EAS", "FOR"), ("LOS", "WES"), (" ", "WES")]
    flights_df = flights(
        *(
            {"origin": origin, "dest": dest, "distance": "2500"}
            for origin, dest in routes * 2
        )
    )
    distances_df = airports.compare_route_distances(
        flights_df, airports.airport_lookup(world)
    )
    assert distances_df.count() == 6
    for row in collect_sorted_tuples(distances_df.filter("miles IS NOT NULL")):
        assert row[:2] in routes[:2]
        assert row[2:] == pytest.approx((2, 2469.46, 2500, 2500 / 2469.46), rel=1e-4)
    assert distances_df.filter("miles IS NULL AND ratio IS NULL").count() == 4


def test_unmatched_codes_are_reported_with_reason(table, world):
    trips_df = table(
        "origin STRING, dest STRING", [("eas", None), ("for", "LOS"), ("XXX", " xxx")]
    )
    assert collect_sorted_tuples(
        airports.find_unmatched_codes({"trips": trips_df}, world),
        "code",
        "reason",
        "n_uses",
    ) == [
        ("", "blank", 1),
        ("FOR", "foreign", 1),
        ("LOS", "no_coordinates", 1),
        ("XXX", "unknown", 2),
    ]


def test_peak_hour_tie_resolves_to_earliest_hour(flights):
    times = [{"crs_dep_time": time} for time in ("0", "759", "700", "2359", "2300")]
    hourly_df = rates.delay_rates_by_hour(
        flights(
            times[0],
            times[1] | DELAYED_FLIGHT,
            times[2],
            times[3] | DELAYED_FLIGHT,
            times[4],
        )
    )
    assert collect_sorted_tuples(hourly_df) == [
        (0, 1, 0, False),
        (7, 2, 0.5, True),
        (23, 2, 0.5, False),
    ]


def test_top_twelve_carrier_cutoff_breaks_ties_by_code(flights):
    top_carriers = [{"op_carrier": f"C{number:02d}"} for number in range(11)] * 2
    tied_carriers = [{"op_carrier": "Z"} | DELAYED_FLIGHT, {"op_carrier": "Y"}]
    ranked_df = rates.delay_rates_by_carrier(
        flights(*top_carriers, top_carriers[5] | DELAYED_FLIGHT, *tied_carriers)
    )
    rows = collect_sorted_tuples(
        ranked_df, "rate_rank", "op_carrier", "delay_rate", "spread"
    )
    assert (rows[0], rows[1]) == ((1, "C05", 1 / 3, 1 / 3), (2, "C00", 0, 1 / 3))
    assert rows[-1][:2] == (12, "Y")


def test_weekdays_start_on_monday_and_roll_up_by_month(flights):
    flights_df = flights(
        DELAYED_FLIGHT,
        *({"fl_date": day} for day in ("2023-01-16", "2024-01-21", "2/1/2024")),
    )
    assert collect_sorted_tuples(rates.delay_rates_by_season(flights_df)) == [
        (1, 0, 2, 0.5, 1 / 3),
        (1, 6, 1, 0, 1 / 3),
        (2, 3, 1, 0, 0),
    ]


def test_route_quantiles_interpolate(flights):
    delays = [{"arr_delay": delay} for delay in ("0", "10", "20", "50")]
    first, second = collect_sorted_tuples(
        rates.delay_rates_by_route(flights(*delays, {"op_carrier": "Q2"}))
    )
    assert first[3:] == pytest.approx((4, 0.5, 15, 41, 0.4))
    assert second == ("AAA", "BBB", "Q2", 1, 0, 0, 0, 0.4)


def test_weather_regimes_split_at_zero_precipitation_and_temperature(table):
    schema = "w_prcp DOUBLE, w_tmax DOUBLE, dw_prcp DOUBLE, dw_tmax DOUBLE"
    rows = [
        (0.0, -5.0, 0.1, 0.0, 1, 30.0),
        (0.0, 9.0, 5.0, -1.0, 0, 2.0),
        (None, 1.0, 1.0, None, 0, 0.0),
    ]
    assert collect_sorted_tuples(
        rates.delay_rates_by_weather(
            table(f"{schema}, is_delayed INT, arr_delay DOUBLE", rows)
        )
    ) == [
        ("dry", "snow", 2, 0.5, 30),
        ("unknown", "rain", 1, 0, None),
    ]


def test_airports_with_equal_rates_share_a_rank(flights, world):
    flights_df = flights(
        {"origin": "WES"} | DELAYED_FLIGHT,
        DELAYED_FLIGHT,
        {"origin": "CCC", "dest": "WES"},
    )
    assert collect_sorted_tuples(
        rates.delay_rates_by_airport(
            flights_df, airports.build_feed_airport_lookup(world)
        )
    ) == [
        ("AAA", None, 1, 1, 0, None, 1),
        ("BBB", None, 0, None, 2, 1, None),
        ("CCC", None, 1, 0, 0, None, 3),
        ("WES", "West", 1, 1, 1, 0, 1),
    ]


def test_previous_leg_requires_same_aircraft_and_date(spark):
    legs = [DELAYED_FLIGHT, {"crs_dep_time": "1200"} | DELAYED_FLIGHT]
    legs += [{"crs_dep_time": "1230"}, {"crs_dep_time": "1259"}]
    raw_df = make_raw_flights(
        spark, *legs, legs[2] | {"tail_num": "T2"}, legs[2] | {"fl_date": "2024-01-16"}
    )
    assert collect_sorted_tuples(
        rotations.delay_propagation_rates(rotations.get_aircraft_legs(raw_df))
    ) == [
        (9, "none", 1, 1),
        (12, "delayed", 2, 0.5),
        (12, "none", 2, 0),
        (12, "on_time", 1, 0),
    ]


def test_outliers_exclude_boundary_values_and_zero_iqr_columns(table):
    values = [-2.5, -2.0, 1.0, 2.0, 2.0, 2.0, 3.0, 6.0, 6.5, None]
    rows = [(x, 1.0 if x else 99.0, None) for x in values]
    df = table("x DOUBLE, flat DOUBLE, empty DOUBLE", rows)
    column_stats = stats.compute_distributions(df, df.columns)
    assert collect_sorted_tuples(stats.outliers(column_stats, df.columns)) == [
        ("x", 9, 1, 3, -2, 6, 2, 2 / 9, 1)
    ]
    assert collect_sorted_tuples(stats.box_plots(column_stats, df.columns)) == [
        ("x", 1, 2, 3, -2, 6, 1, 1)
    ]
    empty_summary, _, x_summary = collect_sorted_tuples(
        stats.describe(column_stats, df.columns)
    )
    assert empty_summary == ("empty", 0, *[None] * 7)
    assert x_summary[1:] == pytest.approx(
        (9, 2, math.sqrt(74.5 / 8), -2.5, 1, 2, 3, 6.5)
    )


def test_only_all_null_weather_features_are_unused(flights):
    processed_df = flights(
        {"distance": "x", "origin": "NA"}, {"distance": ""}
    ).selectExpr("*", "IF(row_id = 1, 5.0, NULL) AS w_tmax", "double(NULL) AS w_tmin")
    availability = {
        row.feature: row[-2:] for row in feature_availability(processed_df).collect()
    }
    names = ("distance", "origin", "w_tmax", "w_tmin", "dw_tmax")
    assert [availability[name] for name in names] == [
        (1, True),
        *[(0.5, True)] * 2,
        *[(1, False)] * 2,
    ]


def test_coverage_reports_reason_for_missing_weather(flights, weather):
    next_day = {"fl_date": "2024-01-16", "dest": "CCC"}
    flights_df = flights({}, {}, next_day, {"origin": "X", "dest": "AAA"})
    columns = ("leg", "airport", "status", "n_days", "n_days_found", "n_flights_found")
    assert collect_sorted_tuples(weather.coverage(flights_df), *columns) == [
        ("dest", "AAA", "complete", 1, 1, 1),
        ("dest", "BBB", "no_readings", 1, 0, 0),
        ("dest", "CCC", "no_station", 1, 0, 0),
        ("origin", "AAA", "gaps", 2, 1, 2),
        ("origin", "X", "no_airport", 1, 0, 0),
    ]


def test_forecast_accuracy_groups_by_lead_time_and_skips_unobserved_values(
    table, weather
):
    schema = """forecast_id BIGINT, airport STRING, forecast_date DATE, fetched_at TIMESTAMP_NTZ,
        tmax DOUBLE, tmin DOUBLE, prcp DOUBLE, wspd DOUBLE"""
    fetches = enumerate([(8, 7.0), (8, 11.0), (15, 10.0), (7, 0.0), (16, 0.0)])
    rows = [
        (i, "AAA", DAY, datetime(2024, 1, day, 23), tmax, 0.0, 0.0, 0.0)
        for i, (day, tmax) in fetches
    ]
    assert collect_sorted_tuples(forecast_accuracy(table(schema, rows), weather)) == [
        (0, "tmax", 1, 10, 10, 0),
        (7, "tmax", 2, 9, 10, 2),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_drift_compares_proportions_excluding_nulls(table):
    schema = "x DOUBLE, gone DOUBLE, carrier STRING"
    train_df = table(
        schema, [(0.3, 1.0, "A"), (2.0, 1.0, "A"), (3.0, 1.0, ""), (4.0, 1.0, "B")]
    )
    request_rows = [
        (0.1 + 0.2, None, "A"),
        (0.2, None, "UNK"),
        (None, None, "UNK"),
        (None, None, "UNK"),
    ]
    requests_df = table(schema, request_rows).selectExpr(
        "*", "'forecast' AS weather_mode"
    )
    drift_df = compute_feature_drift(train_df, requests_df, ["x", "gone"], ["carrier"])
    assert collect_sorted_tuples(drift_df.drop("weather_mode")) == [
        ("carrier", 4, 4, 0, 0, 0.75, 3),
        ("gone", 4, 0, 0, 1, None, None),
        ("x", 4, 2, 0, 0.5, 0.75, 1),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_request_matches_nearest_departure_among_latest_flight_versions(spark, table):
    raw_df = make_raw_flights(
        spark,
        {"flight_number": "1", "crs_dep_time": "1000", "dest": "bbb"} | DELAYED_FLIGHT,
        {"flight_number": "2", "crs_dep_time": "800"},
        {"flight_number": "3", "crs_dep_time": "800", "diverted": "1"},
        {"flight_number": "4", "crs_dep_time": "900"},
        {"flight_number": "4", "crs_dep_time": "x"},
        {"op_carrier": "Q2", "crs_dep_time": "2300", "cancelled": "1"},
    )
    requests = [
        ("Q1", 9.0),
        ("Q1", 8.5),
        ("Q1", 23.0),
        ("UNK", 23.0),
        ("Q2", 0.0),
        ("Q3", 9.0),
    ]
    requests_df = table(
        """request_id INT, op_carrier STRING, dep_hour DOUBLE, flight_date DATE,
        origin STRING, dest STRING""",
        [(i, *request, DAY, "AAA", "BBB") for i, request in enumerate(requests)],
    )
    assert collect_sorted_tuples(
        match_requests_to_flights(requests_df, get_latest_flights(raw_df))
    ) == [
        (0, 1, 3600, "delayed"),
        (1, 2, -1800, "on_time"),
        (2, 1, -13 * 3600, "delayed"),
        (3, 6, 0, "cancelled"),
        (4, 6, 23 * 3600, "cancelled"),
        (5, None, None, "no_flight"),
    ]
