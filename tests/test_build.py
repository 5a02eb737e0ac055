"""Tests for cleaning, building and profiling flights on a synthetic three-airport dataset."""

import math
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from delaylab.errors import MissingColumnsError, MissingInputError
from delaylab.functions.weather import LEGS, weather_columns
from delaylab.operators import cleaning, rotations
from delaylab.plans import build
from delaylab.plans.profile import CHARTS, REPORT_FILE, write_profile
from delaylab.queries.sql import load_statement
from delaylab.session import create_local_dataframe
from delaylab.sources.inputs import AIRPORTS, STATION_DAILY, STATIONS
from delaylab.sources.outputs import VersionedOutput, Table
from tests.comparing import assert_same_table
from tests.samples import (
    EDGE_CASE_FILE_NAMES,
    make_raw_flights,
    make_input_df,
    collect_sorted_tuples,
    write_files,
)


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory) -> str:
    input_dir = str(tmp_path_factory.mktemp("world"))
    airports = [
        (1, "Abroad", 0.0, 0.0, "FR", "AAA"),
        (2, "Alpha", 40.0, -100.0, "US", "AAA"),
        (3, "Later Alpha", 30.0, -80.0, "US", "AAA"),
        (4, "Bravo", 30.0, -80.0, "US", "BBB"),
        (5, "Charlie", None, -90.0, "US", "CCC"),
    ]
    base_reading = {"station_id": "west", "obs_date": date(2024, 1, 15)}
    tables = {
        "airports": create_local_dataframe(spark, airports, AIRPORTS.schema),
        "stations": create_local_dataframe(
            spark, [("west", 41.0, -101.0), ("east", 30.0, -81.0)], STATIONS.schema
        ),
        "station_daily": make_input_df(
            spark,
            STATION_DAILY,
            base_reading | {"reading_id": 2, "tmax": 9.0, "prcp": 9.0},
            base_reading | {"reading_id": 1, "tmax": 5.0, "prcp": math.nan},
            base_reading | {"reading_id": 1, "tmax": 5.0, "prcp": math.nan},
            base_reading | {"reading_id": 3, "tmax": 20.0, "station_id": "east"},
        ),
        "flights": make_raw_flights(
            spark,
            {"fl_date": "1/15/2024 10:00:00 PM", "arr_delay": "16", "distance": "1200"},
            {"origin": "BBB", "dest": "AAA"},
            {"origin": "CCC", "dest": "aaa"},
            {"fl_date": "2024-01-16"},
            {"cancelled": "1"},
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return input_dir


@pytest.fixture
def built(spark, world, tmp_path):
    def run_build(geo_sources=None, **options):
        geo_sources = geo_sources or build.Geography.in_folder(world)
        flights_path = f"{world}/flights.parquet"
        return build.build_from_table(
            spark,
            flights_path,
            geo_sources,
            str(tmp_path),
            build.BuildOptions(**options),
        )

    return run_build


def test_rejected_rows_are_quarantined_with_first_matching_rule(spark, tmp_path):
    raw_df = make_raw_flights(
        spark,
        {"arr_delay": "15", "cancelled": "x", "origin": None},
        {"arr_delay": "15.01"},
        {"cancelled": "1", "diverted": "1"},
        {"diverted": "1.0", "arr_delay": None},
        {"arr_delay": "nan", "fl_date": None},
        {"fl_date": "2024-13-01", "crs_dep_time": "x"},
        {"crs_dep_time": "2400", "source_file": "other.csv"},
    )
    valid_rows = collect_sorted_tuples(
        cleaning.clean_flights(raw_df), "row_id", "origin", "is_delayed", "day_of_week"
    )
    assert valid_rows == [(1, "nan", 0, 0), (2, "AAA", 1, 0)]
    counts_df = build.quarantine_and_count_rows(raw_df, str(tmp_path))
    assert collect_sorted_tuples(counts_df.filter("source_file = 'other.csv'")) == [
        ("other.csv", "bad_time", 1, 1.0)
    ]
    reasons = ["cancelled", "diverted", "no_delay", "bad_date", "bad_time"]
    quarantined = [
        (*row, reason)
        for row, reason in zip(collect_sorted_tuples(raw_df)[2:], reasons, strict=True)
    ]
    assert collect_sorted_tuples(Table(spark, str(tmp_path)).read()) == quarantined


def test_error_lists_missing_flight_columns(spark):
    with pytest.raises(MissingColumnsError, match="origin, distance"):
        cleaning.clean_flights(make_raw_flights(spark, {}).drop("distance", "origin"))


def test_rank_by_time_falls_back_to_departure_then_arrival_time(spark):
    times = [("x", "900"), ("1000", "1100"), ("930", "1000")]
    raw_df = make_raw_flights(
        spark, *({"dep_time": dep, "arr_time": arr} for dep, arr in times)
    )

    def get_ranked_ids(df):
        return [
            row_id
            for _, row_id in collect_sorted_tuples(
                cleaning.rank_by_time(df), "position", "row_id"
            )
        ]

    assert get_ranked_ids(raw_df.drop("fl_date")) == [3, 2, 1]
    assert get_ranked_ids(raw_df.drop("fl_date", "dep_time")) == [1, 3, 2]


def test_delay_chain_skips_dropped_flights_and_ends_at_on_time_leg(spark):
    departures = [
        ("600", "99"),
        ("600", "20"),
        ("800", None),
        ("1000", "30"),
        ("1200", "0"),
        ("1400", "40"),
    ]
    legs = [{"crs_dep_time": time, "arr_delay": delay} for time, delay in departures]
    raw_df = make_raw_flights(spark, *legs, {"tail_num": " ", "arr_delay": "50"})
    chains_df = rotations.find_delay_chains(rotations.get_aircraft_legs(raw_df))
    assert collect_sorted_tuples(
        chains_df, "first_row_id", "n_legs", "total_minutes"
    ) == [(2, 2, 50.0), (6, 1, 40.0)]


@pytest.mark.usefixtures("like_a_cluster")
def test_enrichment_does_not_drop_or_duplicate_flights(spark, built, tmp_path):
    result = built()
    assert (result.n_rows, result.n_columns) == (4, 25)
    columns = ("row_id", "origin_lat", "origin_lon", "w_tmax", "w_prcp", "dw_tmax")
    assert collect_sorted_tuples(result.rows, *columns) == [
        (1, 40.0, -100.0, 5.0, None, 20.0),
        (2, 30.0, -80.0, 20.0, None, 5.0),
        (3, None, -90.0, None, None, None),
        (4, 40.0, -100.0, None, None, None),
    ]
    cache_df = Table(spark, f"{tmp_path}/weather_dest").read()
    assert collect_sorted_tuples(cache_df, "leg", "airport", "station_id") == [
        ("dest", "AAA", "west"),
        ("dest", "BBB", "east"),
    ]


def test_build_respects_row_and_weather_key_limits(spark, built, tmp_path):
    result = built(weather_legs=["origin"], max_rows=3, max_weather_keys=0)
    assert (result.n_rows, result.n_columns) == (3, 21)
    assert collect_sorted_tuples(result.rows, "w_tmax") == [(None,)] * 3
    cache_df = Table(spark, f"{tmp_path}/weather_origin").read()
    assert (cache_df.count(), dict(cache_df.dtypes)["tmax"]) == (0, "double")


def test_sample_has_weather_for_sampled_keys_only(spark, data_dir, database, tmp_path):
    def build_sample():
        flights_path = f"{data_dir}/flights.parquet"
        geo_sources = build.Geography.in_folder(data_dir)
        options = build.BuildOptions(max_rows=500, max_weather_keys=120)
        return build.build_marked_sample(
            spark, flights_path, geo_sources, str(tmp_path), options
        )

    flagged_df = build_sample()
    reference = database.sql(load_statement("build_processed_flights")).to_arrow_table()
    assert_same_table(flagged_df.select(reference.column_names).toArrow(), reference)
    expected_df = flagged_df.filter("in_sample")
    for leg in LEGS:
        sampled_keys = set(
            collect_sorted_tuples(flagged_df.filter(f"{leg}_key_drawn"), leg, "fl_date")
        )
        cached_keys = collect_sorted_tuples(
            Table(spark, f"{tmp_path}/weather_{leg}").read(), "airport", "fl_date"
        )
        assert len(sampled_keys) == 120 and set() < set(cached_keys) <= sampled_keys
        for name in weather_columns([leg]):
            expected_df = expected_df.withColumn(
                name, F.when(F.col(f"{leg}_key_drawn"), F.col(name))
            )
    written_rows = collect_sorted_tuples(Table(spark, f"{tmp_path}/processed").read())
    assert len(written_rows) == 500 and written_rows == collect_sorted_tuples(
        expected_df, *reference.column_names
    )
    assert collect_sorted_tuples(build_sample()) == collect_sorted_tuples(flagged_df)


def test_build_resolves_column_aliases_and_partitions_by_month(spark, world, tmp_path):
    record = {
        "fl_date": "not this one",
        "FlightDate": "2024-02-01",
        "IATA Code Reporting Airline": " NA",
        "Reporting_Airline": "Q1",
        " Origin": "AAA",
        "dest": "BBB",
        "CRSDepTime": "930",
        "ArrDelay": "16",
        "Cancelled": "0",
        "Diverted": "0",
        "Distance": "5",
        "Month": "Feb.",
    }
    raw_df = spark.range(2).select(
        *(F.lit(value).alias(name) for name, value in record.items())
    )
    options = build.BuildOptions(weather_legs=[], keep_other_columns=True)
    processed_df = build.build_from_rows(
        raw_df, build.Geography.in_folder(world), str(tmp_path), options
    ).rows
    extra_columns = ["fl_date_2", "IATA_Code_Reporting_Airline", "Month_2"]
    assert processed_df.columns[-3:] == extra_columns
    assert collect_sorted_tuples(
        processed_df, "row_id", "op_carrier", "month", "origin_lat", *extra_columns
    ) == [(row_id, "Q1", 2, 40.0, "not this one", " NA", "Feb.") for row_id in (1, 2)]
    output_table = Table(spark, f"{tmp_path}/processed")
    assert (
        output_table.read(["2024-02"]).count(),
        output_table.read(["2024-01"]).inputFiles(),
    ) == (2, [])
    with pytest.raises(MissingColumnsError, match="arr_delay"):
        build.build_from_rows(
            raw_df.drop("ArrDelay"), build.Geography.in_folder(world), str(tmp_path)
        )


def test_rerun_overwrites_table_and_needs_no_stations_without_weather(built, world):
    airports_only = build.Geography(f"{world}/airports.parquet")
    built(airports_only, weather_legs=[], max_rows=1)
    result = built(airports_only, weather_legs=[])
    assert (result.n_rows, result.n_columns) == (4, 17)


def test_build_raises_when_airports_input_is_missing(built, world):
    with pytest.raises(MissingInputError, match="airports"):
        built(replace(build.Geography.in_folder(world), airports=f"{world}/absent"))


def test_build_handles_edge_case_file_names_and_missing_columns(spark, world, tmp_path):
    minimal_csv = "FlightDate,CRSDepTime,ArrDelay,Origin\n2024-01-15,930,16,AAA\n"
    files = dict.fromkeys(EDGE_CASE_FILE_NAMES, minimal_csv)
    files["undated.csv"] = "OP_CARRIER,DEST,CANCELLED,DIVERTED,DISTANCE\nQ1,BBB,0,0,5\n"
    landing_dir = write_files(tmp_path / "landing", files)
    geo_sources = build.Geography.in_folder(world)
    processed_df = build.build_from_files(
        spark, landing_dir, geo_sources, f"{tmp_path}/out"
    ).rows
    assert collect_sorted_tuples(
        processed_df, "file_path", "dest", "distance", "w_tmax"
    ) == [(name, "nan", None, 5.0) for name in EDGE_CASE_FILE_NAMES]


def test_profile_report_is_written_without_weather(spark, built, tmp_path):
    metrics_df = write_profile(spark, built(weather_legs=[]).path, f"{tmp_path}/report")
    report_dir = VersionedOutput(spark, f"{tmp_path}/report").folder
    report = (report_dir / REPORT_FILE).read_text()
    assert all(text in report for text in ("4 flights", "25.00%", "1,200.00", "09:00"))
    assert "w_tmax" not in report
    assert set(report_dir.children()) == {
        REPORT_FILE,
        *(f"{chart}.csv" for chart in CHARTS),
    }
    assert ("peak", "09", "delay_rate", 0.25) in collect_sorted_tuples(metrics_df)


def test_profile_of_empty_table_includes_null_metrics(spark, built, tmp_path):
    empty_result = built(weather_legs=[], max_rows=0)
    metrics = collect_sorted_tuples(
        write_profile(spark, empty_result.path, f"{tmp_path}/report")
    )
    assert ("target", "all", "delay_rate", None) in metrics
    assert ("summary", "distance", "n_values", 0) in metrics
    assert ("correlation", "month", "distance", None) in metrics


def test_profile_raises_when_processed_table_is_missing(spark, tmp_path):
    with pytest.raises(MissingInputError, match="processed table"):
        write_profile(spark, f"{tmp_path}/absent", f"{tmp_path}/report")


@pytest.mark.parametrize(("n_tasks", "is_dealt_out"), [(1, True), (4, False)])
def test_rebalances_before_write_only_when_input_partitions_span_many_months(
    spark, world, tmp_path, written_plans, n_tasks, is_dealt_out
):
    days = [date(2020 + i // 12, i % 12 + 1, 5) for i in range(40)]
    raw_df = make_raw_flights(
        spark, *({"fl_date": f"{day.month}/5/{day.year}"} for day in days)
    )
    geo_sources = build.Geography.in_folder(world)
    options = build.BuildOptions(weather_legs=())
    result = build.build_from_rows(
        raw_df.repartition(n_tasks), geo_sources, str(tmp_path), options
    )
    assert ("REBALANCE_PARTITIONS_BY_COL" in written_plans()) == is_dealt_out
    assert collect_sorted_tuples(result.rows, "row_id", "fl_date") == list(
        enumerate(days, start=1)
    )
    assert len(Table(spark, result.path).file_counts()) == 40
