"""Stored tables are consistent regardless of input order, batching, replays or interruptions."""

import random
import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from delaylab.operators.cleaning import clean_flights
from delaylab.operators.versions import get_latest_flights
from delaylab.plans import incremental
from delaylab.plans.build import Geography, flight_table
from delaylab.plans.refresh import refresh_processed
from delaylab.plans.score import RequestSources
from delaylab.queries import upkeep
from delaylab.queries.sql import load_statement
from delaylab.session import create_local_dataframe
from delaylab.sources.inputs import (
    AIRPORTS,
    FLIGHTS,
    FORECASTS,
    MODEL_TERMS,
    PREDICTIONS,
    STATION_DAILY,
    STATIONS,
)
from delaylab.sources.outputs import Table
from delaylab.sources.scratch import materialize
from delaylab.streaming import batches
from delaylab.streaming.batches import Batch
from delaylab.streaming.flights import process_flights, track_daily_rates
from delaylab.streaming.forecasts import track_latest_forecasts
from delaylab.streaming.itineraries import answer_requests, count_request_outcomes
from delaylab.streaming.monitor import FlightLabelCache, monitor_models
from tests.comparing import assert_same_table
from tests.samples import (
    Stopped,
    make_raw_flights,
    make_input_df,
    collect_sorted_tuples,
)

RESENT_FILE_METADATA = {"source_file": "march.csv", "landed_at": datetime(2024, 4, 12)}
INPUT_TABLES = (
    "flights",
    "airports",
    "stations",
    "station_daily",
    "itineraries",
    "forecasts",
    "model_terms",
    "predictions",
)

# Each case: (source table, target table, reference SQL name, function that starts the stream).
STREAM_CASES = [
    (
        "flights",
        "processed",
        "build_processed_flights",
        lambda spark, data_dir, *sink_args: process_flights(
            spark, FLIGHTS.path_in(data_dir), Geography.in_folder(data_dir), *sink_args
        ),
    ),
    (
        "flights",
        "daily_rates",
        "daily_delay_rates",
        lambda spark, data_dir, *sink_args: track_daily_rates(
            spark, FLIGHTS.path_in(data_dir), *sink_args
        ),
    ),
    (
        "forecasts",
        "latest",
        "latest_forecasts",
        lambda spark, data_dir, *sink_args: track_latest_forecasts(
            spark, FORECASTS.path_in(data_dir), *sink_args
        ),
    ),
    (
        "itineraries",
        "answers",
        "request_answers",
        lambda spark, data_dir, *sink_args: answer_requests(
            spark,
            RequestSources.in_folder(data_dir),
            MODEL_TERMS.path_in(data_dir),
            *sink_args,
        ),
    ),
    (
        "itineraries",
        "outcomes",
        "daily_request_outcomes",
        lambda spark, data_dir, *sink_args: count_request_outcomes(
            spark, RequestSources.in_folder(data_dir), *sink_args
        ),
    ),
    (
        "predictions",
        "weekly",
        "weekly_model_quality",
        lambda spark, data_dir, *sink_args: monitor_models(
            spark, PREDICTIONS.path_in(data_dir), FLIGHTS.path_in(data_dir), *sink_args
        ),
    ),
]


def test_load_deliveries_is_idempotent_and_skips_unaffected_partitions(
    spark, tmp_path, stop_before_publishing
):
    path = f"{tmp_path}/clean"
    raw_df = make_raw_flights(
        spark,
        {},
        {"fl_date": "2024-02-01"},
        RESENT_FILE_METADATA,
        RESENT_FILE_METADATA | {"fl_date": "2024-03-01"},
    )
    incremental.load_deliveries(raw_df.where("source_file = 'january.csv'"), path)
    february_files = flight_table(spark, path).read(["2024-02"]).inputFiles()
    stop_before_publishing("clean")
    with pytest.raises(Stopped):
        incremental.load_deliveries(raw_df, path)
    incremental.load_deliveries(raw_df, path)
    summary_df = incremental.summarise_loaded_months(
        incremental.load_deliveries(raw_df, path)
    )
    assert collect_sorted_tuples(summary_df, "month", "n_flights", "n_files") == [
        (1, 2, 2),
        (2, 1, 1),
        (3, 1, 1),
    ]
    assert flight_table(spark, path).read(["2024-02"]).inputFiles() == february_files


def test_merge_corrections_keeps_latest_version_when_merged_out_of_order(
    spark, tmp_path, stop_before_publishing
):
    correction = {
        "fl_date": "1/15/2024",
        "origin": " AAA",
        "arr_delay": "40",
        "cancelled": "1",
    }
    raw_df = make_raw_flights(
        spark,
        RESENT_FILE_METADATA | correction,
        {},
        {},
        {"origin": "aaa"},
        {"flight_number": "NA"},
    )
    incremental.merge_corrections(
        raw_df.where("source_file = 'march.csv'"), str(tmp_path)
    )
    stop_before_publishing("current")
    with pytest.raises(Stopped):
        incremental.merge_corrections(raw_df, str(tmp_path))
    assert Table(spark, f"{tmp_path}/current").read().count() == 1
    incremental.merge_corrections(raw_df, str(tmp_path))
    current_df = incremental.merge_corrections(raw_df, str(tmp_path))
    assert collect_sorted_tuples(
        current_df, "row_id", "arr_delay", "is_delayed", "n_versions"
    ) == [
        (1, 40, None, 3),
        (4, 0, 0, 1),
    ]
    assert (
        collect_sorted_tuples(Table(spark, f"{tmp_path}/quarantine").read())
        == collect_sorted_tuples(raw_df)[-1:]
    )


@pytest.mark.parametrize(
    "job", [incremental.load_deliveries, incremental.merge_corrections]
)
def test_incremental_job_reads_only_new_deliveries_in_one_scan(
    spark, tmp_path, written_plans, job
):
    raw_df = materialize(make_raw_flights(spark, {}, RESENT_FILE_METADATA))
    job(raw_df.where("source_file = 'january.csv'"), str(tmp_path))
    written_plans()
    job(raw_df, str(tmp_path))
    raw_scan_pattern = r"PushedFilters: (.*)\nReadSchema: struct<row_id.*crs_dep"
    (pushed_filters,) = re.findall(raw_scan_pattern, written_plans())
    assert "GreaterThanOrEqual(landed_at,2024-04-12" in pushed_filters


def test_weather_backfill_inserts_each_key_once(
    spark, table, tmp_path, stop_before_publishing, written_plans
):
    airports_df = table("code STRING, station_id STRING", [("AAA", "west")])
    flights_df = clean_flights(make_raw_flights(spark, {}, {"fl_date": "2024-01-16"}))

    def run_backfill(*readings):
        rows = (
            {
                "station_id": "west",
                "obs_date": date(2024, 1, day),
                "tmax": tmax,
                "reading_id": day,
            }
            for day, tmax in readings
        )
        readings_df = materialize(make_input_df(spark, STATION_DAILY, *rows))
        path = f"{tmp_path}/cache"
        cache_df = incremental.backfill_weather_cache(
            flights_df, airports_df, readings_df, path
        )
        return collect_sorted_tuples(cache_df, "filled_in_run", "tmax")

    assert run_backfill((15, None)) == [(1, None)]
    stop_before_publishing("cache")
    with pytest.raises(Stopped):
        run_backfill((15, 5.0), (16, 6.0))
    written_plans()
    assert run_backfill((15, 5.0), (16, 6.0)) == [(1, None), (2, 6)]
    assert "GreaterThanOrEqual(obs_date,2024-01-16)" in written_plans()
    assert run_backfill((15, 5.0), (16, 7.0)) == [(1, None), (2, 6)]


def test_refresh_rewrites_only_changed_partitions(
    spark, tmp_path, stop_before_publishing
):
    first_load_at = datetime(2024, 5, 1)
    second_load_at = datetime(2024, 6, 1)
    initial_rows = [
        {"fl_date": f"2024-0{month}-15", "landed_at": first_load_at}
        for month in (1, 2, 3, 4)
    ]
    corrections = [
        initial_rows[0] | {"arr_delay": "50"},
        initial_rows[1] | {"cancelled": "1"},
        {"origin": ""},
    ]
    readings = [
        (1, 3, 5.0, first_load_at),
        (2, 3, 9.0, second_load_at),
        (3, 4, 5.0, first_load_at),
        (4, 4, 5.0, second_load_at),
    ]
    inputs = {
        "flights": make_raw_flights(
            spark,
            *initial_rows,
            *(row | {"landed_at": second_load_at} for row in corrections),
        ),
        "airports": create_local_dataframe(
            spark, [(1, "Alpha", 40.0, -100.0, "US", "AAA")], AIRPORTS.schema
        ),
        "stations": create_local_dataframe(
            spark, [("west", 41.0, -101.0)], STATIONS.schema
        ),
        "station_daily": create_local_dataframe(
            spark,
            [
                (
                    reading_id,
                    "west",
                    date(2024, month, 15),
                    tmax,
                    *[None] * 3,
                    received_at,
                )
                for reading_id, month, tmax, received_at in readings * 2
            ],
            STATION_DAILY.schema,
        ),
    }
    for name, df in inputs.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    target_table = Table(spark, f"{tmp_path}/out/processed")
    geo_sources = Geography.in_folder(tmp_path)

    def run_refresh(cutoff):
        raw_path = FLIGHTS.path_in(tmp_path)
        out_dir = f"{tmp_path}/out"
        processed_df = refresh_processed(spark, raw_path, geo_sources, out_dir, cutoff)
        return collect_sorted_tuples(
            processed_df, "month", "row_id", "w_tmax", "changed_in_run"
        )

    assert run_refresh(second_load_at) == [
        (1, 1, None, 1),
        (2, 2, None, 1),
        (3, 3, 5, 1),
        (4, 4, 5, 1),
    ]
    april_folders = target_table.current_folders(["2024-04"])
    stop_before_publishing("processed")
    with pytest.raises(Stopped):
        run_refresh(None)
    assert target_table.read().count() == 4
    for cutoff in (None, second_load_at, None):
        assert run_refresh(cutoff) == [(1, 5, None, 2), (3, 3, 9, 2), (4, 4, 5, 1)]
    assert (target_table.version, target_table.current_folders(["2024-04"])) == (
        2,
        april_folders,
    )
    assert collect_sorted_tuples(
        Table(spark, f"{tmp_path}/out/quarantine").read(), "row_id"
    ) == [(7,)]


def test_compaction_writes_one_file_per_month(spark, data_dir, database, tmp_path):
    monthly_stats = upkeep.compact_processed_table(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    expected = database.sql(load_statement("build_processed_flights")).to_arrow_table()
    location = Table(spark, f"{tmp_path}/processed").location()
    assert_same_table(spark.read.parquet(location).toArrow(), expected)
    assert (monthly_stats.n_flights.sum(), set(monthly_stats.n_files_after)) == (
        len(expected),
        {1},
    )
    assert monthly_stats.n_files_before.max() > 1


def test_label_cache_parses_only_requested_id_ranges_once(spark, written_plans):
    label_cache = FlightLabelCache(
        materialize(make_raw_flights(spark, *[{}] * 40)), range_bits=3
    )
    predictions_df = create_local_dataframe(
        spark, [[9], [33], [-5], [2**63 - 1]], "row_id BIGINT"
    )
    assert collect_sorted_tuples(label_cache.around(predictions_df)) == [
        (i, 0) for i in [*range(8, 16), *range(32, 40)]
    ]
    assert "GreaterThanOrEqual(row_id,32)" in written_plans()
    assert label_cache.around(predictions_df.where("row_id = 9")).count() == 8
    assert written_plans() == ""


def test_older_reading_does_not_overwrite_newer_reading(spark, tmp_path):
    reading_key = {"station_id": "west", "obs_date": date(2024, 1, 15)}
    newer = reading_key | {"reading_id": 1, "received_at": datetime(2024, 3, 1)}
    older = reading_key | {
        "reading_id": 2,
        "received_at": datetime(2024, 1, 16),
        "tmax": 5.0,
    }
    results = []
    for reading in (newer, newer, older, newer):
        current_df = incremental.merge_readings(
            make_input_df(spark, STATION_DAILY, reading), str(tmp_path)
        )
        results += collect_sorted_tuples(current_df, "reading_id", "tmax", "is_revised")
    assert results == [
        (1, None, False),
        (1, None, False),
        (1, None, True),
        (1, None, True),
    ]


def test_stream_append_raises_after_checkpoint_loss(spark, tmp_path):
    target_table = Table(spark, str(tmp_path))
    df = spark.range(1)
    Batch(df, "first stream", 0).append(target_table, df)
    with pytest.raises(RuntimeError, match="checkpoint"):
        Batch(df, "second stream", 0).append(target_table, df)


def test_stream_compaction_limits_folder_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "_APPENDS_PER_COMPACTION", 4)
    target_table = Table(spark, str(tmp_path))
    df = spark.range(0, 1, numPartitions=1)
    for batch_id in [*range(10), 9]:
        Batch(df, "stream", batch_id).append(target_table, df)
    assert (
        target_table.read().count() == 10 and len(target_table.current_folders()) <= 4
    )


def test_get_latest_flights_does_not_sort_before_shuffle(spark, data_dir, capsys):
    get_latest_flights(FLIGHTS.load(spark, data_dir)).explain()
    after_shuffle, _, before_shuffle = capsys.readouterr().out.partition(
        "Exchange hashpartitioning(fl_date"
    )
    assert (
        "max_by" in after_shuffle
        and "FileScan" in before_shuffle
        and "Sort" not in before_shuffle
    )


def test_revise_writes_once_and_publishes_only_changed_partitions(
    spark, table, tmp_path, written_plans
):
    def make_monthly_df(version, *months):
        return table(
            "fl_date DATE, version INT",
            [(date(2024, month, 1), version) for month in months],
        )

    target_table = flight_table(spark, str(tmp_path))
    target_table.replace(make_monthly_df(1, 1, 2, 3))
    january_folders = target_table.current_folders(["2024-01"])
    _ = written_plans()
    target_table.revise(
        make_monthly_df(2, 1, 2, 4), lambda df: {"2024-02", "2024-03", "2024-04"}, run=2
    )
    plans = written_plans()
    assert plans.count("== Physical Plan ==") == 1 and "Exchange" not in plans
    assert [
        (fl_date.month, version)
        for fl_date, version in collect_sorted_tuples(target_table.read())
    ] == [(1, 1), (2, 2), (4, 2)]
    assert (target_table.current_folders(["2024-01"]), target_table.notes) == (
        january_folders,
        {"run": 2},
    )
    assert sorted(folder[-2:] for folder in target_table.superseded_folders()) == [
        "01",
        "02",
        "03",
    ]
