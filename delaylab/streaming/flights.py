"""Streams of flights: the processed table and daily delay rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylab.operators.cleaning import clean_flights, get_rejected_flights
from delaylab.operators.rates import delay_rates
from delaylab.plans.build import Geography, flight_table, processed_path
from delaylab.session import run_in_parallel
from delaylab.sources.inputs import FLIGHTS
from delaylab.sources.outputs import Table
from delaylab.sources.scratch import materialize
from delaylab.streaming.batches import Batch, Pace, start


def process_flights(
    spark: SparkSession,
    flights_path: str,
    geo_sources: Geography,
    out_dir: str,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Append valid flights to ``processed``, and the rest to ``rejected`` with their outcome.

    Airports and weather are read when the stream starts. Flights do not wait for late weather data.
    """
    weather = geo_sources.weather(spark)
    processed_table = flight_table(spark, processed_path(out_dir))
    rejected_table = Table(spark, f"{out_dir}/rejected")

    def process_batch(batch: Batch) -> None:
        run_in_parallel(
            spark,
            [
                lambda: batch.append(
                    processed_table, weather.enrich(clean_flights(batch.rows))
                ),
                lambda: batch.append(rejected_table, get_rejected_flights(batch.rows)),
            ],
        )

    return start(
        FLIGHTS.stream(spark, flights_path, trigger.files_per_batch),
        process_batch,
        out_dir,
        trigger,
    )


def track_daily_rates(
    spark: SparkSession, flights_path: str, out_dir: str, trigger: Pace = Pace()
) -> StreamingQuery:
    """Incrementally update ``daily_rates``. The state is one row of totals per origin and day."""
    flights_df = clean_flights(
        FLIGHTS.stream(spark, flights_path, trigger.files_per_batch)
    )
    totals_df = delay_rates(
        flights_df, "origin", "fl_date", max_arr_delay=F.max("arr_delay")
    )
    table = flight_table(spark, f"{out_dir}/daily_rates")

    def upsert_batch(batch: Batch) -> None:
        # Reading the batch updates the state store, so materialize it once, even on a replay.
        batch.merge(table, materialize(batch.rows), _get_latest_totals)

    return start(totals_df, upsert_batch, out_dir, trigger)


def _get_latest_totals(totals_df: DataFrame) -> DataFrame:
    """Return the latest totals for each origin and day.

    Totals only increase, so the row with the most flights is the latest.
    """
    latest_totals = F.max(
        F.struct("n_flights", "n_delayed", "delay_rate", "max_arr_delay")
    )
    daily_df = totals_df.groupBy("origin", "fl_date").agg(latest_totals.alias("day"))
    return daily_df.select("origin", "fl_date", "day.*")
