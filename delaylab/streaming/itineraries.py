"""Streaming jobs for itinerary requests, deduplicated by id however late a duplicate arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylab.functions.times import week_start, year_month
from delaylab.models.scoring import linear_answers
from delaylab.operators.itineraries import build_trip_features, validate, with_weather
from delaylab.plans.score import RequestSources, read_linear_model
from delaylab.session import run_in_parallel
from delaylab.sources.inputs import ITINERARIES
from delaylab.sources.outputs import Table
from delaylab.sources.scratch import materialize
from delaylab.streaming.batches import Batch, Pace, start, filter_new_rows


def _request_week() -> Column:
    return week_start(F.col("requested_at")).cast("string")


def answer_requests(
    spark: SparkSession,
    sources: RequestSources,
    terms_path: str,
    out_dir: str,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Append one row per request to ``answers`` with its score or its validation errors.

    The model, the airports and the forecasts are read when the stream starts.
    """
    model, forecasts = run_in_parallel(
        spark,
        [
            lambda: read_linear_model(spark, terms_path),
            lambda: materialize(sources.parsed_forecasts(spark)),
        ],
    )
    lookup = sources.lookup(spark)
    answers_table = Table(spark, f"{out_dir}/answers", _request_week())

    def process_batch(batch: Batch) -> None:
        requests = filter_new_rows(
            validate(batch.rows, lookup), answers_table, "request_id"
        )
        flight_dates = requests.select(
            F.col("flight_date").alias("forecast_date")
        ).distinct()
        features = with_weather(
            build_trip_features(requests),
            forecasts.join(flight_dates, "forecast_date", "left_semi"),
        )
        scored = linear_answers(features, model).drop("reasons")
        validation_results = requests.select("request_id", "requested_at", "errors")
        batch.append(
            answers_table, validation_results.join(scored, "request_id", "left")
        )

    request_stream = ITINERARIES.stream(
        spark, sources.requests, trigger.files_per_batch
    )
    return start(request_stream, process_batch, out_dir, trigger)


def count_request_outcomes(
    spark: SparkSession, sources: RequestSources, out_dir: str, trigger: Pace = Pace()
) -> StreamingQuery:
    """Maintain daily request counts in ``outcomes``, grouped by outcome ('ok' or a validation error)."""
    lookup = sources.lookup(spark)
    processed_ids_table = Table(spark, f"{out_dir}/counted", _request_week())
    outcomes_table = Table(
        spark, f"{out_dir}/outcomes", year_month(F.col("request_date"))
    )

    def process_batch(batch: Batch) -> None:
        validation_results = validate(batch.rows, lookup).select(
            "request_id", "requested_at", "errors"
        )
        requests = filter_new_rows(
            validation_results, processed_ids_table, "request_id"
        )
        outcome_names = F.when(F.size("errors") > 0, F.col("errors")).otherwise(
            F.lit(["ok"])
        )
        outcome_counts = requests.select(
            F.col("requested_at").cast("date").alias("request_date"),
            F.explode(outcome_names).alias("outcome"),
            F.lit(1).alias("n_requests"),
            F.col("requested_at").alias("last_requested_at"),
        )
        # Write the ids last so a replayed batch does not drop uncounted requests as duplicates.
        batch.merge(outcomes_table, outcome_counts, _sum_outcome_counts)
        batch.append(processed_ids_table, requests.drop("errors"))

    request_stream = ITINERARIES.stream(
        spark, sources.requests, trigger.files_per_batch
    )
    return start(request_stream, process_batch, out_dir, trigger)


def _sum_outcome_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("request_date", "outcome").agg(
        F.sum("n_requests").alias("n_requests"),
        F.max("last_requested_at").alias("last_requested_at"),
    )
