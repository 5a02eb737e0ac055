"""Batch scoring jobs that read a request table and write predictions and rejected requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.models import scoring
from delaylab.models.bundles import ready_bundles
from delaylab.models.linear import LinearModel
from delaylab.operators.airports import DEFAULT_COUNTRY, airport_lookup
from delaylab.operators.forecasts import parse_forecasts
from delaylab.operators.itineraries import build_trip_features, validate, with_weather
from delaylab.session import run_in_parallel
from delaylab.sources.csv_tables import read_airports
from delaylab.sources.inputs import AIRPORTS, FORECASTS, ITINERARIES, MODEL_TERMS
from delaylab.sources.outputs import Table
from delaylab.sources.scratch import materialize


@dataclass(frozen=True)
class RequestSources:
    """Input paths for the requests and the airport and forecast data used to score them."""

    requests: str
    airports: str
    forecasts: str
    country: str = DEFAULT_COUNTRY

    @classmethod
    def in_folder(cls, data_dir: str) -> RequestSources:
        return cls(
            *(table.path_in(data_dir) for table in (ITINERARIES, AIRPORTS, FORECASTS))
        )

    def lookup(self, spark: SparkSession) -> DataFrame:
        return airport_lookup(read_airports(spark, self.airports), self.country)

    def parsed_forecasts(self, spark: SparkSession) -> DataFrame:
        return parse_forecasts(FORECASTS.read(spark, self.forecasts))

    def with_weather(self, requests: DataFrame) -> DataFrame:
        """Add weather to materialized requests, reading only the forecasts in their date range."""
        forecast_requests = requests.filter(F.col("weather_mode") == "forecast")
        min_date, max_date = forecast_requests.agg(
            F.min("flight_date"), F.max("flight_date")
        ).first()
        raw_forecasts = FORECASTS.read(requests.sparkSession, self.forecasts)
        forecasts_in_range = raw_forecasts.filter(
            F.col("forecast_date").between(min_date, max_date)
        )
        return with_weather(requests, parse_forecasts(forecasts_in_range))

    def validated(self, spark: SparkSession) -> DataFrame:
        return validate(ITINERARIES.read(spark, self.requests), self.lookup(spark))


@dataclass(frozen=True)
class ScoringResult:
    """The two output tables. Every distinct request is in exactly one of them."""

    scored: DataFrame
    rejected: DataFrame


def read_linear_model(spark: SparkSession, terms_path: str) -> LinearModel:
    return LinearModel.from_table(MODEL_TERMS.read(spark, terms_path))


def score_with_terms(
    spark: SparkSession, sources: RequestSources, terms_path: str, out_dir: str
) -> ScoringResult:
    """Score all requests with one linear model; write ``scored`` and ``rejected``."""
    model = read_linear_model(spark, terms_path)
    inputs, rejected = _prepare_inputs_and_rejects(spark, sources, out_dir)
    predictions = scoring.linear_answers(inputs, model)
    return ScoringResult(
        Table(spark, f"{out_dir}/scored").replace(predictions), rejected
    )


def score_with_bundles(
    spark: SparkSession, sources: RequestSources, models_dir: str, out_dir: str
) -> ScoringResult:
    """Score each request with the trained model it specifies; write ``scored`` and ``rejected``."""
    bundles = ready_bundles(spark, models_dir)
    inputs, rejected = _prepare_inputs_and_rejects(spark, sources, out_dir)
    predictions = scoring.bundle_answers(materialize(inputs), bundles)
    return ScoringResult(
        Table(spark, f"{out_dir}/scored").replace(predictions), rejected
    )


def _prepare_inputs_and_rejects(
    spark: SparkSession, sources: RequestSources, out_dir: str
) -> list[DataFrame]:
    """Build model inputs for valid requests and write invalid ones with their errors; return both."""
    validated = materialize(sources.validated(spark))
    invalid = validated.filter(~F.col("is_valid")).select(*ITINERARIES.types, "errors")
    return run_in_parallel(
        spark,
        [
            lambda: sources.with_weather(build_trip_features(validated)),
            lambda: Table(spark, f"{out_dir}/rejected").replace(invalid),
        ],
    )


def backtest(processed: DataFrame, terms_path: str, scores_path: str) -> DataFrame:
    """Write a linear model's probability for every historical flight; return monthly metrics."""
    spark = processed.sparkSession
    scores = scoring.score_flights(processed, read_linear_model(spark, terms_path))
    return scoring.monthly_quality(Table(spark, scores_path).replace(scores))
