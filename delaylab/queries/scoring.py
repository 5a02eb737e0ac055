"""Queries that validate, enrich with weather, score and explain delay prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.models import scoring
from delaylab.models.linear import LinearModel
from delaylab.models.preparation import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from delaylab.operators import drift, forecasts, itineraries
from delaylab.operators.joins import filter_to_key_range
from delaylab.operators.matching import match_requests_to_flights
from delaylab.operators.sampling import stratified_split
from delaylab.operators.versions import get_latest_flights
from delaylab.plans.build import Geography
from delaylab.plans.score import RequestSources, read_linear_model, score_with_terms
from delaylab.queries import tables
from delaylab.session import run_in_parallel
from delaylab.sources.inputs import FLIGHTS, ITINERARIES, MODEL_TERMS
from delaylab.sources.scratch import materialize


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return itineraries.deduplicate_requests(ITINERARIES.load(spark, data_dir))


def _load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return itineraries.build_trip_features(
        RequestSources.in_folder(data_dir).validated(spark)
    )


def _load_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return RequestSources.in_folder(data_dir).with_weather(
        materialize(_load_trips(spark, data_dir))
    )


def _load_model(spark: SparkSession, data_dir: str) -> LinearModel:
    return read_linear_model(spark, MODEL_TERMS.path_in(data_dir))


def _load_features_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LinearModel]:
    return run_in_parallel(
        spark,
        [
            lambda: itinerary_features(spark, data_dir),
            lambda: _load_model(spark, data_dir),
        ],
    )


def validate_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather mode and all validation errors for each request."""
    validated_df = RequestSources.in_folder(data_dir).validated(spark)
    return validated_df.select(
        "request_id", "lead_days", "weather_mode", "errors", "is_valid"
    )


def parse_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid forecast responses into typed daily weather records."""
    return RequestSources.in_folder(data_dir).parsed_forecasts(spark)


def forecast_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecasts as of request time for each near-term request."""
    return itineraries.get_forecast_weather(
        _load_requests(spark, data_dir), parse_forecasts(spark, data_dir)
    )


def scenario_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map scenario labels to numeric weather values for requests beyond the forecast horizon."""
    return itineraries.get_scenario_weather(_load_requests(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasts with actual station readings, by lead time in days and weather field."""
    lookup = RequestSources.in_folder(data_dir).lookup(spark)
    weather = Geography.in_folder(data_dir).weather(spark, lookup)
    return forecasts.forecast_accuracy(parse_forecasts(spark, data_dir), weather)


def itinerary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features for each valid request, using the training column names."""
    return _load_model_inputs(spark, data_dir).select("request_id", *FEATURES)


def score_itineraries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the saved linear model's predictions: probability, bands and reasons."""
    sources = RequestSources.in_folder(data_dir)
    terms_path = MODEL_TERMS.path_in(data_dir)
    return score_with_terms(
        spark, sources, terms_path, tables.resolve_output_dir(spark, out_dir)
    ).scored


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five model terms with the largest effect on each request's delay odds."""
    return scoring.contributions(*_load_features_and_model(spark, data_dir))


def rule_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to six rule-based risk factors for each valid request."""
    return _load_trips(spark, data_dir).select(
        "request_id", itineraries.rule_based_risk_factors().alias("factors")
    )


def scenario_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request under all seven weather scenarios."""
    return scoring.scenario_what_if(
        _load_trips(spark, data_dir), _load_model(spark, data_dir)
    )


def best_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request's delay risk with the best and worst departure hours for that trip."""
    return scoring.best_departure_hours(*_load_features_and_model(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the training set and the requests, by feature and weather mode."""
    columns = ("row_id", "is_delayed", *FEATURES)
    processed_df, requests_df = run_in_parallel(
        spark,
        [
            lambda: materialize(tables.processed(spark, data_dir).select(*columns)),
            lambda: materialize(
                _load_model_inputs(spark, data_dir).select("weather_mode", *FEATURES)
            ),
        ],
    )
    train_df = stratified_split(processed_df).filter(F.col("split") == "train")
    return drift.compute_feature_drift(
        train_df, requests_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )


def match_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request's predicted risk to the actual outcome of its best-matching flight."""
    trips_df = materialize(_load_model_inputs(spark, data_dir))
    scored_df = scoring.linear_answers(trips_df, _load_model(spark, data_dir))
    flight_dates_df = trips_df.select(F.col("flight_date").alias("fl_date"))
    flights_df = filter_to_key_range(
        get_latest_flights(FLIGHTS.load(spark, data_dir)), flight_dates_df
    )
    predictions_df = scored_df.select("request_id", "probability", "risk_band")
    return predictions_df.join(
        match_requests_to_flights(trips_df, flights_df), "request_id"
    )
