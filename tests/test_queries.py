"""Test the predefined queries against brute-force reference SQL and check their query plans."""

import re

import numpy as np
import pytest

from delaylab.queries import (
    evaluation,
    features,
    flights,
    places,
    reports,
    scoring,
    tables,
    upkeep,
)
from delaylab.queries.sql import load_statement

EXACT_QUERIES = [
    flights.normalize_file_headers,
    flights.check_required_columns,
    flights.parse_flight_fields,
    flights.clean_flights,
    flights.cleaning_funnel,
    flights.flights_in_time_order,
    flights.build_processed_flights,
    flights.export_processed_csv,
    places.build_airport_lookup,
    places.attach_airport_coords,
    places.route_distances,
    places.unknown_airport_codes,
    places.nearest_station,
    places.build_weather_cache,
    places.weather_coverage,
    reports.class_balance,
    reports.delay_by_hour,
    reports.delay_by_carrier,
    reports.delay_by_season,
    reports.airport_delay_ranking,
    reports.delay_by_route,
    reports.delay_by_weather,
    reports.knock_on_delays,
    reports.delay_chains,
    reports.describe_features,
    reports.iqr_outliers,
    reports.boxplot_stats,
    reports.correlation_matrix,
    reports.profile_report,
    features.stratified_split,
    features.stratified_folds,
    features.class_weights,
    features.feature_availability,
    features.prune_correlated_features,
    features.fit_numeric_scaling,
    features.category_vocabulary,
    features.encode_features,
    evaluation.binary_metrics,
    evaluation.class_report,
    evaluation.threshold_sweep,
    evaluation.tune_decision_threshold,
    evaluation.audit_threshold_range,
    evaluation.model_roc_auc,
    evaluation.error_analysis,
    evaluation.calibration_table,
    evaluation.backtest_stored_model,
    evaluation.resolve_model_bundles,
    evaluation.compare_saved_models,
    evaluation.top_encoded_importances,
    evaluation.column_importances,
    evaluation.risk_bands,
    scoring.validate_itineraries,
    scoring.parse_forecasts,
    scoring.forecast_weather,
    scoring.scenario_weather,
    scoring.forecast_accuracy,
    scoring.itinerary_features,
    scoring.score_itineraries,
    scoring.linear_contributions,
    scoring.rule_factors,
    scoring.scenario_what_if,
    scoring.best_departure_hour,
    scoring.feature_drift,
    scoring.match_request_outcomes,
    upkeep.load_monthly_deliveries,
    upkeep.upsert_flight_corrections,
    upkeep.upsert_weather_revisions,
    upkeep.top_up_weather_cache,
    upkeep.refresh_current_flights,
]


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_report_prunes_columns_and_parses_each_field_once(spark, data_dir, capsys):
    plan = get_query_plan(reports.delay_by_hour(spark, data_dir), capsys)
    assert not any(
        column in plan for column in ("origin", "distance", "tail_num", "row_id")
    )
    assert plan.count("regexp_replace(fl_date") == 1


def test_build_avoids_hash_shuffle_and_stays_under_jit_limit(
    spark, data_dir, configure, capsys
):
    configure("spark.sql.adaptive.enabled", "false")
    processed_df = tables.processed(spark, data_dir)
    assert "hashpartitioning" not in get_query_plan(processed_df, capsys)
    processed_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_holdout_filter_is_pushed_down(spark, data_dir, capsys):
    assert "EqualTo(holdout,test)" in get_query_plan(
        evaluation.class_report(spark, data_dir), capsys
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir, database):
    processed_pdf = database.sql(load_statement("build_processed_flights")).df()
    periods = {"all": processed_pdf} | dict(
        list(processed_pdf.groupby(processed_pdf.fl_date.dt.strftime("%Y-%m")))
    )
    estimates = reports.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(periods) * 15 * 5
    for period, feature, pct, n_values, estimate in estimates:
        values = periods[period][feature].dropna().to_numpy()
        assert n_values == len(values)
        assert np.sum(values < estimate - 1e-9) <= (pct / 100 + 0.001) * n_values + 1
        assert np.sum(values <= estimate + 1e-9) >= (pct / 100 - 0.001) * n_values - 1


def test_approx_key_counts_are_within_five_percent(spark, data_dir, database):
    clean_pdf = database.sql(load_statement("clean_flights")).df()
    periods = {"all": clean_pdf} | dict(
        list(clean_pdf.groupby(clean_pdf.fl_date.dt.strftime("%Y-%m")))
    )
    keys = (["origin", "fl_date"], ["dest", "fl_date"], ["origin", "dest"])
    rows = places.approx_weather_key_counts(spark, data_dir).collect()
    assert {row.period for row in rows} == set(periods)
    for period, n_flights, *estimates in rows:
        exact_counts = [len(periods[period].drop_duplicates(key)) for key in keys]
        assert (n_flights, estimates) == (
            len(periods[period]),
            pytest.approx(exact_counts, rel=0.05),
        )
