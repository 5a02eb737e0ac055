"""Edge-case tests for metrics and the model registry. The malformed files are synthetic."""

import json
import math

import pytest

from delaylab.operators import evaluation, registry, thresholds
from delaylab.operators.thresholds import ThresholdRange
from delaylab.sources.inputs import MODEL_BUNDLES
from tests.samples import make_input_df, collect_sorted_tuples

SCORED_SCHEMA = "model STRING, holdout STRING, probability DOUBLE, is_delayed INT"


def test_threshold_sweep_matches_brute_force_counts(table):
    boundaries = [pct / 100 for pct in range(101)]
    probabilities = [
        *boundaries,
        *(math.nextafter(boundary, 0) for boundary in boundaries),
        -3.0,
        1e300,
    ]
    rows = [("m", "validation", p, i % 3 % 2) for i, p in enumerate(probabilities)]
    sweep_df = thresholds.threshold_sweep(table(SCORED_SCHEMA, rows), ["model"])

    def count_at_or_above(pct, label):
        return sum(
            p >= pct / 100 and true_label == label for _, _, p, true_label in rows
        )

    expected = [
        (pct / 100, count_at_or_above(pct, 1), count_at_or_above(pct, 0))
        for pct in range(20, 71)
    ]
    assert collect_sorted_tuples(sweep_df, "threshold", "tp", "fp") == expected


def test_best_threshold_is_lowest_on_ties_and_default_on_zero_f1(table):
    rows = [
        ("tied", "validation", 0.3, 0),
        ("tied", "validation", 0.6, 1),
        ("tied", "test", 0.4, 1),
        ("timid", "validation", 0.1, 1),
        ("unvalidated", "test", 0.5, 1),
    ]
    tuned_df = thresholds.select_best_thresholds(table(SCORED_SCHEMA, rows), ["model"])
    assert collect_sorted_tuples(
        tuned_df, "model", "threshold", "validation_f1", "n_test", "f1", "default_f1"
    ) == [
        ("tied", 0.31, 1.0, 1, 1.0, 0.0),
        ("timid", 0.5, 0.0, 0, 0.0, 0.0),
        ("unvalidated", 0.5, 0.0, 1, 1.0, 1.0),
    ]


def test_range_search_is_bounded_and_exhaustive_search_finds_best_threshold(table):
    rows = [
        ("timid", "validation", p, label)
        for p, label in [(0.02, 0), (0.061, 0), (0.062, 1)]
    ]
    rows += [
        ("timid", "test", 0.05, 1),
        ("blind", "validation", 0.9, 0),
        ("new", "test", 0.5, 1),
    ]
    ranges = {"high": ThresholdRange(0.6, 0.9, 4), "low": ThresholdRange(0.01, 0.1, 10)}
    audit_df = thresholds.audit_threshold_ranges(
        table(SCORED_SCHEMA, rows), "model", ranges
    )
    assert collect_sorted_tuples(
        audit_df, "model", "search", "n_tried", "threshold", "validation_f1", "test_f1"
    ) == [
        ("blind", "all", 1, 0.5, 0, 0),
        ("blind", "high", 4, 0.5, 0, 0),
        ("blind", "low", 10, 0.5, 0, 0),
        ("timid", "all", 3, 0.062, 1, 0),
        ("timid", "high", 4, 0.5, 0, 0),
        ("timid", "low", 10, 0.03, 2 / 3, 1),
    ]


def test_roc_auc_gives_ties_half_credit(table):
    rows = [
        ("m", "test", p, label) for p, label in [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)]
    ]
    auc_df = evaluation.roc_auc(
        table(SCORED_SCHEMA, [*rows, ("one class", "test", 0.3, 1)]), ["model"]
    )
    assert collect_sorted_tuples(auc_df) == [
        ("m", 4, 2, 3.5 / 4),
        ("one class", 1, 1, None),
    ]


def test_calibration_uses_ten_equal_width_bins_with_last_bin_closed(table):
    rows = [(0.0, 0, -5.0), (0.02, 1, 30.0), (0.9, 0, 3.0), (1.0, 1, 50.0)]
    scored_df = table("probability DOUBLE, is_delayed INT, arr_delay DOUBLE", rows)
    first_bin, last_bin = collect_sorted_tuples(evaluation.calibration(scored_df, []))
    assert (first_bin, last_bin) == (
        (0, 2, 0.01, 0.5, 30, None),
        pytest.approx((9, 2, 0.95, 0.5, 50, 110)),
    )


def test_errors_are_counted_by_carrier_hour_and_weather(table):
    schema = """probability DOUBLE, is_delayed INT, op_carrier STRING, dep_hour DOUBLE,
        w_prcp DOUBLE, w_tmax DOUBLE"""
    rows = [
        (0.5, 1, "Q1", 7.9, 2.0, 0.0),
        (0.6, 0, "Q1", 8.0, 2.0, 0.1),
        (0.4, 1, "", 7.0, None, 5.0),
    ]
    errors_df = evaluation.errors_by_segment(table(schema, rows), [])
    assert collect_sorted_tuples(
        errors_df, "dimension", "segment", "tp", "fp", "fn"
    ) == [
        ("carrier", "", 0, 0, 1),
        ("carrier", "Q1", 1, 1, 0),
        ("hour", "07", 1, 0, 1),
        ("hour", "08", 0, 1, 0),
        ("weather", "rain", 0, 1, 0),
        ("weather", "snow", 1, 0, 0),
        ("weather", "unknown", 0, 0, 1),
    ]


def test_classification_report_includes_class_with_zero_support(table):
    scored_df = table(SCORED_SCHEMA, [("m", "test", 0.1, 0), ("m", "test", 0.5, 0)])
    assert collect_sorted_tuples(
        evaluation.classification_report(scored_df, []),
        "label",
        "precision",
        "recall",
        "support",
    ) == [
        ("0", 1.0, 0.5, 2),
        ("1", 0.0, 0.0, 0),
        ("macro", 0.5, 0.25, 2),
        ("weighted", 1.0, 0.5, 2),
    ]


def make_model_bundles(spark, *rows):
    defaults = {"run_id": 1, "model_id": "rf", "has_model": True, "features_json": "{}"}
    return make_input_df(
        spark,
        MODEL_BUNDLES,
        *(defaults | {"bundle_id": i} | row for i, row in enumerate(rows)),
    )


def test_default_bundle_is_first_ready_bundle(spark):
    bundles_df = make_model_bundles(
        spark,
        {
            "model_id": "logistic",
            "features_json": '{"numeric": [',
            "threshold_json": '{"threshold": 0.3}',
        },
        {"model_id": "legacy", "threshold_json": '{"threshold": "0.3"}'},
        {
            "model_id": "hgb",
            "features_json": '{"numeric": ["dw_x"]}',
            "threshold_json": '{"threshold": 0.3}',
        },
        {"run_id": 2, "features_json": "[]"},
    )
    columns = (
        "bundle_id",
        "is_ready",
        "threshold",
        "features",
        "needs_weather",
        "is_default",
    )
    assert collect_sorted_tuples(registry.resolve_bundles(bundles_df), *columns) == [
        (0, False, 0.5, None, False, False),
        (1, True, 0.5, [], False, False),
        (2, True, 0.3, ["dw_x"], True, True),
        (3, False, 0.5, None, False, True),
    ]


def test_importances_are_aggregated_by_longest_matching_column(spark):
    importances = {
        "cat__dest_state_TX": 0.25,
        "cat__dest": 0.125,
        "cat__dest_A": 0.125,
        "cat__destiny": 0.5,
    }
    entries = [
        {"feature": name, "importance": value} for name, value in importances.items()
    ]
    bundle = {
        "features_json": json.dumps({"categorical": ["dest", "dest_state"]}),
        "importances_json": json.dumps([*entries, 7, None, {"feature": "num__month"}]),
    }
    aggregated_df = registry.column_importances(make_model_bundles(spark, bundle))
    assert collect_sorted_tuples(
        aggregated_df, "importance_rank", "source_column", "n_inputs"
    ) == [
        (1, "dest_state", 1),
        (2, "dest", 2),
    ]


def test_bundle_json_allows_duplicate_keys_but_rejects_trailing_text(spark):
    files = {
        "features_json": '{"numeric": ["old"], "numeric": ["month"]}',
        "metrics_json": '{"f1": 0.1, "f1": 0.4}',
        "importances_json": '[{"feature": "num__month", "importance": 0.5, "importance": 1}]',
    }
    malformed_files = {
        name: f'{text},"end of the document"' for name, text in files.items()
    }
    bundles_df = make_model_bundles(spark.newSession(), files, malformed_files)
    assert collect_sorted_tuples(
        registry.resolve_bundles(bundles_df), "bundle_id", "features"
    ) == [(0, ["month"]), (1, None)]
    assert collect_sorted_tuples(
        registry.compare_bundles(bundles_df), "bundle_id", "f1"
    ) == [(0, 0.4)]
    assert collect_sorted_tuples(registry.get_top_inputs(bundles_df)) == [
        (0, 1, "num__month", 1)
    ]
    assert collect_sorted_tuples(registry.column_importances(bundles_df)) == [
        (0, "month", 1, 1, 1, True)
    ]
