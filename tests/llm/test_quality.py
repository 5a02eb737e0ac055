"""Tests for rule ensemble quality scoring, using synthetic low-quality texts."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from delaylab.llm.arrays import sigmoid
from delaylab.llm.quality import QualityClassifier, text_statistics
from delaylab.llm.queries import load, quality_scores
from delaylab.llm.rules import (
    Condition,
    Rule,
    RuleEnsemble,
    RuleLearner,
    lasso_logistic,
)
from delaylab.session import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.samples import collect_sorted_tuples


def text_of(doc_id):
    text = prose(doc_id, 30 + doc_id % 50)
    low_quality_texts = {
        0: text.upper().replace(" ", "!! "),
        1: " ".join(text.split()[:2] * 30),
    }
    return low_quality_texts.get(doc_id % 7, text)


@pytest.fixture(scope="module")
def examples(spark):
    labels = [(doc_id, int(doc_id % 7 > 1)) for doc_id in range(200)] + [
        (3, None),
        (3, 1),
    ]
    docs = with_conflicting_columns(make_documents(spark, map(text_of, range(300))))
    return docs, create_local_dataframe(spark, labels, "doc_id BIGINT, quality INT")


def test_text_statistics_for_known_and_null_text(spark):
    docs = make_documents(spark, ["Éa go go\n\n#1!\n#1!", None])
    known_stats, null_stats = docs.select(
        F.inline(F.array(text_statistics(F.col("text"))))
    ).collect()
    assert known_stats.asDict() == {
        "n_chars": 17,
        "n_words": 5,
        "chars_per_word": 17 / 5,
        "words_per_line": 5 / 3,
        "repeated_word_share": 2 / 5,
        "repeated_line_share": 1 / 3,
        "echoed_word_share": 2 / 5,
        "capital_share": 1 / 17,
        "digit_share": 2 / 17,
        "punctuation_share": 4 / 17,
        "symbol_share": 2 / 17,
    }
    assert set(null_stats) == {0}


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    design = np.column_stack([np.ones(2000, bool), rng.random((2000, 20)) < 0.4])
    labels = rng.random(2000) < sigmoid(2.0 * design[:, 1] - 3.0 * design[:, 2])
    weights = rng.dirichlet(np.full(2000, 5))
    coefs = lasso_logistic(design, labels, weights, penalty=0.01)
    gradient = design.T @ (weights * (sigmoid(design @ coefs) - labels))
    active_indices = np.flatnonzero(coefs[1:]) + 1
    assert {1, 2} <= set(active_indices) and len(active_indices) < 8
    assert gradient[[0, *active_indices]] == pytest.approx(
        [0, *-0.01 * np.sign(coefs[active_indices])], abs=1e-5
    )
    assert np.abs(gradient).max() < 0.01 + 1e-5


def test_compiled_rules_match_fitted_rules_and_recover_conjunction(spark):
    features = dict(
        zip("wxyz", np.random.default_rng(2).random((4, 3000)), strict=True)
    )
    labels = ((features["x"] > 0.5) & (features["y"] <= 0.3)).astype(int)
    train_features = {name: values[:2000] for name, values in features.items()}
    rules = RuleLearner().fit(train_features, labels[:2000], np.ones(2000))
    terms = (weight * rule.holds(features) for rule, weight in rules.weights.items())
    expected = sigmoid(rules.intercept + sum(terms))
    features_df = spark.createDataFrame(pd.DataFrame(features))
    actual = (
        features_df.select(rules.probability(F.struct("*")))
        .toPandas()
        .to_numpy()
        .ravel()
    )
    assert actual == pytest.approx(expected)
    assert np.mean((actual > 0.5)[2000:] == labels[2000:]) > 0.99
    assert len(rules.weights) < 20 and " AND " in str(rules)


def test_value_equal_to_threshold_counts_as_below(spark):
    rules = RuleEnsemble(0.0, {Rule((Condition("id", True, 1.0),)): 50.0})
    scores = spark.range(3).select(rules.probability(F.struct("id")))
    assert collect_sorted_tuples(scores) == [(0.5,), (0.5,), (1,)]


def test_detects_held_out_low_quality_texts_without_python_udfs_or_shuffle(
    spark, examples, capsys
):
    docs, labels = examples
    classifier = QualityClassifier.fit(docs, labels)
    scores = collect_sorted_tuples(
        classifier.score(docs.where("doc_id >= 200")), "doc_id", "score"
    )
    assert [score >= 0.7 for _, score in scores] == [
        doc_id % 7 > 1 for doc_id, _ in scores
    ]

    edge_cases = collect_by_id(
        classifier.score(make_documents(spark, [*EDGE_CASE_TEXTS, prose(1, 100_000)]))
    )
    assert all(0 <= row.score <= 1 for row in edge_cases.values())
    assert (edge_cases[0].score, edge_cases[7].score) == (
        edge_cases[1].score,
        edge_cases[8].score,
    )
    classifier.score(spark.range(3).select(F.col("id").alias("text"))).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_score_is_constant_for_empty_or_single_class_training_data(examples):
    docs, labels = examples
    empty_model = QualityClassifier.fit(docs.limit(0), labels)
    assert (
        empty_model.score(docs).first().score == 0.5
        and empty_model.score(docs.limit(0)).count() == 0
    )
    single_class_model = QualityClassifier.fit(docs, labels.where("doc_id < 2"))
    assert single_class_model.score(docs).first().score == pytest.approx(1 / 4)


def test_report_classifies_held_out_documents_accurately(spark, larger_data_dir):
    scored_df = quality_scores(spark, larger_data_dir).where("held_out")
    labelled_pdf = scored_df.join(
        load(spark, larger_data_dir, "labels"), "doc_id"
    ).toPandas()
    assert (labelled_pdf.predicted == labelled_pdf.quality).mean() > 0.97
