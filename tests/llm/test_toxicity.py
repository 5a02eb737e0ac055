"""Tests for the recurrent toxicity classifier, using synthetic texts and insults."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from delaylab.llm import recurrent
from delaylab.llm.queries import load, toxicity_scores
from delaylab.llm.samples import labelled_sample
from delaylab.llm.toxicity import ToxicityTrainer, Windows
from delaylab.llm.words import TokenizedTexts
from delaylab.session import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.samples import collect_sorted_tuples

INSULTS = ["blorgface", "blorghead", "blorgbrain", "Zwimpy"]
TRAINER = ToxicityTrainer(rounds=3, steps_per_round=50)


def text_of(doc_id):
    words = prose(doc_id, 150).split()
    rng = random.Random(doc_id)
    for _ in range(2 * (doc_id % 5 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    labels += [(1, None), (None, 1), (2, 7), (9999, 1), *labels[:9]]
    docs = make_documents(spark, map(text_of, range(400)))
    return with_conflicting_columns(docs), create_local_dataframe(
        spark, labels, "doc_id BIGINT, toxic INT"
    )


@pytest.fixture(scope="module")
def model(examples):
    return TRAINER.fit(*examples)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        k: v.astype(float) for k, v in recurrent.initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    d_logits = rng.normal(size=4)
    token_mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    gradients, d_inputs = recurrent.logits_with_gradients(weights, inputs, token_mask)[
        1
    ](d_logits)
    assert set(gradients) == set(weights)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[k], gradients[k]) for k in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = d_logits @ recurrent.logits(weights, inputs, token_mask)
            values[index] += 1e-7
            after = d_logits @ recurrent.logits(weights, inputs, token_mask)
            assert gradient[index] == pytest.approx((after - before) / 1e-7, abs=1e-4)


@pytest.mark.parametrize("words", [0, 1, 8, 9, 14, 15, 100])
def test_windows_overlap_and_cover_every_word(words):
    windows = Windows(
        TokenizedTexts.of(pa.array([" ".join(map(str, range(words)))])),
        size=8,
        stride=6,
    )
    token_ids, token_mask = windows.codes(slice(None))
    assert set(token_ids[token_mask]) == set(range(words))
    assert len(windows.starts) >= 1 and all(np.diff(windows.starts) <= 6)


def test_classifies_held_out_texts_correctly(examples, model):
    scores = collect_sorted_tuples(
        model.score(examples[0].where("doc_id >= 300")), "doc_id", "score"
    )
    assert [score >= 0.3 for _, score in scores] == [
        doc_id % 5 == 0 for doc_id, _ in scores
    ]


def test_detects_insults_at_end_of_long_text_and_with_unseen_spelling(spark, model):
    long_text = prose(1, 60_000)
    scores = collect_by_id(
        model.score(
            make_documents(
                spark, [long_text, f"{long_text} zwimpy!", "ek blorgfaces ur"]
            )
        )
    )
    assert scores[0].score < 0.3 < min(scores[1].score, scores[2].score)


def test_edge_case_texts_score_low_and_other_columns_are_preserved(spark, model):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS))
    scored_df = model.score(docs)
    rows = collect_by_id(scored_df)
    assert scored_df.columns == docs.columns and rows[0].weight == "theirs"
    assert all(0 <= row.score < 0.3 for row in rows.values())
    assert (rows[0].score, rows[7].score) == pytest.approx(
        (rows[1].score, rows[8].score)
    )
    assert model.score(docs.limit(0)).count() == 0


def test_training_is_independent_of_partitioning(examples, model):
    docs, labels = examples
    retrained_model = TRAINER.fit(docs.repartition(5), labels.repartition(3))
    assert np.array_equal(retrained_model.network.embeddings, model.network.embeddings)


def test_score_is_constant_for_empty_or_single_class_training_data(examples):
    docs, labels = examples
    assert (
        replace(TRAINER, max_bytes=10).fit(docs, labels).score(docs).first().score == 0
    )
    assert TRAINER.fit(docs.limit(0), labels).constant == 0
    assert TRAINER.fit(docs, labels.where("toxic = 1")).constant == 60 / 61


def test_training_handles_null_and_empty_texts(spark, table):
    docs = make_documents(spark, [None, ""])
    labels = table("doc_id BIGINT, toxic INT", [(0, 0), (1, 1)])
    assert TRAINER.fit(docs, labels).score(docs).first().score == pytest.approx(
        0.5, abs=0.1
    )


def test_sample_size_is_bounded_and_weights_restore_class_counts(examples):
    sample_df = labelled_sample(*examples, "toxic", max_rows=160)
    assert collect_sorted_tuples(sample_df.groupBy("label", "weight").count()) == [
        (0, 3.0, 80),
        (1, 1.0, 60),
    ]


def test_report_detects_held_out_toxic_documents(spark, larger_data_dir):
    scored_df = toxicity_scores(spark, larger_data_dir).where("held_out")
    labelled_pdf = scored_df.join(
        load(spark, larger_data_dir, "labels"), "doc_id"
    ).toPandas()
    assert labelled_pdf.predicted[labelled_pdf.toxic == 1].mean() > 0.6
    assert labelled_pdf.predicted[labelled_pdf.toxic == 0].mean() < 0.1
