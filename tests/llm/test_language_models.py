"""Test the Bloom filter n-gram model and the exact unigram model against in-memory reference counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from delaylab.llm.bloom import LogFrequencyFilter, build_shard_cells
from delaylab.llm.ngram_model import NgramModel
from delaylab.llm.queries import language_model_scores, load
from delaylab.llm.unigram_model import UnigramModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.samples import collect_sorted_tuples

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *map(prose, range(40)),
    *[prose(1)] * 20,
    prose(99, 20_000),
]
SCORING_TEXTS = [*TRAINING_TEXTS, prose(500), prose(501, language="east")]


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def extract_ngrams(text, length):
    padded = ["start"] * (length - 1) + tokenize(text)
    return [tuple(padded[i : i + length]) for i in range(len(padded) - length + 1)]


def compute_reference_unigram_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    for text in texts:
        token_counts = [counts[token] for token in tokenize(text)]
        yield len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((count + 1) / total) for count in token_counts
        )


def compute_reference_ngram_scores(training_texts, texts, order, prior):
    ngram_counts = Counter(
        ngram
        for text in training_texts
        for n in range(1, order + 1)
        for ngram in extract_ngrams(text, n)
    )
    unigram_counts = [count for ngram, count in ngram_counts.items() if len(ngram) == 1]

    def get_quantised_count(ngram):
        count = len(training_texts) if set(ngram) == {"start"} else ngram_counts[ngram]
        return count and (3 * 2 ** (count.bit_length() - 1) - 1) / 2

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (get_quantised_count(ngram) + 1) / (
                sum(unigram_counts) + len(unigram_counts) + 1
            )
        weight = prior * math.sqrt(get_quantised_count(ngram[:-1]) + 1)
        return (
            get_quantised_count(ngram) + weight * compute_probability(ngram[1:])
        ) / (get_quantised_count(ngram[:-1]) + weight)

    return [
        sum(
            math.log10(compute_probability(ngram))
            for ngram in extract_ngrams(text, order)
        )
        for text in texts
    ]


def test_bloom_filter_never_underestimates_and_has_low_error_rate():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(2**64, size=(2, 20_000), dtype=np.uint64)
    counts = rng.zipf(1.8, len(keys))
    cells = build_shard_cells(keys, counts, bits_per_entry=10)
    bloom_filter = LogFrequencyFilter.empty([len(cells)])
    bloom_filter.load(0, cells)
    errors = bloom_filter.levels(keys) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert errors.min() == 0
    assert (
        np.mean(errors > 0) < 0.03
        and np.mean(bloom_filter.levels(absent_keys) > 0) < 0.03
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_large_bloom_filter_matches_quantised_reference_scores(spark, order):
    training_docs = with_conflicting_columns(
        make_documents(spark, TRAINING_TEXTS)
    ).repartition(3)
    model = NgramModel.fit(training_docs, order, bits_per_entry=2000, prior=5)
    scores = collect_sorted_tuples(
        model.score(with_conflicting_columns(make_documents(spark, SCORING_TEXTS)))
    )
    expected = compute_reference_ngram_scores(
        TRAINING_TEXTS, SCORING_TEXTS, order, prior=5
    )
    assert [score for *_, score in scores] == pytest.approx(expected)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "training", [TRAINING_TEXTS, ["most shards stay empty"]], ids=["full", "sparse"]
)
def test_ngram_scores_match_with_and_without_broadcast(spark, training):
    model = NgramModel.fit(make_documents(spark, training), order=3)
    docs = make_documents(spark, SCORING_TEXTS)
    docs = docs.union(docs).repartition(3)
    assert collect_sorted_tuples(
        model.score(docs, max_broadcast_bytes=0)
    ) == collect_sorted_tuples(model.score(docs))


def test_seen_word_order_scores_higher_than_shuffled(spark):
    phrases = [prose(seed, 8) for seed in range(30)]
    texts = [
        " ".join(random.Random(seed).choices(phrases, k=20)) for seed in range(101)
    ]
    model = NgramModel.fit(make_documents(spark, texts[:100]))
    words = texts[100].split()
    shuffled = " ".join(random.Random(1).sample(words, len(words)))
    scores = collect_by_id(model.score(make_documents(spark, [texts[100], shuffled])))
    assert scores[0].score > 0.7 * scores[1].score


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("broadcast_words", [0, 100, 100_000])
def test_unigram_scores_match_reference_regardless_of_broadcast_size(
    spark, broadcast_words
):
    docs = with_conflicting_columns(make_documents(spark, SCORING_TEXTS))
    scores = UnigramModel.fit(make_documents(spark, TRAINING_TEXTS)).score(
        docs.union(docs), broadcast_words
    )
    expected = np.repeat(
        list(compute_reference_unigram_scores(TRAINING_TEXTS, SCORING_TEXTS)), 2, axis=0
    )
    assert np.array(collect_sorted_tuples(scores))[:, 1:] == pytest.approx(expected)


@pytest.mark.parametrize("kind", [NgramModel, UnigramModel])
def test_model_fit_on_empty_corpus_assigns_probability_one(spark, kind):
    model = kind.fit(make_documents(spark, []))
    assert collect_sorted_tuples(
        model.score(make_documents(spark, [None, "a b"])), "score"
    ) == [(0,), (0,)]
    assert model.score(make_documents(spark, [])).count() == 0


def test_report_scores_rows_with_null_or_duplicate_ids(spark, table, tmp_path):
    rows = [
        (0, "a b " * 50),
        (1, "a b a"),
        (1, "x y z"),
        (1, "x y z"),
        (None, "a b a"),
        (3, None),
    ]
    table("doc_id BIGINT, text STRING", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = language_model_scores(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in report) == {0: 1, 1: 3, None: 1, 3: 1}
    low_scores, duplicate_scores, high_scores = sorted(
        (r.base_score, r.score) for r in report if r.doc_id == 1
    )
    assert low_scores == duplicate_scores and low_scores[1] < high_scores[1]
    assert [(r.base_score, r.score) for r in report if r.doc_id is None] == [
        high_scores
    ]


def test_report_excludes_held_out_documents_from_training(spark, data_dir):
    texts = dict(
        collect_sorted_tuples(load(spark, data_dir, "documents"), "doc_id", "text")
    )
    training_texts = {
        i: text for i, text in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2
    }
    rows = sorted(language_model_scores(spark, data_dir).collect())
    expected = compute_reference_unigram_scores(training_texts.values(), texts.values())
    for row, expected_metrics in zip(rows, expected, strict=True):
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected_metrics
        )
        assert row.held_out == (row.doc_id not in training_texts)
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
