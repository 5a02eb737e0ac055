"""Test the Wu-Manber search against a brute-force sliding-window reference."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from delaylab.llm.decontamination import Decontaminator
from delaylab.llm.queries import benchmark_overlaps, load
from delaylab.llm.wu_manber import PatternTable
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.samples import collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = prose(1000, 25, "south")
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, " ".join(QUESTION.split()[8:]) + " and then some"),
    (3, "Short, ÉASY item"),
    (None, "nameless"),
    (4, "?!"),
    (5, None),
]


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def compute_reference_overlaps(texts, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in texts):
        matched_positions, matched_item_ids = set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, 9), (2, 5), (3, 3), (7, 2), (10, 2)]
)
def test_search_finds_every_occurrence(length, alphabet):
    rng = np.random.default_rng(length)
    patterns = np.unique(rng.integers(alphabet, size=(4 * length, length)), axis=0)
    text = rng.integers(alphabet, size=3000)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    assert (
        expected
        and sorted(np.transpose(PatternTable(patterns).find(text)).tolist()) == expected
    )


def test_shift_table_prunes_nearly_all_positions():
    rng = np.random.default_rng(1)
    pattern_table = PatternTable(rng.integers(1000, size=(500, 10)))
    assert len(pattern_table.candidates(rng.integers(1000, size=100_000))) < 500


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_overlaps_match_reference_regardless_of_part_size(spark, table, part_bytes):
    words = QUESTION.split()
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(1, 50_000)} {QUESTION} and then some",
        " ".join(words[:9]),
        " ".join(words[9:12]),
        "...".join(words[3:13]) + " short Éasy ITEM, short éasy item",
        "Nameless nameless",
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    decontaminator = Decontaminator(part_bytes=part_bytes)
    overlaps = decontaminator.overlaps(
        docs.union(docs), table(BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    assert collect_sorted_tuples(overlaps.drop("passages")) == list(
        compute_reference_overlaps(enumerate(texts), BENCHMARK_ITEMS)
    )


def test_passages_have_word_and_code_point_offsets(spark, table):
    docs = make_documents(spark, ["né \N{GRINNING FACE} (short - Éasy item) end"])
    (passage,) = (
        Decontaminator()
        .overlaps(docs, table(BENCHMARK_SCHEMA, BENCHMARK_ITEMS))
        .first()
        .passages
    )
    assert tuple(passage) == (2, 5, 6, 23)


def test_removes_only_contaminated_rows(table):
    rows = [
        (1, QUESTION),
        (1, "clean"),
        (None, QUESTION),
        (None, None),
        (2, ""),
        (2, ""),
    ]
    docs = with_conflicting_columns(table("doc_id BIGINT, text STRING", rows))
    clean_docs = Decontaminator().keep_clean(
        docs, table(BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    assert collect_sorted_tuples(clean_docs) == [
        row for row in collect_sorted_tuples(docs) if row[1] != QUESTION
    ]


def test_handles_empty_benchmark_or_documents(spark, table):
    overlaps = Decontaminator().overlaps(
        make_documents(spark, ["two words"]), table(BENCHMARK_SCHEMA, [])
    )
    assert collect_sorted_tuples(overlaps) == [(0, 2, 0, [], [])]
    assert (
        Decontaminator()
        .overlaps(make_documents(spark, []), table(BENCHMARK_SCHEMA, BENCHMARK_ITEMS))
        .count()
        == 0
    )


def test_report_matches_reference_on_sample_corpus(spark, data_dir):
    texts = collect_sorted_tuples(load(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            counts[2] > 0,
        )
        for *counts, ids in compute_reference_overlaps(
            texts, collect_sorted_tuples(load(spark, data_dir, "benchmark"))
        )
    ]
    assert collect_sorted_tuples(benchmark_overlaps(spark, data_dir)) == expected
    assert any(row[-1] for row in expected)
