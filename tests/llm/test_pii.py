"""Tests for PII sanitisation. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from delaylab.llm import pii
from delaylab.llm.pii import EntityType, Sanitiser
from delaylab.llm.queries import load, personal_data_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
)
from tests.samples import collect_sorted_tuples

CARD_NUMBER = "4111 1111 1111 1111"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def get_entity_spans(row):
    return [span[:3] for span in row.spans if span.kind != pii.TERM]


def test_entity_spans_match_reference_patterns(spark):
    fragments = list("ab@@..--+_ ()019é\n\N{GRINNING FACE}")
    fragments += ["a@b.c", "1.2.3", "255", "256", CARD_NUMBER, "+1 555"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0001.2.3.004",
        f"1 {CARD_NUMBER}",
        "+1 (555) 010-0199.",
    ]
    rows = collect_by_id(Sanitiser().annotate(make_documents(spark, texts)))
    assert [get_entity_spans(rows[i]) for i in range(len(texts))] == list(
        map(plain_spans, texts)
    )
    assert {span.kind for row in rows.values() for span in row.spans} >= set(
        REFERENCE_PATTERNS
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_identifying_terms_are_generalised_or_removed(spark):
    template = (
        "Write to Quillfeather of Marrowgate at {} today. " + "- " * 60 + "QUILLFEATHER"
    )
    texts = [
        template.format(address) for address in ("ann@example.org", "Ann@Example.org")
    ]
    texts += ["Write to the market of today at noon"] * 60 + ["Lonely once@example.org"]
    docs = make_documents(spark, texts)
    sanitised = [text for _, text in collect_sorted_tuples(Sanitiser().sanitise(docs))]
    masked = "Write to [REMOVED] of Mar* at [EMAIL] today. " + "- " * 60 + "[REMOVED]"
    assert sanitised == [masked, masked, *texts[2:-1], "[REMOVED] [EMAIL]"]

    disclosures = collect_by_id(Sanitiser().disclosures(docs), "term")
    for term, doc_freq in {"quillfeather": 2, "mar*": 62, "today": 62}.items():
        assert disclosures[term].bits == pytest.approx(
            math.log2((2 / 63) / (2 / 63 * doc_freq / 63))
        )
        assert disclosures[term].limit_bits == pytest.approx(-math.log2(2 / 63) / 1.25)


@pytest.mark.usefixtures("like_a_cluster")
def test_single_document_cooccurrences_are_checked_for_disclosure(spark):
    texts = [
        "ask Quillfeather ann@example.org",
        "ask Marrowgate 10.0.0.1",
        "ask 10.0.0.1",
    ]
    docs = make_documents(spark, texts + ["ask the market"] * 61)
    sanitised = [text for _, text in collect_sorted_tuples(Sanitiser().sanitise(docs))]
    assert sanitised[:3] == ["ask [REMOVED] [EMAIL]", "ask Mar* [IP]", "ask [IP]"]
    assert sanitised[3:] == ["ask the market"] * 61


@pytest.mark.usefixtures("like_a_cluster")
def test_term_spans_match_reference_implementation(spark):
    rng = random.Random(2)
    doc_words = [[f"w{rng.randrange(99)}" for _ in range(3)] for _ in range(120)]
    emails = [f"a{rng.randrange(70)}@example.org" for _ in doc_words]
    email_counts = Counter(emails)
    word_counts = Counter(word for words in doc_words for word in set(words))
    records = list(zip(emails, doc_words, strict=True))
    pair_counts = Counter(
        (email, word) for email, words in records for word in set(words)
    )

    def is_identifying(email, word):
        pmi = math.log2(
            len(records)
            * pair_counts[email, word]
            / email_counts[email]
            / word_counts[word]
        )
        return pmi >= math.log2(len(records) / email_counts[email]) / 1.25

    texts = [" ".join([email, *words, email]) for email, words in records]
    rows = collect_by_id(Sanitiser().annotate(make_documents(spark, texts)))
    for i, (email, words) in enumerate(records):
        actual = [
            texts[i][span.start : span.end]
            for span in rows[i].spans
            if span.kind == pii.TERM
        ]
        assert actual == [word for word in words if is_identifying(email, word)]


@pytest.mark.parametrize(
    ("alpha", "others", "goes"), [(1, 0, True), (1, 1, False), (2, 1, True)]
)
def test_alpha_controls_disclosure_threshold(spark, alpha, others, goes):
    texts = ["zed has gloomitis"] * 2 + ["zed is well"] * others + ["who has what"] * 30
    sanitiser = Sanitiser((EntityType("illness", "gloomitis"),), alpha)
    sanitised = [
        text
        for _, text in collect_sorted_tuples(
            sanitiser.sanitise(make_documents(spark, texts))
        )
    ]
    assert sanitised[0] == f"{'[REMOVED]' if goes else 'zed'} has [ILLNESS]"
    assert sanitised[2:] == texts[2:]


def test_nested_and_overlapping_entities_are_fully_masked(spark):
    docs = make_documents(spark, ["é x@10.0.0.1 é", "+1 555 010 0199@example.org!"])
    rows = collect_by_id(Sanitiser().annotate(docs))
    assert get_entity_spans(rows[0]) == [("email", 2, 12), ("ip", 4, 12)]
    assert rows[0].sanitised == "[REMOVED] [EMAIL] [REMOVED]"
    assert rows[1].sanitised == "[PHONE][EMAIL]!"


def test_long_texts_are_scanned_without_truncation(spark):
    texts = [
        "é 10.0.0.1, " * 20_000,
        "7" * 300_000,
        "a" * 300_000 + " @",
        "x@" + "y." * 100_000,
    ]
    sanitised = [
        text
        for _, text in collect_sorted_tuples(
            Sanitiser().sanitise(make_documents(spark, texts))
        )
    ]
    assert sanitised == ["[REMOVED] [IP], " * 20_000, *texts[1:3], "[EMAIL]."]


def test_preserves_columns_for_edge_case_and_duplicate_rows(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, CARD_NUMBER])
    )
    expected_df = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, "[CARD]"])
    )
    sanitised_df = Sanitiser().sanitise(docs.union(docs))
    assert sanitised_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(sanitised_df) == collect_sorted_tuples(
        expected_df.union(expected_df)
    )
    assert collect_by_id(Sanitiser().annotate(docs))[0].spans == []
    assert Sanitiser().sanitise(docs.limit(0)).count() == 0


def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch, capsys):
    original_materialize = pii.materialize
    monkeypatch.setattr(
        pii, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    Sanitiser().sanitise(make_documents(spark, [CARD_NUMBER])).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_report_span_counts_and_hashes_match_reference(spark, data_dir):
    rows = collect_by_id(personal_data_spans(spark, data_dir))
    for doc_id, text in collect_sorted_tuples(
        load(spark, data_dir, "documents"), "doc_id", "text"
    ):
        spans, row = plain_spans(text), rows[doc_id]
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans)
