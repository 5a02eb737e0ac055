"""Test language profiles against a reference that binds and bundles hypervectors per trigram."""

import numpy as np
import pytest

from delaylab.errors import TrainingDataError
from delaylab.llm import language
from delaylab.llm.language import LanguageProfiles, letter_vectors
from delaylab.llm.queries import language_predictions, load
from delaylab.session import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.samples import collect_sorted_tuples

LABELLED_SCHEMA = "lang STRING, text STRING"
EXAMPLES = [(lang, prose(seed, 40, lang)) for lang in SYLLABLES for seed in range(6)]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_examples = [(None, prose(1)), ("silent", None), ("silent", "12 + 3")]
    labelled = create_local_dataframe(
        spark, [*EXAMPLES, *invalid_examples], LABELLED_SCHEMA
    )
    return LanguageProfiles.fit(with_conflicting_columns(labelled).repartition(4))


def compute_reference_vector(text):
    normalised = " ".join(
        "".join(c if c.isalpha() else " " for c in text.lower()).split()
    )
    code_points = np.array([ord(letter) for letter in f" {normalised} "])
    vectors = 1 - 2.0 * np.unpackbits(letter_vectors(code_points, 2048), axis=1)
    return (
        np.roll(vectors[:-2], 16, 1) * np.roll(vectors[1:-1], 8, 1) * vectors[2:]
    ).sum(axis=0)


def test_scores_match_cosine_similarity_of_trigram_vectors(spark, profiles):
    assert profiles.languages == ("east", "north", "south")
    cjk_text = "".join(chr(0x4E00 + i * i % 4999) for i in range(5000))
    texts = [prose(77, 9, "south").upper() + " 1, 2!", "ек", f"{prose(78)} {cjk_text}"]
    prototypes = {
        lang: sum(
            compute_reference_vector(text) for label, text in EXAMPLES if label == lang
        )
        for lang in SYLLABLES
    }
    for row in profiles.identify(make_documents(spark, texts)).collect():
        vector = compute_reference_vector(row.text) / np.linalg.norm(
            compute_reference_vector(row.text)
        )
        cosine, lang = max(
            (vector @ v / np.linalg.norm(v), lang) for lang, v in prototypes.items()
        )
        assert (row.lang_pred, row.score) == (lang, pytest.approx(max(cosine, 0)))


def test_prediction_uses_full_text(spark, profiles):
    text = f"{prose(1, 2000, 'north')} {prose(2, 80_000, 'east')}"
    assert profiles.identify(make_documents(spark, [text])).first().lang_pred == "east"


def test_texts_without_letters_are_undetermined(spark, profiles):
    rows = collect_by_id(
        profiles.identify(
            with_conflicting_columns(make_documents(spark, [*EDGE_CASE_TEXTS, "1 + ²"]))
        )
    )
    undetermined = [i for i, row in sorted(rows.items()) if row.lang_pred == "und"]
    assert undetermined == [0, 1, 2, 9] and rows[0].score == 0
    assert (
        all(0 <= row.score <= 1 for row in rows.values()) and rows[7][1:] == rows[8][1:]
    )


def test_filter_keeps_identified_rows_unchanged(spark, profiles):
    texts = [prose(90), None, "pxpx wgwg bxbx", prose(91, language="east")]
    docs = with_conflicting_columns(make_documents(spark, texts))
    assert collect_sorted_tuples(
        profiles.keep_identified(docs)
    ) == collect_sorted_tuples(docs.where("doc_id IN (0, 3)"))
    assert collect_sorted_tuples(
        profiles.keep_identified(docs, wanted=["east"]), "doc_id"
    ) == [(3,)]


def test_score_threshold_is_lower_only_for_short_texts(spark, table):
    rare_word_profiles = LanguageProfiles.fit(
        table(LABELLED_SCHEMA, [*EXAMPLES, ("north", "y " * 8)])
    )
    docs = make_documents(spark, ["Y.", "y pxpx " * 20])
    rows = rare_word_profiles.identify(docs).collect()
    assert all(row.lang_pred == "north" and 0.01 < row.score < 0.07 for row in rows)
    assert collect_sorted_tuples(rare_word_profiles.keep_identified(docs)) == [
        (0, "Y.")
    ]


def test_breaks_ties_alphabetically_by_language(spark, table):
    identical_profiles = LanguageProfiles.fit(
        table(LABELLED_SCHEMA, [("b", prose(1)), ("a", prose(1))])
    )
    assert (
        identical_profiles.identify(make_documents(spark, [prose(2)])).first().lang_pred
        == "a"
    )


def test_predicts_undetermined_without_training_data(spark, table):
    empty_profiles = LanguageProfiles.fit(table(LABELLED_SCHEMA, []))
    assert collect_sorted_tuples(
        empty_profiles.identify(make_documents(spark, ["text"]))
    ) == [(0, "text", "und", 0)]
    assert empty_profiles.identify(make_documents(spark, [])).count() == 0


def test_fit_rejects_too_many_languages(table, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(TrainingDataError):
        LanguageProfiles.fit(table(LABELLED_SCHEMA, EXAMPLES))


def test_report_meets_accuracy_target_on_held_out_documents(spark, larger_data_dir):
    predictions = language_predictions(spark, larger_data_dir).where("held_out")
    labelled = predictions.join(
        load(spark, larger_data_dir, "documents"), "doc_id"
    ).toPandas()
    assert (labelled.lang_pred == labelled.lang).mean() > 0.98
