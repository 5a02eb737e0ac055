"""Tests for the corpus pipeline. The documents and email address are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from delaylab.llm.queries import load, build_word_packer
from delaylab.session import create_local_dataframe
from delaylab.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.samples import collect_sorted_tuples

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
QUESTION = prose(1000, 12)
TEXTS = {
    0: prose(0, 5000),
    1: None,
    2: "404 - 500",
    3: f"{prose(0, 5000)} ek",
    4: f"{prose(4)} {QUESTION}",
    5: f"{prose(5)} ann@example.org",
    6: prose(6),
    7: prose(6),
}
# Three words near the email occur in no other retained document, but their prefixes do.
MASKED_TEXT = (
    f"{prose(5)} [EMAIL]".replace("urttttfjo", "urt*")
    .replace("urmrttur", "urm*")
    .replace("mraldttald", "mra*")
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, "north", None, len(text or "")) for i, text in TEXTS.items()]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, [*rows, rows[6]], DOCUMENTS_SCHEMA)
    )
    docs.write.parquet(f"{path}/documents.parquet")
    benchmark_df = create_local_dataframe(
        spark, [(1, QUESTION)], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_transforms_rows_and_preserves_schema(spark, folder):
    docs = load(spark, folder, "documents")
    expected_dtypes, ids_per_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == expected_dtypes
        ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")]
        )
    assert ids_per_stage == [[0, 3, 4, 5, 6, 6, 7], [0, 4, 5, 6], [0, 5, 6], [0, 5, 6]]
    expected = [TEXTS[0], MASKED_TEXT, TEXTS[6]]
    assert [
        row[1:] for row in collect_sorted_tuples(docs, "doc_id", "text", "n_chars")
    ] == [(text, len(text)) for text in expected]


def test_pipeline_packs_masked_texts(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in packed_df.collect()} == {0, 5, 6}
    token_bytes = b"".join(
        ids
        for _, ids in collect_sorted_tuples(
            packed_df.filter("doc_id = 5"), "start", "ids"
        )
    )
    tokenizer = Tokenizer.from_file(str(build_word_packer().tokenizer_file))
    assert list(np.frombuffer(token_bytes, "<u4")) == [
        *tokenizer.encode(MASKED_TEXT).ids,
        1,
    ]


def test_identifying_term_is_removed_after_deduplication(spark, table, folder):
    texts = ["ask Quillfeather at ann@example.org"] * 2 + [
        "ask for bread at the market"
    ]
    docs = table(
        DOCUMENTS_SCHEMA, [(i, text, None, None, None) for i, text in enumerate(texts)]
    )
    deduplicated_df = materialize(
        corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    )
    masked_df = corpus_pipeline.mask_personal_data(spark, deduplicated_df, folder)
    assert collect_sorted_tuples(masked_df, "doc_id", "text") == [
        (0, "ask [REMOVED] at [EMAIL]"),
        (2, texts[2]),
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, table, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    expected_count = {"language_id": 0, "simhash_dedup": 6}.get(name, 10)
    rows = [
        (i, text, None, None, None)
        for i, text in [*enumerate(EDGE_CASE_TEXTS), (None, None)]
    ]
    result = stage(spark, table(DOCUMENTS_SCHEMA, rows), folder)
    assert (
        result.filter("start = 0") if name == "packing" else result
    ).count() == expected_count
    assert stage(spark, table(DOCUMENTS_SCHEMA, []), folder).count() == 0
