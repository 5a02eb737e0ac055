"""Test that sequence packing round-trips token ids losslessly."""

import zlib
from collections import defaultdict
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from delaylab.llm import tokens
from delaylab.llm.hilbert import hilbert_keys
from delaylab.llm.queries import curve_packing, load, build_word_packer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.samples import collect_sorted_tuples


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(str(build_word_packer().tokenizer_file))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = tokens.vocabulary_file(request.param).read_text(encoding="utf-8")
    return tokens.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.text("aΣé' \n\x85\N{COMBINING ACUTE ACCENT}s1."), min_size=1
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    texts = [*texts, "a<|endoftext|> b"]
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_word_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    encoder, tokenizer = encoders
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 10)
    for seed in range(3):
        ids, _ = encoder.encode(pa.array([prose(seed)]))
        assert ids.tolist() == tokenizer.encode(prose(seed)).ids


@pytest.mark.usefixtures("like_a_cluster")
def test_packs_every_token_once_and_fills_sequences(spark, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 20_000),
        *[prose(2)] * 30,
        *map(prose, range(40)),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    packer = replace(build_word_packer(), sequence_tokens=100)
    pieces = packer.pieces(docs.repartition(5))
    reconstructed_ids = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for doc_id, start, ids, doc_tokens in collect_sorted_tuples(
        pieces, "doc_id", "start", "ids", "doc_tokens"
    ):
        assert start == len(reconstructed_ids[doc_id, doc_tokens])
        reconstructed_ids[doc_id, doc_tokens] += np.frombuffer(ids, "<u4").tolist()
    assert reconstructed_ids == {
        (i, len(ids)): ids for i, ids in enumerate(map(plain_ids, texts))
    }
    for sequence_id, offset, length in collect_sorted_tuples(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and length > 0
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert set(list(sequence_lengths.values())[:-1]) == {100}
    assert collect_sorted_tuples(
        packer.pieces(docs.coalesce(1))
    ) == collect_sorted_tuples(pieces)


def test_hilbert_order_groups_documents_by_language(spark):
    languages = list(SYLLABLES) * 40
    docs = make_documents(
        spark, [prose(seed, 300, lang) for seed, lang in enumerate(languages)]
    )
    first_pieces = build_word_packer().pieces(docs).filter("start = 0")
    packed_rows = collect_sorted_tuples(
        first_pieces, "sequence_id", "offset", "curve_key", "doc_id"
    )
    assert [row[2:] for row in packed_rows] == sorted(row[2:] for row in packed_rows)
    assert sum(
        languages[a[3]] == languages[b[3]] for a, b in pairwise(packed_rows)
    ) > 0.85 * len(packed_rows)


@pytest.mark.parametrize(
    ("rows", "last"), [(4, [1, 1, 1, 1]), (3, [1, 1, 1, 0, 0, 0]), (7, [1])]
)
def test_packs_duplicate_and_null_id_rows_and_pads_remainder(table, rows, last):
    packer = replace(build_word_packer(), sequence_tokens=6)
    docs = table("doc_id BIGINT, text STRING", [(None, None), *[(1, "")] * (rows - 1)])
    sequences = sorted(packer.sequences(packer.pieces(docs)).collect())
    assert sum(row.n_tokens for row in sequences) == rows
    assert (sequences[0].doc_ids[:2], sequences[-1].input_ids) == ([None, 1], last)


def test_empty_input_produces_no_pieces(spark):
    assert build_word_packer().pieces(make_documents(spark, [])).count() == 0


def test_report_checksums_match_sample_corpus_token_ids(spark, data_dir, plain_ids):
    texts = collect_sorted_tuples(load(spark, data_dir, "documents"), "doc_id", "text")
    ids_by_doc = {doc_id: np.array(plain_ids(text), "<u4") for doc_id, text in texts}
    pieces = curve_packing(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.offset + piece.length <= 2048
