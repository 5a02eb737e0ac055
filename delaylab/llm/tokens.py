"""Encode texts as token ids using a pretrained vocabulary file."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from delaylab.errors import MissingInputError
from delaylab.llm.arrays import lengths_to_offsets, pack_binary
from delaylab.llm.words import TokenizedTexts, byte_table

# Word cache size limit. Each entry takes about 40 bytes.
_REMEMBERED_WORDS = 1_800_000
_WORDS_PER_CALL = 512
_KEEP_CASE = byte_table(lower_case=False)
_PROBE_TEXT = " It's  one\ttest,\n\nof 12 wörds\r\n\v\fin New York . "


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


class Encoder:
    """Encodes texts using a ``tokenizers`` definition, without adding special tokens.

    A tokenizer that drops whitespace encodes each word independently of its context, so each
    distinct word is tokenized once and cached, which is many times faster. Other tokenizers are
    run on whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = chain.from_iterable(map(self._ids, _PROBE_TEXT.split()))
        self._drops_white_space = self._ids(_PROBE_TEXT) == list(per_word_ids)
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if not self._drops_white_space:
            encoded = [
                np.array(self._ids(text or ""), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        words = TokenizedTexts.of(texts, _KEEP_CASE)
        packed_ids = (
            self._spellings(words.vocabulary).cast(pa.large_binary()).take(words.codes)
        )
        _, byte_offsets, ids = packed_ids.buffers()
        text_offsets = np.frombuffer(byte_offsets, np.int64)[words.bounds] // 4
        return np.frombuffer(ids, np.uint32, text_offsets[-1]), text_offsets

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spellings(self, words: np.ndarray) -> pa.Array:
        """Return packed 32-bit token ids for distinct words, tokenizing only cache misses."""
        if len(self._known) > _REMEMBERED_WORDS:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            self._known = self._known[: _REMEMBERED_WORDS // 2].combine_chunks()
        indices = pc.index_in(
            self._known["word"], value_set=pa.array(words, pa.binary())
        )
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        added = pa.table(
            [words[misses], self._tokenised(words[misses])], schema=self._known.schema
        )
        entries = pa.concat_tables([self._known.filter(indices.is_valid()), added])
        self._known = pa.concat_tables([self._known, added])
        return entries["ids"].combine_chunks().take(np.argsort(np.append(hits, misses)))

    def _tokenised(self, words: np.ndarray) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                b" ".join(words[start : start + _WORDS_PER_CALL]).decode().split(" ")
            )
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoded.word_ids, np.arange(len(batch) + 1))
            chunks.append(pack_binary(np.array(encoded.ids, np.uint32), offsets))
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return a per-process encoder, so all tasks on a worker share its word cache."""
    return Encoder(definition)
