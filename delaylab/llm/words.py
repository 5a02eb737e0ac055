"""Split texts into dictionary-encoded words, so later steps process each distinct word once."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from delaylab.llm.arrays import lengths_to_offsets, factorize, segment_ids, pack_binary

WHITE_SPACE = b" \t\n\v\f\r"
# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = b""


def byte_table(separators: bytes = WHITE_SPACE, lower_case: bool = True) -> bytes:
    """Build a translation table that maps ASCII separators to spaces and can lowercase A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


def encode_utf8(texts: pa.Array) -> np.ndarray:
    """Return the texts as UTF-8 ``bytes``, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def find_word_boundaries(normalized: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of non-space bytes."""
    in_word = np.frombuffer(b" " + normalized + b" ", np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes = byte_table()) -> TokenizedTexts:
        encoded = encode_utf8(texts)
        normalized = b" ".join(encoded).translate(table)
        starts, ends = find_word_boundaries(normalized)
        word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
        vocabulary, codes = factorize(
            pack_binary(word_bytes, lengths_to_offsets(ends - starts))
        )
        text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
        return cls(vocabulary, codes, np.searchsorted(starts, text_starts))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return segment_ids(self.lengths)

    def with_ends(self) -> TokenizedTexts:
        """Return a copy with ``END_TOKEN`` appended to each text."""
        return TokenizedTexts(
            np.append(self.vocabulary, np.array([END_TOKEN], object)),
            np.insert(self.codes, self.bounds[1:], len(self.vocabulary)),
            self.bounds + np.arange(len(self.bounds)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word."""
        return np.fromiter(map(xxh3_64_intdigest, self.vocabulary), np.uint64)

    def looked_up(self, mapping: Mapping[bytes, int]) -> np.ndarray:
        """Look up each vocabulary word in ``mapping``, defaulting to 0."""
        return np.fromiter(map(mapping.get, self.vocabulary, repeat(0)), np.int64)

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's bag of words as arrays of text indices, word codes and counts."""
        vocab_size = max(len(self.vocabulary), 1)
        pair_keys, counts = np.unique(
            self.owners * vocab_size + self.codes, return_counts=True
        )
        return pair_keys // vocab_size, pair_keys % vocab_size, counts
