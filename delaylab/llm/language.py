"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. A trigram binds its letters by multiplying
their vectors, each rotated by its position. Trigram vectors are summed into text vectors, and
text vectors into language prototypes. The predicted language has the highest cosine similarity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.errors import TrainingDataError
from delaylab.llm.arrays import factorize, mix64
from delaylab.llm.tasks import (
    Columns,
    iter_chunk_slices,
    map_batches,
    select_and_cast,
    with_text_columns,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_GRAM = 3
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_GRAMS_PER_BATCH = 2048
_GRAMS_FOR_FULL_FLOOR = 50
_CHUNK_BYTES = 1 << 19
_CHUNK_ROWS = 256


@dataclass(frozen=True, eq=False)
class LanguageProfiles:
    """One unit-length prototype vector for each of the sorted ``languages``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
        """Fit one prototype per ``lang`` by summing the trigram vectors of each full ``text``.

        Rows with a null language or no letters are ignored, and duplicate rows count each time.
        Each task emits one partial sum per language. To bound the model size, more than
        ``MAX_LANGUAGES`` languages raises ``TrainingDataError``.
        """
        if dimensions < 64 or dimensions % 64:
            raise ValueError("dimensions must be a positive multiple of 64")

        def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            totals = defaultdict(lambda: np.zeros(dimensions, np.int64))
            for batch in batches:
                for row_slice in iter_chunk_slices(
                    batch["text"], _CHUNK_BYTES, _CHUNK_ROWS
                ):
                    langs, codes = factorize(batch["lang"][row_slice])
                    sums = _sum_trigram_vectors(
                        batch["text"][row_slice], codes, dimensions
                    )
                    for lang, vector in zip(langs, sums, strict=True):
                        totals[lang] += vector.astype(np.int64)
            for lang, vector in totals.items():
                if vector.any():
                    yield {"lang": [lang], "vector": [vector]}

        labelled = select_and_cast(docs, lang="string", text="string").dropna()
        partial_sums = map_batches(
            labelled, sum_by_language, "lang STRING, vector ARRAY<BIGINT>"
        )
        rows = sorted(
            partial_sums.select("lang", F.posexplode("vector"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("total"))
            .groupBy("lang")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "total")))["total"])
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(rows) > MAX_LANGUAGES:
            raise TrainingDataError(f"lang has more than {MAX_LANGUAGES} values")
        sums = np.array([vector for _, vector in rows], float).reshape(-1, dimensions)
        return cls(
            tuple(lang for lang, _ in rows),
            sums / np.linalg.norm(sums, axis=1)[:, None],
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the cosine similarity to its prototype, clipped at 0.

        Each row is classified independently on its full text, so duplicates get the same result.
        A text that is null or has no letters is ``und`` with score 0, as is every text if the model
        has no languages. Ties go to the language that sorts first. Empty input returns an empty
        result. Existing columns with these two names are replaced; all others are preserved.
        """
        profiles_bc = docs.sparkSession.sparkContext.broadcast(self)
        return with_text_columns(
            docs,
            lambda texts: profiles_bc.value._nearest(texts),
            "lang_pred STRING, score DOUBLE",
            _CHUNK_BYTES,
            _CHUNK_ROWS,
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.07,
        wanted: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the rows, unchanged, that match a known language, limited to ``wanted`` if given.

        The cosine similarity of unrelated vectors has standard deviation 1 / sqrt(dimensions).
        The default ``min_score`` is about three standard deviations at the default dimensions.

        A short text's similarity to its own language grows with the square root of its trigram
        count. Below 50 trigrams, about ten words, the threshold is scaled down accordingly.
        """
        profiles_bc = docs.sparkSession.sparkContext.broadcast(self)
        predictions = with_text_columns(
            docs.select(F.struct("*").alias("row"), "text"),
            lambda texts: profiles_bc.value._judged(texts, min_score),
            "lang_pred STRING, resembles BOOLEAN",
            _CHUNK_BYTES,
            _CHUNK_ROWS,
        )
        is_accepted = (F.col("lang_pred") != UNDETERMINED) & F.col("resembles")
        if wanted is not None:
            is_accepted &= F.col("lang_pred").isin(list(wanted))
        return predictions.filter(is_accepted).select("row.*")

    def _judged(self, texts: pa.Array, min_score: float) -> Columns:
        predictions = self._nearest(texts)
        thresholds = np.full(len(texts), min_score, float)
        for row in np.flatnonzero(predictions["score"] < thresholds):
            n_trigrams = len(_extract_trigrams(texts[row].as_py()))
            thresholds[row] *= np.sqrt(min(n_trigrams / _GRAMS_FOR_FULL_FLOOR, 1))
        return {
            "lang_pred": predictions["lang_pred"],
            "resembles": predictions["score"] >= thresholds,
        }

    def _nearest(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        vectors = _sum_trigram_vectors(
            texts, np.arange(len(texts)), self.prototypes.shape[1]
        )
        norms = np.linalg.norm(vectors, axis=1)
        similarities = np.round(
            vectors @ self.prototypes.T / np.maximum(norms, 1)[:, None], 12
        )
        best_langs = np.array(self.languages, object)[similarities.argmax(axis=1)]
        return {
            "lang_pred": np.where(norms > 0, best_langs, UNDETERMINED),
            "score": similarities.max(axis=1).clip(0, 1),
        }


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each letter's random vector as packed bits, where a set bit represents -1.

    The bits are hashed from the code point, so every script is covered without a lookup table.
    """
    seeds = (code_points.astype(np.uint64)[:, None] << 32) + np.arange(
        dimensions // 64, dtype="u8"
    )
    return mix64(seeds * np.uint64(0x9E3779B97F4A7C15)).astype("<u8").view(np.uint8)


@cache
def _symbols() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps non-letters to a space."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    symbols = np.where(
        np.strings.isalpha(code_points.view("U1")), code_points, _SPACE
    ).astype(np.uint32)
    uppercase = np.flatnonzero(np.strings.isupper(symbols.view("U1")))
    symbols[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return symbols


def _extract_trigrams(text: str | None) -> np.ndarray:
    """Return integer-encoded trigrams, with words separated and padded by single spaces."""
    symbols = _symbols().take(
        np.frombuffer(f" {text or ''} ".encode("utf-32-le"), "<u4")
    )
    is_letter = symbols != _SPACE
    symbols = symbols[np.append(True, is_letter[1:] | is_letter[:-1])].astype(np.int64)
    bigrams = (symbols[:-2] << _CODE_POINT_BITS) | symbols[1:-1]
    return (bigrams << _CODE_POINT_BITS) | symbols[2:]


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as 0/1 vectors. XOR on bits is equivalent to multiplying signs."""
    bits = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for position in range(_GRAM):
        letters = (trigrams >> position * _CODE_POINT_BITS) & (
            (1 << _CODE_POINT_BITS) - 1
        )
        alphabet, codes = factorize(letters)
        bits ^= np.roll(letter_vectors(alphabet, dimensions), position, axis=1)[codes]
    return np.unpackbits(bits, axis=1).astype(np.float32)


def _sum_trigram_vectors(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors for each group of texts, encoding each distinct trigram once."""
    text_trigrams = [_extract_trigrams(text) for text in texts.to_pylist()]
    vocabulary, codes = factorize(np.concatenate(text_trigrams))
    n_groups = int(group_ids.max()) + 1
    keys = codes.astype(np.int64) * n_groups + np.repeat(
        group_ids, [len(trigrams) for trigrams in text_trigrams]
    )
    key_dtype = np.min_scalar_type(len(vocabulary) * n_groups)
    keys, counts = np.unique(keys.astype(key_dtype), return_counts=True)
    sums = np.zeros((n_groups, dimensions))
    for start in range(0, len(vocabulary), _GRAMS_PER_BATCH):
        batch = vocabulary[start : start + _GRAMS_PER_BATCH]
        low, high = np.searchsorted(
            keys, [start * n_groups, (start + len(batch)) * n_groups]
        )
        count_matrix = np.zeros((len(batch), n_groups), np.float32)
        count_matrix.ravel()[keys[low:high] - start * n_groups] = counts[low:high]
        sums += count_matrix.sum(axis=0)[:, None] - 2 * (
            count_matrix.T @ _bind_trigrams(batch, dimensions)
        )
    return sums
