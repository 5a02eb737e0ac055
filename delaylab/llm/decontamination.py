"""Detect and remove documents that share word n-grams with an evaluation benchmark."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.llm.arrays import segment_ids, concat_ranges
from delaylab.llm.tasks import (
    Columns,
    collect_in_blocks,
    select_and_cast,
    with_text_columns,
)
from delaylab.llm.words import TokenizedTexts, byte_table, find_word_boundaries
from delaylab.llm.wu_manber import PatternTable
from delaylab.sources.scratch import materialize

_WORD_BYTES = byte_table(bytes(byte for byte in range(128) if not chr(byte).isalnum()))
_OVERLAPS_SCHEMA = """n_words BIGINT, item_ids ARRAY<STRING>,
    passages ARRAY<STRUCT<first_word: BIGINT, end_word: BIGINT, start: BIGINT, end: BIGINT>>"""


@dataclass(frozen=True)
class Decontaminator:
    """Searches documents for every n-gram of ``window_words`` words in a benchmark's items.

    A benchmark has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A to Z lowercased. A shorter item is matched as a single n-gram,
    and an item with no words is ignored. The search index is broadcast for ``part_bytes`` of item
    text at a time; a larger benchmark takes one pass over the documents per part.
    """

    window_words: int = 10
    part_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.window_words < 1 or self.part_bytes < 1:
            raise ValueError("window_words and part_bytes must be positive")

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each document's ``n_words``, matched ``passages`` and their word count ``n_hit``.

        Passages have word and code point offsets, both zero-based and end-exclusive. ``item_ids``
        lists the distinct matched items, sorted as strings; an item with a null id still matches
        but is not listed. A null text has no words. Rows are deduplicated by id and text, and
        other columns are ignored. Long texts are not truncated, and overlapping matches all
        count. An empty benchmark matches nothing, and empty input returns an empty result.
        """
        passages = F.array_sort(F.array_distinct(F.flatten(F.collect_set("passages"))))
        item_ids = F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
        return (
            self._findings(docs, benchmark)
            .groupBy("doc_id", "text_hash", "n_words")
            .agg(passages.alias("passages"), item_ids.alias("item_ids"))
            .withColumn("n_hit", _count_covered_words(F.col("passages")))
            .select("doc_id", "n_words", "n_hit", "item_ids", "passages")
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop rows that contain a benchmark n-gram and return the rest unchanged.

        The texts are shuffled only if the ids to remove exceed Spark's broadcast threshold.
        """
        contaminated = self._findings(docs, benchmark).filter(F.size("passages") > 0)
        contaminated_keys = materialize(
            contaminated.select("doc_id", "text_hash").distinct()
        )
        join_condition = docs["doc_id"].eqNullSafe(contaminated_keys["doc_id"]) & (
            F.xxhash64(docs["text"]) == contaminated_keys["text_hash"]
        )
        return docs.join(contaminated_keys, join_condition, "left_anti")

    def _findings(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row of search results per document and benchmark part."""
        texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

        def search_part(items: pa.Table) -> DataFrame:
            index_bc = docs.sparkSession.sparkContext.broadcast(
                _ItemIndex(items, self.window_words)
            )
            matches = with_text_columns(
                texts, lambda chunk: index_bc.value.search(chunk), _OVERLAPS_SCHEMA
            )
            materialized = materialize(matches.drop("text"))
            index_bc.destroy()
            return materialized

        items = select_and_cast(benchmark, item_id="string", text="string")
        item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
        parts = collect_in_blocks(
            items, item_bytes, ["item_id", F.xxhash64("text")], self.part_bytes
        )
        return reduce(DataFrame.union, map(search_part, parts))


class _WindowIndex:
    """An inverted index from distinct n-grams of one length to the items that contain them."""

    def __init__(self, ngrams: np.ndarray, item_indices: np.ndarray):
        order = np.lexsort(ngrams.T)
        ngrams = ngrams[order]
        self._items = item_indices[order].astype(np.int32)
        group_starts = np.flatnonzero(
            np.append(True, (ngrams[1:] != ngrams[:-1]).any(axis=1))
        )
        self._bounds = np.append(group_starts, len(ngrams))
        self.table = PatternTable(ngrams[group_starts])

    def items_with(self, pattern_ids: np.ndarray) -> np.ndarray:
        pattern_ids = np.unique(pattern_ids)
        starts = self._bounds[pattern_ids]
        ends = self._bounds[pattern_ids + 1]
        return np.unique(self._items[concat_ranges(starts, ends - starts)])


class _ItemIndex:
    """Benchmark index with one Wu-Manber table per n-gram length, as short patterns limit shifts."""

    def __init__(self, items: pa.Table, window_words: int):
        words = TokenizedTexts.of(items["text"].combine_chunks(), _WORD_BYTES)
        self._item_ids = items["item_id"].to_numpy()
        # Symbol 0 is reserved for out-of-vocabulary words.
        self._symbols = {word: code + 1 for code, word in enumerate(words.vocabulary)}
        self._windows = []
        widths = np.minimum(words.lengths, window_words)
        for width in np.unique(widths[widths > 0]):
            counts = np.where(widths == width, words.lengths - width + 1, 0)
            starts = concat_ranges(words.bounds[:-1], counts)
            ngrams = np.lib.stride_tricks.sliding_window_view(words.codes + 1, width)[
                starts
            ]
            self._windows.append(_WindowIndex(ngrams, segment_ids(counts)))

    def search(self, texts: pa.Array) -> Columns:
        words = TokenizedTexts.of(texts, _WORD_BYTES)
        # The end-of-text sentinel occurs in no item, so matches cannot cross document boundaries.
        terminated = words.with_ends()
        symbols = terminated.looked_up(self._symbols).astype(np.int32)[terminated.codes]
        is_matched = np.zeros(len(symbols), bool)
        item_ids_by_doc = defaultdict(set)
        for window_index in self._windows:
            starts, pattern_ids = window_index.table.find(symbols)
            for offset in range(window_index.table.length):
                is_matched[starts + offset] = True
            order = np.argsort(starts)
            bounds = np.searchsorted(starts[order], terminated.bounds)
            for doc in np.flatnonzero(np.diff(bounds)):
                item_indices = window_index.items_with(
                    pattern_ids[order[bounds[doc] : bounds[doc + 1]]]
                )
                item_ids_by_doc[doc].update(self._item_ids[item_indices])
        item_ids = [[]] * len(texts)
        passages = [[]] * len(texts)
        for doc, matched_ids in item_ids_by_doc.items():
            item_ids[doc] = sorted(matched_ids - {None})
            doc_mask = is_matched[terminated.bounds[doc] : terminated.bounds[doc + 1]]
            passages[doc] = _find_matched_passages(
                texts[doc].as_py().encode(), doc_mask
            )
        return {"n_words": words.lengths, "item_ids": item_ids, "passages": passages}


def _find_matched_passages(
    text: bytes, is_matched: np.ndarray
) -> list[tuple[int, int, int, int]]:
    """Return the word and code point offsets of each maximal run of matched words."""
    transitions = np.flatnonzero(np.diff(is_matched, prepend=False, append=False))
    run_starts = transitions[::2]
    run_ends = transitions[1::2]
    word_starts, word_ends = find_word_boundaries(text.translate(_WORD_BYTES))
    byte_offsets = np.stack([word_starts[run_starts], word_ends[run_ends - 1]])
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
    char_offsets = byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
    return list(
        zip(run_starts.tolist(), run_ends.tolist(), *char_offsets.tolist(), strict=True)
    )


def _count_covered_words(passages: Column) -> Column:
    """Count the words covered by the sorted passages, which may overlap across benchmark parts."""

    def merge_passage(acc: Column, passage: Column) -> Column:
        max_end = F.greatest(acc["reach"], passage["end_word"])
        n_new_words = max_end - F.greatest(acc["reach"], passage["first_word"])
        return F.struct(
            max_end.alias("reach"), (acc["words"] + n_new_words).alias("words")
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        passages, F.struct(zero.alias("reach"), zero.alias("words")), merge_passage
    )["words"]
