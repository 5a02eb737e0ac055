"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Text is split on ASCII whitespace, A to Z are lower-cased, and an end token is appended. The end
token also serves as the context for a text's first word. Every n-gram in the corpus is counted
and stored in about two bytes; the filter is sharded by key and grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.llm.arrays import (
    lengths_to_offsets,
    factorize,
    mix64,
    pack_binary,
    lag_within_segments,
    unpack_binary,
)
from delaylab.llm.bloom import (
    LogFrequencyFilter,
    expected_counts,
    build_shard_cells,
    assign_shards,
)
from delaylab.llm.tasks import (
    Columns,
    map_batches,
    map_chunks,
    iter_rows,
    select_and_cast,
)
from delaylab.llm.words import TokenizedTexts
from delaylab.sources.scratch import materialize

_MIN_SHARDS = 64
_COUNT_CHUNK_BYTES = 4 << 20
_SCORE_CHUNK_BYTES = 512 << 10
_LOOKUP_REQUESTS_SCHEMA = "chunk BIGINT, shard INT, keys BINARY"


@dataclass(frozen=True)
class Smoothing:
    """Converts quantised counts to smoothed probabilities.

    Unigrams use add-one smoothing. Each higher order uses the next lower order as its Dirichlet
    prior. The prior's weight grows with the square root of the context count, as does the number
    of distinct words that follow a context.
    """

    order: int
    prior: float
    n_tokens: int
    n_distinct: int

    def log_probabilities(self, levels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's log10 probability from its per-token quantised n-gram counts."""
        counts = expected_counts(levels.reshape(self.order, -1))
        clipped_counts = np.minimum(counts[0], self.n_tokens)
        probabilities = (clipped_counts + 1) / (self.n_tokens + self.n_distinct + 1)
        end_token_counts = clipped_counts[offsets[1:] - 1]
        for ngram_counts in counts[1:]:
            context_counts = lag_within_segments(
                clipped_counts, offsets, end_token_counts
            )
            # An n-gram cannot outnumber its prefix or suffix; clipping fixes many false positives.
            clipped_counts = np.minimum(
                ngram_counts, np.minimum(clipped_counts, context_counts)
            )
            weights = self.prior * np.sqrt(context_counts + 1)
            probabilities = (clipped_counts + weights * probabilities) / (
                context_counts + weights
            )
        return np.add.reduceat(np.log10(probabilities), offsets[:-1])


@dataclass(frozen=True, eq=False)
class NgramModel:
    """A sharded n-gram model.

    ``table`` holds the filter ``cells`` of each non-empty ``shard``, and ``shards`` is the total
    number of shards.
    """

    table: DataFrame
    shards: int
    smoothing: Smoothing

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        bits_per_entry: float = 10,
        prior: float = 100,
        shard_text_bytes: int = 16 << 20,
    ) -> NgramModel:
        """Fit the model by counting all n-grams up to ``order`` in each untruncated ``text``.

        Counts are pre-aggregated per chunk, so a frequent n-gram is shuffled only once per chunk.
        Each shard is built by one task, which merges the partial counts incrementally. Null text
        is treated as empty, and duplicate rows are counted each time. A model fitted on empty
        input assigns probability 1 to every text.
        """
        if order < 1 or bits_per_entry < 1 or prior <= 0:
            raise ValueError(
                "order and bits_per_entry must be at least 1, and prior positive"
            )
        texts_df = select_and_cast(docs, text="string")
        text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_shards = max(text_bytes // shard_text_bytes, _MIN_SHARDS)
        schema = "shard INT, cells BINARY, n_cells BIGINT, n_tokens BIGINT, n_distinct BIGINT"

        def count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
            keys, counts = np.unique(_keys(batch["text"], order)[0], return_counts=True)
            yield _group_by_shard(n_shards, keys=keys, counts=counts)

        def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            if first_batch := next(batches, None):
                keys, counts = _merge_counts(chain([first_batch], batches))
                cells = build_shard_cells(keys, counts, bits_per_entry)
                unigram_counts = counts[keys & 1 == 1]
                yield {
                    "shard": first_batch["shard"][:1],
                    "cells": [cells.tobytes()],
                    "n_cells": [len(cells)],
                    "n_tokens": [unigram_counts.sum()],
                    "n_distinct": [len(unigram_counts)],
                }

        partial_counts_df = map_chunks(
            texts_df,
            count_ngrams,
            "shard INT, keys BINARY, counts BINARY",
            _COUNT_CHUNK_BYTES,
        )
        shards_df = materialize(
            map_batches(
                partial_counts_df.repartitionById(n_shards, "shard"),
                build_shard,
                schema,
            )
        )
        n_tokens, n_distinct = shards_df.agg(
            F.sum("n_tokens"), F.sum("n_distinct")
        ).first()
        return cls(
            shards_df, n_shards, Smoothing(order, prior, n_tokens or 0, n_distinct or 0)
        )

    def score(self, docs: DataFrame, max_broadcast_bytes: int = 128 << 20) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and ``score``, the log10 probability of the whole text.

        A filter within ``max_broadcast_bytes`` is broadcast to avoid a shuffle. For a larger one,
        lookup keys are shuffled to its shards; the scores are the same. Null or empty text is
        scored as a single end token. Duplicate rows are preserved, empty input gives an empty
        result, and other columns are ignored. Ids may be null and of any type.
        """
        texts_df = docs.select("doc_id", F.col("text").cast("string"))
        schema = f"doc_id {texts_df.dtypes[0][1]}, n_tokens BIGINT, score DOUBLE"
        if 8 * (self.table.agg(F.sum("n_cells")).first()[0] or 0) > max_broadcast_bytes:
            return self._score_at_shards(texts_df, schema)
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(
            self._whole_filter()
        )
        smoothing = self.smoothing

        def score_chunk(batch: pa.RecordBatch) -> Iterator[Columns]:
            keys, offsets = _keys(batch["text"], smoothing.order)
            distinct_keys, codes = factorize(keys)
            scores = smoothing.log_probabilities(
                broadcast_filter.value.levels(distinct_keys)[codes], offsets
            )
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "score": scores,
            }

        return map_chunks(texts_df, score_chunk, schema, _SCORE_CHUNK_BYTES)

    def _whole_filter(self) -> LogFrequencyFilter:
        shard_sizes = dict(self.table.select("shard", "n_cells").collect())
        bloom_filter = LogFrequencyFilter.empty(
            [shard_sizes.get(shard, 0) for shard in range(self.shards)]
        )
        for shard, cells in (
            self.table.select("shard", "cells").coalesce(8).toLocalIterator()
        ):
            bloom_filter.load(shard, np.frombuffer(cells, np.uint64))
        return bloom_filter

    def _score_at_shards(self, texts_df: DataFrame, schema: str) -> DataFrame:
        """Score each chunk by shuffling its distinct keys to their shards for lookup.

        Compressed texts are several times smaller than their keys, so the texts are materialised
        and the keys are recomputed after joining with the lookup results.
        """
        smoothing, n_shards = self.smoothing, self.shards

        def build_lookup_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for row in iter_rows(batches):
                keys, _ = _keys(
                    _deserialize_batch(row["rows"])["text"], smoothing.order
                )
                requests = _group_by_shard(n_shards, keys=np.sort(factorize(keys)[0]))
                yield {"chunk": [row["chunk"]] * len(requests["shard"])} | requests

        def look_up_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            shard_filter = LogFrequencyFilter.empty([0])
            for batch in batches:
                if batch["cells"][0].is_valid:
                    cells = unpack_binary(batch["cells"][:1], np.uint64)
                    batch = batch[1:]
                    shard_filter = LogFrequencyFilter(
                        cells, lengths_to_offsets([len(cells)])
                    )
                offsets = lengths_to_offsets(
                    pc.binary_length(batch["keys"]).to_numpy() // 4
                )
                levels = pack_binary(
                    shard_filter.levels(unpack_binary(batch["keys"], np.uint32)),
                    offsets,
                )
                yield {
                    "chunk": batch["chunk"],
                    "shard": batch["shard"],
                    "levels": levels,
                }

        def score_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for row in iter_rows(batches):
                batch = _deserialize_batch(row["rows"])
                keys, offsets = _keys(batch["text"], smoothing.order)
                _, codes = np.unique(keys, return_inverse=True)
                levels = np.frombuffer(b"".join(row["levels"]), np.uint8)
                scores = smoothing.log_probabilities(levels[codes], offsets)
                yield {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "score": scores,
                }

        chunks_df = map_chunks(
            texts_df, _serialize_batch, "rows BINARY", _SCORE_CHUNK_BYTES
        )
        chunks_df = materialize(
            chunks_df.withColumn("chunk", F.monotonically_increasing_id())
        )
        # Each task receives one shard's filter cells first, followed by its lookup requests.
        lookup_input_df = (
            map_batches(chunks_df, build_lookup_requests, _LOOKUP_REQUESTS_SCHEMA)
            .unionByName(self.table.select("shard", "cells"), allowMissingColumns=True)
            .repartitionById(n_shards, "shard")
            .sortWithinPartitions(F.asc_nulls_first("chunk"))
        )
        levels_in_key_order = F.sort_array(F.collect_list(F.struct("shard", "levels")))[
            "levels"
        ]
        # Materialise the results so Spark can release the much larger shuffle of the requests.
        lookup_results_df = materialize(
            map_batches(
                lookup_input_df,
                look_up_levels,
                "chunk BIGINT, shard INT, levels BINARY",
            )
            .groupBy("chunk")
            .agg(levels_in_key_order.alias("levels"))
        )
        return map_batches(
            chunks_df.join(lookup_results_df, "chunk"), score_chunks, schema
        )


def _keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the n-grams ending at each token, grouped by order, and the text offsets.

    The lowest bit of a key is set for unigrams only.
    """
    tokenized = TokenizedTexts.of(texts).with_ends()
    token_hashes = (tokenized.hashes() | 1)[tokenized.codes]
    keys = [token_hashes]
    for length in range(2, order + 1):
        context_hashes = lag_within_segments(
            keys[-1], tokenized.bounds, token_hashes[-1]
        )
        keys.append(
            mix64(mix64(context_hashes + np.uint64(length)) + token_hashes) >> 1 << 1
        )
    return np.concatenate(keys), tokenized.bounds


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial counts by key, returning the distinct keys and their totals."""
    keys = np.empty(0, np.uint32)
    counts = np.empty(0, np.int64)
    for batch in batches:
        keys = np.append(keys, unpack_binary(batch["keys"], np.uint32))
        counts = np.append(counts, unpack_binary(batch["counts"], np.uint32))
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys = keys[group_starts]
        counts = np.add.reduceat(counts[sort_indices], group_starts)
    return keys, counts


def _group_by_shard(n_shards: int, **columns: np.ndarray) -> Columns:
    """Pack the low 32 bits of each value into one row per ``shard``. ``keys`` must be sorted."""
    shard_ids = assign_shards(columns["keys"], n_shards)
    group_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    offsets = np.append(group_starts, len(shard_ids))
    packed_columns = {
        name: pack_binary(values.astype(np.uint32), offsets)
        for name, values in columns.items()
    }
    return {"shard": shard_ids[group_starts]} | packed_columns


def _serialize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Serialise a batch to a single compressed Arrow IPC value in the ``rows`` column."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    yield {"rows": [sink.getvalue().to_pybytes()]}


def _deserialize_batch(payload: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload).read_next_batch()
