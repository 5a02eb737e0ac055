"""Pack documents into training sequences so that similar documents are adjacent.

Each document's hashed bag of tokens is projected to a few dimensions, and the documents are
sorted by the Hilbert curve index of their projections. Their tokens are concatenated in that
order and split into fixed-length sequences. Only the final sequence can be shorter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from delaylab.llm.hilbert import hilbert_keys
from delaylab.llm.tasks import Columns, map_chunks, select_and_cast
from delaylab.llm.tokens import shared_encoder
from delaylab.operators.ordering import with_running_aggregate
from delaylab.sources.scratch import materialize

_FEATURE_BITS = 10
_PIECES_SCHEMA = """doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT,
    sequence_id BIGINT, offset BIGINT, curve_key BIGINT"""


@dataclass(frozen=True)
class CurvePacker:
    """Encodes documents with a ``tokenizers`` file, appends ``end_id`` to each, and packs them.

    The file is read on the driver, so executors do not need a copy.
    """

    tokenizer_file: str | Path
    end_id: int
    sequence_tokens: int = 2048
    dimensions: int = 6
    seed: int = 42

    def __post_init__(self) -> None:
        if self.sequence_tokens < 1 or not 2 <= self.dimensions <= 16:
            raise ValueError(
                "sequence_tokens must be positive and dimensions from 2 to 16"
            )

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Split documents at sequence boundaries and return one row per piece.

        A piece contains ``length`` of the document's ``doc_tokens`` tokens, beginning at
        ``start``, as little-endian 32-bit ``ids``. It is located at ``offset`` in
        ``sequence_id``, both zero-based.

        Null or empty text encodes to just the end id, and long text spans multiple sequences.
        Curve key ties go to the smaller id, so duplicate texts do not cause partition skew.
        Duplicate rows and rows with a null id are all packed. Other columns are ignored. Empty
        input gives an empty result. The result does not depend on how the input is partitioned.
        """
        tokenizer_json = Path(self.tokenizer_file).read_text(encoding="utf-8")
        max_token_id = max(shared_encoder(tokenizer_json).largest_id, self.end_id)
        token_dtype = np.min_scalar_type(max_token_id)
        encoded_df = materialize(
            self._encoded(docs, tokenizer_json, token_dtype).withColumn(
                "row", F.monotonically_increasing_id()
            ),
            compression="zstd",
        )
        # Sort only keys and lengths. Token ids are shuffled once, to join their stream offsets.
        sort_cols = ["curve_key", "doc_id", "doc_tokens", "row"]
        offsets_df = with_running_aggregate(
            encoded_df.select(sort_cols), [], sort_cols, F.sum, "doc_tokens"
        ).select("row", (F.col("running") - F.col("doc_tokens")).alias("place"))
        return map_chunks(
            encoded_df.join(offsets_df, "row"),
            lambda batch: [self._cut(batch, token_dtype)],
            _PIECES_SCHEMA,
            sized_by="ids",
        )

    def sequences(self, pieces: DataFrame, pad_id: int = 0) -> DataFrame:
        """Concatenate pieces into ``input_ids``, along with their ``doc_ids`` and ``offsets``.

        A short sequence is padded to full length, unless its ``n_tokens`` is a power of two.
        """
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "ids"))
        ).alias("parts")
        grouped_df = pieces.groupBy("sequence_id").agg(sorted_pieces)
        sequences_df = grouped_df.select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )

        def pad_sequences(batch: pa.RecordBatch) -> Iterator[Columns]:
            token_arrays = [
                np.frombuffer(packed_ids, "<i4")
                for packed_ids in batch["ids"].to_pylist()
            ]
            yield {
                "sequence_id": batch["sequence_id"],
                "input_ids": [
                    self._padded(token_ids, pad_id) for token_ids in token_arrays
                ],
                "n_tokens": [len(token_ids) for token_ids in token_arrays],
                "doc_ids": batch["doc_ids"],
                "offsets": batch["offsets"],
            }

        schema = """sequence_id BIGINT, input_ids ARRAY<INT>, n_tokens BIGINT,
            doc_ids ARRAY<BIGINT>, offsets ARRAY<BIGINT>"""
        return map_chunks(sequences_df, pad_sequences, schema, sized_by="ids")

    def _padded(self, token_ids: np.ndarray, pad_id: int) -> np.ndarray:
        if len(token_ids).bit_count() == 1:
            return token_ids
        return np.pad(
            token_ids,
            (0, self.sequence_tokens - len(token_ids)),
            constant_values=pad_id,
        )

    def _encoded(
        self, docs: DataFrame, tokenizer_json: str, token_dtype: np.dtype
    ) -> DataFrame:
        broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

        def encode(batch: pa.RecordBatch) -> Iterator[Columns]:
            token_ids, offsets = shared_encoder(broadcast_tokenizer.value).encode(
                batch["text"]
            )
            token_ids = np.insert(token_ids, offsets[1:], self.end_id)
            lengths = np.diff(offsets) + 1
            yield {
                "doc_id": batch["doc_id"],
                "curve_key": self._curve_keys(token_ids, lengths),
                "doc_tokens": lengths,
                "ids": pack_binary(
                    token_ids.astype(token_dtype), lengths_to_offsets(lengths)
                ),
            }

        schema = "doc_id BIGINT, curve_key BIGINT, doc_tokens BIGINT, ids BINARY"
        return map_chunks(
            select_and_cast(docs, doc_id="long", text="string"), encode, schema, 4 << 20
        )

    def _curve_keys(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute Hilbert keys from a random projection of sqrt-scaled hashed token counts."""
        n_features = 1 << _FEATURE_BITS
        feature_indices = (token_ids * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS)
        flat_indices = segment_ids(lengths) * n_features + feature_indices
        counts = np.bincount(flat_indices, minlength=len(lengths) * n_features).reshape(
            -1, n_features
        )
        # Round to integers so sums are exact and a key does not depend on other rows in the chunk.
        vectors = np.rint(8 * np.sqrt(counts))
        projection_matrix = np.random.default_rng(self.seed).normal(
            size=(n_features, self.dimensions)
        )
        points = vectors @ np.rint(64 * projection_matrix) / 64
        points /= np.linalg.norm(vectors, axis=1, keepdims=True)
        # Projected unit vectors are standard normal; this approximate CDF makes them near-uniform.
        uniform_coords = 1 / (1 + np.exp(-1.702 * points))
        bits = 63 // self.dimensions
        return hilbert_keys(
            np.minimum(uniform_coords * (1 << bits), (1 << bits) - 1), bits
        )

    def _cut(self, batch: pa.RecordBatch, token_dtype: np.dtype) -> Columns:
        """Split a batch of documents at sequence boundaries."""
        seq_length = self.sequence_tokens
        doc_starts = batch["place"].to_numpy()
        doc_ends = doc_starts + batch["doc_tokens"].to_numpy()
        piece_counts = (doc_ends - 1) // seq_length - doc_starts // seq_length + 1
        doc_indices = segment_ids(piece_counts)
        sequence_ids = concat_ranges(doc_starts // seq_length, piece_counts)
        piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * seq_length)
        lengths = (
            np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * seq_length)
            - piece_starts
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": lengths,
            "ids": pack_binary(
                unpack_binary(batch["ids"], token_dtype).astype("<u4"),
                lengths_to_offsets(lengths),
            ),
            "doc_tokens": batch["doc_tokens"].take(doc_indices),
            "sequence_id": sequence_ids,
            "offset": piece_starts - sequence_ids * seq_length,
            "curve_key": batch["curve_key"].take(doc_indices),
        }
