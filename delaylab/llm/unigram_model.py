"""Exact unigram model with add-one smoothing, the baseline for the approximate n-gram model."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.llm.arrays import lengths_to_offsets
from delaylab.llm.tasks import Columns, map_chunks, select_and_cast, with_text_columns
from delaylab.llm.words import TokenizedTexts
from delaylab.operators.joins import with_lookup
from delaylab.sources.scratch import materialize

_LONGEST_BROADCAST_WORD = 64


@dataclass(frozen=True, eq=False)
class UnigramModel:
    """Stores the ``count`` of each ``word`` in ``counts``. The empty word is the end token."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        """Count words, split on ASCII whitespace with A-Z lowercased, and one end token per row."""

        def count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
            words = TokenizedTexts.of(batch["text"]).with_ends()
            yield {"word": words.vocabulary, "count": np.bincount(words.codes)}

        texts = select_and_cast(docs, text="string")
        partial_df = map_chunks(
            texts, count_words, "word BINARY, count BIGINT", max_bytes=4 << 20
        )
        counts_df = materialize(
            partial_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        n_tokens, n_distinct = counts_df.agg(F.sum("count"), F.count("*")).first()
        return cls(counts_df, n_tokens or 0, n_distinct)

    def score(self, docs: DataFrame, broadcast_words: int = 200_000) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and the log10 probability ``score`` per row.

        Up to ``broadcast_words`` frequent words are broadcast, so most tokens are scored without a
        shuffle. Only rare words are joined to the vocabulary, which can be arbitrarily large. A
        null text is scored as just the end token, duplicate rows produce duplicate results, and
        other columns are ignored.
        """
        counts_bc = docs.sparkSession.sparkContext.broadcast(
            self._frequent(broadcast_words)
        )
        schema = """n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE,
            rare ARRAY<STRUCT<word: BINARY, times: BIGINT>>"""
        partial_scores_df = with_text_columns(
            docs.select("doc_id", "text"),
            lambda texts: _score_frequent_words(texts, counts_bc.value),
            schema,
        )
        partial_scores_df = materialize(
            partial_scores_df.drop("text").withColumn(
                "row", F.monotonically_increasing_id()
            ),
            "zstd",
        )
        rare_words_df = partial_scores_df.select("row", F.inline("rare"))
        freq, count = F.col("times"), F.col("seen.count")
        rare_scores_df = (
            with_lookup(
                rare_words_df,
                self.counts,
                {"word": F.col("word")},
                "seen",
                F.col("row"),
            )
            .filter(count.isNotNull())
            .groupBy("row")
            .agg(
                F.sum(freq).alias("known"),
                F.sum(freq * F.log10(count + 1)).alias("logs"),
            )
        )
        log_total = math.log10(self.n_tokens + self.n_distinct + 1)
        score = F.col("log_counts") + F.col("logs") - F.col("n_tokens") * log_total
        return (
            partial_scores_df.join(rare_scores_df, "row", "left")
            .fillna(0, ["known", "logs"])
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.col("known")).alias("n_known"),
                score.alias("score"),
            )
        )

    def _frequent(self, max_words: int) -> dict[bytes, int]:
        """Return counts for up to ``max_words`` short words, using a power-of-two minimum count."""
        short_df = self.counts.filter(F.length("word") <= _LONGEST_BROADCAST_WORD)
        count_bucket = F.floor(F.log2("count"))
        min_bucket, n_words = math.inf, 0
        for bucket, size in sorted(
            short_df.groupBy(count_bucket).count().collect(), reverse=True
        ):
            n_words += size
            if n_words <= max_words:
                min_bucket = bucket
        frequent = short_df.filter(count_bucket >= min_bucket).toArrow()
        return dict(
            zip(frequent["word"].to_numpy(), frequent["count"].to_pylist(), strict=True)
        )


def _score_frequent_words(
    texts: pa.Array, frequent_counts: dict[bytes, int]
) -> Columns:
    """Compute each text's partial score from its frequent words and list the remaining words."""
    words = TokenizedTexts.of(texts).with_ends()
    text_indices, codes, freqs = words.bags()
    counts = words.looked_up(frequent_counts)[codes]
    is_rare = counts == 0
    rare_words = pa.array(words.vocabulary[codes[is_rare]], pa.binary())
    rare_entries = pa.StructArray.from_arrays(
        [rare_words, freqs[is_rare]], ["word", "times"]
    )
    offsets = lengths_to_offsets(
        np.bincount(text_indices[is_rare], minlength=len(texts))
    )
    return {
        "n_tokens": words.lengths,
        "n_known": np.bincount(text_indices, freqs * ~is_rare).astype(np.int64),
        "log_counts": np.bincount(text_indices, freqs * np.log10(counts + 1)),
        "rare": pa.ListArray.from_arrays(offsets, rare_entries),
    }
