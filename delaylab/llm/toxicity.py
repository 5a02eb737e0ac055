"""Score toxicity by running a recurrent network over overlapping windows of each text.

Each word is represented by two vectors: its word embedding and the sum of its character n-gram
embeddings, which generalizes to spellings not seen in training. A text's score is the maximum over
its windows, so an insult is not diluted by a long document. Labels apply to whole texts, so
training alternates between selecting each text's highest-scoring window and fitting on those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylab.llm import recurrent
from delaylab.llm.arrays import (
    lengths_to_offsets,
    factorize,
    mix64,
    segment_ids,
    lag_within_segments,
    concat_ranges,
    sigmoid,
)
from delaylab.llm.samples import labelled_sample
from delaylab.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    iter_chunk_slices,
    map_chunks,
    with_text_columns,
)
from delaylab.llm.words import TokenizedTexts, byte_table
from delaylab.sources.scratch import materialize

# Split words on punctuation, except for symbols commonly substituted for letters.
_WORD_BYTES = byte_table(
    bytes(b for b in range(128) if not chr(b).isalnum() and b not in b"@$*")
)
_GRAM_BYTES = (3, 4, 5, 6, 8)
# Each word has one word embedding but many n-gram embeddings, so their sum is scaled down to match.
_SLOT_SCALES = np.array([1.0, 0.2])
_MIN_FEATURE_COUNT = 3
_SHINGLE_WORDS = 5
_WINDOWS_PER_BATCH = 512
_WINDOWS_PER_STEP = 64
_WORD_DROPOUT = 0.1
_SHORTENED_SHARE = 0.15


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a network on at most ``max_rows`` labelled texts totalling at most ``max_bytes``."""

    max_rows: int = 6000
    max_bytes: int = 24 << 20
    max_features: int = 20_000
    embedding_size: int = 8
    units: int = 12
    window_words: int = 48
    stride_words: int = 36
    rounds: int = 4
    steps_per_round: int = 80
    learning_rate: float = 0.02
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError(
                "stride_words must be from 1 to window_words, or words are skipped"
            )

    def fit(
        self, docs: DataFrame, labels: DataFrame, label: str = "toxic"
    ) -> ToxicityModel:
        """Fit a model that predicts the binary column ``label`` of ``labels`` from text alone.

        Rows with labels other than 0 or 1 are dropped, and near-duplicates count once. If either
        class is missing, the model predicts a constant: the smoothed fraction of toxic examples,
        or 0 if there are none.
        """
        sample = self._distinct_within_bytes(
            labelled_sample(docs, labels, label, self.max_rows)
        )
        examples = sample.toArrow().sort_by("doc_id").combine_chunks()
        is_toxic = examples["label"].to_numpy() == 1
        weights = examples["weight"].to_numpy()
        n_toxic = int(is_toxic.sum())
        n_clean = int((~is_toxic).sum())
        if not n_toxic or not n_clean:
            return ToxicityModel(None, n_toxic / (n_toxic + n_clean + 1))
        rng = np.random.default_rng(self.seed)
        keys, evidence = self._chosen_features(sample)
        embeddings = rng.normal(0, 0.01, (len(keys), self.embedding_size)).astype(
            np.float32
        )
        embeddings[:, 0] = evidence
        layers = recurrent.initial_weights(2 * self.embedding_size, self.units, rng)
        network = Network(
            keys, embeddings, layers, self.window_words, self.stride_words
        )
        self._train(network, examples["text"].chunk(0), is_toxic, weights, rng)
        return ToxicityModel(network)

    def _distinct_within_bytes(self, sample: DataFrame) -> DataFrame:
        """Deduplicate by label and minimum shingle hash, then cap the sample at ``max_bytes``.

        Without deduplication, every rare word in a heavily duplicated text would look predictive.
        """
        hashed_df = with_text_columns(
            sample, _min_shingle_hashes, "least BIGINT"
        ).select("doc_id", "label", "least", F.octet_length("text").alias("bytes"))
        # The sample size is bounded, so a single-partition window is safe.
        hash_order = Window.orderBy(F.xxhash64("doc_id", "label"), "doc_id")
        selected_df = (
            hashed_df.filter(F.col("bytes") <= self.max_bytes)
            .groupBy("label", "least")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.min_by("bytes", "doc_id").alias("bytes"),
            )
            .withColumn("so_far", F.sum("bytes").over(hash_order))
            .filter(F.col("so_far") <= self.max_bytes)
        )
        return materialize(
            sample.join(F.broadcast(selected_df.select("doc_id")), "doc_id")
        )

    def _chosen_features(self, sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Select the words and n-grams to embed, returning their keys and weights of evidence.

        The weight of evidence is the log ratio of a feature's frequencies in toxic and clean texts,
        shrunk toward zero by three standard errors. Initializing the embeddings with it lets the
        network train on just a few dozen examples.
        """
        counts_df = materialize(
            map_chunks(
                sample,
                _feature_counts,
                "key BIGINT, uses BIGINT, toxic DOUBLE",
                1 << 19,
            )
            .groupBy("key")
            .agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic"))
            .filter(F.col("uses") >= _MIN_FEATURE_COUNT)
        )
        total_count = F.col("uses")
        toxic_count = F.col("toxic")
        prior = (
            counts_df.agg((F.sum(toxic_count) + 1) / (F.sum(total_count) + 2)).first()[
                0
            ]
            or 0.5
        )
        smoothed_toxic = toxic_count + prior
        smoothed_clean = total_count - toxic_count + 1 - prior
        log_ratio = F.log(smoothed_toxic / prior) - F.log(smoothed_clean / (1 - prior))
        std_error = F.sqrt(1 / (smoothed_toxic + 1) + 1 / (smoothed_clean + 1))
        evidence = F.signum(log_ratio) * F.greatest(
            F.abs(log_ratio) - 3 * std_error, F.lit(0.0)
        )
        top_features = (
            counts_df.withColumn("evidence", evidence)
            .orderBy(F.abs("evidence").desc(), total_count.desc(), "key")
            .limit(self.max_features)
            .toArrow()
        )
        return top_features["key"].to_numpy(), top_features["evidence"].to_numpy()

    def _train(
        self,
        network: Network,
        texts: pa.Array,
        is_toxic: np.ndarray,
        weights: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        words = _tokenize_in_chunks(texts)
        lookup = network.spelling(words)
        windows = Windows(words, self.window_words, self.stride_words)
        # Sampling is class-balanced; the logit offset removes that bias from the learned odds.
        class_totals = np.array([weights[~is_toxic].sum(), weights[is_toxic].sum()])
        sampling_probs = weights / class_totals[is_toxic.astype(int)] / 2
        logit_offset = np.float32(np.log(class_totals[0] / class_totals[1]))
        optimizer = recurrent.Adam(network.layers)
        for round_index in range(self.rounds):
            vectors = network.vectors(*lookup, len(words.vocabulary))
            if round_index:
                scores = network.window_logits(windows, vectors)
            else:
                scores = windows.sums(
                    vectors[:, :: self.embedding_size].clip(0).sum(axis=1) ** 2
                )
            top_windows = np.lexsort((scores, windows.owners))[windows.bounds[1:] - 1]
            learning_rate = self.learning_rate * (1 - round_index / self.rounds)
            for _ in range(self.steps_per_round):
                batch = rng.choice(len(texts), _WINDOWS_PER_STEP, p=sampling_probs)
                codes, mask = windows.thinned(top_windows[batch], ~is_toxic[batch], rng)
                inputs, update_embeddings = network.trainable_inputs(codes, *lookup)
                logits, backward = recurrent.logits_with_gradients(
                    network.layers, inputs, mask
                )
                errors = sigmoid(logits + logit_offset) - is_toxic[batch]
                gradients, d_inputs = backward(errors / _WINDOWS_PER_STEP)
                optimizer.step(gradients, learning_rate)
                update_embeddings(learning_rate * d_inputs)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A trained network, or a ``constant`` fallback score if training was not possible."""

    network: Network | None
    constant: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the maximum toxicity probability (0 to 1) over all windows of each text.

        A null or empty text is scored as one empty window. Rows are scored independently, so
        duplicates get equal scores and empty input gives empty output. An existing ``score`` is
        overwritten and other columns are preserved. Nothing is shuffled; only the model, whose size
        is bounded by its hyperparameters, is broadcast.
        """
        if self.network is None:
            return docs.withColumn("score", F.lit(self.constant))
        network_bc = docs.sparkSession.sparkContext.broadcast(self.network)
        return with_text_columns(
            docs,
            lambda texts: {"score": network_bc.value.probabilities(texts)},
            "score DOUBLE",
        )


class Windows:
    """Sliding windows that cover each text, with the last window aligned to the text's end."""

    def __init__(self, words: TokenizedTexts, size: int, stride: int):
        self._size = size
        self._padding = len(words.vocabulary)
        self._codes = np.append(words.codes, self._padding)
        max_starts = np.maximum(words.lengths - size, 0)
        counts = -(-max_starts // stride) + 1
        self.owners = segment_ids(counts)
        self.bounds = lengths_to_offsets(counts)
        relative_starts = np.minimum(
            concat_ranges(0, counts) * stride, max_starts[self.owners]
        )
        self.starts = words.bounds[self.owners] + relative_starts
        self.lengths = np.minimum(words.lengths, size)[self.owners]

    def codes(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return time-major word codes, padded with the vocabulary size, and a validity mask."""
        steps = np.arange(self._size)[:, None]
        mask = steps < self.lengths[indices]
        return self._codes[np.where(mask, self.starts[indices] + steps, -1)], mask

    def thinned(
        self, indices: np.ndarray, is_clean: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``codes`` with word dropout applied and some clean windows truncated or blanked.

        Any part of a clean window is also clean, so this augmentation teaches the network to handle
        short, empty and foreign-language texts even if the training data has none.
        """
        codes, mask = self.codes(indices)
        is_truncated, is_blank = is_clean & (
            rng.random((2, len(indices))) < _SHORTENED_SHARE
        )
        lengths = np.floor(rng.random(len(indices)) ** 3 * self._size)
        mask &= ~is_truncated | (np.arange(self._size)[:, None] < lengths)
        codes[~mask | is_blank | (rng.random(codes.shape) < _WORD_DROPOUT)] = (
            self._padding
        )
        return codes, mask

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(word_values[self._codes], dtype=float))
        return prefix_sums[self.starts + self.lengths] - prefix_sums[self.starts]


@dataclass(frozen=True, eq=False)
class Network:
    """Holds the recurrent ``layers`` and one row of ``embeddings`` per feature in ``keys``."""

    keys: np.ndarray
    embeddings: np.ndarray
    layers: recurrent.Weights
    window_words: int
    stride_words: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        words = TokenizedTexts.of(texts, _WORD_BYTES)
        windows = Windows(words, self.window_words, self.stride_words)
        vectors = self.vectors(*self.spelling(words), len(words.vocabulary))
        max_logits = np.maximum.reduceat(
            self.window_logits(windows, vectors), windows.bounds[:-1]
        )
        return sigmoid(max_logits.astype(float))

    def window_logits(self, windows: Windows, vectors: np.ndarray) -> np.ndarray:
        batch_logits = []
        for start in range(0, len(windows.starts), _WINDOWS_PER_BATCH):
            codes, mask = windows.codes(slice(start, start + _WINDOWS_PER_BATCH))
            batch_logits.append(
                recurrent.logits(self.layers, vectors.take(codes, axis=0), mask)
            )
        return np.concatenate(batch_logits)

    def spelling(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted input slots and the embedding rows to sum into them.

        Word ``i`` uses slot ``2i`` for its word embedding and slot ``2i + 1`` for its n-grams.
        """
        slots, rows = [], []
        for feature_slots, keys in _extract_features(words):
            indices = (
                pc.index_in(keys, value_set=pa.array(self.keys))
                .fill_null(-1)
                .to_numpy()
            )
            slots.append(feature_slots[indices >= 0])
            rows.append(indices[indices >= 0])
        slots = np.concatenate(slots)
        rows = np.concatenate(rows)
        order = np.argsort(slots, kind="stable")
        return slots[order], rows[order]

    def vectors(self, slots: np.ndarray, rows: np.ndarray, n_words: int) -> np.ndarray:
        """Return each word's input vector, followed by a zero vector for padding."""
        sums = [
            np.bincount(slots, column[rows], 2 * n_words + 2)
            for column in self.embeddings.T
        ]
        slot_vectors = (
            np.stack(sums, axis=1).reshape(n_words + 1, 2, -1) * _SLOT_SCALES[:, None]
        )
        return slot_vectors.reshape(n_words + 1, -1).astype(np.float32)

    def trainable_inputs(
        self, codes: np.ndarray, slots: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], None]]:
        """Return window inputs and a callback that applies a gradient step to their embeddings."""
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        starts, ends = np.searchsorted(slots, [2 * unique_codes, 2 * unique_codes + 2])
        entries = concat_ranges(starts, ends - starts)
        slots, rows = 2 * segment_ids(ends - starts) + slots[entries] % 2, rows[entries]
        vectors = self.vectors(slots, rows, len(unique_codes))

        def update_embeddings(input_deltas: np.ndarray) -> None:
            columns = input_deltas.reshape(codes.size, -1).T
            sums = np.stack(
                [np.bincount(inverse.ravel(), column) for column in columns], axis=1
            )
            deltas = (
                sums.reshape(2 * len(unique_codes), -1)[slots]
                * _SLOT_SCALES[slots % 2, None]
            )
            np.subtract.at(self.embeddings, rows, deltas.astype(np.float32))

        return vectors[inverse], update_embeddings


def _extract_features(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield slots and feature keys for vocabulary words, then for each UTF-8 byte n-gram size.

    Each word is padded with a space on both sides. An n-gram's key is its bytes read as an integer.
    """
    yield 2 * np.arange(len(words.vocabulary)), words.hashes().view(np.int64)
    lengths = np.fromiter(map(len, words.vocabulary), np.int64)
    padded = b" " + b" ".join(words.vocabulary) + b" " * 8
    byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    starts = lengths_to_offsets(lengths + 1)[:-1]
    for size in _GRAM_BYTES:
        counts = np.maximum(lengths + 3 - size, 0)
        keys = byte_windows[concat_ranges(starts, counts)] & np.uint64(256**size - 1)
        yield 2 * segment_ids(counts) + 1, keys.view(np.int64)


def _feature_counts(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each feature's total and toxic counts in a chunk, counting each word once per text."""
    words = TokenizedTexts.of(batch["text"], _WORD_BYTES)
    text_indices, codes, _ = words.bags()
    total = np.bincount(codes)
    toxic = np.bincount(codes, batch["label"].to_numpy()[text_indices])
    for slots, keys in _extract_features(words):
        unique_keys, inverse = factorize(keys)
        counts = np.bincount(inverse, total[slots // 2]).astype(np.int64)
        yield {
            "key": unique_keys,
            "uses": counts,
            "toxic": np.bincount(inverse, toxic[slots // 2]),
        }


def _min_shingle_hashes(texts: pa.Array) -> Columns:
    """Return each text's MinHash over five-token shingles, which near-duplicates usually share."""
    words = TokenizedTexts.of(texts, _WORD_BYTES).with_ends()
    shingles = token_hashes = words.hashes()[words.codes]
    for _ in range(_SHINGLE_WORDS - 1):
        shingles = mix64(lag_within_segments(shingles, words.bounds, 0)) + token_hashes
    first_complete = np.minimum(words.lengths, _SHINGLE_WORDS)[words.owners] - 1
    shingles[concat_ranges(0, words.lengths) < first_complete] = np.iinfo(np.uint64).max
    return {"least": np.minimum.reduceat(shingles, words.bounds[:-1]).view(np.int64)}


def _tokenize_in_chunks(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts in chunks to limit memory use, then merge the vocabularies."""
    parts = [
        TokenizedTexts.of(texts[rows], _WORD_BYTES)
        for rows in iter_chunk_slices(texts, CHUNK_BYTES)
    ]
    vocabulary, merged_codes = factorize(
        pa.array(np.concatenate([part.vocabulary for part in parts]), pa.binary())
    )
    offsets = lengths_to_offsets([len(part.vocabulary) for part in parts])
    codes = [
        merged_codes[start + part.codes]
        for start, part in zip(offsets, parts, strict=False)
    ]
    lengths = np.concatenate([part.lengths for part in parts])
    return TokenizedTexts(
        vocabulary, np.concatenate(codes), lengths_to_offsets(lengths)
    )
