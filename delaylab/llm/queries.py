"""Queries that run each corpus operator on a data directory's full tables and report the results.

Reports contain counts and digests instead of texts, tokens and spans, so that runs can be
audited and compared. Models are trained on all folds but one, which is marked ``held_out``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.llm.chat import ChatFormatter
from delaylab.llm.decontamination import Decontaminator
from delaylab.llm.language import LanguageProfiles
from delaylab.llm.neighbours import ProjectionIndex
from delaylab.llm.ngram_model import NgramModel
from delaylab.llm.packing import CurvePacker
from delaylab.llm.pii import PII_ENTITY_TYPES, TERM, Sanitiser
from delaylab.llm.quality import QualityClassifier
from delaylab.llm.samples import in_fold
from delaylab.llm.simhash import SimHash
from delaylab.llm.tokens import vocabulary_file
from delaylab.llm.toxicity import ToxicityTrainer
from delaylab.llm.unigram_model import UnigramModel
from delaylab.operators.projection import repartition_small_table
from delaylab.sources.inputs import require_location

SIMHASH = SimHash(shingle_words=3, max_distance=2)
DECONTAMINATOR = Decontaminator(window_words=10)
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning a small documents table to use all cores."""
    df = spark.read.parquet(
        require_location(spark, f"{data_dir}/{table}.parquet", table).pattern
    )
    return repartition_small_table(df) if table == "documents" else df


def is_held_out(folds: int = 4) -> Column:
    return in_fold(folds, 2).alias("held_out")


def build_word_packer(tokenizer_dir: str | None = None) -> CurvePacker:
    vocabulary = vocabulary_file("word_bpe_49k.json", tokenizer_dir)
    return CurvePacker(vocabulary, end_id=1, sequence_tokens=2048)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = SIMHASH.groups(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def curve_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    return piece_report(build_word_packer().pieces(load(spark, data_dir, "documents")))


def piece_report(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each piece's position and token id checksum, followed by any ``extra_cols``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    model = ToxicityTrainer().fit(docs, labels.filter(~is_held_out()), "toxic")
    return _apply_threshold(model.score(docs), TOXICITY_THRESHOLD)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document PII counts by type, a PII span digest, and all spans including terms."""
    spans = F.col("spans")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    def format_spans(span_array: Column) -> Column:
        parts = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    entities = F.filter(spans, lambda span: span["kind"] != TERM)
    annotated = Sanitiser().annotate(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return annotated.select(
        "doc_id",
        *(count_spans(kind.name).alias(f"n_{kind.name}") for kind in PII_ENTITY_TYPES),
        F.sha2(format_spans(entities), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the Bloom filter model and an exact baseline.

    Every row is scored. Rows with a null id belong to no fold and are excluded from training.
    """
    docs = load(spark, data_dir, "documents")
    held_out = is_held_out(folds=7)
    # An id may be null or shared by different texts, so the join key includes a hash of the text.
    join_key = F.struct(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash")
    )
    keyed_docs = docs.select(join_key.alias("doc_id"), "text")
    unigram_model = UnigramModel.fit(docs.filter(~held_out))
    baseline = unigram_model.score(keyed_docs).withColumnRenamed("score", "base_score")
    scores = NgramModel.fit(docs.filter(~held_out)).score(keyed_docs)
    joined = baseline.join(
        scores.groupBy("doc_id").agg(F.max("score").alias("score")), "doc_id"
    )
    return joined.withColumn("doc_id", F.col("doc_id.id")).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's nearest language profile and its cosine similarity."""
    docs = load(spark, data_dir, "documents")
    profiles = LanguageProfiles.fit(docs.filter(~is_held_out()))
    return profiles.identify(docs).select("doc_id", is_held_out(), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    classifier = QualityClassifier.fit(docs, labels.filter(~is_held_out()), "quality")
    return _apply_threshold(classifier.score(docs), QUALITY_THRESHOLD)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    return DECONTAMINATOR.overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def chat_report(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Round-trip conversations through training sequences and report sizes and digests."""
    formatter = ChatFormatter(vocabulary_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return formatter.round_trip(turns).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of every hundredth vector."""
    vectors = load(spark, data_dir, "embeddings")
    top_k = ProjectionIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )
    return top_k.withColumnRenamed("distance", "score")


def _apply_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out(), "score", predicted)
