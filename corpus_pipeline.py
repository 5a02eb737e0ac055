"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns,
regardless of name. Every stage processes texts without truncation, accepts nulls in any column,
and returns an empty DataFrame for empty input.

    python corpus_pipeline.py DATA OUT
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.llm import queries
from delaylab.llm.language import LanguageProfiles
from delaylab.llm.pii import Sanitiser
from delaylab.session import build_session
from delaylab.sources.scratch import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    Language profiles are fitted on rows with a ``lang`` label; if there are none, all documents
    are dropped. Duplicate rows are either all kept or all dropped.
    """
    return LanguageProfiles.fit(docs.filter(~queries.is_held_out())).keep_identified(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID per cluster.

    Null and blank texts form one cluster. Identical rows are deduplicated, and rows with a null
    ID are dropped.
    """
    return queries.SIMHASH.deduplicate(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a full benchmark item or share a word 10-gram with one.

    Null and empty texts never match and are kept. Duplicate rows are all kept or all dropped.
    """
    return queries.DECONTAMINATOR.keep_clean(
        docs, queries.load(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``, if present, without dropping any documents.

    A null text stays null and keeps its ``n_chars``. Duplicate rows are masked identically.
    """
    masked_df = Sanitiser().sanitise(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into sequence chunks, each with its token ``ids``.

    A null or empty text yields only the EOS token. Duplicate rows are packed separately, and ties
    are broken by ID.
    """
    return queries.piece_report(queries.build_word_packer().pieces(docs), "ids")


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_quotes),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = queries.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn a folder's documents into training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the sequences")
    options = parser.parse_args()
    queries.build_word_packer().sequences(
        run(build_session(), options.data)
    ).write.parquet(options.out)


if __name__ == "__main__":
    main()
