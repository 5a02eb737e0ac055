"""Fold assignment and size-limited sampling of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.sources.scratch import materialize


def in_fold(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id``, modulo ``folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Take a stratified sample of at most ``max_rows`` labelled documents, up to half per class.

    Returns ``doc_id``, ``text``, ``label`` and a ``weight`` that restores the class proportions.
    Sampling depends only on the ids, and only sampled texts are shuffled. Null ids and labels other
    than 0 and 1 are dropped. Duplicate ids collapse to one row with their maximum label and text.
    """
    valid_labels = materialize(
        labels.select("doc_id", F.col(label_col).try_cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    max_per_class = max(max_rows // 2, 1)
    negatives, positives = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        .withColumn(
            "weight", F.lit(max(class_counts.get(label, 0) / max_per_class, 1.0))
        )
        for label in (0, 1)
    )
    return materialize(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.max("text").alias("text"))
    )
