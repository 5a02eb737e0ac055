"""Confusion matrix counts and classification metrics. A delayed flight is the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.5
COUNTS = ("tp", "fp", "fn", "tn")
RATIOS = ("accuracy", "precision", "recall", "f1")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def confusion_counts(predicted: Column, weight: Column | None = None) -> list[Column]:
    """Return aggregate expressions for tp, fp, fn and tn, using ``is_delayed`` as the label.

    For pre-aggregated input, ``weight`` is the number of flights each row represents.
    """
    delayed = F.col("is_delayed") == 1
    conditions = (
        predicted & delayed,
        predicted & ~delayed,
        ~predicted & delayed,
        ~predicted & ~delayed,
    )
    row_weight = F.lit(1) if weight is None else weight
    return [
        F.coalesce(F.sum(F.when(condition, row_weight)), F.lit(0)).alias(name)
        for name, condition in zip(COUNTS, conditions, strict=True)
    ]


def figures(*names: str, positive: int = 1) -> list[Column]:
    """Compute the named metrics from confusion counts, with ``positive`` as the positive class."""
    tp, fp, fn, tn = (
        F.col(name) for name in (COUNTS if positive else reversed(COUNTS))
    )
    total = tp + fp + fn + tn
    metrics = {
        "n": total,
        "support": tp + fn,
        "delay_rate": safe_divide(tp + fn, total),
        "accuracy": safe_divide(tp + tn, total),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
    return [metrics[name].alias(name) for name in names]


def log_loss(probability: Column, label: Column) -> Column:
    """Compute per-row log loss, clipped to stay finite for probabilities of exactly 0 or 1."""
    true_class_prob = F.when(label == 1, probability).otherwise(1 - probability)
    return -F.log(F.greatest(true_class_prob, F.lit(1e-15)))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
