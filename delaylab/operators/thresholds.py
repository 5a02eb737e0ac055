"""Decision thresholds for scored flights. A probability at or above the threshold predicts a delay.

``keys`` lists the grouping columns that identify a model; it may be empty.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.functions.metrics import (
    DEFAULT_THRESHOLD,
    RATIOS,
    confusion_counts,
    figures,
    safe_divide,
)
from delaylab.operators.joins import with_lookup
from delaylab.operators.ordering import with_running_aggregate
from delaylab.sources.scratch import materialize

# Sentinel step for the default threshold, which may not be part of the swept range.
_DEFAULT_STEP = -1


@dataclass(frozen=True)
class ThresholdRange:
    """``count`` evenly spaced thresholds, each the double nearest to its decimal value."""

    lowest: float = 0.2
    highest: float = 0.7
    count: int = 51

    def __post_init__(self) -> None:
        if self.count < 2 or not self.lowest < self.highest:
            raise ValueError(
                "A range needs two or more thresholds, and its lowest first"
            )

    def at(self, step: Column) -> Column:
        """Return the threshold at a zero-based step.

        Uses a single division of whole numbers to avoid accumulating floating-point error.
        """
        lowest = Fraction(str(self.lowest))
        highest = Fraction(str(self.highest))
        step_size = (highest - lowest) / (self.count - 1)
        scale = math.lcm(lowest.denominator, step_size.denominator)
        return (float(lowest * scale) + step * float(step_size * scale)) / float(scale)

    def last_step_reached(self, probability: Column) -> Column:
        steps = (
            (probability - self.lowest)
            / (self.highest - self.lowest)
            * (self.count - 1)
        )
        nearest = F.greatest(
            F.lit(0), F.least(F.lit(self.count - 1), F.rint(steps))
        ).cast("int")
        return nearest - (probability < self.at(nearest)).cast("int")


def threshold_sweep(
    scored: DataFrame,
    keys: Sequence[str],
    thresholds: ThresholdRange = ThresholdRange(),
) -> DataFrame:
    """Compute confusion counts and metrics at every ``threshold`` in a range, in a single pass."""
    return (
        _compute_sweep(scored, keys, thresholds)
        .filter(F.col("step") != _DEFAULT_STEP)
        .drop("step")
    )


def _compute_sweep(
    scored: DataFrame, keys: Sequence[str], thresholds: ThresholdRange
) -> DataFrame:
    """Compute metrics per step, pre-aggregating rows by the highest threshold they meet."""
    probability = F.col("probability")
    step = F.col("step")
    max_step = thresholds.last_step_reached(probability).alias("reached")
    default_prediction = (probability >= DEFAULT_THRESHOLD).alias("by_default")
    steps = F.sequence(F.lit(_DEFAULT_STEP), F.lit(thresholds.count - 1))
    is_default = step == _DEFAULT_STEP
    threshold = F.when(is_default, DEFAULT_THRESHOLD).otherwise(thresholds.at(step))
    prediction = F.when(is_default, F.col("by_default")).otherwise(
        F.col("reached") >= step
    )
    return (
        scored.groupBy(*keys, "is_delayed", max_step, default_prediction)
        .count()
        .withColumn("step", F.explode(steps))
        .groupBy(*keys, step, threshold.alias("threshold"))
        .agg(*confusion_counts(prediction, F.col("count")))
        .select("*", *figures(*RATIOS))
    )


def select_best_thresholds(
    scored: DataFrame,
    keys: Sequence[str],
    thresholds: ThresholdRange = ThresholdRange(),
) -> DataFrame:
    """Select the threshold with the best F1 on the 'validation' ``holdout``; evaluate on 'test'.

    Ties go to the lowest threshold. Falls back to the default if no threshold has an F1 above 0.
    """
    is_default = F.col("step") == _DEFAULT_STEP
    f1 = F.col("f1")

    def get_holdout_metric(holdout: str, metric: Column) -> Column:
        return F.coalesce(F.max(F.when(F.col("holdout") == holdout, metric)), F.lit(0))

    candidates = (
        _compute_sweep(scored, [*keys, "holdout"], thresholds)
        .groupBy(*keys, "step", "threshold")
        .agg(
            get_holdout_metric("validation", f1).alias("validation_f1"),
            get_holdout_metric("test", *figures("n")).alias("n_test"),
            *(get_holdout_metric("test", F.col(name)).alias(name) for name in RATIOS),
        )
    )
    sort_key = F.struct(
        F.when(is_default, 0).otherwise(F.col("validation_f1")), -F.col("step")
    )
    candidate = F.struct("threshold", "validation_f1", "n_test", *RATIOS)
    return (
        candidates.groupBy(*keys)
        .agg(
            F.max_by(candidate, sort_key).alias("best"),
            F.max(F.when(is_default, f1)).alias("default_f1"),
        )
        .select(*keys, "best.*", "default_f1")
    )


def find_exact_best_threshold(validation: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select a ``threshold`` like ``select_best_thresholds``, but search every distinct score."""
    desc_order = [F.desc("probability")]
    score_counts = validation.groupBy(*keys, "probability").agg(
        F.count("*").alias("n"), F.sum("is_delayed").alias("delayed")
    )
    predicted_positives = with_running_aggregate(
        score_counts, keys, desc_order, F.sum, "n"
    ).withColumnRenamed("running", "flagged")
    true_positives = with_running_aggregate(
        predicted_positives.drop("total"), keys, desc_order, F.sum, "delayed"
    )
    f1 = safe_divide(2 * F.col("running"), F.col("flagged") + F.col("total"))
    best_threshold = F.max_by("probability", F.struct(f1, -F.col("probability")))
    return true_positives.groupBy(*keys).agg(
        F.count("*").alias("n_tried"),
        F.when(F.max(f1) > 0, best_threshold)
        .otherwise(DEFAULT_THRESHOLD)
        .alias("threshold"),
        F.max(f1).alias("validation_f1"),
    )


def audit_threshold_ranges(
    scored: DataFrame, model_col: str, ranges: Mapping[str, ThresholdRange]
) -> DataFrame:
    """Return the best threshold per named range for each model with validation rows.

    Rows where ``search`` is 'all' hold the result of an exhaustive search.
    """
    scored = materialize(
        scored.select(model_col, "holdout", "probability", "is_delayed")
    )
    validation, test = (
        scored.filter(F.col("holdout") == name) for name in ("validation", "test")
    )
    exact_best = materialize(find_exact_best_threshold(validation, [model_col]))
    metric_names = RATIOS[1:]
    test_metrics = (
        with_lookup(
            test,
            exact_best,
            {model_col: F.col(model_col)},
            "best",
            F.col("probability"),
        )
        .groupBy(model_col)
        .agg(*confusion_counts(F.col("probability") >= F.col("best.threshold")))
        .select(model_col, *figures(*metric_names))
    )
    results = {
        "all": exact_best.join(test_metrics, model_col, "left").fillna(
            0, list(metric_names)
        )
    }
    for name, thresholds in ranges.items():
        tuned = select_best_thresholds(scored, [model_col], thresholds).join(
            exact_best, model_col, "left_semi"
        )
        results[name] = tuned.withColumn("n_tried", F.lit(thresholds.count))
    test_cols = [F.col(name).alias(f"test_{name}") for name in metric_names]
    reports = (
        result.select(
            model_col, F.lit(name).alias("search"), *exact_best.columns[1:], *test_cols
        )
        for name, result in results.items()
    )
    return reduce(DataFrame.union, reports)
