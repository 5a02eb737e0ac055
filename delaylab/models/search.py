"""Random hyperparameter search, scored by cross-validated F1."""

from __future__ import annotations

import math
import random
from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, product
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.models.base import (
    Learner,
    LogUniform,
    Scorer,
    SearchSpace,
    TrainingSet,
    Trial,
)
from delaylab.models.preparation import Preparation
from delaylab.operators.evaluation import binary_metrics
from delaylab.operators.sampling import FOLDS, SEED
from delaylab.session import run_in_parallel, create_local_dataframe
from delaylab.sources.scratch import materialize

_MAX_CONCURRENT_GROUPS = 6
_SQL_TYPES = {int: "INT", float: "DOUBLE", str: "STRING"}


@dataclass(frozen=True)
class Search:
    """Random search options. The search space and candidate count default to the learner's."""

    candidates: int | None = None
    space: SearchSpace | None = None
    folds: int = FOLDS
    seed: int = SEED

    def draw(self, learner: Learner) -> list[dict[str, Any]]:
        """Sample candidate hyperparameters, without replacement if the space is fully discrete."""
        space = self.space or learner.search_space
        n_candidates = self.candidates or learner.search_candidates
        rng = random.Random(self.seed)

        def sample_value(options: LogUniform | Sequence[Any]) -> Any:
            if isinstance(options, LogUniform):
                return math.exp(
                    rng.uniform(math.log(options.low), math.log(options.high))
                )
            return rng.choice(options)

        if any(isinstance(options, LogUniform) for options in space.values()):
            samples = [
                list(map(sample_value, space.values())) for _ in range(n_candidates)
            ]
        else:
            grid = list(product(*space.values()))
            samples = rng.sample(grid, min(n_candidates, len(grid)))
        return [dict(zip(space, values, strict=True)) for values in samples]

    def run(
        self, learner: Learner, rows: DataFrame, features: Sequence[str]
    ) -> SearchResult:
        """Cross-validate each candidate using the ``fold`` column of ``rows``.

        Fill values, scalers, vocabulary and class weights are refitted on each training split.
        """
        spark = rows.sparkSession
        candidates = self.draw(learner)
        folds = run_in_parallel(
            spark,
            [partial(_split_fold, fold, rows, features) for fold in range(self.folds)],
        )
        fold_trials = [
            (Trial(replace(learner, **params), data), held_out)
            for params in candidates
            for data, held_out in folds
        ]
        indices_by_family = {}
        for index, (trial, _) in enumerate(fold_trials):
            indices_by_family.setdefault(trial.learner.family(trial.data), []).append(
                index
            )
        tasks = [
            partial(_evaluate_trials, {index: fold_trials[index] for index in batch})
            for indices in indices_by_family.values()
            for batch in batched(indices, learner.trials_together)
        ]
        scores_by_index = ChainMap(
            *run_in_parallel(spark, tasks, _MAX_CONCURRENT_GROUPS)
        )
        scores = [scores_by_index[index] for index in range(len(fold_trials))]
        return SearchResult(
            candidates, [list(fold_f1) for fold_f1 in batched(scores, self.folds)]
        )


def _split_fold(
    fold: int, rows: DataFrame, features: Sequence[str]
) -> tuple[TrainingSet, DataFrame]:
    is_held_out = F.col("fold") == fold
    preparation = Preparation.fit(rows.filter(~is_held_out), features)
    encoded = preparation.encode(rows)
    # Materialize the splits separately: every training pass reads the training split, and every
    # candidate is scored on the held-out split.
    train, held_out = (
        materialize(
            encoded.filter(condition).select(
                "row_id", "is_delayed", "numeric_values", "slots"
            )
        )
        for condition in (~is_held_out, is_held_out)
    )
    return TrainingSet(train, preparation), held_out


def _evaluate_trials(
    trials_by_index: dict[int, tuple[Trial, DataFrame]],
) -> dict[int, float]:
    """Fit a batch of trials and return only their held-out F1 scores, keyed by trial index."""
    trials, holdouts = zip(*trials_by_index.values(), strict=True)
    pairs = zip(trials[0].learner.scorers(trials), holdouts, strict=True)
    scores = run_in_parallel(
        holdouts[0].sparkSession, [partial(_compute_f1, *pair) for pair in pairs]
    )
    return dict(zip(trials_by_index, scores, strict=True))


def _compute_f1(score: Scorer, held_out: DataFrame) -> float:
    return binary_metrics(score(held_out), []).first().f1


@dataclass(frozen=True)
class SearchResult:
    settings: list[dict[str, Any]]
    fold_f1: list[list[float]]

    @property
    def best(self) -> int:
        """The index of the first candidate with the highest mean F1."""
        return max(
            range(len(self.settings)), key=lambda index: fmean(self.fold_f1[index])
        )

    def table(self, spark: SparkSession, test_f1: float) -> DataFrame:
        """Return one row per candidate. Only the best is refitted, so only it has a ``test_f1``."""
        param_names = list(self.settings[0])
        rows = []
        for index, (params, f1) in enumerate(
            zip(self.settings, self.fold_f1, strict=True)
        ):
            is_best = index == self.best
            metrics = (f1, fmean(f1), is_best, test_f1 if is_best else None)
            rows.append((index + 1, *params.values(), *metrics))
        param_fields = [
            f"{name} {_infer_sql_type([params[name] for params in self.settings])}"
            for name in param_names
        ]
        metric_fields = (
            "fold_f1 ARRAY<DOUBLE>, mean_f1 DOUBLE, is_best BOOLEAN, test_f1 DOUBLE"
        )
        return create_local_dataframe(
            spark, rows, ", ".join(["candidate INT", *param_fields, metric_fields])
        )


def _infer_sql_type(values: list[Any]) -> str:
    value_types = set(map(type, values))
    return _SQL_TYPES[float if float in value_types else value_types.pop()]
