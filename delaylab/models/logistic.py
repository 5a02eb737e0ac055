"""Baseline model: class-balanced, L2-regularised logistic regression fitted by Newton's method.

Newton's method converges in about six passes over the materialized data, and models trained on the
same data share each pass. Spark ML's solvers scan a cached vector per row separately for each model.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.errors import TrainingDataError
from delaylab.functions.metrics import sigmoid
from delaylab.models.base import Learner, LogUniform, Model, TrainingSet, Trial
from delaylab.models.linear import LinearModel
from delaylab.models.logistic_passes import LossDerivatives, loss_shapes
from delaylab.models.preparation import Preparation, Scaler
from delaylab.session import run_in_parallel, create_local_dataframe
from delaylab.sources.files import Location
from delaylab.sources.scratch import ship_code

log = logging.getLogger(__name__)

_TOLERANCE = 1e-6
# Relative increases in the objective below this threshold are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-9
_UNSCALED = Scaler(fill_value=0.0, center=0.0, spread=1.0)


@dataclass(frozen=True)
class LogisticModel(Model):
    preparation: Preparation
    intercept: float
    weights: list[float]
    iterations: int
    converged: bool

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        log_odds = F.lit(self.intercept)
        for i in range(len(self.preparation.scales)):
            log_odds += F.col("numeric_values")[i] * self.weights[i]
        for i, span in enumerate(self.preparation.spans.values()):
            log_odds += F.coalesce(
                F.get(F.lit(self.weights[span]), F.col("slots")[i]), F.lit(0.0)
            )
        return encoded.withColumn("probability", sigmoid(log_odds))

    def terms(self) -> DataFrame:
        """Return one row per term. ``term_id`` is the input index, or -1 for the intercept."""
        scalers = self.preparation.scales
        rows = [(-1, "intercept", "intercept", None, *_UNSCALED, self.intercept)]
        for term_id, (name, feature) in enumerate(self.preparation.inputs):
            kind = "numeric" if feature in scalers else "category"
            scaler = scalers.get(feature, _UNSCALED)
            rows.append((term_id, name, kind, feature, *scaler, self.weights[term_id]))
        return create_local_dataframe(
            self.preparation.vocabulary.sparkSession,
            rows,
            """term_id INT, term_name STRING, term_kind STRING, input_name STRING,
            fill_value DOUBLE, center DOUBLE, spread DOUBLE, weight DOUBLE""",
        )

    def odds_ratios(self) -> DataFrame:
        """Return the delay odds ratio for a one-unit increase in each input."""
        position = F.col("term_id").alias("position")
        odds_ratio = F.exp("weight").alias("odds_ratio")
        return self.terms().select(position, "term_name", "weight", odds_ratio)

    def as_linear(self) -> LinearModel:
        """Convert to an equivalent ``LinearModel``, which supports score explanations."""
        offsets = [
            F.when(F.col("feature") == feature, span.start)
            for feature, span in self.preparation.spans.items()
        ]
        codes = self.preparation.vocabulary.select(
            (F.coalesce(*offsets, F.lit(None)) + F.col("slot")).alias("term_id"),
            F.col("category").alias("code"),
        )
        return LinearModel(self.terms(), codes)

    def save(self, folder: Location) -> None:
        fitted_fields = ("iterations", "converged", "intercept", "weights")
        (folder / "model.json").write_json(
            {name: getattr(self, name) for name in fitted_fields}
        )

    @classmethod
    def load(cls, folder: Location, preparation: Preparation) -> LogisticModel:
        return cls(preparation, **(folder / "model.json").read_json())


@dataclass(frozen=True)
class Logistic(Learner):
    """Minimises half the squared L2 norm of the weights plus ``c`` times total weighted log loss."""

    c: float = 1.0
    max_iterations: int = 3000

    model_id = "logistic"
    model_type = LogisticModel
    tunes_threshold = False
    search_space = {"c": LogUniform(1e-4, 1e2)}
    search_candidates = 15
    trials_together = 64

    @classmethod
    def fit_together(cls, trials: Sequence[Trial]) -> list[LogisticModel]:
        """Fit all trials, sharing each data pass among those with the same training set."""
        spark = trials[0].data.rows.sparkSession
        ship_code(spark)
        states = [
            _OptimizerState(learner, data.preparation) for learner, data in trials
        ]
        states_by_dataset = {}
        for trial, state in zip(trials, states, strict=True):
            states_by_dataset.setdefault(trial.data, []).append(state)
        run_in_parallel(
            spark, [partial(_optimize, *group) for group in states_by_dataset.items()]
        )
        return [state.model() for state in states]


class _OptimizerState:
    """Newton solver state for one model. ``point`` holds the weights followed by the intercept."""

    def __init__(self, settings: Logistic, preparation: Preparation):
        self._settings = settings
        self._preparation = preparation
        self._penalised = np.append(np.ones(len(preparation.inputs)), 0)
        self.point = self._best_point = np.zeros_like(self._penalised)
        self._lowest = math.inf
        self._iterations = 0
        self._converged = False

    @property
    def is_done(self) -> bool:
        return self._converged or self._iterations >= self._settings.max_iterations

    def advance(self, derivatives: LossDerivatives) -> None:
        """Take a Newton step from ``point``, or halve the last step if the objective increased."""
        c = self._settings.c
        penalised_weights = self._penalised * self.point
        objective = c * derivatives.loss + penalised_weights @ penalised_weights / 2
        self._iterations += 1
        if objective > self._lowest * (1 + _ROUNDING_TOLERANCE):
            self.point = (self.point + self._best_point) / 2
            return
        if not np.isfinite(derivatives.hessian).all():
            raise TrainingDataError("The inputs are too large for a logistic fit")
        hessian = c * derivatives.hessian + np.diag(self._penalised)
        step = np.linalg.solve(hessian, c * derivatives.gradient + penalised_weights)
        self._lowest, self._best_point, self.point = (
            objective,
            self.point,
            self.point - step,
        )
        self._converged = bool(np.abs(step).max() < _TOLERANCE)

    def model(self) -> LogisticModel:
        c, iterations = self._settings.c, self._iterations
        if self._converged:
            log.info(
                "The logistic fit with c=%g converged in %d iterations", c, iterations
            )
        else:
            log.warning(
                "The logistic fit with c=%g stopped after %d iterations", c, iterations
            )
        *weights, intercept = self.point.tolist()
        return LogisticModel(
            self._preparation, intercept, weights, iterations, self._converged
        )


def _optimize(data: TrainingSet, states: list[_OptimizerState]) -> None:
    slot_offsets = [span.start for span in data.preparation.spans.values()]
    while active_states := [state for state in states if not state.is_done]:
        coefficients = np.array([state.point for state in active_states])
        all_derivatives = loss_shapes(
            data.rows, slot_offsets, data.class_weights, coefficients
        )
        for state, derivatives in zip(active_states, all_derivatives, strict=True):
            state.advance(derivatives)
