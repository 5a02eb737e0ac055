"""Sparse rule ensembles (Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. Logistic regression with a lasso penalty then selects a sparse subset of the rules.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from delaylab.llm.arrays import sigmoid

_MAX_COORDINATE_UPDATES = 2000
_NEWTON_STEPS = 30
_TOLERANCE = 1e-4


@dataclass(frozen=True, order=True)
class Condition:
    feature: str
    is_above: bool
    threshold: float

    def holds(self, features: dict[str, np.ndarray] | Column) -> np.ndarray | Column:
        """Evaluate the condition on NumPy columns or on the fields of a Spark struct."""
        value = features[self.feature]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True, order=True)
class Rule:
    conditions: tuple[Condition, ...] = ()

    def narrowed(self, condition: Condition) -> Rule:
        """Add a child node's condition, replacing any looser one of that feature and direction."""
        key = (condition.feature, condition.is_above)
        others = (
            other for other in self.conditions if (other.feature, other.is_above) != key
        )
        return Rule(tuple(sorted((*others, condition))))

    def holds(self, features: dict[str, np.ndarray] | Column) -> np.ndarray | Column:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds are ``intercept`` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a single expression over a struct of features."""
        terms = (
            F.when(rule.holds(features), w).otherwise(0.0)
            for rule, w in self.weights.items()
        )
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda pair: -abs(pair[1]))
        return "\n".join(
            f"{w:+.3f} {rule}" for rule, w in [("always", self.intercept), *ranked]
        )


@dataclass(frozen=True)
class RuleLearner:
    """Trains a ``RuleEnsemble``. A larger ``penalty`` selects fewer rules."""

    trees: int = 40
    max_depth: int = 3
    min_leaf_rows: int = 2
    learning_rate: float = 0.2
    penalty: float = 0.001
    seed: int = 42

    def fit(
        self, features: dict[str, np.ndarray], labels: np.ndarray, weights: np.ndarray
    ) -> RuleEnsemble:
        """Fit 0/1 labels on finite features. If a class is missing, use only the smoothed prior."""
        positives = int(labels.sum())
        if not 0 < positives < len(labels):
            return RuleEnsemble(
                float(np.log((positives + 1) / (len(labels) - positives + 1))), {}
            )
        weights = weights / weights.sum()
        # Rules matching the same rows share one column; the simplest split its weight equally.
        rule_groups: dict[bytes, list[Rule]] = {}
        for rule in sorted(set(self._proposals(features, labels, weights))):
            rule_groups.setdefault(
                np.packbits(rule.holds(features)).tobytes(), []
            ).append(rule)
        columns = [np.ones(len(labels), bool)]
        columns += [group[0].holds(features) for group in rule_groups.values()]
        coefficients = lasso_logistic(
            np.stack(columns, axis=1), labels, weights, self.penalty
        )
        rule_weights = {}
        for group, weight in zip(
            rule_groups.values(), coefficients[1:].tolist(), strict=True
        ):
            min_conditions = min(len(rule.conditions) for rule in group)
            simplest = [
                rule for rule in group if len(rule.conditions) == min_conditions
            ]
            rule_weights |= dict.fromkeys(
                simplest if weight else [], weight / len(simplest)
            )
        return RuleEnsemble(float(coefficients[0]), rule_weights)

    def _proposals(
        self, features: dict[str, np.ndarray], labels: np.ndarray, weights: np.ndarray
    ) -> Iterator[Rule]:
        """Boost trees on 50% subsamples of rows and features, and yield the path to every node."""
        rng = np.random.default_rng(self.seed)
        positive_rate = weights @ labels
        margins = np.full(len(labels), np.log(positive_rate / (1 - positive_rate)))
        for _ in range(self.trees):
            probs = sigmoid(margins)
            scaled_weights = weights * len(labels)
            neg_grad = scaled_weights * (labels - probs)
            hess = scaled_weights * probs * (1 - probs)
            names = rng.permutation(list(features))[: -(-len(features) // 2)].tolist()
            nodes = [(Rule(), np.flatnonzero(rng.random(len(labels)) < 0.5), 0)]
            while nodes:
                rule, rows, depth = nodes.pop()
                subset = {name: features[name][rows] for name in names}
                split = depth < self.max_depth and self._split(
                    subset, neg_grad[rows], hess[rows]
                )
                for cond in split or ():
                    nodes.append(
                        (rule.narrowed(cond), rows[cond.holds(subset)], depth + 1)
                    )
                    yield nodes[-1][0]
                if depth and not split:
                    leaf_value = neg_grad[rows].sum() / (hess[rows].sum() + 1)
                    margins[rule.holds(features)] += self.learning_rate * leaf_value

    def _split(
        self, features: dict[str, np.ndarray], neg_grad: np.ndarray, hess: np.ndarray
    ) -> tuple[Condition, Condition] | None:
        """Return both conditions of the highest-gain split, midway between adjacent values."""
        g_total = neg_grad.sum()
        h_total = hess.sum()
        min_rows = self.min_leaf_rows
        best_split = None
        best_gain = g_total**2 / (h_total + 1) + 1e-3
        for name, values in features.items():
            order = np.argsort(values, kind="stable")
            values = values[order]
            splits = np.flatnonzero(np.diff(values))
            splits = splits[
                (splits + 1 >= min_rows) & (splits + min_rows < len(values))
            ]
            g_left = np.cumsum(neg_grad[order])[splits]
            h_left = np.cumsum(hess[order])[splits]
            gains = g_left**2 / (h_left + 1) + (g_total - g_left) ** 2 / (
                h_total - h_left + 1
            )
            if gains.max(initial=0) > best_gain:
                split_index = splits[gains.argmax()]
                best_gain = gains.max()
                threshold = float(values[split_index] + values[split_index + 1]) / 2
                best_split = Condition(name, False, threshold), Condition(
                    name, True, threshold
                )
        return best_split


def lasso_logistic(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the weighted log loss plus ``penalty`` times the L1 norm of the coefficients.

    ``design`` is boolean, and its first column is the unpenalised intercept. Each Newton step
    solves a quadratic by coordinate descent, and is halved until the loss no longer increases.
    """
    # Merge rows that match the same rules, which usually leaves a small fraction of them.
    bits = np.packbits(design, axis=1)
    _, first_indices, groups = np.unique(
        bits, axis=0, return_index=True, return_inverse=True
    )
    design = design[first_indices].astype(float)
    totals = np.bincount(groups, weights)
    positives = np.bincount(groups, weights * labels)
    penalties = np.append(0, np.full(design.shape[1] - 1, penalty))

    def loss(coefficients: np.ndarray) -> float:
        margins = design @ coefficients
        log_loss = totals @ np.logaddexp(0, margins) - positives @ margins
        return log_loss + penalties @ abs(coefficients)

    current = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ current)
        gradient = design.T @ (totals * probs - positives)
        free = np.flatnonzero((current != 0) | (abs(gradient) >= penalties))
        hessian = (design[:, free].T * (totals * probs * (1 - probs))) @ design[:, free]
        proposed = current.copy()
        proposed[free] = _coordinate_descent(
            current[free], gradient[free], hessian, penalties[free]
        )
        while loss(proposed) > loss(current) + 1e-12:
            proposed = (proposed + current) / 2
        current, max_delta = proposed, abs(proposed - current).max()
        if max_delta < _TOLERANCE:
            break
    return current


def _coordinate_descent(
    coefs: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise an L1-penalised quadratic, greedily updating the highest-gain coordinate."""
    hess_diag = hessian.diagonal() + 1e-12
    for _ in range(_MAX_COORDINATE_UPDATES):
        targets = coefs - gradient / hess_diag
        deltas = (
            np.sign(targets) * np.maximum(abs(targets) - penalties / hess_diag, 0)
            - coefs
        )
        best_index = np.argmax(hess_diag * deltas**2)
        if abs(deltas).max() < _TOLERANCE / 10:
            break
        coefs[best_index] += deltas[best_index]
        gradient += deltas[best_index] * hessian[best_index]
    return coefs


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum terms as a balanced tree to limit depth, since Catalyst walks expressions recursively."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
