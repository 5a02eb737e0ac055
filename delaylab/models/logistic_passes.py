"""Single-pass computation of the weighted log loss, gradient and Hessian for logistic regression.

Tasks stream Arrow batches and Spark aggregates their partial sums, so nothing is cached and task
memory depends only on the number of inputs. One-hot inputs are never expanded to dense vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LossDerivatives(NamedTuple):
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def loss_shapes(
    rows: DataFrame,
    slot_offsets: list[int],
    class_weights: list[float],
    models: np.ndarray,
) -> list[LossDerivatives]:
    """Compute each model's loss, gradient and Hessian over the encoded ``rows``.

    Each row of ``models`` holds the input weights followed by the intercept. ``slot_offsets``
    holds the index of the first input of each categorical feature.
    """
    # Unseen categories map to a padding input with zero weight, whose sums are discarded.
    padded_models = np.pad(models, [(0, 0), (0, 1)])
    aggregate_fn = partial(
        _aggregate_partition, slot_offsets, class_weights, padded_models
    )
    totals = (
        rows.select("is_delayed", "numeric_values", "slots")
        .mapInArrow(aggregate_fn, "cell BIGINT, amount DOUBLE")
        .groupBy("cell")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
    )
    sums = _zero_sums(padded_models)
    sums.flat[totals["cell"].to_numpy()] = totals["amount"].to_numpy()
    return [
        LossDerivatives(
            loss[0],
            gradient[:-1],
            (hessian + hessian.T - np.diag(hessian.diagonal()))[:-1, :-1],
        )
        for loss, gradient, hessian in map(_parts, sums)
    ]


def _zero_sums(models: np.ndarray) -> np.ndarray:
    n_models, n_params = models.shape
    return np.zeros((n_models, n_params + 2, n_params))


def _parts(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return views of one model's loss, gradient and Hessian (each input pair stored once)."""
    return sums[0, :1], sums[1], sums[2:]


def _aggregate_partition(
    slot_offsets: list[int],
    class_weights: list[float],
    models: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = _zero_sums(models)
    unseen_index = models.shape[1] - 1
    for batch in batches:
        dense_inputs = (
            batch["numeric_values"].flatten().to_numpy().reshape(len(batch), -1).T
        )
        dense_inputs = np.array([*dense_inputs, np.ones(len(batch))])
        slots = (
            batch["slots"].flatten().fill_null(-1).to_numpy().reshape(len(batch), -1).T
        )
        one_hot_indices = [
            np.where(feature_slots < 0, unseen_index, offset + feature_slots).astype(
                np.intp
            )
            for offset, feature_slots in zip(slot_offsets, slots, strict=True)
        ]
        labels = batch["is_delayed"].to_numpy().astype(np.intp)
        sample_weights = np.take(class_weights, labels)
        for model_sums, model in zip(sums, models, strict=True):
            _accumulate_batch(
                model_sums, model, dense_inputs, one_hot_indices, labels, sample_weights
            )
    nonzero_indices = np.flatnonzero(sums)
    yield pa.record_batch(
        {"cell": nonzero_indices, "amount": sums.take(nonzero_indices)}
    )


def _accumulate_batch(
    sums: np.ndarray,
    model: np.ndarray,
    dense_inputs: np.ndarray,
    one_hot_indices: list[np.ndarray],
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> None:
    """Add one batch's loss, gradient and Hessian to ``sums`` in place.

    ``dense_inputs`` has one row per numeric input, followed by a row of ones for the intercept.
    """
    (loss, gradient, hessian), n_params = _parts(sums), len(model)
    dense_indices = [*range(len(dense_inputs) - 1), n_params - 2]
    margins = sum(
        (model.take(indices) for indices in one_hot_indices),
        model[dense_indices] @ dense_inputs,
    )
    odds = np.exp(-np.abs(margins))
    min_class_prob = odds / (1 + odds)
    residuals = sample_weights * (
        0.5 + np.copysign(0.5 - min_class_prob, margins) - labels
    )
    hessian_weights = sample_weights * min_class_prob * (1 - min_class_prob)
    weighted_inputs = dense_inputs * hessian_weights

    loss += sample_weights @ (
        np.log1p(odds) + np.maximum(margins, 0) - labels * margins
    )
    gradient[dense_indices] += dense_inputs @ residuals
    hessian[np.ix_(dense_indices, dense_indices)] += np.triu(
        weighted_inputs @ dense_inputs.T
    )
    for indices in one_hot_indices:
        gradient += np.bincount(indices, residuals, n_params)
        hessian[dense_indices] += [
            np.bincount(indices, row, n_params) for row in weighted_inputs
        ]
    for indices, other_indices in combinations_with_replacement(one_hot_indices, 2):
        np.add.at(hessian.ravel(), indices * n_params + other_indices, hessian_weights)
