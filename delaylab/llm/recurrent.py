"""Forward and backward passes of a bidirectional GRU with attention pooling, in NumPy.

Inputs have shape (steps, windows, input_size). Hidden states are stored as (steps, units, windows),
so that each gate is one contiguous block over all windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from delaylab.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def initial_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    def normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape)

    weights = {
        "attention": normal(2 * units),
        "output": normal(2 * units),
        "bias": np.zeros(1),
    }
    for direction in _DIRECTIONS:
        # Rows are stacked in the order: update gate, reset gate, candidate state.
        weights[f"{direction}_input"] = normal(3 * units, input_size)
        weights[f"{direction}_state"] = normal(3 * units, units)
        weights[f"{direction}_bias"] = np.zeros((3 * units, 1))
    return {name: values.astype(np.float32) for name, values in weights.items()}


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute one logit per window. Steps where ``mask`` is false get no attention."""
    states = _hidden_states(weights, inputs, dict.fromkeys(_DIRECTIONS))
    attention = _attention(weights, states, mask)
    return (attention * (weights["output"] @ states)).sum(axis=0) + weights["bias"]


def logits_with_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return the logits and a function mapping their gradients to weight and input gradients."""
    caches = {direction: [] for direction in _DIRECTIONS}
    states = _hidden_states(weights, inputs, caches)
    attention = _attention(weights, states, mask)
    step_logits = weights["output"] @ states
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_scores = d_step_logits * (step_logits - pooled)
        gradients = {
            "bias": d_logits.sum(keepdims=True),
            "output": np.einsum("tw,tuw->u", d_step_logits, states),
            "attention": np.einsum("tw,tuw->u", d_scores, states),
        }
        d_states = weights["output"][:, None] * d_step_logits[:, None]
        d_states += weights["attention"][:, None] * d_scores[:, None]
        d_inputs = np.zeros_like(inputs)
        for (direction, order), d_outputs in zip(
            _DIRECTIONS.items(), np.split(d_states, 2, 1)
        ):
            views = (inputs[order], d_outputs[order], d_inputs[order])
            gradients |= _backprop_through_time(
                weights, direction, caches[direction], *views
            )
        return gradients, d_inputs

    return pooled + weights["bias"], backward


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-6)
            )


def _hidden_states(
    weights: Weights, inputs: np.ndarray, caches: dict[str, list | None]
) -> np.ndarray:
    """Compute both directions' states. Lists in ``caches`` collect activations for backprop."""
    steps, windows, _ = inputs.shape
    units = len(weights["output"]) // 2
    states = np.empty((steps, 2 * units, windows), inputs.dtype)
    for (direction, order), outputs in zip(_DIRECTIONS.items(), np.split(states, 2, 1)):
        state = np.zeros((units, windows), inputs.dtype)
        for step in range(steps)[order]:
            x_proj = (
                weights[f"{direction}_input"] @ inputs[step].T
                + weights[f"{direction}_bias"]
            )
            h_proj = weights[f"{direction}_state"] @ state
            gates = sigmoid(x_proj[:-units] + h_proj[:-units])
            update, reset = gates[:units], gates[units:]
            candidate = np.tanh(x_proj[-units:] + reset * h_proj[-units:])
            if caches[direction] is not None:
                caches[direction].append(
                    (state, update, reset, h_proj[-units:], candidate)
                )
            state = outputs[step] = candidate + update * (state - candidate)
    return states


def _attention(weights: Weights, states: np.ndarray, mask: np.ndarray) -> np.ndarray:
    scores = np.where(mask, weights["attention"] @ states, -1e9)
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _backprop_through_time(
    weights: Weights,
    direction: str,
    cache: list,
    inputs: np.ndarray,
    d_states: np.ndarray,
    d_inputs: np.ndarray,
) -> Weights:
    """Return one direction's weight gradients and accumulate input gradients in ``d_inputs``."""
    names = [f"{direction}_{part}" for part in ("input", "state", "bias")]
    w_input, w_state, _ = (weights[name] for name in names)
    d_w_input, d_w_state, d_bias = (np.zeros_like(weights[name]) for name in names)
    d_state = np.zeros_like(d_states[0])
    for step in reversed(range(len(cache))):
        prev_state, update, reset, h_proj, candidate = cache[step]
        d_state = d_state + d_states[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_reset = d_candidate * h_proj * reset * (1 - reset)
        d_x_proj = np.concatenate([d_update, d_reset, d_candidate])
        d_h_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
        d_w_input += d_x_proj @ inputs[step]
        d_w_state += d_h_proj @ prev_state.T
        d_bias += d_x_proj.sum(axis=1, keepdims=True)
        d_inputs[step] += d_x_proj.T @ w_input
        d_state = d_state * update + w_state.T @ d_h_proj
    return dict(zip(names, (d_w_input, d_w_state, d_bias), strict=True))
