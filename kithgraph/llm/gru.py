"""A bidirectional GRU (Cho et al., 2014) for per-byte classification.

The input, *windows*, is a (steps, batch) array of bytes, filled with `PAD` after the end of each text.
Gates use softsign, ``x / (1 + |x|)``, which is shaped like tanh at a quarter of the cost.

Weights are stored in a plain dict. A leading axis of size 2 indexes the direction, and an axis of size 3
indexes the gate: update, reset, candidate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

PAD = 256
Weights = dict[str, np.ndarray]

_ONE, _HALF = np.float32(1), np.float32(0.5)


def init_weights(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Weights:
    weights = {
        "input": rng.normal(0, 0.3, (2, 3, PAD + 1, hidden_size)),
        "recurrent": rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size)),
        "output": rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size)),
        "bias": np.zeros((num_classes, 1)),
    }
    # Bias update gates towards 0 to retain long-range context. Padding forces them to 0, preserving the state.
    weights["input"][:, 0] -= 1
    weights["input"][:, 0, PAD] = -1e18
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += _ONE
    return np.divide(values, scale, out=values)


def _scan(weights: Weights, direction: int, windows: np.ndarray) -> Iterator[tuple]:
    """Run the GRU in one direction, yielding (step, previous state, new state, gates, recurrent input)."""
    embedding = weights["input"][direction]
    recurrent = weights["recurrent"][direction]
    state = np.zeros((windows.shape[1], recurrent.shape[-1]), recurrent.dtype)
    for step in range(len(windows))[:: -1 if direction else 1]:
        gates = embedding.take(windows[step], axis=1)
        recurrent_input = state @ recurrent
        update_and_reset, (update, reset, candidate) = gates[:2], gates
        update_and_reset += recurrent_input[:2]
        _softsign(update_and_reset)
        update_and_reset += _ONE
        update_and_reset *= _HALF
        candidate += reset * recurrent_input[2]
        prev_state = state
        state = _softsign(candidate) - state
        state *= update
        state += prev_state
        yield step, prev_state, state, gates, recurrent_input


def _forward(weights: Weights, windows: np.ndarray, scans: list) -> np.ndarray:
    scores = np.tile(weights["bias"], (len(windows), 1, windows.shape[1]))
    for output, scan in zip(weights["output"], scans):
        for step, _, state, _, _ in scan:
            scores[step] += output @ state.T
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (windows != PAD)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores


def predict_position_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return class probabilities with shape (steps, classes, batch). Padded positions are all 0."""
    return _forward(
        weights, windows, [_scan(weights, direction, windows) for direction in range(2)]
    )


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Backpropagate the mean per-position cross-entropy through time, given one class label per window."""
    scans = [list(_scan(weights, direction, windows)) for direction in range(2)]
    d_logits = _forward(weights, windows, scans)
    d_logits[:, labels, np.arange(len(labels))] -= windows != PAD
    d_logits /= np.count_nonzero(windows != PAD)

    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    grads["bias"][:, 0] = d_logits.sum(axis=(0, 2))
    for direction, scan in enumerate(scans):
        output = weights["output"][direction]
        recurrent = weights["recurrent"][direction]
        d_inputs = np.empty((3, *windows.shape, output.shape[1]), d_logits.dtype)
        d_state = 0
        for (
            step,
            prev_state,
            state,
            (update, reset, candidate),
            recurrent_input,
        ) in reversed(scan):
            grads["output"][direction] += d_logits[step] @ state
            d_state = d_state + d_logits[step].T @ output
            d_candidate = d_state * update * (1 - np.abs(candidate)) ** 2
            d_update = d_state * (candidate - prev_state) * _gate_derivative(update)
            d_reset = d_candidate * recurrent_input[2] * _gate_derivative(reset)
            d_inputs[:, step] = d_update, d_reset, d_candidate
            d_recurrent_input = np.array([d_update, d_reset, d_candidate * reset])
            grads["recurrent"][direction] += prev_state.T @ d_recurrent_input
            d_state = d_state * (1 - update) + (
                d_recurrent_input @ recurrent.transpose(0, 2, 1)
            ).sum(axis=0)
        for gate, unit in np.ndindex(3, output.shape[1]):
            grad_per_byte = np.bincount(
                windows.ravel(), d_inputs[gate, ..., unit].ravel(), PAD + 1
            )
            grads["input"][direction, gate, :, unit] = grad_per_byte
    return grads


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2


def train(
    weights: Weights,
    sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Train ``weights`` in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to 0."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in compute_gradients(weights, *sample_batch()).items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
