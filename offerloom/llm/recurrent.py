"""Forward and backward passes for a bidirectional GRU with attention pooling.

The network processes batches of token windows. ``inputs`` has one row per distinct token,
and ``windows[position, window]`` indexes into it. The last row of ``inputs`` pads short windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from offerloom.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))
_WINDOW_BATCH_SIZE = 512  # keeps the hidden states in the CPU cache


class _GRUStep(NamedTuple):
    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator, telling: list[int]
) -> Weights:
    """Initialise random weights, indexed by direction and then by gate (reset, update, candidate).

    ``heads`` projects a hidden state to an attention score and a label logit. The first hidden unit is
    initialised to raise both for tokens with high values in the input features indexed by ``telling``.
    """
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3, input_size, hidden_size)),
        "state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3, 1, hidden_size)),
        "heads": rng.normal(0, 0.5 * hidden_size**-0.5, (2, hidden_size, 2)),
        "bias": np.zeros(1),
    }
    weights["input"][:, 2, telling, 0] = 0.4
    weights["gate_bias"][:, 1:, 0, 0] = -2.0, -1.0
    weights["heads"][:, 0] = 3.0
    return {name: values.astype(np.float32) for name, values in weights.items()}


def window_logits(
    weights: Weights, inputs: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return the log-odds of the label for each window."""
    projected = inputs @ weights["input"] + weights["gate_bias"]
    logits = []
    for start in range(0, windows.shape[1], _WINDOW_BATCH_SIZE):
        batch = windows[:, start : start + _WINDOW_BATCH_SIZE]
        heads = sum(
            np.stack(
                [
                    step.state @ weights["heads"][direction]
                    for step in _run_gru(weights, projected, batch, direction)
                ]
            )[order]
            for direction, order in enumerate(_DIRECTIONS)
        )
        logits.append(_attention_pool(heads, batch == len(inputs) - 1)[1])
    return np.concatenate(logits) + weights["bias"]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, windows: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the windows' mean log loss with respect to the weights and the inputs."""
    projected = inputs @ weights["input"] + weights["gate_bias"]
    steps = [
        list(_run_gru(weights, projected, windows, direction)) for direction in range(2)
    ]
    states = [
        np.stack([step.state for step in steps[direction]])[order]
        for direction, order in enumerate(_DIRECTIONS)
    ]
    heads = states[0] @ weights["heads"][0] + states[1] @ weights["heads"][1]
    attention, pooled = _attention_pool(heads, windows == len(inputs) - 1)

    d_logit = (sigmoid(pooled + weights["bias"]) - labels.astype(pooled.dtype)) / len(
        labels
    )
    d_heads = (d_logit * attention)[..., None] * np.stack(
        [heads[..., 1] - pooled, np.ones_like(attention)], axis=-1
    )
    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    grads["bias"] += d_logit.sum()
    d_inputs = np.zeros_like(inputs)
    for direction, order in enumerate(_DIRECTIONS):
        grads["heads"][direction] = np.tensordot(
            states[direction], d_heads, axes=([0, 1], [0, 1])
        )
        d_states = (d_heads @ weights["heads"][direction].T)[order]
        d_gates, grads["state"][direction] = _backprop_through_time(
            weights["state"][direction], steps[direction], d_states
        )
        tokens = windows[order].ravel()
        grads["input"][direction] = inputs[tokens].T @ d_gates
        grads["gate_bias"][direction] = d_gates.sum(axis=1, keepdims=True)
        np.add.at(
            d_inputs, tokens, (d_gates @ weights["input"][direction].mT).sum(axis=0)
        )
    return grads, d_inputs


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, grads: Weights, learning_rate: float) -> None:
        """Apply one update, with a step size of roughly ``learning_rate`` per weight."""
        self._steps += 1
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += 0.1 * (grads[name] - first_moment)
            second_moment += 0.01 * (grads[name] ** 2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / scale
            )


def _run_gru(
    weights: Weights, projected: np.ndarray, windows: np.ndarray, direction: int
) -> Iterator[_GRUStep]:
    """Run the gated recurrent unit of Cho et al. (2014) over the windows in one direction."""
    state = np.zeros((windows.shape[1], projected.shape[-1]), projected.dtype)
    for tokens in windows[_DIRECTIONS[direction]]:
        input_proj = projected[direction].take(tokens, axis=1)
        hidden_proj = state @ weights["state"][direction]
        reset, update = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        prev_state = state
        state = candidate + update * (state - candidate)
        yield _GRUStep(prev_state, reset, update, hidden_proj[2], candidate, state)


def _attention_pool(
    heads: np.ndarray, is_padding: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the attention weight of each position and the attention-weighted logit of each window."""
    scores = np.where(is_padding, -1e4, heads[..., 0])
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return attention, (attention * heads[..., 1]).sum(axis=0)


def _backprop_through_time(
    recurrent_weights: np.ndarray, steps: list[_GRUStep], d_states: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the gradients with respect to each gate's per-token input projection and the recurrent weights."""
    d_gates = np.zeros((3, *d_states.shape), d_states.dtype)
    d_recurrent = np.zeros_like(recurrent_weights)
    d_prev_state = 0
    for position, step in reversed(list(enumerate(steps))):
        d_state = d_states[position] + d_prev_state
        d_candidate = d_state * (1 - step.update) * (1 - step.candidate**2)
        d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
        d_update = (
            d_state * (step.before - step.candidate) * step.update * (1 - step.update)
        )
        d_gates[:, position] = d_reset, d_update, d_candidate
        d_hidden_proj = np.stack([d_reset, d_update, d_candidate * step.reset])
        d_recurrent += step.before.T @ d_hidden_proj
        d_prev_state = d_state * step.update + (
            d_hidden_proj @ recurrent_weights.mT
        ).sum(axis=0)
    return d_gates.reshape(3, -1, d_states.shape[-1]), d_recurrent
