"""A bidirectional GRU with attention pooling, including its backward pass.

The gates follow Cho et al. (2014). Both directions advance in the same loop, and arrays are laid
out as (step, gate, direction, window, unit), so that each operation runs on contiguous memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_GATES = 3
_NUM_DIRECTIONS = 2


class _StepCache(NamedTuple):
    """The activations of one time step, cached for the backward pass."""

    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class AttentiveGru:
    """Maps windows of input vectors to one logit each.

    ``inputs`` holds one vector per distinct word, and ``windows`` holds an index into ``inputs``
    for each window position. Each word is therefore projected once, however often it occurs.
    """

    weights: dict[str, np.ndarray]

    @classmethod
    def at_random(
        cls, input_size: int, units: int, rng: np.random.Generator
    ) -> AttentiveGru:
        """Create an untrained network with random weights."""
        weight_specs = {
            "input": (
                (_NUM_GATES, _NUM_DIRECTIONS, input_size, units),
                input_size**-0.5,
            ),
            "recurrent": (
                (_NUM_GATES, _NUM_DIRECTIONS, units, units),
                0.5 * units**-0.5,
            ),
            "gate_bias": ((_NUM_GATES, _NUM_DIRECTIONS, 1, units), 0.0),
            # Each hidden state is projected to an attention score and a value.
            "readout": ((_NUM_DIRECTIONS, units, 2), 0.1),
            "bias": ((1,), 0.0),
        }
        return cls(
            {
                name: rng.normal(0, std, shape).astype(np.float32)
                for name, (shape, std) in weight_specs.items()
            }
        )

    def project(self, inputs: np.ndarray) -> np.ndarray:
        """Compute each gate's input projections, with forward rows followed by backward rows."""
        projected = inputs @ self.weights["input"]
        projected += self.weights["gate_bias"]
        return projected.reshape(_NUM_GATES, -1, projected.shape[-1])

    def logits(self, projected: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Compute the logit of each window from the output of ``project``."""
        indices = _bidirectional_indices(windows, projected.shape[1] // _NUM_DIRECTIONS)
        readouts = [
            step.state @ self.weights["readout"]
            for step in self._steps(projected, indices)
        ]
        attention, values = _compute_attention(np.stack(readouts))
        return (attention * values).sum(0) + self.weights["bias"]

    def gradients(
        self, inputs: np.ndarray, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Compute gradients of the mean cross-entropy with respect to the weights and inputs."""
        indices = _bidirectional_indices(windows, len(inputs))
        steps = list(self._steps(self.project(inputs), indices))
        states = np.stack([step.state for step in steps])
        attention, values = _compute_attention(states @ self.weights["readout"])
        pooled = (attention * values).sum(0)

        d_logits = (sigmoid(pooled + self.weights["bias"]) - labels) / len(labels)
        d_values = (attention * d_logits).astype(states.dtype)
        d_combined = np.stack([d_values * (values - pooled), d_values], axis=-1)
        d_readouts = np.stack([d_combined, d_combined[::-1]], axis=1)
        d_input_proj, d_hidden_proj = self._back_in_time(
            steps, d_readouts @ _batch_transpose(self.weights["readout"])
        )

        word_ids = indices % len(inputs)
        d_inputs = np.zeros_like(inputs)
        scatter_add(
            d_inputs,
            word_ids,
            (d_input_proj @ _batch_transpose(self.weights["input"])).sum(1),
        )
        prev_states = np.stack([step.before for step in steps])
        d_weights = {
            "input": (_batch_transpose(inputs[word_ids])[:, None] @ d_input_proj).sum(
                0
            ),
            "recurrent": (_batch_transpose(prev_states)[:, None] @ d_hidden_proj).sum(
                0
            ),
            "gate_bias": d_input_proj.sum(0).sum(2, keepdims=True),
            "readout": (_batch_transpose(states) @ d_readouts).sum(0),
            "bias": d_logits.sum(keepdims=True),
        }
        return d_weights, d_inputs

    def _steps(
        self, projected: np.ndarray, indices: np.ndarray
    ) -> Iterator[_StepCache]:
        state = np.zeros((*indices.shape[1:], projected.shape[-1]), projected.dtype)
        for step_indices in indices:
            input_proj = projected.take(step_indices, axis=1)
            hidden_proj = state @ self.weights["recurrent"]
            reset, update = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            prev_state = state
            state = state + update * (candidate - state)
            yield _StepCache(
                prev_state, reset, update, hidden_proj[2], candidate, state
            )

    def _back_in_time(
        self, steps: list[_StepCache], d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time to each gate's input and hidden projections at each step."""
        d_input_proj = np.empty(
            (len(steps), _NUM_GATES, *d_states.shape[1:]), d_states.dtype
        )
        d_hidden_proj = np.empty_like(d_input_proj)
        recurrent_transposed = np.ascontiguousarray(
            _batch_transpose(self.weights["recurrent"])
        )
        d_carry = np.zeros_like(d_states[0])
        for t in reversed(range(len(steps))):
            prev_state, reset, update, candidate_hidden_proj, candidate, _ = steps[t]
            d_state = d_states[t] + d_carry
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_input_proj[t, 0] = (
                d_candidate * candidate_hidden_proj * reset * (1 - reset)
            )
            d_input_proj[t, 1] = (
                d_state * (candidate - prev_state) * update * (1 - update)
            )
            d_input_proj[t, 2] = d_candidate
            d_hidden_proj[t, :2] = d_input_proj[t, :2]
            d_hidden_proj[t, 2] = d_candidate * reset
            d_carry = d_state * (1 - update) + (
                d_hidden_proj[t] @ recurrent_transposed
            ).sum(0)
        return d_input_proj, d_hidden_proj


def scatter_add(table: np.ndarray, indices: np.ndarray, updates: np.ndarray) -> None:
    """Apply ``table[indices] += updates`` in place, accumulating over duplicate indices."""
    width = table.shape[1]
    flat_indices = indices.reshape(-1, 1) * width + np.arange(width)
    np.add.at(
        table.reshape(-1), flat_indices.ravel(), updates.astype(table.dtype).ravel()
    )


def _bidirectional_indices(windows: np.ndarray, vocabulary_size: int) -> np.ndarray:
    """Return indices into the projected inputs for each time step and direction."""
    return np.stack([windows.T, windows.T[::-1] + vocabulary_size], axis=1)


def _compute_attention(readouts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the attention weight and value at each position of each window."""
    combined = readouts[:, 0] + readouts[::-1, 1]
    attention = np.exp(combined[..., 0] - combined[..., 0].max(0))
    return attention / attention.sum(0), combined[..., 1]


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(-1, -2)
