"""A bidirectional gated recurrent unit (GRU) network that predicts class probabilities for each byte.

Inputs are matrices of shape (time, window). Both directions are computed together along an axis of size two,
the second in reverse time order, and the three gates (update, reset, candidate) along an axis of size three.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from numeraire.llm.learning import softmax

# Pads a window past the end of its text. Its update gate is zero, so the hidden state is unchanged.
PADDING = 256
SYMBOLS = 257
CLOSED_GATE_LOGIT = -1e4


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


class BidirectionalGru(NamedTuple):
    """GRU parameters. Bytes are one-hot encoded, so each row of ``inputs`` combines input weights and gate biases."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> BidirectionalGru:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = sample_normal(0.3, 3, 2 * SYMBOLS, hidden_size)
        # Spread the update gate biases so that hidden units start with different timescales.
        inputs[0] += np.linspace(-3, 1, hidden_size)
        inputs[0, PADDING::SYMBOLS] = CLOSED_GATE_LOGIT
        scale = hidden_size**-0.5
        bias = np.zeros((num_classes, 1), np.float32)
        return cls(
            inputs,
            sample_normal(scale, 3, 2, hidden_size, hidden_size),
            sample_normal(scale, 2, num_classes, hidden_size),
            bias,
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (time, class, window), with 0 at padded positions."""
        return self._probabilities(windows, self._unroll(windows))

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, BidirectionalGru]:
        """Return the loss and its gradients, using backpropagation through time.

        The loss is the mean cross-entropy of all bytes against their window's label.
        """
        steps = list(self._unroll(windows))
        is_byte = windows != PADDING
        d_logits = self._probabilities(windows, steps)
        window_indices = np.arange(len(labels))
        loss = -np.log(d_logits[:, labels, window_indices][is_byte] + 1e-30).mean()
        d_logits[:, labels, window_indices] -= is_byte
        d_logits /= is_byte.sum()

        _, d_recurrent, d_outputs, _ = map(np.zeros_like, self)
        d_gates = np.empty((len(steps), *steps[0].gates.shape), d_logits.dtype)
        d_state = np.zeros_like(steps[0].after)
        d_stacked_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        for step, d_step_logits, d_step_gates in zip(
            steps[::-1], d_stacked_logits[::-1], d_gates[::-1]
        ):
            update, reset, candidate = step.gates
            d_outputs += d_step_logits @ step.after
            d_state += d_step_logits.swapaxes(1, 2) @ self.outputs
            d_step_gates[2] = d_state * update * (1 - candidate**2)
            d_step_gates[1] = d_step_gates[2] * step.recalled * reset * (1 - reset)
            d_step_gates[0] = (
                d_state * (candidate - step.before) * update * (1 - update)
            )
            d_projections = d_step_gates.copy()
            d_projections[2] *= reset
            d_recurrent += step.before.swapaxes(1, 2) @ d_projections
            d_state = d_state * (1 - update) + (
                d_projections @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        weight_indices = (
            np.arange(self.inputs.size)
            .reshape(self.inputs.shape)
            .take(_input_row_indices(windows), axis=1)
        )
        d_inputs = np.bincount(
            weight_indices.ravel(), d_gates.swapaxes(0, 1).ravel(), self.inputs.size
        )
        d_bias = d_logits.sum(axis=(0, 2))[:, None]
        return float(loss), BidirectionalGru(
            d_inputs.reshape(self.inputs.shape), d_recurrent, d_outputs, d_bias
        )

    def _unroll(self, windows: np.ndarray) -> Iterator[_Step]:
        state = np.zeros((2, windows.shape[1], self.inputs.shape[2]), self.inputs.dtype)
        for row_indices in _input_row_indices(windows):
            gates = self.inputs.take(row_indices, axis=1)
            projections = state @ self.recurrent
            sigmoid_gates, (update, reset, candidate) = gates[:2], gates
            sigmoid_gates += projections[:2]
            _sigmoid_in_place(sigmoid_gates)
            candidate += reset * projections[2]
            np.tanh(candidate, out=candidate)
            next_state = candidate - state
            next_state *= update
            next_state += state
            yield _Step(state, gates, projections[2], next_state)
            state = next_state

    def _probabilities(
        self, windows: np.ndarray, steps: Iterator[_Step] | list[_Step]
    ) -> np.ndarray:
        logits = np.stack([self.outputs @ step.after.swapaxes(1, 2) for step in steps])
        return (
            softmax(logits[:, 0] + logits[::-1, 1] + self.bias, axis=1)
            * (windows != PADDING)[:, None]
        )


def _input_row_indices(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + SYMBOLS], axis=1, dtype=np.intp)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
