"""Shared utilities for models trained with gradient descent."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MEAN_DECAY = 0.9
SQUARE_DECAY = 0.99
EPSILON = 1e-8


class Adam:
    """Adam optimizer that updates the given parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - MEAN_DECAY**self._steps
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + EPSILON)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return weights / weights.sum(axis=axis, keepdims=True)
