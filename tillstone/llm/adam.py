"""The Adam optimizer (Kingma and Ba, 2015)."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

_BETA1 = 0.9
_BETA2 = 0.99


class Adam:
    """Adam optimizer that updates named weight arrays in place."""

    def __init__(self, weights: Mapping[str, np.ndarray]) -> None:
        self._weights = weights
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], lr: float) -> None:
        """Apply one update. Each weight's change is roughly bounded by the learning rate ``lr``."""
        self._steps += 1
        bias_correction = (1 - _BETA2**self._steps) ** 0.5 / (1 - _BETA1**self._steps)
        for name, gradient in gradients.items():
            exp_avg = self._means[name]
            exp_avg_sq = self._squares[name]
            exp_avg += (1 - _BETA1) * (gradient - exp_avg)
            exp_avg_sq += (1 - _BETA2) * (gradient * gradient - exp_avg_sq)
            self._weights[name][...] -= (
                lr * bias_correction * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
            )
