"""Sparse logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Each coordinate has its own learning rate, which decays as its gradients accumulate. Its weight is
exactly zero as long as its cumulative gradient stays within the L1 penalty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starledger.llm.ragged import RaggedArray


class FtrlOptimizer(NamedTuple):
    """An FTRL-Proximal optimizer and its hyperparameters.

    Attributes:
        alpha: The learning rate scale.
        beta: Smoothing term that damps the learning rates of rarely updated coordinates.
        l1: The L1 penalty.
        l2: The L2 penalty.
        steps: The target number of updates, rounded up to whole epochs.
        max_passes: The maximum number of epochs. Each uses a different deterministic shuffle.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    steps: int = 80_000
    max_passes: int = 20

    def fit(
        self, examples: RaggedArray, labels: np.ndarray, feature_values: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Fit the model and return its non-negative weights and its bias.

        Each example lists its distinct features. Feature ``i`` has ``feature_values[i]`` if present.
        """
        rows = list(examples.rows())
        bias_index = len(feature_values)
        feature_values = np.append(feature_values, 1.0)
        grad_sums = np.zeros(len(feature_values))
        squared_grad_sums = np.zeros(len(feature_values))
        rng = np.random.default_rng(0)
        for _ in range(min(self.max_passes, -(-self.steps // max(len(rows), 1)))):
            for example_index in rng.permutation(len(rows)):
                features = np.append(rows[example_index], bias_index)
                grad_norms = np.sqrt(squared_grad_sums[features])
                weights = self._weights(grad_sums[features], grad_norms)
                error = (
                    sigmoid(weights @ feature_values[features]) - labels[example_index]
                )
                gradient = error * feature_values[features]
                squared_grad_sums[features] += gradient**2
                inverse_rate_delta = (
                    np.sqrt(squared_grad_sums[features]) - grad_norms
                ) / self.alpha
                grad_sums[features] += gradient - inverse_rate_delta * weights
        weights = self._weights(grad_sums, np.sqrt(squared_grad_sums))
        return weights[:-1], float(weights[-1])

    def _weights(self, grad_sums: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        """Apply the proximal step. The bias (last coordinate) has no constraint or L1 penalty."""
        numerator = np.maximum(-grad_sums - self.l1, 0)
        numerator[-1] = -grad_sums[-1]
        return numerator / ((self.beta + grad_norms) / self.alpha + self.l2)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
