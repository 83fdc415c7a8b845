"""Sparse logistic regression trained with FTRL-Proximal (McMahan et al., 2013)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Skip examples with a prediction error below this, as their weight updates are negligible.
_NEGLIGIBLE_ERROR = 1e-4


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters.

    The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``, so rare
    words keep updating after common ones have converged. A weight stays exactly 0 until its
    accumulated gradient exceeds ``l1`` in magnitude. Examples are shuffled each epoch using
    ``seed``.
    """

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    epochs: int = 8
    seed: int = 42

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: Sequence[int],
        feature_values: np.ndarray,
    ) -> tuple[np.ndarray, float]:
        """Fit the model and return its weights and intercept.

        Each example is an array of distinct active feature indices. A feature takes its value from
        ``feature_values`` in every example where it is active, and is 0 elsewhere.
        """
        z = np.zeros_like(feature_values)
        sqrt_n = np.zeros_like(feature_values)
        intercept = intercept_sqrt_n = 0.0
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for idx in rng.permutation(len(examples)).tolist():
                features = examples[idx].astype(np.intp)
                z_i = z[features]
                sqrt_n_i = sqrt_n[features]
                x_i = feature_values[features]
                weights = self._weights(z_i, sqrt_n_i)
                error = float(logistic(intercept + float(weights @ x_i))) - labels[idx]
                if abs(error) < _NEGLIGIBLE_ERROR:
                    continue
                gradient = error * x_i
                sqrt_n[features] = new_sqrt_n = np.sqrt(
                    sqrt_n_i * sqrt_n_i + gradient * gradient
                )
                z[features] = (
                    z_i + gradient - (new_sqrt_n - sqrt_n_i) * weights / self.alpha
                )
                # The intercept is unregularized, so its update reduces to a plain gradient step.
                intercept_sqrt_n = math.hypot(intercept_sqrt_n, error)
                intercept -= self.alpha * error / (self.beta + intercept_sqrt_n)
        return self._weights(z, sqrt_n), intercept

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.minimum(np.maximum(z, -self.l1), self.l1) - z
        return (
            soft_thresholded
            * self.alpha
            / (sqrt_n + (self.beta + self.alpha * self.l2))
        )


def logistic(logits):
    """Convert logits to probabilities using an overflow-safe sigmoid."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
