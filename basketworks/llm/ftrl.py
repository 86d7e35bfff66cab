"""Online sparse multinomial logistic regression and score calibration."""

from __future__ import annotations

import math

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class FtrlClassifier:
    """Follow-the-regularised-leader (FTRL-Proximal) classifier (McMahan et al., KDD 2013).

    Uses per-coordinate learning rates. The L1 term of the elastic-net penalty keeps a weight at
    exactly 0 until its accumulated gradient exceeds ``l1``; the L2 term shrinks the nonzero weights.
    """

    def __init__(
        self,
        num_features: int,
        classes: int,
        l1: float,
        l2: float,
        lr: float = 2.0,
        smoothing: float = 0.1,
    ):
        self._l1 = l1
        self._l2 = l2
        self._rate = lr
        self._smoothing = smoothing
        self._pull = np.zeros((num_features, classes), np.float32)
        self._gradient_norm = np.zeros((num_features, classes), np.float32)

    def _solve(self, linear_term: np.ndarray, gradient_norm: np.ndarray) -> np.ndarray:
        thresholded = linear_term.clip(-self._l1, self._l1) - linear_term
        return thresholded / ((self._smoothing + gradient_norm) / self._rate + self._l2)

    def weights(self) -> np.ndarray:
        return self._solve(self._pull, self._gradient_norm)

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the model with one sparse example. Feature indices must be unique."""
        linear_term = self._pull.take(indices, axis=0)
        norm = self._gradient_norm.take(indices, axis=0)
        weights = self._solve(linear_term, norm)
        error = softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        new_norm = np.sqrt(norm * norm + gradient * gradient)
        self._pull[indices] = (
            linear_term + gradient - (new_norm - norm) / self._rate * weights
        )
        self._gradient_norm[indices] = new_norm


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit the softmax temperature that maximises the likelihood of held-out labels (Guo et al., ICML 2017).

    A sample with no misclassifications would drive the temperature to 0, so a pseudo-error with weight
    1/3 is added at a low margin. The loss is convex in 1 / temperature, so it is minimised by bisection
    on its derivative. Returns 1 if there are no examples.
    """
    if not len(labels) or logits.shape[1] < 2:
        return 1.0
    low_margin = np.quantile(logits.max(axis=1) - logits.mean(axis=1), 0.1)
    target_logit_sum = logits[np.arange(len(labels)), labels].sum() - low_margin / 3
    low, high = 0.05, 20.0
    for _ in range(40):
        temperature = math.sqrt(low * high)
        overconfident = (
            softmax(logits / temperature) * logits
        ).sum() > target_logit_sum
        low, high = (temperature, high) if overconfident else (low, temperature)
    return temperature
