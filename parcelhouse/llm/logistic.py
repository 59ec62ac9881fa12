"""Multinomial logistic regression for a bounded sample of sparse binary feature vectors."""

from __future__ import annotations

import numpy as np

_NUM_ITERATIONS = 200
_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 1e-4


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_weights(features: np.ndarray, labels: np.ndarray, n_classes: int) -> np.ndarray:
    """Fit a feature-by-class weight matrix by minimizing L2-regularized log loss with AdaGrad."""
    targets = np.eye(n_classes, dtype=features.dtype)[labels]
    weights = np.zeros((features.shape[1], n_classes), features.dtype)
    squared_gradient_sum = np.full_like(weights, 1e-8)
    for _ in range(_NUM_ITERATIONS):
        gradient = (
            features.T @ (softmax(features @ weights) - targets) / len(features)
            + _WEIGHT_DECAY * weights
        )
        squared_gradient_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid search for the logit scale and the class 0 bias (added after scaling) that minimize held-out log loss."""
    is_first_class = np.arange(logits.shape[1]) == 0
    # Smooth the targets as in Platt scaling, since a finite sample cannot justify probabilities of 0 or 1.
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def log_loss(params: tuple[float, float]) -> float:
        scale, bias = params
        return -(
            targets * np.log(softmax(scale * logits + bias * is_first_class) + 1e-300)
        ).sum()

    grid = [
        (float(scale), float(bias))
        for scale in np.geomspace(0.25, 4, 17)
        for bias in np.linspace(-3, 3, 13)
    ]
    return min(grid, key=log_loss)
