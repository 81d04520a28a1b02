"""Logistic regression with soft labels, for a sample that fits in memory."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_NEWTON_STEPS = 12
_CONJUGATE_GRADIENT_STEPS = 12
_TOLERANCE = 1e-12


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit weights by Newton's method, minimising mean cross-entropy plus ``l2_penalty / 2 * sum(weights ** 2)``."""
    weights = np.zeros(features.shape[1], features.dtype)
    targets = targets.astype(features.dtype)
    n_rows = max(len(features), 1)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = (predicted - targets) @ features / n_rows + l2_penalty * weights
        # A lower bound on the curvature damps the step when a confident prediction is wrong.
        curvature = (
            np.maximum(predicted * (1 - predicted), np.abs(predicted - targets) / 4)
            / n_rows
        )
        weights -= _solve_conjugate_gradient(
            lambda step: (curvature * (features @ step)) @ features + l2_penalty * step,
            gradient,
        )
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite linear system with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq < _TOLERANCE:
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
