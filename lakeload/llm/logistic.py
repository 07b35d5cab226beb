"""Logistic regression for datasets that fit on a single machine."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 100
_GRADIENT_STEPS = 300


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic_curve(
    values: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float
) -> tuple[float, float]:
    """Fit a logistic curve to weighted targets in [0, 1] using damped Newton steps. Return (slope, intercept)."""
    design = np.stack([values, np.ones_like(values)], axis=1)

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge * coefs @ coefs / 2
        )

    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (weights * probs * (1 - probs)) @ design + ridge * np.eye(
            2
        )
        step = np.linalg.solve(
            hessian, design.T @ (weights * (probs - targets)) + ridge * coefs
        )
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(coefs[0]), float(coefs[1])


def fit_sparse_logistic(
    features: np.ndarray,
    examples: np.ndarray,
    targets: np.ndarray,
    n_features: int,
    ridge: float = 0.1,
) -> np.ndarray:
    """Fit ``n_features`` binary feature weights with AdaGrad. Example ``examples[i]`` has feature ``features[i]``."""
    active_features, features = np.unique(features, return_inverse=True)
    coefs = np.zeros(len(active_features))
    squared_grad_sum = np.full(len(active_features), 1.0)
    for _ in range(_GRADIENT_STEPS):
        errors = sigmoid(np.bincount(examples, coefs[features], len(targets))) - targets
        gradient = (
            np.bincount(features, errors[examples], len(active_features))
            + ridge * coefs
        )
        squared_grad_sum += gradient**2
        coefs -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    weights = np.zeros(n_features)
    weights[active_features] = coefs
    return weights
