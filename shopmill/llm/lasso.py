"""Lasso logistic regression on a small sample (Friedman, Hastie and Tibshirani, 2010).

Coordinate descent selects one rule from a group of highly correlated rules, whereas a gradient
method spreads the weight across all of them. This keeps the model sparse and interpretable.
"""

import math

import numpy as np

MAX_STEPS = 50
SWEEPS_PER_STEP = 40
TOLERANCE = 1e-7


def _coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimize the L1-penalized quadratic approximation of the loss around `weights`."""
    weights = weights.copy()
    gradient = gradient.copy()
    for _ in range(SWEEPS_PER_STEP):
        active = np.flatnonzero(
            (weights != 0) | (np.abs(gradient) > penalties + TOLERANCE)
        )
        for j in active[np.argsort(-np.abs(gradient[active]), kind="stable")]:
            rho = hessian[j, j] * weights[j] - gradient[j]
            new_weight = (
                math.copysign(max(abs(rho) - penalties[j], 0), rho) / hessian[j, j]
            )
            gradient += hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
    return weights


def fit_lasso(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, list[float]]:
    """Fit on boolean `features` (one row per 0/1 label) and return the intercept and weights."""
    examples = np.packbits(np.column_stack([labels == 1, features]), axis=1)
    _, unique_indices, counts = np.unique(
        examples, axis=0, return_index=True, return_counts=True
    )
    inputs = np.column_stack([np.ones(len(unique_indices)), features[unique_indices]])
    labels, sample_weights = labels[unique_indices], counts / counts.sum()
    penalties = np.append(0.0, np.full(features.shape[1], penalty))

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return sample_weights @ (
            np.logaddexp(0, logits) - labels * logits
        ) + penalties @ np.abs(weights)

    weights = np.zeros(len(penalties))
    for _ in range(MAX_STEPS):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        prev_loss = loss(weights)
        irls_weights = sample_weights * np.maximum(probs * (1 - probs), TOLERANCE)
        gradient = (sample_weights * (probs - labels)) @ inputs
        proposed = _coordinate_descent(
            weights, gradient, inputs.T * irls_weights @ inputs, penalties
        )
        while loss(proposed) > prev_loss + TOLERANCE:
            proposed = (proposed + weights) / 2
        weights = proposed
        if prev_loss - loss(weights) < TOLERANCE:
            break
    return float(weights[0]), weights[1:].round(6).tolist()
