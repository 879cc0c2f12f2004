"""Brute-force reference implementations of the library's distributed computations."""

import numpy as np


def pairwise_auc(labels, scores) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = scores[labels == 0]
    concordance = [
        (score > negatives).mean() + (score == negatives).mean() / 2
        for score in scores[labels == 1]
    ]
    return float(np.mean(concordance))


def logistic_objective(x, y, coefficients, intercept) -> float:
    z = np.asarray(x, float) @ coefficients + intercept
    return float(
        np.sum(np.logaddexp(0, z) - np.asarray(y) * z)
        + np.sum(np.square(coefficients)) / 2
    )


def distance_to_logistic_minimum(x, y, coefficients, intercept) -> float:
    """Return the infinity norm of the Newton step at the given parameters (0 at the minimum)."""
    design = np.column_stack([np.asarray(x, float), np.ones(len(y))])
    theta = np.append(coefficients, intercept)
    ridge = np.diag([1.0] * len(coefficients) + [0.0])
    p = np.exp(-np.logaddexp(0, -design @ theta))
    gradient = design.T @ (p - np.asarray(y)) + ridge @ theta
    return float(
        np.abs(
            np.linalg.solve(design.T * (p * (1 - p)) @ design + ridge, gradient)
        ).max()
    )
