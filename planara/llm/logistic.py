"""L2-regularised logistic regression for small, low-dimensional datasets."""

import numpy as np

_TOLERANCE = 1e-8


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Return the weights that minimise log loss plus the L2 penalty ``pull * ||weights - prior||^2 / 2``.

    Targets may be soft labels between 0 and 1, and ``counts`` are the sample weights. The loss is strictly convex, so
    Newton's method with backtracking (step halving) always converges.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + pull * np.sum((weights - prior) ** 2) / 2
        )

    weights = prior.astype(float)
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + pull * (weights - prior)
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + pull * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while not loss(weights - step) < loss(weights):
            if not np.abs(step).max() > _TOLERANCE:
                return weights
            step /= 2
        weights = weights - step
