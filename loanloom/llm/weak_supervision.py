"""Weak supervision: learn from labeling function votes without ground-truth labels.

Both models are fitted on counts of distinct vote patterns, which Spark aggregates over all rows.
The input size is therefore bounded by the number of possible vote combinations.
"""

import numpy as np

# Prior labeler accuracy, its weight in pseudo-votes, and bounds that keep estimates above chance.
PRIOR_ACCURACY = 0.85
PRIOR_VOTES = 20
ACCURACY_RANGE = (0.6, 0.995)

# Strength of the L2 penalty toward the initial weights, which only matters for small datasets.
RIDGE_PENALTY = 1.0
TOLERANCE = 1e-8
MAX_ITERATIONS = 1000


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    ``votes`` has a column of 1, -1 or 0 (abstain) per labeler, and row ``i`` occurred
    ``counts[i]`` times. As in Dawid and Skene (1979), labeler errors are assumed independent.
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    # Rows with a single vote carry no agreement signal and would only slow convergence.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(MAX_ITERATIONS):
        p_positive = sigmoid(votes @ log_odds(accuracies))[:, None]
        correct = counts @ ((votes > 0) * p_positive + (votes < 0) * (1 - p_positive))
        updated = (correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = accuracies
        accuracies = updated.clip(*ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < TOLERANCE:
            break
    return accuracies


def fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression to soft labels in [0, 1] using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = RIDGE_PENALTY * np.sum((weights - initial_weights) ** 2) / 2
        return counts @ (np.logaddexp(0, logits) - labels * logits) + penalty

    weights = initial_weights
    for _ in range(MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + RIDGE_PENALTY * (
            weights - initial_weights
        )
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + RIDGE_PENALTY * np.eye(len(initial_weights)), gradient
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < TOLERANCE:
            break
    return weights


def log_odds(probability: np.ndarray) -> np.ndarray:
    """Compute the logit, the inverse of ``sigmoid``."""
    return np.log(probability / (1 - probability))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
