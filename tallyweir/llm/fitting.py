"""Logistic regression and a Dawid-Skene label model.

Both are fitted on bounded counts or samples and applied as Spark expressions.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOLERANCE = 1e-9


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def logit(p: np.ndarray | float) -> np.ndarray:
    return np.log(p) - np.log1p(-p)


def linear_combination(features: Sequence[Column], weights: Sequence[float]) -> Column:
    return reduce(add, (x * float(w) for x, w in zip(features, weights, strict=True)))


def probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit_logistic(
    x: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit logistic regression to soft ``targets`` using Newton's method with step halving.

    Row ``i`` of ``x`` represents ``counts[i]`` examples. The L2 ``penalty`` shrinks the weights
    towards 0, so empty input returns all-zero weights.
    """

    def loss(weights: np.ndarray) -> float:
        z = x @ weights
        return (
            counts @ (np.logaddexp(0, z) - targets * z)
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(x.shape[1])
    while True:
        p = sigmoid(x @ weights)
        gradient = x.T @ (counts * (p - targets)) + penalty * weights
        hessian = x.T * (counts * p * (1 - p)) @ x + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while abs(step).max() > _TOLERANCE and loss(weights - step) >= loss(weights):
            step /= 2
        if not abs(step).max() > _TOLERANCE:
            return weights
        weights -= step


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    positive_rate: float,
    prior: np.ndarray,
    pseudo_count: float,
) -> np.ndarray:
    """Estimate each labeler's accuracy without ground truth (Dawid and Skene, 1979).

    Row ``i`` of ``votes`` holds 1, -1 or 0 (abstain) for each labeler and occurs ``counts[i]`` times.
    Expectation-maximisation alternates between estimating the probability that each row is positive
    and each labeler's agreement with it. Estimates are smoothed with ``pseudo_count`` votes at the
    labeler's ``prior`` reliability.
    """
    # A row with a single vote provides no evidence of that labeler's accuracy.
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliabilities = prior
    while True:
        p_positive = posterior(votes, reliabilities, positive_rate)[:, None]
        expected_correct = counts @ (
            (votes > 0) * p_positive + (votes < 0) * (1 - p_positive)
        )
        updated = (expected_correct + pseudo_count * prior) / (
            counts @ abs(votes) + pseudo_count
        )
        updated = updated.clip(0.5, 0.999)
        if abs(updated - reliabilities).max() < 1e-7:
            return updated
        reliabilities = updated


def posterior(
    votes: np.ndarray, reliabilities: np.ndarray, positive_rate: float
) -> np.ndarray:
    return sigmoid(logit(positive_rate) + votes @ logit(reliabilities))
