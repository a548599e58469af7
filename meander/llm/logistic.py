"""Sparse logistic regression, fitted with L-BFGS on a bounded sample."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from meander.session import pickle_modules_by_value

# A sparse feature column: (indices of the examples where it is nonzero, values at those indices).
Feature = tuple[np.ndarray, np.ndarray]

_MAX_HISTORY_STEPS = 20
# Approximate cap on values stored in the L-BFGS history; larger models keep fewer steps.
_MAX_HISTORY_VALUES = 1 << 21
# Stop when a step's relative loss reduction falls below this tolerance.
_CONVERGENCE_TOLERANCE = 1e-6


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def dense_feature(values: np.ndarray) -> Feature:
    return np.arange(len(values)), values


class SparseBinaryFeatures(NamedTuple):
    """A sparse matrix in which each feature is either zero or its entry in ``scales``.

    ``blocks`` holds the (example indices, feature indices) of the nonzero entries. Processing one
    block at a time keeps temporary arrays small.
    """

    blocks: Sequence[tuple[np.ndarray, np.ndarray]] = ()
    scales: np.ndarray = np.empty(0)

    def per_example(self, coefficients: np.ndarray, n_examples: int) -> np.ndarray:
        scaled = self.scales * coefficients
        sums = np.zeros(n_examples)
        for rows, columns in self.blocks:
            np.add.at(sums, rows, scaled.take(columns))
        return sums

    def per_feature(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.scales))
        for rows, columns in self.blocks:
            np.add.at(sums, columns, values.take(rows))
        return self.scales * sums


def fit_logistic(
    features: Sequence[Feature],
    labels: np.ndarray,
    weights: np.ndarray,
    l2: float,
    binary_features: SparseBinaryFeatures = SparseBinaryFeatures(),
) -> tuple[float, np.ndarray]:
    """Return the intercept and coefficients that minimize weighted log loss plus an L2 penalty.

    The intercept is regularized towards the log-odds of the smoothed positive rate, which is 1/3
    when there are no examples. Coefficients for ``binary_features`` come last.
    """
    features = [dense_feature(np.ones(len(labels))), *features]
    rows, values = map(np.concatenate, zip(*features, strict=True))
    columns = np.repeat(
        np.arange(len(features)), [len(indices) for indices, _ in features]
    )
    prior = np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 1))

    def objective(theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        margins = prior + np.bincount(rows, values * theta[columns], len(labels))
        margins += binary_features.per_example(theta[len(features) :], len(labels))
        probs = sigmoid(margins)
        loss = (
            weights @ (np.logaddexp(0, margins) - labels * margins)
            + l2 / 2 * theta @ theta
        )
        residuals = weights * (probs - labels)
        variances = weights * probs * (1 - probs)
        gradient = np.bincount(columns, values * residuals[rows], len(features))
        hessian_diag = np.bincount(columns, values**2 * variances[rows], len(features))
        gradient = np.append(gradient, binary_features.per_feature(residuals))
        hessian_diag = np.append(
            hessian_diag,
            binary_features.scales * binary_features.per_feature(variances),
        )
        return loss, gradient + l2 * theta, hessian_diag + l2

    solution = _minimize(
        objective, np.zeros(len(features) + len(binary_features.scales))
    )
    return float(prior + solution[0]), solution[1:]


def _minimize(
    objective: Callable[[np.ndarray], tuple], theta: np.ndarray
) -> np.ndarray:
    """Run L-BFGS on a convex objective that returns (loss, gradient, Hessian diagonal)."""
    history = deque(
        maxlen=min(_MAX_HISTORY_STEPS, max(4, _MAX_HISTORY_VALUES // (2 * len(theta))))
    )
    loss, gradient, hessian_diag = objective(theta)
    while True:
        step, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ step / (s @ y))
            step = step - alphas[-1] * y
        step = step / hessian_diag
        for s, y in history:
            step = step + s * (alphas.pop() - y @ step / (s @ y))

        while (trial := objective(theta + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        if loss - trial[0] <= _CONVERGENCE_TOLERANCE * loss:
            return theta + step
        history.append((step, trial[1] - gradient))
        theta, (loss, gradient, hessian_diag) = theta + step, trial


pickle_modules_by_value(__name__)
