"""Exact tail probabilities of the binomial distribution."""

import math

import numpy as np

from meander.session import pickle_modules_by_value

# Probabilities beyond this many standard deviations from the mean are too small for a double.
_TAIL_WIDTH = 40


def binomial_critical_value(trials: int, p: float, alpha: float) -> int:
    """Return the largest k with P(at most k successes) <= alpha, or -1 if no such k exists."""
    if p >= 1:
        return trials - 1
    margin = _TAIL_WIDTH * (math.sqrt(trials * p * (1 - p)) + 1)
    k_min = max(0, int(trials * p - margin))
    k_max = min(trials, int(trials * p + margin))
    counts = np.arange(k_min, k_max)
    log_ratios = np.log((trials - counts) / (counts + 1) * p / (1 - p))
    log_weights = np.concatenate([[0.0], np.cumsum(log_ratios)])
    unnormalized_cdf = np.cumsum(np.exp(log_weights - log_weights.max()))
    return (
        k_min
        + int(np.searchsorted(unnormalized_cdf, alpha * unnormalized_cdf[-1], "right"))
        - 1
    )


pickle_modules_by_value(__name__)
