"""Gradient-boosted trees that are fitted on a bounded sample and applied as a Spark expression.

The trees are oblivious: all nodes at a given depth share the same split, so a tree is a short list
of splits and a table of leaf values.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from meander.llm.logistic import sigmoid

_TREES_TYPE = "array<struct<questions: array<struct<feature: int, above: int>>, leaves: array<double>>>"
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Split:
    feature: int
    above: int


@dataclass(frozen=True)
class Tree:
    """An oblivious tree. Split outcomes form the bits of the leaf index, most significant first."""

    questions: list[Split]
    leaves: list[float]

    def values(self, features: np.ndarray) -> np.ndarray:
        leaf_idx = np.zeros(len(features), int)
        for split in self.questions:
            leaf_idx = 2 * leaf_idx + (features[:, split.feature] > split.above)
        return np.array(self.leaves)[leaf_idx]


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[Tree]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of integer features."""
        return sum(
            (tree.values(features) for tree in self.trees), np.zeros(len(features))
        )

    def margin(self, features: Column) -> Column:
        """Predict the log-odds for an array column of integer features, using Spark built-ins."""

        def apply_split(leaf_idx: Column, split: Column) -> Column:
            return 2 * leaf_idx + (features[split["feature"]] > split["above"]).cast(
                "int"
            )

        def add_leaf_value(acc: Column, tree: Column) -> Column:
            return (
                acc
                + tree["leaves"][F.aggregate(tree["questions"], F.lit(0), apply_split)]
            )

        trees = F.from_json(F.lit(json.dumps(asdict(self)["trees"])), _TREES_TYPE)
        return F.aggregate(trees, F.lit(0.0), add_leaf_value)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit by Newton boosting on weighted log loss (Friedman, 2001; Chen and Guestrin, 2016)."""
    binned = [np.unique(column, return_inverse=True) for column in features.T]
    margins = np.zeros(len(labels))
    fitted_trees = []
    for _ in range(trees if len(labels) else 0):
        probs = sigmoid(margins)
        gradients = weights * (probs - labels)
        hessians = weights * probs * (1 - probs)
        fitted_trees.append(
            _grow_tree(binned, gradients, hessians, depth, learning_rate)
        )
        margins += fitted_trees[-1].values(features)
    return BoostedTrees(fitted_trees)


def _grow_tree(
    binned: list[tuple[np.ndarray, np.ndarray]],
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    leaf_idx = np.zeros(len(gradients), int)

    def build_histogram(bin_idx: np.ndarray, n_bins: int) -> np.ndarray:
        return np.array(
            [np.bincount(bin_idx, stat, n_bins) for stat in (gradients, hessians)]
        )

    def find_best_split(feature: int) -> tuple[float, int, int]:
        values, bins = binned[feature]
        histogram = build_histogram(
            leaf_idx * len(values) + bins, 2**depth * len(values)
        )
        left_sums = histogram.reshape(2, -1, len(values)).cumsum(axis=2)
        child_sums = left_sums, left_sums[..., -1:] - left_sums
        gains = sum(
            grad**2 / (hess + _LEAF_PENALTY) for grad, hess in child_sums
        ).sum(axis=0)
        return gains.max(), feature, gains.argmax()

    splits = []
    for _ in range(depth):
        _, feature, split_bin = max(map(find_best_split, range(len(binned))))
        values, bins = binned[feature]
        splits.append(Split(feature, int(values[split_bin])))
        leaf_idx = 2 * leaf_idx + (bins > split_bin)
    grad_sums, hess_sums = build_histogram(leaf_idx, 2**depth)
    return Tree(
        splits, (-learning_rate * grad_sums / (hess_sums + _LEAF_PENALTY)).tolist()
    )
