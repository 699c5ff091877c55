"""Gradient-boosted trees over binary features, scored with built-in Spark expressions.

The trees are oblivious: all nodes at a level split on the same feature. Each tree reduces to a few
feature indices and a table of leaf values, so the model is a small literal rather than a large
expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit

from fragmill.llm.corpus import nested_literal

LEARNING_RATE = 0.4
L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble, stored as each tree's split feature per level and log odds per leaf."""

    trees: list[tuple[list[int], list[float]]]

    def chance(self, features: Column) -> Column:
        """Return the positive-class probability for an array column of 0/1 features."""
        trees = nested_literal(
            [
                {"questions": splits, "leaves": leaf_values}
                for splits, leaf_values in self.trees
            ],
            "array<struct<questions: array<int>, leaves: array<double>>>",
        )

        def add_leaf_value(log_odds: Column, tree: Column) -> Column:
            leaf_id = aggregate(
                tree["questions"], lit(0), lambda acc, i: 2 * acc + features[i]
            )
            return log_odds + tree["leaves"][leaf_id]

        return 1 / (1 + exp(-aggregate(trees, lit(0.0), add_leaf_value)))

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a feature matrix."""
        log_odds = np.zeros(len(features))
        for splits, leaf_values in self.trees:
            bit_weights = 1 << np.arange(len(splits))[::-1]
            log_odds += np.array(leaf_values)[features[:, splits] @ bit_weights]
        return 1 / (1 + np.exp(-log_odds))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    n_trees: int = 40,
    depth: int = 5,
) -> BoostedTrees:
    """Fit an ensemble that minimises weighted log loss, taking one Newton step per tree."""
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees if len(labels) else 0):
        probs = 1 / (1 + np.exp(-log_odds))
        derivatives = np.stack([labels - probs, probs * (1 - probs)]) * weights
        splits, leaf_ids = [], np.zeros(len(labels), np.int64)
        for _ in range(depth):
            splits.append(_find_best_split(features, derivatives, leaf_ids))
            leaf_ids = 2 * leaf_ids + features[:, splits[-1]]
        neg_gradient, hessian = (
            np.bincount(leaf_ids, values, 1 << depth) for values in derivatives
        )
        leaf_values = np.round(
            LEARNING_RATE * neg_gradient / (hessian + L2_REGULARIZATION), 5
        )
        log_odds += leaf_values[leaf_ids]
        trees.append((splits, leaf_values.tolist()))
    return BoostedTrees(trees)


def _find_best_split(
    features: np.ndarray, derivatives: np.ndarray, leaf_ids: np.ndarray
) -> int:
    gains = np.zeros(features.shape[1])
    for leaf_id in np.unique(leaf_ids):
        leaf_derivatives = derivatives[:, leaf_ids == leaf_id]
        right_sums = leaf_derivatives @ features[leaf_ids == leaf_id].astype(float)
        for neg_gradient, hessian in (
            right_sums,
            leaf_derivatives.sum(axis=1, keepdims=True) - right_sums,
        ):
            gains += neg_gradient**2 / (hessian + L2_REGULARIZATION)
    return int(np.round(gains, 6).argmax())
