"""Gradient-boosted decision trees, trained on a small sample and evaluated as a column expression."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, exp, lit

NUM_TREES = 40
TREE_DEPTH = 4
NUM_LEAVES = 2**TREE_DEPTH
LEARNING_RATE = 0.4
L2_REGULARIZATION = 1.0
MIN_SPLIT_GAIN = 0.2
SPLITS_PER_FEATURE = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored as one tree per array row.

    The root is node 1. Node n branches to node 2n + 1 if the feature at index ``tested[n]`` exceeds the
    threshold ``cuts[n]``, and to node 2n otherwise. The log odds of the positive class are the sum of the
    selected ``leaves``, times ``slope``, plus ``intercept``.
    """

    tested: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting on the logistic loss. ``features`` has one row per label."""
        quantiles = np.linspace(0, 1, SPLITS_PER_FEATURE)
        bin_edges = np.array(
            [
                np.quantile(np.unique(column), quantiles, method="lower")
                for column in features.T
            ]
        )
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ]
        )
        trees, margins = [], np.zeros(len(labels))
        for _ in range(NUM_TREES):
            probs = _sigmoid(margins)
            trees.append(
                _fit_tree(bins, bin_edges, labels - probs, probs * (1 - probs))
            )
            margins += _predict_leaf_values(*trees[-1], features)
        return cls(*map(np.array, zip(*trees)))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated on held-out data by Platt scaling (Platt, "Probabilistic Outputs", 1999)."""
        num_positives = labels.sum()
        targets = np.where(
            labels,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        design = np.column_stack([self._margins(features), np.ones(len(labels))])
        coefs = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(design @ coefs)
            hessian = design.T * probs * (1 - probs) @ design + 1e-6 * np.eye(2)
            coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
        return replace(self, slope=float(coefs[0]), intercept=float(coefs[1]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self._margins(features) + self.intercept)

    def probability(self, features: Column) -> Column:
        """Like ``probabilities``, for an array column. Trees are array literals, so adding more does not grow the plan."""
        split_features, thresholds, leaves = (
            lit(values.ravel()) for values in (self.tested, self.cuts, self.leaves)
        )

        def add_tree(margin: Column, offset: Column) -> Column:
            def next_node(node: Column, _: Column) -> Column:
                return 2 * node + (
                    features[split_features[offset + node]] > thresholds[offset + node]
                ).cast("int")

            return (
                margin
                + leaves[
                    offset
                    + aggregate(array_repeat(lit(0), TREE_DEPTH), lit(1), next_node)
                    - NUM_LEAVES
                ]
            )

        margin = aggregate(
            lit(np.arange(0, self.leaves.size, NUM_LEAVES, np.int32)),
            lit(0.0),
            add_tree,
        )
        return 1 / (1 + exp(-(self.slope * margin + self.intercept)))

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            _predict_leaf_values(*tree, features)
            for tree in zip(self.tested, self.cuts, self.leaves)
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _fit_tree(
    bins: np.ndarray, bin_edges: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit one tree. A node with no split that gains more than ``MIN_SPLIT_GAIN`` sends all rows to its left child."""
    split_features = np.zeros(NUM_LEAVES, np.int32)
    thresholds = np.full(NUM_LEAVES, np.inf)
    nodes = np.ones(len(residuals), np.int64)
    for node in range(1, NUM_LEAVES):
        rows = np.flatnonzero(nodes == node)
        residual_sum, hessian_sum = (
            np.array(
                [
                    np.bincount(column, values[rows], SPLITS_PER_FEATURE)
                    for column in bins[:, rows]
                ]
            ).cumsum(1)
            for values in (residuals, hessians)
        )
        scores = residual_sum**2 / (hessian_sum + L2_REGULARIZATION)
        scores += (residual_sum[0, -1] - residual_sum) ** 2 / (
            hessian_sum[0, -1] - hessian_sum + L2_REGULARIZATION
        )
        feature, split_bin = np.unravel_index(scores.argmax(), scores.shape)
        nodes[rows] *= 2
        if scores[feature, split_bin] > scores[0, -1] + MIN_SPLIT_GAIN:
            split_features[node], thresholds[node] = (
                feature,
                bin_edges[feature, split_bin],
            )
            nodes[rows] += bins[feature, rows] > split_bin
    residual_sum, hessian_sum = (
        np.bincount(nodes - NUM_LEAVES, values, NUM_LEAVES)
        for values in (residuals, hessians)
    )
    return (
        split_features,
        thresholds,
        LEARNING_RATE * residual_sum / (hessian_sum + L2_REGULARIZATION),
    )


def _predict_leaf_values(
    split_features: np.ndarray,
    thresholds: np.ndarray,
    leaves: np.ndarray,
    features: np.ndarray,
) -> np.ndarray:
    nodes = np.ones(len(features), np.int64)
    rows = np.arange(len(features))
    for _ in range(TREE_DEPTH):
        nodes = 2 * nodes + (features[rows, split_features[nodes]] > thresholds[nodes])
    return leaves[nodes - NUM_LEAVES]
