"""Histogram-based gradient boosting for binary classification, with trees stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``min_hessian`` is the minimum Hessian sum required in each child of a split."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    l2: float = 1.0
    min_hessian: float = 0.25


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """Ensemble of complete binary trees, one per row of each array. The children of node i are 2i + 1 and 2i + 2.

    A sample goes to the right child if its feature value exceeds the threshold, which is infinite for unsplit nodes.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 per sample. Each level is vectorized across all samples and trees."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            goes_right = (
                np.take_along_axis(samples, self.features[tree, node], axis=1)
                > self.thresholds[tree, node]
            )
            node = 2 * node + 1 + goes_right
        return _sigmoid(self.bias + self.leaves[tree, node - n_internal].sum(axis=1))


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, placed midway between observed values. The last edge is infinite."""
    unique_values = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(column, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (
        quantiles + unique_values[np.searchsorted(unique_values, quantiles) + 1]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as the feature index and the left child's last bin."""
    flat_bins = node * params.bins + binned

    def left_right_sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histograms = [
            np.bincount(row, weights, n_nodes * params.bins).reshape(n_nodes, -1)
            for row in flat_bins
        ]
        left = np.stack(histograms, axis=1).cumsum(axis=2)
        return left, left[..., -1:] - left

    def leaf_score(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        return gradients**2 / (hessians + params.l2)

    (g_left, g_right), (h_left, h_right) = left_right_sums(gradient), left_right_sums(
        hessian
    )
    gains = (
        leaf_score(g_left, h_left)
        + leaf_score(g_right, h_right)
        - leaf_score(g_left + g_right, h_left + h_right)
    )
    gains = np.where(
        np.minimum(h_left, h_right) >= params.min_hessian, gains, 0
    ).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, params.bins - 1)


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees by minimizing log loss with Newton steps. Labels are in [0, 1]; with no labels, predictions are 0.5."""
    n_trees = params.trees if len(labels) else 0
    n_leaves = 1 << params.depth
    forest = Forest(
        bias=float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))),
        features=np.zeros((n_trees, n_leaves - 1), np.intp),
        thresholds=np.zeros((n_trees, n_leaves - 1)),
        leaves=np.zeros((n_trees, n_leaves)),
    )
    if not n_trees:
        return forest
    edges = np.array([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    row_indices = np.arange(len(labels))
    margins = np.full(len(labels), forest.bias)
    for tree in range(n_trees):
        probs = _sigmoid(margins)
        gradient = probs - labels
        hessian = probs * (1 - probs)
        node = np.zeros(len(labels), np.intp)
        for level in range(params.depth):
            feature, split_bin = _find_best_splits(
                binned, node, 1 << level, gradient, hessian, params
            )
            nodes = slice((1 << level) - 1, (2 << level) - 1)
            forest.features[tree, nodes], forest.thresholds[tree, nodes] = (
                feature,
                edges[feature, split_bin],
            )
            node = 2 * node + (binned[feature[node], row_indices] > split_bin[node])
        newton_step = np.bincount(node, gradient, n_leaves) / (
            np.bincount(node, hessian, n_leaves) + params.l2
        )
        forest.leaves[tree] = -params.learning_rate * newton_step
        margins += forest.leaves[tree, node]
    return forest
