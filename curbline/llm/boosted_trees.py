"""Histogram-based gradient-boosted trees for binary classification, grown level by level (Friedman, 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_BINS = 32
# Added to every Hessian sum, which shrinks the values of small leaves towards 0.
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 1e-3


class Tree(NamedTuple):
    """A complete binary tree, stored as per-level arrays of split features and thresholds, plus the leaf values."""

    splits: list[tuple[np.ndarray, np.ndarray]]
    values: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of ``features``."""
        nodes = np.zeros(len(features), np.intp)
        for split in self.splits:
            nodes = _route_to_children(features, nodes, *split)
        return self.values[nodes]


@dataclass(frozen=True)
class Forest:
    """A tree ensemble whose predictions, added to ``bias``, give the log odds of the positive class."""

    bias: float
    trees: list[Tree]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``."""
        return _sigmoid(
            sum(
                (tree.predict(features) for tree in self.trees),
                np.full(len(features), self.bias),
            )
        )


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    rate: float,
    rising: Sequence[int] = (),
) -> Forest:
    """Fit an ensemble in which each tree takes a Newton step on the logistic loss. With no training data, it predicts 0.5.

    Features whose indices are in ``rising`` are split on only where higher values favour the positive class.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return Forest(bias, [])
    quantiles = np.arange(1, _NUM_BINS) / _NUM_BINS
    bin_edges = np.array(
        [
            np.quantile(np.unique(column), quantiles, method="lower")
            for column in features.T
        ]
    )
    binned_features = [
        np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)
    ]
    log_odds, trees = np.full(len(labels), bias), []
    for _ in range(n_trees):
        probabilities = _sigmoid(log_odds)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes, splits = np.zeros(len(labels), np.intp), []
        for level in range(depth):
            histogram_indices = [nodes * _NUM_BINS + bins for bins in binned_features]
            histograms = (
                _cumulative_histograms(histogram_indices, weights, 2**level)
                for weights in (residuals, hessians)
            )
            splits.append(_find_best_splits(*histograms, bin_edges, rising))
            nodes = _route_to_children(features, nodes, *splits[-1])
        leaf_values = (
            rate
            * np.bincount(nodes, residuals, 2**depth)
            / (np.bincount(nodes, hessians, 2**depth) + _L2_REGULARIZATION)
        )
        log_odds += leaf_values[nodes]
        trees.append(Tree(splits, leaf_values))
    return Forest(bias, trees)


def _cumulative_histograms(
    histogram_indices: list[np.ndarray], weights: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the cumulative sums of ``weights`` over bins, indexed by node, feature and bin."""
    return np.stack(
        [
            np.bincount(indices, weights, n_nodes * _NUM_BINS).reshape(n_nodes, -1)
            for indices in histogram_indices
        ],
        1,
    ).cumsum(axis=2)


def _find_best_splits(
    residual_sums: np.ndarray,
    hessian_sums: np.ndarray,
    bin_edges: np.ndarray,
    rising: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain feature and threshold for each node. A node with too little gain sends all rows left."""
    right_residual_sums = residual_sums[..., -1:] - residual_sums
    left_values = residual_sums / (hessian_sums + _L2_REGULARIZATION)
    right_values = right_residual_sums / (
        hessian_sums[..., -1:] - hessian_sums + _L2_REGULARIZATION
    )
    gains = (
        left_values * residual_sums
        + right_values * right_residual_sums
        - (left_values * residual_sums)[..., -1:]
    )
    gains[:, list(rising)] *= (right_values > left_values)[:, list(rising)]
    gains = gains[..., :-1].reshape(len(gains), -1)
    split_features, split_bins = np.unravel_index(gains.argmax(axis=1), bin_edges.shape)
    return split_features, np.where(
        gains.max(axis=1) > _MIN_SPLIT_GAIN,
        bin_edges[split_features, split_bins],
        np.inf,
    )


def _route_to_children(
    features: np.ndarray,
    nodes: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    return 2 * nodes + (
        features[np.arange(len(nodes)), split_features[nodes]] > thresholds[nodes]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
