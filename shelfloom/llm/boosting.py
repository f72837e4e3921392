"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfloom.llm.examples import sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters.

    Attributes:
        trees: Number of boosting rounds.
        depth: Depth of each tree.
        bins: Maximum number of quantile bins per feature.
        learning_rate: Shrinkage applied to each tree's Newton step.
        min_leaf_rows: Minimum number of rows on each side of a split.
        l2: L2 regularization on leaf values.
    """

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    min_leaf_rows: int = 3
    l2: float = 1.0


@dataclass(frozen=True)
class FlatForest:
    """Complete binary trees, one per row, where node ``n`` has children ``2n+1`` and ``2n+2``.

    A sample goes right if its feature exceeds the threshold. A node that does not split has an
    infinite threshold, so every sample reaches a leaf in the same number of steps.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1, vectorizing each level over all samples and trees."""
        tree_ids = np.arange(len(self.features))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return sigmoid(
            self.base + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> FlatForest:
    """Fit boosted trees with log loss. With no training data, the model always predicts 0.5."""
    edges = np.array([_bin_edges(values, config.bins) for values in samples.T])
    binned = np.column_stack(
        [
            feature_edges.searchsorted(values)
            for feature_edges, values in zip(edges, samples.T)
        ]
    )
    base_log_odds = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    log_odds = np.full(len(labels), base_log_odds)
    trees = []
    for _ in range(config.trees):
        probs = sigmoid(log_odds)
        gradients, hessians = probs - labels, probs * (1 - probs)
        features, bins, leaf_indices = _grow_tree(binned, gradients, hessians, config)
        gradient_sums, hessian_sums = (
            np.bincount(leaf_indices, weights, 2**config.depth)
            for weights in (gradients, hessians)
        )
        leaf_values = -config.learning_rate * gradient_sums / (hessian_sums + config.l2)
        log_odds += leaf_values[leaf_indices]
        trees.append((features, edges[features, bins], leaf_values))
    return FlatForest(base_log_odds, *map(np.array, zip(*trees)))


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges as midpoints between observed values, padded with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_bins = (np.cumsum(counts) - counts) * num_bins // max(len(values), 1)
    last_indices = np.flatnonzero(np.diff(quantile_bins))
    edges = (distinct[last_indices] + distinct[last_indices + 1]) / 2
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree and return each node's split feature and last left bin, and each row's leaf."""
    num_samples, num_features = binned.shape
    feature_bins = binned + np.arange(num_features) * config.bins
    hist_weights = (
        np.repeat(gradients, num_features),
        np.repeat(hessians, num_features),
        None,
    )
    nodes = np.zeros(num_samples, np.int64)
    splits = []
    for level in range(config.depth):
        shape = 2**level, num_features, config.bins
        flat_indices = (
            feature_bins + nodes[:, None] * (num_features * config.bins)
        ).ravel()
        histograms = [
            np.bincount(flat_indices, weights, np.prod(shape)).reshape(shape)
            for weights in hist_weights
        ]
        features, bins = _best_splits(np.array(histograms), config)
        nodes = 2 * nodes + (
            binned[np.arange(num_samples), features[nodes]] > bins[nodes]
        )
        splits.append((features, bins))
    return *np.hstack(splits), nodes


def _best_splits(
    histograms: np.ndarray, config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Find each node's highest-gain split from its gradient, Hessian and row count histograms."""
    left = histograms.cumsum(axis=-1)
    total = left[..., -1:]
    right = total - left

    def leaf_gain(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + config.l2)

    is_valid = np.minimum(left[2], right[2]) >= config.min_leaf_rows
    gains = np.where(is_valid, leaf_gain(left) + leaf_gain(right) - leaf_gain(total), 0)
    gains = gains.reshape(len(gains), -1)
    features, bins = np.divmod(gains.argmax(axis=1), config.bins)
    return features, np.where(gains.max(axis=1) > 0, bins, config.bins - 1)
