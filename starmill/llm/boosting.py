"""Gradient-boosted trees for binary classification, with histogram splits and Newton steps (Friedman, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32
L2_PENALTY = 1.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


@dataclass
class Tree:
    """A complete binary tree. Node ``i`` has the children ``2 * i`` and ``2 * i + 1``; the root is node 1."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's leaf value, taking the right branch when the split feature exceeds the threshold."""
        nodes = np.ones(len(samples), np.intp)
        flattened = samples.ravel()
        offsets = np.arange(len(samples)) * samples.shape[1]
        for _ in range(len(self.values).bit_length() - 1):
            nodes = 2 * nodes + (
                flattened.take(offsets + self.features.take(nodes))
                > self.thresholds.take(nodes)
            )
        return self.values[nodes - len(self.values)]


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return ``NUM_BINS`` upper bin edges between a feature's distinct values, padded with infinity."""
    distinct = np.unique(values)
    if len(distinct) > NUM_BINS:
        distinct = np.unique(
            np.quantile(values, np.linspace(0, 1, NUM_BINS), method="nearest")
        )
    return np.pad(
        (distinct[:-1] + distinct[1:]) / 2,
        (0, NUM_BINS - len(distinct) + 1),
        constant_values=np.inf,
    )


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    depth: int,
) -> Tree:
    n_samples, n_features = bins.shape
    features = np.zeros(2**depth, np.intp)
    thresholds = np.zeros(2**depth)
    nodes = np.zeros(n_samples, np.intp)
    bin_offsets = np.arange(n_features) * NUM_BINS + bins
    weights = np.repeat(gradient, n_features), np.repeat(hessian, n_features)
    for n_nodes in (2**level for level in range(depth)):
        hist_indices = (nodes[:, None] * (n_features * NUM_BINS) + bin_offsets).ravel()
        g, h = (
            np.bincount(hist_indices, w, n_nodes * n_features * NUM_BINS)
            .reshape(n_nodes, n_features, NUM_BINS)
            .cumsum(axis=2)
            for w in weights
        )
        gain = g**2 / (h + L2_PENALTY) + (g[..., -1:] - g) ** 2 / (
            h[..., -1:] - h + L2_PENALTY
        )
        # If no split improves the gain, the last bin is selected, which sends every sample to the left child.
        feature, split_bin = np.divmod(
            gain.reshape(n_nodes, -1).argmax(axis=1), NUM_BINS
        )
        features[n_nodes : 2 * n_nodes], thresholds[n_nodes : 2 * n_nodes] = (
            feature,
            edges[feature, split_bin],
        )
        nodes = 2 * nodes + (
            bins[np.arange(n_samples), feature[nodes]] > split_bin[nodes]
        )
    leaf_values = -np.bincount(nodes, gradient, 2**depth) / (
        np.bincount(nodes, hessian, 2**depth) + L2_PENALTY
    )
    return Tree(features, thresholds, leaf_values)


@dataclass
class BoostedTrees:
    """An ensemble of trees whose outputs sum to the log-odds of the positive class."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        count: int = 40,
        depth: int = 6,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit ``count`` trees, each a Newton step on the logistic loss scaled by ``learning_rate``."""
        edges = np.array([_compute_bin_edges(values) for values in samples.T])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
        )
        trees, margins = [], np.zeros(len(samples))
        for _ in range(count):
            probabilities = _sigmoid(margins)
            tree = _grow_tree(
                bins,
                edges,
                probabilities - labels,
                probabilities * (1 - probabilities),
                depth,
            )
            tree.values *= learning_rate
            trees.append(tree)
            margins += tree.predict(samples)
        return cls(trees)

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each sample."""
        return _sigmoid(sum(tree.predict(samples) for tree in self.trees))
