"""Histogram gradient-boosted trees for binary labels, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """``(tree, node)`` arrays of complete binary trees; the children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    A node without a split has an infinite threshold, which sends every row left.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row; all rows walk down a tree together."""
        score = np.full(len(x), self.prior)
        rows = np.arange(len(x))
        inner = self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            score += leaf[node - inner]
        return 1 / (1 + np.exp(-score))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
                      bins: int = 64, min_weight: float = 2.0, l2: float = 1.0) -> BoostedTrees:
    """Fit log-loss trees on quantile-binned features.

    Without rows the model answers 0.5; with one class only it answers near that class.
    """
    n, width = x.shape
    inner = 2 ** depth - 1
    mean = (y.sum() + 0.5) / (n + 1)
    model = BoostedTrees(float(np.log(mean / (1 - mean))), np.zeros((trees, inner), dtype=np.int64),
                         np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if n == 0 or y.min() == y.max():
        return model
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    score = np.full(n, model.prior)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            best = np.full(count, 1e-6)
            local = node - first
            for f in range(width):
                key = local * bins + binned[:, f]
                g = np.bincount(key, gradient, count * bins).reshape(count, bins).cumsum(axis=1)
                h = np.bincount(key, curvature, count * bins).reshape(count, bins).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g ** 2 / (h + l2) + (all_g - g) ** 2 / (all_h - h + l2) - all_g ** 2 / (all_h + l2)
                gain[(h < min_weight) | (all_h - h < min_weight)] = 0
                gain[:, len(cuts[f]):] = 0
                at = gain.argmax(axis=1)
                top = gain[np.arange(count), at]
                for k in np.flatnonzero(top > best):
                    best[k] = top[k]
                    model.features[t, first + k], model.thresholds[t, first + k] = f, cuts[f][at[k]]
            node = 2 * node + 1 + (x[np.arange(n), model.features[t, node]] > model.thresholds[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, curvature, inner + 1)
        model.leaves[t] = rate * g / (h + l2)
        score += model.leaves[t][leaf]
    return model
