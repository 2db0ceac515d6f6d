"""Gradient-boosted trees on binned features, for yes/no labels.

Features are cut into at most ``max_bins`` quantile bins, so that a split is found from
histograms of gradients instead of sorted values. Every tree is complete to the same
depth and all trees lie side by side in flat arrays, which lets numpy walk a whole batch
through all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Node i of a tree has the children 2i+1 and 2i+2; a row goes right when its value exceeds the threshold."""

    prior: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes)
    leaf: np.ndarray  # (trees, leaves)

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees, inner = self.feature.shape
        if not trees or not len(values):
            return np.full(len(values), _sigmoid(self.prior))
        node = np.zeros((len(values), trees), np.int64)
        rows, tree = np.arange(len(values))[:, None], np.arange(trees)[None, :]
        while node[0, 0] < inner:
            right = values[rows, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        return _sigmoid(self.prior + self.leaf[tree, node - inner].sum(axis=1))


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def fit_boosted_trees(
    values: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    max_bins: int = 64,
    l2: float = 5.0,
    min_rows: float = 20.0,
) -> BoostedTrees:
    """Fit by logistic loss. Without rows, or with one class only, every score is the smoothed share of label 1."""
    n, n_features = values.shape
    share = (labels.sum() + 1.0) / (n + 2.0)
    prior = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, leaves))
    if n == 0 or labels.min() == labels.max():
        return BoostedTrees(prior, feature[:0], threshold[:0], leaf[:0])

    cuts = [np.unique(np.quantile(values[:, f], np.linspace(0, 1, max_bins + 1)[1:-1])) for f in range(n_features)]
    bins = np.stack([np.searchsorted(c, values[:, f], "left") for f, c in enumerate(cuts)], axis=1)
    offsets = bins + np.arange(n_features) * max_bins
    score = np.full(n, prior)
    for t in range(trees):
        p = _sigmoid(score)
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            cell = ((node - first)[:, None] * (n_features * max_bins) + offsets).ravel()
            size = nodes * n_features * max_bins
            shape = (nodes, n_features, max_bins)
            g, h, c = (
                np.bincount(cell, None if w is None else np.repeat(w, n_features), size).reshape(shape).cumsum(axis=2)
                for w in (gradient, weight, None)
            )
            all_g, all_h, all_c = g[..., -1:], h[..., -1:], c[..., -1:]
            gain = g**2 / (h + l2) + (all_g - g) ** 2 / (all_h - h + l2) - all_g**2 / (all_h + l2)
            gain[(c < min_rows) | (all_c - c < min_rows)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for i, at in enumerate(best):
                f, b = divmod(int(at), max_bins)
                if gain[i, f, b] > 1e-9 and b < len(cuts[f]):
                    feature[t, first + i], threshold[t, first + i] = f, cuts[f][b]
            right = values[np.arange(n), feature[t, node]] > threshold[t, node]
            node = 2 * node + 1 + right
        at = node - inner
        leaf[t] = rate * np.bincount(at, gradient, leaves) / (np.bincount(at, weight, leaves) + l2)
        score += leaf[t, at]
    return BoostedTrees(prior, feature, threshold, leaf)
