"""Gradient-boosted decision trees for two classes, for samples that fit in memory."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class Tree(NamedTuple):
    """A complete tree of ``depth`` levels: a feature and bin to split at per inner node, a value per leaf."""

    features: np.ndarray
    bins: np.ndarray
    leaves: np.ndarray


class BoostedTrees(NamedTuple):
    """Trees on binned features; the sum of their leaves is the log odds."""

    edges: np.ndarray
    start: float
    trees: list[Tree]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        binned = _binned(x, self.edges)
        total = np.full(len(x), self.start)
        for tree in self.trees:
            total += tree.leaves[_leaf(tree.features, tree.bins, binned)]
        return 1 / (1 + np.exp(-total))


def _binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return (x[:, :, None] > edges[None]).sum(axis=2)


def _leaf(features: np.ndarray, bins: np.ndarray, binned: np.ndarray) -> np.ndarray:
    node, rows = np.zeros(len(binned), dtype=np.int64), np.arange(len(binned))
    while len(node) and node[0] < len(features):
        node = 2 * node + 1 + (binned[rows, features[node]] > bins[node])
    return node - len(features)


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 40, depth: int = 3, rate: float = 0.2,
              least_weight: float = 1.0) -> BoostedTrees:
    """Fit to the 0/1 labels ``y``; each tree corrects the log odds of those before it."""
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned, n_features = _binned(x, edges), x.shape[1]
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total, trees, inner = np.full(len(x), start), [], 2 ** depth - 1
    cells = binned + np.arange(n_features) * BINS
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        features, bins = np.zeros(inner, dtype=np.int64), np.full(inner, BINS)
        node = np.zeros(len(x), dtype=np.int64)
        for number in range(inner):
            own = node == number
            sums = [np.bincount(cells[own].ravel(), np.repeat(v[own], n_features), n_features * BINS)
                    .reshape(n_features, BINS).cumsum(axis=1) for v in (slope, weight)]
            (g, h), (g_all, h_all) = sums, (slope[own].sum(), weight[own].sum())
            gain = g ** 2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all ** 2 / (h_all + 1)
            gain[(h < least_weight) | (h_all - h < least_weight)] = 0
            if gain.max() > 1e-9:
                features[number], bins[number] = np.unravel_index(gain.argmax(), gain.shape)
            node[own] = 2 * number + 1 + (binned[own, features[number]] > bins[number])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        total += leaves[leaf]
        trees.append(Tree(features, bins, leaves))
    return BoostedTrees(edges, start, trees)
