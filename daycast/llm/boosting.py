"""Gradient-boosted trees over binned features, kept as flat arrays.

All trees have the same depth, so tree, level and node give the place of a
node's feature and cut in two arrays, and all rows descend together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Log-odds of label 1 as a start value plus one leaf of each tree.

    Node ``n`` of a tree has children ``2n + 1`` and ``2n + 2``; a value above the
    node's cut goes to the second. ``cuts`` hold feature values, so new rows need no bins.
    """

    start: float
    depth: int
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    ridge: float = 1.0,
    least_weight: float = 2.0,
) -> BoostedTrees:
    """Fit to labels 0 and 1. Without rows of both labels every row gets the same score."""
    share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
    start, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if len(np.unique(y)) < 2:
        trees = 0
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T] if trees else []
    binned = [np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=False)]
    model = BoostedTrees(
        start, depth, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    )
    total = np.full(len(y), start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, (edge, own) in enumerate(zip(edges, binned, strict=True)):
                if not len(edge):
                    continue
                place = (node - first) * bins + own
                g, h = (
                    np.bincount(place, v, width * bins).reshape(width, bins).cumsum(axis=1) for v in (slope, weight)
                )
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
                gain[(h < least_weight) | (all_h - h < least_weight)] = 0
                gain = gain[:, : len(edge)]
                top = gain.argmax(axis=1)
                better = gain[np.arange(width), top] > best
                best[better] = gain[better, top[better]]
                at = first + np.flatnonzero(better)
                model.features[tree, at], model.cuts[tree, at] = f, edge[top[better]]
            right = x[np.arange(len(y)), model.features[tree][node]] > model.cuts[tree][node]
            node = 2 * node + 1 + right
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, weight))
        model.leaves[tree] = -rate * g / (h + ridge)
        total += model.leaves[tree][leaf]
    return model
