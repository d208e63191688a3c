"""Gradient-boosted decision trees on numpy arrays, for small tables of numeric features."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Binary classifier: trees of a fixed depth, each fitted to the gradient of the logistic loss.

    Features are cut into at most 32 ranges. A tree is a complete one, kept as
    one feature and one limit per inner node and one value per leaf.
    """

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3, penalty: float = 1.0) -> None:
        self.count, self.depth, self.rate, self.penalty = trees, depth, rate, penalty
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def logits(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x))
        for features, limits, values in self.trees:
            out += values[self._leaves(x, features, limits)]
        return out

    def _leaves(self, x: np.ndarray, features: np.ndarray, limits: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > limits[node])
        return node - (2 ** self.depth - 1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1])) for column in x.T]
        ranges = np.array([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, x.T, strict=True)])
        score = np.zeros(len(x))
        for _ in range(self.count):
            p = 1 / (1 + np.exp(-score))
            slope, bend = y - p, p * (1 - p)
            features, limits = np.zeros(2 ** self.depth - 1, np.int64), np.full(2 ** self.depth - 1, np.inf)
            node = np.zeros(len(x), np.int64)
            for at in range(2 ** self.depth - 1):
                rows = np.flatnonzero(node == at)
                if len(rows):
                    features[at], limits[at] = self._split(ranges[:, rows], slope[rows], bend[rows], cuts)
                    node[rows] = 2 * at + 1 + (x[rows, features[at]] > limits[at])
            leaf = node - (2 ** self.depth - 1)
            size = 2 ** self.depth
            values = self.rate * np.bincount(leaf, slope, size) / (np.bincount(leaf, bend, size) + self.penalty)
            self.trees.append((features, limits, values))
            score += values[leaf]
        return self

    def _split(self, ranges: np.ndarray, slope: np.ndarray, bend: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float]:
        """Feature and limit that lower the loss most; an infinite limit where none does."""
        best, found = slope.sum() ** 2 / (bend.sum() + self.penalty) + 1e-6, (0, np.inf)
        for feature, cut in enumerate(cuts):
            g, h = (np.cumsum(np.bincount(ranges[feature], w, len(cut) + 1)) for w in (slope, bend))
            gain = g[:-1] ** 2 / (h[:-1] + self.penalty) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + self.penalty)
            if len(gain) and gain.max() > best:
                best, found = gain.max(), (feature, float(cut[gain.argmax()]))
        return found
