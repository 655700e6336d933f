"""Gradient-boosted trees for two classes, small enough to travel with a task."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic loss, trees of a fixed depth; inner nodes 1, 2, 3, ... test `x[feature] > cut`."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32, least: float = 5.0):
        self.n_trees, self.depth, self.rate, self.bins, self.least = trees, depth, rate, bins, least

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, self.bins + 1)[1:-1])) for k in range(x.shape[1])]
        binned = [np.searchsorted(c, x[:, k]) for k, c in enumerate(cuts)]
        share = np.clip(y.mean(), 0.001, 0.999)
        self.base = float(np.log(share / (1 - share)))
        self.feature = np.zeros((self.n_trees, 1 << self.depth), np.int64)
        self.cut = np.full((self.n_trees, 1 << self.depth), np.inf)
        self.value = np.zeros((self.n_trees, 1 << self.depth))
        margin = np.full(len(y), self.base)
        for t in range(self.n_trees):
            p = 1 / (1 + np.exp(-margin))
            slope, bend = y - p, p * (1 - p)
            node = np.ones(len(y), np.int64)
            for level in range(self.depth):
                for n in range(1 << level, 2 << level):
                    rows = np.flatnonzero(node == n)
                    best = 1e-6
                    for k, own in enumerate(binned):
                        g = np.bincount(own[rows], slope[rows], len(cuts[k]) + 1)
                        h = np.bincount(own[rows], bend[rows], len(cuts[k]) + 1)
                        gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
                        gr, hr = g.sum() - gl, h.sum() - hl
                        gain = np.where(np.minimum(hl, hr) * 4 >= self.least / 10, gl**2 / (hl + 1) + gr**2 / (hr + 1) - g.sum() ** 2 / (h.sum() + 1), 0)
                        if len(gain) and gain.max() > best:
                            best, at = gain.max(), int(gain.argmax())
                            self.feature[t, n], self.cut[t, n] = k, cuts[k][at]
                    node[rows] = 2 * n + (x[rows, self.feature[t, n]] > self.cut[t, n])
            leaf = node - (1 << self.depth)
            self.value[t] = self.rate * np.bincount(leaf, slope, 1 << self.depth) / (np.bincount(leaf, bend, 1 << self.depth) + 1)
            margin += self.value[t, leaf]
        return self

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds of the positive class for each row."""
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.ones(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (x[rows, feature[node]] > cut[node])
            out += value[node - len(value)]
        return out
