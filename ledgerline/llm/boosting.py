"""Gradient-boosted regression trees for small yes-or-no problems."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic loss, Newton leaf values, splits at quantiles of each feature.

    Trees are complete and of equal depth, so that a prediction is a few array
    look-ups for all rows at once.
    """

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 24) -> None:
        self.n_trees, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.base = 0.0

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins))) for column in rows.T]
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.base = float(np.log(share / (1 - share)))
        margin = np.full(len(rows), self.base)
        for _ in range(self.n_trees):
            p = 1 / (1 + np.exp(-margin))
            tree, leaves = self._grow(rows, labels - p, p * (1 - p))
            self.trees.append(tree)
            margin += tree[2][leaves]
        return self

    def _grow(self, rows: np.ndarray, gradient: np.ndarray, curvature: np.ndarray):
        feature = np.zeros(2**self.depth - 1, int)
        cut = np.full(2**self.depth - 1, np.inf)
        node = np.zeros(len(rows), int)
        for level in range(self.depth):
            for place in range(2**level - 1, 2 ** (level + 1) - 1):
                inside = np.flatnonzero(node == place)
                if len(inside) >= 10:
                    feature[place], cut[place] = self._split(rows[inside], gradient[inside], curvature[inside])
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > cut[node])
        leaves = node - (2**self.depth - 1)
        top = np.bincount(leaves, gradient, 2**self.depth)
        bottom = np.bincount(leaves, curvature, 2**self.depth)
        return (feature, cut, self.rate * top / (bottom + 1.0)), leaves

    def _split(self, rows: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> tuple[int, float]:
        best = (1e-6, 0, np.inf)
        total, weight = gradient.sum(), curvature.sum()
        for j, cuts in enumerate(self.cuts):
            above = np.searchsorted(cuts, rows[:, j], "left")
            left = np.cumsum(np.bincount(above, gradient, len(cuts) + 1))[: len(cuts)]
            left_weight = np.cumsum(np.bincount(above, curvature, len(cuts) + 1))[: len(cuts)]
            gain = (
                left**2 / (left_weight + 1)
                + (total - left) ** 2 / (weight - left_weight + 1)
                - total**2 / (weight + 1)
            )
            if (i := int(gain.argmax())) >= 0 and gain[i] > best[0]:
                best = (float(gain[i]), j, float(cuts[i]))
        return best[1], best[2]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of yes for each row."""
        margin, every = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, cut, leaf in self.trees:
            node = np.zeros(len(rows), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > cut[node])
            margin += leaf[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-margin))
