"""A small random forest for tables of numbers and yes-or-no labels."""

from __future__ import annotations

import numpy as np

THRESHOLDS = 16


class Forest:
    """Trees on bootstrap samples; each split looks at a random part of the features."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 8, seed: int = 5):
        self.random, self.depth = np.random.default_rng(seed), depth
        self.trees = []
        for _ in range(trees):
            picked = self.random.integers(0, len(rows), len(rows))
            nodes: list[tuple[int, float, int, int, float]] = []
            self._grow(nodes, rows[picked], labels[picked].astype(float), 0)
            self.trees.append([np.array(column) for column in zip(*nodes, strict=True)])

    def _grow(self, nodes: list, rows: np.ndarray, labels: np.ndarray, level: int) -> int:
        place, share = len(nodes), labels.mean()
        nodes.append((-1, 0.0, place, place, share))
        if level == self.depth or len(rows) < 4 or share in (0, 1):
            return place
        best = (share * (1 - share) * len(rows) - 1e-9, None)
        for feature in self.random.permutation(rows.shape[1])[: int(np.sqrt(rows.shape[1])) + 1]:
            for cut in np.unique(np.quantile(rows[:, feature], np.linspace(0, 1, THRESHOLDS + 2)[1:-1])):
                left = rows[:, feature] <= cut
                if 0 < left.sum() < len(rows):
                    impurity = sum(s.mean() * (1 - s.mean()) * len(s) for s in (labels[left], labels[~left]))
                    if impurity < best[0]:
                        best = (impurity, (feature, cut, left))
        if best[1] is not None:
            feature, cut, left = best[1]
            low = self._grow(nodes, rows[left], labels[left], level + 1)
            high = self._grow(nodes, rows[~left], labels[~left], level + 1)
            nodes[place] = (int(feature), float(cut), low, high, share)
        return place

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The mean share of yes in the leaves that each row falls into."""
        total = np.zeros(len(rows))
        for feature, cut, low, high, share in self.trees:
            at = np.zeros(len(rows), dtype=int)
            for _ in range(self.depth):
                goes_low = rows[np.arange(len(rows)), np.maximum(feature[at], 0)] <= cut[at]
                at = np.where(feature[at] < 0, at, np.where(goes_low, low[at], high[at]))
            total += share[at]
        return total / len(self.trees)
