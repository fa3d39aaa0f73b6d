"""Gradient-boosted decision trees for two classes, on numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees: node ``i`` has the children ``2 * i + 1`` and ``2 * i + 2``."""

    features: np.ndarray  # (trees, inner nodes)
    limits: np.ndarray  # (trees, inner nodes); larger values go right
    leaves: np.ndarray  # (trees, leaves)
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of class 1 for each row of features."""
        inner = self.features.shape[1]
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            at = np.zeros(len(rows), "int64")
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (rows[every, features[at]] > limits[at])
            total += leaves[at - inner]
        return total

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.scores(rows)))


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32) -> Trees:
    """Fit trees to the gradient of the log loss, splitting at quantiles of the features."""
    n, width = rows.shape
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, f]) for f, c in enumerate(cuts)], 1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    inner, steady = 2**depth - 1, 1.0
    found = Trees(np.zeros((trees, inner), "int64"), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    scores = np.full(n, start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-scores))
        slope, curve = labels - chance, chance * (1 - chance)
        at = np.zeros(n, "int64")
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            own = at - first
            gains = np.zeros((nodes, width, bins))
            for f in range(width):
                cell = own * bins + binned[:, f]
                left_slope = np.cumsum(np.bincount(cell, slope, nodes * bins).reshape(nodes, bins), 1)
                left_curve = np.cumsum(np.bincount(cell, curve, nodes * bins).reshape(nodes, bins), 1)
                all_slope, all_curve = left_slope[:, -1:], left_curve[:, -1:]
                gains[:, f] = left_slope**2 / (left_curve + steady) - all_slope**2 / (all_curve + steady)
                gains[:, f] += (all_slope - left_slope) ** 2 / (all_curve - left_curve + steady)
                gains[:, f, len(cuts[f]) :] = 0
            best = gains.reshape(nodes, -1).argmax(1)
            for node, place in enumerate(best):
                f, cut = divmod(int(place), bins)
                if gains[node, f, cut] > 1e-9:
                    found.features[t, first + node], found.limits[t, first + node] = f, cuts[f][cut]
            at = 2 * at + 1 + (rows[np.arange(n), found.features[t, at]] > found.limits[t, at])
        leaf = at - inner
        found.leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + steady)
        scores += found.leaves[t, leaf]
    return found
