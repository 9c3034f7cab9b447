"""Gradient-boosted regression trees for yes-or-no labels, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    edges: np.ndarray  # (features, BINS - 1) upper ends of the bins
    features: np.ndarray  # (trees, inner nodes) feature that a node asks for
    bins: np.ndarray  # (trees, inner nodes) up to which bin a row goes left
    leaves: np.ndarray  # (trees, leaves)
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of yes for each row of features."""
        binned = _binned(rows, self.edges)
        every, total = np.arange(len(rows)), np.full(len(rows), self.start)
        inner = self.features.shape[1]
        for features, bins, leaves in zip(self.features, self.bins, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (binned[every, features[node]] > bins[node])
            total += leaves[node - inner]
        return total


def _binned(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)], axis=1)


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.3) -> BoostedTrees:
    """Fit complete trees of ``depth`` levels to the gradient of the logistic
    loss; each split is the best over all features and bins."""
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = _binned(rows, edges)
    count = rows.shape[1]
    cells = binned + np.arange(count) * BINS
    base = float(np.clip(labels.mean(), 0.01, 0.99))
    start = float(np.log(base / (1 - base)))
    total = np.full(len(rows), start)
    inner, every = (1 << depth) - 1, np.arange(len(rows))
    features, bins = np.zeros((trees, inner), np.int64), np.full((trees, inner), BINS)
    leaves = np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            at = ((node - first)[:, None] * (count * BINS) + cells).ravel()
            shape = (width, count, BINS)
            g, h = (
                np.bincount(at, np.repeat(w, count), width * count * BINS).reshape(shape).cumsum(axis=2) for w in (slope, bend)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            best = gain.reshape(width, -1).argmax(axis=1)
            features[t, first : first + width], bins[t, first : first + width] = best // BINS, best % BINS
            node = 2 * node + 1 + (binned[every, features[t, node]] > bins[t, node])
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        total += leaves[t, leaf]
    return BoostedTrees(edges, features, bins, leaves, start)
