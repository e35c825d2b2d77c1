"""Gradient-boosted trees for two classes, on numpy arrays.

All nodes of one level share a split, so a tree is a short list of questions and a table of answers.
"""

from __future__ import annotations

import numpy as np


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.3,
              penalty: float = 1.0, bins: int = 24, share: float = 1.0) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Trees of (features, thresholds, leaf values) fitted to the logistic loss.

    Each tree looks at a random ``share`` of the features.
    """
    rng = np.random.default_rng(11)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
    trees, total = [], np.zeros(len(y))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p) + 1e-9
        leaf = np.zeros(len(y), dtype=np.int64)
        features, thresholds = [], []
        usable = np.flatnonzero(rng.random(len(edges)) < share)
        for level in range(depth):
            best = (-1.0, int(usable[0]) if len(usable) else 0, 0)
            for f in usable.tolist():
                if not len(edges[f]):
                    continue
                cell = leaf * (bins + 1) + binned[f]
                up = [np.bincount(cell, w, (1 << level) * (bins + 1)).reshape(-1, bins + 1).cumsum(axis=1) for w in (slope, curve)]
                low, high = (up[0][:, :-1], up[1][:, :-1]), (up[0][:, -1:] - up[0][:, :-1], up[1][:, -1:] - up[1][:, :-1])
                gain = sum(g * g / (h + penalty) for g, h in (low, high)).sum(axis=0)[:len(edges[f])]
                if gain.max() > best[0]:
                    best = (float(gain.max()), f, int(gain.argmax()))
            features.append(best[1])
            thresholds.append(edges[best[1]][best[2]] if len(edges[best[1]]) else np.inf)
            leaf = leaf * 2 + (x[:, best[1]] > thresholds[-1])
        size = 1 << depth
        values = rate * np.bincount(leaf, slope, size) / (np.bincount(leaf, curve, size) + penalty)
        total += values[leaf]
        trees.append((np.array(features), np.array(thresholds), values))
    return trees


def predict(trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]], x: np.ndarray) -> np.ndarray:
    """Log-odds of class 1."""
    total = np.zeros(len(x))
    for features, thresholds, values in trees:
        leaf = np.zeros(len(x), dtype=np.int64)
        for f, threshold in zip(features, thresholds):
            leaf = leaf * 2 + (x[:, f] > threshold)
        total += values[leaf]
    return total
