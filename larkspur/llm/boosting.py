"""Gradient-boosted decision trees for two classes, small enough to be sent to every task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH = 4
TREES = 80
RATE = 0.2
_BINS = 32
_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """Complete trees: at each inner node a feature and its threshold, at each leaf a value."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        at_row = np.arange(len(rows))
        for features, thresholds, leaves in zip(*self, strict=True):
            at = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (rows[at_row, features[at]] > thresholds[at])
            total += leaves[at - len(thresholds)]
        return total


def _best_splits(binned: np.ndarray, slope: np.ndarray, bend: np.ndarray, node: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """For each node the feature and bin whose split lowers the loss most."""
    gains = np.zeros((nodes, binned.shape[1], _BINS))
    for f in range(binned.shape[1]):
        cell = node * _BINS + binned[:, f]
        left, weight = (np.bincount(cell, v, nodes * _BINS).reshape(nodes, _BINS).cumsum(axis=1) for v in (slope, bend))
        right, other = left[:, -1:] - left, weight[:, -1:] - weight
        gains[:, f] = left**2 / (weight + _PENALTY) + right**2 / (other + _PENALTY)
    best = gains.reshape(nodes, -1).argmax(axis=1)
    return best // _BINS, best % _BINS


def fit(rows: np.ndarray, truth: np.ndarray) -> BoostedTrees:
    """Fit the trees one after the other, each to what the ones before leave unexplained."""
    cuts = np.quantile(rows, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(cuts[:, f], rows[:, f]) for f in range(rows.shape[1])])
    # Rows of the last bin have no upper bound.
    bounds = np.vstack((cuts, np.full(rows.shape[1], np.inf)))
    odds, trees = np.zeros(len(rows)), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = truth - chance, chance * (1 - chance)
        at, features, thresholds = np.zeros(len(rows), dtype=np.int64), [], []
        for depth in range(DEPTH):
            feature, cut = _best_splits(binned, slope, bend, at, 1 << depth)
            features.append(feature)
            thresholds.append(bounds[cut, feature])
            at = 2 * at + (binned[np.arange(len(rows)), feature[at]] > cut[at])
        sums, weights = (np.bincount(at, v, 1 << DEPTH) for v in (slope, bend))
        leaves = RATE * sums / (weights + _PENALTY)
        odds += leaves[at]
        trees.append((np.concatenate(features), np.concatenate(thresholds), leaves))
    return BoostedTrees(*map(np.stack, zip(*trees, strict=True)))
