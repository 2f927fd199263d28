"""Histogram gradient-boosted trees for two classes, kept as flat arrays.

Every tree is a full binary tree: the children of node i are 2 * i + 1 and 2 * i + 2. Rows walk down all
trees together, one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """`feature` and `threshold` by tree and inner node, `value` by tree and leaf, and the score to start from."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        score = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            score += value[node - inner]
        return 1 / (1 + np.exp(-score))


def _best_splits(bins: np.ndarray, node: np.ndarray, nodes: int, gradient: np.ndarray, weight: np.ndarray, n_bins: int, ridge: float) -> tuple[np.ndarray, np.ndarray]:
    """Feature and bin of each node's best split; a node without any gets the last bin, and all rows go left."""
    best = np.full(nodes, 1e-9)
    feature, cut = np.zeros(nodes, np.int64), np.full(nodes, n_bins - 1)
    for column in range(bins.shape[1]):
        cell = node * n_bins + bins[:, column]
        g = np.bincount(cell, gradient, nodes * n_bins).reshape(nodes, n_bins).cumsum(axis=1)
        h = np.bincount(cell, weight, nodes * n_bins).reshape(nodes, n_bins).cumsum(axis=1)
        all_g, all_h = g[:, -1:], h[:, -1:]
        gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
        gain[(h < 1) | (all_h - h < 1)] = 0
        top = gain.argmax(axis=1)
        better = gain[np.arange(nodes), top] > best
        best[better] = gain[np.arange(nodes), top][better]
        feature[better], cut[better] = column, top[better]
    return feature, cut


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, n_bins: int = 64, ridge: float = 1.0) -> Trees:
    """Trees that tell label 1 from label 0 by the columns of `rows`.

    Without rows every score is 0.5; with one class only, all rows score near that class.
    """
    inner = 2**depth - 1
    chance = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(chance / (1 - chance)))
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    if not len(rows):
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins)[1:-1])) for column in rows.T]
    bins = np.stack([np.searchsorted(edge, column, "left") for edge, column in zip(edges, rows.T, strict=True)], axis=1)
    edges = np.stack([np.pad(edge, (0, n_bins - len(edge)), constant_values=np.inf) for edge in edges])
    score, every = np.full(len(rows), start), np.arange(len(rows))
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = labels - p, np.maximum(p * (1 - p), 1e-6) * 4
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first = 2**level - 1
            feature, cut = _best_splits(bins, node, first + 1, gradient, weight, n_bins, ridge)
            model.feature[tree, first : 2 * first + 1] = feature
            model.threshold[tree, first : 2 * first + 1] = edges[feature, cut]
            node = 2 * node + (bins[every, feature[node]] > cut[node])
        value = 4 * rate * np.bincount(node, gradient, inner + 1) / (np.bincount(node, weight, inner + 1) + ridge)
        model.value[tree] = value
        score += value[node]
    return model
