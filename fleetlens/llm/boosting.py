"""Gradient-boosted trees for two classes, in numpy: every tree splits all its leaves once per level."""

from __future__ import annotations

import dataclasses

import numpy as np

BINS = 64


@dataclasses.dataclass
class Trees:
    """``edges`` cut each feature into bins; a tree's inner nodes are numbered level by level from 1."""

    edges: np.ndarray  # features x (BINS - 1)
    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # trees x inner nodes: a row goes right if its bin is above
    value: np.ndarray  # trees x leaves
    prior: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of the class for each row of features."""
        bins = _binned(rows, self.edges)
        total = np.full(len(rows), self.prior)
        every = np.arange(len(rows))
        leaves = self.value.shape[1]
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.ones(len(rows), np.int64)
            while len(node) and node[0] < leaves:
                node = 2 * node + (bins[every, feature[node]] > cut[node])
            total += value[node - leaves]
        return total


def _binned(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, x) for e, x in zip(edges, rows.T)], axis=1).astype(np.uint8)


def fit(rows: np.ndarray, truth: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        least: float = 5.0) -> Trees:
    """Fit trees to ``truth`` (0 or 1) by Newton steps on the logistic loss; ``least`` is a leaf's lowest weight."""
    edges = np.stack([np.quantile(x, np.arange(1, BINS) / BINS) for x in rows.T])
    bins, width, leaves = _binned(rows, edges), rows.shape[1], 1 << depth
    flat = bins + np.arange(width) * BINS
    prior = float(np.log((truth.sum() + 1) / ((1 - truth).sum() + 1)))
    margin, every = np.full(len(rows), prior), np.arange(len(rows))
    model = Trees(edges, np.zeros((trees, leaves), np.int64), np.full((trees, leaves), BINS),
                  np.zeros((trees, leaves)), prior)
    for t in range(trees):
        share = 1 / (1 + np.exp(-margin))
        slope, weight = truth - share, share * (1 - share)
        node = np.ones(len(rows), np.int64)
        for level in range(depth):
            first = 1 << level
            place = ((node - first) * width * BINS)[:, None] + flat
            shape = (first, width, BINS)
            g, h = (np.bincount(place.ravel(), np.repeat(x, width), first * width * BINS).reshape(shape).cumsum(2)
                    for x in (slope, weight))
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
            gain[(h < least) | (all_h - h < least)] = 0
            best = gain.reshape(first, -1).argmax(1)
            split = gain.reshape(first, -1).max(1) > 1e-6
            at = np.arange(first, 2 * first)
            model.feature[t, at] = np.where(split, best // BINS, 0)
            model.cut[t, at] = np.where(split, best % BINS, BINS)
            node = 2 * node + (bins[every, model.feature[t, node]] > model.cut[t, node])
        g, h = (np.bincount(node - leaves, x, leaves) for x in (slope, weight))
        model.value[t] = rate * g / (h + 1)
        margin += model.value[t][node - leaves]
    return model
