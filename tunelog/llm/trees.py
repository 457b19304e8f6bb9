"""Gradient-boosted decision trees and isotonic calibration for small dense tables."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Trees of one depth: per tree the split features, thresholds and leaf values."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    steps_from: np.ndarray
    steps_to: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        places = np.arange(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[places, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated probability; the raw margin only orders rows within a calibrated step."""
        margin = self.margin(rows)
        return 0.99 * np.interp(margin, self.steps_from, self.steps_to) + 0.01 / (1 + np.exp(-margin))


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step function of the scores that fits the labels best."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []  # sum of labels, rows, lowest and highest score
    for score, label in zip(scores[order], labels[order], strict=True):
        blocks.append([float(label), 1.0, score, score])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, rows, _, high = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + rows, blocks[-1][2], high]
    ends = np.array([[x[2], x[3]] for x in blocks]).ravel()
    return ends, np.repeat([x[0] / x[1] for x in blocks], 2)


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2) -> BoostedTrees:
    """Fit with a logistic loss on four fifths of the rows and calibrate on the rest."""
    held = np.arange(len(rows)) % 5 == 4
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        held[:] = False
    x, y = rows[~held], labels[~held].astype(float)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(x.shape[1])]
    bins = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    margin, inner = np.full(len(x), base), 2**depth - 1
    shape = (trees, inner)
    features, thresholds, leaves = np.zeros(shape, int), np.full(shape, np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, e in enumerate(edges):
                if not len(e):
                    continue
                place = (node - first) * BINS + bins[:, f]
                g, h = (np.bincount(place, w, width * BINS).reshape(width, BINS).cumsum(1) for w in (slope, bend))
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = gain[:, : len(e)]
                cut = gain.argmax(1)
                for k in np.flatnonzero(gain[np.arange(width), cut] > best):
                    best[k], features[t, first + k], thresholds[t, first + k] = gain[k, cut[k]], f, e[cut[k]]
            node = 2 * node + 1 + (x[np.arange(len(x)), features[t, node]] > thresholds[t, node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, bend))
        leaves[t] = rate * g / (h + 1)
        margin += leaves[t, node - inner]
    model = BoostedTrees(base, features, thresholds, leaves, np.zeros(1), np.zeros(1))
    sample = held if held.any() else ~held
    model.steps_from, model.steps_to = isotonic(model.margin(rows[sample]), labels[sample])
    return model
