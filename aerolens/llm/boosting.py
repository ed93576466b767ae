"""Gradient-boosted trees with monotonic constraints, kept as flat numpy node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees: node k has children 2k+1 and 2k+2; the last level holds values."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 4,
        rate: float = 0.2, bins: int = 64, penalty: float = 1.0) -> Trees:
    """Fit logistic boosting. ``monotone`` is 1, -1 or 0 per feature.

    With 1 the probability never falls as the feature grows, with -1 it never
    rises: a split that breaks the order is not taken, and the values below a
    split stay on their side of its middle. Without both classes in ``y`` the
    result is their constant share.
    """
    share = np.clip(y.mean() if len(y) else 1.0, 1e-3, 1 - 1e-3)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    model = Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    if not 0 < y.sum() < len(y):
        return model
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)])
    score, sign = np.full(len(y), base), monotone[None, :, None]
    made = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = p - y, p * (1 - p)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node, low, high = np.zeros(len(y), np.int64), np.array([-np.inf]), np.array([np.inf])
        for level in range(depth):
            width = 2**level
            g, h = (np.stack([np.bincount(node * bins + b, w, width * bins).reshape(width, bins) for b in binned], 1)
                    for w in (gradient, weight))
            left_g, left_h = g.cumsum(2), h.cumsum(2)
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]

            def best(gs, hs):
                v = np.clip(-gs / (hs + penalty), low[:, None, None], high[:, None, None])
                return v, -(gs * v + (hs + penalty) * v * v / 2)

            left, left_gain = best(left_g, left_h)
            right, right_gain = best(all_g - left_g, all_h - left_h)
            gain = left_gain + right_gain - best(all_g, all_h)[1]
            gain[(sign * (right - left) < 0) | (left_h < 1) | (all_h - left_h < 1)] = 0
            for f, e in enumerate(edges):
                gain[:, f, len(e):] = 0
            chosen = gain.reshape(width, -1).argmax(1)
            f, b = chosen // bins, chosen % bins
            at, split = np.arange(width), gain.reshape(width, -1).max(1) > 1e-6
            middle = (left[at, f, b] + right[at, f, b]) / 2
            bound = np.where(split, monotone[f], 0)
            nodes = width - 1 + at
            feature[nodes] = f
            cut[nodes] = [edges[i][j] if s else np.inf for i, j, s in zip(f, b, split)]
            low = np.stack([np.where(bound < 0, np.maximum(low, middle), low),
                            np.where(bound > 0, np.maximum(low, middle), low)], 1).ravel()
            high = np.stack([np.where(bound > 0, np.minimum(high, middle), high),
                             np.where(bound < 0, np.minimum(high, middle), high)], 1).ravel()
            node = 2 * node + (split[node] & (binned[f[node], np.arange(len(y))] > b[node]))
        g, h = (np.bincount(node, w, inner + 1) for w in (gradient, weight))
        value = rate * np.clip(-g / (h + penalty), low, high)
        score += value[node]
        made.append((feature, cut, value))
    return Trees(*(np.stack(part) for part in zip(*made)), base)
