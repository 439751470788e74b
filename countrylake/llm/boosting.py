"""Gradient-boosted trees of two levels for small feature tables."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BoostedTrees:
    start: float = 0.0
    trees: list[list[tuple[int, float, float, float]]] = field(default_factory=list)

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for root, low, high in self.trees:
            side = x[:, root[0]] > root[1]
            for part, (feature, cut, below, above) in ((~side, low), (side, high)):
                total[part] += np.where(x[part, feature] > cut, above, below)
        return _logistic(total)


def _best_split(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float, float, float]:
    best = (-1.0, 0, np.inf, 0.0, 0.0)
    g, h = gradient.sum(), weight.sum() + 1.0
    for feature in range(x.shape[1]):
        for cut in np.unique(np.quantile(x[:, feature], np.linspace(0, 1, 17)[:-1])) if len(x) else ():
            above = x[:, feature] > cut
            ga, ha = gradient[above].sum(), weight[above].sum() + 1.0
            gain = ga * ga / ha + (g - ga) ** 2 / (h - ha + 1.0)
            if gain > best[0]:
                best = (gain, feature, float(cut), float((g - ga) / (h - ha + 1.0)), float(ga / ha))
    return best[1:]


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 30, rate: float = 0.3) -> BoostedTrees:
    """Newton boosting on the logistic loss."""
    share = np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    for _ in range(trees if len(y) else 0):
        p = model.predict(x)
        root = _best_split(x, y - p, p * (1 - p))
        side = x[:, root[0]] > root[1]
        leaves = [_best_split(x[s], (y - p)[s], (p * (1 - p))[s]) for s in (~side, side)]
        model.trees.append([root, *((f, c, rate * a, rate * b) for f, c, a, b in leaves)])
    return model
