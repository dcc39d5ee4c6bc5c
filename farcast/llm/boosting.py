"""Gradient-boosted trees for yes-or-no questions, with monotonic constraints.

Training takes a bounded sample that fits in memory. The trees are kept as flat node arrays,
so that scoring is a few vectorised steps over numpy columns, or one SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Nodes of all trees: a leaf has feature -1; rows with x[feature] <= threshold go left."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    base: float
    depth: int

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds per row; a missing value goes right at every split."""
        at = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            feature = self.feature[at]
            down = np.where(x[rows, feature] <= self.threshold[at], self.left[at], self.right[at])
            at = np.where(feature < 0, at, down)
        return self.base + self.value[at].sum(axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-self.margin(x)))

    def sql(self, columns: list[str]) -> str:
        """The log-odds as a SQL expression over the named columns or expressions."""

        def node(i: int) -> str:
            if self.feature[i] < 0:
                return f"{self.value[i]:.9e}D"
            column = columns[self.feature[i]]
            return f"IF({column} <= {self.threshold[i]:.9e}D, {node(self.left[i])}, {node(self.right[i])})"

        return " + ".join([f"{self.base:.9e}D", *(node(int(r)) for r in self.roots)])


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: tuple[int, ...] = (), n_trees: int = 60, depth: int = 3,
              rate: float = 0.2, n_bins: int = 64, min_leaf: int = 10, ridge: float = 1.0) -> Trees:
    """Fit trees to y in {0, 1}.

    monotone[j] of 1 or -1 lets the score only rise or only fall with feature j. A split of a
    constrained feature must order its two sides that way, and bounds each side's later
    leaves by the middle between them. With one class, or no rows, the score is constant.
    """
    n, width = x.shape
    monotone = tuple(monotone) or (0,) * width
    share = (y.sum() + 0.5) / (n + 1.0)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, n_bins + 1)[1:-1])) if n else np.zeros(0) for j in range(width)]
    binned = np.column_stack([np.searchsorted(e, x[:, j], "left") for j, e in enumerate(edges)]) if n else x.astype(int)
    nodes: list[list] = []
    roots = []
    margin = np.full(n, base)

    def grow(rows: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, low: float, high: float, level: int) -> int:
        value = float(np.clip(-gradient[rows].sum() / (hessian[rows].sum() + ridge), low, high))
        at = len(nodes)
        nodes.append([-1, 0.0, 0, 0, rate * value])
        split = best_split(rows, gradient, hessian, low, high) if level < depth else None
        if split is None:
            margin[rows] += rate * value
            return at
        j, cut, left_value, right_value = split
        middle = (left_value + right_value) / 2
        bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[monotone[j]]
        goes_left = binned[rows, j] <= cut
        left = grow(rows[goes_left], gradient, hessian, *bounds[0], level + 1)
        right = grow(rows[~goes_left], gradient, hessian, *bounds[1], level + 1)
        nodes[at] = [j, float(edges[j][cut]), left, right, 0.0]
        return at

    def best_split(rows, gradient, hessian, low, high):
        best, found = 1e-6, None
        g_all, h_all = gradient[rows].sum(), hessian[rows].sum()
        for j in range(width):
            if not len(edges[j]):
                continue
            b, size = binned[rows, j], len(edges[j]) + 1
            g = np.cumsum(np.bincount(b, gradient[rows], size))[:-1]
            h = np.cumsum(np.bincount(b, hessian[rows], size))[:-1]
            count = np.cumsum(np.bincount(b, minlength=size))[:-1]
            left, right = np.clip(-g / (h + ridge), low, high), np.clip((g - g_all) / (h_all - h + ridge), low, high)
            gain = g * g / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[(count < min_leaf) | (len(rows) - count < min_leaf) | (monotone[j] * (right - left) < 0)] = 0
            cut = int(np.argmax(gain))
            if gain[cut] > best:
                best, found = gain[cut], (j, cut, left[cut], right[cut])
        return found

    for _ in range(n_trees if 0 < y.sum() < n else 0):
        p = 1.0 / (1.0 + np.exp(-margin))
        roots.append(grow(np.arange(n), p - y, p * (1 - p), -np.inf, np.inf, 0))
    columns = list(zip(*nodes)) or [()] * 5
    kinds = (np.int64, np.float64, np.int64, np.int64, np.float64)
    return Trees(*(np.array(c, k) for c, k in zip(columns, kinds)), np.array(roots, np.int64), base, depth)
