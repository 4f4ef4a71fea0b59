"""Gradient-boosted trees for tables that fit one task, fitted and scored with numpy.

Every tree is a complete binary tree stored in level order: the children of node ``i``
are ``2 i + 1`` and ``2 i + 2``. A model is a few two-dimensional arrays (tree, node).

Trees share most of their tests, as features are cut at few places. Scoring makes each test
once for all rows and keeps the answers as bits. A tree then combines whole bit arrays, eight
rows a byte, instead of looking up a feature for each row and level.

Fitting bins each feature at quantiles once and grows a level at a time from gradient
histograms (logistic loss, second-order leaf values).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

MISSING_BIN = 0
# Rows that are scored at once: enough to make a call per test cheap, and few enough for the cache.
SCORED_ROWS = 65_536


@dataclass(frozen=True)
class BoostSettings:
    """Settings of one fit; the names follow common boosted-tree libraries."""

    n_estimators: int = 100
    max_depth: int = 4
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    min_child_weight: float = 1.0
    reg_lambda: float = 1.0
    max_bins: int = 64
    seed: int = 1234


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model as node arrays, plus the summed split gains of each feature."""

    base: float
    feature: np.ndarray  # (tree, inner node): feature to test; -1 sends every row left
    threshold: np.ndarray  # (tree, inner node): rows above it go right; missing values go left
    value: np.ndarray  # (tree, leaf)
    gain: np.ndarray  # (feature,)

    @cached_property
    def tests(self) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
        """Feature and threshold of every different test, and the test of each (tree, inner node); -1 for none."""
        split = self.feature >= 0
        asked = np.stack([self.feature[split].astype(float), self.threshold[split]], axis=1)
        different, number = np.unique(asked, axis=0, return_inverse=True)
        numbers = np.full(self.feature.shape, -1)
        numbers[split] = number.ravel()
        return different[:, 0].astype(np.int64), different[:, 1], numbers.tolist()

    def margins(self, x: np.ndarray, trees: int | None = None) -> np.ndarray:
        """Log-odds of each row from the first ``trees`` trees."""
        return self.staged_margins(x, [len(self.feature) if trees is None else trees])[0]

    def staged_margins(self, x: np.ndarray, stages: list[int]) -> np.ndarray:
        """Log-odds (stage, row) from the first trees, as many as each of the ascending ``stages`` says."""
        features, thresholds, numbers = self.tests
        out = np.empty((len(stages), len(x)))
        for begin in range(0, len(x), SCORED_ROWS):
            columns = np.ascontiguousarray(x[begin : begin + SCORED_ROWS].T)
            rows = columns.shape[1]
            right = [np.packbits(columns[f] > t) for f, t in zip(features, thresholds)]
            total, done = np.full(rows, self.base), 0
            for stage, trees in enumerate(stages):
                for tree in range(done, trees):
                    total += self.value[tree].take(leaves(numbers[tree], right, rows))
                done = trees
                out[stage, begin : begin + rows] = total
        return out

    def probabilities(self, x: np.ndarray, trees: int | None = None) -> np.ndarray:
        return sigmoid(self.margins(x, trees))


def leaves(tests: list[int], right: list[np.ndarray], rows: int) -> np.ndarray:
    """The leaf of each row in a tree with these ``tests``; ``right`` has each test's answers as bits.

    A leaf's number in binary is the way to it: a digit for each level, 1 for right.
    """

    def way(node: int) -> list[np.ndarray | None]:
        """The digits from ``node`` on, as bits of all rows; None where all are 0."""
        if node >= len(tests):
            return []
        low = way(2 * node + 1)
        if tests[node] < 0:
            return [None, *low]
        turn = right[tests[node]]
        return [turn, *[choose(turn, a, b) for a, b in zip(low, way(2 * node + 2))]]

    leaf = np.zeros(rows, dtype=np.int16)
    for digit in way(0):
        leaf <<= 1
        if digit is not None:
            leaf |= np.unpackbits(digit, count=rows)
    return leaf


def choose(turn: np.ndarray, low: np.ndarray | None, high: np.ndarray | None) -> np.ndarray | None:
    """Bits of ``high`` where ``turn`` is set, else those of ``low``; None stands for zeros."""
    if high is None:
        return None if low is None else low & ~turn
    if low is None:
        return turn & high
    return low ^ (turn & (low ^ high))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))


def bin_edges(x: np.ndarray, max_bins: int) -> list[np.ndarray]:
    """Cut points of each feature: midpoints of its values when few, else quantiles."""
    edges = []
    for column in x.T:
        values = np.unique(column[~np.isnan(column)])
        if len(values) > max_bins - 1:
            values = np.unique(np.nanquantile(column, np.linspace(0, 1, max_bins - 1), method="lower"))
        edges.append((values[:-1] + values[1:]) / 2)
    return edges


def bin_rows(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin number of every value; missing values get the lowest bin."""
    bins = np.empty(x.shape, dtype=np.int32)
    for j, cuts in enumerate(edges):
        bins[:, j] = np.where(np.isnan(x[:, j]), MISSING_BIN, 1 + np.searchsorted(cuts, x[:, j], side="left"))
    return bins


def fit_boosted_trees(
    x: np.ndarray,
    y: np.ndarray,
    settings: BoostSettings = BoostSettings(),
    monotone: dict[int, int] | None = None,
) -> BoostedTrees:
    """Fit trees on rows ``x`` (missing values as NaN) and labels ``y`` (0 or 1).

    ``monotone`` maps a feature to 1 or -1: the score then never falls, or never rises,
    as that feature grows. A split that would break this is not taken, and the leaf
    values below a split are kept on their side of its midpoint. Equal rows, order and
    seed give an equal model.
    """
    n, width = x.shape
    rng = np.random.default_rng(settings.seed)
    edges = bin_edges(x, settings.max_bins)
    bins = bin_rows(x, edges)
    n_bins = settings.max_bins + 1
    sign = np.zeros(width)
    for feature, direction in (monotone or {}).items():
        sign[feature] = direction
    share = min(max(float(y.mean()) if n else 0.5, 1e-6), 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    margin = np.full(n, base)
    depth, inner = settings.max_depth, 2**settings.max_depth - 1
    features = np.full((settings.n_estimators, inner), -1, dtype=np.int16)
    thresholds = np.zeros((settings.n_estimators, inner))
    values = np.zeros((settings.n_estimators, inner + 1))
    gains = np.zeros(width)
    n_columns = max(1, round(settings.colsample_bytree * width))

    for tree in range(settings.n_estimators):
        p = sigmoid(margin)
        gradient, hessian = y - p, p * (1 - p)
        rows = np.flatnonzero(rng.random(n) < settings.subsample) if settings.subsample < 1 else np.arange(n)
        columns = np.sort(rng.choice(width, n_columns, replace=False))
        node = np.zeros(len(rows), dtype=np.int64)
        cells = bins[np.ix_(rows, columns)] + n_bins * np.arange(len(columns))
        g, h = gradient[rows], hessian[rows]
        low, high = np.array([-np.inf]), np.array([np.inf])
        for level in range(depth):
            nodes = 2**level
            size = len(columns) * n_bins
            at = (cells + (node * size)[:, None]).ravel()
            shape = (nodes, len(columns), n_bins)
            sum_g = np.bincount(at, np.repeat(g, len(columns)), nodes * size).reshape(shape).cumsum(axis=2)
            sum_h = np.bincount(at, np.repeat(h, len(columns)), nodes * size).reshape(shape).cumsum(axis=2)
            all_g, all_h = sum_g[:, :, -1:], sum_h[:, :, -1:]
            left = sum_g / (sum_h + settings.reg_lambda)
            right = (all_g - sum_g) / (all_h - sum_h + settings.reg_lambda)
            if monotone:
                left = np.clip(left, low[:, None, None], high[:, None, None])
                right = np.clip(right, low[:, None, None], high[:, None, None])
            gain = (
                sum_g**2 / (sum_h + settings.reg_lambda)
                + (all_g - sum_g) ** 2 / (all_h - sum_h + settings.reg_lambda)
                - all_g**2 / (all_h + settings.reg_lambda)
            )
            allowed = (np.minimum(sum_h, all_h - sum_h) >= settings.min_child_weight) & (gain > 1e-9)
            allowed &= (right - left) * sign[columns][None, :, None] >= 0
            gain = np.where(allowed, gain, 0).reshape(nodes, -1)
            best = gain.argmax(axis=1)
            won = gain[np.arange(nodes), best]
            column, cut = best // n_bins, best % n_bins
            split = won > 0
            first = nodes - 1
            features[tree, first : first + nodes] = np.where(split, columns[column], -1)
            for k in np.flatnonzero(split):
                cuts = edges[columns[column[k]]]
                # Above the missing values' bin alone, every present value goes right.
                thresholds[tree, first + k] = cuts[cut[k] - 1] if cut[k] else -np.inf
            np.add.at(gains, columns[column[split]], won[split])
            middle = (left + right).reshape(nodes, -1)[np.arange(nodes), best] / 2
            side = np.where(split, sign[columns[column]], 0)
            low = np.stack([np.where(side < 0, middle, low), np.where(side > 0, middle, low)], axis=1).ravel()
            high = np.stack([np.where(side > 0, middle, high), np.where(side < 0, middle, high)], axis=1).ravel()
            goes_right = split[node] & (bins[rows, columns[column[node]]] > cut[node])
            node = 2 * node + goes_right
        leaf_g = np.bincount(node, g, inner + 1)
        leaf_h = np.bincount(node, h, inner + 1)
        values[tree] = settings.learning_rate * np.clip(leaf_g / (leaf_h + settings.reg_lambda), low, high)
        if len(rows) == n:
            margin += values[tree, node]
        else:
            where = np.zeros(n, dtype=np.int64)
            every = np.arange(n)
            for _ in range(depth):
                feature = features[tree, where]
                where = 2 * where + 1 + ((feature >= 0) & (x[every, feature] > thresholds[tree, where]))
            margin += values[tree, where - inner]
    return BoostedTrees(base, features, thresholds, values, gains)
