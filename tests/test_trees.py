"""Scoring with boosted trees."""

from __future__ import annotations

import time

import numpy as np
import pytest

from playlens.operators import trees as T


def walked(model: T.BoostedTrees, row: np.ndarray, trees: int) -> float:
    """Log-odds of one row, by walking down each tree."""
    total, inner = model.base, model.feature.shape[1]
    for tree in range(trees):
        node = 0
        while node < inner:
            feature = model.feature[tree, node]
            node = 2 * node + 1 + int(feature >= 0 and row[feature] > model.threshold[tree, node])
        total += model.value[tree, node - inner]
    return total


@pytest.fixture(scope="module")
def fitted():
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=(4000, 6)), rng.integers(0, 3, (4000, 4))])
    x[rng.random(x.shape) < 0.05] = np.nan
    y = (np.nan_to_num(x[:, 0] * x[:, 1] + x[:, 7]) + rng.normal(size=4000) > 1).astype(float)
    settings = T.BoostSettings(n_estimators=60, max_depth=9, subsample=0.6, min_child_weight=5, max_bins=32)
    return T.fit_boosted_trees(x, y, settings), x


def test_scores_equal_a_walk_down_every_tree(fitted, monkeypatch):
    model, x = fitted
    monkeypatch.setattr(T, "SCORED_ROWS", 130)
    few, every = model.staged_margins(x[:301], [7, 60])
    assert few.tolist() == [walked(model, row, 7) for row in x[:301]]
    assert every.tolist() == [walked(model, row, 60) for row in x[:301]] == model.margins(x[:301]).tolist()
    assert len(model.margins(x[:0])) == 0


def test_scoring_many_rows_is_faster_than_looking_up_each_row_and_level(fitted):
    model, x = fitted
    rows = np.tile(x, (10, 1))

    def lookups() -> None:
        places, inner = np.arange(len(rows)), model.feature.shape[1]
        for tree in range(len(model.feature)):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(9):
                feature = model.feature[tree, node]
                node = 2 * node + 1 + ((feature >= 0) & (rows[places, feature] > model.threshold[tree, node]))

    def seconds(work) -> float:
        begin = time.process_time()
        work()
        return time.process_time() - begin

    assert 3 * seconds(lambda: model.margins(rows)) < seconds(lookups)
