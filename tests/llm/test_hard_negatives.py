"""Hard negatives against scoring every pair of rows."""

from __future__ import annotations

import numpy as np
import pytest

from playlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, centre string"


def expected(rows):
    """All pairs, in exact whole numbers."""
    rows = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    common = max({len(r[1]) for r in rows}, key=lambda n: sum(len(r[1]) == n for r in rows), default=0)
    rows = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], (label + 1) % 10 if i % 7 == 0 else label) for i, v, label in rows if len(v) == common]
    for anchor, vector, label in rows:
        if anchor % 100:
            continue
        scored = [(-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows if i != anchor]
        for score, positive, _ in sorted(s for s in scored if s[2] == label)[:5]:
            negatives = sorted(s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score)
            for rank, (negative_score, negative, _) in enumerate(negatives[:10], 1):
                yield anchor, positive, rank, negative, -score, -negative_score


@pytest.mark.parametrize("clusters, task_rows", [(1, 8192), (6, 150), (40, 64)])
def test_negatives_match_scoring_all_pairs(spark, tmp_path, monkeypatch, clusters, task_rows):
    monkeypatch.setattr(hard_negatives, "TASK_ROWS", task_rows)
    monkeypatch.setattr(hard_negatives, "TASK_ASKS", 5)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    rng = np.random.default_rng(clusters)
    middles = rng.normal(size=(clusters, 6))
    rows = [(k, (middles[k % clusters] + rng.normal(size=6) * 0.3 / clusters).tolist(), int(rng.integers(4))) for k in range(900)]
    rows += [(k, rows[100][1], 2) for k in range(900, 1300)]  # a large group of equal vectors
    rows += [(1300, None, 1), (1400, [0.0] * 6, 1), (1401, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (1500, [float("nan")] * 6, 1)]
    rows += [(1501, [float("inf")] + [0.0] * 5, 1), (1600, [1.0], 1), (1601, rows[3][1], None), (1602, [], 3)]
    spark.createDataFrame([(*row, "mine", None) for row in rows], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = [tuple(row) for row in hard_negatives.embedding_negatives(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted(expected(rows))


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert hard_negatives.embedding_negatives(spark, str(tmp_path)).collect() == []
