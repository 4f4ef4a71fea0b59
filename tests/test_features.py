"""Feature table, dictionaries, split and single-feature AUC against their SQL statements."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from playlens.operators.ordering import kth_smallest, numbered, running_total
from playlens.plans import features as X
from playlens.session import temporary_checkpoints
from tests.oracle import assert_same, duck

CASES = [
    (X.holdout_split, X.HOLDOUT_SPLIT_SQL),
    (X.table_shapes, X.TABLE_SHAPES_SQL),
    (X.category_dictionaries, X.CATEGORY_DICTIONARIES_SQL),
    (X.skip_feature_matrix, X.SKIP_FEATURE_MATRIX_SQL),
    (X.feature_auc_screening, X.FEATURE_AUC_SCREENING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


def test_split_golden(spark):
    ids = spark.createDataFrame([(i, "trackdone") for i in range(1, 26)], "obs_id long, reason_end string")
    got = {r.obs_id: r.split for r in X.split_column(ids).collect()}
    assert [i for i, s in got.items() if s == "holdout"] == [24, 25] or sorted(
        i for i, s in got.items() if s == "holdout"
    ) == [24, 25]
    few = spark.createDataFrame([(i, "trackdone") for i in range(1, 10)], "obs_id long, reason_end string")
    assert {r.split for r in X.split_column(few).collect()} == {"train"}


def test_running_totals_and_positions_over_many_ranges(spark, monkeypatch):
    """Force many small ranges: totals, positions and k-th values stay exact."""
    import playlens.operators.ordering as o

    monkeypatch.setattr(o, "ROWS_PER_RANGE", 37)
    df = spark.range(1, 1001).select((F.col("id") * 7 % 1001).alias("k"), (F.col("id") % 3).alias("g"))
    out = running_total(df, [F.col("k")], {"pos": F.lit(1)}, groups=["g"]).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.k, r.pos))
    counted = numbered(df, [F.col("k")], "pos", groups=["g"]).collect()
    assert {(r.k, r.g, r.pos + 1) for r in counted} == {(r.k, r.g, r.pos) for r in out}
    for rows in by_group.values():
        rows.sort()
        assert [p for _, p in rows] == list(range(1, len(rows) + 1))
    assert kth_smallest(df, "k", 500) == sorted(r.k for r in df.collect())[499]


def test_a_feature_table_keeps_one_working_copy(spark, small_dir):
    with temporary_checkpoints(spark):
        folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
        features = X.skip_feature_matrix(spark, small_dir)
        assert len({part.parent for part in folder.rglob("*.parquet")}) == 1
        assert features.where("int_username > 0").count() > 0
