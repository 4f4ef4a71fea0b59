"""Drift between the two logs, sampled loading, and the backtest of the skip model."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from playlens.plans import catalogs, drift
from playlens.session import temporary_checkpoints
from tests.oracle import assert_same, duck

CASES = [
    (drift.train_test_drift, drift.TRAIN_TEST_DRIFT_SQL),
    (catalogs.sampled_dataset_load, catalogs.SAMPLED_DATASET_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


def test_drift_of_known_distributions(spark):
    """Made-up feature rows: session lengths 1 to 4 against 3 to 6, a constant hour, missing popularity."""
    rows = [(k, side, k + 2 * side, 7, None if side else k, "ios" if side else None) for side in (0, 1) for k in range(1, 5)]
    table = spark.createDataFrame(rows, "obs_id long, side int, session_len long, hour int, popularity long, platform_os string")
    missing = [F.lit(None).cast("double").alias(c) for c in drift.NUMERIC_FEATURES if c not in table.columns]
    features = table.select("*", (F.col("side") == 1).alias("is_test"), *missing)
    found = {row.feature: tuple(row)[1:] for row in drift.feature_drift(features).collect()}
    assert found["session_len"] == (0, 0, 0.5, 0.5)
    assert found["hour"] == (0, 0, 0, 0)
    assert found["popularity"] == (0, 1, None, None)
    assert found["platform_os_ios"] == found["platform_os_nan"] == (0, 0, 1, 1)
    one_side = {row.feature: tuple(row)[1:] for row in drift.feature_drift(features.where("is_test")).collect()}
    assert one_side["hour"] == (None, 0, None, 1)


def test_drift_keeps_no_copy_of_the_features(spark):
    """Made-up feature rows."""
    rows = spark.range(4).selectExpr("id % 2 = 0 AS is_test", "'ios' AS platform_os", *[f"id AS {c}" for c in drift.NUMERIC_FEATURES])
    with temporary_checkpoints(spark):
        folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
        assert drift.feature_drift(rows).where("ks > 0").count() == len(drift.NUMERIC_FEATURES)
        assert not list(folder.rglob("rdd-*")) and len({part.parent for part in folder.rglob("*.parquet")}) == 2
