"""Plan checks: batch jobs stay on the JVM and keep per-listener work split."""

from __future__ import annotations

import pytest

from playlens.plans import association, catalogs, features, listening, quality, report

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    report.skip_rate_by_artist,
    report.skip_rate_by_hour_platform,
    listening.sessionize_plays,
    listening.repeat_play_counts,
    listening.user_daypart_profile,
    catalogs.play_enrichment,
    association.categorical_association_matrix,
    quality.arrival_lateness_profile,
    features.skip_feature_matrix,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_listener_windows_are_split_by_time(spark, small_dir):
    plan = plan_text(listening.sessionize_plays(spark, small_dir))
    # Windows over plays are partitioned by listener and day bucket, never by listener alone.
    assert "_b" in plan
    for line in plan.splitlines():
        if "Window [" in line and "row_number()" in line:
            assert "_b" in line


def test_pushdown_and_pruning(spark, small_dir):
    plan = plan_text(report.skip_rate_by_artist(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<obs_id:bigint,master_metadata_album_artist_name:string,reason_end:string>" in scan


def test_key_filter_reaches_the_scan(spark, small_dir):
    plan = plan_text(report.skip_rate_by_show(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "IsNotNull(episode_show_name)" in scan
