"""Report jobs against their SQL statements, on a small folder and on the odd-rows folder."""

from __future__ import annotations

import pytest

from playlens.plans import report
from tests.oracle import assert_same, duck

CASES = [
    (report.label_distribution, report.LABEL_DISTRIBUTION_SQL),
    (report.reason_end_breakdown, report.REASON_END_BREAKDOWN_SQL),
    (report.skip_rate_by_artist, report.SKIP_RATE_BY_ARTIST_SQL),
    (report.top_skipped_artists, report.TOP_SKIPPED_ARTISTS_SQL),
    (report.skip_rate_by_hour, report.SKIP_RATE_BY_HOUR_SQL),
    (report.skip_rate_by_shuffle, report.SKIP_RATE_BY_SHUFFLE_SQL),
    (report.skip_rate_by_user, report.SKIP_RATE_BY_USER_SQL),
    (report.top_platforms, report.TOP_PLATFORMS_SQL),
    (report.skip_rate_by_hour_platform, report.SKIP_RATE_BY_HOUR_PLATFORM_SQL),
    (report.skip_rate_by_country, report.SKIP_RATE_BY_COUNTRY_SQL),
    (report.skip_rate_by_track, report.SKIP_RATE_BY_TRACK_SQL),
    (report.skip_rate_by_show, report.SKIP_RATE_BY_SHOW_SQL),
    (report.artist_skip_lift, report.ARTIST_SKIP_LIFT_SQL),
    (report.shuffle_effect_by_listener, report.SHUFFLE_EFFECT_BY_LISTENER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


def test_shares_sum_to_one(spark, odd_dir):
    for job in (report.label_distribution, report.reason_end_breakdown):
        total = sum(r["share"] for r in job(spark, odd_dir).collect())
        assert abs(total - 1.0) < 1e-9


def test_analysis_report_sections(spark, small_dir):
    out = report.skip_analysis_report(spark, small_dir)
    sections = {r.section for r in out.select("section").distinct().collect()}
    assert sections == {
        "label_distribution",
        "top_skipped_artists",
        "skip_rate_by_hour",
        "skip_rate_by_shuffle",
        "skip_rate_by_hour_platform",
        "user_skip_rate_histogram",
        "categorical_association",
    }
    assert out.where("section = 'categorical_association'").count() == 25
    assert out.where("section = 'user_skip_rate_histogram'").count() == 20
