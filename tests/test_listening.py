"""Listening features and profiles against their SQL statements."""

from __future__ import annotations

import pytest

from playlens.plans import listening as L
from tests.oracle import assert_same, duck

CASES = [
    (L.sessionize_plays, L.SESSIONIZE_PLAYS_SQL),
    (L.session_summary, L.SESSION_SUMMARY_SQL),
    (L.repeat_play_counts, L.REPEAT_PLAY_COUNTS_SQL),
    (L.local_time_features, L.LOCAL_TIME_FEATURES_SQL),
    (L.user_daypart_profile, L.USER_DAYPART_PROFILE_SQL),
    (L.platform_os_indicators, L.PLATFORM_OS_INDICATORS_SQL),
    (L.skip_rate_by_daypart, L.SKIP_RATE_BY_DAYPART_SQL),
    (L.skip_rate_by_local_weekday_hour, L.SKIP_RATE_BY_LOCAL_WEEKDAY_HOUR_SQL),
    (L.skip_rate_by_session_position, L.SKIP_RATE_BY_SESSION_POSITION_SQL),
    (L.skip_rate_by_repeat_count, L.SKIP_RATE_BY_REPEAT_COUNT_SQL),
    (L.skip_rate_by_platform_os, L.SKIP_RATE_BY_PLATFORM_OS_SQL),
    (L.user_listening_summary, L.USER_LISTENING_SUMMARY_SQL),
    (L.content_mix_by_user, L.CONTENT_MIX_BY_USER_SQL),
    (L.daily_listening_totals, L.DAILY_LISTENING_TOTALS_SQL),
    (L.skip_rate_by_content_kind, L.SKIP_RATE_BY_CONTENT_KIND_SQL),
    (L.skip_rate_by_session_length, L.SKIP_RATE_BY_SESSION_LENGTH_SQL),
    (L.listener_churn_gaps, L.LISTENER_CHURN_GAPS_SQL),
    (L.skip_streaks, L.SKIP_STREAKS_SQL),
    (L.listener_cohort_retention, L.LISTENER_COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql))
