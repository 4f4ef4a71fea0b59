"""Skip history and artist similarity against their SQL statements, and on rows that stress single keys."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from playlens.operators import ordering
from playlens.plans import history, similar
from tests.oracle import assert_same, duck

CASES = [
    (history.skip_history_features, history.SKIP_HISTORY_FEATURES_SQL),
    (similar.similar_artists, similar.SIMILAR_ARTISTS_SQL),
]
SCHEMA = (
    "obs_id long, ts timestamp, username string, spotify_track_uri string, "
    "master_metadata_album_artist_name string, reason_end string"
)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


@pytest.fixture(scope="module")
def busy_log():
    """Made-up plays: one track played by everyone, many plays at equal times, one endless session."""
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return [
        (
            k,
            start + dt.timedelta(seconds=rng.randrange(300)),
            rng.choice(["a", "a", "a", "b", None]),
            rng.choice(["hot", "hot", f"t{k % 9}", None]),
            rng.choice(["x", f"artist {k % 40}", None]),
            rng.choice(["fwdbtn", "trackdone", None]),
        )
        for k in range(700)
    ]


def test_history_of_a_hot_track_is_split_by_time(spark, monkeypatch, busy_log):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 90)
    found = {row.obs_id: row for row in history.skip_history(spark.createDataFrame(busy_log, SCHEMA)).collect()}
    assert len(found) == len(busy_log)
    for key, ts, user, track, artist, _ in busy_log:
        for kind, column, value in (("user", 2, user), ("session", 2, user), ("track", 3, track), ("artist", 4, artist)):
            before = [row[5] for row in busy_log if row[column] == value and row[1] < ts and row[5]]
            expected = (None, None) if value is None else (len(before), before.count("fwdbtn"))
            assert (found[key][f"{kind}_plays"], found[key][f"{kind}_skips"]) == expected


def test_later_outcomes_never_change_a_row(spark, busy_log):
    middle = busy_log[0][1] + dt.timedelta(seconds=10)
    changed = [(*row[:5], "fwdbtn") if row[1] >= middle else row for row in busy_log]
    before, after = (
        {tuple(r) for r in history.skip_history(spark.createDataFrame(log, SCHEMA)).collect()} for log in (busy_log, changed)
    )
    early = {row[0] for row in busy_log if row[1] <= middle}
    assert {r for r in before if r[0] in early} == {r for r in after if r[0] in early}


def test_pairs_of_a_long_session_are_dealt_into_blocks(spark):
    members = [(s, f"i{k}") for s, size in ((0, 60), (1, 35), (2, 4), (3, 1)) for k in range(size)]
    table = spark.createDataFrame(members, "session int, item string")
    found = {(r["item"], r.other): r.shared_sessions for r in similar.shared_sessions(table, ["session"], "item", per_block=7).collect()}
    sessions = {item: {s for s, i in members if i == item} for _, item in members}
    assert found == {(a, b): len(sessions[a] & sessions[b]) for a in sessions for b in sessions if a < b}
