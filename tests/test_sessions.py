"""Sessions and repeat counts: golden cases and bucket-size independence."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlens.operators.sessions import prior_counts, sessionize
from playlens.plans import listening as L
from tests.oracle import assert_same, duck

UTC = dt.timezone.utc


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


@pytest.fixture(scope="module")
def golden(spark):
    # Made-up plays: an exact 1800 s gap, a 1801 s gap, tied times, ids out of
    # time order, null tracks and a play without a user.
    rows = [
        (1, "a", _ts("2024-01-06 02:00:00"), "X"),
        (2, "a", _ts("2024-01-06 02:30:00"), "Y"),
        (3, "a", _ts("2024-01-06 03:00:01"), "X"),
        (4, "a", _ts("2024-01-06 03:00:01"), None),
        (5, "a", _ts("2024-01-06 09:00:00"), None),
        (6, "b", _ts("2024-01-07 14:00:00"), "X"),
        (7, "b", _ts("2024-01-07 12:00:00"), "Z"),
        (8, "b", _ts("2024-01-07 14:00:00"), "X"),
        (9, None, _ts("2024-01-07 14:00:00"), "X"),
    ]
    return spark.createDataFrame(rows, "obs_id long, username string, ts timestamp, track string")


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86_400])
def test_golden_sessions(golden, bucket_seconds):
    out = sessionize(golden, bucket_seconds=bucket_seconds).orderBy("obs_id").collect()
    got = [(r.ts_diff, r.session_id, r.session_pos, r.session_len) for r in out]
    assert got == [
        (0.0, 0, 1, 2),
        (1800.0, 0, 2, 2),
        (1801.0, 1, 1, 2),
        (0.0, 1, 2, 2),
        (21599.0, 2, 1, 1),
        (7200.0, 1, 1, 2),
        (0.0, 0, 1, 1),
        (0.0, 1, 2, 2),
        (0.0, None, None, None),
    ]


@pytest.mark.parametrize("bucket_seconds", [60, 86_400])
def test_golden_repeats(golden, bucket_seconds):
    out = prior_counts(golden, {"n": "track"}, bucket_seconds=bucket_seconds).orderBy("obs_id")
    assert [r.n for r in out.collect()] == [0, 0, 1, 0, 1, 0, 0, 1, None]


@pytest.mark.parametrize("bucket_seconds", [300, 7200])
def test_small_buckets_match_sql(spark, odd_dir, bucket_seconds):
    """Sessions crossing many bucket edges give the same answer as one window per listener."""
    plays = L.stacked(spark, odd_dir).select("obs_id", "username", "ts")
    out = sessionize(plays, bucket_seconds=bucket_seconds).select(
        "obs_id", "username", "ts", "ts_diff", "session_id", "session_pos", "session_len"
    )
    assert_same(out, duck(odd_dir, L.SESSIONIZE_PLAYS_SQL))


def test_small_buckets_repeats_match_sql(spark, odd_dir):
    plays = L.stacked(spark, odd_dir)
    out = prior_counts(
        plays,
        {
            "user_track_count": "master_metadata_track_name",
            "user_artist_count": "master_metadata_album_artist_name",
        },
        bucket_seconds=600,
    ).select("obs_id", "username", "user_track_count", "user_artist_count")
    assert_same(out, duck(odd_dir, L.REPEAT_PLAY_COUNTS_SQL))


def test_session_laws(spark, odd_dir):
    s = L.sessionize_plays(spark, odd_dir).where(F.col("username").isNotNull())
    bad = s.groupBy("username", "session_id").agg(
        F.max("session_pos").alias("mx"), F.min("session_len").alias("a"), F.max("session_len").alias("b")
    ).where((F.col("mx") != F.col("a")) | (F.col("a") != F.col("b")))
    assert bad.count() == 0


def _brute_force(rows, gap=1800):
    """Sessions and repeat counts computed play by play (made-up rows from the test)."""
    out = {}
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append(r)
    for user, plays in by_user.items():
        plays.sort(key=lambda r: (r[2], r[0]))
        if user is None:
            for r in plays:
                out[r[0]] = (0.0, None, None, None, None)
            continue
        sid, prev, seen = 0, None, {}
        ids = []
        for r in plays:
            diff = 0.0 if prev is None else (r[2] - prev).total_seconds()
            if prev is not None and diff > gap:
                sid += 1
            ids.append(sid)
            out[r[0]] = [diff, sid, None, None, seen.get(r[3], 0)]
            seen[r[3]] = seen.get(r[3], 0) + 1
            prev = r[2]
        for s in set(ids):
            members = [p for p, i in zip(plays, ids) if i == s]
            for pos, p in enumerate(members, start=1):
                out[p[0]][2], out[p[0]][3] = pos, len(members)
        for k in list(out):
            out[k] = tuple(out[k])
    return out


def test_random_plays_match_brute_force(spark):
    import random

    rng = random.Random(7)
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    for trial in range(6):
        rows = []
        for obs in range(rng.randint(1, 60)):
            user = rng.choice(["a", "b", "c", None])
            # Offsets on a coarse grid make ties and exact 1800-second gaps common.
            ts = base + dt.timedelta(seconds=rng.choice(range(0, 4 * 86_400, 900)))
            track = rng.choice(["X", "Y", None])
            rows.append((obs, user, ts, track))
        df = spark.createDataFrame(rows, "obs_id long, username string, ts timestamp, track string")
        bucket = rng.choice([60, 1800, 7200, 86_400])
        got = sessionize(df, bucket_seconds=bucket)
        got = prior_counts(got, {"n": "track"}, bucket_seconds=bucket).collect()
        want = _brute_force(rows)
        for r in got:
            assert (r.ts_diff, r.session_id, r.session_pos, r.session_len, r.n) == want[r.obs_id], (trial, bucket, r)


def test_whole_timelines_equal_timelines_cut_into_days(spark):
    from playlens.plans.features import sequence_features

    plays = spark.range(600).selectExpr(
        "id AS obs_id",
        "nullif(concat('u', id % 4), 'u3') AS username",
        "timestamp_seconds(1700000000 + (id * 7919) % 400000) AS ts",
        "nullif(concat('t', id % 7), 't0') AS master_metadata_track_name",
        "concat('a', id % 3) AS master_metadata_album_artist_name",
    )
    whole, cut = (sorted(sequence_features(plays, most=most).collect(), key=lambda row: row.obs_id) for most in (600, 0))
    assert whole == cut and len(whole) == 600
    assert any(row.session_pos and row.session_pos > 1 and row.user_track_count for row in whole)
