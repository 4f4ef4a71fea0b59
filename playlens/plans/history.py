"""What was known before each play: how often its listener, session, track and artist were skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.labels import MODEL_SKIP_REASONS, ended_with
from playlens.operators.ordering import earlier_totals
from playlens.operators.sessions import sessionize
from playlens.plans.listening import SESSIONS_SQL, STACKED_SQL
from playlens.sources.tables import play_log

# Whose history is counted: the listener's, the session's, and by all listeners the track's and the artist's.
HISTORY_KEYS = {
    "user": "username",
    "session": "concat(session_id, ':', username)",
    "track": "spotify_track_uri",
    "artist": "master_metadata_album_artist_name",
}


def skip_history(plays: DataFrame) -> DataFrame:
    """Labelled plays and forward skips that came strictly before each play, per history key.

    Plays at the same time don't know of each other, so no outcome leaks into a row. A null
    key gives null counts. All keys go through one table of (kind, key) rows and one ordered
    pass over it, which splits a key of any size by time.
    """
    columns = ["obs_id", "ts", "username", "spotify_track_uri", "master_metadata_album_artist_name", "reason_end"]
    plays = plays.select(*columns).checkpoint()
    keys = F.array(*[F.struct(F.lit(kind).alias("kind"), F.expr(key).alias("key")) for kind, key in HISTORY_KEYS.items()])
    known = F.col("reason_end").isNotNull().cast("long").alias("known")
    skip = ended_with(MODEL_SKIP_REASONS).cast("long").alias("skip")
    events = sessionize(plays).select("obs_id", F.unix_micros("ts").alias("at"), known, skip, F.inline(keys))
    counted = earlier_totals(
        events.where(F.col("key").isNotNull()),
        "at",
        {"plays": F.col("known"), "skips": F.col("skip")},
        groups=["kind", "key"],
    ).select("obs_id", "kind", "plays", "skips")
    # Every play gets a row, also one without any key.
    none = F.lit(None)
    all_plays = plays.select("obs_id", none.cast("string").alias("kind"), *[none.cast("long").alias(c) for c in ("plays", "skips")])
    return counted.unionByName(all_plays).groupBy("obs_id").agg(
        *[
            F.max(F.when(F.col("kind") == kind, F.col(count))).alias(f"{kind}_{count}")
            for kind in HISTORY_KEYS
            for count in ("plays", "skips")
        ]
    )


def skip_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The skip history known before every play of both logs, as model features without leaks."""
    return skip_history(play_log(spark, data_dir))


def _history_sql() -> str:
    keys = {
        "user": ("username", "username"),
        "session": ("username", "username, session_id"),
        "track": ("spotify_track_uri", "spotify_track_uri"),
        "artist": ("master_metadata_album_artist_name", "master_metadata_album_artist_name"),
    }
    counts = [
        f"CASE WHEN {key} IS NOT NULL THEN coalesce(sum({value}) OVER (PARTITION BY {part} ORDER BY epoch_us(ts) "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END::BIGINT AS {kind}_{name}"
        for kind, (key, part) in keys.items()
        for name, value in (("plays", "known"), ("skips", "skip"))
    ]
    flags = "(reason_end IS NOT NULL)::INT AS known, coalesce(reason_end = 'fwdbtn', false)::INT AS skip"
    return f"{STACKED_SQL}{SESSIONS_SQL}, h AS (SELECT *, {flags} FROM sess)\nSELECT obs_id, {', '.join(counts)} FROM h\n"


SKIP_HISTORY_FEATURES_SQL = _history_sql()
