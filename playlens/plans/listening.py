"""Per-play listening features and the listener and session profiles built on them.

These jobs read both play logs stacked (one row per obs_id): sessions,
repeats and daypart profiles use train and test plays alike. Rates are then
taken over the labelled plays only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.labels import REPORT_SKIP_REASONS, ended_with, skipped
from playlens.functions.localtime import DAYPARTS, with_local_time
from playlens.functions.platform import indicator_name, platform_os
from playlens.operators.rates import rate_by
from playlens.operators.sessions import prior_counts, sessionize
from playlens.sources.tables import FROM_TEST, labelled_log, play_log, read_table

# SQL prelude: both logs stacked by name, each obs_id once (repeats are identical).
STACKED_SQL = """
WITH l AS (
  SELECT *, false AS from_test FROM (SELECT DISTINCT * FROM plays)
  UNION ALL BY NAME
  SELECT *, true AS from_test FROM plays_test
)
"""

# SQL for local time: the UTC wall clock shifted by the country's whole hours.
LOCAL_SQL = """
, lt AS (
  SELECT l.*, timezone('UTC', l.ts) + to_hours(coalesce(o.utc_offset_hours, 0)) AS local_ts
  FROM l LEFT JOIN country_offsets o ON l.conn_country = o.conn_country
)
, lf AS (
  SELECT *, hour(local_ts)::INT AS hour, (isodow(local_ts) - 1)::INT AS day_of_week,
         CASE WHEN isodow(local_ts) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN hour(local_ts) >= 6 AND hour(local_ts) < 12 THEN 'morning'
              WHEN hour(local_ts) >= 12 AND hour(local_ts) < 15 THEN 'noon'
              WHEN hour(local_ts) >= 15 AND hour(local_ts) < 20 THEN 'afternoon'
              ELSE 'night' END AS time_of_day
  FROM lt
)
"""

# SQL for sessions over the stacked log.
SESSIONS_SQL = """
, g AS (
  SELECT *, CASE WHEN username IS NULL THEN 0.0
                 ELSE coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY username ORDER BY ts, obs_id)), 0) / 1e6
            END AS ts_diff
  FROM l
)
, sg AS (
  SELECT *, CASE WHEN username IS NULL THEN NULL ELSE
            sum(CASE WHEN ts_diff > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY username ORDER BY ts, obs_id ROWS UNBOUNDED PRECEDING) END AS session_id
  FROM g
)
, sess AS (
  SELECT *,
    CASE WHEN username IS NULL THEN NULL
         ELSE row_number() OVER (PARTITION BY username, session_id ORDER BY ts, obs_id) END AS session_pos,
    CASE WHEN username IS NULL THEN NULL
         ELSE count(*) OVER (PARTITION BY username, session_id) END AS session_len
  FROM sg
)
"""


def stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    return play_log(spark, data_dir)


def sessionize_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with its gap to the listener's previous play and its session.

    A session closes after more than 30 minutes without a play; train and
    test plays share sessions.
    """
    plays = stacked(spark, data_dir).select("obs_id", "username", "ts")
    out = sessionize(plays)
    return out.select("obs_id", "username", "ts", "ts_diff", "session_id", "session_pos", "session_len")


SESSIONIZE_PLAYS_SQL = STACKED_SQL + SESSIONS_SQL + """
SELECT obs_id, username, ts, ts_diff::DOUBLE AS ts_diff, session_id::BIGINT AS session_id,
       session_pos::BIGINT AS session_pos, session_len::BIGINT AS session_len
FROM sess
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listening session: start, end, plays, labelled plays, forward skips, tracks."""
    plays = stacked(spark, data_dir).select(
        "obs_id", "username", "ts", "reason_end", "master_metadata_track_name"
    )
    s = sessionize(plays).where(F.col("username").isNotNull())
    return s.groupBy("username", "session_id").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_plays"),
        F.count("reason_end").alias("n_labelled"),
        F.count(F.when(F.col("reason_end") == "fwdbtn", 1)).alias("n_fwd"),
        F.countDistinct("master_metadata_track_name").alias("n_tracks"),
    )


SESSION_SUMMARY_SQL = STACKED_SQL + SESSIONS_SQL + """
SELECT username, session_id::BIGINT AS session_id, min(ts) AS session_start, max(ts) AS session_end,
       count(*)::BIGINT AS n_plays, count(reason_end)::BIGINT AS n_labelled,
       count(*) FILTER (WHERE reason_end = 'fwdbtn')::BIGINT AS n_fwd,
       count(DISTINCT master_metadata_track_name)::BIGINT AS n_tracks
FROM sess WHERE username IS NOT NULL GROUP BY 1, 2
"""


def repeat_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every play: the listener's earlier plays of the same track and of the same artist."""
    plays = stacked(spark, data_dir).select(
        "obs_id", "username", "ts", "master_metadata_track_name", "master_metadata_album_artist_name"
    )
    out = prior_counts(
        plays,
        {
            "user_track_count": "master_metadata_track_name",
            "user_artist_count": "master_metadata_album_artist_name",
        },
    )
    return out.select("obs_id", "username", "user_track_count", "user_artist_count")


REPEATS_SQL = """
, rep AS (
  SELECT *,
    CASE WHEN username IS NULL THEN NULL ELSE row_number() OVER
      (PARTITION BY username, master_metadata_track_name ORDER BY ts, obs_id) - 1 END AS user_track_count,
    CASE WHEN username IS NULL THEN NULL ELSE row_number() OVER
      (PARTITION BY username, master_metadata_album_artist_name ORDER BY ts, obs_id) - 1 END AS user_artist_count
  FROM l
)
"""

REPEAT_PLAY_COUNTS_SQL = STACKED_SQL + REPEATS_SQL + """
SELECT obs_id, username, user_track_count::BIGINT AS user_track_count, user_artist_count::BIGINT AS user_artist_count
FROM rep
"""


def local_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play shifted to local wall-clock time, with hour, weekday, weekend flag and daypart."""
    plays = stacked(spark, data_dir).select("obs_id", "ts", "conn_country")
    out = with_local_time(plays, read_table(spark, data_dir, "country_offsets"))
    return out.select("obs_id", "local_ts", "hour", "day_of_week", "is_weekend", "time_of_day")


LOCAL_TIME_FEATURES_SQL = STACKED_SQL + LOCAL_SQL + """
SELECT obs_id, local_ts, hour, day_of_week, is_weekend, time_of_day FROM lf
"""


def daypart_counts(plays_with_daypart: DataFrame, user_col: str = "username") -> DataFrame:
    """Per non-null user: plays in each daypart, zero where none (fixed pivot values)."""
    kept = plays_with_daypart.where(F.col(user_col).isNotNull())
    pivoted = kept.groupBy(user_col).pivot("time_of_day", list(DAYPARTS)).count().na.fill(0)
    return pivoted.select(
        user_col, *[F.col(p).cast("long").alias(f"count_{p}") for p in DAYPARTS]
    )


def user_daypart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's plays in the four local dayparts, train and test alike."""
    plays = stacked(spark, data_dir).select("obs_id", "username", "ts", "conn_country")
    local = with_local_time(plays, read_table(spark, data_dir, "country_offsets"))
    return daypart_counts(local)


USER_DAYPART_PROFILE_SQL = STACKED_SQL + LOCAL_SQL + """
SELECT username,
  count(*) FILTER (WHERE time_of_day = 'morning')::BIGINT AS count_morning,
  count(*) FILTER (WHERE time_of_day = 'noon')::BIGINT AS count_noon,
  count(*) FILTER (WHERE time_of_day = 'afternoon')::BIGINT AS count_afternoon,
  count(*) FILTER (WHERE time_of_day = 'night')::BIGINT AS count_night
FROM lf WHERE username IS NOT NULL GROUP BY 1
"""


def platform_os_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play's operating-system token and the name of the one-hot column it sets."""
    plays = stacked(spark, data_dir).select("obs_id", "platform")
    os_token = platform_os(F.col("platform"))
    return plays.select("obs_id", os_token.alias("platform_os"), indicator_name(os_token).alias("indicator"))


PLATFORM_OS_SQL = """
regexp_replace(lower(nullif(regexp_extract(platform, '^\\s*(\\S+)', 1), '')), 'webplayer', 'web_player', 'g')
"""

PLATFORM_OS_INDICATORS_SQL = STACKED_SQL + """
SELECT obs_id, p AS platform_os, coalesce('platform_os_' || p, 'platform_os_nan') AS indicator
FROM (SELECT obs_id, """ + PLATFORM_OS_SQL + """ AS p FROM l)
"""


# Rates over the labelled plays, with features computed from both logs.

def _labelled_rows(df: DataFrame) -> DataFrame:
    return df.where(~F.col(FROM_TEST)).withColumn("skipped", skipped())


LABELLED_RATES_SQL = """
SELECT {key}, count(*)::BIGINT AS plays,
       avg(CASE WHEN reason_end IN ('fwdbtn', 'unknown') THEN 1 ELSE 0 END) AS skip_rate
FROM {src} WHERE NOT from_test {cond} GROUP BY {group}
"""


def skip_rate_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip rate in each local daypart."""
    r = labelled_log(spark, data_dir).withColumn("skipped", skipped())
    local = with_local_time(r.select("ts", "conn_country", "skipped"), read_table(spark, data_dir, "country_offsets"))
    return rate_by(local, ["time_of_day"]).select("time_of_day", "plays", "skip_rate")


SKIP_RATE_BY_DAYPART_SQL = STACKED_SQL + LOCAL_SQL + LABELLED_RATES_SQL.format(
    key="time_of_day", src="lf", cond="", group="1"
)


def skip_rate_by_local_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip rate for each local weekday (Monday = 0) and hour."""
    r = labelled_log(spark, data_dir).withColumn("skipped", skipped())
    local = with_local_time(r.select("ts", "conn_country", "skipped"), read_table(spark, data_dir, "country_offsets"))
    return rate_by(local, ["day_of_week", "hour"]).select(
        F.col("day_of_week").cast("int"), F.col("hour").cast("int"), "plays", "skip_rate"
    )


SKIP_RATE_BY_LOCAL_WEEKDAY_HOUR_SQL = STACKED_SQL + LOCAL_SQL + LABELLED_RATES_SQL.format(
    key="day_of_week, hour", src="lf", cond="", group="1, 2"
)


def skip_rate_by_session_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip rate by position within the listening session (sessions over both logs)."""
    plays = stacked(spark, data_dir).select("obs_id", "username", "ts", "reason_end", FROM_TEST)
    s = _labelled_rows(sessionize(plays))
    return rate_by(s, ["session_pos"]).select("session_pos", "plays", "skip_rate")


SKIP_RATE_BY_SESSION_POSITION_SQL = STACKED_SQL + SESSIONS_SQL + LABELLED_RATES_SQL.format(
    key="session_pos::BIGINT AS session_pos", src="sess", cond="AND session_pos IS NOT NULL", group="1"
)


def skip_rate_by_repeat_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip rate by how often the listener had already played the track (counts over both logs)."""
    plays = stacked(spark, data_dir).select(
        "obs_id", "username", "ts", "reason_end", FROM_TEST, "master_metadata_track_name"
    )
    c = prior_counts(plays, {"user_track_count": "master_metadata_track_name"})
    c = _labelled_rows(c).where(F.col("master_metadata_track_name").isNotNull())
    return rate_by(c, ["user_track_count"]).select("user_track_count", "plays", "skip_rate")


SKIP_RATE_BY_REPEAT_COUNT_SQL = STACKED_SQL + REPEATS_SQL + LABELLED_RATES_SQL.format(
    key="user_track_count::BIGINT AS user_track_count",
    src="rep",
    cond="AND master_metadata_track_name IS NOT NULL AND user_track_count IS NOT NULL",
    group="1",
)


def skip_rate_by_platform_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip rate per operating-system token of the platform string."""
    r = labelled_log(spark, data_dir, F.col("platform").isNotNull()).withColumn("skipped", skipped())
    return rate_by(r, [platform_os(F.col("platform")).alias("platform_os")]).select(
        "platform_os", "plays", "skip_rate"
    )


SKIP_RATE_BY_PLATFORM_OS_SQL = STACKED_SQL + """
SELECT platform_os, count(*)::BIGINT AS plays,
       avg(CASE WHEN reason_end IN ('fwdbtn', 'unknown') THEN 1 ELSE 0 END) AS skip_rate
FROM (SELECT *, """ + PLATFORM_OS_SQL + """ AS platform_os FROM l WHERE NOT from_test)
WHERE platform_os IS NOT NULL GROUP BY 1
"""


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per listener: volume, labels, skip rate, active period, sessions, variety."""
    plays = stacked(spark, data_dir).select(
        "obs_id", "username", "ts", "reason_end", FROM_TEST, "master_metadata_track_name",
        "master_metadata_album_artist_name", "conn_country",
    )
    s = sessionize(plays).where(F.col("username").isNotNull())
    labelled = ~F.col(FROM_TEST)
    return s.groupBy("username").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.count(F.when(F.col(FROM_TEST), 1)).alias("n_test"),
        F.count(F.when(labelled & F.col("reason_end").isNotNull(), 1)).alias("n_labelled"),
        F.avg(F.when(labelled, ended_with(REPORT_SKIP_REASONS))).alias("skip_rate"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        # Session ids run 0..k without gaps, so the largest id counts the sessions.
        (F.max("session_id") + 1).alias("n_sessions"),
        F.countDistinct("master_metadata_track_name").alias("n_tracks"),
        F.countDistinct("master_metadata_album_artist_name").alias("n_artists"),
        F.countDistinct("conn_country").alias("n_countries"),
    )


USER_LISTENING_SUMMARY_SQL = STACKED_SQL + SESSIONS_SQL + """
SELECT username, count(*)::BIGINT AS n_plays, count(*) FILTER (WHERE from_test)::BIGINT AS n_test,
  count(*) FILTER (WHERE NOT from_test AND reason_end IS NOT NULL)::BIGINT AS n_labelled,
  avg(CASE WHEN reason_end IN ('fwdbtn', 'unknown') THEN 1 ELSE 0 END) FILTER (WHERE NOT from_test) AS skip_rate,
  min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT session_id)::BIGINT AS n_sessions,
  count(DISTINCT master_metadata_track_name)::BIGINT AS n_tracks,
  count(DISTINCT master_metadata_album_artist_name)::BIGINT AS n_artists,
  count(DISTINCT conn_country)::BIGINT AS n_countries
FROM sess WHERE username IS NOT NULL GROUP BY 1
"""


def content_kind() -> "F.Column":
    """music, episode, audiobook or none, by which item the play carries (first that applies)."""
    return (
        F.when(F.col("spotify_track_uri").isNotNull(), F.lit("music"))
        .when(F.col("spotify_episode_uri").isNotNull(), F.lit("episode"))
        .when(F.col("audiobook_title").isNotNull(), F.lit("audiobook"))
        .otherwise(F.lit("none"))
    )


def content_mix_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each listener's plays split between music, episodes, audiobooks and no item."""
    plays = play_log(spark, data_dir, where=F.col("username").isNotNull()).withColumn("_kind", content_kind())
    kinds = ["music", "episode", "audiobook", "none"]
    out = plays.groupBy("username").agg(
        *[F.count(F.when(F.col("_kind") == k, 1)).alias(f"n_{k}") for k in kinds],
        F.count(F.lit(1)).alias("_n"),
    )
    return out.withColumn("share_music", F.col("n_music") / F.col("_n")).drop("_n")


CONTENT_MIX_BY_USER_SQL = STACKED_SQL + """
, k AS (
  SELECT username, CASE WHEN spotify_track_uri IS NOT NULL THEN 'music'
                        WHEN spotify_episode_uri IS NOT NULL THEN 'episode'
                        WHEN audiobook_title IS NOT NULL THEN 'audiobook' ELSE 'none' END AS kind
  FROM l WHERE username IS NOT NULL
)
SELECT username, count(*) FILTER (WHERE kind = 'music')::BIGINT AS n_music,
  count(*) FILTER (WHERE kind = 'episode')::BIGINT AS n_episode,
  count(*) FILTER (WHERE kind = 'audiobook')::BIGINT AS n_audiobook,
  count(*) FILTER (WHERE kind = 'none')::BIGINT AS n_none,
  count(*) FILTER (WHERE kind = 'music') / count(*) AS share_music
FROM k GROUP BY 1
"""


def daily_listening_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: plays, active listeners, labelled plays and forward skips."""
    plays = stacked(spark, data_dir)
    return plays.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.countDistinct("username").alias("n_users"),
        F.count(F.when(~F.col(FROM_TEST) & F.col("reason_end").isNotNull(), 1)).alias("n_labelled"),
        F.count(F.when(F.col("reason_end") == "fwdbtn", 1)).alias("n_fwd"),
    )


DAILY_LISTENING_TOTALS_SQL = STACKED_SQL + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*)::BIGINT AS n_plays,
  count(DISTINCT username)::BIGINT AS n_users,
  count(*) FILTER (WHERE NOT from_test AND reason_end IS NOT NULL)::BIGINT AS n_labelled,
  count(*) FILTER (WHERE reason_end = 'fwdbtn')::BIGINT AS n_fwd
FROM l GROUP BY 1
"""


def skip_rate_by_content_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip rate of labelled plays by what was played: music, episode, audiobook or no item."""
    r = labelled_log(spark, data_dir).withColumn("skipped", skipped()).withColumn("kind", content_kind())
    return rate_by(r, ["kind"]).select("kind", "plays", "skip_rate")


SKIP_RATE_BY_CONTENT_KIND_SQL = STACKED_SQL + """
SELECT CASE WHEN spotify_track_uri IS NOT NULL THEN 'music'
            WHEN spotify_episode_uri IS NOT NULL THEN 'episode'
            WHEN audiobook_title IS NOT NULL THEN 'audiobook' ELSE 'none' END AS kind,
       count(*)::BIGINT AS plays,
       avg(CASE WHEN reason_end IN ('fwdbtn', 'unknown') THEN 1 ELSE 0 END) AS skip_rate
FROM l WHERE NOT from_test GROUP BY 1
"""


def skip_rate_by_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip rate of labelled plays by the number of plays in their session (sessions over both logs)."""
    plays = stacked(spark, data_dir).select("obs_id", "username", "ts", "reason_end", FROM_TEST)
    s = _labelled_rows(sessionize(plays))
    return rate_by(s, ["session_len"]).select("session_len", "plays", "skip_rate")


SKIP_RATE_BY_SESSION_LENGTH_SQL = STACKED_SQL + SESSIONS_SQL + LABELLED_RATES_SQL.format(
    key="session_len::BIGINT AS session_len", src="sess", cond="AND session_len IS NOT NULL", group="1"
)


def listener_churn_gaps(spark: SparkSession, data_dir: str, long_gap_days: int = 7) -> DataFrame:
    """Per listener: plays, the longest gap between consecutive plays and the gaps over ``long_gap_days``.

    Long gaps separate returning listeners from lapsed ones. Gaps come from the
    session features (time since the listener's previous play, both logs).
    """
    plays = stacked(spark, data_dir).select("obs_id", "username", "ts")
    s = sessionize(plays).where(F.col("username").isNotNull())
    return s.groupBy("username").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.max("ts_diff").alias("longest_gap_s"),
        F.count_if(F.col("ts_diff") > long_gap_days * 86_400).alias("n_long_gaps"),
    )


LISTENER_CHURN_GAPS_SQL = STACKED_SQL + SESSIONS_SQL + """
SELECT username, count(*)::BIGINT AS n_plays, max(ts_diff)::DOUBLE AS longest_gap_s,
       count(*) FILTER (WHERE ts_diff > 7 * 86400)::BIGINT AS n_long_gaps
FROM sess WHERE username IS NOT NULL GROUP BY 1
"""


def skip_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listening session: plays and the longest run of consecutive forward skips.

    A run of forward-button endings inside one session is a stronger sign of
    frustration than the skip rate. Sessions span both logs (unlabelled plays
    break a run). Runs are gaps-and-islands over the listener's play order:
    consecutive forward skips share ``earlier plays - earlier forward skips``.
    Both counts come from the bucketed prior-count operator, so neither a
    heavy listener nor a very long session lands in one task.
    """
    plays = stacked(spark, data_dir).select("obs_id", "username", "ts", "reason_end")
    flagged = plays.withColumn(
        "fwd_flag", F.when(F.col("reason_end") == "fwdbtn", "1").otherwise("0")
    ).withColumn("any_play", F.lit(""))
    s = prior_counts(sessionize(flagged), {"plays_before": "any_play", "same_flag_before": "fwd_flag"})
    s = s.where(F.col("username").isNotNull())
    runs = (
        s.where(F.col("fwd_flag") == "1")
        .groupBy("username", "session_id", (F.col("plays_before") - F.col("same_flag_before")).alias("_island"))
        .agg(F.count(F.lit(1)).alias("_run"))
        .groupBy("username", "session_id")
        .agg(F.max("_run").alias("longest_fwd_streak"))
    )
    sessions = s.groupBy("username", "session_id").agg(F.count(F.lit(1)).alias("n_plays"))
    out = sessions.join(runs, ["username", "session_id"], "left")
    return out.select(
        "username",
        "session_id",
        "n_plays",
        F.coalesce("longest_fwd_streak", F.lit(0)).cast("long").alias("longest_fwd_streak"),
    )


SKIP_STREAKS_SQL = STACKED_SQL + SESSIONS_SQL + """
, f AS (
  SELECT username, session_id, session_pos, CASE WHEN reason_end = 'fwdbtn' THEN 1 ELSE 0 END AS fwd,
         session_pos - sum(CASE WHEN reason_end = 'fwdbtn' THEN 1 ELSE 0 END)
           OVER (PARTITION BY username, session_id ORDER BY ts, obs_id ROWS UNBOUNDED PRECEDING) AS island
  FROM sess WHERE username IS NOT NULL
)
, r AS (SELECT username, session_id, island, count(*) AS run FROM f WHERE fwd = 1 GROUP BY 1, 2, 3)
SELECT s.username, s.session_id::BIGINT AS session_id, s.n_plays, coalesce(max(r.run), 0)::BIGINT AS longest_fwd_streak
FROM (SELECT username, session_id, count(*)::BIGINT AS n_plays FROM f GROUP BY 1, 2) s
LEFT JOIN r ON r.username = s.username AND r.session_id = s.session_id
GROUP BY s.username, s.session_id, s.n_plays
"""


def listener_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners grouped by the UTC month of their first play, and how many are active in each later month.

    Both logs count as activity. Activity is first reduced to one row per
    (listener, month), so the work after that scales with listeners, not plays.
    """
    plays = stacked(spark, data_dir).where(F.col("username").isNotNull())
    active = plays.select("username", F.trunc(F.to_date("ts"), "month").alias("month")).distinct()
    first = active.groupBy("username").agg(F.min("month").alias("cohort_month"))
    joined = active.join(first, "username")
    offset = F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    counts = joined.groupBy("cohort_month", offset).agg(F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = counts.join(sizes, "cohort_month")
    return out.select(
        "cohort_month", "month_offset", "active", "cohort_size", (F.col("active") / F.col("cohort_size")).alias("share")
    )


LISTENER_COHORT_RETENTION_SQL = STACKED_SQL + """
, a AS (SELECT DISTINCT username, date_trunc('month', CAST(timezone('UTC', ts) AS DATE))::DATE AS month
        FROM l WHERE username IS NOT NULL)
, f AS (SELECT username, min(month) AS cohort_month FROM a GROUP BY 1)
, s AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month, datediff('month', f.cohort_month, a.month)::INT AS month_offset, count(*)::BIGINT AS active,
       s.cohort_size, count(*) / s.cohort_size AS share
FROM a JOIN f ON a.username = f.username JOIN s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, month_offset, s.cohort_size
"""
