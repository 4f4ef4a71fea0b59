"""Data-quality reports on the play export: repeated ids, rule checks and arrival lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.joins import join_small
from playlens.operators.ordering import running_total
from playlens.sources.tables import FROM_TEST, PLAY_COLUMNS, play_log, read_table, stack_play_logs

# Largest epoch-seconds magnitude accepted as an offline timestamp; larger
# values are milliseconds or garbage.
MAX_EPOCH_SECONDS = 9_223_372_036

# A set of repeated ids up to this size is broadcast when picking their rows.
MAX_BROADCAST_IDS = 5_000_000


def duplicate_play_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play ids carried by two or more rows, and whether those rows are identical.

    The repeated ids are found with a narrow count per id; only their rows are
    then compared in full.
    """
    rows = stack_play_logs(
        read_table(spark, data_dir, "plays"), read_table(spark, data_dir, "plays_test"), dedup=False
    ).select(*PLAY_COLUMNS, FROM_TEST)
    repeated = (
        rows.groupBy("obs_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max(F.col(FROM_TEST)).alias("in_test"))
        .where(F.col("n_rows") >= 2)
    )
    picked = join_small(rows, repeated.select("obs_id"), "obs_id", how="left_semi", max_rows=MAX_BROADCAST_IDS)
    whole = F.struct(*[F.col(c) for c in PLAY_COLUMNS])
    compared = picked.groupBy("obs_id").agg(F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
    out = repeated.join(compared, "obs_id")
    return out.select("obs_id", "n_rows", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"), "in_test")


DUPLICATE_PLAY_REPORT_SQL = """
WITH a AS (SELECT *, false AS ft FROM plays UNION ALL BY NAME SELECT *, true AS ft FROM plays_test)
SELECT obs_id, count(*)::BIGINT AS n_rows,
       count(DISTINCT (obs_id, ts, offline_timestamp, username, platform, conn_country, ip_addr,
         master_metadata_track_name, master_metadata_album_artist_name, master_metadata_album_album_name,
         spotify_track_uri, episode_name, episode_show_name, spotify_episode_uri, audiobook_title, audiobook_uri,
         audiobook_chapter_uri, audiobook_chapter_title, shuffle, offline, incognito_mode, reason_end)) = 1 AS identical,
       bool_or(ft) AS in_test
FROM a GROUP BY obs_id HAVING count(*) >= 2
"""


def validate_plays(plays: DataFrame, plays_test: DataFrame) -> DataFrame:
    """One verdict per (source, obs_id): reasons in rule order and whether the play is accepted.

    Rules: 'repeated' (the id has several rows in its source), 'no_user'
    (missing or blank listener), 'bad_offline_timestamp' (magnitude above the
    epoch-seconds bound, e.g. milliseconds) and 'unlabelled' (a labelled-file
    row without an end reason). Only 'repeated' still allows the play in.
    """
    labelled = plays.select(F.lit("plays").alias("source"), "obs_id", "username", "offline_timestamp", "reason_end")
    unlabelled = plays_test.select(
        F.lit("plays_test").alias("source"), "obs_id", "username", "offline_timestamp",
        F.lit(None).cast("string").alias("reason_end"),
    )
    rows = labelled.unionByName(unlabelled)
    no_user = F.col("username").isNull() | F.col("username").rlike(r"(?U)^\s*$")
    bad_ts = F.col("offline_timestamp").isNotNull() & (F.abs(F.col("offline_timestamp")) > MAX_EPOCH_SECONDS)
    unl = (F.col("source") == "plays") & F.col("reason_end").isNull()
    per_id = rows.groupBy("source", "obs_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(no_user).alias("_no_user"),
        F.max(bad_ts).alias("_bad_ts"),
        F.max(unl).alias("_unlabelled"),
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("n_rows") > 1, F.lit("repeated")),
            F.when(F.col("_no_user"), F.lit("no_user")),
            F.when(F.col("_bad_ts"), F.lit("bad_offline_timestamp")),
            F.when(F.col("_unlabelled"), F.lit("unlabelled")),
        )
    )
    accepted = ~(F.col("_no_user") | F.col("_bad_ts") | F.col("_unlabelled"))
    return per_id.select("source", "obs_id", "n_rows", reasons.alias("reasons"), accepted.alias("accepted"))


def play_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule verdicts for every play id of both logs."""
    return validate_plays(read_table(spark, data_dir, "plays"), read_table(spark, data_dir, "plays_test"))


def write_validated(plays: DataFrame, plays_test: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write one row per accepted play to ``clean_path`` and rejected plays with reasons to ``quarantine_path``.

    Repeated rows of an accepted id are written once. Both paths must not exist
    yet; the job never replaces data it did not write.
    """
    verdicts = validate_plays(plays, plays_test)
    stacked = stack_play_logs(plays, plays_test, dedup=False).withColumn(
        "source", F.when(F.col(FROM_TEST), F.lit("plays_test")).otherwise(F.lit("plays"))
    )
    ok = verdicts.where("accepted").select("source", "obs_id")
    clean = stacked.join(ok, ["source", "obs_id"], "left_semi").dropDuplicates(["source", "obs_id"])
    clean.drop(FROM_TEST).write.mode("errorifexists").parquet(clean_path)
    bad = verdicts.where(~F.col("accepted")).select("source", "obs_id", "reasons")
    rejected = stacked.dropDuplicates(["source", "obs_id"]).join(bad, ["source", "obs_id"])
    rejected.drop(FROM_TEST).write.mode("errorifexists").parquet(quarantine_path)


PLAY_LOG_VALIDATION_SQL = """
WITH a AS (SELECT 'plays' AS source, obs_id, username, offline_timestamp, reason_end FROM plays
           UNION ALL SELECT 'plays_test', obs_id, username, offline_timestamp, NULL FROM plays_test),
g AS (
  SELECT source, obs_id, count(*)::BIGINT AS n_rows,
         bool_or(username IS NULL OR trim(username) = '') AS no_user,
         bool_or(offline_timestamp IS NOT NULL AND abs(offline_timestamp) > 9223372036) AS bad_ts,
         bool_or(source = 'plays' AND reason_end IS NULL) AS unl
  FROM a GROUP BY 1, 2
)
SELECT source, obs_id, n_rows,
       list_filter([CASE WHEN n_rows > 1 THEN 'repeated' END, CASE WHEN no_user THEN 'no_user' END,
                    CASE WHEN bad_ts THEN 'bad_offline_timestamp' END, CASE WHEN unl THEN 'unlabelled' END],
                   lambda x: x IS NOT NULL) AS reasons,
       NOT (no_user OR bad_ts OR unl) AS accepted
FROM g
"""

# Lateness buckets, in order: name and inclusive upper bound in seconds.
LATENESS_BUCKETS = [("0", 0), ("le_1m", 60), ("le_1h", 3600), ("le_1d", 86_400), ("gt_1d", None)]


def lateness_seconds(plays: DataFrame, id_col: str = "obs_id", ts_col: str = "ts") -> DataFrame:
    """Add ``lateness_s``: how far (whole seconds) a row's time lies before the latest earlier-arrived time.

    Arrival order is ``id_col``. The running maximum over that global order is
    a bucketed prefix maximum, so no task holds all rows.
    """
    # The running maximum reads its input several times; write the narrow input once.
    plays = plays.select(id_col, ts_col).checkpoint()
    rm = running_total(
        plays,
        [F.col(id_col)],
        {"_prev_max_us": F.unix_micros(F.col(ts_col))},
        inclusive=False,
        how="max",
    )
    late_us = F.col("_prev_max_us") - F.unix_micros(F.col(ts_col))
    lateness = F.when(late_us > 0, F.floor(late_us / F.lit(1_000_000))).otherwise(F.lit(0)).cast("long")
    return rm.withColumn("lateness_s", F.coalesce(lateness, F.lit(0).cast("long"))).drop("_prev_max_us")


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many plays arrive how late, in five buckets, with the largest lateness in each."""
    plays = play_log(spark, data_dir).select("obs_id", "ts")
    late = lateness_seconds(plays)
    lat = F.col("lateness_s")
    aggs = []
    lower = None
    for name, upper in LATENESS_BUCKETS:
        if upper == 0:
            cond = lat == 0
        elif upper is None:
            cond = lat > lower
        else:
            cond = (lat > lower) & (lat <= upper)
        aggs += [F.count_if(cond).alias(f"n_{name}"), F.max(F.when(cond, lat)).alias(f"m_{name}")]
        lower = upper
    totals = late.agg(*aggs)
    stacked = F.stack(
        F.lit(len(LATENESS_BUCKETS)),
        *[x for name, _ in LATENESS_BUCKETS for x in (F.lit(name), F.col(f"n_{name}"), F.col(f"m_{name}"))],
    ).alias("bucket", "n_rows", "max_lateness_s")
    return totals.select(stacked)


ARRIVAL_LATENESS_PROFILE_SQL = """
WITH l AS (SELECT obs_id, ts FROM (SELECT DISTINCT * FROM plays) UNION ALL SELECT obs_id, ts FROM plays_test),
m AS (SELECT obs_id, ts, max(epoch_us(ts)) OVER (ORDER BY obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM l),
x AS (SELECT CASE WHEN pm - epoch_us(ts) > 0 THEN floor((pm - epoch_us(ts)) / 1000000) ELSE 0 END::BIGINT AS s FROM m),
b AS (SELECT CASE WHEN s = 0 THEN '0' WHEN s <= 60 THEN 'le_1m' WHEN s <= 3600 THEN 'le_1h'
                  WHEN s <= 86400 THEN 'le_1d' ELSE 'gt_1d' END AS bucket, s FROM x)
SELECT k.bucket, count(b.s)::BIGINT AS n_rows, max(b.s)::BIGINT AS max_lateness_s
FROM (VALUES ('0'), ('le_1m'), ('le_1h'), ('le_1d'), ('gt_1d')) k(bucket) LEFT JOIN b ON b.bucket = k.bucket
GROUP BY k.bucket
"""
