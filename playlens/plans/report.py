"""Exploratory skip report over the labelled play log.

A play counts as skipped when it ended with the forward button or for an
unknown reason. Each job reads the labelled log (one row per obs_id) and
returns one small result table; together they are the data behind the
report's charts: label balance, skip rate by artist, hour, shuffle mode,
listener and platform, and the most frequent platforms.

Every job has an equivalent SQL statement (constants ending in ``_SQL``) over
views named after the stored tables; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.labels import skipped
from playlens.operators.joins import join_small
from playlens.operators.rates import rate_by, share_of_rows, top_k
from playlens.sources.tables import labelled_log

# SQL prelude shared by the report statements: the labelled log, one row per
# obs_id (repeated export rows are identical), with the report's skip label.
LABELLED_SQL = """
WITH r AS (
  SELECT *, CASE WHEN reason_end IN ('fwdbtn', 'unknown') THEN 1 ELSE 0 END AS skipped
  FROM (SELECT DISTINCT * FROM plays)
)
"""


def labelled_with_skips(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """The labelled log with the report's ``skipped`` column.

    With ``key``, rows whose key is null are dropped before deduplication (a
    grouped report leaves them out anyway), which shrinks the shuffle.
    """
    where = None if key is None else F.col(key).isNotNull()
    return labelled_log(spark, data_dir, where).withColumn("skipped", skipped())


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled plays that were skipped (1) and not skipped (0)."""
    r = labelled_with_skips(spark, data_dir)
    out = share_of_rows(r.select("skipped"), "skipped")
    return out.select(F.col("skipped").cast("int"), F.col("n").cast("bigint"), "share")


LABEL_DISTRIBUTION_SQL = LABELLED_SQL + """
SELECT skipped::INT AS skipped, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share
FROM r GROUP BY skipped
"""


def reason_end_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of every end reason, a missing reason being one more value."""
    r = labelled_log(spark, data_dir).select("reason_end")
    return share_of_rows(r, "reason_end").select("reason_end", F.col("n").cast("bigint"), "share")


REASON_END_BREAKDOWN_SQL = LABELLED_SQL + """
SELECT reason_end, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share
FROM r GROUP BY reason_end
"""


def skip_rate_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and skip rate of every artist."""
    r = labelled_with_skips(spark, data_dir, "master_metadata_album_artist_name")
    out = rate_by(r, ["master_metadata_album_artist_name"])
    return out.select(F.col("master_metadata_album_artist_name").alias("artist"), "plays", "skip_rate")


SKIP_RATE_BY_ARTIST_SQL = LABELLED_SQL + """
SELECT master_metadata_album_artist_name AS artist, count(*)::BIGINT AS plays, avg(skipped) AS skip_rate
FROM r WHERE master_metadata_album_artist_name IS NOT NULL GROUP BY 1
"""


def top_skipped_artists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` artists with the highest skip rate (no minimum play count), ties by name."""
    rates = skip_rate_by_artist(spark, data_dir)
    best = top_k(rates, k, [F.col("skip_rate").desc(), F.col("artist").asc()])
    return best.select("rank", "artist", "skip_rate", "plays")


TOP_SKIPPED_ARTISTS_SQL = LABELLED_SQL + """
, a AS (
  SELECT master_metadata_album_artist_name AS artist, avg(skipped) AS skip_rate, count(*)::BIGINT AS plays
  FROM r WHERE master_metadata_album_artist_name IS NOT NULL GROUP BY 1
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY skip_rate DESC, artist)::INT AS rank, artist, skip_rate, plays FROM a
) WHERE rank <= 10
"""


def skip_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip rate per hour of the raw UTC play time."""
    r = labelled_with_skips(spark, data_dir)
    return rate_by(r, [F.hour("ts").alias("hour")]).select(F.col("hour").cast("int"), "plays", "skip_rate")


SKIP_RATE_BY_HOUR_SQL = LABELLED_SQL + """
SELECT hour(timezone('UTC', ts))::INT AS hour, count(*)::BIGINT AS plays, avg(skipped) AS skip_rate
FROM r GROUP BY 1
"""


def skip_rate_by_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip rate with shuffle on and off; plays with an unknown shuffle mode are left out."""
    r = labelled_with_skips(spark, data_dir, "shuffle")
    return rate_by(r, ["shuffle"]).select("shuffle", "plays", "skip_rate")


SKIP_RATE_BY_SHUFFLE_SQL = LABELLED_SQL + """
SELECT shuffle, count(*)::BIGINT AS plays, avg(skipped) AS skip_rate
FROM r WHERE shuffle IS NOT NULL GROUP BY 1
"""


def skip_rate_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and skip rate of every listener."""
    r = labelled_with_skips(spark, data_dir, "username")
    return rate_by(r, ["username"]).select("username", "plays", "skip_rate")


SKIP_RATE_BY_USER_SQL = LABELLED_SQL + """
SELECT username, count(*)::BIGINT AS plays, avg(skipped) AS skip_rate
FROM r WHERE username IS NOT NULL GROUP BY 1
"""


def platform_counts(r: DataFrame) -> DataFrame:
    """Rows per exact platform string; null and empty strings are left out."""
    kept = r.where(F.col("platform").isNotNull() & (F.col("platform") != ""))
    return kept.groupBy("platform").agg(F.count(F.lit(1)).alias("plays"))


def top_platforms(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent raw platform strings, ties by string."""
    counts = platform_counts(labelled_log(spark, data_dir, F.col("platform").isNotNull()))
    best = top_k(counts, k, [F.col("plays").desc(), F.col("platform").asc()])
    return best.select("rank", "platform", "plays")


TOP_PLATFORMS_SQL = LABELLED_SQL + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, platform)::INT AS rank, platform, count(*)::BIGINT AS plays
  FROM r WHERE platform IS NOT NULL AND platform <> '' GROUP BY platform
) WHERE rank <= 5
"""


def skip_rate_by_hour_platform(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Skip rate per UTC hour for each of the ``k`` most frequent platform strings.

    The top platforms are at most ``k`` rows, so the semi join broadcasts them.
    """
    r = labelled_with_skips(spark, data_dir, "platform")
    best = top_k(platform_counts(r), k, [F.col("plays").desc(), F.col("platform").asc()]).select("platform")
    kept = join_small(r, best, "platform", how="left_semi", max_rows=k)
    out = rate_by(kept, ["platform", F.hour("ts").alias("hour")])
    return out.select("platform", F.col("hour").cast("int"), "plays", "skip_rate")


SKIP_RATE_BY_HOUR_PLATFORM_SQL = LABELLED_SQL + """
, top AS (
  SELECT platform FROM (
    SELECT platform, row_number() OVER (ORDER BY count(*) DESC, platform) AS rk
    FROM r WHERE platform IS NOT NULL AND platform <> '' GROUP BY platform
  ) WHERE rk <= 5
)
SELECT platform, hour(timezone('UTC', ts))::INT AS hour, count(*)::BIGINT AS plays, avg(skipped) AS skip_rate
FROM r WHERE platform IN (SELECT platform FROM top) GROUP BY 1, 2
"""


def skip_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, distinct listeners and skip rate per connection country."""
    r = labelled_with_skips(spark, data_dir, "conn_country")
    out = rate_by(r, ["conn_country"], extra=[F.countDistinct("username").alias("listeners")])
    return out.select("conn_country", "plays", "listeners", "skip_rate")


SKIP_RATE_BY_COUNTRY_SQL = LABELLED_SQL + """
SELECT conn_country, count(*)::BIGINT AS plays, count(DISTINCT username)::BIGINT AS listeners, avg(skipped) AS skip_rate
FROM r WHERE conn_country IS NOT NULL GROUP BY 1
"""


def skip_rate_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per track URI: plays, listeners, skip rate and the smallest title seen with it.

    Keying on the URI keeps apart songs that share a title.
    """
    r = labelled_with_skips(spark, data_dir, "spotify_track_uri")
    out = rate_by(
        r,
        ["spotify_track_uri"],
        extra=[
            F.countDistinct("username").alias("listeners"),
            F.min("master_metadata_track_name").alias("track_name"),
        ],
    )
    return out.select("spotify_track_uri", "track_name", "plays", "listeners", "skip_rate")


SKIP_RATE_BY_TRACK_SQL = LABELLED_SQL + """
SELECT spotify_track_uri, min(master_metadata_track_name) AS track_name, count(*)::BIGINT AS plays,
       count(DISTINCT username)::BIGINT AS listeners, avg(skipped) AS skip_rate
FROM r WHERE spotify_track_uri IS NOT NULL GROUP BY 1
"""


def skip_rate_by_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per podcast show: plays, listeners, distinct episodes and skip rate."""
    r = labelled_with_skips(spark, data_dir, "episode_show_name")
    out = rate_by(
        r,
        ["episode_show_name"],
        extra=[
            F.countDistinct("username").alias("listeners"),
            F.countDistinct("episode_name").alias("episodes"),
        ],
    )
    return out.select(F.col("episode_show_name").alias("show"), "plays", "listeners", "episodes", "skip_rate")


SKIP_RATE_BY_SHOW_SQL = LABELLED_SQL + """
SELECT episode_show_name AS show, count(*)::BIGINT AS plays, count(DISTINCT username)::BIGINT AS listeners,
       count(DISTINCT episode_name)::BIGINT AS episodes, avg(skipped) AS skip_rate
FROM r WHERE episode_show_name IS NOT NULL GROUP BY 1
"""


def skip_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploratory report as one long table: ``section, item, plays, value``.

    Sections: label balance (share per label), the ten most skipped artists,
    skip rate by UTC hour, by shuffle mode and by hour for the top platforms,
    the listener skip-rate histogram (listeners per bin) and the Cramér's V
    matrix of the categorical play variables. All sections run as one plan, so
    Spark reads and deduplicates the log once and shares it.
    """
    from playlens.plans.association import categorical_association_matrix
    from playlens.plans.distribution import user_skip_rate_histogram

    def section(name: str, df: DataFrame, item, plays, value) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"),
            item.cast("string").alias("item"),
            plays.cast("long").alias("plays"),
            value.cast("double").alias("value"),
        )

    parts = [
        section("label_distribution", label_distribution(spark, data_dir), F.col("skipped"), F.col("n"), F.col("share")),
        section(
            "top_skipped_artists", top_skipped_artists(spark, data_dir),
            F.concat_ws(". ", F.col("rank").cast("string"), F.col("artist")), F.col("plays"), F.col("skip_rate"),
        ),
        section("skip_rate_by_hour", skip_rate_by_hour(spark, data_dir), F.col("hour"), F.col("plays"), F.col("skip_rate")),
        section(
            "skip_rate_by_shuffle", skip_rate_by_shuffle(spark, data_dir), F.col("shuffle"), F.col("plays"),
            F.col("skip_rate"),
        ),
        section(
            "skip_rate_by_hour_platform", skip_rate_by_hour_platform(spark, data_dir),
            F.concat_ws(" @ ", F.col("platform"), F.col("hour").cast("string")), F.col("plays"), F.col("skip_rate"),
        ),
        section(
            "user_skip_rate_histogram", user_skip_rate_histogram(spark, data_dir),
            F.format_string("[%.4f, %.4f)", F.col("lower"), F.col("upper")), F.col("n_users"), F.col("bin"),
        ),
        section(
            "categorical_association", categorical_association_matrix(spark, data_dir),
            F.concat_ws(" x ", F.col("col_a"), F.col("col_b")), F.lit(None), F.col("v"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def artist_skip_lift(spark: SparkSession, data_dir: str, min_plays: int = 20) -> DataFrame:
    """Artists with at least ``min_plays`` plays: skip rate, lift over the overall rate and its z-score.

    ``z = (rate - overall) / sqrt(overall * (1 - overall) / plays)``, so small
    artists need a larger lift to stand out; null when the overall rate is 0 or 1.
    """
    r = labelled_with_skips(spark, data_dir)
    overall = r.agg(F.avg("skipped")).first()[0]
    rates = rate_by(r.where(F.col("master_metadata_album_artist_name").isNotNull()), ["master_metadata_album_artist_name"])
    kept = rates.where(F.col("plays") >= min_plays)
    se = F.sqrt(F.lit(overall * (1 - overall)) / F.col("plays")) if overall is not None else F.lit(None)
    lift = F.col("skip_rate") - F.lit(overall)
    return kept.select(
        F.col("master_metadata_album_artist_name").alias("artist"),
        "plays",
        "skip_rate",
        lift.alias("lift"),
        F.when(se > 0, lift / se).cast("double").alias("z"),
    )


ARTIST_SKIP_LIFT_SQL = LABELLED_SQL + """
, o AS (SELECT avg(skipped) AS p FROM r)
, a AS (SELECT master_metadata_album_artist_name AS artist, count(*)::BIGINT AS plays, avg(skipped) AS skip_rate
        FROM r WHERE master_metadata_album_artist_name IS NOT NULL GROUP BY 1)
SELECT artist, plays, skip_rate, skip_rate - o.p AS lift,
       CASE WHEN o.p * (1 - o.p) > 0 THEN (skip_rate - o.p) / sqrt(o.p * (1 - o.p) / plays) END AS z
FROM a, o WHERE plays >= 20
"""


def shuffle_effect_by_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener with labelled plays in both shuffle modes: skip rate with and without shuffle.

    Shows whether shuffle raises skipping for most listeners or only for a few
    heavy ones (the pooled rate by shuffle mode cannot tell these apart).
    """
    keep = F.col("username").isNotNull() & F.col("shuffle").isNotNull()
    r = labelled_log(spark, data_dir, keep).withColumn("skipped", skipped())
    on = F.col("shuffle")
    per_user = r.groupBy("username").agg(
        F.count_if(on).alias("plays_shuffle"),
        F.count_if(~on).alias("plays_ordered"),
        F.avg(F.when(on, F.col("skipped"))).alias("rate_shuffle"),
        F.avg(F.when(~on, F.col("skipped"))).alias("rate_ordered"),
    )
    both = per_user.where((F.col("plays_shuffle") > 0) & (F.col("plays_ordered") > 0))
    return both.withColumn("difference", F.col("rate_shuffle") - F.col("rate_ordered"))


SHUFFLE_EFFECT_BY_LISTENER_SQL = LABELLED_SQL + """
SELECT * FROM (
  SELECT username, count(*) FILTER (WHERE shuffle)::BIGINT AS plays_shuffle,
         count(*) FILTER (WHERE NOT shuffle)::BIGINT AS plays_ordered,
         avg(skipped) FILTER (WHERE shuffle) AS rate_shuffle,
         avg(skipped) FILTER (WHERE NOT shuffle) AS rate_ordered,
         avg(skipped) FILTER (WHERE shuffle) - avg(skipped) FILTER (WHERE NOT shuffle) AS difference
  FROM r WHERE username IS NOT NULL AND shuffle IS NOT NULL GROUP BY 1
) WHERE plays_shuffle > 0 AND plays_ordered > 0
"""
