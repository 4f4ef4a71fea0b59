"""Which artists are played together: similarity by shared listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.operators.joins import join_small
from playlens.operators.sessions import sessionize
from playlens.plans.listening import SESSIONS_SQL, STACKED_SQL
from playlens.session import stored
from playlens.sources.tables import play_log

ARTIST = "master_metadata_album_artist_name"
MIN_SHARED_SESSIONS = 2
MOST_SIMILAR = 10
# Artists of one session that are paired in one group of rows.
ARTISTS_PER_BLOCK = 500
MAX_BROADCAST_ROWS = 1_000_000
# At most so many sessions, with more artists than this, are compared without pairing their artists.
LONG_SESSIONS = 5
LONG_SESSION_ARTISTS = 5_000


def shared_sessions(members: DataFrame, session: list[str], item: str, per_block: int = ARTISTS_PER_BLOCK) -> DataFrame:
    """``item``, ``other`` and the sessions they share, for items that meet (``item < other``).

    ``members`` holds distinct (session, item) rows. Only items of one session are paired. The
    items of a long session are dealt into blocks, and each pair of blocks is a join key of
    its own, so the pairs of one session are spread over the cluster; counts are combined
    before they are shuffled.
    """
    sizes = members.groupBy(*session).count().where(F.col("count") > per_block)
    long_sessions = sizes.select(*session, F.ceil(F.col("count") / per_block).alias("_blocks"))
    placed = join_small(members, long_sessions, session, max_rows=MAX_BROADCAST_ROWS)
    blocks = F.coalesce("_blocks", F.lit(1))
    own, every = F.pmod(F.xxhash64(item), blocks), F.explode(F.sequence(F.lit(0), blocks - 1))
    first = placed.select(*session, item, own.alias("_row"), every.alias("_column"))
    second = placed.select(*session, F.col(item).alias("other"), every.alias("_row"), own.alias("_column"))
    met = first.join(second, [*session, "_row", "_column"]).where(F.col(item) < F.col("other"))
    return met.groupBy(item, "other").agg(F.count(F.lit(1)).alias("shared_sessions"))


def long_session_pairs(totals: DataFrame) -> DataFrame:
    """Pairs of artists that may be most similar by long sessions alone.

    Of the artists with the same long sessions, those with the fewest sessions are the most
    similar to any given one (ties by name). So the first ones, and one more in case an artist
    is among them, stand for all: nobody behind them can be one of an artist's most similar.
    """
    often = totals.where(F.size("long") >= MIN_SHARED_SESSIONS)
    place = F.row_number().over(Window.partitionBy("long").orderBy("sessions", "artist"))
    first = often.withColumn("_place", place).where(F.col("_place") <= MOST_SIMILAR + 1)
    first = first.select(F.col("artist").alias("other"), F.col("long").alias("other_long"))
    # At most eleven rows for each combination of a few sessions.
    met = often.join(F.broadcast(first), F.size(F.array_intersect("long", "other_long")) >= MIN_SHARED_SESSIONS)
    met = met.where(F.col("artist") != F.col("other"))
    return met.select(F.least("artist", "other").alias("artist"), F.greatest("artist", "other").alias("other")).distinct()


def rank_similar_artists(
    plays: DataFrame, per_block: int = ARTISTS_PER_BLOCK, long_session: int = LONG_SESSION_ARTISTS
) -> DataFrame:
    """The ten artists most similar to each one, from a play log with one row per play.

    Similarity is the share of the sessions with either artist that have both. Someone who never
    stops playing has one session with nearly every artist. The few sessions with more than
    ``long_session`` artists are therefore kept as a list per artist: what they add to a pair is
    the length of the common part.
    """
    session = ["username", "session_id"]
    plays = stored(plays.select("obs_id", "ts", "username", F.col(ARTIST).alias("artist")))
    members = sessionize(plays).where(F.col("username").isNotNull() & F.col("artist").isNotNull())
    members = stored(members.select(*session, "artist").distinct())
    long = members.groupBy(*session).count().where(F.col("count") > long_session)
    long = long.orderBy(F.desc("count"), *session).limit(LONG_SESSIONS)
    long = stored(long.select(*session, F.struct(*session).alias("_long")))
    marked = members.join(F.broadcast(long), session, "left")
    totals = stored(
        marked.groupBy("artist").agg(F.count(F.lit(1)).alias("sessions"), F.sort_array(F.collect_list("_long")).alias("long"))
    )
    pairs = shared_sessions(marked.where(F.col("_long").isNull()).drop("_long"), session, "artist", per_block)
    found = long.count()
    if found >= MIN_SHARED_SESSIONS:
        pairs = pairs.unionByName(long_session_pairs(totals).withColumn("shared_sessions", F.lit(0)))
        pairs = pairs.groupBy("artist", "other").agg(F.sum("shared_sessions").alias("shared_sessions"))
    if not found:
        pairs = pairs.where(F.col("shared_sessions") >= MIN_SHARED_SESSIONS)
    others = totals.select(F.col("artist").alias("other"), F.col("sessions").alias("other_sessions"), F.col("long").alias("other_long"))
    pairs = join_small(pairs, totals, "artist", "inner", MAX_BROADCAST_ROWS)
    pairs = join_small(pairs, others, "other", "inner", MAX_BROADCAST_ROWS)
    shared = F.col("shared_sessions") + F.size(F.array_intersect("long", "other_long"))
    pairs = pairs.withColumn("shared_sessions", shared).where(F.col("shared_sessions") >= MIN_SHARED_SESSIONS)
    either = F.col("sessions") + F.col("other_sessions") - F.col("shared_sessions")
    # Both directions of each pair; the counts are not computed twice.
    sides = F.array(F.struct(F.col("artist"), F.col("other")), F.struct(F.col("other").alias("artist"), F.col("artist").alias("other")))
    both = pairs.select("shared_sessions", (F.col("shared_sessions") / either).alias("similarity"), F.inline(sides).alias("artist", "similar_artist"))
    best = Window.partitionBy("artist").orderBy(F.desc("similarity"), "similar_artist")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= MOST_SIMILAR)
    return ranked.select("artist", "rank", "similar_artist", "shared_sessions", "similarity")


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every artist, the ten artists most often played in the same sessions."""
    return rank_similar_artists(play_log(spark, data_dir))


SIMILAR_ARTISTS_SQL = f"""
{STACKED_SQL}{SESSIONS_SQL}
, m AS (SELECT DISTINCT username, session_id, {ARTIST} AS artist FROM sess
        WHERE username IS NOT NULL AND {ARTIST} IS NOT NULL)
, n AS (SELECT artist, count(*) AS sessions FROM m GROUP BY ALL)
, p AS (SELECT a.artist, b.artist AS similar_artist, count(*) AS shared_sessions
        FROM m a JOIN m b ON a.username = b.username AND a.session_id = b.session_id AND a.artist <> b.artist
        GROUP BY ALL HAVING count(*) >= 2)
, s AS (SELECT p.*, shared_sessions / (n.sessions + o.sessions - shared_sessions) AS similarity
        FROM p JOIN n ON n.artist = p.artist JOIN n o ON o.artist = p.similar_artist)
SELECT artist, rank, similar_artist, shared_sessions, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, similar_artist)::INT AS rank FROM s)
WHERE rank <= 10
"""
