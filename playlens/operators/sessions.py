"""Listening sessions and per-listener play order, without one task per listener.

Plays of a listener are ordered by ``(ts, obs_id)``. A play opens a new session
when it comes more than ``gap_seconds`` after the listener's previous play.

A plain ``Window.partitionBy(user)`` would put every play of a listener in one
task, and one listener may hold a large share of the log. Instead each
listener's timeline is cut into time buckets (a day by default): the windows run
per ``(user, bucket)``, and a small summary with one row per ``(user, bucket)``
(first and last time, row count, openings inside the bucket) carries what a
bucket needs from the ones before and after it: the last time of the previous
bucket, the sessions opened so far, and where the current session started and
the next one starts. The summary is joined back on ``(user, bucket)``, the key
the plays are already partitioned by, so the plays are shuffled once.

Most listeners have few plays, though, and need no buckets. With ``bucket_seconds=None`` a
timeline stays whole: all windows then work on rows dealt by listener, so one shuffle serves
sessions and repeat counts alike. :func:`long_timelines` tells who has too many plays for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_SECONDS = 1800
DEFAULT_BUCKET_SECONDS = 86_400

# A listener with more plays than this is not left to one task.
WHOLE_TIMELINE_PLAYS = 100_000

_UNB = Window.unboundedPreceding


def long_timelines(df: DataFrame, user_col: str = "username", most: int = WHOLE_TIMELINE_PLAYS) -> DataFrame:
    """The listeners with more than ``most`` plays."""
    return df.where(F.col(user_col).isNotNull()).groupBy(user_col).count().where(F.col("count") > most).select(user_col)


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Bucket number of a timestamp; monotone in time, so bucket order follows play order.

    The bucket is never null (a missing time falls in bucket 0), so joins on it
    add no inferred null filter to either side.
    """
    return F.coalesce(F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long"), F.lit(0))


def null_safe_key(df: DataFrame, col: str, prefix: str) -> tuple[DataFrame, list[str]]:
    """Two plain columns that group nulls together: the value (or '') and an is-null flag.

    Windows, aggregations and joins on these columns all hash the same
    expressions, so a join back onto the windowed rows reuses their partitioning
    instead of shuffling them again (a null-safe join condition would not).
    """
    value, flag = f"{prefix}_k", f"{prefix}_n"
    out = df.withColumn(value, F.coalesce(F.col(col).cast("string"), F.lit(""))).withColumn(
        flag, F.col(col).isNull()
    )
    return out, [value, flag]


def sessionize(
    df: DataFrame,
    user_col: str = "username",
    ts_col: str = "ts",
    id_col: str = "obs_id",
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``ts_diff``, ``session_id``, ``session_pos`` and ``session_len``.

    ``ts_diff`` is the seconds since the listener's previous play (0 for the
    first). A play opens a session when ``ts_diff > gap_seconds`` (an exact gap
    stays in the session). ``session_id`` counts the sessions opened up to and
    including the play, from 0; ``session_pos`` is the 1-based position in the
    session and ``session_len`` the number of plays in the whole session. Plays
    with a null user get ``ts_diff`` 0 and null session columns.
    """
    t, i = ts_col, id_col
    gap_us = F.lit(int(round(gap_seconds * 1_000_000)))
    if bucket_seconds is None:
        return _whole_sessions(df, user_col, t, i, gap_us)

    # Plays without a user go through the same windows (grouped under the null
    # key, still split by bucket) and get their fixed values at the end.
    keyed, user_key = null_safe_key(df, user_col, "_u")
    keyed = keyed.withColumn("_b", time_bucket(F.col(t), bucket_seconds))
    part = [*user_key, "_b"]

    wb = Window.partitionBy(*part).orderBy(t, i)
    # What follows a play is a running value in descending order; a frame that ends at
    # the last row would be computed anew for every row.
    later = Window.partitionBy(*part).orderBy(F.desc(t), F.desc(i)).rowsBetween(_UNB, -1)
    is_open = F.col("_open") == 1
    a = (
        keyed.withColumn("_rn", F.row_number().over(wb))
        .withColumn("_gap_us", F.unix_micros(F.col(t)) - F.unix_micros(F.lag(t).over(wb)))
        .withColumn("_open", F.when(F.col("_gap_us") > gap_us, 1).otherwise(0))
        .withColumn("_opens_upto", F.sum("_open").over(wb.rowsBetween(_UNB, 0)))
        .withColumn("_last_open_rn", F.max(F.when(is_open, F.col("_rn"))).over(wb.rowsBetween(_UNB, 0)))
        .withColumn("_next_open_rn", F.min(F.when(is_open, F.col("_rn"))).over(later))
    )

    # One row per (user, bucket): what later and earlier buckets need to know.
    summary = a.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(t).alias("_first_ts"),
        F.max(t).alias("_last_ts"),
        F.sum("_open").alias("_opens_in"),
        F.max(F.when(is_open, F.col("_rn"))).alias("_max_open_rn"),
        F.min(F.when(is_open, F.col("_rn"))).alias("_min_open_rn"),
    )
    wu = Window.partitionBy(*user_key).orderBy("_b")
    later_buckets = Window.partitionBy(*user_key).orderBy(F.desc("_b")).rowsBetween(_UNB, -1)
    first_open = F.col("_first_open") == 1
    s = (
        summary.withColumn(
            "_first_gap_us", F.unix_micros(F.col("_first_ts")) - F.unix_micros(F.lag("_last_ts").over(wu))
        )
        .withColumn("_first_open", F.when(F.col("_first_gap_us") > gap_us, 1).otherwise(0))
        .withColumn("_bucket_opens", F.col("_opens_in") + F.col("_first_open"))
        .withColumn("_opens_before", F.coalesce(F.sum("_bucket_opens").over(wu.rowsBetween(_UNB, -1)), F.lit(0)))
        .withColumn("_rows_before", F.coalesce(F.sum("_n").over(wu.rowsBetween(_UNB, -1)), F.lit(0)))
        .withColumn("_user_rows", F.sum("_n").over(Window.partitionBy(*user_key)))
        # Listener-wide positions of the bucket's last and first session openings.
        .withColumn(
            "_bucket_last_open",
            F.col("_rows_before") + F.coalesce(F.col("_max_open_rn"), F.when(first_open, F.lit(1))),
        )
        .withColumn(
            "_bucket_first_open",
            F.col("_rows_before") + F.when(first_open, F.lit(1)).otherwise(F.col("_min_open_rn")),
        )
        # Start of the session running into the bucket, and start of the next
        # session after the bucket (one past the listener's last play if none).
        .withColumn(
            "_carried_start",
            F.coalesce(F.last("_bucket_last_open", ignorenulls=True).over(wu.rowsBetween(_UNB, -1)), F.lit(1)),
        )
        .withColumn(
            "_carried_next",
            F.coalesce(
                F.last("_bucket_first_open", ignorenulls=True).over(later_buckets),
                F.col("_user_rows") + 1,
            ),
        )
        .select(*part, "_first_gap_us", "_first_open", "_opens_before", "_rows_before", "_carried_start", "_carried_next")
    )

    j = a.join(s, part, "inner")
    pos = F.col("_rows_before") + F.col("_rn")
    start = (
        F.when(F.col("_last_open_rn").isNotNull(), F.col("_rows_before") + F.col("_last_open_rn"))
        .when(first_open, F.col("_rows_before") + 1)
        .otherwise(F.col("_carried_start"))
    )
    nxt = F.when(F.col("_next_open_rn").isNotNull(), F.col("_rows_before") + F.col("_next_open_rn")).otherwise(
        F.col("_carried_next")
    )
    gap = F.coalesce(F.col("_gap_us"), F.col("_first_gap_us"), F.lit(0)) / F.lit(1_000_000.0)
    known = F.col(user_col).isNotNull()
    sessioned = (
        j.withColumn("ts_diff", F.when(known, gap).otherwise(F.lit(0.0)).cast("double"))
        .withColumn(
            "session_id",
            F.when(known, F.col("_opens_before") + F.col("_first_open") + F.col("_opens_upto")).cast("long"),
        )
        .withColumn("session_pos", F.when(known, pos - start + 1).cast("long"))
        .withColumn("session_len", F.when(known, nxt - start).cast("long"))
    )
    added = ["ts_diff", "session_id", "session_pos", "session_len"]
    return sessioned.select(*df.columns, *added)


def _whole_sessions(df: DataFrame, user_col: str, t: str, i: str, gap_us: Column) -> DataFrame:
    """What :func:`sessionize` adds, with each listener's plays in one window."""
    known, order = F.col(user_col).isNotNull(), Window.partitionBy(user_col).orderBy(t, i)
    gap = F.coalesce(F.unix_micros(F.col(t)) - F.unix_micros(F.lag(t).over(order)), F.lit(0))
    out = df.withColumn("_gap_us", F.when(known, gap).otherwise(0))
    opened = F.sum(F.when(F.col("_gap_us") > gap_us, 1).otherwise(0)).over(order.rowsBetween(_UNB, 0))
    out = out.withColumn("session_id", F.when(known, opened).cast("long"))
    session = Window.partitionBy(user_col, "session_id")
    return out.select(
        *df.columns,
        (F.col("_gap_us") / F.lit(1_000_000.0)).cast("double").alias("ts_diff"),
        "session_id",
        F.when(known, F.row_number().over(session.orderBy(t, i))).cast("long").alias("session_pos"),
        F.when(known, F.count(F.lit(1)).over(session)).cast("long").alias("session_len"),
    )


def prior_counts(
    df: DataFrame,
    items: dict[str, str],
    user_col: str = "username",
    ts_col: str = "ts",
    id_col: str = "obs_id",
    bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """For each ``out_name -> item column``: the listener's earlier plays of the same item.

    Earlier means smaller ``(ts, obs_id)``; all null items of a listener count as
    one shared item. A null user gives null counts. As in :func:`sessionize`,
    a listener's timeline is cut into time buckets: the count is the position
    inside ``(user, bucket, item)`` plus the plays of the item in the listener's
    earlier buckets, taken from a per-bucket summary.
    """
    t, i = ts_col, id_col
    if bucket_seconds is None:
        earlier = {
            name: F.row_number().over(Window.partitionBy(user_col, item).orderBy(t, i)) - 1 for name, item in items.items()
        }
        return df.select("*", *[F.when(F.col(user_col).isNotNull(), n).cast("long").alias(name) for name, n in earlier.items()])
    keyed, user_key = null_safe_key(df, user_col, "_u")
    keyed = keyed.withColumn("_b", time_bucket(F.col(t), bucket_seconds))
    item_keys = []
    for n, item in enumerate(items.values()):
        keyed, item_key = null_safe_key(keyed, item, f"_i{n}")
        item_keys.append(item_key)
    out = keyed
    for n, name in enumerate(items):
        part = [*user_key, "_b", *item_keys[n]]
        wi = Window.partitionBy(*part).orderBy(t, i)
        out = out.withColumn(f"_rn{n}", F.row_number().over(wi) - 1)
        per_bucket = keyed.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
        wp = Window.partitionBy(*user_key, *item_keys[n]).orderBy("_b")
        before = per_bucket.withColumn(
            f"_before{n}", F.coalesce(F.sum("_n").over(wp.rowsBetween(_UNB, -1)), F.lit(0))
        ).drop("_n")
        out = out.join(before, part, "inner").withColumn(
            name,
            F.when(F.col(user_col).isNotNull(), F.col(f"_before{n}") + F.col(f"_rn{n}")).cast("long"),
        )
    return out.drop(*[c for c in out.columns if c.startswith("_")])
