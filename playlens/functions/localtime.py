"""Local wall-clock time of a play and the calendar features derived from it.

Each connection country has one fixed whole-hour offset from UTC (no daylight
saving); a country without an offset, or a missing country, keeps UTC. The
offsets come from the ``country_offsets`` table and are attached with a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.operators.joins import join_small

DAYPARTS = ("morning", "noon", "afternoon", "night")

# Most countries in the world have one code each, so an offsets table stays small.
MAX_OFFSET_ROWS = 10_000


def daypart(hour: Column) -> Column:
    """Morning 6-11, noon 12-14, afternoon 15-19, anything else (null included) night."""
    return (
        F.when((hour >= 6) & (hour < 12), F.lit("morning"))
        .when((hour >= 12) & (hour < 15), F.lit("noon"))
        .when((hour >= 15) & (hour < 20), F.lit("afternoon"))
        .otherwise(F.lit("night"))
    )


def weekday_monday0(ts: Column) -> Column:
    """Day of the week with Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)


def with_local_time(
    plays: DataFrame,
    offsets: DataFrame,
    country_col: str = "conn_country",
    ts_col: str = "ts",
) -> DataFrame:
    """Add ``local_ts`` (timestamp_ntz), ``hour``, ``day_of_week``, ``is_weekend``, ``time_of_day``.

    ``local_ts`` is the UTC wall clock of ``ts`` shifted by the country's hours.
    The session time zone must be UTC, which the readers ensure.
    """
    off = offsets.select(
        F.col("conn_country").alias("_off_country"), F.col("utc_offset_hours").alias("_off_hours")
    )
    joined = join_small(
        plays, off, plays[country_col] == off["_off_country"], how="left", max_rows=MAX_OFFSET_ROWS
    )
    hours = F.coalesce(F.col("_off_hours"), F.lit(0))
    local = F.timestamp_add("HOUR", hours, F.col(ts_col).cast("timestamp_ntz"))
    return (
        joined.withColumn("local_ts", local)
        .drop("_off_country", "_off_hours")
        .withColumn("hour", F.hour("local_ts"))
        .withColumn("day_of_week", weekday_monday0(F.col("local_ts")))
        .withColumn("is_weekend", F.when(F.col("day_of_week").isin(5, 6), 1).otherwise(0))
        .withColumn("time_of_day", daypart(F.col("hour")))
    )
