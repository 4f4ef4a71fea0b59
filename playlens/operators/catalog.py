"""Catalog records: keep-first deduplication and attaching catalog attributes to plays.

Catalog records are keyed by title in the play log, and titles repeat (a
record saved twice, different songs with one title, generic episode titles).
Joining on a title must not multiply plays, so each catalog is first reduced
to one record per title: the one from the smallest file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.operators.joins import fits_broadcast

# A catalog side with at most this many rows is broadcast to the plays.
MAX_BROADCAST_CATALOG_ROWS = 1_000_000


def keep_first(
    records: DataFrame,
    key: str,
    order_col: str,
    columns: dict[str, Column | str],
    count_name: str | None = None,
) -> DataFrame:
    """One row per non-null ``key``: the named columns of the record with the smallest ``order_col``.

    ``min_by`` is an ordinary aggregate, so each partition keeps its own best
    record per key before the shuffle; a title repeated many times costs one
    row per partition. ``count_name`` adds the number of records per key.
    """
    fields = [
        (c if isinstance(c, Column) else F.col(c)).alias(name) for name, c in columns.items()
    ]
    best = F.min_by(F.struct(*fields), F.col(order_col)).alias("_best")
    aggs = [best]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    kept = records.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    out = [key, *[F.col(f"_best.{name}").alias(name) for name in columns]]
    if count_name:
        out.append(count_name)
    return kept.select(*out)


def attach(
    plays: DataFrame,
    dim: DataFrame,
    play_key: str,
    dim_key: str,
    max_broadcast_rows: int = MAX_BROADCAST_CATALOG_ROWS,
) -> DataFrame:
    """Left-join catalog columns onto plays; a null key matches nothing.

    A catalog under ``max_broadcast_rows`` rows (checked with a count) is
    broadcast, so the plays are not shuffled. A larger one is joined by key;
    plays whose key is null would all hash to one partition, so they carry a
    hash of their own row as the key instead, together with an is-null flag
    that no catalog row has: they spread over all partitions and never match.
    Adaptive execution splits partitions of very frequent titles.
    """
    if fits_broadcast(dim, max_broadcast_rows):
        cond = plays[play_key] == dim[dim_key]
        return plays.join(F.broadcast(dim), cond, "left").drop(dim[dim_key])
    missing = F.col(play_key).isNull()
    salted = plays.withColumn("_ak_null", missing).withColumn(
        "_ak", F.when(missing, F.xxhash64(*[F.col(c) for c in plays.columns]).cast("string")).otherwise(
            F.col(play_key).cast("string")
        )
    )
    side = dim.withColumn("_dk_null", F.lit(False)).withColumn("_dk", F.col(dim_key).cast("string"))
    cond = (salted["_ak_null"] == side["_dk_null"]) & (salted["_ak"] == side["_dk"])
    return salted.join(side, cond, "left").drop("_ak_null", "_ak", "_dk_null", "_dk", dim_key)
