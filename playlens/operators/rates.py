"""Grouped outcome rates and top-k rankings.

All are hash aggregations: Spark combines partial counts and sums inside each
input partition before the shuffle, so a key holding a large share of the rows
(one heavy listener, one hot track) still sends one small row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rate_by(
    df: DataFrame,
    keys: list[str | Column],
    label: str = "skipped",
    extra: list[Column] | None = None,
    drop_null_keys: bool = True,
    plays_name: str = "plays",
    rate_name: str = "skip_rate",
) -> DataFrame:
    """One row per key combination: ``plays`` = rows, ``skip_rate`` = mean of ``label``.

    Rows with a null in any key are dropped unless ``drop_null_keys`` is false.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if drop_null_keys:
        cond = None
        for k in key_cols:
            c = k.isNotNull()
            cond = c if cond is None else cond & c
        df = df.where(cond)
    aggs = [F.count(F.lit(1)).alias(plays_name), F.avg(F.col(label).cast("double")).alias(rate_name)]
    return df.groupBy(*key_cols).agg(*aggs, *(extra or []))


def share_of_rows(df: DataFrame, key: str, count_name: str = "n") -> DataFrame:
    """Rows per value of ``key`` (null kept as a value) and their share of all rows.

    The grand total is the sum over the grouped result, taken with an
    unpartitioned window over the (small) grouped table rather than a second
    scan of the input.
    """
    from pyspark.sql import Window

    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.withColumn("share", F.col(count_name) / total)


def top_k(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject): each
    partition keeps its own best k rows and only those are merged, so there is
    no full sort. The rank is added to the k kept rows.
    """
    from pyspark.sql import Window

    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
