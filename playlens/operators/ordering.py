"""Positions and running totals over a global order, without a single-task window.

``Window.orderBy(...)`` with no partition moves every row into one task, and a window per
group does so with the rows of a large group. Here Spark's range partitioning cuts the
order into consecutive ranges of similar size, whatever the groups. A row's result is its
value within its range plus the totals of its group's earlier ranges. That table of totals
has one row per range and group that meet; it is broadcast only when a count shows it is
small.

Range bounds are sampled whenever a plan runs, so the placed rows are checkpointed: every
later step sees the same ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playlens.operators.joins import join_small
from playlens.session import stored

ROWS_PER_RANGE = 1_000_000
MAX_BROADCAST_ROWS = 1_000_000
_BEFORE = (Window.unboundedPreceding, -1)


def in_ranges(df: DataFrame, order: list[Column], out: str, rows: int | None = None) -> DataFrame:
    """Add ``out``, the number of the row's range: rows with a smaller number come earlier in ``order``."""
    if rows is None:
        rows = df.count()
    ranges = math.ceil(rows / ROWS_PER_RANGE)
    if ranges <= 1:
        return df.withColumn(out, F.lit(0))
    return stored(df.repartitionByRange(ranges, *order).withColumn(out, F.spark_partition_id()))


def kth_smallest(df: DataFrame, key: str, k: int, rows: int | None = None):
    """The ``k``-th smallest non-null value of ``key`` (1-based), exactly.

    The ranges' row counts tell which range holds it; only that one is ranked. Returns None
    when ``k`` is out of range.
    """
    data = df.select(key).where(F.col(key).isNotNull()).checkpoint()
    if rows is None:
        rows = data.count()
    if k < 1 or k > rows:
        return None
    placed = in_ranges(data, [F.col(key)], "_range", rows)
    before = 0
    for number, size in sorted(placed.groupBy("_range").count().collect()):
        if before + size >= k:
            inside = placed.where(F.col("_range") == number)
            ranked = inside.withColumn("_rank", F.row_number().over(Window.partitionBy("_range").orderBy(key)))
            return ranked.where(F.col("_rank") == k - before).first()[key]
        before += size
    return None


def numbered(df: DataFrame, order: list[Column], out: str, groups: list[str] | None = None) -> DataFrame:
    """Add ``out``: the row's position in its group, from 0, in ``order`` (a total order).

    ``groups`` must not hold nulls. The rows are shuffled once: a row's place within its
    sorted range gives its position, less the place of its group's first row there.
    """
    groups = list(groups or [])
    keys = [*map(F.col, groups), *order]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = placed.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of the place are the number of the range.
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    met = placed.groupBy(*groups, "_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(*_BEFORE)
    start = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")
    starts = met.select(*groups, "_range", start.alias("_start"))
    joined = join_small(placed, starts, [*groups, "_range"], how="inner", max_rows=MAX_BROADCAST_ROWS)
    return joined.select(*df.columns, (F.col("_start") + F.col("_place")).alias(out))


def running_total(
    df: DataFrame,
    order: list[Column],
    values: dict[str, Column],
    groups: list[str] | None = None,
    inclusive: bool = True,
    how: str = "sum",
    rows: int | None = None,
) -> DataFrame:
    """Add the sum (or max) of each of ``values`` over rows of the same group up to this row.

    ``order`` must be a total order and ``groups`` must not hold nulls. With ``inclusive``
    false the row itself is left out (the first row then gets 0 for sums, null for max).
    """
    last = 0 if inclusive else -1
    return _totals(df, order, values, groups, how, rows, lambda w: w.rowsBetween(Window.unboundedPreceding, last))


def earlier_totals(
    df: DataFrame, time: str, values: dict[str, Column], groups: list[str], rows: int | None = None
) -> DataFrame:
    """Add the sum of each of ``values`` over the group's rows with a strictly smaller ``time``.

    ``time`` is a whole number, without nulls. Rows with equal times don't count for each
    other; ranges never part them, so a group of any size can be split.
    """
    return _totals(df, [F.col(time)], values, groups, "sum", rows, lambda w: w.rangeBetween(Window.unboundedPreceding, -1))


def _totals(
    df: DataFrame,
    order: list[Column],
    values: dict[str, Column],
    groups: list[str] | None,
    how: str,
    rows: int | None,
    frame: Callable[[WindowSpec], WindowSpec],
) -> DataFrame:
    """Each value's total within the row's range, joined with that of its group's earlier ranges."""
    groups, agg = list(groups or []), F.sum if how == "sum" else F.max
    placed = in_ranges(df.withColumns({f"_value_{n}": v for n, v in values.items()}), [*map(F.col, groups), *order], "_range", rows)
    part = [*groups, "_range"]
    within = frame(Window.partitionBy(*part).orderBy(*order))
    data = placed.select(*df.columns, "_range", *[agg(f"_value_{n}").over(within).alias(f"_inside_{n}") for n in values])
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(*_BEFORE)
    totals = placed.groupBy(*part).agg(*[agg(f"_value_{n}").alias(f"_total_{n}") for n in values])
    totals = totals.select(*part, *[agg(f"_total_{n}").over(earlier).alias(f"_earlier_{n}") for n in values])
    joined = join_small(data, totals, part, how="inner", max_rows=MAX_BROADCAST_ROWS)
    if how == "sum":
        result = {n: F.coalesce(f"_earlier_{n}", F.lit(0)) + F.coalesce(f"_inside_{n}", F.lit(0)) for n in values}
    else:
        result = {n: F.greatest(f"_earlier_{n}", f"_inside_{n}") for n in values}
    return joined.select(*df.columns, *[column.alias(name) for name, column in result.items()])
