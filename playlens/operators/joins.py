"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (one counting job, stops early)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    max_rows: int = 100_000,
) -> DataFrame:
    """Join ``big`` with a side that is usually small.

    The small side is broadcast when it holds at most ``max_rows`` rows, which
    keeps the big side where it is (no shuffle). Otherwise the join is left to
    the planner, which shuffles both sides on the key (and adaptive execution
    may still broadcast it from runtime sizes).
    """
    if fits_broadcast(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)
