"""Outcome columns derived from why a play ended.

Two outcomes are used. The skip model predicts a forward-button skip
(``target``). The exploratory report counts a play as skipped when it ended
with the forward button or for an unknown reason (``skipped``). A missing end
reason gives 0 in both, and marks the play as unlabelled (``is_test``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# End reasons that count as a skip in the exploratory report.
REPORT_SKIP_REASONS = ("fwdbtn", "unknown")
# End reason the skip model predicts.
MODEL_SKIP_REASONS = ("fwdbtn",)


def ended_with(reasons: tuple[str, ...] | list[str], reason_col: str = "reason_end") -> Column:
    """1 when the end reason is exactly one of ``reasons``, else 0 (null gives 0)."""
    return F.when(F.col(reason_col).isin(list(reasons)), F.lit(1)).otherwise(F.lit(0))


def skipped(reason_col: str = "reason_end") -> Column:
    return ended_with(REPORT_SKIP_REASONS, reason_col).alias("skipped")


def target(reason_col: str = "reason_end") -> Column:
    return ended_with(MODEL_SKIP_REASONS, reason_col).alias("target")


def is_test(reason_col: str = "reason_end") -> Column:
    return F.col(reason_col).isNull().alias("is_test")


def flag_or(c: str, null_as: bool = True) -> Column:
    """A client flag with missing values read as ``null_as`` (true by default)."""
    return F.coalesce(F.col(c).cast("boolean"), F.lit(null_as)).alias(c)
