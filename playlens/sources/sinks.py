"""Writing per-play predictions as CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def plain_probability_text(c: Column) -> Column:
    """A probability in [0, 1] as plain decimal text (no exponent) that reads back as the same double.

    Spark writes doubles like 1.0E-4; the value is instead cast to a decimal
    with 37 fractional digits, far finer than a double's precision near [0, 1],
    and trailing zeros are trimmed.
    """
    text = c.cast("decimal(38,37)").cast("string")
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.regexp_replace(trimmed, r"\.$", ".0")


def write_predictions(predictions: DataFrame, path: str, id_col: str = "obs_id", value_col: str = "pred_proba") -> None:
    """Write ``id_col, value_col`` as a CSV file set with a header line in every file.

    ``orderBy`` range-partitions the rows, and Spark numbers the output files
    in partition order, so reading the files in name order gives ascending ids.
    """
    out = predictions.select(
        F.col(id_col).cast("long").alias(id_col), plain_probability_text(F.col(value_col)).alias(value_col)
    ).orderBy(id_col)
    out.write.mode("errorifexists").option("header", True).csv(path)


def read_predictions(spark: SparkSession, path: str, id_col: str = "obs_id", value_col: str = "pred_proba") -> DataFrame:
    """Read a prediction CSV folder back with a declared schema."""
    return spark.read.csv(path, header=True, schema=f"{id_col} long, {value_col} double")
