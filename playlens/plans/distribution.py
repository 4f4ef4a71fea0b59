"""Distribution of per-listener skip rates: histogram, kernel density and quantiles.

The values are the listeners' skip rates (one per listener with a name). A
handful of scalars (count, range, standard deviation) is computed first; the
histogram and the density then run as ordinary aggregations over the values,
grouped by distinct value first because many listeners share a rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.stats import normal_pdf
from playlens.plans.report import skip_rate_by_user

QUANTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def user_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return skip_rate_by_user(spark, data_dir).select(F.col("skip_rate").alias("x"))


def histogram(values: DataFrame, bins: int = 20, col: str = "x") -> DataFrame:
    """Equal-width bins over the observed range; empty bins included; the top bin holds the maximum.

    A value lies in the bin whose ``lower`` <= value < ``upper``, exactly as these are returned.
    When all values are equal the range widens by 0.5 on each side.
    """
    stats = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).first()
    if stats["n"] == 0:
        return values.sparkSession.createDataFrame([], "bin int, lower double, upper double, n_users bigint")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    # The division can miss by one bin at an edge; the edges themselves decide.
    near = F.floor((F.col(col) - F.lit(lo)) / F.lit(width)) + 1
    below = F.col(col) < F.lit(lo) + (near - 1) * F.lit(width)
    above = F.col(col) >= F.lit(lo) + near * F.lit(width)
    exact = near - below.cast("int") + above.cast("int")
    binned = values.where(F.col(col).isNotNull()).select(F.least(exact, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n_users"))
    # The bin numbers come from the one-row statistics, exploded to all bins.
    all_bins = values.agg(F.count(col).alias("_n")).select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = all_bins.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
    )


def kernel_density(values: DataFrame, points: int = 200, bins: int = 20, col: str = "x") -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth at ``points`` evenly spaced points.

    ``density`` is on the density scale; ``scaled`` multiplies by n times the
    width of one of ``bins`` histogram bins (the histogram's count scale). No
    rows when fewer than two values or zero spread.
    """
    stats = values.agg(
        F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n"), F.stddev_samp(col).alias("s")
    ).first()
    n = stats["n"]
    empty = values.sparkSession.createDataFrame([], "point int, x double, density double, scaled double")
    if n < 2 or not stats["s"]:
        return empty
    lo, hi, s = float(stats["lo"]), float(stats["hi"]), float(stats["s"])
    h = s * n ** (-1.0 / 5.0)
    step = (hi - lo) / (points - 1)
    distinct = values.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_w"))
    grid = distinct.select(col, "_w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    px = F.lit(lo) + F.col("point") * F.lit(step)
    kernel = grid.select(
        "point", (F.col("_w") * normal_pdf((px - F.col(col)) / F.lit(h))).alias("_k")
    )
    dens = kernel.groupBy("point").agg((F.sum("_k") / F.lit(n * h)).alias("density"))
    return dens.select(
        F.col("point").cast("int"),
        (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
        "density",
        (F.col("density") * F.lit(n * (hi - lo) / bins)).alias("scaled"),
    )


def user_skip_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners per skip-rate bin: twenty equal-width bins over the observed range."""
    return histogram(user_rates(spark, data_dir))


def user_skip_rate_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed density of listener skip rates at 200 points (density and count scale)."""
    return kernel_density(user_rates(spark, data_dir))


def approx_user_skip_rate_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of listener skip rates (rank error about n / accuracy)."""
    rates = user_rates(spark, data_dir)
    qs = list(QUANTILES)
    approx = rates.agg(F.percentile_approx("x", qs, accuracy).alias("_v"))
    return approx.select(
        F.posexplode("_v").alias("_i", "value")
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "value")


USER_RATES_SQL = """
WITH r AS (SELECT DISTINCT * FROM plays),
u AS (SELECT avg(CASE WHEN reason_end IN ('fwdbtn', 'unknown') THEN 1 ELSE 0 END) AS x
      FROM r WHERE username IS NOT NULL GROUP BY username),
st AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
              count(x) AS n, stddev_samp(x) AS s FROM u)
"""

USER_SKIP_RATE_HISTOGRAM_SQL = USER_RATES_SQL + """
SELECT g.bin::INT AS bin, lo + (g.bin - 1) * ((hi - lo) / 20) AS lower, lo + g.bin * ((hi - lo) / 20) AS upper,
       (SELECT count(*) FROM u WHERE (g.bin = 1 OR x >= lo + (g.bin - 1) * ((hi - lo) / 20))
          AND (g.bin = 20 OR x < lo + g.bin * ((hi - lo) / 20)))::BIGINT AS n_users
FROM st, range(1, 21) g(bin) WHERE st.n > 0
"""

USER_SKIP_RATE_DENSITY_SQL = """
WITH r AS (SELECT DISTINCT * FROM plays),
u AS (SELECT avg(CASE WHEN reason_end IN ('fwdbtn', 'unknown') THEN 1 ELSE 0 END) AS x
      FROM r WHERE username IS NOT NULL GROUP BY username),
st AS (SELECT min(x) AS lo, max(x) AS hi, count(x) AS n, stddev_samp(x) AS s,
              stddev_samp(x) * pow(count(x), -0.2) AS h FROM u),
pts AS (SELECT g.j AS point, lo + g.j * (hi - lo) / 199 AS px FROM st, range(0, 200) g(j) WHERE n >= 2 AND s > 0)
SELECT pts.point::INT AS point, pts.px AS x,
       sum(exp(-0.5 * pow((pts.px - u.x) / st.h, 2)) / sqrt(2 * pi())) / (st.n * st.h) AS density,
       sum(exp(-0.5 * pow((pts.px - u.x) / st.h, 2)) / sqrt(2 * pi())) / (st.n * st.h) * st.n * (st.hi - st.lo) / 20 AS scaled
FROM pts, u, st GROUP BY pts.point, pts.px, st.n, st.h, st.hi, st.lo
"""
