"""Associations between the report's categorical play variables.

The five variables are the raw platform string, the offline, incognito and
shuffle flags (missing read as true) and the report's skip label. For each of
the ten unordered pairs we build the contingency table (zero cells included),
Pearson's chi-square (Yates-corrected for 2 x 2 tables) and the bias-corrected
Cramér's V, which fills a symmetric 5 x 5 matrix.

Everything comes from one scan: every play emits one row per pair, and a
single aggregation counts all ten tables at once.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.labels import REPORT_SKIP_REASONS, ended_with
from playlens.functions.stats import bias_corrected_cramers_v, chi_square_cell
from playlens.sources.tables import labelled_log

VARIABLES = ["platform", "offline", "incognito_mode", "shuffle", "skipped"]
PAIRS = list(combinations(VARIABLES, 2))


def variable_values(r: DataFrame) -> DataFrame:
    """The five variables as text; a null or empty platform becomes null (the row leaves its pairs)."""

    def flag(c: str):
        return F.when(F.coalesce(F.col(c), F.lit(True)), F.lit("true")).otherwise(F.lit("false"))

    return r.select(
        F.when(F.col("platform") != "", F.col("platform")).alias("platform"),
        flag("offline").alias("offline"),
        flag("incognito_mode").alias("incognito_mode"),
        flag("shuffle").alias("shuffle"),
        ended_with(REPORT_SKIP_REASONS).cast("string").alias("skipped"),
    )


def crosstabs(values: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Long-form contingency tables for every unordered pair, zero cells included.

    Observed cells come from one aggregation over the per-pair rows. Zero cells
    are the missing combinations of each pair's observed row and column values:
    the margins are joined on the pair, so a table never holds more cells than
    (values of a) x (values of b).
    """
    variables = variables or VARIABLES
    pairs = list(combinations(variables, 2))
    per_pair = values.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                        F.col(a).alias("value_a"), F.col(b).alias("value_b"),
                    )
                    for a, b in pairs
                ]
            )
        )
    ).where(F.col("value_a").isNotNull() & F.col("value_b").isNotNull())
    # The observed cells are few and read three times below; they are written once.
    observed = (
        per_pair.groupBy("col_a", "col_b", "value_a", "value_b").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    )
    rows = observed.select("col_a", "col_b", "value_a").distinct()
    cols = observed.select("col_a", "col_b", "value_b").distinct()
    cells = rows.join(cols, ["col_a", "col_b"])
    full = cells.join(observed, ["col_a", "col_b", "value_a", "value_b"], "left")
    return full.select("col_a", "col_b", "value_a", "value_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def chi_square(tables: DataFrame) -> DataFrame:
    """Per pair: r, k, n and chi-square (Yates for 2 x 2; 0 when r or k is 1)."""
    from pyspark.sql import Window

    pair = ["col_a", "col_b"]
    w_pair = Window.partitionBy(*pair)
    cells = (
        tables.withColumn("_row", F.sum("n").over(Window.partitionBy(*pair, "value_a")))
        .withColumn("_col", F.sum("n").over(Window.partitionBy(*pair, "value_b")))
        .withColumn("_n", F.sum("n").over(w_pair))
        .withColumn("_r", F.size(F.collect_set("value_a").over(w_pair)))
        .withColumn("_k", F.size(F.collect_set("value_b").over(w_pair)))
    )
    yates = (F.col("_r") == 2) & (F.col("_k") == 2)
    expected = F.col("_row") * F.col("_col") / F.col("_n")
    cells = cells.withColumn("_cell", chi_square_cell(F.col("n").cast("double"), expected, yates))
    out = cells.groupBy(*pair).agg(
        F.first("_r").cast("int").alias("r"),
        F.first("_k").cast("int").alias("k"),
        F.first("_n").cast("long").alias("n"),
        F.sum("_cell").alias("chi2"),
    )
    return out.withColumn(
        "chi2", F.when((F.col("r") == 1) | (F.col("k") == 1), F.lit(0.0)).otherwise(F.col("chi2"))
    )


def association_matrix(chi: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Symmetric matrix of bias-corrected Cramér's V in long form; 1.0 on the diagonal."""
    variables = variables or VARIABLES
    v = chi.select("col_a", "col_b", bias_corrected_cramers_v(
        F.col("chi2"), F.col("n").cast("double"), F.col("r").cast("double"), F.col("k").cast("double")
    ).alias("v"))
    mirrored = v.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "v")
    diagonal = chi.sparkSession.createDataFrame([(c, c, 1.0) for c in variables], "col_a string, col_b string, v double")
    return v.unionByName(mirrored).unionByName(diagonal)


def pair_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contingency counts, zero cells included, for every pair of the five play variables."""
    return crosstabs(variable_values(labelled_log(spark, data_dir)))


def pairwise_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square statistic (Yates-corrected for 2 x 2) for every pair of the five play variables."""
    return chi_square(pair_crosstab(spark, data_dir))


def categorical_association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected Cramér's V between every ordered pair of the five play variables."""
    return association_matrix(pairwise_chi_square(spark, data_dir))


VALUES_SQL = """
WITH r AS (SELECT DISTINCT * FROM plays),
v AS (
  SELECT CASE WHEN platform <> '' THEN platform END AS platform,
         CASE WHEN coalesce(offline, true) THEN 'true' ELSE 'false' END AS offline,
         CASE WHEN coalesce(incognito_mode, true) THEN 'true' ELSE 'false' END AS incognito_mode,
         CASE WHEN coalesce(shuffle, true) THEN 'true' ELSE 'false' END AS shuffle,
         CASE WHEN reason_end IN ('fwdbtn', 'unknown') THEN '1' ELSE '0' END AS skipped
  FROM r
)
"""


def _pairs_sql() -> str:
    parts = [
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, {a} AS value_a, {b} AS value_b FROM v "
        f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
        for a, b in PAIRS
    ]
    return ", p AS (\n" + "\nUNION ALL\n".join(parts) + "\n)\n"


CROSSTAB_SQL = (
    VALUES_SQL
    + _pairs_sql()
    + """
, o AS (SELECT col_a, col_b, value_a, value_b, count(*) AS n FROM p GROUP BY ALL)
, ct AS (
  SELECT a.col_a, a.col_b, a.value_a, b.value_b, coalesce(o.n, 0)::BIGINT AS n
  FROM (SELECT DISTINCT col_a, col_b, value_a FROM o) a
  JOIN (SELECT DISTINCT col_a, col_b, value_b FROM o) b ON a.col_a = b.col_a AND a.col_b = b.col_b
  LEFT JOIN o ON o.col_a = a.col_a AND o.col_b = a.col_b AND o.value_a = a.value_a AND o.value_b = b.value_b
)
"""
)

PAIR_CROSSTAB_SQL = CROSSTAB_SQL + "SELECT * FROM ct\n"

CHI_SQL = """
, cells AS (
  SELECT *, sum(n) OVER (PARTITION BY col_a, col_b, value_a) AS rt,
            sum(n) OVER (PARTITION BY col_a, col_b, value_b) AS kt,
            sum(n) OVER (PARTITION BY col_a, col_b) AS nn
  FROM ct
)
, shape AS (SELECT col_a, col_b, count(DISTINCT value_a) AS r, count(DISTINCT value_b) AS k FROM ct GROUP BY 1, 2)
, chi AS (
  SELECT c.col_a, c.col_b, s.r::INT AS r, s.k::INT AS k, max(c.nn)::BIGINT AS n,
    CASE WHEN s.r = 1 OR s.k = 1 THEN 0.0
         WHEN s.r = 2 AND s.k = 2 THEN sum(greatest(abs(c.n - c.rt * c.kt / c.nn) - 0.5, 0) ^ 2 / (c.rt * c.kt / c.nn))
         ELSE sum((c.n - c.rt * c.kt / c.nn) ^ 2 / (c.rt * c.kt / c.nn)) END AS chi2
  FROM cells c JOIN shape s ON c.col_a = s.col_a AND c.col_b = s.col_b
  GROUP BY c.col_a, c.col_b, s.r, s.k
)
"""

PAIRWISE_CHI_SQUARE_SQL = CROSSTAB_SQL + CHI_SQL + "SELECT * FROM chi\n"

CATEGORICAL_ASSOCIATION_MATRIX_SQL = (
    CROSSTAB_SQL
    + CHI_SQL
    + """
, vv AS (
  SELECT col_a, col_b,
    CASE WHEN n > 1 AND least(r - (r - 1) ^ 2 / (n - 1), k - (k - 1) ^ 2 / (n - 1)) - 1 > 0
         THEN sqrt(greatest(0, chi2 / n - (r - 1) * (k - 1) / (n - 1))
                   / (least(r - (r - 1) ^ 2 / (n - 1), k - (k - 1) ^ 2 / (n - 1)) - 1)) END AS v
  FROM chi
)
SELECT col_a, col_b, v FROM vv
UNION ALL SELECT col_b, col_a, v FROM vv
UNION ALL SELECT c, c, 1.0 FROM (VALUES ('platform'), ('offline'), ('incognito_mode'), ('shuffle'), ('skipped')) t(c)
"""
)
