"""Drift of the model features between labelled and unlabelled plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.platform import indicator_name
from playlens.operators.joins import join_small
from playlens.operators.ordering import running_total
from playlens.plans.features import FEATURE_COLUMNS, NON_INPUT_COLUMNS, feature_table_sql, skip_feature_matrix
from playlens.session import discard, stored

NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS if c not in (*NON_INPUT_COLUMNS, "platform_os")]
SIDES = ("labelled", "unlabelled")


def value_counts(features: DataFrame) -> DataFrame:
    """Rows of each side per ``feature`` and ``value``, nulls included.

    The 0/1 column of an operating system needs no row per play: its counts follow from those
    of the system's name.
    """
    counts = [F.count_if(~F.col("is_test")).alias("labelled"), F.count_if("is_test").alias("unlabelled")]
    pairs = [x for c in NUMERIC_FEATURES for x in (F.lit(c), F.col(c).cast("double"))]
    long = features.select("is_test", F.stack(F.lit(len(NUMERIC_FEATURES)), *pairs).alias("feature", "value"))
    numeric = long.groupBy("feature", "value").agg(*counts)
    systems = features.groupBy(indicator_name(F.col("platform_os")).alias("feature")).agg(*counts)
    rows = features.agg(*[count.alias(f"all_{side}") for count, side in zip(counts, SIDES)])
    # One row of totals.
    both = systems.join(F.broadcast(rows)).select(
        "feature",
        F.inline(
            F.array(
                F.struct(F.lit(1.0).alias("value"), *SIDES),
                F.struct(F.lit(0.0).alias("value"), *[(F.col(f"all_{s}") - F.col(s)).alias(s) for s in SIDES]),
            )
        ),
    )
    return numeric.unionByName(both)


def feature_drift(features: DataFrame) -> DataFrame:
    """Null shares, Kolmogorov-Smirnov distance and share of unseen values for every model feature.

    Rows are reduced to distinct values first; one ordered pass over these, for all features at
    once, gives both distribution functions.
    """
    features = stored(features)
    values = stored(value_counts(features))
    discard(features)
    known = F.col("value").isNotNull()
    totals = stored(
        values.groupBy("feature").agg(
            *[F.sum(side).alias(f"all_{side}") for side in SIDES],
            *[F.coalesce(F.sum(F.when(known, F.col(side))), F.lit(0)).alias(f"known_{side}") for side in SIDES],
            F.coalesce(F.sum(F.when(known & (F.col("labelled") == 0), F.col("unlabelled"))), F.lit(0)).alias("unseen"),
        )
    )
    below = running_total(
        values.where(known), [F.col("value")], {f"upto_{side}": F.col(side) for side in SIDES}, groups=["feature"]
    )
    shares = [F.col(f"upto_{side}") / F.nullif(F.col(f"known_{side}"), F.lit(0)) for side in SIDES]
    distance = join_small(below, totals, "feature").groupBy("feature").agg(F.max(F.abs(shares[0] - shares[1])).alias("ks"))
    return totals.join(distance, "feature", "left").select(
        "feature",
        *[
            ((F.col(f"all_{side}") - F.col(f"known_{side}")) / F.nullif(F.col(f"all_{side}"), F.lit(0))).alias(f"{side}_null_share")
            for side in SIDES
        ],
        "ks",
        (F.col("unseen") / F.nullif(F.col("known_unlabelled"), F.lit(0))).alias("unseen_share"),
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every model feature shifts from the labelled to the unlabelled plays."""
    return feature_drift(skip_feature_matrix(spark, data_dir))


TRAIN_TEST_DRIFT_SQL = (
    feature_table_sql()
    + ", wide AS (SELECT is_test, "
    + ", ".join(f"{c}::DOUBLE AS {c}" for c in NUMERIC_FEATURES)
    + " FROM fm)\n, lng AS (SELECT is_test, feature, value FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN ("
    + ", ".join(NUMERIC_FEATURES)
    + """))
  UNION ALL
  SELECT is_test, i.feature, (i.feature = 'platform_os_' || coalesce(platform_os, 'nan'))::INT::DOUBLE
  FROM fm, (SELECT DISTINCT 'platform_os_' || coalesce(platform_os, 'nan') AS feature FROM fm) i)
, v AS (SELECT feature, value, count(*) FILTER (WHERE NOT is_test) AS a, count(*) FILTER (WHERE is_test) AS b
        FROM lng WHERE value IS NOT NULL GROUP BY ALL)
, c AS (SELECT *, sum(a) OVER w / nullif(sum(a) OVER f, 0) AS fa, sum(b) OVER w / nullif(sum(b) OVER f, 0) AS fb
        FROM v WINDOW w AS (PARTITION BY feature ORDER BY value), f AS (PARTITION BY feature))
, k AS (SELECT feature, max(abs(fa - fb)) AS ks, sum(b) FILTER (WHERE a = 0) AS unseen, sum(b) AS b FROM c GROUP BY ALL)
, n AS (SELECT feature, avg((value IS NULL)::INT) FILTER (WHERE NOT is_test) AS labelled_null_share,
               avg((value IS NULL)::INT) FILTER (WHERE is_test) AS unlabelled_null_share FROM lng GROUP BY ALL)
SELECT feature, labelled_null_share, unlabelled_null_share, ks, coalesce(unseen, 0) / nullif(b, 0) AS unseen_share
FROM n LEFT JOIN k USING (feature)
"""
)
