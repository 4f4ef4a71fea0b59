"""Association statistics, rate distribution, quality reports, sampling and approximate counts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from playlens.plans import association as S
from playlens.plans import distribution as D
from playlens.plans import quality as Q
from playlens.plans.report import skip_rate_by_user
from playlens.sources.tables import read_table


def _table(spark, rows):
    data = []
    for i, row in enumerate(rows):
        for j, count in enumerate(row):
            data.append(("a", "b", f"r{i}", f"c{j}", count))
    return spark.createDataFrame(data, "col_a string, col_b string, value_a string, value_b string, n long")


@pytest.mark.parametrize(
    "rows,chi2,v",
    [
        ([[30, 10], [10, 30]], 18.05, 0.464432),
        ([[20, 0], [10, 10], [0, 20]], 40.0, 0.802296),
        ([[10, 10], [10, 10]], 0.0, 0.0),
        ([[10, 20]], 0.0, None),
    ],
)
def test_cramers_v_golden(spark, rows, chi2, v):
    chi = S.chi_square(_table(spark, rows))
    got = chi.first()
    assert got["chi2"] == pytest.approx(chi2, abs=1e-9)
    m = S.association_matrix(chi, ["a", "b"]).where("col_a = 'a' AND col_b = 'b'").first()["v"]
    if v is None:
        assert m is None
    else:
        assert m == pytest.approx(v, abs=1e-6)


def test_histogram_golden(spark):
    vals = spark.createDataFrame([(0.0,), (0.25,), (0.5,), (1.0,)], "x double")
    assert [r.n_users for r in D.histogram(vals, bins=4).orderBy("bin").collect()] == [1, 1, 1, 1]
    assert [r.n_users for r in D.histogram(vals, bins=2).orderBy("bin").collect()] == [2, 2]


def test_histogram_follows_its_edges(spark):
    values = [k / 20 for k in range(21)]
    bins = D.histogram(spark.createDataFrame([(v,) for v in values], "x double"), bins=20).orderBy("bin").collect()
    for r in bins:
        assert r.n_users == sum(r.lower <= v and (v < r.upper or r.bin == 20) for v in values)


def test_matrix_is_symmetric(spark, odd_dir):
    m = {(r.col_a, r.col_b): r.v for r in S.categorical_association_matrix(spark, odd_dir).collect()}
    assert len(m) == 25
    for (a, b), v in m.items():
        w = m[(b, a)]
        assert (v is None and w is None) or math.isclose(v, w, rel_tol=1e-9)


def test_quantiles_within_rank_bounds(spark, odd_dir):
    values = sorted(r.skip_rate for r in skip_rate_by_user(spark, odd_dir).collect())
    n = len(values)
    got = D.approx_user_skip_rate_quantiles(spark, odd_dir).orderBy("q").collect()
    assert [r.q for r in got] == list(D.QUANTILES)
    slack = math.ceil(0.01 * n)
    for r in got:
        target = math.ceil(r.q * n)
        lo, hi = max(1, target - slack), min(n, target + slack)
        assert r.value in values[lo - 1 : hi]
    assert [r.value for r in got] == sorted(r.value for r in got)


def test_validation_writes_clean_and_quarantine(spark, odd_dir, tmp_path):
    plays, test = read_table(spark, odd_dir, "plays"), read_table(spark, odd_dir, "plays_test")
    Q.write_validated(plays, test, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    verdicts = Q.validate_plays(plays, test)
    clean = spark.read.parquet(str(tmp_path / "clean"))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert clean.count() == verdicts.where("accepted").count()
    assert clean.select("source", "obs_id").distinct().count() == clean.count()
    assert quarantine.count() == verdicts.where(~F.col("accepted")).count()


def test_artists_of_long_sessions_are_compared_without_pairing_them(spark):
    from playlens.plans.similar import ARTIST, rank_similar_artists

    # Two listeners have three long sessions; the others have short ones.
    plays = spark.range(240).selectExpr(
        "id AS obs_id",
        "concat('u', if(id < 120, id % 2, 2 + id % 5)) AS username",
        "timestamp_seconds(1700000000 + id % 3 * 90000 + id) AS ts",
        f"concat('a', id * 7 % if(id < 120, 31, 9)) AS {ARTIST}",
    )
    paired, listed = (sorted(rank_similar_artists(plays, long_session=most).collect()) for most in (1000, 15))
    assert paired == listed and len(paired) > 200
