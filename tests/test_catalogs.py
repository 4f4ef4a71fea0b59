"""Catalog jobs against their SQL statements."""

from __future__ import annotations

import pytest

from playlens.plans import catalogs as C
from tests.oracle import assert_same, duck

CASES = [
    (C.track_catalog_dedup, C.TRACK_CATALOG_DEDUP_SQL),
    (C.episode_catalog_dedup, C.EPISODE_CATALOG_DEDUP_SQL),
    (C.catalog_title_collisions, C.CATALOG_TITLE_COLLISIONS_SQL),
    (C.unmatched_play_titles, C.UNMATCHED_PLAY_TITLES_SQL),
    (C.play_enrichment, C.PLAY_ENRICHMENT_SQL),
    (C.play_enrichment_by_uri, C.PLAY_ENRICHMENT_BY_URI_SQL),
    (C.play_null_profile, C.PLAY_NULL_PROFILE_SQL),
    (C.skip_rate_by_explicit, C.SKIP_RATE_BY_EXPLICIT_SQL),
    (C.skip_rate_by_popularity, C.SKIP_RATE_BY_POPULARITY_SQL),
    (C.skip_rate_by_release_age, C.SKIP_RATE_BY_RELEASE_AGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


def test_enrichment_keeps_every_play_once(spark, odd_dir):
    out = C.play_enrichment(spark, odd_dir)
    assert out.count() == out.select("obs_id").distinct().count()


def test_large_catalog_path_matches_broadcast_path(spark, odd_dir, monkeypatch):
    """With broadcasting ruled out, the shuffled join (nulls kept aside) gives the same rows."""
    expected = C.play_enrichment(spark, odd_dir).toPandas()
    import playlens.operators.catalog as cat

    monkeypatch.setattr(cat, "fits_broadcast", lambda df, n: False)
    got = C.play_enrichment(spark, odd_dir)
    from tests.oracle import assert_same as same

    same(got, expected)


def test_enrichment_golden(spark):
    # Made-up catalog records: two records share the title X (the first by file name wins) and one has no title.
    tracks = spark.createDataFrame(
        [("a.json", "X", 200000), ("b.json", "X", 999), ("c.json", None, 5)],
        "file_name string, name string, duration_ms long",
    ).selectExpr(
        "file_name", "name", "duration_ms", "CAST(NULL AS boolean) AS explicit", "CAST(NULL AS long) AS popularity",
        "CAST(NULL AS long) AS disc_number", "CAST(NULL AS long) AS track_number", "CAST(NULL AS boolean) AS is_local",
        "named_struct('type', 'album', 'total_tracks', CAST(10 AS long), 'release_date', '2020') AS album",
    )
    episodes = spark.createDataFrame([("e.json", "E", 1800000)], "file_name string, name string, duration_ms long").selectExpr(
        "file_name", "name", "duration_ms", "CAST(NULL AS boolean) AS explicit", "'episode' AS type", "'es' AS language",
        "'day' AS release_date_precision", "true AS is_playable", "named_struct('media_type', 'audio') AS show",
    )
    plays = spark.createDataFrame(
        [(1, "X", None), (2, None, "E"), (3, "Unknown", None)],
        "obs_id long, master_metadata_track_name string, episode_name string",
    )
    both = C.enrich(plays, tracks, episodes).orderBy("obs_id").collect()
    assert [r.duration_ms for r in both] == [200000, 1800000, None]
    episode_only = C.enrich(plays, tracks, episodes, merge_order=("episode",)).orderBy("obs_id").collect()
    assert [r.duration_ms for r in episode_only] == [None, 1800000, None]


def test_ingest_reads_many_record_files_in_one_task(spark, tmp_path):
    from playlens.sources.catalog_files import OPEN_COST_CONF, ingest_catalog

    folder = tmp_path / "api"
    folder.mkdir()
    for n in range(200):
        (folder / f"spotify_track_{n:03d}.json").write_text(f'{{"name": "song {n}"}}')
    before, most = spark.conf.get(OPEN_COST_CONF), spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Small tasks, so that few files show what many would do with tasks of the usual size.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    try:
        table = ingest_catalog(spark, str(folder), str(tmp_path / "tracks"), "track")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", most)
    assert {row.name for row in table.collect()} == {f"song {n}" for n in range(200)}
    assert len(list((tmp_path / "tracks").glob("part-*"))) <= spark.sparkContext.defaultParallelism + 1
    assert spark.conf.get(OPEN_COST_CONF) == before
