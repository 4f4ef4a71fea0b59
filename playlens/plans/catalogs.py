"""Catalog jobs: one record per title, title collisions, unmatched titles and play enrichment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.labels import skipped
from playlens.operators.catalog import attach, keep_first
from playlens.operators.rates import rate_by
from playlens.sources.sampling import Sampling, sampled_plays, sampled_records, training_row_sample_sql
from playlens.sources.tables import PLAY_COLUMNS, labelled_log, play_log, read_table, stack_play_logs

# Attribute columns a play receives from its catalog records.
ENRICHMENT_COLUMNS = [
    "duration_ms",
    "explicit",
    "popularity",
    "disc_number",
    "track_number",
    "is_local",
    "album_type",
    "album_total_tracks",
    "type",
    "language",
    "release_date_precision",
    "is_playable",
    "show_media_type",
]


def track_records(track_docs: DataFrame) -> DataFrame:
    """The first track record per title, with the attributes plays receive (prefixed ``_t_``)."""
    return keep_first(
        track_docs,
        "name",
        "file_name",
        {
            "_t_duration_ms": "duration_ms",
            "_t_explicit": "explicit",
            "popularity": "popularity",
            "disc_number": "disc_number",
            "track_number": "track_number",
            "is_local": "is_local",
            "album_type": F.col("album.type"),
            "album_total_tracks": F.col("album.total_tracks"),
            "album_release_date": F.col("album.release_date"),
        },
    ).withColumnRenamed("name", "_t_name")


def episode_records(episode_docs: DataFrame) -> DataFrame:
    """The first episode record per title, with the attributes plays receive (prefixed ``_e_``)."""
    return keep_first(
        episode_docs,
        "name",
        "file_name",
        {
            "_e_duration_ms": "duration_ms",
            "_e_explicit": "explicit",
            "type": "type",
            "language": "language",
            "release_date_precision": "release_date_precision",
            "is_playable": "is_playable",
            "show_media_type": F.col("show.media_type"),
        },
    ).withColumnRenamed("name", "_e_name")


def enrich(
    plays: DataFrame,
    track_docs: DataFrame,
    episode_docs: DataFrame,
    merge_order: tuple[str, ...] = ("track", "episode"),
) -> DataFrame:
    """Attach catalog attributes by exact title; ``duration_ms`` and ``explicit`` take the first
    non-null value in ``merge_order`` (track record, then episode record, by default).

    Each catalog is reduced to one record per title first, so no play is lost
    or multiplied.
    """
    prefix = {"track": "_t_", "episode": "_e_"}
    out = attach(plays, track_records(track_docs), "master_metadata_track_name", "_t_name")
    out = attach(out, episode_records(episode_docs), "episode_name", "_e_name")
    for field in ("duration_ms", "explicit"):
        out = out.withColumn(field, F.coalesce(*[F.col(f"{prefix[k]}{field}") for k in merge_order]))
    return out.drop("_t_duration_ms", "_e_duration_ms", "_t_explicit", "_e_explicit")


def catalogs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "track_docs"), read_table(spark, data_dir, "episode_docs")


def track_catalog_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One track record per exact title (smallest file name), with the number of records."""
    tracks = read_table(spark, data_dir, "track_docs")
    return keep_first(
        tracks,
        "name",
        "file_name",
        {c: c for c in ["file_name", "id", "explicit", "duration_ms", "popularity"]},
        count_name="n_records",
    )


def episode_catalog_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One episode record per exact title (smallest file name), with the number of records."""
    episodes = read_table(spark, data_dir, "episode_docs")
    return keep_first(
        episodes,
        "name",
        "file_name",
        {
            "file_name": "file_name",
            "id": "id",
            "duration_ms": "duration_ms",
            "explicit": "explicit",
            "language": "language",
            "show_name": F.col("show.name"),
        },
        count_name="n_records",
    )


# DuckDB's arg_min skips rows whose value is null, so the kept record is taken
# with a window instead.
EPISODE_CATALOG_DEDUP_SQL = """
SELECT name, file_name, id, duration_ms, explicit, language, "show".name AS show_name, n_records
FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY file_name) AS rk,
         count(*) OVER (PARTITION BY name)::BIGINT AS n_records
  FROM episode_docs WHERE name IS NOT NULL
) WHERE rk = 1
"""

TRACK_CATALOG_DEDUP_SQL = """
SELECT name, file_name, id, explicit, duration_ms, popularity, n_records
FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY file_name) AS rk,
         count(*) OVER (PARTITION BY name)::BIGINT AS n_records
  FROM track_docs WHERE name IS NOT NULL
) WHERE rk = 1
"""


def catalog_title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles carried by records of two or more distinct ids in one catalog."""
    tracks, episodes = catalogs(spark, data_dir)
    both = tracks.select(F.lit("track").alias("catalog"), "name", "id").unionByName(
        episodes.select(F.lit("episode").alias("catalog"), "name", "id")
    )
    counted = both.where(F.col("name").isNotNull()).groupBy("catalog", "name").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("id").alias("n_ids")
    )
    return counted.where(F.col("n_ids") >= 2)


CATALOG_TITLE_COLLISIONS_SQL = """
SELECT * FROM (
  SELECT catalog, name, count(*)::BIGINT AS n_records, count(DISTINCT id)::BIGINT AS n_ids
  FROM (SELECT 'track' AS catalog, name, id FROM track_docs
        UNION ALL SELECT 'episode' AS catalog, name, id FROM episode_docs)
  WHERE name IS NOT NULL GROUP BY 1, 2
) WHERE n_ids >= 2
"""


def unmatched_play_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played track and episode titles with no catalog record, with plays and listeners affected.

    Titles are aggregated before the anti join, so the join sees one row per
    title instead of one per play.
    """
    tracks, episodes = catalogs(spark, data_dir)
    parts = []
    for kind, col, docs in (
        ("track", "master_metadata_track_name", tracks),
        ("episode", "episode_name", episodes),
    ):
        titles = (
            play_log(spark, data_dir, where=F.col(col).isNotNull())
            .groupBy(F.col(col).alias("title"))
            .agg(F.count(F.lit(1)).alias("n_plays"), F.countDistinct("username").alias("n_users"))
        )
        names = docs.where(F.col("name").isNotNull()).select(F.col("name").alias("title")).distinct()
        parts.append(titles.join(names, "title", "left_anti").select(F.lit(kind).alias("kind"), "*"))
    return parts[0].unionByName(parts[1])


STACKED_SQL = """
WITH l AS (
  SELECT *, false AS from_test FROM (SELECT DISTINCT * FROM plays)
  UNION ALL BY NAME
  SELECT *, true AS from_test FROM plays_test
)
"""

UNMATCHED_PLAY_TITLES_SQL = STACKED_SQL + """
SELECT 'track' AS kind, master_metadata_track_name AS title, count(*)::BIGINT AS n_plays,
       count(DISTINCT username)::BIGINT AS n_users
FROM l WHERE master_metadata_track_name IS NOT NULL
  AND master_metadata_track_name NOT IN (SELECT name FROM track_docs WHERE name IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'episode', episode_name, count(*)::BIGINT, count(DISTINCT username)::BIGINT
FROM l WHERE episode_name IS NOT NULL
  AND episode_name NOT IN (SELECT name FROM episode_docs WHERE name IS NOT NULL)
GROUP BY 2
"""


def play_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with the attributes of its first track and episode records by title."""
    plays = play_log(spark, data_dir).select("obs_id", "master_metadata_track_name", "episode_name")
    out = enrich(plays, *catalogs(spark, data_dir))
    return out.select("obs_id", "master_metadata_track_name", "episode_name", *ENRICHMENT_COLUMNS)


ENRICH_SQL = """
, td AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY file_name) AS rk
                        FROM track_docs WHERE name IS NOT NULL) WHERE rk = 1)
, ed AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY file_name) AS rk
                        FROM episode_docs WHERE name IS NOT NULL) WHERE rk = 1)
, en AS (
  SELECT l.*, coalesce(td.duration_ms, ed.duration_ms) AS duration_ms, coalesce(td.explicit, ed.explicit) AS explicit,
         td.popularity, td.disc_number, td.track_number, td.is_local, td.album.type AS album_type,
         td.album.total_tracks AS album_total_tracks, ed.type, ed.language, ed.release_date_precision,
         ed.is_playable, ed."show".media_type AS show_media_type
  FROM l LEFT JOIN td ON l.master_metadata_track_name = td.name LEFT JOIN ed ON l.episode_name = ed.name
)
"""

PLAY_ENRICHMENT_SQL = STACKED_SQL + ENRICH_SQL + """
SELECT obs_id, master_metadata_track_name, episode_name, duration_ms, explicit, popularity, disc_number,
       track_number, is_local, album_type, album_total_tracks, type, language, release_date_precision,
       is_playable, show_media_type
FROM en
"""


def sampled_dataset_load(spark: SparkSession, data_dir: str, sampling: Sampling | None = None) -> DataFrame:
    """A part of the plays with attributes from a part of the catalog files, for quick trial runs.

    Without ``sampling``, a tenth of the labelled plays and half of the files are loaded.
    """
    files = read_table(spark, data_dir, "api_files")
    sampling = sampling or Sampling(frac=0.1, max_files=files.count() // 2)
    logs = [read_table(spark, data_dir, name) for name in ("plays", "plays_test")]
    plays = sampled_plays(stack_play_logs(*logs), *logs, sampling)
    plays = plays.select("obs_id", "from_test", "master_metadata_track_name", "episode_name")
    out = enrich(plays, *sampled_records(files, *catalogs(spark, data_dir), sampling))
    return out.select("obs_id", "from_test", *ENRICHMENT_COLUMNS)


SAMPLED_DATASET_LOAD_SQL = (
    STACKED_SQL
    + f"""
, kept AS ({training_row_sample_sql(0.1)})
, picked AS (SELECT file_name FROM (SELECT file_name, row_number() OVER (ORDER BY md5('1234:' || file_name), file_name) AS rk
                                    FROM api_files) WHERE rk <= (SELECT count(*) // 2 FROM api_files))
, pt AS (SELECT * FROM track_docs WHERE file_name IN (FROM picked) AND starts_with(file_name, 'spotify_track'))
, pe AS (SELECT * FROM episode_docs WHERE file_name IN (FROM picked) AND starts_with(file_name, 'spotify_episode'))
"""
    + ENRICH_SQL.replace("FROM track_docs", "FROM pt").replace("FROM episode_docs", "FROM pe")
    + f"SELECT obs_id, from_test, {', '.join(ENRICHMENT_COLUMNS)} FROM en WHERE obs_id IN (SELECT obs_id FROM kept)\n"
)


def play_enrichment_by_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog attributes attached by the played item's URI, which titles cannot confuse."""
    plays = play_log(spark, data_dir).select("obs_id", "spotify_track_uri", "spotify_episode_uri")
    tracks, episodes = catalogs(spark, data_dir)
    t = keep_first(
        tracks,
        "uri",
        "file_name",
        {
            "_t_duration_ms": "duration_ms",
            "_t_explicit": "explicit",
            "popularity": "popularity",
            "album_type": F.col("album.type"),
        },
    ).withColumnRenamed("uri", "_t_uri").withColumn("_t_hit", F.lit(True))
    e = keep_first(
        episodes,
        "uri",
        "file_name",
        {"_e_duration_ms": "duration_ms", "_e_explicit": "explicit", "show_media_type": F.col("show.media_type")},
    ).withColumnRenamed("uri", "_e_uri").withColumn("_e_hit", F.lit(True))
    out = attach(plays, t, "spotify_track_uri", "_t_uri")
    out = attach(out, e, "spotify_episode_uri", "_e_uri")
    matched = (
        F.when(F.col("_t_hit"), F.lit("track")).when(F.col("_e_hit"), F.lit("episode")).otherwise(F.lit("none"))
    )
    return out.select(
        "obs_id",
        F.coalesce("_t_duration_ms", "_e_duration_ms").alias("duration_ms"),
        F.coalesce("_t_explicit", "_e_explicit").alias("explicit"),
        "popularity",
        "album_type",
        "show_media_type",
        matched.alias("matched"),
    )


PLAY_ENRICHMENT_BY_URI_SQL = STACKED_SQL + """
, td AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uri ORDER BY file_name) AS rk
                        FROM track_docs WHERE uri IS NOT NULL) WHERE rk = 1)
, ed AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uri ORDER BY file_name) AS rk
                        FROM episode_docs WHERE uri IS NOT NULL) WHERE rk = 1)
SELECT l.obs_id, coalesce(td.duration_ms, ed.duration_ms) AS duration_ms, coalesce(td.explicit, ed.explicit) AS explicit,
       td.popularity, td.album.type AS album_type, ed."show".media_type AS show_media_type,
       CASE WHEN td.uri IS NOT NULL THEN 'track' WHEN ed.uri IS NOT NULL THEN 'episode' ELSE 'none' END AS matched
FROM l LEFT JOIN td ON l.spotify_track_uri = td.uri LEFT JOIN ed ON l.spotify_episode_uri = ed.uri
"""


def play_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the stacked, enriched log (all rows, repeats included).

    One aggregation pass counts the nulls of every column; the one-row result
    is then unpivoted to one row per column.
    """
    plays = stack_play_logs(
        read_table(spark, data_dir, "plays"), read_table(spark, data_dir, "plays_test"), dedup=False
    ).select(*PLAY_COLUMNS)
    wide = enrich(plays, *catalogs(spark, data_dir))
    columns = [*PLAY_COLUMNS, *ENRICHMENT_COLUMNS]
    counts = wide.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{n}") for n, c in enumerate(columns)],
    )
    stacked = F.stack(
        F.lit(len(columns)),
        *[x for n, c in enumerate(columns) for x in (F.lit(c), F.col(f"_null_{n}"))],
    )
    return counts.select(stacked.alias("column_name", "null_count"), F.col("_rows").alias("row_count"))


PLAY_NULL_PROFILE_SQL = (
    """
WITH l AS (SELECT * FROM plays UNION ALL BY NAME SELECT * FROM plays_test)
"""
    + ENRICH_SQL
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
        f"count(*)::BIGINT AS row_count FROM en"
        for c in [*PLAY_COLUMNS, *ENRICHMENT_COLUMNS]
    )
)


def skip_rate_by_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip rate of explicit and non-explicit plays (merged track and episode flag)."""
    r = labelled_log(spark, data_dir).withColumn("skipped", skipped())
    r = r.select("master_metadata_track_name", "episode_name", "skipped")
    out = enrich(r, *catalogs(spark, data_dir))
    return rate_by(out, ["explicit"]).select("explicit", "plays", "skip_rate")


LABELLED_ENRICHED_RATES_SQL = STACKED_SQL + ENRICH_SQL + """
SELECT {key}, count(*)::BIGINT AS plays,
       avg(CASE WHEN reason_end IN ('fwdbtn', 'unknown') THEN 1 ELSE 0 END) AS skip_rate
FROM en WHERE NOT from_test AND {cond} GROUP BY 1
"""

SKIP_RATE_BY_EXPLICIT_SQL = LABELLED_ENRICHED_RATES_SQL.format(key="explicit", cond="explicit IS NOT NULL")


def skip_rate_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip rate per popularity band (0, 10, ..., 100) of the track's first catalog record."""
    r = labelled_log(spark, data_dir).withColumn("skipped", skipped())
    r = r.select("master_metadata_track_name", "episode_name", "skipped")
    out = enrich(r, *catalogs(spark, data_dir))
    band = (F.floor(F.col("popularity") / 10) * 10).cast("long").alias("band")
    return rate_by(out, [band]).select("band", "plays", "skip_rate")


SKIP_RATE_BY_POPULARITY_SQL = LABELLED_ENRICHED_RATES_SQL.format(
    key="(floor(popularity / 10) * 10)::BIGINT AS band", cond="popularity IS NOT NULL"
)


def release_day(text: Column) -> Column:
    """First day of a release date given as YYYY, YYYY-MM or YYYY-MM-DD; null otherwise."""
    return (
        F.when(F.length(text) == 4, F.try_to_date(F.concat(text, F.lit("-01-01")), "yyyy-MM-dd"))
        .when(F.length(text) == 7, F.try_to_date(F.concat(text, F.lit("-01")), "yyyy-MM-dd"))
        .when(F.length(text) == 10, F.try_to_date(text, "yyyy-MM-dd"))
    )


def completed_years(start: Column, end: Column) -> Column:
    """Whole years from ``start`` to ``end`` (a year counts once its anniversary is reached)."""
    before_anniversary = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return (F.year(end) - F.year(start) - F.when(before_anniversary, 1).otherwise(0)).cast("long")


def skip_rate_by_release_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip rate of labelled music plays by the album's age in whole years at play time (UTC date)."""
    r = labelled_log(spark, data_dir, F.col("master_metadata_track_name").isNotNull()).withColumn("skipped", skipped())
    r = r.select("ts", "master_metadata_track_name", "episode_name", "skipped")
    out = enrich(r, *catalogs(spark, data_dir))
    age = completed_years(release_day(F.col("album_release_date")), F.to_date("ts")).alias("age_years")
    return rate_by(out, [age]).select("age_years", "plays", "skip_rate")


SKIP_RATE_BY_RELEASE_AGE_SQL = STACKED_SQL + ENRICH_SQL + """
, g AS (
  SELECT *, CASE length(td_release) WHEN 4 THEN try_cast(td_release || '-01-01' AS DATE)
                                   WHEN 7 THEN try_cast(td_release || '-01' AS DATE)
                                   WHEN 10 THEN try_cast(td_release AS DATE) END AS rel,
            CAST(timezone('UTC', ts) AS DATE) AS d
  FROM (SELECT en.*, td2.album.release_date AS td_release FROM en
        LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY file_name) AS rk
                                  FROM track_docs WHERE name IS NOT NULL) WHERE rk = 1) td2
        ON en.master_metadata_track_name = td2.name)
  WHERE NOT from_test
)
SELECT (year(d) - year(rel) - CASE WHEN month(d) < month(rel) OR (month(d) = month(rel) AND day(d) < day(rel))
                                   THEN 1 ELSE 0 END)::BIGINT AS age_years,
       count(*)::BIGINT AS plays,
       avg(CASE WHEN reason_end IN ('fwdbtn', 'unknown') THEN 1 ELSE 0 END) AS skip_rate
FROM g WHERE rel IS NOT NULL GROUP BY 1
"""
