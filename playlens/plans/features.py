"""The skip model's feature table and the jobs around it.

``skip_feature_matrix`` turns both play logs and both catalogs into one feature
row per play: outcome and split flags, category codes, client flags, the
listener's daypart profile, local calendar features, session and repeat
features and catalog attributes. Train and test plays are featurised together,
so look-ahead features (session length, daypart counts) see every play.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.labels import flag_or, is_test, target
from playlens.functions.localtime import with_local_time
from playlens.functions.platform import platform_os
from playlens.operators.auc import grouped_auc
from playlens.operators.catalog import attach
from playlens.operators.encoding import encode, fit_dictionaries
from playlens.operators.ordering import kth_smallest
from playlens.operators.sessions import WHOLE_TIMELINE_PLAYS, long_timelines, prior_counts, sessionize
from playlens.plans import catalogs as catalog_jobs
from playlens.plans import listening as listening_jobs
from playlens.plans.catalogs import enrich
from playlens.plans.listening import daypart_counts
from playlens.session import discard, stored
from playlens.sources.tables import PLAY_COLUMNS, play_log, read_table

# The categorical columns that get integer codes (first-appearance order).
DICTIONARY_COLUMNS = [
    "master_metadata_album_album_name",
    "master_metadata_album_artist_name",
    "master_metadata_track_name",
    "platform",
    "username",
    "episode_name",
    "episode_show_name",
    "conn_country",
    "ip_addr",
    "album_type",
    "release_date_precision",
    "explicit",
    "is_local",
    "is_playable",
    "type",
    "language",
    "show_media_type",
    "time_of_day",
]

# Codes the feature table uses: output column -> coded column.
ENCODED_FEATURES = {
    "int_time_of_day": "time_of_day",
    "int_username": "username",
    "int_conn_country": "conn_country",
    "int_episode_name": "episode_name",
    "int_master_metadata_track_name": "master_metadata_track_name",
    "int_master_metadata_album_artist_name": "master_metadata_album_artist_name",
    "int_explicit": "explicit",
    "int_is_local": "is_local",
    "int_is_playable": "is_playable",
    "int_album_type": "album_type",
    "int_release_date_precision": "release_date_precision",
    "int_type": "type",
    "int_language": "language",
    "int_show_media_type": "show_media_type",
}

FEATURE_COLUMNS = [
    "obs_id",
    "target",
    "is_test",
    "int_time_of_day",
    "int_username",
    "int_conn_country",
    "int_episode_name",
    "int_master_metadata_track_name",
    "int_master_metadata_album_artist_name",
    "shuffle",
    "offline",
    "incognito_mode",
    "count_morning",
    "count_noon",
    "count_afternoon",
    "count_night",
    "day_of_week",
    "hour",
    "is_weekend",
    "ts_diff",
    "session_pos",
    "session_len",
    "user_track_count",
    "user_artist_count",
    "disc_number",
    "popularity",
    "track_number",
    "duration_ms",
    "album_total_tracks",
    "int_explicit",
    "int_is_local",
    "int_is_playable",
    "int_album_type",
    "int_release_date_precision",
    "int_type",
    "int_language",
    "int_show_media_type",
    "platform_os",
]

# Play-log columns that features are made of.
USED_COLUMNS = [
    "obs_id",
    "ts",
    "username",
    "platform",
    "conn_country",
    "master_metadata_track_name",
    "master_metadata_album_artist_name",
    "episode_name",
    "shuffle",
    "offline",
    "incognito_mode",
    "reason_end",
]

# Features that are catalog attributes or local time as they are.
OWN_FEATURES = [
    "day_of_week",
    "hour",
    "is_weekend",
    "disc_number",
    "popularity",
    "track_number",
    "duration_ms",
    "album_total_tracks",
]

# Counts of a listener's earlier plays: output column -> what is repeated.
REPEATS = {
    "user_track_count": "master_metadata_track_name",
    "user_artist_count": "master_metadata_album_artist_name",
}

# Columns that are identifiers, outcome or split flags rather than model inputs.
NON_INPUT_COLUMNS = ("obs_id", "target", "is_test")


def require_play_columns(df: DataFrame, optional: tuple[str, ...] = ()) -> None:
    """Fail when a declared play-log column is missing."""
    missing = [c for c in PLAY_COLUMNS if c not in df.columns and c not in optional]
    if missing:
        raise ValueError(f"play log lacks declared columns: {missing}")


def described_plays(
    plays: DataFrame, track_docs: DataFrame, episode_docs: DataFrame, offsets: DataFrame
) -> DataFrame:
    """Stacked plays with catalog attributes and local time columns (inputs to the dictionaries)."""
    require_play_columns(plays)
    wide = enrich(plays, track_docs, episode_docs)
    return with_local_time(wide, offsets)


def sequence_features(plays: DataFrame, most: int = WHOLE_TIMELINE_PLAYS) -> DataFrame:
    """Add each play's gap, session position and length, and repeat counts of track and artist.

    The plays of most listeners are dealt by listener once, which serves all of these. Those of
    a listener with more than ``most`` plays, and those without a listener, are too many for one
    task: their timelines are cut into days. There both steps start from the narrow (id,
    listener, time, titles) projection and join by obs_id, so neither is repeated inside the
    other's summaries. ``plays`` is read several times.
    """
    added = ["ts_diff", "session_pos", "session_len", *REPEATS]
    long = F.broadcast(long_timelines(plays, most=most).withColumn("_long", F.lit(True)))
    marked = plays.join(long, "username", "left").withColumn("_long", F.col("_long").isNotNull() | F.col("username").isNull())
    whole = marked.where(~F.col("_long")).select(*plays.columns)
    whole = prior_counts(sessionize(whole, bucket_seconds=None), REPEATS, bucket_seconds=None)
    cut = marked.where("_long").select(*plays.columns)
    narrow = cut.select("obs_id", "username", "ts", *REPEATS.values())
    sessions = sessionize(narrow.select("obs_id", "username", "ts"))
    repeats = prior_counts(narrow, REPEATS)
    both = sessions.join(repeats.select("obs_id", *REPEATS), "obs_id").select("obs_id", *added)
    return whole.select(*plays.columns, *added).unionByName(cut.join(both, "obs_id"))


def describe_for_model(
    plays: DataFrame, track_docs: DataFrame, episode_docs: DataFrame, offsets: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """What features need of each play by itself: its catalog attributes, local time, flags and names.

    Columns in ``keep`` stay too.

    The table is stored, as the features are computed from it in several passes.
    """
    require_play_columns(plays)
    # Columns that no feature uses would be shuffled along with the rest.
    wide = with_local_time(enrich(plays.select(*USED_COLUMNS, *keep), track_docs, episode_docs), offsets)
    return stored(
        wide.select(
            "obs_id",
            "ts",
            target(),
            is_test(),
            *ENCODED_FEATURES.values(),
            *[flag_or(flag) for flag in ("shuffle", "offline", "incognito_mode")],
            *OWN_FEATURES,
            platform_os(F.col("platform")).alias("platform_os"),
            *keep,
        )
    )


def build_feature_matrix(
    plays: DataFrame, track_docs: DataFrame, episode_docs: DataFrame, offsets: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The feature table from a stacked play log (one row per obs_id) and the catalogs, and its columns in ``keep``."""
    described = describe_for_model(plays, track_docs, episode_docs, offsets, keep)
    features = features_of(described, keep)
    discard(described)
    return features


def features_of(described: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The feature table of described plays, with codes fitted on these plays.

    It is computed from a stored table of codes, so ``described`` is no longer read afterwards.
    """
    dictionaries = stored(fit_dictionaries(described, list(ENCODED_FEATURES.values())))
    coded = encode(described, dictionaries, ENCODED_FEATURES)
    # From here on codes stand for names: as exact, and far smaller. Code 0 is a missing name.
    names = [c for c in ENCODED_FEATURES.values() if c != "time_of_day"]
    coded = stored(coded.drop(*names))
    discard(dictionaries)
    coded = coded.withColumns({c: F.nullif(F.col(f"int_{c}"), F.lit(0)) for c in ("username", *REPEATS.values())})
    profile = daypart_counts(coded.select("username", "time_of_day"))
    with_profile = attach(sequence_features(coded), profile.withColumnRenamed("username", "_p_user"), "username", "_p_user")
    return with_profile.select(*FEATURE_COLUMNS, *keep)


def inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        play_log(spark, data_dir),
        read_table(spark, data_dir, "track_docs"),
        read_table(spark, data_dir, "episode_docs"),
        read_table(spark, data_dir, "country_offsets"),
    )


def category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes for the eighteen categorical columns, by first appearance in obs_id order."""
    described = described_plays(*inputs(spark, data_dir))
    return fit_dictionaries(described, DICTIONARY_COLUMNS)


def skip_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model-ready feature row per play of both logs."""
    return build_feature_matrix(*inputs(spark, data_dir))


def is_labelled(plays: DataFrame) -> Column:
    """Whether a row of a play log, or of a table made from one, has an end reason."""
    return F.col("reason_end").isNotNull() if "reason_end" in plays.columns else ~F.col("is_test")


def split_column(
    plays: DataFrame, holdout_share: float = 0.1, id_col: str = "obs_id", holdout_rows: int | None = None
) -> DataFrame:
    """Add ``split``: unlabelled plays are 'test'; the last share of labelled plays by id 'holdout'.

    With ``n`` labelled plays, the ``int(share * n)`` with the largest ids hold
    out (none when that is 0), or ``holdout_rows`` of them where that is given. The cut-off id is found exactly from bucket
    counts, so the split itself is a plain comparison.
    """
    known = is_labelled(plays)
    labelled = plays.where(known)
    n = labelled.count()
    h = int(holdout_share * n) if holdout_rows is None else holdout_rows
    if h == 0:
        split = F.when(known, F.lit("train")).otherwise(F.lit("test"))
    else:
        cutoff = kth_smallest(labelled, id_col, n - h + 1, rows=n)
        split = (
            F.when(~known, F.lit("test"))
            .when(F.col(id_col) >= F.lit(cutoff), F.lit("holdout"))
            .otherwise(F.lit("train"))
        )
    return plays.withColumn("split", split)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play's split: train, holdout (last tenth of labelled plays by id) or test."""
    plays = play_log(spark, data_dir).select("obs_id", "reason_end")
    return split_column(plays).select("obs_id", "split")


HOLDOUT_SPLIT_SQL = """
WITH l AS (SELECT obs_id, reason_end FROM (SELECT DISTINCT * FROM plays)
           UNION ALL BY NAME SELECT obs_id FROM plays_test),
lab AS (SELECT obs_id, row_number() OVER (ORDER BY obs_id DESC) AS rk, count(*) OVER () AS n
        FROM l WHERE reason_end IS NOT NULL)
SELECT l.obs_id, CASE WHEN l.reason_end IS NULL THEN 'test'
                      WHEN lab.rk <= floor(0.1 * lab.n) THEN 'holdout' ELSE 'train' END AS split
FROM l LEFT JOIN lab ON l.obs_id = lab.obs_id
"""


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the inputs, the stacked log and the three splits."""
    parts = []
    for name in ("plays", "plays_test", "track_docs", "episode_docs"):
        t = read_table(spark, data_dir, name)
        parts.append(t.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("dataset"), "n_rows", F.lit(len(t.columns)).alias("n_columns")
        ))
    plays, test = read_table(spark, data_dir, "plays"), read_table(spark, data_dir, "plays_test")
    combined = plays.select("obs_id").unionByName(test.select("obs_id"))
    parts.append(combined.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("combined").alias("dataset"), "n_rows", F.lit(len(PLAY_COLUMNS)).alias("n_columns")
    ))
    names = ("train", "holdout", "test")
    counts = holdout_split(spark, data_dir).agg(
        *[F.count_if(F.col("split") == s).alias(s) for s in names]
    )
    per_split = counts.select(
        F.stack(F.lit(len(names)), *[x for s in names for x in (F.lit(s), F.col(s))]).alias("dataset", "n_rows")
    )
    parts.append(per_split.select("dataset", "n_rows", F.lit(None).cast("int").alias("n_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_SHAPES_SQL = """
WITH l AS (SELECT obs_id, reason_end FROM (SELECT DISTINCT * FROM plays)
           UNION ALL BY NAME SELECT obs_id FROM plays_test),
lab AS (SELECT obs_id, row_number() OVER (ORDER BY obs_id DESC) AS rk, count(*) OVER () AS n
        FROM l WHERE reason_end IS NOT NULL),
sp AS (SELECT CASE WHEN l.reason_end IS NULL THEN 'test'
                   WHEN lab.rk <= floor(0.1 * lab.n) THEN 'holdout' ELSE 'train' END AS split
       FROM l LEFT JOIN lab ON l.obs_id = lab.obs_id)
SELECT 'plays' AS dataset, (SELECT count(*) FROM plays)::BIGINT AS n_rows,
       (SELECT count(*) FROM (DESCRIBE plays))::INT AS n_columns
UNION ALL SELECT 'plays_test', (SELECT count(*) FROM plays_test), (SELECT count(*) FROM (DESCRIBE plays_test))
UNION ALL SELECT 'track_docs', (SELECT count(*) FROM track_docs), (SELECT count(*) FROM (DESCRIBE track_docs))
UNION ALL SELECT 'episode_docs', (SELECT count(*) FROM episode_docs), (SELECT count(*) FROM (DESCRIBE episode_docs))
UNION ALL SELECT 'combined', (SELECT count(*) FROM plays) + (SELECT count(*) FROM plays_test), 22
UNION ALL SELECT 'train', (SELECT count(*) FROM sp WHERE split = 'train'), NULL
UNION ALL SELECT 'holdout', (SELECT count(*) FROM sp WHERE split = 'holdout'), NULL
UNION ALL SELECT 'test', (SELECT count(*) FROM sp WHERE split = 'test'), NULL
"""


def feature_auc_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact single-feature ROC AUC of every model feature on the labelled plays."""
    fm = skip_feature_matrix(spark, data_dir).where(~F.col("is_test"))
    features = [c for c in FEATURE_COLUMNS if c not in (*NON_INPUT_COLUMNS, "platform_os")]
    long = fm.select(
        F.col("target"),
        F.stack(
            F.lit(len(features)),
            *[x for c in features for x in (F.lit(c), F.col(c).cast("double"))],
        ).alias("feature", "value"),
    )
    aucs = grouped_auc(long, "value", "target", groups=["feature"])
    return aucs.select("feature", "n", "auc")


def _dictionary_sql_parts() -> tuple[str, str]:
    casts = ", ".join(f"{c}::VARCHAR AS {c}" for c in DICTIONARY_COLUMNS)
    names = ", ".join(DICTIONARY_COLUMNS)
    cte = f"""
, dsrc AS (SELECT obs_id, {casts} FROM lf)
, dfirst AS (
  SELECT column_name, value, min(obs_id) AS first_obs_id
  FROM (UNPIVOT dsrc ON {names} INTO NAME column_name VALUE value) GROUP BY 1, 2
)
, dict AS (
  SELECT column_name, value,
         row_number() OVER (PARTITION BY column_name ORDER BY first_obs_id)::INT AS code, first_obs_id
  FROM dfirst
)
"""
    return cte, names


def feature_table_sql() -> str:
    """SQL for the feature table as a ``fm`` CTE (used to check the Spark job)."""
    C, Lst = catalog_jobs, listening_jobs
    dict_cte, _ = _dictionary_sql_parts()
    local_sql = Lst.LOCAL_SQL.replace("FROM l LEFT JOIN country_offsets", "FROM en l LEFT JOIN country_offsets")
    sessions_sql = Lst.SESSIONS_SQL.replace("FROM l\n)", "FROM lf\n)")
    repeats_sql = Lst.REPEATS_SQL.replace("FROM l\n)", "FROM sess\n)")
    code_joins = "\n".join(
        f"LEFT JOIN dict d{n} ON d{n}.column_name = '{col}' AND d{n}.value = r.{col}::VARCHAR"
        for n, col in enumerate(ENCODED_FEATURES.values())
    )
    code_cols = "".join(
        f"  coalesce(d{n}.code, 0)::INT AS {name},\n" for n, name in enumerate(ENCODED_FEATURES)
    )
    return (
        Lst.STACKED_SQL
        + C.ENRICH_SQL
        + local_sql
        + dict_cte
        + sessions_sql
        + repeats_sql
        + """
, prof AS (
  SELECT username,
    count(*) FILTER (WHERE time_of_day = 'morning')::BIGINT AS count_morning,
    count(*) FILTER (WHERE time_of_day = 'noon')::BIGINT AS count_noon,
    count(*) FILTER (WHERE time_of_day = 'afternoon')::BIGINT AS count_afternoon,
    count(*) FILTER (WHERE time_of_day = 'night')::BIGINT AS count_night
  FROM lf WHERE username IS NOT NULL GROUP BY 1
)
, fm0 AS (
SELECT r.obs_id,
  CASE WHEN r.reason_end = 'fwdbtn' THEN 1 ELSE 0 END AS target,
  r.reason_end IS NULL AS is_test,
"""
        + code_cols
        + """  coalesce(r.shuffle, true) AS shuffle, coalesce(r.offline, true) AS offline,
  coalesce(r.incognito_mode, true) AS incognito_mode,
  p.count_morning, p.count_noon, p.count_afternoon, p.count_night,
  r.day_of_week, r.hour, r.is_weekend, r.ts_diff::DOUBLE AS ts_diff, r.session_pos::BIGINT AS session_pos,
  r.session_len::BIGINT AS session_len, r.user_track_count::BIGINT AS user_track_count,
  r.user_artist_count::BIGINT AS user_artist_count, r.disc_number, r.popularity, r.track_number,
  r.duration_ms, r.album_total_tracks,
  """
        + Lst.PLATFORM_OS_SQL.replace("platform", "r.platform", 1)
        + """ AS platform_os
FROM rep r LEFT JOIN prof p ON r.username = p.username
"""
        + code_joins
        + "\n)\n, fm AS (SELECT "
        + ", ".join(FEATURE_COLUMNS)
        + " FROM fm0)\n"
    )


SKIP_FEATURE_MATRIX_SQL = feature_table_sql() + "SELECT * FROM fm\n"

CATEGORY_DICTIONARIES_SQL = (
    listening_jobs.STACKED_SQL
    + catalog_jobs.ENRICH_SQL
    + listening_jobs.LOCAL_SQL.replace(
        "FROM l LEFT JOIN country_offsets", "FROM en l LEFT JOIN country_offsets"
    )
    + _dictionary_sql_parts()[0]
    + "SELECT column_name, value, code, first_obs_id FROM dict\n"
)

_SCREENED = [c for c in FEATURE_COLUMNS if c not in (*NON_INPUT_COLUMNS, "platform_os")]

FEATURE_AUC_SCREENING_SQL = (
    feature_table_sql()
    + ", lsrc AS (SELECT target, "
    + ", ".join(f"{c}::DOUBLE AS {c}" for c in _SCREENED)
    + " FROM fm WHERE NOT is_test)\n"
    + ", lng AS (UNPIVOT lsrc ON "
    + ", ".join(_SCREENED)
    + """ INTO NAME feature VALUE value)
, sg2 AS (SELECT feature, value, sum(target) AS pos, count(*) - sum(target) AS neg FROM lng GROUP BY 1, 2)
, c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY feature ORDER BY value
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM sg2)
SELECT feature, (sum(pos) + sum(neg))::BIGINT AS n,
       CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM c GROUP BY 1
"""
)


def write_feature_table(spark: SparkSession, data_dir: str, table_root: str) -> DataFrame:
    """Compute the feature table with one 0/1 column ``platform_os_<value>`` per OS value and store it.

    The table is committed as a snapshot (:mod:`playlens.operators.upsert`):
    the rows are written completely before the commit is recorded, so a job
    stopped part-way leaves no partial table and a re-run commits a whole one.
    """
    from playlens.operators.boosting import os_indicator_names, with_os_indicators
    from playlens.operators.upsert import SnapshotTable

    table = skip_feature_matrix(spark, data_dir).checkpoint()
    wide, _ = with_os_indicators(table, os_indicator_names(table))
    return SnapshotTable(spark, table_root).commit(wide, "features")
