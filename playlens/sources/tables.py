"""Reading the stored tables of a data folder.

A data folder holds one Parquet table per name: the labelled play log ``plays``,
the unlabelled ``plays_test``, the parsed catalogs ``track_docs`` and
``episode_docs``, the catalog folder listing ``api_files`` and the fixed
``country_offsets`` table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.session import use_utc

# The 22 columns of the play log, in export order (plays_test lacks reason_end).
PLAY_COLUMNS = [
    "obs_id",
    "ts",
    "offline_timestamp",
    "username",
    "platform",
    "conn_country",
    "ip_addr",
    "master_metadata_track_name",
    "master_metadata_album_artist_name",
    "master_metadata_album_album_name",
    "spotify_track_uri",
    "episode_name",
    "episode_show_name",
    "spotify_episode_uri",
    "audiobook_title",
    "audiobook_uri",
    "audiobook_chapter_uri",
    "audiobook_chapter_title",
    "shuffle",
    "offline",
    "incognito_mode",
    "reason_end",
]

# Column added to the stacked log: true for rows that came from the unlabelled file.
FROM_TEST = "from_test"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; timestamps are interpreted in UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where nothing is stored; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def table_files(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """The files of these tables: ``table``, ``path`` and a ``mark`` that changes when one is rewritten.

    Only the folders are listed; no file is opened.
    """
    listings = [
        spark.read.format("binaryFile").load(table_path(data_dir, table)).select(
            F.lit(table).alias("table"), "path", F.concat_ws("|", "path", "length", F.unix_micros("modificationTime")).alias("mark")
        )
        for table in tables
    ]
    return reduce(DataFrame.unionByName, listings)


def input_fingerprint(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """A text that changes when a file of these tables is added, removed or rewritten."""
    files = table_files(spark, data_dir, *tables).select(F.xxhash64("table", "mark").cast("decimal(38,0)").alias("file"))
    return "|".join([data_dir, *map(str, files.agg(F.count("*"), F.sum("file")).first())])


def distinct_plays(plays: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per obs_id, optionally only the rows satisfying ``where``.

    Export repeats share an obs_id and are identical, so keeping any one row per
    id is exact, and a row filter may run before the deduplication: it then
    reaches the Parquet scan and shrinks the shuffle. Ids are spread evenly, and
    Catalyst prunes the columns the caller does not use before the shuffle.
    """
    if where is not None:
        plays = plays.where(where)
    return plays.dropDuplicates(["obs_id"])


def stack_play_logs(
    plays: DataFrame, plays_test: DataFrame, dedup: bool = True, where: Column | None = None
) -> DataFrame:
    """Labelled and unlabelled logs stacked by column name, with ``from_test``.

    ``reason_end`` is null for every unlabelled row. With ``dedup`` the labelled
    log keeps one row per obs_id (the unlabelled log carries each id once).
    ``where`` keeps only matching rows of both logs (it must not use reason_end).
    """
    if where is not None:
        plays, plays_test = plays.where(where), plays_test.where(where)
    labelled = distinct_plays(plays) if dedup else plays
    labelled = labelled.withColumn(FROM_TEST, F.lit(False))
    unlabelled = plays_test.withColumn(FROM_TEST, F.lit(True))
    if "reason_end" not in plays_test.columns:
        unlabelled = unlabelled.withColumn("reason_end", F.lit(None).cast("string"))
    return labelled.unionByName(unlabelled, allowMissingColumns=True)


def labelled_log(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """The labelled play log, one row per obs_id (only rows matching ``where``, if given)."""
    return distinct_plays(read_table(spark, data_dir, "plays"), where)


def play_log(spark: SparkSession, data_dir: str, dedup: bool = True, where: Column | None = None) -> DataFrame:
    """Labelled and unlabelled logs stacked (see :func:`stack_play_logs`)."""
    return stack_play_logs(
        read_table(spark, data_dir, "plays"), read_table(spark, data_dir, "plays_test"), dedup=dedup, where=where
    )
