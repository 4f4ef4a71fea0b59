"""Reading the folder of catalog JSON files into flat track and episode tables.

The download folder holds one JSON document per catalog record, named
``spotify_track_<id>.json`` or ``spotify_episode_<id>.json``, next to files of
other kinds (artists, shows, logs). Each catalog is one scan of the folder with
a file-name glob and a declared schema (so the thousands of small files are
not sampled for inference), keeping the source file name. Nested objects are
flattened to ``<parent>_<field>``, link and id fields are dropped, and list
fields become JSON array text.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from playlens.sources.sampling import Sampling, sample_files

TRACK_GLOB = "spotify_track*"
EPISODE_GLOB = "spotify_episode*"

OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
# What opening one more file counts as when files are dealt to tasks.
RECORD_OPEN_COST = 65_536

# Declared schemas: the fields the flat tables keep (others in the files are ignored).
TRACK_SCHEMA = (
    "name string, explicit boolean, is_local boolean, duration_ms long, disc_number long, "
    "track_number long, popularity long, available_markets array<string>, "
    "album struct<name: string, album_type: string, type: string, total_tracks: long, "
    "release_date: string, release_date_precision: string, available_markets: array<string>>"
)
EPISODE_SCHEMA = (
    "name string, type string, language string, languages array<string>, release_date string, "
    "release_date_precision string, explicit boolean, is_externally_hosted boolean, is_playable boolean, "
    "duration_ms long, show struct<name: string, publisher: string, type: string, total_episodes: long, "
    "media_type: string, languages: array<string>, is_externally_hosted: boolean, explicit: boolean, "
    "available_markets: array<string>>"
)


def list_text(c: Column) -> Column:
    """A list as JSON array text in list order, e.g. ["AR","ES"]; an empty list is []."""
    return F.to_json(c)


def picked_paths(spark: SparkSession, folder: str, sampling: Sampling) -> list[str] | None:
    """Paths of a seeded sample of the folder's files; None for all. Files are listed, not read."""
    if sampling.max_files is None:
        return None
    files = spark.read.format("binaryFile").load(folder).select("path", F.substring_index("path", "/", -1).alias("file_name"))
    picked = sample_files(files, sampling.seed, sampling.max_files)
    return [row.path for row in files.join(picked, "file_name", "left_semi").select("path").collect()]


def read_catalog(spark: SparkSession, folder: str, glob: str, schema: str, paths: list[str] | None = None) -> DataFrame:
    """Raw records of the files matching ``glob`` (case-sensitive), with ``file_name``.

    With ``paths``, only these files are opened.
    """
    if paths is not None:
        paths = [path for path in paths if fnmatchcase(path.rsplit("/", 1)[-1], glob)]
        if not paths:
            return spark.createDataFrame([], schema).withColumn("file_name", F.lit(None).cast("string"))
    return (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("pathGlobFilter", glob)
        .option("mode", "FAILFAST")
        .json(folder if paths is None else paths)
        .select("*", source_file_name().alias("file_name"))
    )


def source_file_name() -> Column:
    """The record's file name as stored on disk.

    Spark reports file names URI-encoded (a space is %20); percent escapes are
    decoded, and a literal '+' is protected first because URL decoding would
    read it as a space.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def flatten(df: DataFrame, sep: str = "_", lists_as_json: bool = True) -> DataFrame:
    """Nested struct fields become top-level columns ``parent<sep>child`` (recursively, in schema order).

    Lists are not exploded; with ``lists_as_json`` they become JSON array text.
    """
    columns: list[Column] = []

    def walk(dtype: StructType, path: list[str]) -> None:
        for field in dtype.fields:
            here = [*path, field.name]
            if isinstance(field.dataType, StructType):
                walk(field.dataType, here)
                continue
            col = F.col(".".join(f"`{p}`" for p in here))
            if lists_as_json and isinstance(field.dataType, ArrayType):
                col = list_text(col)
            columns.append(col.alias(sep.join(here)))

    walk(df.schema, [])
    return df.select(*columns)


def read_track_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Flat track table: one row per track file (fields outside the declared schema are dropped)."""
    raw = read_catalog(spark, folder, TRACK_GLOB, TRACK_SCHEMA)
    return flatten(raw.select("file_name", *[c for c in raw.columns if c != "file_name"]))


def read_episode_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Flat episode table: one row per episode file (fields outside the declared schema are dropped)."""
    raw = read_catalog(spark, folder, EPISODE_GLOB, EPISODE_SCHEMA)
    return flatten(raw.select("file_name", *[c for c in raw.columns if c != "file_name"]))


@contextmanager
def many_files_a_task(spark: SparkSession) -> Iterator[None]:
    """Let a task read up to some thousand files of one record each.

    Spark counts 4 MB for opening a file, so a task would get 32 of them. Starting the tasks and
    writing a table part for each would then take longer than reading.
    """
    before = spark.conf.get(OPEN_COST_CONF)
    spark.conf.set(OPEN_COST_CONF, RECORD_OPEN_COST)
    try:
        yield
    finally:
        spark.conf.set(OPEN_COST_CONF, before)


def ingest_catalog(spark: SparkSession, folder: str, out_path: str, kind: str) -> DataFrame:
    """Read the ``kind`` ('track' or 'episode') files of ``folder`` and write the flat Parquet table."""
    reader = read_track_catalog if kind == "track" else read_episode_catalog
    with many_files_a_task(spark):
        reader(spark, folder).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
