"""Spark session settings the jobs rely on."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playlens import __version__

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "playlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Times in the play log are UTC instants; every calendar computation (hour, day,
    weekday) is done in UTC, so the session time zone is pinned to UTC. Adaptive
    query execution is on so that joins and skewed partitions are re-planned from
    runtime sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Streaming deduplication remembers every play id; RocksDB keeps that
        # state on local disk instead of the executor heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all jobs interpret timestamps in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


WORK_DIR_CONF = "spark.playlens.workDir"


def shared_work_dir(spark: SparkSession, sub: str) -> str:
    """A folder for tables a job must keep (snapshots, stored models, stream state).

    It lies under ``spark.playlens.workDir`` when that is set, else under the
    cluster's checkpoint directory (``spark.checkpoint.dir`` or the one set on
    the SparkContext): the shared, fault-tolerant location the cluster names
    for lineage cuts, so a lost executor never loses these tables.
    """
    base = (
        spark.conf.get(WORK_DIR_CONF, None)
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base:
        raise RuntimeError(
            "no checkpoint directory is configured; set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a shared folder"
        )
    # The library version is part of the path, so tables kept by another
    # version of the code are never read back.
    return f"{base.rstrip('/')}/playlens/{__version__}/{sub}"


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Keep what is checkpointed in this block in a folder of its own, and delete that afterwards.

    Tables computed in the block must be written before it ends.
    """
    context = spark.sparkContext
    before = context.getCheckpointDir()
    if not before:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = f"{before}/{uuid4()}"
    context.setCheckpointDir(folder)
    try:
        yield
    finally:
        context.setCheckpointDir(before)
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


#: The folders of stored tables that this process wrote.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once nothing will read them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so when the JVM collects the objects that stand for them; asking for it keeps the
    disks of a job with many steps from filling up.
    """
    spark.sparkContext._jvm.System.gc()


def stored(table: DataFrame) -> DataFrame:
    """The table written to the cluster's shared checkpoint folder and read again.

    This cuts the lineage, so a lost executor costs no recomputation of earlier steps. The
    shuffle files behind the table are no longer needed then.
    """
    context = table.sparkSession.sparkContext
    folder = context.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{folder}/{uuid4()}"
    table.write.parquet(path)
    free_shuffles(table.sparkSession)
    found = table.sparkSession.read.schema(table.schema).parquet(path)
    _folders[found] = path
    return found
