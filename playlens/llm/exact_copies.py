"""Exact copies of texts, found through a stored index of text digests.

The index holds one row per distinct text seen so far: its SHA-256 digest and the document
that stays. It is a Parquet table bucketed and sorted by digest, so looking up new data
shuffles only the new digests, one per distinct text, and merges them with the index in
place. Those without a match are appended. The index outlives the session: opened again, it
lets the next load drop copies of everything loaded before.

Texts are equal when their bytes are; null counts as empty. Among new copies of a text that
is not indexed, the largest id stays; a text that is indexed keeps its document, whatever
comes later. Adding the same documents again changes nothing. Rows that share an id count
one by one and get the same verdict; a null id stays only where no other row has the text.
An empty table gives no rows, and columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.texts import stored
from playlens.sources.tables import read_if_stored

#: A text is common when it takes more than one row in so many. There are fewer such texts.
COMMON_SHARE = 1_000


def text_digests(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest`` of every document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("bigint"), F.unhex(F.sha2(text, 256)).alias("digest"))


class DigestIndex:
    """The stored index in ``folder``, made there when it does not exist yet.

    ``buckets`` is set when the index is made; the session's number of shuffle partitions
    is best, as new digests then need no shuffle of their own for the lookup.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        settings = read_if_stored(spark, f"{folder}/settings")
        if settings is None:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(f"{folder}/settings")
        else:
            buckets = settings.first().buckets
        self._spark, self._table = spark, f"text_digests_{uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self._table} (digest BINARY, doc_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}/digests'"
        )

    def read(self) -> DataFrame:
        """``digest`` and ``doc_id``, the document that stays, of every text seen so far."""
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """``digest`` and ``doc_id``, the document to stay, of the texts that the index lacks."""
        # Stored, or Spark would look up every row of a large group of copies before grouping them.
        texts = stored(digests.groupBy("digest").agg(F.max("doc_id").alias("doc_id")))
        return texts.join(self.read().hint("merge"), "digest", "left_anti")

    def add(self, digests: DataFrame) -> None:
        """Append the texts that the index lacks. A stopped call leaves no trace and can be repeated."""
        self.unseen(digests).write.insertInto(self._table)


def copies_by_index(digests: DataFrame, index: DigestIndex) -> DataFrame:
    """``keep_id``, ``group_size`` and ``kept`` of documents (``doc_id``, ``digest``) that are in the index.

    ``group_size`` counts the rows of ``digests`` with the same text. The few common texts are
    broadcast, so that the rows of a large group of copies never meet in one task.
    """
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    keepers = index.read().withColumnRenamed("doc_id", "keep_id").hint("merge")
    groups = stored(sizes.join(keepers, "digest"))
    common = groups.where(F.col("group_size") > digests.count() // COMMON_SHARE).where("group_size > 1")
    found = digests.join(F.broadcast(common), "digest")
    others = digests.join(F.broadcast(common.select("digest")), "digest", "left_anti").join(groups, "digest")
    return found.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document with the copy of its text that stays, the one with the largest id.

    The index keeps what comes first, so the upper half of the ids is loaded before the lower.
    """
    digests = stored(text_digests(spark.read.parquet(f"{folder}/documents.parquet")))
    index = DigestIndex(spark, f"{spark.sparkContext.getCheckpointDir()}/{uuid4()}")
    low, high = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
    upper = F.col("doc_id") > ((low or 0) + (high or 0)) // 2
    index.add(digests.where(upper))
    index.add(digests.where(~F.coalesce(upper, F.lit(False))))
    found = copies_by_index(digests, index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
