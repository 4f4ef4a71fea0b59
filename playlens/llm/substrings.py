"""Removal of passages that documents repeat, by windows of words that double in length.

A passage counts as repeated when some window of ``length`` words in it starts anywhere
else, in the same document or in another. Windows are first compared at half that length,
and only those repeated there are extended to the full length; when none is left, nothing
is removed.

At half length, each full window is represented by its smallest half window. Equal full
windows have equal representatives, so none is missed, and a ninth of all half windows
is enough. Documents are dealt into blocks by their id; a block sends each distinct window
once, with its number of occurrences (two at most), so a passage copied a million times
costs a window one row per block. The texts are dealt out once, for all steps.

Windows are compared by 64-bit hashes: two different ones are taken as equal with a
probability of 1 in 18 quintillion per pair.

A null or empty text has no words. Rows with equal text count as copies, also under one
id. Extra columns are not read. Documents shorter than the window keep all words.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.texts import WordHasher, covered, window_hashes

#: Words of a window.
LENGTH = 35
#: Bytes of text in a block, on average.
BLOCK_BYTES = 8 << 20

WINDOWS = "block int, hash bigint, times int"
KEPT = "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"


class Block:
    """The hashed words of a block's documents, end to end, and their windows."""

    def __init__(self, table: pa.Table):
        self.texts = [text or b"" for text in table["text"].cast(pa.binary()).to_pylist()]
        self.hashes, self.sizes = WordHasher()(self.texts)
        #: Words from each word to the end of its document, itself included.
        self.room = np.repeat(np.cumsum(self.sizes), self.sizes) - np.arange(len(self.hashes))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Places where a window of this length starts, and the windows' hashes."""
        starts = np.flatnonzero(self.room >= length)
        return starts, window_hashes(self.hashes, length)[starts]

    def representatives(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of all windows, the place of each one's smallest half window, and the half windows."""
        half = (length + 1) // 2
        halves = window_hashes(self.hashes, half)
        smallest, span = np.arange(len(halves)), 1
        while span < length - half + 1:
            step = min(span, length - half + 1 - span)
            first, second = smallest[:-step], smallest[step:]
            smallest = np.where(halves[first] <= halves[second], first, second)
            span += step
        starts = np.flatnonzero(self.room >= length)
        return starts, smallest[starts], halves


def distinct_windows(block: int, hashes: np.ndarray) -> pa.Table:
    """A row for each distinct window of a block."""
    values, times = np.unique(hashes, return_counts=True)
    return pa.table(
        {
            "block": pa.array(np.full(len(values), block, dtype=np.int32)),
            "hash": pa.array(values.view(np.int64)),
            "times": pa.array(np.minimum(times, 2).astype(np.int32)),
        }
    )


def is_among(hashes: np.ndarray, table: pa.Table) -> np.ndarray:
    """Which hashes the table lists."""
    return np.isin(hashes, table["hash"].to_numpy().view(np.uint64))


def repeated(windows: DataFrame) -> DataFrame:
    """Windows that occur more than once in all blocks together, for each block that has them."""
    times = F.sum("times").over(Window.partitionBy("hash"))
    return windows.withColumn("times", times).where("times > 1").select("block", "hash")


def remove_repeated_passages(documents: DataFrame, length: int = LENGTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document's words without those in a repeated window of ``length`` words.

    Returns ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by a space.
    """

    def half_windows(key: tuple, table: pa.Table) -> pa.Table:
        _, smallest, halves = Block(table).representatives(length)
        return distinct_windows(key[0].as_py(), halves[np.unique(smallest)])

    def full_windows(key: tuple, table: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(table) or not len(candidates):
            return distinct_windows(0, np.empty(0, dtype=np.uint64))
        block = Block(table)
        starts, smallest, halves = block.representatives(length)
        starts = starts[is_among(halves[smallest], candidates)]
        return distinct_windows(key[0].as_py(), window_hashes(block.hashes, length)[starts])

    def kept(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(table)
        starts, hashes = block.windows(length)
        removed = covered(starts[is_among(hashes, found)], length, len(block.hashes))
        ends = np.cumsum(block.sizes)
        n_removed = np.diff(np.concatenate(([0], np.cumsum(removed)))[np.concatenate(([0], ends))])
        texts = []
        for text, end, size, gone in zip(block.texts, ends, block.sizes, n_removed):
            words = text.split()
            texts.append(b" ".join(compress(words, ~removed[end - size : end]) if gone else words))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array(block.sizes),
                "n_removed": pa.array(n_removed),
                "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
            }
        )

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int"))
    blocks = blocks.repartition(n_blocks, "block")
    candidates = repeated(blocks.groupBy("block").applyInArrow(half_windows, WINDOWS))
    by_block = blocks.groupBy("block").cogroup(candidates.groupBy("block"))
    found = repeated(by_block.applyInArrow(full_windows, WINDOWS))
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(kept, KEPT)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every stored document keeps when repeated passages of 35 words are removed."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
