"""Shared helpers: words of a text, their hashes, and row-wise work on documents in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.session import discard as discard
from playlens.session import stored as stored

#: ASCII white space: what separates words. ``bytes.split()`` splits at exactly these.
WHITE_SPACE = b" \t\n\v\f\r"
#: Odd multiplier of the window hashes.
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


#: A random number for each byte value, and which byte values are white space.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
#: Bytes of text that are hashed at once, and that a function gets at once.
CHUNK, SLICE = 1 << 20, 1 << 21


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.cumprod(out)


class WordHasher:
    """64-bit hashes of the words of texts, without making the words."""

    def __init__(self) -> None:
        self._size = 0

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words, text after text, and each text's number of words."""
        hashes, sizes, begin = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)], 0
        while begin < len(texts):
            end, size = begin, 0
            while end < len(texts) and (size < CHUNK or end == begin):
                size += len(texts[end]) + 1
                end += 1
            for part, found in zip((hashes, sizes), self._chunk(texts[begin:end])):
                part.append(found)
            begin = end
        return np.concatenate(hashes), np.concatenate(sizes)

    def _chunk(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """A word's hash is the polynomial of its bytes' codes: a difference of running sums, shifted to its start."""
        codes = np.frombuffer(b"\n".join([b"", *texts, b""]), dtype=np.uint8)
        if len(codes) > self._size:
            self._size = len(codes)
            self._up = powers(BASE, self._size)
            self._down = powers(np.uint64(pow(int(BASE), -1, 1 << 64)), self._size)
        edges = np.flatnonzero(np.diff(IS_SPACE[codes])) + 1
        start, end = edges[::2], edges[1::2]
        running = np.cumsum(BYTE_CODES[codes] * self._up[: len(codes)])
        hashes = mix((running[end - 1] - running[start - 1]) * self._down[start])
        borders = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return hashes, np.diff(np.searchsorted(start, borders))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, built by doubling the run."""
    if len(hashes) < length:
        return np.empty(0, dtype=np.uint64)
    runs, size = hashes, 1
    for bit in bin(length)[3:]:
        runs = runs[:-size] * BASE**np.uint64(size) + runs[size:]
        size *= 2
        if bit == "1":
            runs = runs[:-1] * BASE + hashes[size:]
            size += 1
    return mix(runs)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``length`` that begins at one of ``starts``."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


class Ragged:
    """Rows of different length, end to end in one array."""

    def __init__(self, sizes: np.ndarray, values: np.ndarray):
        self.sizes, self.values = np.asarray(sizes, dtype=np.int64), values
        self.begin = np.cumsum(self.sizes) - self.sizes

    @classmethod
    def of(cls, rows: list[np.ndarray], kind: type = np.int64) -> Ragged:
        return cls([len(row) for row in rows], np.concatenate([np.empty(0, dtype=kind), *rows]).astype(kind, copy=False))

    def followed_by(self, more: Ragged) -> Ragged:
        return Ragged(np.concatenate([self.sizes, more.sizes]), np.concatenate([self.values, more.values]))

    def joined(self, rows: list[int], counts: list[int]) -> Ragged:
        """Rows of this one end to end: the first ``counts[0]`` of ``rows`` as one row, and so on."""
        rows = np.array(rows, dtype=np.int64)
        ends = np.concatenate(([0], np.cumsum(self.sizes[rows])))[np.cumsum([0, *counts])]
        return Ragged(np.diff(ends), self.take(rows))

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The values of the given rows, row after row."""
        sizes = self.sizes[rows]
        shift = self.begin[rows] - (np.cumsum(sizes) - sizes)
        return self.values[np.repeat(shift, sizes) + np.arange(sizes.sum())]


def map_texts(
    documents: DataFrame, schema: str, start: Callable[[], Callable[[list[bytes]], list]]
) -> DataFrame:
    """Apply a function to the texts of every document, in tasks and without a shuffle.

    ``start`` runs once in each task and returns the function. It gets some texts, about
    SLICE bytes or one longer text, as UTF-8 bytes (a null text as none at all, ``b""``) and
    returns one sequence per column of ``schema`` that follows ``doc_id``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            begin = 0
            while begin < len(batch):
                before = sizes[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(sizes, before + SLICE, side="right")))
                part = batch.slice(begin, end - begin)
                texts = [text or b"" for text in part.column(1).cast(pa.binary()).to_pylist()]
                columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in work(texts)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=names)
                begin = end

    out = f"doc_id bigint, {schema}"
    names = [column.split()[0] for column in out.split(", ")]
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, out)


def labelled_texts(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Documents with their label (``doc_id``, ``text``, ``label``), at most ``limit`` of them.

    ``labels`` has doc_id and label. The rows kept are those whose hashed id is
    smallest, so the same rows train the same model however they are stored.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(limit)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
