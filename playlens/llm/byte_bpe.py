"""Byte-level BPE encoding and decoding with a public rank file.

A text is cut by the split pattern; each piece of text (a word, mostly) is encoded on its
own by merging the adjacent pair of tokens of lowest rank until no pair is a token. The
merging is a fold over the byte arrays of *distinct* words, many words at a step: a word
that occurs a thousand times in a task's documents is merged once. Decoding concatenates
the binary pieces of the ids with Spark's higher-order functions.

Both are narrow steps: no row leaves its partition, so no key can be hot.

A null or empty text has no ids and decodes to no bytes. Repeated rows are encoded alike;
extra columns are not read.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from playlens.llm.texts import Ragged, map_texts

#: The public split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(SPLIT_PATTERN)
LOOSE_SPACE = re.compile(r" (?:\s|$)")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The rank of a pair that is no token; larger than any rank.
NO_RANK = np.iinfo(np.int32).max
#: Distinct words a task remembers before it starts anew.
REMEMBERED_WORDS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of every token of a ``.tiktoken`` file (one base64 token and its rank a line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairMerger:
    """Encodes words by folding ranked merges over their bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[pair] for pair in self.pairs.tolist()], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank, and so id, of the token that each pair of tokens makes."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], NO_RANK)

    def encode(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of every word."""
        out: list[np.ndarray] = [np.empty(0, dtype=np.int64)] * len(words)
        by_length: dict[int, list[int]] = {}
        for k, word in enumerate(words):
            if (whole := self.ranks.get(word)) is not None:
                out[k] = np.array([whole])
            elif word:
                by_length.setdefault(len(word), []).append(k)
        for length, places in by_length.items():
            codes = np.frombuffer(b"".join([words[k] for k in places]), dtype=np.uint8)
            self._fold(self.byte_ids[codes].reshape(-1, length), np.array(places), out)
        return out

    def _fold(self, ids: np.ndarray, places: np.ndarray, out: list[np.ndarray]) -> None:
        """Merge the leftmost best pair of every row until none is left; rows have equal length."""
        ranks = self.rank(ids[:, :-1], ids[:, 1:])
        while len(ids):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), dtype=np.int64)
            merged = ranks[np.arange(len(ids)), best] if ranks.shape[1] else np.full(len(ids), NO_RANK)
            going = merged != NO_RANK
            for k, done in zip(places[~going].tolist(), ids[~going]):
                out[k] = done
            ids, ranks, places, best, merged = ids[going], ranks[going], places[going], best[going], merged[going]
            rows, width = np.arange(len(ids)), ids.shape[1]
            if not len(ids):
                return
            ids[rows, best] = merged
            ids = ids[np.arange(width) != best[:, None] + 1].reshape(-1, width - 1)
            ranks = ranks[np.arange(width - 1) != best[:, None]].reshape(-1, width - 2)
            after = np.flatnonzero(best < width - 2)
            ranks[after, best[after]] = self.rank(merged[after], ids[after, best[after] + 1])
            before = np.flatnonzero(best > 0)
            ranks[before, best[before] - 1] = self.rank(ids[before, best[before] - 1], merged[before])


def text_parts(text: str) -> list[str]:
    """Cut a text before its spaces, a quick first cut into parts that repeat.

    The split pattern never matches across the start of a space that a word follows, so
    the parts can be split on their own. Where white space follows a space, or a part's
    separator occurs in the text, the pattern cuts the whole text instead.
    """
    if "\0" in text or LOOSE_SPACE.search(text):
        return SPLIT.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def encode_parts(parts: list[str], merger: PairMerger) -> Ragged:
    """Token ids of each part: those of its words, each distinct word encoded once."""
    words = [SPLIT.findall(part) for part in parts]
    distinct = {word: k for k, word in enumerate(dict.fromkeys(chain.from_iterable(words)))}
    encoded = Ragged.of(merger.encode([word.encode() for word in distinct]))
    return encoded.joined([distinct[word] for word in chain.from_iterable(words)], [len(w) for w in words])


def encode_texts(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` (array of ids) of every document."""

    def start() -> Callable:
        merger = PairMerger(ranks)
        known: dict[str, int] = {}
        encoded = Ragged.of([])

        def encode(texts: list[bytes]) -> list:
            nonlocal encoded
            parts = [text_parts(text.decode()) for text in texts]
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                encoded = Ragged.of([])
            new = list(set().union(*parts).difference(known))
            known.update(zip(new, range(len(known), len(known) + len(new))))
            encoded = encoded.followed_by(encode_parts(new, merger))
            ids = [encoded.take(np.fromiter(map(known.__getitem__, p), np.int64, len(p))) for p in parts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))]

        return encode

    return map_texts(documents, "tokens array<int>", start)


def decoder(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A function of a column of id arrays that gives the bytes they stand for.

    The pieces are one literal array of hexadecimal strings, in the order of their ids.
    """
    pieces = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    table = F.split(F.lit(",".join(pieces)), ",")
    return lambda ids: F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


@F.pandas_udf(StringType())
def ids_digest(ids: pd.Series) -> pd.Series:
    """SHA-256 of ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda row: hashlib.sha256(np.asarray(row, dtype="<u4").tobytes()).hexdigest())


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every stored document's ids and of the text decoded from them.

    The rank file lies in ``tokenizer_dir``, by default the one that TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        ids_digest("tokens").alias("ids_sha256"),
        F.sha2(decoder(ranks)(F.col("tokens")), 256).alias("decoded_sha256"),
    )
