"""Toxicity scores from subword embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams, so an unseen misspelling
shares most of its vectors with the word it comes from. A passage is the mean of its
words, judged by a linear softmax; n-gram vectors and softmax are trained jointly in
numpy on a bounded sample of labelled documents, in one task: only the finished model
reaches the driver. As both steps are linear, each word has
one number to add to a passage's margin, and a task computes it once per distinct word.

A long text may be toxic in one passage only. Its score is therefore that of its worst
passage; passages overlap by half and cover the whole text.

A null or empty text has no words and gets the score of the softmax's offset alone.
Repeated rows are scored alike; extra columns are not read. Without labels of both kinds
nothing can be learned, and every score is 0.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.texts import Ragged, labelled_texts, map_texts

#: A document is rejected from this score on.
TOXIC_AT = 0.7
#: Labelled documents to learn from, at most.
TRAINING_ROWS = 6_000
#: Words of a passage; the next begins half a passage later. Short, so that one word can tell.
PASSAGE = 2
N_GRAMS = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSION = 8
#: How much more a toxic training document counts than another.
TOXIC_WEIGHT = 3.0
#: Documents of a mini-batch, and how many mini-batches to learn from at least: few documents are read more often.
BATCH, STEPS = 64, 360
#: Distinct words a task remembers before it starts anew.
REMEMBERED_WORDS = 300_000
#: Words whose n-grams are hashed at once.
WORDS_AT_ONCE = 20_000
#: One document in so many is held out from training.
HOLDOUT = 3

#: What is dropped from words that are joined by line breaks.
NOT_LETTERS = re.compile(r"(?:[^\w\n]|[\d_])+")


def crc_table() -> np.ndarray:
    """What each byte value adds to a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = crc_table()


def range_hashes(text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of the bytes of ``text`` in each range; ranges are short."""
    hashes, sizes = np.full(len(begin), 0xFFFFFFFF, dtype=np.uint32), end - begin
    least = int(sizes.min(initial=8))
    for k in range(least):
        hashes = CRC[(hashes ^ text[begin + k]) & 255] ^ hashes >> 8
    longer, k = np.flatnonzero(sizes > least), least
    while len(longer):
        hashes[longer] = CRC[(hashes[longer] ^ text[begin[longer] + k]) & 255] ^ hashes[longer] >> 8
        k += 1
        longer = longer[sizes[longer] > k]
    return ~hashes


def word_grams(words: list[bytes]) -> Ragged:
    """Buckets of each word's distinct character n-grams and of the word itself; none without a letter."""
    parts = [some_word_grams(words[k : k + WORDS_AT_ONCE]) for k in range(0, len(words), WORDS_AT_ONCE)]
    sizes, values = ([part.sizes for part in parts], [part.values for part in parts]) if parts else ([[]], [[]])
    return Ragged(np.concatenate(sizes), np.concatenate(values).astype(np.int32))


def some_word_grams(words: list[bytes]) -> Ragged:
    letters = NOT_LETTERS.sub("", b"\n".join(words).decode("utf-8", "replace").lower())
    marked = ("<" + letters.replace("\n", ">\n<") + ">\n").encode()
    text = np.frombuffer(marked, dtype=np.uint8)
    places = np.flatnonzero(text & 0xC0 != 0x80)  # where characters begin
    breaks = np.flatnonzero(text[places] == ord("\n"))
    sizes = np.diff(breaks, prepend=-1)
    word = np.repeat(np.arange(len(words)), sizes)
    hashes = np.array([zlib.crc32(name) for name in marked[:-1].split(b"\n")], dtype=np.int64)
    found = [np.arange(len(words)) << 32 | hashes]
    for n in N_GRAMS:
        # The character after an n-gram still belongs to the word, as its line break does.
        first = np.flatnonzero(word[:-n] == word[n:])
        found.append(word[first] << 32 | range_hashes(text, places[first], places[first + n]).astype(np.int64))
    grams = np.sort(np.concatenate(found))
    grams = grams[np.diff(grams, prepend=-1) != 0]
    grams = grams[sizes[grams >> 32] > 3]  # without a letter, only the marks and the break are there
    return Ragged(np.bincount(grams >> 32, minlength=len(words)), ((grams & 0xFFFFFFFF) % BUCKETS).astype(np.int32))


def gram_means(grams: Ragged, values: np.ndarray) -> np.ndarray:
    """Mean of ``values`` (one per bucket) over each word's n-grams; 0 without any."""
    owner = np.repeat(np.arange(len(grams.sizes)), grams.sizes)
    total = np.bincount(owner, values[grams.values], len(grams.sizes))
    return total / np.maximum(grams.sizes, 1)


def worst_passage(margins: np.ndarray) -> tuple[float, int, int]:
    """Margin, first word and end of the passage with the highest mean margin."""
    total = np.concatenate(([0.0], np.cumsum(margins)))
    begin = np.arange(0, max(1, len(margins) - PASSAGE // 2), PASSAGE // 2)
    end = np.minimum(begin + PASSAGE, len(margins))
    means = (total[end] - total[begin]) / np.maximum(end - begin, 1)
    worst = int(means.argmax())
    return float(means[worst]), int(begin[worst]), int(end[worst])


@dataclass(frozen=True)
class ToxicityModel:
    grams: np.ndarray  # by bucket: what an n-gram adds to the margin of its word
    offset: float

    def word_margins(self, words: list[bytes]) -> np.ndarray:
        return gram_means(word_grams(words), self.grams)

    def score(self, margins: np.ndarray) -> float:
        """Probability that the worst passage of a text with these word margins is toxic."""
        return float(1 / (1 + np.exp(-np.clip(worst_passage(margins)[0] + self.offset, -40, 40))))


def train_toxicity(texts: list[bytes], labels: np.ndarray, epochs: int = 4, seed: int = 3) -> ToxicityModel:
    """Fit n-gram vectors and softmax by mini-batches with adaptive steps.

    The first epoch learns from whole texts; each later one from the passage of every
    text that the model so far finds worst, as the label does not say where it is toxic.
    """
    rng = np.random.default_rng(seed)
    vocabulary: dict[bytes, int] = {}
    places = [
        np.array([vocabulary.setdefault(word, len(vocabulary)) for word in text.split()], dtype=np.int32)
        for text in texts
    ]
    labelled = [(words, int(label)) for words, label in zip(places, labels) if len(words)]
    grams = word_grams(list(vocabulary))
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSION)).astype(np.float32)
    softmax = np.zeros((DIMENSION, 2))
    softmax[:, 1] = rng.normal(0, 0.1, DIMENSION)
    offset = np.zeros(2)
    seen_vectors, seen_softmax = np.full(BUCKETS, 1e-6), 1e-6
    batches = max(1, len(labelled) // BATCH)
    for epoch in range(max(epochs, STEPS // batches)):
        margins = gram_means(grams, vectors @ (softmax[:, 1] - softmax[:, 0]))
        for batch in np.array_split(rng.permutation(len(labelled)), batches):
            parts, y = [], np.array([labelled[i][1] for i in batch])
            for i in batch:
                words = labelled[i][0]
                _, begin, end = worst_passage(margins[words]) if epoch else (0, 0, len(words))
                parts.append(words[begin:end])
            words, sizes = np.concatenate(parts), np.array([len(part) for part in parts])
            text = np.repeat(np.arange(len(parts)), sizes)
            n_grams = grams.sizes[words]
            buckets, owner = grams.take(words), np.repeat(text, n_grams)
            share = np.repeat(1 / np.maximum(n_grams, 1) / sizes[text], n_grams)
            mean = np.stack(
                [np.bincount(owner, vectors[buckets, k] * share, len(parts)) for k in range(DIMENSION)], axis=1
            )
            logits = mean @ softmax + offset
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(y)), y] -= 1
            error[y == 1] *= TOXIC_WEIGHT
            back, by_softmax = error @ softmax.T, mean.T @ error
            used, place = np.unique(buckets, return_inverse=True)
            by_vector = np.stack(
                [np.bincount(place, back[owner, k] * share, len(used)) for k in range(DIMENSION)], axis=1
            )
            seen_vectors[used] += (by_vector**2).mean(axis=1)
            vectors[used] -= 0.1 * by_vector / np.sqrt(seen_vectors[used])[:, None]
            seen_softmax += (by_softmax**2).mean()
            softmax -= 0.5 * by_softmax / np.sqrt(seen_softmax)
            offset -= 0.02 * error.mean(axis=0)
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(offset[1] - offset[0]))


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> ToxicityModel | None:
    """Learn from at most ``limit`` labelled documents; ``labels`` has doc_id and label (1: toxic)."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, known = [], []
        for batch in batches:
            texts += batch["text"].cast(pa.binary()).to_pylist()
            known += batch["label"].to_pylist()
        if len(set(known)) > 1:
            model = train_toxicity(texts, np.array(known))
            columns = [pa.array([model.grams.tobytes()]), pa.array([model.offset])]
            yield pa.RecordBatch.from_arrays(columns, names=["grams", "offset"])

    rows = labelled_texts(documents.where("text IS NOT NULL"), labels, limit).select("doc_id", "text", "label")
    # The order decides the mini-batches, so equal rows give an equal model.
    rows = rows.repartition(1).sortWithinPartitions("doc_id", "label", "text")
    found = rows.mapInArrow(train, "grams binary, offset double").collect()
    return ToxicityModel(np.frombuffer(found[0].grams), found[0].offset) if found else None


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from TOXIC_AT on) of every document."""

    def start() -> Callable:
        known: dict[bytes, float] = {}

        def score(texts: list[bytes]) -> list:
            scores = np.zeros(len(texts))
            if model:
                split = [text.split() for text in texts]
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                new = list(set().union(*split).difference(known))
                known.update(zip(new, model.word_margins(new).tolist()))
                for k, words in enumerate(split):
                    scores[k] = model.score(np.fromiter(map(known.__getitem__, words), np.float64, len(words)))
            return [scores, (scores >= TOXIC_AT).astype(np.int32)]

        return score

    return map_texts(documents, "score double, predicted int", start)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by its id alone."""
    return F.crc32(F.col(doc_id).cast("string")) % HOLDOUT == 1


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The stored toxicity labels that may be learned from."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.where(~held_out()).selectExpr("doc_id", "toxic AS label")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored document with a model learned from two thirds of the labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_toxicity(documents, fit_toxicity_model(documents, toxicity_labels(spark, folder)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
