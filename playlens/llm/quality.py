"""Quality rules: document statistics and a boosted-tree verdict on them.

Exact text statistics give two fixed rules (too short, too repetitive); documents that
pass are judged by gradient-boosted trees over the same statistics. The trees are flat
numpy node arrays, so a batch of documents is scored in a few vectorised steps. More
symbols, repeated lines or repeated words never raise a score (monotonic constraints).

A null or empty text has no words: all its counts are 0 and the short-text rule rejects
it. Repeated rows are judged alike; extra columns are not read. With no labelled rows of
both kinds there is nothing to learn, and every document that passes the rules is kept.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from playlens.llm.texts import WHITE_SPACE, WordHasher, covered, labelled_texts, map_texts, window_hashes
from playlens.operators.trees import BoostedTrees, BoostSettings, fit_boosted_trees

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
#: Labelled documents to learn from, at most.
TRAINING_ROWS = 10_000
SETTINGS = BoostSettings(n_estimators=60, max_depth=3, learning_rate=0.2, min_child_weight=4)
#: A document is kept when good quality is at least this likely.
KEEP_AT = 0.5

CONTINUATION = bytes(range(0x80, 0xC0))
COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
FEATURES = (
    "n_words", "word_length", "symbol_share", "repeated_line_share", "repeated_word_share", "capital_share",
    "digit_share", "punctuation_share", "distinct_word_share", "commonest_word_share", "words_a_line",
)
#: Features that may only lower a score as they grow.
FALLING = ("symbol_share", "repeated_line_share", "repeated_word_share")


def count_of(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def text_statistics(text: bytes, words: np.ndarray) -> tuple[list[int], list[float]]:
    """The five counts of COUNTS, and the values of FEATURES, of a text and its hashed words."""
    n = len(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = len(text.translate(None, WHITE_SPACE + CONTINUATION))
    symbols = count_of(text, SYMBOLS)
    repeated_lines = len(lines) - len(set(lines))
    repeats = 0
    if n > REPEAT_WINDOW:
        _, group, times = np.unique(
            window_hashes(words, REPEAT_WINDOW), return_inverse=True, return_counts=True
        )
        if len(times) < len(group):
            repeats = int(covered(np.flatnonzero(times[group] > 1), REPEAT_WINDOW, n).sum())
    counts = [n, chars, symbols, repeated_lines, repeats]
    times = np.unique(words, return_counts=True)[1]
    size, total = max(chars, 1), max(n, 1)
    features = [
        n, chars / total, symbols / size, repeated_lines / max(len(lines), 1), repeats / total,
        count_of(text, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / size, count_of(text, b"0123456789") / size,
        count_of(text, b".,;:!?'\"()-") / size, len(times) / total, times.max(initial=0) / total, n / max(len(lines), 1),
    ]
    return counts, features


def batch_statistics(texts: list[bytes], hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Counts and features of many texts, a row for each."""
    hashes, sizes = hasher(texts)
    ends = np.cumsum(sizes)
    found = [text_statistics(text, hashes[end - n : end]) for text, end, n in zip(texts, ends, sizes)]
    return np.array([counts for counts, _ in found], dtype=np.int64), np.array([features for _, features in found])


def fit_quality_model(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> BoostedTrees | None:
    """Trees that tell good from bad documents; ``labels`` has doc_id and label (1: good)."""

    def start() -> Callable:
        hasher = WordHasher()
        return lambda texts: [list(batch_statistics(texts, hasher)[1])]

    features = map_texts(labelled_texts(documents, labels, limit), "features array<double>", start)
    rows = features.join(labels.dropDuplicates(["doc_id"]), "doc_id").orderBy("doc_id").toPandas()
    y = rows["label"].to_numpy(dtype=float)
    if len(set(y)) < 2:
        return None
    falling = {FEATURES.index(name): -1 for name in FALLING}
    return fit_boosted_trees(np.array(rows["features"].tolist()), y, SETTINGS, falling)


def judge_quality(documents: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """One row per document: its counts, the fixed rules' result, the score and the verdict."""

    def start() -> Callable:
        hasher = WordHasher()

        def judge(texts: list[bytes]) -> list:
            counts, features = batch_statistics(texts, hasher)
            n, repeats = counts[:, 0], counts[:, 4]
            failed = (n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n)
            score = model.probabilities(features) if model else np.ones(len(texts))
            return [*counts.T, failed, score, ~failed & (score >= KEEP_AT)]

        return judge

    return map_texts(documents, f"{COUNTS}, base_failed boolean, score double, kept boolean", start)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every stored document with a model learned from the quality labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "quality AS label")
    return judge_quality(documents, fit_quality_model(documents, labels))
