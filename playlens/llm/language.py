"""Language identification in two steps: family first, then the languages within it.

A text is the normalised counts of its hashed three-byte sequences. Linear support vector
machines choose the language family (one against the rest); within the family, one
machine per pair of languages votes. Close languages are thus separated by machines that
saw only them.

A null text, or one without a letter, is ``und`` with score 0. Languages are whatever
values the training rows hold; a language outside FAMILIES is a family of its own.
Repeated rows are judged alike; extra columns are not read.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.texts import map_texts

UNDETERMINED = "und"
#: Languages that share a family, by ISO 639-1 code.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
#: Hashed three-byte sequences.
WIDTH = 4096
#: Training documents of each language, at most.
TRAINING_ROWS = 1_000
#: One document in so many is held out from training.
HOLDOUT = 5

LETTER = regex.compile(r"\p{L}")


def byte_profile(text: bytes) -> np.ndarray:
    """Square roots of the shares of the text's three-byte sequences: a vector of length 1."""
    codes = np.frombuffer(b" " + text.lower() + b" ", dtype=np.uint8).astype(np.uint32)
    at = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
    return np.sqrt(np.bincount(at, minlength=WIDTH) / max(len(at), 1)).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, seed: int = 7, epochs: int = 12, strength: float = 1e-4) -> np.ndarray:
    """Weights and offset of a linear support vector machine for labels 1 and -1.

    Averaged stochastic sub-gradient steps in small batches, both classes weighted alike.
    """
    rng = np.random.default_rng(seed)
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    weight = np.where(y > 0, 0.5 / max((y > 0).mean(), 1e-9), 0.5 / max((y < 0).mean(), 1e-9))
    w, mean, step = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for rows in np.array_split(order, max(1, len(x) // 32)):
            step += 1
            inside = y[rows] * (x[rows] @ w) < 1
            rate = 1 / (strength * (step + 1000))
            gradient = (weight[rows] * y[rows] * inside) @ x[rows] / len(rows)
            w = (1 - rate * strength) * w + rate * gradient
            if epoch >= epochs // 2:
                mean += w
    return mean / np.linalg.norm(mean) if mean.any() else mean


@dataclass(frozen=True)
class LanguageModel:
    """Machines as columns: one per family, then one per pair of languages within each."""

    families: list[tuple[str, ...]]
    family_weights: np.ndarray
    pairs: list[tuple[str, str]]
    pair_weights: np.ndarray

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and score of each profile."""
        x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
        margins = x @ self.family_weights
        wins = x @ self.pair_weights if self.pairs else np.zeros((len(x), 0))
        family = margins.argmax(axis=1)
        names, scores = [], np.zeros(len(x))
        for row, chosen in enumerate(family):
            votes = {name: [0, np.inf] for name in self.families[chosen]}
            for k, (a, b) in enumerate(self.pairs):
                if a in votes:
                    winner, margin = (a, wins[row, k]) if wins[row, k] >= 0 else (b, -wins[row, k])
                    votes[winner][0] += 1
                    votes[winner][1] = min(votes[winner][1], margin)
            best = max(votes, key=lambda name: (votes[name][0], votes[name][1], name))
            names.append(best)
            least = min(votes[best][1], margins[row, chosen] + 0.1)
            scores[row] = 1 / (1 + np.exp(-20 * least))
        return names, scores


def fit_language_model(documents: DataFrame, limit: int = TRAINING_ROWS) -> LanguageModel | None:
    """Learn from documents with a language (``doc_id``, ``text``, ``lang``).

    Each language gives its ``limit`` rows with the smallest hashed ids; None without any.
    """
    nearest = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        documents.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang")
        .withColumn("place", F.row_number().over(nearest))
        .where(F.col("place") <= limit)
        .select("doc_id", "lang")
    )
    profiles = map_texts(
        documents.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id"),
        "profile binary",
        lambda: lambda texts: [[byte_profile(text).tobytes() for text in texts]],
    )
    rows = profiles.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "lang").toPandas()
    if rows.empty:
        return None
    lang = rows["lang"].to_numpy()
    x = np.frombuffer(b"".join(rows.pop("profile")), dtype=np.float32).reshape(-1, WIDTH)
    family_of = {name: family for family, names in FAMILIES.items() for name in names}
    groups: dict[str, list[str]] = {}
    for name in sorted(set(lang)):
        groups.setdefault(family_of.get(name, name), []).append(name)
    families = [tuple(names) for names in groups.values()]
    family_weights = np.stack([fit_svm(x, np.where(np.isin(lang, names), 1, -1)) for names in families], axis=1)
    pairs = [pair for names in families for pair in combinations(names, 2)]
    pair_weights = np.zeros((WIDTH + 1, len(pairs)))
    for k, (a, b) in enumerate(pairs):
        own = np.isin(lang, (a, b))
        pair_weights[:, k] = fit_svm(x[own], np.where(lang[own] == a, 1, -1))
    return LanguageModel(families, family_weights, pairs, pair_weights)


def identify_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every document."""

    def predict(texts: list[bytes]) -> list:
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = [k for k, text in enumerate(texts) if model and LETTER.search(text.decode("utf-8", "replace"))]
        for start in range(0, len(known), 512):
            part = known[start : start + 512]
            found, scores[part] = model.predict(np.stack([byte_profile(texts[k]) for k in part]))
            for k, name in zip(part, found):
                names[k] = name
        return [names, scores]

    return map_texts(documents, "lang_pred string, score double", lambda: predict)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every stored document's language, learning from four fifths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HOLDOUT == 0
    predicted = identify_language(documents, fit_language_model(documents.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
