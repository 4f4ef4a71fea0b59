"""Token counts of documents under a unigram model, without writing the tokens.

A text is cut by the rank file's split pattern, so a word includes the space before it, and
other white space counts too. A word's tokens are its most likely cut into pieces. The distinct words of a batch form a
trie: sorted, they are its depth-first walk, and two neighbours share the path of their
common prefix. The forward scores (best log-likelihood and its number of pieces) are kept
along that path, so a shared prefix is computed once; the count at a word's end is stored
for every place where the word occurs.

Piece scores come from a public rank file: Zipf's law gives the piece of rank r the
log-probability -log(r + 1), up to a constant that all pieces share. Every single byte is a piece, so every
word has a cut. Of equally likely cuts the one with fewest pieces counts.

``n_words`` counts what ASCII white space separates. Null and empty texts count 0.
Repeated rows count alike; extra columns are not read.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playlens.llm.byte_bpe import RANK_FILE, SPLIT, read_ranks, text_parts
from playlens.llm.texts import map_texts

#: Added to every piece's log-probability: the logarithm of the ranks' harmonic sum is close to this.
NORMALIZER = -math.log(12)
#: Distinct parts of texts a task remembers before it starts anew.
REMEMBERED_PARTS = 500_000


def piece_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probability of each piece by its rank; minus infinity for other ends of pieces.

    A search that goes backwards from a piece's end can stop at the first bytes without a
    score, so long pieces cost nothing where they do not occur.
    """
    scores = {piece[begin:]: -math.inf for piece in ranks for begin in range(1, len(piece))}
    scores.update((piece, NORMALIZER - math.log(rank + 1)) for piece, rank in ranks.items())
    return scores


def count_pieces(words: list[bytes], scores: dict[bytes, float], longest: int) -> dict[bytes, int]:
    """Number of pieces in the best cut of each distinct word."""
    best: list[tuple[float, int]] = [(0.0, 0)]  # by prefix length: log-likelihood, minus its pieces
    counts, last = {}, b""
    find = scores.get
    for word in sorted(words):
        shared = len(os.path.commonprefix((last, word)))
        del best[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top = (-math.inf, 0)
            for begin in range(end - 1, max(0, end - longest) - 1, -1):
                score = find(word[begin:end])
                if score is None:
                    break
                before, pieces = best[begin]
                if (found := (before + score, pieces - 1)) > top:
                    top = found
            best.append(top)
        counts[word] = -best[len(word)][1]
        last = word
    return counts


def count_tokens(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``n_words`` and ``n_tokens`` of every document."""
    longest = max(map(len, ranks))

    def start() -> Callable:
        scores = piece_scores(ranks)
        known: dict[str, int] = {}

        def count(texts: list[bytes]) -> list:
            parts = [text_parts(text.decode()) for text in texts]
            if len(known) > REMEMBERED_PARTS:
                known.clear()
            new = {part: [word.encode() for word in SPLIT.findall(part)] for part in set().union(*parts).difference(known)}
            counts = count_pieces(list(set().union(*new.values())), scores, longest)
            known.update((part, sum(map(counts.__getitem__, words))) for part, words in new.items())
            return [[len(text.split()) for text in texts], [sum(map(known.__getitem__, p)) for p in parts]]

        return count

    return map_texts(documents, "n_words bigint, n_tokens bigint", start)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every stored document; the rank file lies in TOKENIZER_DIR by default."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
