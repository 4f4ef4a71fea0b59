"""The text preparation pipeline: from raw documents to tokens, in five stages.

Each stage takes (spark, documents, data folder) and returns a table, which is written as
Parquet and read again as the next stage's documents. All but the last return the columns
of ``documents``, whatever further ones it has.

An empty table gives an empty one. Documents whose text is null or empty have nothing to
reject, compare or replace; they pass the first three stages, are read in the whole epochs
of their source, and end with no tokens. Rows that repeat an id and its text are one
document from the near-copy stage on.
"""

from __future__ import annotations

import os
import secrets
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.byte_bpe import RANK_FILE, decoder, encode_texts, read_ranks
from playlens.llm.mixing import mixed_documents
from playlens.llm.near_copies import near_copy_groups
from playlens.llm.pseudonyms import pseudonymize_documents
from playlens.llm.texts import stored
from playlens.llm.toxicity import fit_toxicity_model, score_toxicity, toxicity_labels


def without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``dropped``, with all their columns.

    The ids are stored first: Spark then knows their size, and shuffles the texts only if
    the ids are too many to broadcast.
    """
    return documents.join(stored(dropped), "doc_id", "left_anti")


def reject_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = fit_toxicity_model(documents, toxicity_labels(spark, folder))
    toxic = score_toxicity(documents, model).where("predicted = 1").select("doc_id")
    return without(documents, toxic)


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its word 5-grams."""
    if not documents.groupBy("doc_id").count().where("count > 1").isEmpty():
        documents = documents.dropDuplicates(["doc_id", "text"])
    copies = near_copy_groups(documents, n=5, percent=80).where("component_id <> doc_id").select("doc_id").distinct()
    return without(documents, copies)


def replace_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal data.

    PSEUDONYM_KEY keeps them equal between runs. Without it a run draws a key that nobody
    knows, so its pseudonyms are linked among its own documents only.
    """
    return pseudonymize_documents(documents, os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32))


def mix_to_weights(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Select documents to the target weights; one read in several epochs is repeated."""
    return mixed_documents(documents, with_epoch=False)


def tokenize(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the size of the text that they decode to."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = encode_texts(documents, ranks)
    return encoded.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", F.octet_length(decoder(ranks)(F.col("tokens"))).alias("n_bytes"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("source mix", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is kept in the checkpoint folder."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
