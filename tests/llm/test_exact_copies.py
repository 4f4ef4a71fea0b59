"""Exact copies: loads one after another, against grouping all texts at once."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from playlens.llm.exact_copies import DigestIndex, copies_by_index, document_copies, text_digests
from playlens.llm.texts import stored

SCHEMA = "doc_id long, text string, digest string, keep_id string"


def documents(spark, rows):
    """Documents with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(key, text, "mine", None) for key, text in rows], SCHEMA)


def answers(table):
    return sorted(tuple(row)[:4] for row in table.collect())


def test_a_later_load_keeps_the_indexed_document(spark, tmp_path):
    first = stored(text_digests(documents(spark, [(1, "a"), (2, "a"), (3, "b")])))
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=3)
    index.add(first)
    assert answers(copies_by_index(first, index)) == [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)]
    # Another session opens the same folder; the number of buckets is remembered.
    again = DigestIndex(spark, str(tmp_path / "index"))
    second = stored(text_digests(documents(spark, [(8, "a"), (9, "c"), (10, "c")])))
    assert again.unseen(second).count() == 1
    for _ in range(2):  # the second call repeats a load
        again.add(second)
    assert answers(copies_by_index(second, again)) == [(8, 2, 1, False), (9, 10, 2, False), (10, 10, 2, True)]
    assert again.read().count() == 3
    plan = again.unseen(second)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize("copies", [0, 3000])
def test_all_documents_match_grouping_by_text(spark, tmp_path, copies):
    texts = [None, "", " ", "Word", "word", "word ", "é", "é", "long " * 300_000, "long " * 300_000, None]
    rows = [*enumerate(texts), *((k, "copied text") for k in range(100, 100 + copies)), (5000, "twice"), (5000, "twice")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    groups = {}
    for key, text in rows:
        groups.setdefault(text or "", []).append(key)
    expected = [(k, max(groups[t or ""]), len(groups[t or ""]), k == max(groups[t or ""])) for k, t in rows]
    found = document_copies(spark, str(tmp_path))
    assert answers(found) == sorted(expected)
    digests = {row.doc_id: row.text_sha256 for row in found.where(F.col("doc_id") < 11).collect()}
    assert digests == {k: sha256((t or "").encode()).hexdigest() for k, t in enumerate(texts)}


def test_no_documents_and_null_ids(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert document_copies(spark, str(tmp_path / "none")).collect() == []
    documents(spark, [(None, "a"), (4, "a"), (None, "b")]).write.parquet(str(tmp_path / "some" / "documents.parquet"))
    found = {tuple(row)[:4] for row in document_copies(spark, str(tmp_path / "some")).collect()}
    assert found == {(None, 4, 2, False), (4, 4, 2, True), (None, None, 1, True)}
