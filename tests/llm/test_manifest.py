"""The manifest against hashing all nodes of a tree at once."""

from __future__ import annotations

from binascii import crc32
from hashlib import sha256

import pytest

from playlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, at string, cell int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The last node, and each first node's siblings on all levels."""
    paths, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, spots):
            run = nodes[k - k % 3 : k - k % 3 + 3]
            path.append((run[: k % 3], run[k % 3 + 1 :]))
        nodes, spots = [digest(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)], [k // 3 for k in spots]
    return nodes[0], paths


def expected(rows):
    sources = {}
    for row in sorted(rows, key=lambda row: row[0]):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: climb([leaf(*row) for row in sources[name]]) for name in names}
    root, tops = climb([trees[name][0] for name in names])
    for name, top in zip(names, tops):
        for row, path in zip(sources[name], trees[name][1]):
            path = path + top
            node = leaf(*row)
            if crc32(str(row[0]).encode()) % 2 == 0 and row[4]:
                node = leaf(*row[:4], row[4].replace("\n", ""))
            for before, after in path:
                node = digest(*before, node, *after)
            proof = digest(*(d for before, after in path for d in before + after))
            yield row[0], leaf(*row), trees[name][0], root, proof, node, node == root


@pytest.mark.parametrize("height, sizes", [(8, [40, 1, 7]), (1, [200, 31, 1, 4, 3, 10]), (2, [83])])
def test_proofs_match_hashing_the_whole_tree(spark, tmp_path, height, sizes):
    sources = [None, "", "é", "web", "a:b", "-"]
    odd = [None, "", "one\ntwo\n", "no break", "\n", "long line\n" * 20_000]
    rows = []
    for source, size in zip(sources, sizes):
        rows += [(7 * len(rows) % 1009, source, None if k % 5 else "en", k if k % 3 else None, odd[k % 6]) for k in range(size)]
        rows = [(n * 7 % 1009, *row[1:]) for n, row in enumerate(rows)]
    table = spark.createDataFrame([(*row, "mine", None, 1) for row in rows], SCHEMA)
    table.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    found = [tuple(row) for row in manifest.document_proofs(spark, str(tmp_path), height).collect()]
    assert sorted(found) == sorted(expected(rows))
    assert {row[-1] for row in found} == {True, False}


def test_no_documents_and_repeated_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert manifest.document_proofs(spark, str(tmp_path / "none")).collect() == []
    rows = [(5, "web", "en", 3, "abc")] * 4 + [(None, "web", "en", 3, "abc")]
    spark.createDataFrame([(*row, "", "", 0) for row in rows], SCHEMA).write.parquet(str(tmp_path / "some" / "documents.parquet"))
    found = manifest.document_proofs(spark, str(tmp_path / "some")).collect()
    assert len(found) == 5 and all(row.verified for row in found)
    assert len({row.root for row in found}) == 1
