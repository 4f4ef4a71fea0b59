"""A Merkle manifest of a collection: one root hash, and a proof of membership for every document.

Documents are leaves, ordered by id within their source. Runs of three nodes hash to their
parent until one node is left, the source's subroot; the subroots hash in the same way to the
root. A document's path lists its siblings on each level, so anyone who has the document, its
path and the root can check that the document is in the collection and unchanged.

Each source is cut into blocks of 3**HEIGHT leaves. A task hashes a block to its subtree root.
Then, round by round, every block asks the sibling subtrees for their roots and hashes the
common parent itself. All blocks below a node thus know its hash, any of them can answer, and
asks are dealt among them evenly. After the last round each block holds the way up to the
root, so nothing has to be passed down again. Only block roots take part: one row for 6,561
documents.

A null source is a source of its own and comes first; any value may be null and then hashes
as such. A null id comes first in its source. Repeated rows are leaves of their own. A source
with one document has that leaf as subroot. Without documents there are no rows. Columns
other than those of ``LEAF_COLUMNS`` are not read.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.texts import stored
from playlens.operators.ordering import numbered

LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
FANOUT = 3
#: Levels that one task hashes.
HEIGHT = 8
PATH = "array<struct<before: string, after: string>>"


def leaf_hash(values: list[Column]) -> Column:
    """Hash of a row: each value behind its length in bytes, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parents(digests: list[str]) -> list[str]:
    runs = ("".join(digests[k : k + FANOUT]) for k in range(0, len(digests), FANOUT))
    return [sha256(run.encode()).hexdigest() for run in runs]


def split_blocks(table: pa.Table) -> list[pa.Table]:
    """The rows of each (tree, block), in order."""
    table = table.sort_by([("tree", "ascending"), ("at", "ascending")]).combine_chunks()
    trees = table["tree"].combine_chunks().dictionary_encode().indices.to_numpy()
    blocks = table["block"].to_numpy()
    starts = np.flatnonzero(np.concatenate(([True], (np.diff(trees) != 0) | (np.diff(blocks) != 0))))
    return [table.slice(a, b - a) for a, b in zip(starts, [*starts[1:], len(table)])]


def in_blocks(nodes: DataFrame, height: int) -> tuple[DataFrame, int]:
    """Nodes with their ``block`` and the ``cell`` of blocks that one call gets; and the number of cells."""
    size = FANOUT**height
    cells = nodes.count() // size + 1
    placed = nodes.withColumn("block", F.floor(F.col("at") / size))
    return placed.withColumn("cell", cell(cells)), cells


def cell(cells: int) -> Column:
    return F.pmod(F.xxhash64("tree", "block"), F.lit(cells))


def subtree_roots(placed: DataFrame, height: int) -> DataFrame:
    """``digest`` of each block, and the number of ``blocks`` in its tree."""

    def hash_blocks(table: pa.Table) -> pa.Table:
        rows = []
        for part in split_blocks(table):
            digests, alone = part["digest"].to_pylist(), None
            for _ in range(height):
                alone = alone or (digests[0] if len(digests) == 1 else None)
                digests = parents(digests)
            rows.append((part["tree"][0].as_py(), part["block"][0].as_py(), alone or digests[0], digests[0]))
        return pa.table(dict(zip(("tree", "block", "alone", "among_others"), map(list, zip(*rows)))))

    schema = "tree string, block bigint, alone string, among_others string"
    nodes = placed.select("cell", "tree", "block", "at", "digest")
    roots = stored(nodes.groupBy("cell").applyInArrow(hash_blocks, schema))
    counts = roots.groupBy("tree").agg(F.count("*").alias("blocks"))
    # A tree ends at its first single node; below others, a block has its full height.
    digest = F.when(F.col("blocks") == 1, F.col("alone")).otherwise(F.col("among_others"))
    return roots.join(counts, "tree").select("tree", "blocks", "block", digest.alias("digest"))


def swap_roots(roots: DataFrame) -> DataFrame:
    """The ``path`` from each block to the root of its tree, which is its ``digest`` in the end."""
    state = stored(roots.withColumn("path", F.array().cast(PATH)))
    most, span = state.agg(F.max("blocks")).first()[0] or 0, 1
    while span < most:
        # ``span`` blocks lie below each node of this level.
        node, last = F.floor(F.col("block") / span), F.floor((F.col("blocks") - 1) / span)
        first = node - node % FANOUT
        run = F.explode(F.sequence(first, F.least(first + FANOUT - 1, last))).alias("sibling")
        asks = state.where(F.col("blocks") > span).select("tree", "blocks", "block", "path", run)
        below = F.least(F.lit(span), F.col("blocks") - F.col("sibling") * span)
        asks = asks.withColumn("asked", F.col("sibling") * span + F.col("block") % below)
        answers = state.select("tree", F.col("block").alias("asked"), "digest")
        run = F.array_sort(F.collect_list(F.struct("sibling", "digest"))).alias("run")
        met = asks.join(answers, ["tree", "asked"]).groupBy("tree", "blocks", "block").agg(run, F.any_value("path").alias("path"))

        def joined(keep) -> Column:
            return F.array_join(F.transform(F.filter("run", keep), lambda x: x.digest), "")

        sides = F.struct(joined(lambda x: x.sibling < node).alias("before"), joined(lambda x: x.sibling > node).alias("after"))
        hashed = F.sha2(joined(lambda x: F.lit(True)), 256).alias("digest")
        risen = met.select("tree", "blocks", "block", hashed, F.array_append("path", sides).alias("path"))
        state = stored(risen.unionByName(state.where(F.col("blocks") <= span)))
        span *= FANOUT
    return state


def leaf_paths(placed: DataFrame, cells: int, upper: DataFrame, height: int) -> DataFrame:
    """``path`` of every node to the top: its siblings in the block, then the ``path`` of its block in ``upper``."""
    added = ["subroot", "root", "path"]
    kept = [name for name in placed.columns if name not in ("cell", "block")]

    def climb(key: tuple, nodes: pa.Table, above: pa.Table) -> pa.Table:
        ways = {(row["tree"], row["block"]): row for row in above.to_pylist()}
        parts = []
        for part in split_blocks(nodes):
            way = ways[part["tree"][0].as_py(), part["block"][0].as_py()]
            digests, before, after, places = part["digest"].to_pylist(), [], [], []
            own = np.arange(len(digests))
            while len(places) < height if way["blocks"] > 1 else len(digests) > 1:
                places.append(own + len(before))
                for k in range(len(digests)):
                    first = k - k % FANOUT
                    before.append("".join(digests[first:k]))
                    after.append("".join(digests[k + 1 : first + FANOUT]))
                digests, own = parents(digests), own // FANOUT
            for step in way["path"]:
                places.append(np.full(len(part), len(before)))
                before.append(step["before"])
                after.append(step["after"])
            picked = pa.array(np.column_stack([np.empty((len(part), 0), dtype=np.int64), *places]).ravel())
            steps = pa.StructArray.from_arrays(
                [pa.array(side, pa.string()).take(picked) for side in (before, after)], names=["before", "after"]
            )
            ends = pa.array(np.arange(len(part) + 1) * len(places), pa.int32())
            part = part.select(kept)
            for name in ("subroot", "root"):
                part = part.append_column(name, pa.array([way[name]] * len(part), pa.string()))
            parts.append(part.append_column("path", pa.ListArray.from_arrays(ends, steps)))
        return pa.concat_tables(parts)

    types = dict(placed.dtypes)
    schema = ", ".join([*(f"`{name}` {types[name]}" for name in kept), "subroot string", "root string", f"path {PATH}"])
    upper = upper.select(cell(cells).alias("cell"), "tree", "block", "blocks", *added)
    return placed.groupBy("cell").cogroup(upper.groupBy("cell")).applyInArrow(climb, schema)


def collection_paths(leaves: DataFrame, height: int = HEIGHT) -> DataFrame:
    """``subroot``, ``root`` and ``path`` of leaves (``tree``, ``at``, ``digest``, and more columns).

    ``tree`` names the leaf's source and is never null; the sources' order is that of the names.
    """
    placed, cells = in_blocks(leaves, height)
    blocks = swap_roots(subtree_roots(placed, height))
    subroots = blocks.where("block = 0").select(F.col("tree").alias("name"), "digest")
    subroots = numbered(subroots, [F.col("name")], "at").withColumn("tree", F.lit(""))
    top, top_cells = in_blocks(subroots, height)
    roots = swap_roots(subtree_roots(top, height))
    roots = roots.select("tree", "block", "blocks", "path", F.col("digest").alias("root"), F.col("digest").alias("subroot"))
    sources = leaf_paths(top, top_cells, roots, height)
    sources = stored(sources.select(F.col("name").alias("tree"), F.col("path").alias("onward"), "root"))
    upper = blocks.join(sources, "tree").withColumn("path", F.concat("path", "onward"))
    return leaf_paths(placed, cells, upper.withColumnRenamed("digest", "subroot"), height)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def document_leaves(documents: DataFrame, **more: Column) -> DataFrame:
    """Numbered leaves of documents, with ``doc_id`` and the columns of ``more``."""
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    digest = leaf_hash([F.col(name) for name in LEAF_COLUMNS])
    leaves = documents.select(F.col("doc_id").cast("bigint"), tree.alias("tree"), digest.alias("digest"), *[c.alias(n) for n, c in more.items()])
    return numbered(leaves, [F.col("doc_id"), F.col("digest")], "at", groups=["tree"])


def document_proofs(spark: SparkSession, folder: str, height: int = HEIGHT) -> DataFrame:
    """Every stored document's proof, and whether it still holds after line breaks are lost.

    The line breaks are taken from the texts of every other document, by a hash of the id, to
    show that the manifest finds changed documents and only those.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    changed = [F.replace("text", F.lit("\n")) if name == "text" else F.col(name) for name in LEAF_COLUMNS]
    damaged = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    proofs = collection_paths(document_leaves(documents, found=F.when(damaged, leaf_hash(changed))), height)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step.before, step.after)), "")
    proofs = proofs.withColumn("folded_root", folded(F.coalesce("found", "digest"), F.col("path")))
    return proofs.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
