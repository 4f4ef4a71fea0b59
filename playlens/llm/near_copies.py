"""Groups of near copies: documents whose word n-gram sets overlap by a given Jaccard similarity.

Candidates come from PartEnum signatures. Two sets that are similar enough differ in few
elements, at most k for their sizes. If the element domain is cut into more than k / 2
partitions, such sets differ in one element at most of some partition, and so agree on two
thirds of it. Each set's signatures are therefore the hashes of two thirds of each
partition, in all three ways. k depends on size, so sets are banded by size and a set near
its band's end signs for the next band too. Every similar pair thus shares a signature; an
exact count of common elements decides.

Groups need one link per document, not all pairs. Equal sets become one node first. Then,
round by round, each node is compared with one node of another group that shares a
signature, and linked groups merge. Nodes that still share a signature with
another group after some rounds are compared with all of its nodes there, so no link is
lost. They are put into blocks with the nodes that they share a common signature with; two
blocks are compared at once by a matrix product, and only a spanning set of links leaves
the task. A large group of near copies thus costs neither a row per pair nor a large task.
Elements are sent only for nodes that may have a partner: counts of elements by hash bound
how many two sets can share. There is one byte for eight elements, and in blocks then one
for each.

A set holds the distinct runs of ``n`` words of a text, ASCII letters in lower case; a
shorter text is one run. Null and empty texts have an empty set and no links. Rows with one
id are one document per text. Sets, elements and signatures are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from playlens.llm.texts import BASE, WordHasher, discard, map_texts, mix, stored, window_hashes
from playlens.operators.joins import join_small

N_WORDS = 4
SIMILARITY_PERCENT = 85
#: Largest set of a band by its smallest one.
BAND_WIDTH = 1.3
#: Rounds that compare a node with one other before all that are left are compared.
ROUNDS = 2
#: Nodes of a block, about, when the rest is compared, and rows of blocks a task gets at once.
BLOCK_NODES, TASK_ROWS = 256, 4_096
#: Elements for each count of a sketch, about: first of a short one, then of a sharper one.
SKETCHED = (8, 1)
#: Most rows that are sent to every task.
MAX_BROADCAST_ROWS = 1_000_000


def shingle_sets(texts: list[bytes], hasher: WordHasher, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    hashes, sizes = hasher([text.lower() for text in texts])
    for end, size in zip(np.cumsum(sizes), sizes):
        words = hashes[end - size : end]
        yield np.unique(window_hashes(words, min(n, max(int(size), 1))))


def set_hash(elements: np.ndarray) -> int:
    return int(mix(np.array([mix(elements).sum(dtype=np.uint64)]))[0].view(np.int64)) if len(elements) else 0


def largest_difference(size: int, other: int, percent: int) -> int:
    """Elements in one of two sets but not both, at most, when they are similar enough."""
    return (size + other) * (100 - percent) // (100 + percent)


def band(size: int) -> int:
    return int(math.log(size) / math.log(BAND_WIDTH) + 1e-9)


def band_partitions(number: int, percent: int) -> tuple[int, int]:
    """How many partitions a band's sets are cut into, and how many of them are spare.

    Without spare ones, similar sets differ in at most one element of some partition; with
    them, of one more for each. 0 partitions: only equal sets are similar.
    """
    largest = math.ceil(BAND_WIDTH ** (number + 1))
    differ = largest_difference(largest, largest, percent)
    if not differ:
        return 0, 0
    needed, spare = differ // 2 + 1, 0
    while spare < 8:
        # Partitions of which two thirds hold nothing, by chance.
        bare = 3 * (needed + spare) * math.exp(-2 / 3 * largest / BAND_WIDTH / (needed + spare))
        if bare ** (spare + 1) / math.factorial(spare + 1) < 1e-6:
            break
        spare += 1
    return needed + spare, spare


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """PartEnum signatures of one set: two thirds of each partition, in all three ways.

    A signature of no elements tells nothing and would be shared by many sets. It is
    needed only where more partitions are that bare than there are spare ones.
    """
    found = [np.empty(0, dtype=np.uint64)]
    for number in range(band(len(elements)), band(len(elements) * 100 // percent) + 1):
        partitions, spare = band_partitions(number, percent)
        if not partitions:
            continue
        cell = ((elements >> np.uint64(20)) % np.uint64(3 * partitions)).astype(np.int64)
        order = np.argsort(cell, kind="stable")
        filled, first = np.unique(cell[order], return_index=True)
        thirds = np.zeros(3 * partitions, dtype=np.uint64)
        thirds[filled] = mix(np.add.reduceat(mix(elements[order]), first))
        thirds = thirds.reshape(partitions, 3)
        pairs = thirds + BASE * np.roll(thirds, 1, axis=1)
        bare = (thirds == 0) & (np.roll(thirds, 1, axis=1) == 0)
        names = np.arange(3 * partitions, dtype=np.uint64).reshape(partitions, 3) + np.uint64(number << 32 | 1)
        signed = mix(pairs + mix(names))
        found.append(signed[~bare] if bare.any(axis=1).sum() <= spare else signed.ravel())
    return np.concatenate(found)


def describe_sets(documents: DataFrame, n: int) -> DataFrame:
    """``n_shingles`` and ``node`` (the set's hash) of every document."""

    def start() -> Callable:
        hasher = WordHasher()

        def describe(texts: list[bytes]) -> list:
            sets = [(len(found), set_hash(found)) for found in shingle_sets(texts, hasher, n)]
            return [[size for size, _ in sets], [node for _, node in sets]]

        return describe

    return map_texts(documents, "n_shingles bigint, node bigint", start)


def shared_signatures(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """``signature`` and ``node`` where several different sets have the signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, done = WordHasher(), set()
        for batch in batches:
            texts = [text for text in batch.column(0).cast(pa.binary()).to_pylist() if text]
            for begin in range(0, len(texts), 1000):
                # A set that this task has signed before needs no more rows.
                new = {set_hash(s): s for s in shingle_sets(texts[begin : begin + 1000], hasher, n) if len(s)}
                new = {node: s for node, s in new.items() if node not in done}
                done.update(new)
                found = [signatures(elements, percent) for elements in new.values()]
                if found:
                    nodes = np.repeat(np.array(list(new), dtype=np.int64), [len(f) for f in found])
                    columns = [pa.array(np.concatenate(found).view(np.int64)), pa.array(nodes)]
                    yield pa.RecordBatch.from_arrays(columns, names=["signature", "node"])

    rows = documents.select(F.col("text").cast("string")).mapInArrow(sign, "signature bigint, node bigint")
    same = Window.partitionBy("signature")
    shared = rows.withColumn("low", F.min("node").over(same)).withColumn("high", F.max("node").over(same))
    return shared.where("low < high").select("signature", "node").distinct()


def node_sets(documents: DataFrame, described: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """``elements`` of the given nodes, from one document each."""

    def start() -> Callable:
        hasher = WordHasher()

        def describe(texts: list[bytes]) -> list:
            sets = list(shingle_sets(texts, hasher, n))
            return [[set_hash(s) for s in sets], [s.view(np.int64) for s in sets]]

        return describe

    chosen = described.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    # Stored, so that Spark knows its size and need not shuffle all texts for few documents.
    chosen = stored(chosen.select("doc_id").distinct())
    texts = documents.select("doc_id", "text").join(chosen, "doc_id")
    return map_texts(texts, "node bigint, elements array<bigint>", start).select("node", "elements")


def likely_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (``node``, ``other``) that may be similar enough, judged by their sketches."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = np.arange(2)
        for batch in batches:
            sizes = np.column_stack([batch["size"].to_numpy(), batch["other_size"].to_numpy()])
            both = zip(sizes, batch["sketch"].to_pylist(), batch["other_sketch"].to_pylist())
            keep = [bool(may_be_similar(groups, size, [a, b], percent)[0]) for size, a, b in both]
            yield batch.select(["node", "other"]).filter(pa.array(keep, pa.bool_()))

    others = sketches.select(F.col("node").alias("other"), F.col("size").alias("other_size"), F.col("sketch").alias("other_sketch"))
    described = pairs.join(sketches, "node").join(others, "other")
    columns = ["node", "other", "size", "sketch", "other_size", "other_sketch"]
    return described.select(*columns).mapInArrow(choose, "node bigint, other bigint")


def sets_of(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of ``nodes``, stored: a later join then shuffles no others."""
    named = stored(nodes.distinct())
    chosen = stored(join_small(sets, named, "node", "left_semi", MAX_BROADCAST_ROWS))
    discard(named)
    return chosen


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``node``, ``other``) whose sets are similar enough, by exact count."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = batch.column("elements"), batch.column("others")
            keep = []
            for a, b in zip(first, second):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                both = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["node", "other"]).filter(pa.array(keep, pa.bool_()))

    with_first = pairs.join(sets, "node")
    with_both = with_first.join(sets.select(F.col("node").alias("other"), F.col("elements").alias("others")), "other")
    return with_both.select("node", "other", "elements", "others").mapInArrow(compare, "node bigint, other bigint")


def spanning_links(nodes: np.ndarray, groups: np.ndarray, elements: pa.ListArray, percent: int) -> tuple:
    """Links that connect nodes as all links between similar sets of these nodes would."""
    sizes = np.diff(elements.offsets.to_numpy())
    _, column = np.unique(elements.flatten().to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(len(nodes)), sizes)
    both = np.zeros((len(nodes), len(nodes)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for begin in range(0, int(column[-1]) + 1, width):
        part = slice(*np.searchsorted(column, [begin, begin + width]))
        present = np.zeros((len(nodes), min(width, int(column[-1]) + 1 - begin)), dtype=np.float32)
        present[row[part], column[part] - begin] = 1
        both += present @ present.T
    near = 100 * both >= percent * (sizes[:, None] + sizes - both)
    near |= groups[:, None] == groups
    label = np.arange(len(nodes))
    while True:
        lowest = np.where(near, label, len(nodes)).min(axis=1)
        lowest = lowest[lowest]
        if (lowest == label).all():
            return nodes[label != np.arange(len(nodes))], nodes[label[label != np.arange(len(nodes))]]
        label = lowest


def sketch(elements: np.ndarray, per_count: int) -> bytes:
    """How many elements fall to each of some places; their number is a power of two."""
    places = 1 << (len(elements) // per_count).bit_length()
    counts = np.bincount(elements.astype(np.int64) & (places - 1), minlength=places)
    # Too many at one place for a byte: a sketch that excludes nothing.
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else b""


def may_be_similar(groups: np.ndarray, sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Which nodes may be similar to one of another group: two sets share at most the smaller count at each place."""
    places = min(map(len, sketches))
    if not places:
        return np.ones(len(groups), dtype=bool)
    counts = np.array([np.frombuffer(s, np.uint8).reshape(-1, places).sum(axis=0, dtype=np.int32) for s in sketches])
    found = np.zeros(len(groups), dtype=bool)
    for k in range(len(groups) - 1):
        both = np.minimum(counts[k], counts[k + 1 :]).sum(axis=1)
        near = 100 * both >= percent * (sizes[k] + sizes[k + 1 :] - both)
        near &= groups[k + 1 :] != groups[k]
        found[k + 1 :] |= near
        found[k] |= near.any()
    return found


def set_sketches(sets: DataFrame, per_count: int) -> DataFrame:
    """``size`` and ``sketch`` of every node."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            elements = [row.values.to_numpy() for row in batch["elements"]]
            sizes, sketches = [len(e) for e in elements], [sketch(e, per_count) for e in elements]
            columns = [batch["node"], pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "size", "sketch"])

    return sets.select("node", "elements").mapInArrow(describe, "node bigint, size bigint, sketch binary")


def possible_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Of pairs of blocks (``low``, ``high``, ``node``, ``component``), the nodes that may find a partner there."""

    def choose(table: pa.Table) -> pa.Table:
        table = table.sort_by([("low", "ascending"), ("high", "ascending")]).combine_chunks()
        groups, sizes = table["component"].to_numpy(), table["size"].to_numpy()
        keep = [np.empty(0, dtype=bool)]
        for begin, end in block_pairs(table):
            keep.append(may_be_similar(groups[begin:end], sizes[begin:end], table["sketch"][begin:end].to_pylist(), percent))
        return table.select(["low", "high", "node", "component"]).filter(pa.array(np.concatenate(keep)))

    task = F.pmod(F.xxhash64("low", "high"), F.lit(pairs.count() // TASK_ROWS + 1)).alias("task")
    dealt = pairs.select("low", "high", "node", "component", task).join(sketches, "node")
    return dealt.groupBy("task").applyInArrow(choose, "low bigint, high bigint, node bigint, component bigint")


def block_pairs(table: pa.Table) -> list[tuple[int, int]]:
    """Begin and end of the rows of each pair of blocks, in a table sorted by them."""
    low, high = table["low"].to_numpy(), table["high"].to_numpy()
    starts = np.flatnonzero(np.concatenate(([True], (np.diff(low) != 0) | (np.diff(high) != 0))))
    return list(zip(starts, [*starts[1:], len(table)]))


def links_by_blocks(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among all nodes that share a signature (``signature``, ``node``, ``component``)."""
    counts = rows.groupBy("signature").agg(F.count("*").alias("size"))
    home = F.max(F.struct("size", "signature")).alias("home")
    homes = stored(rows.join(counts, "signature").groupBy("node", "component").agg(home).select("node", "component", "home.signature"))
    blocks = homes.groupBy("signature").agg(F.ceil(F.count("*") / BLOCK_NODES).alias("blocks"))
    number = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = stored(homes.join(blocks, "signature").select("node", "component", F.xxhash64("signature", number).alias("block")))
    placed = stored(rows.select("signature", "node").join(dealt, "node"))
    discard(homes, dealt)
    met = placed.groupBy("signature", F.col("block").alias("met")).agg(F.count("*").alias("times"))
    # Of two blocks, only nodes that share a signature with the other one are compared.
    pairs = placed.join(met, "signature").where("block <> met OR times > 1")
    pairs = pairs.select(F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"), "node", "component")
    pairs = stored(pairs.distinct())
    discard(placed)
    for per_count in SKETCHED:
        sketches = stored(set_sketches(sets, per_count))
        every, pairs = pairs, stored(possible_pairs(pairs, sketches, percent))
        discard(every, sketches)
    tasks = pairs.count() // TASK_ROWS + 1

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("low", "ascending"), ("high", "ascending")]).combine_chunks()
        nodes, groups = table["node"].to_numpy(), table["component"].to_numpy()
        elements = table["elements"].combine_chunks()
        links = [(nodes[:0], nodes[:0])]
        for begin, end in block_pairs(table):
            if (groups[begin:end] != groups[begin]).any():
                part = slice(begin, end)
                links.append(spanning_links(nodes[part], groups[part], elements[part], percent))
        return pa.table({"node": np.concatenate([a for a, _ in links]), "other": np.concatenate([b for _, b in links])})

    task = F.pmod(F.xxhash64("low", "high"), F.lit(tasks)).alias("task")
    dealt = pairs.select("low", "high", "node", "component", task).join(sets_of(pairs.select("node"), sets), "node")
    return dealt.groupBy("task").applyInArrow(compare, "node bigint, other bigint").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for nodes with links (``node``, ``other``).

    Each step takes the smallest label among the neighbours, then the label of that label,
    so long chains shorten quickly.
    """
    edges = links.union(links.select("other", "node")).distinct()
    edges = stored(edges)
    labels = stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    while True:
        near = edges.join(labels.withColumnRenamed("node", "other"), "other")
        near = near.groupBy("node").agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("near"), "component")
        of_label = labels.select(F.col("node").alias("near"), F.col("component").alias("next"))
        moved = stored(lower.join(of_label, "near").select("node", "component", F.least("near", "next").alias("next")))
        labels = moved.select("node", F.col("next").alias("component"))
        if moved.where("next < component").isEmpty():
            return labels


def near_copy_groups(
    documents: DataFrame, n: int = N_WORDS, percent: int = SIMILARITY_PERCENT, rounds: int = ROUNDS
) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document: the smallest id that links reach."""
    # The signatures' shuffle is the largest; storing another table next lets Spark drop its files.
    shared = stored(shared_signatures(documents, n, percent))
    described = stored(describe_sets(documents, n))
    sets = stored(node_sets(documents, described, shared.select("node").distinct(), n))
    sketches = stored(set_sketches(sets, SKETCHED[0]))
    links, groups = None, None
    for step in range(rounds + 1):
        rows = shared.withColumn("component", F.col("node"))
        if groups is not None:
            rows = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
            mixed = rows.groupBy("signature").agg(F.min("component").alias("a"), F.max("component").alias("b"))
            rows = stored(rows.join(mixed.where("a < b").select("signature"), "signature"))
            if rows.isEmpty():
                break
        if step < rounds:
            centre = F.struct(F.xxhash64("node", F.lit(step)).alias("order"), "node", "component")
            centres = rows.groupBy("signature").agg(F.min(centre).alias("centre"))
            pairs = rows.join(centres, "signature").where("component <> centre.component")
            pairs = pairs.groupBy("node").agg(F.min("centre").alias("centre"))
            # Stored, so that Spark knows its size and need not shuffle all sets for few pairs.
            pairs = stored(pairs.select("node", F.col("centre.node").alias("other")))
            likely = stored(likely_pairs(pairs, sketches, percent))
            compared = sets_of(likely.select("node").union(likely.select("other")), sets)
            found = stored(similar_pairs(likely, compared, percent))
            discard(pairs, likely, compared)
        else:
            found = stored(links_by_blocks(rows, sets, percent))
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            groups = components(links)
    members = described.withColumn("group", F.col("node"))
    if groups is not None:
        members = described.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    members = members.where("n_shingles > 0").select("doc_id", "node", "group")
    smallest = members.groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("size"))
    linked = members.join(smallest.where("size > 1"), "group").select("doc_id", "node", "component_id").distinct()
    return described.join(linked, ["doc_id", "node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of all stored documents."""
    return near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
