"""Hard negatives: for an anchor and each of its positives, the rows of other labels that score just below.

Scores are inner products of vectors of whole numbers, so they are exact. An anchor's
positives are the best rows of its own label. The negatives of a positive are the best rows of
other labels whose score lies in a window: a share of the positive's score, from LOW to HIGH
percent. Higher scores come first, ties by smaller id.

The search runs through a cover tree. One more component gives all candidates the same length,
so that inner product and distance to an anchor determine each other; a node's covering radius
then bounds the scores of everything below it. The top of the tree is spread over the cluster:
every candidate belongs to the nearest of some centres, and anchors go only to centres that
may hold a row of their window. Inside a task, the tree goes on by farthest-first traversal
(centres as far apart as the radius they cover). The search descends from the best bound,
skips nodes outside the window or below the worst row kept, and scores all rows of the leaves
it reaches. Nothing is approximate. Where vectors have no structure, bounds skip little, and
the work is that of comparing each anchor with each row.

Rows with a null label or vector, a null or non-finite component, or another dimension than
most take no part. Zero vectors do. An anchor with fewer rows than asked for gets what there is;
one without positives, or with none above 0, gets no rows. Rows that repeat an id are
candidates each, but one anchor. Components must stay below 10 million or so, for sums to be exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.texts import stored

POSITIVES, NEGATIVES = 5, 10
#: The window of negatives, in percent of the positive's score.
LOW, HIGH = 30, 90
#: Candidates of a task and anchors compared with them at once, about; most centres there are.
TASK_ROWS, TASK_ASKS, MOST_CENTRES = 8_192, 8_192, 4_096
LEAF_ROWS, CHILDREN = 512, 8
#: Room for rounding in the bounds, relative to the squared lengths.
SLACK = 1e-9

FOUND = "anchor_id bigint, number int, vec_id bigint, score bigint"


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T
    return np.sqrt(np.maximum(squares, 0))


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more component that makes all of them ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))])


def score_bounds(asks: np.ndarray, centres: np.ndarray, radii: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product of each ask with vectors within the radius of each centre."""
    lengths = ((asks**2).sum(axis=1) + longest**2)[:, None]
    away = distances(np.column_stack([asks, np.zeros(len(asks))]), centres)
    # Distances come from a difference of squares, so they are only as exact as its root.
    radii = radii + np.sqrt(SLACK * lengths)
    return (lengths - (away + radii) ** 2) / 2, (lengths - np.maximum(away - radii, 0) ** 2) / 2


class CoverTree:
    """Nested balls around points; the leaves list their points."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self._points, self._longest, self.leaves = lengthened(vectors, longest), longest, []
        self._root = self._node(0, np.arange(len(vectors)))

    def _node(self, centre: int, rows: np.ndarray) -> tuple:
        away = distances(self._points[rows], self._points[[centre]])[:, 0]
        radius, below = away.max(), []
        if len(rows) > LEAF_ROWS and radius > 0:
            centres, nearest, owner = [centre], away, np.zeros(len(rows), dtype=int)
            while len(centres) < CHILDREN and nearest.max() > 0:
                centres.append(rows[nearest.argmax()])
                away = distances(self._points[rows], self._points[[centres[-1]]])[:, 0]
                owner[away < nearest] = len(centres) - 1
                nearest = np.minimum(nearest, away)
            below = [self._node(c, rows[owner == k]) for k, c in enumerate(centres) if (owner == k).any()]
        if len(below) < 2:
            below = len(self.leaves)
            self.leaves.append(rows)
        return self._points[[centre]], np.array([radius]), below

    def reach(self, asks: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The greatest score possible in each leaf, minus infinity where none can lie in the ask's window."""
        greatest = np.full((len(asks), len(self.leaves)), -np.inf)
        open_nodes = [(self._root, np.arange(len(asks)))]
        while open_nodes:
            (centre, radius, below), rows = open_nodes.pop()
            least, most = (side[:, 0] for side in score_bounds(asks[rows], centre, radius, self._longest))
            inside = (most >= low[rows]) & (least <= high[rows])
            if isinstance(below, int):
                greatest[rows[inside], below] = most[inside]
            elif inside.any():
                open_nodes += [(node, rows[inside]) for node in below]
        return greatest


def search(tree: CoverTree, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, asks: dict, same: bool, k: int) -> tuple:
    """Ask, id and score of the ``k`` best rows in each ask's window."""
    vector, low, high = asks["vector"], asks["low"].astype(float), asks["high"].astype(float)
    greatest = tree.reach(vector, low, high)
    order, worst = np.argsort(-greatest, axis=1, kind="stable"), low
    kept = np.empty(0, dtype=int), np.empty(0, dtype=ids.dtype), np.empty(0)
    begin = 0
    while begin < len(tree.leaves):
        # The best leaf alone, then the next two, then four: fewer and larger comparisons.
        leaf, begin = order[:, begin : 2 * begin + 1], 2 * begin + 1
        going = np.take_along_axis(greatest, leaf, axis=1) >= np.maximum(worst, -np.finfo(float).max)[:, None]
        if not going.any():
            break
        found = [kept]
        for number in np.unique(leaf[going]):
            rows, members = np.flatnonzero((going & (leaf == number)).any(axis=1)), tree.leaves[number]
            scores = vector[rows] @ vectors[members].T
            fits = (scores >= worst[rows, None]) & (scores <= high[rows, None])
            fits &= (asks["label"][rows, None] == labels[members]) == same
            fits &= asks["anchor_id"][rows, None] != ids[members]
            row, member = np.nonzero(fits)
            found.append((rows[row], ids[members[member]], scores[row, member]))
        row, name, score = (np.concatenate(part) for part in zip(*found))
        best = np.lexsort((name, -score, row))
        row, name, score = row[best], name[best], score[best]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        full = rank == k - 1
        worst[row[full]] = score[full]
        kept = row[rank < k], name[rank < k], score[rank < k]
    return kept


def matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1).astype(float)


class Candidates:
    """Vectors (``vec_id``, ``label``, ``vector``) under the top level of a cover tree."""

    def __init__(self, vectors: DataFrame):
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
        sizes = vectors.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.max(length).alias("longest"))
        self.size, rows, self.longest = sizes.orderBy(F.desc("rows"), "size").first() or (0, 0, 0.0)
        vectors = vectors.where(F.size("vector") == self.size)
        picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(rows // TASK_ROWS + 1, MOST_CENTRES)).toArrow()
        centres = lengthened(matrix(picked["vector"], len(picked)), self.longest) if len(picked) else np.zeros((1, self.size + 1))
        longest = self.longest

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    away = distances(lengthened(matrix(pa.chunked_array([batch["vector"]]), len(batch)), longest), centres)
                    columns = [*batch.columns, pa.array(away.argmin(axis=1), pa.int32()), pa.array(away.min(axis=1))]
                    yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "centre", "away"])

        schema = "vec_id bigint, label bigint, vector array<bigint>, centre int, away double"
        self.rows = stored(vectors.select("vec_id", "label", "vector").mapInArrow(place, schema))
        balls = self.rows.groupBy("centre").agg(F.max("away").alias("radius"), F.count("*").alias("rows")).orderBy("centre").collect()
        self.numbers = np.array([ball.centre for ball in balls], dtype=np.int32)
        self.centres, self.radii = centres[self.numbers], np.array([ball.radius for ball in balls])
        # Many rows around one centre are cut into parts by id.
        self.parts = np.array([ball.rows // TASK_ROWS + 1 for ball in balls])

    def routes(self, asks: DataFrame, home: bool | None = None) -> DataFrame:
        """The asks with each ``centre`` and ``part`` that may hold a row of their window.

        ``home`` picks the ask's nearest centre alone, or all but that one.
        """
        numbers, centres, radii, parts, longest = self.numbers, self.centres, self.radii, self.parts, self.longest

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin in range(0, len(batch), 1000):
                    some = batch.slice(begin, 1000)
                    least, most = score_bounds(matrix(pa.chunked_array([some["vector"]]), len(some)), centres, radii, longest)
                    meets = (most >= some["low"].to_numpy()[:, None]) & (least <= some["high"].to_numpy()[:, None])
                    if home is not None:
                        meets &= (np.arange(len(centres)) == (least + most).argmax(axis=1)[:, None]) == home
                    row, ball = np.nonzero(meets)
                    row, ball = np.repeat(row, parts[ball]), np.repeat(ball, parts[ball])
                    part = np.arange(len(row)) - np.searchsorted(row * len(centres) + ball, row * len(centres) + ball)
                    columns = [*some.take(pa.array(row)).columns, pa.array(numbers[ball]), pa.array(part, pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, names=[*some.schema.names, "centre", "part"])

        schema = ", ".join(f"{name} {kind}" for name, kind in asks.dtypes) + ", centre int, part int"
        return asks.mapInArrow(route, schema)

    def best(self, asks: DataFrame, same: bool, k: int) -> DataFrame:
        """The ``k`` best rows with (or without) the ask's label in its window, for routed asks."""
        longest = self.longest

        def compare(key: tuple, rows: pa.Table, asked: pa.Table) -> pa.Table:
            found = np.empty(0, dtype=int), np.empty(0, dtype=np.int64), np.empty(0)
            if len(rows) and len(asked):
                vectors = matrix(rows["vector"], len(rows))
                ask = {name: asked[name].to_numpy() for name in ("anchor_id", "label", "low", "high")}
                ask["vector"] = matrix(asked["vector"], len(asked))
                tree = CoverTree(vectors, longest)
                found = search(tree, vectors, rows["vec_id"].to_numpy(), rows["label"].to_numpy(), ask, same, k)
            row, ids, scores = found
            asked = asked.select(["anchor_id", "number"]).take(pa.array(row, pa.int64()))
            return asked.append_column("vec_id", pa.array(ids, pa.int64())).append_column("score", pa.array(scores.astype(np.int64)))

        asks = stored(asks)
        blocks = asks.groupBy("centre", "part").count().agg(F.max("count")).first()[0] or 0
        blocks = blocks // TASK_ASKS + 1
        parts = dict(zip(self.numbers.tolist(), self.parts.tolist()))
        parts = F.array(*[F.lit(parts.get(centre, 1)) for centre in range(max(parts, default=0) + 1)])
        place = ["centre", "part", "block"]
        part = F.pmod(F.xxhash64("vec_id"), parts[F.col("centre")]).cast("int").alias("part")
        rows = self.rows.select("vec_id", "label", "vector", "centre", part, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        asks = asks.withColumn("block", F.pmod(F.xxhash64("anchor_id", "number"), F.lit(blocks)).cast("int"))
        return rows.groupBy(*place).cogroup(asks.groupBy(*place)).applyInArrow(compare, FOUND)


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH
) -> DataFrame:
    """Negatives of the anchors among ``vectors`` (``vec_id``, ``label``, ``vector`` of whole numbers)."""
    index = Candidates(vectors)
    every = np.iinfo(np.int64)
    row = F.min(F.struct("label", "vector")).alias("row")
    anchors = index.rows.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id")).agg(row)
    anchors = stored(anchors.select("anchor_id", "row.label", "row.vector"))
    asks = anchors.select("*", F.lit(0).alias("number"), F.lit(every.min).alias("low"), F.lit(every.max).alias("high"))
    # The rows around the anchor's own centre show how good a positive must be elsewhere.
    near = stored(index.best(index.routes(asks, home=True), True, positives))
    worst = near.groupBy("anchor_id").agg(F.when(F.count("*") == positives, F.min("score")).alias("worst"))
    worst = asks.join(worst, "anchor_id", "left").withColumn("low", F.coalesce("worst", "low")).drop("worst")
    found = near.union(index.best(index.routes(worst.select(asks.columns), home=False), True, positives))
    chosen = stored(ranked(found, positives))
    chosen = chosen.select("anchor_id", F.col("rank").alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Whole scores: the least at or above the lower share, the greatest at or below the upper one.
    lowest, highest = -F.floor(-F.col("positive_score") * low / 100), F.floor(F.col("positive_score") * high / 100)
    windows = anchors.join(chosen, "anchor_id").where("positive_score >= 0")
    windows = windows.select("anchor_id", "label", "vector", "number", lowest.alias("low"), highest.alias("high"))
    below = ranked(index.best(index.routes(windows), False, negatives), negatives)
    return below.join(chosen, ["anchor_id", "number"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth stored vector, on a scale of 256 steps.

    Every seventh row has its label moved on by one first, to stand for wrong labels.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("bigint")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    vectors = vectors.where(finite & F.col("label").isNotNull())
    return hard_negatives(vectors.select(F.col("vec_id").cast("bigint"), label.alias("label"), whole), F.col("vec_id") % 100 == 0)
