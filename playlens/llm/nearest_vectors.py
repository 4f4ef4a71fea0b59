"""Approximate nearest vectors by inner product, through a low-dimensional projected index.

Vectors get one more component so that all have the same length; the largest inner product
is then the smallest distance. Eight random directions project them, and a kd-tree over
the projections lists a query's neighbours by projected distance, leaf by leaf. Each is
verified on the original vectors. The squared ratio of projected to true distance follows
a chi-square distribution, whatever the data. So the search stops when a vector nearer
than the worst of the k found would, with probability CONFIDENCE, have come up already.

Vectors are dealt into shards and queries into blocks by hashed id; a task searches one
shard for one block, and the best of all shards are merged. Every vector is indexed.

Vectors that are null, zero, of another dimension than most, or hold a null or non-finite
component take no part. Equal scores are ranked by id. With fewer candidates than asked
for, all are returned; extra columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 20
#: One vector in so many is a query.
QUERY_EVERY = 20
SHARD_ROWS = 8_192
QUERY_ROWS = 8_192
LEAF_ROWS = 128
DIRECTIONS = 8
#: 0.95 quantile of the chi-square distribution with DIRECTIONS degrees of freedom.
CONFIDENCE, QUANTILE = 0.95, 15.507

FOUND = "query_id bigint, vec_id bigint, score double"


class ProjectedTree:
    """A kd-tree over projected points, as leaves with bounding boxes."""

    def __init__(self, points: np.ndarray):
        self.leaves: list[np.ndarray] = []
        self._split(points, np.arange(len(points)))
        self.low = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in self.leaves])

    def _split(self, points: np.ndarray, rows: np.ndarray) -> None:
        if len(rows) <= LEAF_ROWS:
            self.leaves.append(rows)
            return
        widest = np.ptp(points[rows], axis=0).argmax()
        middle = len(rows) // 2
        order = np.argpartition(points[rows, widest], middle)
        self._split(points, rows[order[:middle]])
        self._split(points, rows[order[middle:]])

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """Squared distance of each query to each leaf's box."""
        total = np.zeros((len(queries), len(self.leaves)))
        for k in range(queries.shape[1]):
            at = queries[:, k, None]
            total += np.maximum(np.maximum(self.low[:, k] - at, at - self.high[:, k]), 0) ** 2
        return total


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Each sum in the order of the components, so equal vectors have exactly equal scores."""
    total = np.zeros((len(queries), len(vectors)))
    for k in range(queries.shape[1]):
        total += queries[:, k, None] * vectors[:, k]
    return total


def search(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, longest: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's ``k`` nearest vectors found; missing ones score minus infinity."""
    directions = np.random.default_rng(11).normal(size=(vectors.shape[1] + 1, DIRECTIONS))
    squares = (vectors**2).sum(axis=1)
    rest = np.sqrt(np.maximum(longest**2 - squares, 0))
    tree = ProjectedTree(np.column_stack([vectors, rest]) @ directions)
    projected = tree.distances(queries @ directions[:-1])
    order = np.argsort(projected, axis=1, kind="stable")
    lengths = (queries**2).sum(axis=1) + longest**2
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    going = np.arange(len(queries))
    for step in range(len(tree.leaves)):
        worst = np.maximum(lengths[going] - 2 * best[going, -1], 0) + 1e-9
        going = going[projected[going, order[going, step]] <= QUANTILE * worst]
        if not len(going):
            break
        leaf = order[going, step]
        for number in np.unique(leaf):
            rows, members = going[leaf == number], tree.leaves[number]
            scores = inner_products(queries[rows], vectors[members])
            scores[query_ids[rows, None] == ids[members]] = -np.inf
            better = (scores >= best[rows, -1:]).any(axis=1)
            rows, scores = rows[better], np.hstack([best[rows[better]], scores[better]])
            names = np.hstack([found[rows], np.broadcast_to(ids[members], (len(rows), len(members)))])
            first = np.lexsort((names, -scores), axis=1)[:, :k]
            best[rows] = np.take_along_axis(scores, first, axis=1)
            found[rows] = np.take_along_axis(names, first, axis=1)
    return found, best


def usable(vector: Column) -> Column:
    """Whether all components are finite numbers and one is not 0."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` nearest vectors found for every query: query_id, rank, vec_id and score.

    Both tables have ``vec_id`` and ``embedding``; a query is not its own neighbour.
    """

    def matrix(table: pa.Table) -> np.ndarray:
        return table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)

    def search_shard(key: tuple, shard: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(shard) or not len(asked):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        query_ids = asked["vec_id"].to_numpy()
        found, scores = search(query_ids, matrix(asked), shard["vec_id"].to_numpy(), matrix(shard), longest, k)
        real = np.isfinite(scores)
        return pa.table({"query_id": np.repeat(query_ids, k)[real.ravel()], "vec_id": found[real], "score": scores[real]})

    def clean(table: DataFrame) -> DataFrame:
        table = table.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
        return table.where(usable(F.col("embedding")))

    vectors, queries = clean(vectors), clean(queries)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    sizes = vectors.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("rows"), F.max(length).alias("longest"))
    common = sizes.orderBy(F.desc("rows"), "size").first()
    size, rows, longest = common or (0, 0, 0.0)
    same = F.size("embedding") == size
    shards, blocks = rows // SHARD_ROWS + 1, queries.count() // QUERY_ROWS + 1
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = vectors.where(same).withColumn("shard", place(shards)).withColumn("block", each(blocks))
    asked = queries.where(same).withColumn("block", place(blocks)).withColumn("shard", each(shards))
    key = [F.col("shard").cast("bigint").alias("shard"), F.col("block").cast("bigint").alias("block")]
    indexed, asked = (table.select("vec_id", "embedding", *key) for table in (indexed, asked))
    found = indexed.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search_shard, FOUND)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest stored vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
