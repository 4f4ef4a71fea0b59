"""Mixing sources to target weights within a tree of domains, languages and sources.

A token budget flows down the tree: every node shares its own among its children by
weight. A child cannot use more than its tokens times the epochs allowed; what it leaves
goes to its siblings first, and only what a whole family cannot use goes back to the
siblings of its parent. Each leaf then reads its documents in epochs: whole ones as long
as the budget lasts, then a prefix, by tokens, of the next one in seeded random order.

The tree's totals are small tables, and the prefix is a threshold on a hash of the
document's id, so the documents themselves are never sorted or moved.

A null level value is a node of its own, tokens are words, and a null or empty text has
none: it is selected with the whole epochs of its leaf. Rows with one id share their fate.
An empty table, or a budget of 0, gives no rows. Other columns are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.texts import stored
from playlens.operators.joins import join_small

#: How often a document may be repeated at most.
MAX_EPOCHS = 4
#: Rows of a leaf that are ordered at once to find where its last epoch ends.
BUCKET_ROWS = 50_000
#: Epoch orders are numbers from 0 to this.
ORDERS = 1 << 40

ROOT = "[]"

Weights = dict[tuple[str | None, ...], float]


def path(levels: list[str]) -> Column:
    """One text for a node: its level values, null apart from every text."""
    return F.to_json(F.array(*[F.coalesce(F.concat(F.lit("="), level), F.lit("")) for level in levels]))


def node_weight(weights: Weights, levels: list[str]) -> Column:
    """The weight of a node; nodes that are not listed weigh 1."""
    weight = F.lit(1.0)
    for names, value in weights.items():
        if len(names) == len(levels):
            same = [F.col(level).eqNullSafe(F.lit(name)) for level, name in zip(levels, names)]
            matches = same[0]
            for condition in same[1:]:
                matches = matches & condition
            weight = F.when(matches, F.lit(float(value))).otherwise(weight)
    return weight


def share_budgets(leaves: DataFrame, levels: list[str], budget: float, weights: Weights, max_epochs: float) -> DataFrame:
    """Add ``budget`` to the leaves (level columns and ``tokens``).

    Among siblings the budget is a water level: those whose capacity lies below it, by
    weight, are full, and the others share the rest. Siblings are ordered by capacity per
    weight, so running totals find the level.
    """
    usable = F.col("tokens").cast("double") * max_epochs
    for depth in range(1, len(levels) + 1):
        usable = F.when(node_weight(weights, levels[:depth]) > 0, usable).otherwise(0.0)
    leaves = leaves.withColumn("capacity", usable)
    parents = leaves.agg(F.least(F.lit(float(budget)), F.coalesce(F.sum("capacity"), F.lit(0.0))).alias("budget"))
    parents = parents.withColumn("parent", F.lit(ROOT))
    for depth in range(1, len(levels) + 1):
        own = levels[:depth]
        nodes = leaves.groupBy(*own).agg(F.sum("capacity").alias("capacity"))
        nodes = (
            nodes.withColumn("weight", node_weight(weights, own))
            .withColumn("parent", path(own[:-1]) if depth > 1 else F.lit(ROOT))
            .withColumn("node", path(own))
            .join(parents.withColumnRenamed("budget", "given"), "parent")
        )
        siblings = Window.partitionBy("parent").orderBy(F.col("capacity") / F.greatest("weight", F.lit(1e-12)), "node")
        before = siblings.rowsBetween(Window.unboundedPreceding, -1)
        since = siblings.rowsBetween(0, Window.unboundedFollowing)
        nodes = nodes.withColumn(
            "level",
            (F.col("given") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
            / F.greatest(F.sum("weight").over(since), F.lit(1e-12)),
        ).withColumn("full", F.col("capacity") <= F.col("level") * F.col("weight"))
        # The first sibling that is not full has the water level of all that follow.
        first = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(
            siblings.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        nodes = nodes.withColumn(
            "budget", F.when(F.col("full"), F.col("capacity")).otherwise(F.least("capacity", first * F.col("weight")))
        )
        parents = nodes.select(F.col("node").alias("parent"), "budget")
    return leaves.withColumn("parent", path(levels)).join(parents, "parent").drop("parent", "capacity")


def mix_sources(
    documents: DataFrame,
    levels: dict[str, Column],
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 1234,
    with_epoch: bool = True,
) -> DataFrame:
    """The selected documents, each as often as it is read, with its ``mix_epoch`` (from 1) if wanted.

    ``levels`` names the tree's levels from the root down, each a text column or
    expression. ``weights`` maps paths such as ``("web", "en")`` to weights among
    siblings. The budget is ``budget_share`` of all tokens.
    """
    names = [f"level_{k}" for k in range(len(levels))]
    rows = documents.select(
        F.struct("*").alias("row"), *[value.cast("string").alias(name) for name, value in zip(names, levels.values())]
    ).withColumn("leaf", path(names))

    def order(epoch: Column) -> Column:
        return F.pmod(F.xxhash64("row.doc_id", epoch, F.lit(seed)), F.lit(ORDERS))

    words = F.coalesce(F.regexp_count("row.text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sizes = rows.select("leaf", *names, F.struct("row.doc_id").alias("row"), words.alias("tokens"))
    sizes = stored(sizes)
    leaves = sizes.groupBy("leaf", *names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    plan = stored(
        share_budgets(leaves, names, budget_share * total, weights, max_epochs)
        .withColumn("epochs", F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + 1e-9).cast("int"))
        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
        .select("leaf", "rows", "epochs", "rest")
    )
    bucket = F.floor(F.col("order") / ORDERS * F.ceil(F.col("rows") / BUCKET_ROWS))
    ordered = (
        join_small(sizes, plan, "leaf", "inner").where("rest > 0")
        .select("leaf", "rest", "rows", "tokens", order(F.col("epochs")).alias("order"))
        .withColumn("bucket", bucket)
    )
    in_leaf = Window.partitionBy("leaf").orderBy("bucket")
    last = (
        ordered.groupBy("leaf", "rest", "bucket").agg(F.sum("tokens").alias("tokens"))
        .withColumn("before", F.sum("tokens").over(in_leaf) - F.col("tokens"))
        .where("before <= rest AND before + tokens > rest")
        .select("leaf", "bucket", "before")
    )
    in_bucket = Window.partitionBy("leaf", "bucket").orderBy("order")
    cuts = (
        ordered.join(last, ["leaf", "bucket"])
        .withColumn("passed", F.col("before") + F.sum("tokens").over(in_bucket))
        .where("passed > rest")
        .groupBy("leaf").agg(F.min("order").alias("cut"))
    )
    plan = stored(plan.join(cuts, "leaf", "left").select("leaf", "epochs", "rest", "cut"))
    partial = (F.col("rest") > 0) & (order(F.col("epochs")) < F.coalesce("cut", F.lit(ORDERS)))
    read = (
        join_small(rows, plan, "leaf", "inner")
        .withColumn("reads", F.col("epochs") + F.when(partial, 1).otherwise(0))
        .where("reads > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("reads"))).alias("mix_epoch"))
    )
    return read.select("row.*", "mix_epoch") if with_epoch else read.select("row.*")


def source_domain() -> Column:
    """Domain of a source whose table names none: its name's hash deals it to one of four."""
    return F.concat(F.lit("domain"), F.crc32(F.coalesce("source", F.lit(""))) % 4)


#: English makes up half of what its domain reads beside up to three other languages.
LANGUAGE_WEIGHTS = {(f"domain{k}", "en"): 3.0 for k in range(4)}


def mixed_documents(documents: DataFrame, with_epoch: bool = True) -> DataFrame:
    """Documents mixed to equal domains and sources, and to LANGUAGE_WEIGHTS between languages."""
    levels = {"domain": source_domain(), "language": F.col("lang"), "source": F.col("source")}
    return mix_sources(documents, levels, LANGUAGE_WEIGHTS, with_epoch=with_epoch)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents' mix: which document is read in which epoch."""
    mixed = mixed_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "lang", "source", "mix_epoch")
