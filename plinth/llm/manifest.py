"""A Merkle manifest of a data set: digests that prove every row, per source and over all.

Every document is a leaf. The leaves of a source, in the order of their ids,
are hashed in runs of 16 until one digest is left; the digests of the sources
are hashed likewise into the root. Whoever knows the root can check a single
document with nothing but the siblings on its way up.

A tree rises two levels at a time. Its rows meet in blocks of 16 x 16
successive places, so that even a source with most of all rows is spread over
many tasks. In a block, lag and lead columns at fixed offsets give a row its
siblings, as far as its slot and the length of its run allow, and the row of a
run's first child hashes the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm.text import fold, read
from plinth.operators.sequence import with_dense_ids
from plinth.session import checkpoint_dir

#: Children of a node.
RUN = 16
BLOCK = RUN * RUN
#: Successive rows that are told together which part of a tree they are.
STRETCH = 1 << 16
#: Columns of a document that its leaf covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values, each written as its UTF-8 length, a colon and itself, or as ``-`` if null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def hash_runs(rows: DataFrame, stride: int, node: str, parent: str, siblings: str) -> DataFrame:
    """Hash the nodes of one level, which are ``stride`` rows apart, into their parents.

    Adds ``siblings`` (the joined digests before and after a node in its run,
    null in trees of one node) on the rows of nodes, and ``parent`` on the
    rows of first children. A tree of one node keeps its digest.
    """
    block = Window.partitionBy("tree", "block").orderBy("place")
    slot = F.pmod(F.floor(F.col("place") / stride), F.lit(RUN))
    nodes = F.ceil(F.col("n") / stride)
    near = rows.select(
        "*", slot.alias("_slot"), F.least(F.lit(RUN), nodes - F.floor(F.col("place") / stride) + slot).alias("_length"),
        *(F.lag(node, k * stride).over(block).alias(f"_lag{k}") for k in range(1, RUN)),
        *(F.lead(node, k * stride).over(block).alias(f"_lead{k}") for k in range(1, RUN)))
    before = F.concat(*(F.when(F.col("_slot") >= k, F.col(f"_lag{k}")).otherwise("") for k in range(RUN - 1, 0, -1)))
    after = F.concat(*(F.when(F.col("_slot") + k < F.col("_length"), F.col(f"_lead{k}")).otherwise("") for k in range(1, RUN)))
    found = near.select(*rows.columns, F.when((nodes > 1) & F.col(node).isNotNull(), F.struct(
        before.alias("before"), after.alias("after"))).alias(siblings))
    return found.withColumn(parent, F.when(F.pmod("place", F.lit(RUN * stride)) == 0, F.when(
        nodes > 1, F.sha2(F.concat(node, F.col(siblings)["after"]), 256)).otherwise(F.col(node))))


def hash_block(level: DataFrame) -> DataFrame:
    """Two levels of every tree: the rows of ``level`` with their siblings on both, as ``path``.

    ``level`` has tree, place (from 0 in each tree), n (rows of the tree), node
    and any other columns. ``top`` is set on the first row of each block.
    """
    rows = level.withColumn("block", F.floor(F.col("place") / BLOCK))
    rows = hash_runs(rows, 1, "node", "_parent", "_near")
    rows = hash_runs(rows, RUN, "_parent", "top", "_far")
    # The siblings of a parent stand on its first child's row; the rows after it take them over.
    so_far = Window.partitionBy("tree", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_far", F.last("_far", ignorenulls=True).over(so_far))
    return rows.select(*level.columns, "block", "top", F.array_compact(F.array("_near", "_far")).alias("path"))


def rise(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees, two by two, and the last digest (node) of each tree."""
    steps, now = [], leaves
    while not steps or not now.where("n > 1").isEmpty():
        steps.append(hash_block(now))
        now = steps[-1].where("top is not null").select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("node")
        ).checkpoint()
    return steps, now


def descend(steps: list[DataFrame], ends: DataFrame, carried: list[str]) -> DataFrame:
    """Leaves with their whole way up: their own path and that of ``ends`` (tree, path and ``carried``)."""
    above = ends.withColumn("block", F.lit(0).cast("long"))
    for step in reversed(steps):
        up = above.select("tree", "block", F.col("path").alias("above"), *carried)
        joined = step.drop("top").join(up, ["tree", "block"]).withColumn("path", F.concat("path", "above")).drop("above")
        above = joined.drop("block").withColumnRenamed("place", "block")
    return above.drop("block")


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, from 0 in every tree by ``order``, and ``n``, the number of the tree's rows."""
    every = with_dense_ids(rows, ["tree", *order], "place").withColumn("stretch", F.floor(F.col("place") / STRETCH))
    # Rows learn about their tree by stretches of it, so that a large tree stays spread over many tasks.
    stretches = every.groupBy("tree", "stretch").agg(F.min("place").alias("_first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    known = stretches.select("tree", "stretch", F.min("_first").over(tree).alias("_first"), F.sum("n").over(tree).alias("n"))
    return every.join(known, ["tree", "stretch"]).withColumn(
        "place", F.col("place") - F.col("_first")).drop("_first", "stretch")


def build_manifest(leaves: DataFrame, key: str = "doc_id", group: str = "source") -> DataFrame:
    """Digests above every leaf: ``subroot`` of its group, ``root`` of all, and ``path``.

    ``leaves`` has the key, the group, the digest ``leaf`` and any others, which
    are kept. ``path`` lists, from the leaf to the root, the joined digests of
    the siblings before and after the way up. Groups stand in the byte order of
    their names, null first; rows of equal keys stand by their digests. A group
    of one row has the leaf as its subroot. An empty table gives no rows.
    """
    checkpoint_dir(leaves.sparkSession)
    # Written before the sort, which reads its input twice. The columns are packed, so they may have any names.
    named = leaves.select(F.struct("*").alias("row"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                          F.col("leaf").alias("node")).checkpoint()
    steps, subroots = rise(numbered(named, [f"row.`{key}`", "row.leaf"]))
    groups = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"])
    over, root = rise(groups)
    start = root.select("tree", F.col("node").alias("root"), F.expr(
        "cast(array() as array<struct<before: string, after: string>>)").alias("path"))
    ends = descend(over, start, ["root"]).select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "root", "path")
    return descend(steps, ends.checkpoint(), ["subroot", "root"]).select("row.*", "subroot", "root", "path")


def fold_up(leaf: Column, path: str = "path") -> Column:
    """The root that a leaf and the siblings on its way up give."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents, and which of them still prove the root.

    To show that the proof detects changes, the text of one document in five
    is lower-cased before it is checked.
    """
    documents = read(spark, data_dir, "documents").select(*COVERED)
    changed = F.translate("text", UPPER, LOWER)
    leaves = documents.select(
        "doc_id", "source", leaf_digest([F.col(c) for c in COVERED]).alias("leaf"),
        F.when((fold("doc_id", 5) == 0) & (changed != F.col("text")),
               leaf_digest([changed if c == "text" else F.col(c) for c in COVERED])).alias("changed_leaf"))
    proven = build_manifest(leaves).withColumn("folded_root", fold_up(F.coalesce("changed_leaf", "leaf")))
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
