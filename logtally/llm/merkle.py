"""A Merkle tree over the rows of a dataset, with a proof for each row.

Whoever holds the root can check any row with the row's proof alone, without the dataset.
Rows form one tree per value of a column, and the roots of these trees form one more.

Every level is one table of nodes, numbered from 0 within their tree.  A node's siblings have
computed numbers, so the table is joined with itself on them; the first node of each run of
siblings then gives the parent.  Proofs are gathered on the way back, from the roots down.
All these joins are on keys that are unique, so no tree is too large or too common.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.common import stored

PROOF = "array<struct<left: binary, right: binary>>"


def digest(*parts: Column) -> Column:
    """The SHA-256 of the lowercase hexadecimal text of binary ``parts``, one after the other."""
    return F.unhex(F.sha2(F.lower(F.hex(F.concat(*parts))).cast("binary"), 256))


def leaf(*columns: Column) -> Column:
    """The digest of a row: of each value as text, its size in bytes, a colon and the text;
    a null gives ``-``, so that no two rows give the same input."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def root_of(node: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, node, lambda below, level: digest(level["left"], below, level["right"]))


def siblings(proof: Column) -> Column:
    """All digests of a proof, from the leaf's level up and from left to right."""
    nothing = F.lit(b"")
    return F.aggregate(proof, nothing, lambda sofar, level: F.concat(sofar, level["left"], level["right"]))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each ``tree`` from 0 in ``at``, by ``key``, then by digest; ``size`` is
    how many the tree has.

    Rows are sorted by range over all tasks, so one tree may fill many of them; only the
    number of rows of each tree in each task is brought together.
    """
    keys = ["tree", "key", "node", "place"]  # the place spreads equal rows
    ranges = leaves.withColumn("place", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = stored(ranges.select("tree", "node", "row", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at")), "merkle-leaves")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    starts = parts.select(
        "tree", "task", F.sum("rows").over(tree).alias("size"), (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift")
    )
    return rows.join(starts, ["tree", "task"]).select("tree", (F.col("at") + F.col("shift")).alias("at"), "size", "node", "row")


def _levels(leaves: DataFrame, width: int) -> list[DataFrame]:
    """All levels of the trees, leaves first.  ``left`` and ``right`` hold the digests of a
    node's siblings on either side."""
    nodes = _numbered(leaves)
    largest = nodes.agg(F.max("size")).first()[0] or 0
    slot = F.col("at") % width
    levels = []
    while True:
        found, left, right = nodes, [F.lit(b"")], [F.lit(b"")]
        for offset in range(1, width):
            # of two siblings, this is the other one
            other = nodes.select(F.col("tree").alias("its_tree"), F.col("at").alias("its_at"), F.col("node").alias(f"other_{offset}"))
            place = F.col("at") - slot + (slot + offset) % width
            found = found.join(other, (F.col("tree") == F.col("its_tree")) & (F.col("its_at") == place), "left").drop("its_tree", "its_at")
            digest_or_none = F.coalesce(f"other_{offset}", F.lit(b""))
            left.append(F.when(slot + offset >= width, digest_or_none).otherwise(F.lit(b"")))
            right.append(F.when(slot + offset < width, digest_or_none).otherwise(F.lit(b"")))
        level = stored(found.select(*nodes.columns, F.concat(*left).alias("left"), F.concat(*right).alias("right")), "merkle-level")
        levels.append(level)
        if largest <= 1:
            return levels
        nodes = level.where((slot == 0) & (F.col("size") > 1)).select(
            "tree",
            F.floor(F.col("at") / width).alias("at"),
            F.ceil(F.col("size") / width).alias("size"),
            digest(F.col("left"), F.col("node"), F.col("right")).alias("node"),
        )
        largest = -(-largest // width)


def _roots(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [level.where("size = 1").select("tree", "node") for level in levels])


def _proved(levels: list[DataFrame], ends: DataFrame, width: int) -> DataFrame:
    """The leaves with their proofs.  ``ends`` says for every tree how the proof goes on
    beyond its root."""
    beyond = ends.select("tree", F.lit(-1).cast("bigint").alias("parent"), "proof", "subroot", "root")
    above = beyond
    single = F.col("size") == 1
    for i, level in reversed(list(enumerate(levels))):
        own = F.when(single, F.array().cast(PROOF)).otherwise(F.array(F.struct("left", "right")))
        parent = F.when(single, F.lit(-1)).otherwise(F.floor(F.col("at") / width))
        rows = level.withColumn("parent", parent).join(above, ["tree", "parent"])
        rows = rows.withColumn("proof", F.concat(own, "proof"))
        if i == 0:
            return rows.select("row", F.col("node").alias("leaf"), "subroot", "root", "proof")
        above = rows.select("tree", F.col("at").alias("parent"), "proof", "subroot", "root").unionByName(beyond)
    raise ValueError("a tree has at least one level")


def manifest(rows: DataFrame, leaf_col: str, tree_col: str, order_by: str, carry: tuple[str, ...] = (), width: int = 2) -> DataFrame:
    """The columns in ``carry``, then ``leaf``, ``subroot``, ``root`` and ``proof`` of every row.

    The digests in ``leaf_col`` (see :func:`leaf`) become the leaves of one tree per value of
    ``tree_col``, sorted by ``order_by``, then by digest.  Every ``width`` consecutive nodes
    get a parent, the last ones of a level also where they are fewer, until one node is left,
    the ``subroot``.  The subroots, sorted by the value as text in bytes, null first, form
    the tree that ends in ``root``.  ``proof`` lists the siblings of each level from the
    leaf up; :func:`root_of` folds it.

    Repeated rows are leaves of their own.  An empty table gives no rows.  Other columns of
    ``rows`` are ignored, whatever their names.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    kept = F.struct(F.lit(0).alias("_"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)])
    given = rows.select(tree.alias("tree"), F.col(order_by).alias("key"), F.col(leaf_col).alias("node"), kept.alias("row"))
    levels = _levels(stored(given, "merkle-rows"), width)
    subroots = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node", F.struct("tree").alias("row"))
    upper = _levels(subroots, width)
    root = _roots(upper).select("tree", F.array().cast(PROOF).alias("proof"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    ends = _proved(upper, root, width).select("row.tree", "proof", F.col("leaf").alias("subroot"), "root")
    proved = _proved(levels, stored(ends, "merkle-subroots"), width)
    return proved.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(carry)], "leaf", "subroot", "root", "proof")
