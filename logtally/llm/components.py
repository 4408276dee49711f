"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import stored


def _hang_on_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours to the least node around each node: all larger neighbours
    (``edges`` in both directions), or the smaller ones and the node itself."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    if larger_only:
        least = least.withColumn("m", F.least("m", "u"))
        hung = edges.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        hung = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    return hung.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (columns ``u`` and ``v``): ``id`` and
    ``component``, the least id in it.

    Alternates between hanging larger neighbours and smaller neighbours on the least node
    around each node until every component is a star.  Only minima are aggregated, so a
    node with very many neighbours fits everywhere.  Loops and repeated edges are ignored.
    """
    edges = stored(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        hung = stored(_hang_on_least(_hang_on_least(both, True), False), "edges")
        before, after = (e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first() for e in (edges, hung))
        edges = hung
        if before == after:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )
