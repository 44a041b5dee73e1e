"""Connected components of a large, distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links`, a table of (a, b) pairs of longs.

    Contraction: in each round every node joins the neighbour (or itself) that
    a hash salted by the round puts first, links are carried over to the joined
    nodes, and links within a node vanish.  The expected number of nodes with
    links falls by a constant factor a round, whatever the shape, and neighbours
    are only ever reduced by a partial minimum, never gathered.
    """
    both = links.where("a != b").select("a", "b")
    edges, joins = stored(both.union(both.select("b", "a")).distinct(), "links"), []
    while not edges.isEmpty():
        salt = F.lit(len(joins))
        first = F.min(F.struct(F.xxhash64(salt, "b").alias("rank"), F.col("b").alias("node")))
        joined = edges.groupBy("a").agg(first.alias("near")).select(
            F.col("a").alias("node"),
            F.when(F.xxhash64(salt, "a") < F.col("near.rank"), F.col("a")).otherwise(F.col("near.node")).alias("root"),
        )
        joined = stored(joined, "joined")
        joins.append(joined)
        left = joined.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        right = joined.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        moved = edges.join(left, "a").join(right, "b").where("root_a != root_b")
        edges = stored(moved.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "links")
    if not joins:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = joins.pop()
    while joins:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = joins.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
