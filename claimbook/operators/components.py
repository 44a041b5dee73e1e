"""Groups of rows that are linked directly or through a chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.sources import stored


def smallest_linked(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the pairs (a, b): the smallest id that it is linked to, however indirectly.

    Each round a node takes the smallest root among its own and its
    neighbours', then that root's own root, which halves what is left of a chain.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")), "roots")
    moved = True
    while moved:
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        met = roots.join(near, "node").select("node", F.col("root").alias("before"), F.least("root", "near").alias("step"))
        beyond = roots.select(F.col("node").alias("step"), F.col("root").alias("beyond"))
        roots = stored(met.join(beyond, "step").select("node", "before", F.least("step", "beyond").alias("root")), "roots")
        moved = not roots.where("root < before").isEmpty()
        roots = roots.drop("before")
    return roots
