"""Joins of skewed tables with aggregated ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joinable(df: DataFrame, key: str) -> DataFrame:
    """`df` with `key` named anew, so that a join shuffles it once more.

    Adaptive execution splits a hot key only when both inputs of the join come
    straight from a shuffle.  An aggregate is already partitioned by its key, so
    Spark would join it where it stands and leave the other side's hot key in
    one task.  A generated column hides that partitioning; the extra shuffle
    moves one row per key.
    """
    others = [c for c in df.columns if c != key]
    return df.select(F.explode(F.array(key)).alias(key), *others)
