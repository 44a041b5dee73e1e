"""Running totals kept as a written table of per-batch partial sums.

Every micro-batch of a stream is summed with the same DataFrame code as the
batch job, and its partial sums are written to `<table>/batch_id=<n>`.  The
table's current value is the sum of all partials per key.

Why this layout:
- exactly once: Spark's checkpoint replays an unfinished batch with the same
  input files and batch id, and the rewrite replaces that batch's folder, so
  a restart neither loses nor double-counts rows;
- no streaming state: totals live in the table, not in a state store, so
  late rows (months late) just add to their key and nothing is dropped;
- bounded work per batch: a batch writes only its own keys; `compact`
  folds the partials into one table when they pile up.

Sums compose: a sum over partial sums skips nulls and is null only when every
value was null, the same as the sum over all rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def partial_path(table_dir: str, batch_id: int) -> str:
    return os.path.join(table_dir, f"{BATCH_COLUMN}={batch_id}")


def write_partial(partial: DataFrame, table_dir: str, batch_id: int) -> None:
    """Writes (or rewrites) one batch's partial sums."""
    partial.write.mode("overwrite").parquet(partial_path(table_dir, batch_id))


def read_partials(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All partials with their batch id; an empty frame before the first batch."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType(), True)])
    try:
        return spark.read.schema(full).parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def merged(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType,
    keys: Sequence[str],
    sums: Sequence[str],
) -> DataFrame:
    """Current totals: the partial sums of every batch added up per key (nulls grouping together)."""
    parts = read_partials(spark, table_dir, schema)
    types = {f.name: f.dataType for f in schema.fields}
    return parts.groupBy(*keys).agg(*[F.sum(F.col(c)).cast(types[c]).alias(c) for c in sums])


def compact(
    spark: SparkSession,
    table_dir: str,
    target_dir: str,
    schema: T.StructType,
    keys: Sequence[str],
    sums: Sequence[str],
) -> DataFrame:
    """Folds every partial of `table_dir` into a single batch 0 of a new table at `target_dir`.

    Meant for a stopped stream: restart it with a new checkpoint over the
    folded table, so partials do not pile up.  The old table is left as it is.
    """
    folded = merged(spark, table_dir, schema, keys, sums)
    write_partial(folded, target_dir, 0)
    return merged(spark, target_dir, schema, keys, sums)


def start_partial_sums(
    stream: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    table_dir: str,
    checkpoint_dir: str,
    query_name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts a stream whose every micro-batch writes `summarize(batch)` as a partial."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_partial(summarize(batch), table_dir, batch_id)

    return start_batches(stream, per_batch, checkpoint_dir, query_name, available_now, processing_time)


def start_batches(
    stream: DataFrame,
    per_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    query_name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts a stream that hands every micro-batch with its id to `per_batch`."""
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
