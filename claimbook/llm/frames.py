"""Small helpers that every text operator shares: reading, Arrow mapping and written intermediates."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimbook.sources import shared_dir

#: White space that separates words: the blank and the ASCII control characters 9 to 13.
#: `bytes.split()` splits on exactly these.
WORD = "[^\\x20\\x09-\\x0D]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def map_batches(df: DataFrame, convert: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Applies `convert` to every non-empty Arrow batch of `df`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield convert(batch)

    return df.mapInArrow(run, schema)


def column_bytes(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """UTF-8 bytes of a string column, a null counting as empty."""
    return [x or b"" for x in batch.column(name).cast(pa.binary()).to_pylist()]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared one, never used by another run."""
    return os.path.join(shared_dir(spark), "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes an intermediate table to the shared folder and reads it back.

    This cuts the lineage, survives lost executors, and gives later joins the
    table's true size, so that Spark broadcasts it only when it is small and
    otherwise splits hot keys on both sides.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
