"""Publishing models: as session views or as fully rebuilt Parquet tables.

Written tables live under the shared folder that the session names in
`spark.checkpoint.dir`, the same place lineage is cut to, so every executor
of a cluster can read them back.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and streaming checkpoints.

    Taken from `spark.checkpoint.dir` (or the context's checkpoint folder).
    Only a local-mode session without either gets a fresh folder of its own,
    made the context's checkpoint folder, so a cluster job never writes to a
    machine-local folder by accident.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="claimbook-"))
    return spark.sparkContext.getCheckpointDir()


def table_path(spark: SparkSession, name: str, target_dir: str | None = None) -> str:
    return os.path.join(target_dir or os.path.join(shared_dir(spark), "tables"), name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Exposes a model under a name that SQL and later models read with spark.table."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _written(df: DataFrame, path: str, laid_by: str | None = None) -> DataFrame:
    """Writes Parquet files to a new folder and returns them read back.

    `laid_by` names a column whose equal values share a bucket, so that joins and
    groups by it read the rows where they lie instead of shuffling them.  Only
    the catalog tells readers about buckets: the files are listed there until
    the returned frame knows them.
    """
    spark = df.sparkSession
    writer = df.write.option("compression", "zstd")
    if laid_by is None:
        writer.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    listed = f"written_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer.format("parquet").bucketBy(buckets, laid_by).option("path", path).saveAsTable(listed)
    rows = spark.table(listed)
    spark.sql(f"DROP TABLE {listed}")  # a table with a path of its own keeps its files
    return rows


def stored(df: DataFrame, name: str, laid_by: str | None = None) -> DataFrame:
    """Writes an intermediate table once, so that everything built on it reads it instead of its sources.

    It lies in a fresh folder of the shared one, which lost executors don't take with them.
    """
    path = os.path.join(shared_dir(df.sparkSession), "intermediate", f"{name}-{uuid.uuid4().hex}")
    return _written(df, path, laid_by)


def publish_table(df: DataFrame, name: str, target_dir: str | None = None, laid_by: str | None = None) -> DataFrame:
    """Replaces a published table in full and returns it read back.

    Each run writes its rows to a folder of its own, `<target>/<name>/<run>`.
    Once they are complete, the run's name is added to `<target>/<name>/published`,
    and that makes it the table: `published` and the session's view `name` read
    the last run named there and no other.  So a run that stops changes
    nothing, and frames from earlier runs stay readable.  Replaced runs are kept
    until their owner removes them.
    """
    spark = df.sparkSession
    folder = table_path(spark, name, target_dir)
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    rows = _written(df, os.path.join(folder, run), laid_by)
    spark.range(0, 1, 1, 1).select(F.lit(run)).write.mode("append").text(os.path.join(folder, "published"))
    return publish_view(rows, name)


def published(spark: SparkSession, name: str, target_dir: str | None = None) -> DataFrame:
    """The published table as its last complete run left it; also for other sessions than the one that built it."""
    folder = table_path(spark, name, target_dir)
    run = spark.read.text(os.path.join(folder, "published")).agg(F.max("value")).first()[0]
    return spark.read.parquet(os.path.join(folder, run))
