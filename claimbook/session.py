"""A SparkSession tuned for the ledger jobs.

The settings matter at scale:
- adaptive execution re-plans joins from real sizes, coalesces small
  shuffle partitions and splits skewed join partitions;
- `requireAllClusterKeysForCoPartition=false` lets the joins on
  (tran_id, sr_id[, line_id]) reuse a partitioning by tran_id instead of
  shuffling the fact tables again for every wider key;
- timestamps are read without zone shifts (UTC session time zone);
- checkpoint files are removed by Spark once the checkpointed data is
  no longer referenced;
- the web UI stays off.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "claimbook",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
