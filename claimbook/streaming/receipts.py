"""Receipt-side models kept current while receipts or allocations arrive as streams.

Each stream is read with the declared schema from a folder that new export
files land in.  Micro-batches are summed by the very functions of the batch
models (with the arriving rows swapped in for the source table, the other
tables read as they stand), and the partial sums go to a written table; see
`claimbook.streaming.partials`.  After every file has arrived, the merged
table equals the batch model over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimbook.operators.charges import paid_per_payer_line
from claimbook.operators.layout import KEY_COLUMNS, LEDGER_SCHEMA, MEASURE_TYPES
from claimbook.operators.ledger import conform_ledger
from claimbook.operators.receipts import receipt_ledger_side
from claimbook.plans.reports import office_daily_receipts
from claimbook.sources import MONEY_SUM, SOURCE_SCHEMAS, Sources
from claimbook.streaming.partials import BATCH_COLUMN, merged, read_partials, start_batches, start_partial_sums, write_partial

OFFICE_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("office_id", T.LongType()),
        T.StructField("office_code", T.StringType()),
        T.StructField("office", T.StringType()),
        T.StructField("receipt_date", T.DateType()),
        T.StructField("gross_revenue", MONEY_SUM),
        T.StructField("refund", MONEY_SUM),
        T.StructField("receipt_rows", T.LongType()),
    ]
)
OFFICE_DAILY_KEYS = ("office_id", "office_code", "office", "receipt_date")
OFFICE_DAILY_SUMS = ("gross_revenue", "refund", "receipt_rows")

PAID_SCHEMA = T.StructType(
    [
        T.StructField("srv_tran_id", T.LongType()),
        T.StructField("srv_sr_id", T.LongType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("amount", MONEY_SUM),
    ]
)
PAID_KEYS = ("srv_tran_id", "srv_sr_id", "line_id")


def source_stream(spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table read as a stream of arriving Parquet files, oldest first."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _semi(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows of `df` whose `column` is among the non-null `key` values of `keys`."""
    k = keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    # Keys grow with the batch: they meet the table in a shuffle and never pass through the driver.
    return df.join(k.hint("merge"), df[column] == k["_k"], "left_semi")


def tables_for_receipts(src: Sources, batch: DataFrame) -> Sources:
    """The tables a batch of receipts needs: allocations, patients and assignments of its ids only.

    Each micro-batch then sums work proportional to its own rows instead of
    re-aggregating every allocation and patient.
    """
    return src.replace(
        receipts=batch,
        receipt_allocations=_semi(src["receipt_allocations"], "tran_id", batch, "receipt_id"),
        patients=_semi(src["patients"], "id", batch, "patient_id"),
        patient_type_assignments=_semi(src["patient_type_assignments"], "patient_id", batch, "patient_id"),
    )


def tables_for_allocations(src: Sources, batch: DataFrame) -> Sources:
    """The tables a batch of allocations needs: the receipt rows of its receipt ids only."""
    return src.replace(
        receipt_allocations=batch,
        receipts=_semi(src["receipts"], "receipt_id", batch, "tran_id"),
    )


# --- per-office daily receipts -----------------------------------------------------


def start_office_daily(stream: DataFrame, src: Sources, table_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    return start_partial_sums(
        stream, lambda batch: office_daily_receipts(src, receipts=batch), table_dir, checkpoint_dir, **trigger
    )


def office_daily_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current per-office daily totals from the written partials."""
    return merged(spark, table_dir, OFFICE_DAILY_SCHEMA, OFFICE_DAILY_KEYS, OFFICE_DAILY_SUMS).select(
        *[f.name for f in OFFICE_DAILY_SCHEMA.fields]
    )


# --- paid amount per payer line --------------------------------------------------------


def start_paid_per_payer_line(
    stream: DataFrame, src: Sources, table_dir: str, checkpoint_dir: str, **trigger
) -> StreamingQuery:
    """Allocations arrive as a stream; receipts are read as a table at each batch."""
    return start_partial_sums(
        stream,
        lambda batch: paid_per_payer_line(tables_for_allocations(src, batch)),
        table_dir,
        checkpoint_dir,
        **trigger,
    )


def paid_per_payer_line_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return merged(spark, table_dir, PAID_SCHEMA, PAID_KEYS, ("amount",))


# --- receipt side of the ledger -----------------------------------------------------------


def start_receipt_ledger(stream: DataFrame, src: Sources, table_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Receipts arrive as a stream; allocations, patients and code sets are read as tables."""
    return start_partial_sums(
        stream,
        lambda batch: conform_ledger(receipt_ledger_side(tables_for_receipts(src, batch), receipts=batch)),
        table_dir,
        checkpoint_dir,
        **trigger,
    )


def receipt_ledger_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The receipt ledger from the written partials, in the ledger's column order."""
    sums = tuple(name for name, _ in MEASURE_TYPES)
    return conform_ledger(merged(spark, table_dir, LEDGER_SCHEMA, KEY_COLUMNS, sums))


# --- receipts without repeated loads -------------------------------------------------------

RECEIPT_FIELDS = tuple(f for f in SOURCE_SCHEMAS["receipts"].fieldNames() if f != "loaded_at")
CLEAN_SCHEMA = T.StructType([*SOURCE_SCHEMAS["receipts"].fields, T.StructField("fingerprint", T.LongType())])


def start_clean_receipts(stream: DataFrame, table_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Adds each arriving receipt to a written table unless it stands there already.

    Loads that agree in everything but `loaded_at` are one receipt, however far
    apart they arrive; the first load's time stays.  The table itself is the
    memory, so nothing expires and no state store grows: a batch looks up the
    fingerprints of its own receipts, and compares whole rows where one is met.
    """
    spark = stream.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.groupBy(*RECEIPT_FIELDS).agg(F.min("loaded_at").alias("loaded_at"))
        arrived = arrived.withColumn("fingerprint", F.xxhash64(*RECEIPT_FIELDS))
        before = read_partials(spark, table_dir, CLEAN_SCHEMA).where(F.col(BATCH_COLUMN) < batch_id)  # a replay finds its own rows, too
        same = arrived["fingerprint"] == before["fingerprint"]
        for name in RECEIPT_FIELDS:
            same &= arrived[name].eqNullSafe(before[name])
        write_partial(arrived.join(before, same, "left_anti"), table_dir, batch_id)

    return start_batches(stream, per_batch, checkpoint_dir, **trigger)


def clean_receipts_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every receipt once, with the time of its first load."""
    return read_partials(spark, table_dir, CLEAN_SCHEMA).select(*SOURCE_SCHEMAS["receipts"].fieldNames())
