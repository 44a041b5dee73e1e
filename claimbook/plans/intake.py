"""Taking in a full export: copied rows go, rows that point at nothing are set aside.

Tables are judged parents first, so a row is accepted only if what it points
at was accepted too.  Accepted rows keep their columns; quarantined rows
carry the reason, so that someone can mend the export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.operators.joins import joinable
from claimbook.sources import Sources, publish_table, stored

REASON = "quarantine_reason"
BILL_LINE = ["tran_id", "sr_id"]
PAYER_LINE = ["tran_id", "sr_id", "line_id"]
#: Tables with a handful of rows per bill, and the column that names it.
OF_BILL = {"bill_lines": "tran_id", "payer_lines": "tran_id", "aging_entries": "tran_id", "receipt_allocations": "srv_tran_id"}


def _flag_known(rows: DataFrame, keys: list[str], parents: DataFrame, parent_keys: list[str], flag: str) -> DataFrame:
    """Adds whether the row's keys, none of them null, stand among the parents."""
    names = [f"_{flag}_{i}" for i in range(len(keys))]
    known = parents.select(*[F.col(p).alias(n) for p, n in zip(parent_keys, names)]).distinct()
    known = joinable(known, names[0]).withColumn(flag, F.lit(True))
    met = F.lit(True)
    for key, name in zip(keys, names):
        met = met & (F.col(key) == F.col(name))
    return rows.join(known, met, "left").drop(*names).withColumn(flag, F.coalesce(flag, F.lit(False)))


def _publish(rows: DataFrame, reason: Column, helpers: list[str], name: str, target_dir: str | None) -> tuple[DataFrame, DataFrame]:
    judged = stored(rows.withColumn(REASON, reason).drop(*helpers), f"judged-{name}")
    accepted = publish_table(judged.where(F.col(REASON).isNull()).drop(REASON), f"accepted_{name}", target_dir)
    quarantined = publish_table(judged.where(F.col(REASON).isNotNull()), f"quarantined_{name}", target_dir)
    return accepted, quarantined


def take_in(src: Sources, target_dir: str | None = None) -> DataFrame:
    """Stores accepted_<table> and quarantined_<table> for six tables and counts the rows of each outcome.

    A rerun replaces both.  Rows equal in every column are copies of one row.
    All receipts that share an id without being copies are set aside, as
    nothing tells which of them is right.
    """
    stored: dict[str, tuple[DataFrame, DataFrame]] = {}

    def distinct(name: str) -> DataFrame:
        rows = src.as_exported(name)
        # Copies of a row meet at their bill, where the row then also finds its parent.
        return (rows.repartition(OF_BILL[name]) if name in OF_BILL else rows).distinct()

    def judge(name: str, parent: DataFrame, keys: list[str], parent_keys: list[str], reason: str) -> DataFrame:
        rows = _flag_known(distinct(name), keys, parent, parent_keys, "_known")
        stored[name] = _publish(rows, F.when(~F.col("_known"), F.lit(reason)), ["_known"], name, target_dir)
        return stored[name][0]

    headers = judge("bill_headers", src["patients"], ["patient_id"], ["id"], "unknown patient")
    lines = judge("bill_lines", headers, ["tran_id"], ["tran_id"], "no accepted bill")
    payers = judge("payer_lines", lines, BILL_LINE, BILL_LINE, "no accepted bill line")
    judge("aging_entries", payers, PAYER_LINE, PAYER_LINE, "no accepted payer line")

    receipts = distinct("receipts")
    repeated = receipts.groupBy("receipt_id").count().where("count > 1 AND receipt_id IS NOT NULL")
    receipts = _flag_known(receipts, ["receipt_id"], repeated, ["receipt_id"], "_repeated")
    reason = F.when(F.col("receipt_id").isNull(), F.lit("no receipt id")).when(F.col("_repeated"), F.lit("repeated receipt id"))
    stored["receipts"] = _publish(receipts, reason, ["_repeated"], "receipts", target_dir)

    paid = _flag_known(distinct("receipt_allocations"), ["srv_tran_id", "srv_sr_id", "line_id"], payers, PAYER_LINE, "_line")
    paid = _flag_known(paid, ["tran_id"], stored["receipts"][0], ["receipt_id"], "_receipt")
    reason = F.when(~F.col("_line"), F.lit("no accepted payer line")).when(~F.col("_receipt"), F.lit("no accepted receipt"))
    stored["receipt_allocations"] = _publish(paid, reason, ["_line", "_receipt"], "receipt_allocations", target_dir)

    counts = None
    for name, (accepted, quarantined) in stored.items():
        for rows, outcome, sign in (
            (accepted, "accepted", 1), (quarantined, "quarantined", 1),
            (src[name], "copy", 1), (accepted, "copy", -1), (quarantined, "copy", -1),
        ):
            part = rows.agg((F.count("*") * sign).alias("n")).select(F.lit(name).alias("table_name"), F.lit(outcome).alias("outcome"), "n")
            counts = part if counts is None else counts.unionByName(part)
    return counts.groupBy("table_name", "outcome").agg(F.sum("n").alias("row_count"))
