"""Bringing the stored ledger up to date after a new export, without building all of it again.

Both exports are compared row by row.  What differs names the bills and receipts
that need another look, and only the ledger rows that these can have part in are
computed anew; all others are copied as they were stored.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.operators import billing, ledger
from claimbook.operators.layout import KEY_COLUMNS, LEDGER_COLUMNS
from claimbook.sources import Sources, publish_table, published, stored

#: Tables whose rows belong to one bill.
BILL_TABLES = ("bill_headers", "bill_lines", "case_codes", "payer_lines", "aging_entries")
#: Names, codes and prices that rows everywhere may use, with the column that tells their rows apart.
CODE_TABLES = {"procedure_codes": "billing_id", "fee_prices": "schedule_id", "master_codes": "code_set"}
MEASURES = tuple(c for c in LEDGER_COLUMNS if c not in KEY_COLUMNS)


def changed_keys(earlier: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The values of `key`, null included, whose rows are not the same in both tables, copies counted.

    Every row adds a 64-bit hash to its key's sum in one table and takes it off
    in the other, so only one small row per key leaves each task.
    """
    if earlier.sameSemantics(new):
        return new.select(key).limit(0)
    columns = new.columns
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")  # a hash alone skips nulls
    signed = [side.select(key, (row * sign).alias("row"), F.lit(sign).alias("n")) for side, sign in ((earlier.select(columns), -1), (new, 1))]
    sums = signed[0].union(signed[1]).groupBy(key).agg(F.sum("row").alias("row"), F.sum("n").alias("n"))
    return sums.where("row <> 0 OR n <> 0").select(key)


def _among(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows of `df` whose `column` is one of `keys`, a null matching a null."""
    wanted = keys.toDF("_wanted")
    return df.join(wanted, F.col(column).eqNullSafe(F.col("_wanted")), "left_semi")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, frames)


def _of_units(df: DataFrame, units: DataFrame, how: str) -> DataFrame:
    """Ledger rows that belong ('left_semi') or don't belong ('left_anti') to the units."""
    charge = F.col("row_type") == F.lit("C")
    who = F.when(charge, F.col("patient_id")).otherwise(F.col("perf_doctor_id"))
    part = F.when(charge, F.col("bill_no")).otherwise(F.col("actual_date").cast("string"))
    u = units.toDF("_type", "_id", "_part")
    met = (F.col("row_type") == F.col("_type")) & who.eqNullSafe(F.col("_id")) & part.eqNullSafe(F.col("_part"))
    return df.join(u, met, how)


# A unit closes a set of ledger rows: on the charge side a patient and a bill number, on the receipt side a doctor and a day.


def _charge_unit() -> list[Column]:
    return [F.lit("C").alias("row_type"), F.col("patient_id").alias("unit_id"), F.col("bill_no").cast("string").alias("unit_part")]


def _receipt_unit() -> list[Column]:
    return [F.lit("R").alias("row_type"), F.col("doctor_id").alias("unit_id"), F.col("receipt_date").cast("string").alias("unit_part")]


def touched_units(earlier: Sources, new: Sources, first_bills: DataFrame) -> DataFrame:
    """The units of the ledger that may differ between two exports with the same codes.

    A bill is touched by its own rows, by a receipt that pays for it, by its
    patient's master data, and by becoming or ceasing to be the first bill of a
    patient or visit (`first_bills` are those of the new export).
    """

    def both(name: str, *cols: str) -> DataFrame:
        return earlier[name].select(*cols).union(new[name].select(*cols))

    def changed(name: str, key: str) -> DataFrame:
        return changed_keys(earlier[name], new[name], key)

    receipts = stored(changed("receipts", "receipt_id").union(changed("receipt_allocations", "tran_id")).distinct(), "touched-receipts")
    patients = stored(changed("patients", "id").union(changed("patient_type_assignments", "patient_id")).distinct(), "touched-patients")
    firsts = billing.first_bills(billing.surviving_bills(earlier)).union(first_bills)
    bills = _union([
        *[changed(name, "tran_id") for name in BILL_TABLES],
        _among(both("receipt_allocations", "tran_id", "srv_tran_id"), "tran_id", receipts).select("srv_tran_id"),
        _among(both("bill_headers", "tran_id", "patient_id"), "patient_id", patients).select("tran_id"),
        firsts.groupBy(*firsts.columns).count().where("count = 1").select("tran_id"),
    ]).distinct()
    paid = both("receipts", "receipt_id", "patient_id", "doctor_id", "receipt_date")
    return _union([
        _among(both("bill_headers", "tran_id", "patient_id", "bill_no"), "tran_id", bills).select(*_charge_unit()),
        _among(paid, "receipt_id", receipts).select(*_receipt_unit()),
        _among(paid, "patient_id", patients).select(*_receipt_unit()),
    ]).distinct()


def ledger_of_units(src: Sources, units: DataFrame, first_bills: DataFrame, as_of: _dt.date | str | None) -> DataFrame:
    """The ledger rows of some units, computed from only those source rows that have part in them."""
    headers, receipts, allocations = src["bill_headers"], src["receipts"], src["receipt_allocations"]

    def having(df: DataFrame, unit: list[Column]) -> DataFrame:
        keyed = df.withColumns(dict(zip(("_type", "_id", "_part"), unit)))
        met = (F.col("_type") == F.col("row_type")) & F.col("_id").eqNullSafe(F.col("unit_id")) & F.col("_part").eqNullSafe(F.col("unit_part"))
        return keyed.join(units, met, "left_semi").drop("_type", "_id", "_part")

    bills = stored(having(headers, _charge_unit()).select("tran_id").distinct(), "bills-to-update")
    payments = _among(allocations, "srv_tran_id", bills)
    patients = _among(headers, "tran_id", bills).select("patient_id").distinct()
    part = src.replace(
        **{name: _among(src[name], "tran_id", bills) for name in BILL_TABLES},
        receipt_allocations=payments,
        receipts=_among(receipts, "receipt_id", payments.select("tran_id")),
        patients=_among(src["patients"], "id", patients),
        patient_type_assignments=_among(src["patient_type_assignments"], "patient_id", patients),
    )
    lines = billing.flag_first_lines(billing.with_bill_rowid(billing.billing_rows(part)), first_bills)
    # A bill with several headers also yields rows of units that were not asked for.
    charges = _of_units(ledger.charge_ledger(part, as_of, lines), units, "left_semi")
    paid = having(receipts, _receipt_unit())
    part = src.replace(receipt_allocations=_among(allocations, "tran_id", paid.select("receipt_id")))
    return ledger.combine_sides(charges, ledger.receipt_ledger(part, paid))


def compare_ledgers(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """One row per key that only one ledger holds ('added' or 'removed') or whose measures differ ('changed')."""
    sides = []
    for df, old in ((earlier, True), (new, False)):
        measures = F.struct(*MEASURES)
        missing = F.lit(None).cast(df.select(measures.alias("m")).schema["m"].dataType)
        sides.append(df.select(*KEY_COLUMNS, (measures if old else missing).alias("old"), (missing if old else measures).alias("new")))
    met = sides[0].union(sides[1]).groupBy(*KEY_COLUMNS).agg(F.first("old", True).alias("old"), F.first("new", True).alias("new"))
    change = F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed")).otherwise(F.lit("changed"))
    kept = F.coalesce("new", "old")
    return met.where(~F.col("old").eqNullSafe(F.col("new"))).select(change.alias("change"), *KEY_COLUMNS, *[kept[m].alias(m) for m in MEASURES])


def update_ledger(
    earlier: Sources, new: Sources, as_of: _dt.date | str | None = None, target_dir: str | None = None, table: str = "final_ledger"
) -> DataFrame:
    """Replaces the published ledger of the earlier export by that of the new one and returns what changed.

    `as_of` must be the date that the stored ledger was built for, as aging moves
    with it.  New names, codes or prices may concern any row: then all rows are
    computed anew.  Running it again finds nothing to change.
    """
    before = published(new.spark, table, target_dir)
    if all(changed_keys(earlier[name], new[name], key).isEmpty() for name, key in CODE_TABLES.items()):
        first_bills = stored(billing.first_bills(billing.surviving_bills(new)), "first-bills")
        units = stored(touched_units(earlier, new, first_bills), "touched-units")
        renewed = stored(ledger_of_units(new, units, first_bills, as_of), "renewed-ledger-rows")
        publish_table(_of_units(before, units, "left_anti").union(renewed), table, target_dir)
        before = _of_units(before, units, "left_semi")
    else:
        renewed = publish_table(ledger.final_ledger(new, as_of), table, target_dir)
    return compare_ledgers(before, renewed)
