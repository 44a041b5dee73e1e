"""The declared data tests report what they should on dirty input."""

import datetime as dt

from claimbook.operators import billing, ledger
from claimbook.plans import checks
from helpers import bill, line, payer, receipt, rows, world


def test_not_null_and_unique_on_receipt_ids(spark):
    src = world(spark, receipts=[receipt(1), receipt(1), receipt(2), receipt(None), receipt(None)])
    staged = src["receipts"]
    assert checks.check_not_null(staged, "receipt_id").count() == 2
    assert [(r["receipt_id"], r["n_rows"]) for r in rows(checks.check_unique(staged, "receipt_id"))] == [(1, 2)]


def test_accepted_values_reports_only_other_values(spark):
    df = spark.createDataFrame([("C",), ("R",), (None,)], "row_type string")
    assert [(r["row_type"], r["n_rows"]) for r in rows(checks.check_accepted_values(df, "row_type", ["C"]))] == [("R", 1)]


def test_relationships_reports_missing_parents(spark):
    child = spark.createDataFrame([(1,), (9,), (None,)], "patient_id long")
    parent = spark.createDataFrame([(1,)], "id long")
    assert [r["patient_id"] for r in rows(checks.check_relationships(child, "patient_id", parent, "id"))] == [9]


def test_summary_counts_failures(spark):
    src = world(
        spark,
        bill_headers=[bill(1)],
        bill_lines=[line(1, 1)],
        payer_lines=[payer(1, 1, -1)],
        receipts=[receipt(1), receipt(1), receipt(None), receipt(2, paid_by="I")],
    )
    summary = checks.data_test_summary(
        billing.billing_lines(src),
        src["receipts"],
        ledger.charge_ledger(src, dt.date(2024, 3, 31)),
        ledger.receipt_ledger(src),
        src["patients"],
    )
    got = {(r["model"], r["column_name"], r["test"]): (r["failures"], r["passed"]) for r in rows(summary)}
    assert got == {
        ("billing_lines", "tran_id", "not_null"): (0, True),
        ("staged_receipts", "receipt_id", "unique"): (1, False),
        ("staged_receipts", "receipt_id", "not_null"): (1, False),
        ("charge_ledger", "row_type", "accepted_values"): (0, True),
        ("receipt_ledger", "patient_id", "relationships"): (0, True),
    }


def test_duplicate_exports_and_orphans(spark):
    src = world(
        spark,
        bill_lines=[line(1, 1), line(1, 1), line(1, 2), line(1, 2, amount=5), line(1, 3)],
        payer_lines=[payer(1, 1, -1)],
        receipts=[receipt(7)],
        receipt_allocations=[dict(tran_id=7, srv_tran_id=1, srv_sr_id=1, line_id=-1, amount=1),
                             dict(tran_id=7, srv_tran_id=1, srv_sr_id=9, line_id=-1, amount=2),
                             dict(tran_id=8, srv_tran_id=1, srv_sr_id=1, line_id=-1, amount=3),
                             dict(tran_id=8, srv_tran_id=2, srv_sr_id=1, line_id=1, amount=4)],
    )
    dups = {(r["sr_id"]): (r["n_rows"], r["identical"]) for r in rows(checks.duplicate_line_exports(src))}
    assert dups == {1: (2, True), 2: (2, False)}
    reasons = sorted((r["amount"], r["reason"]) for r in rows(checks.orphan_allocations(src)))
    assert [x[1] for x in reasons] == ["no payer line", "no receipt", "neither"]
