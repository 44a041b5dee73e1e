"""Plan shape and invariants of the ledger on the odd data set."""

import datetime as dt
import itertools
import re

import pytest
from pyspark.sql import functions as F

from claimbook import jobs
from claimbook.operators import charges, ledger
from claimbook.sources import Sources, published
from conftest import data_dir
from helpers import D, bill, line, multiset, payer, rows, world

AS_OF = dt.date(2024, 12, 31)


@pytest.fixture(scope="module")
def src(spark):
    return Sources(spark, data_dir("odd"))


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian_operators(src):
    text = plan_text(ledger.final_ledger(src, AS_OF))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scans_read_only_needed_columns(spark):
    df = jobs.receipt_ledger(spark, data_dir("odd"))
    text = df._jdf.queryExecution().executedPlan().toString()
    # the receipts scan never reads the free-text memo or the check number
    assert "memo" not in text and "check_no" not in text


def test_keys_unique_and_buckets_add_up(src):
    out = ledger.final_ledger(src, AS_OF).cache()
    assert out.groupBy(*ledger.KEY_COLUMNS).count().where(F.col("count") > 1).count() == 0
    bad = out.where(
        F.col("actual_date").isNotNull() & F.col("total_balance_due").isNotNull()
        & ((F.col("ar_30") + F.col("ar_30_60") + F.col("ar_60_90") + F.col("ar_90")) != F.col("total_balance_due"))
    )
    assert bad.count() == 0
    gross = out.agg(F.sum("gross_revenue")).first()[0]
    assert gross == src["receipts"].agg(F.sum("amount")).first()[0]
    out.unpersist()


def test_reconciliation_holds(spark):
    got = {r["check_name"]: r["holds"] for r in jobs.ledger_reconciliation(spark, data_dir("odd")).collect()}
    assert got == {"gross_revenue": True, "refund": True, "ar_buckets": True}


def test_result_survives_repartitioning(spark, src):
    base = sorted(map(tuple, ledger.receipt_ledger(src).collect()), key=str)
    shuffled = Sources(spark, None, {name: src[name].repartition(7) for name in ("receipts", "receipt_allocations",
                                                                                  "master_codes", "patients",
                                                                                  "patient_type_assignments")})
    again = sorted(map(tuple, ledger.receipt_ledger(shuffled).collect()), key=str)
    assert base == again


def test_final_ledger_rerun_rebuilds_the_same_tables(spark, tmp_path):
    target = str(tmp_path / "tables")
    first = sorted(map(tuple, jobs.final_ledger(spark, data_dir("odd"), AS_OF, target).collect()), key=str)
    again = sorted(map(tuple, jobs.final_ledger(spark, data_dir("odd"), AS_OF, target).collect()), key=str)
    assert first == again
    tests = {(r["model"], r["test"]): r["failures"] for r in published(spark, "ledger_data_tests", target).collect()}
    assert len(tests) == 5 and tests[("billing_lines", "not_null")] == 0


def exchanges(df):
    return [line.strip() for line in plan_text(df).splitlines() if "Exchange hashpartitioning" in line]


def test_ledger_rows_meet_before_their_names_and_sums_are_added(src):
    moved = exchanges(ledger.charge_ledger(src, AS_OF))
    assert moved and not [e for e in moved if "insurance_carrier" in e or "billheader_created_date" in e]


def test_only_bills_that_share_a_number_meet_by_patient_and_day(src):
    lines = plan_text(ledger.charge_ledger(src, AS_OF)).splitlines()
    found = [i for i, line in enumerate(lines) if re.search(r"hashpartitioning\(patient_id#\d+L, actual_date#", line)]
    assert found
    for i in found:
        depth = lines[i].index("Exchange")
        below = itertools.takewhile(lambda line: len(line) - len(line.lstrip(" :+-")) > depth, lines[i + 1:])
        assert any("LeftSemi" in line for line in below)


def test_bills_with_one_number_or_none_share_their_ledger_rows(spark):
    numbers = {1: 9, 2: 9, 3: 503, 4: None, 5: None}
    src = world(spark, bill_headers=[bill(t, bill_no=n) for t, n in numbers.items()],
                bill_lines=[line(t, 1) for t in numbers], payer_lines=[payer(t, 1, -1) for t in numbers])
    got = multiset((r["bill_no"], r["charges"], r["patient_count"]) for r in rows(ledger.charge_ledger(src, AS_OF)))
    assert got == multiset([("9", D(200), 1), ("503", D(100), 0), (None, D(200), 0)])


def test_rows_of_a_bill_stay_where_they_are(spark, src):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moved = exchanges(charges.measured_charge_rows(Sources(spark, data_dir("odd"))))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    # Only the sums per payer line are formed by bill, line and payer; nothing wide moves for a longer key or for its price.
    assert not [e for e in moved if "fee_schedule" in e or ("sr_id" in e and "line_id" not in e)]
