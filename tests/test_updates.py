"""Updating the stored ledger gives what a full build gives, and lists exactly the rows that differ."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimbook.operators import ledger
from claimbook.operators.layout import KEY_COLUMNS
from claimbook.plans import updates
from claimbook.sources import Sources, publish_table, published
from conftest import data_dir
from helpers import CODES, PATIENTS, bill, line, multiset, payer, receipt, rows, world

AS_OF = "2024-12-31"


def updated(spark, earlier, new, target):
    """Stores the earlier ledger, updates it, checks the table against a full build, and returns the changes."""
    old = publish_table(ledger.final_ledger(earlier, AS_OF), "updated_ledger", str(target))
    found = multiset(updates.update_ledger(earlier, new, AS_OF, str(target), "updated_ledger").collect())
    old, full = multiset(old.collect()), multiset(ledger.final_ledger(new, AS_OF).collect())
    assert multiset(published(spark, "updated_ledger", str(target)).collect()) == full
    n = len(KEY_COLUMNS)
    before, after = ({r[:n]: r for r in side} for side in (old, full))
    expected = {("added", *after[k]) for k in after.keys() - before.keys()}
    expected |= {("removed", *before[k]) for k in before.keys() - after.keys()}
    expected |= {("changed", *after[k]) for k in after.keys() & before.keys() if after[k] != before[k]}
    assert set(found) == expected and max(found.values(), default=1) == 1
    return found


BASE = dict(
    patients=[*PATIENTS, dict(id=2, referral_party_id=None, patient_no="P2", lastname="Roe", firstname=None)],
    bill_headers=[bill(2), bill(3, ref_id=None), bill(4, patient_id=2, ref_id=None, bill_no=None), bill(5, patient_id=77)],
    bill_lines=[line(t, s) for t in (2, 3, 4, 5) for s in (1, 2)],
    payer_lines=[payer(t, 1, n) for t in (2, 3, 4) for n in (1, -1)],
    receipts=[receipt(100), receipt(None, doctor_id=None), receipt(101, receipt_date=None)],
    receipt_allocations=[dict(tran_id=100, srv_tran_id=2, srv_sr_id=1, line_id=1, amount=5)],
)
CHANGES = {
    # An older bill takes the first place of its patient and visit, one goes, one has a copied line, one a second header.
    "bills": dict(
        bill_headers=[bill(1), *BASE["bill_headers"][1:], bill(3, patient_id=2, bill_no=9)],
        bill_lines=[*BASE["bill_lines"], line(1, 1), line(4, 1)],
    ),
    # A payment becomes an adjustment, receipts without id or date change, money moves to another bill.
    "receipts": dict(
        receipts=[receipt(100, payment_type="A"), receipt(None, doctor_id=None, amount=7), receipt(101, receipt_date=None, amount=8), receipt(102)],
        receipt_allocations=[dict(tran_id=102, srv_tran_id=3, srv_sr_id=1, line_id=-1, amount=5)],
    ),
    "patients": dict(patients=[*BASE["patients"], dict(id=77)], patient_type_assignments=[dict(patient_id=1, srno=1, patient_type="T1")]),
    "codes": dict(procedure_codes=[dict(CODES[0], descr="Visit"), CODES[1]]),
}


@pytest.mark.parametrize("what", CHANGES)
def test_update_equals_full_build(spark, tmp_path, what):
    assert updated(spark, world(spark, **BASE), world(spark, **{**BASE, **CHANGES[what]}), tmp_path)


def test_rows_that_nothing_touches_stay_as_stored(spark, tmp_path):
    """The stored row of bill 3 is altered first: an update that leaves its bill alone must keep that."""
    earlier = world(spark, **BASE)
    new = world(spark, **{**BASE, "bill_lines": [*BASE["bill_lines"], line(4, 3)]})
    marked = ledger.final_ledger(earlier, AS_OF).withColumn("provider", F.when(F.col("bill_no") == "503", "as stored").otherwise(F.col("provider")))
    publish_table(marked, "updated_ledger", str(tmp_path))
    updates.update_ledger(earlier, new, AS_OF, str(tmp_path), "updated_ledger")
    assert {r["provider"] for r in rows(published(spark, "updated_ledger", str(tmp_path))) if r["bill_no"] == "503"} == {"as stored"}


def test_odd_tables_after_a_late_load(spark, tmp_path):
    new = Sources(spark, data_dir("odd"))
    late = F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")
    earlier = new.replace(
        bill_headers=new["bill_headers"].where(F.coalesce(F.col("created_date") < late, F.lit(True))),
        receipts=new["receipts"].where(F.coalesce(F.col("loaded_at") < late, F.lit(True))),
    )
    assert updated(spark, earlier, new, tmp_path)
    assert updates.update_ledger(earlier, new, AS_OF, str(tmp_path), "updated_ledger").isEmpty()
