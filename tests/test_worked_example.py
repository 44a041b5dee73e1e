"""One made-up bill line with an insurer and a patient share, and one insurance payment.

The expected ledger is worked out by hand: the insurer line carries the
line's units, charge and allowed fee; the patient line only its write-off,
credit and open aging balance; the receipt side only the payment.
"""

import datetime as dt

import pytest

from claimbook.operators import ledger
from helpers import D, carrier, day, employee, office, patient_type, plan, referral, sources

AS_OF = dt.date(2024, 3, 31)


@pytest.fixture(scope="module")
def example(spark):
    return sources(
        spark,
        bill_headers=[
            dict(tran_id=1, bill_no=501, patient_id=1, ref_id=10, doctor_id=1001, perf_provider_id=1002,
                 office_id=11, createdby_id=1001, adjustment_bill="N", total_amt=200,
                 service_from=day("2024-03-01"), created_date=dt.datetime(2024, 3, 2, 9, 30)),
        ],
        bill_lines=[
            dict(tran_id=1, sr_id=1, is_pending=1, min_line_id=-1, ins_min_line_id=1, resp_party_id=7,
                 createdby_id=1002, fee_schedule_id=1, form_flag="H", billing_id="C100", resp_party_type="PI",
                 billing_amt=100, billing_qty=2, amount=200, total_ins_paid=0, total_patient_paid=0,
                 total_ins_writeoff=0, total_patient_writeoff=0, ins_balance=50, pat_balance=30,
                 pat_open_credit=5, service_date=None, created_date=dt.datetime(2024, 3, 3, 10, 0)),
        ],
        procedure_codes=[dict(billing_id="C100", descr="Office visit", category="E")],
        fee_prices=[dict(schedule_id=1, period_id=1, cpt_code="C100", approved_amt=150,
                         from_date=day("2024-01-01"), to_date=day("2024-12-31"))],
        payer_lines=[
            dict(tran_id=1, sr_id=1, line_id=1, insurance_id=3, ins_srid=7, ins_category="P", adjusted_amt=20),
            dict(tran_id=1, sr_id=1, line_id=-1, insurance_id=None, ins_srid=-1, ins_category=None, adjusted_amt=4),
        ],
        aging_entries=[
            dict(tran_id=1, sr_id=1, line_id=-1, amount=40, amt_adjusted=15, posted_date=day("2024-03-05")),
            dict(tran_id=1, sr_id=1, line_id=-1, amount=10, amt_adjusted=12, posted_date=day("2024-03-06")),
        ],
        receipts=[
            dict(receipt_id=100, patient_id=1, office_id=11, doctor_id=1001, insurance_id=3, insurance_carrier_id=70,
                 paid_by="I", ins_type="P", payment_type="K", amount=110, refund_amount=0, unapply_amount=10,
                 receipt_date=day("2024-03-20"), loaded_at=dt.datetime(2024, 3, 21)),
        ],
        receipt_allocations=[dict(tran_id=100, srv_tran_id=1, srv_sr_id=1, line_id=1, op_type=0, amount=100)],
        patients=[dict(id=1, referral_party_id=9001, patient_no="P1", lastname="Doe", firstname="Jan")],
        patient_type_assignments=[dict(srno=1, patient_id=1, patient_type="T1")],
        master_codes=[
            employee(1001, "Smith", "Ann"), employee(1002, "Lee", "Bo"), office(11, "OF01", "Main Clinic"),
            plan(3, "Basic Plan", 70), carrier(70, "Mutual"), referral(9001, "Walk-in"),
            patient_type("T1", "Self pay"),
        ],
    )


def by_label(result):
    return {(r["row_type"], r["insurance_plan"]): r for r in (x.asDict() for x in result.collect())}


def test_three_ledger_rows(example):
    out = by_label(ledger.final_ledger(example, AS_OF))
    assert set(out) == {("C", "Basic Plan"), ("C", "Patient Responsible"), ("R", "Basic Plan")}


def test_insurer_charge_row(example):
    r = by_label(ledger.final_ledger(example, AS_OF))[("C", "Basic Plan")]
    assert r["patient_id"] == 1 and r["carrier_id"] == 70 and r["insurance_carrier"] == "Mutual"
    assert (r["patient_count"], r["patient_visit_count"]) == (1, 1)
    assert (r["cpt_count"], r["charges"], r["allowed_amount"]) == (D(2), D(200), D(150))
    assert (r["pat_write_off"], r["ins_write_off"], r["total_write_off"]) == (D(0), D(20), D(20))
    assert r["open_credit"] == D(0)
    assert (r["pat_balance_due"], r["ins_balance_due"], r["total_balance_due"]) == (D(0), D(50), D(50))
    assert (r["ar_30"], r["ar_30_60"], r["ar_60_90"], r["ar_90"]) == (D(50), D(0), D(0), D(0))
    assert (r["pat_net_revenue"], r["ins_net_revenue"], r["total_net_revenue"]) == (D(0), D(100), D(100))
    assert (r["provider"], r["performing_provider"]) == ("Smith, Ann", "Lee, Bo")
    assert (r["bill_created_by"], r["cpt_created_by"]) == ("SmithAnn", "LeeBo")
    assert (r["bill_no"], r["office_code"], r["office"]) == ("501", "OF01", "Main Clinic")
    assert (r["patient_type"], r["referral_source"]) == ("T1", "Walk-in")


def test_patient_charge_row(example):
    r = by_label(ledger.final_ledger(example, AS_OF))[("C", "Patient Responsible")]
    assert (r["patient_count"], r["patient_visit_count"]) == (0, 0)
    assert (r["cpt_count"], r["charges"], r["allowed_amount"]) == (None, None, None)
    assert (r["pat_write_off"], r["ins_write_off"], r["total_write_off"]) == (D(4), D(0), D(4))
    assert r["open_credit"] == D(5)
    assert (r["pat_balance_due"], r["ins_balance_due"], r["total_balance_due"]) == (D(25), D(0), D(25))
    assert r["ar_30"] == D(25)
    assert (r["pat_net_revenue"], r["ins_net_revenue"], r["total_net_revenue"]) == (None, D(0), None)
    assert (r["carrier_id"], r["plan_id"]) == (0, 0)


def test_receipt_row(example):
    r = by_label(ledger.final_ledger(example, AS_OF))[("R", "Basic Plan")]
    assert r["patient_id"] is None and r["patient_type"] is None
    assert (r["gross_revenue"], r["rmp"], r["refund"], r["over_paid"]) == (D(110), D(10), D(0), D(0))
    assert (r["plan_id"], r["carrier_id"], r["insurance_carrier"]) == (3, 70, "Mutual")
    assert (r["office_id"], r["doctor_id"], r["perf_doctor_id"]) == (11, 1001, 1001)
    assert r["charges"] == D(0) and r["patient_count"] == 0
    assert r["bill_no"] is None and r["billing_id"] is None


def test_as_of_moves_buckets_only(example):
    later = by_label(ledger.final_ledger(example, dt.date(2024, 6, 30)))[("C", "Basic Plan")]
    assert (later["ar_30"], later["ar_90"], later["total_balance_due"]) == (D(0), D(50), D(50))
