"""Exact rules of the ledger, one small input each."""

import datetime as dt

from pyspark.sql import functions as F

from claimbook.operators import billing, charges, dimensions, ledger, receipts
from helpers import D, bill, day, line, payer, receipt, rows, world

AS_OF = dt.date(2024, 3, 31)


def fee(schedule_id, period_id, code, amt, lo, hi):
    return dict(schedule_id=schedule_id, period_id=period_id, cpt_code=code, approved_amt=amt,
                from_date=day(lo) if lo else None, to_date=day(hi) if hi else None)


def line_values(src, *cols):
    return {(r["tran_id"], r["sr_id"]): tuple(r[c] for c in cols) for r in rows(charges.line_measures(src, AS_OF))}


# --- fee lookup: both bounds exclusive, null bounds never match, overlaps repeat ---------

def test_fee_bounds_are_exclusive(spark):
    src = world(
        spark,
        bill_headers=[bill(1, service_from=day("2024-01-01")), bill(2, service_from=day("2024-06-01")),
                      bill(3, service_from=day("2024-12-31"))],
        bill_lines=[line(1, 1), line(2, 1), line(3, 1)],
        fee_prices=[fee(1, 1, "C100", 80, "2024-01-01", "2024-12-31")],
    )
    got = {r["tran_id"]: r["allowed_amt"] for r in rows(billing.fee_lookup(src))}
    assert got == {1: None, 2: D(80), 3: None}


def test_null_bound_never_matches_and_overlap_doubles(spark):
    src = world(
        spark,
        bill_headers=[bill(1, service_from=day("2024-08-01"))],
        bill_lines=[line(1, 1, billing_qty=2)],
        fee_prices=[fee(1, 1, "C100", 80, "2024-01-01", "2024-12-31"), fee(1, 2, "C100", 90, "2024-07-01", "2025-06-30"),
                    fee(1, 3, "C100", 70, "2024-01-01", None), fee(1, 4, "C100", 60, None, "2025-01-01")],
        payer_lines=[payer(1, 1, -1)],
    )
    bl = rows(billing.billing_lines(src))
    assert sorted(r["allowed_amt"] for r in bl) == [D(80), D(90)]
    assert sorted(r["rowid"] for r in bl) == [1, 2]
    # the line appears twice, so its charge and units count twice
    assert line_values(src, "charges", "cpt_count", "allowed_amount")[(1, 1)] == (D(200), D(4), D(170))


# --- shown versus lookup code and date ------------------------------------------------------

def test_shown_and_lookup_values(spark):
    src = world(
        spark,
        bill_headers=[bill(1, service_from=day("2024-03-01"))],
        bill_lines=[line(1, 1, form_flag="U", billing_id="C100", service_date=day("2024-03-05")),
                    line(1, 2, form_flag="H", billing_id=None, service_date=day("2024-03-06")),
                    line(1, 3, form_flag=None, billing_id="C200", service_date=None)],
        case_codes=[dict(tran_id=1, sr_id=1, billing_id="C200"), dict(tran_id=1, sr_id=2, billing_id="C100")],
    )
    got = {r["sr_id"]: r for r in rows(billing.effective_service(src))}
    assert (got[1]["service_date"], got[1]["billing_id"], got[1]["lookup_code"]) == (day("2024-03-05"), "C200", "C100")
    assert (got[2]["service_date"], got[2]["billing_id"], got[2]["lookup_code"], got[2]["lookup_date"]) == (
        day("2024-03-01"), None, "C100", day("2024-03-06"))
    assert (got[3]["billing_id"], got[3]["lookup_date"]) == ("C200", day("2024-03-01"))
    bl = {r["sr_id"]: r for r in rows(billing.billing_lines(src))}
    assert bl[1]["billing_id"] == "C200" and bl[1]["cpt_descr"] == "Office visit"


# --- inner joins drop lines; numbering precedes the patient join ------------------------------

def test_unknown_code_and_patient_drop_out(spark):
    src = world(
        spark,
        bill_headers=[bill(1, ref_id=10, patient_id=1), bill(2, ref_id=10, patient_id=99), bill(3)],
        bill_lines=[line(1, 1, billing_id="c100"), line(1, 2), line(2, 1), line(4, 1)],
    )
    assert sorted((r["tran_id"], r["sr_id"]) for r in rows(billing.billing_lines(src))) == [(1, 2), (2, 1)]
    counts = line_values(src, "patient_count", "patient_visit_count")
    # line (1, 2) is the first numbered line of its visit and of patient 1
    assert counts == {(1, 2): (1, 1)}


def test_visit_counted_once_on_first_line_even_if_later_date(spark):
    src = world(
        spark,
        bill_headers=[bill(1, ref_id=10, service_from=day("2024-05-01")), bill(2, ref_id=10, service_from=day("2024-01-01")),
                      bill(3, ref_id=None), bill(4, ref_id=None)],
        bill_lines=[line(1, 2), line(1, 1), line(2, 1), line(3, 1), line(4, 1)],
        payer_lines=[payer(1, 1, 1), payer(1, 1, -1), payer(2, 1, -1)],
    )
    counts = line_values(src, "patient_count", "patient_visit_count")
    assert counts[(1, 1)] == (1, 1)
    assert counts[(1, 2)] == (0, 0) and counts[(2, 1)] == (0, 0)
    # all null visit ids form one visit
    assert counts[(3, 1)] == (0, 1) and counts[(4, 1)] == (0, 0)


# --- charge line: null off the insurer line; lines without payers -------------------------------

def test_on_charge_line_and_lines_without_payers(spark):
    src = world(
        spark,
        bill_headers=[bill(1)],
        bill_lines=[line(1, 1, ins_min_line_id=1, min_line_id=-1, amount=100, billing_qty=3),
                    line(1, 2, ins_min_line_id=0, min_line_id=-1, amount=40, billing_qty=2),
                    line(1, 3, ins_min_line_id=None, min_line_id=None, amount=30, billing_qty=5),
                    line(1, 4, ins_min_line_id=2, amount=50, billing_qty=7)],
        payer_lines=[payer(1, 1, 1), payer(1, 1, -1), payer(1, 2, 1), payer(1, 2, -1), payer(1, 3, -1)],
    )
    v = line_values(src, "charges", "cpt_count")
    assert v[(1, 1)] == (D(100), D(3))
    assert v[(1, 2)] == (D(40), D(2))
    assert v[(1, 3)] == (D(0), D(0))
    # no payer line: units kept, amount lost (null when an insurer line is named)
    assert v[(1, 4)] == (None, D(7))


def test_adjustment_bill_moves_amount_to_adjustment_plus(spark):
    src = world(
        spark,
        bill_headers=[bill(1, adjustment_bill="Y"), bill(2, adjustment_bill="y")],
        bill_lines=[line(1, 1, min_line_id=None, amount=60), line(2, 1, amount=70)],
        payer_lines=[payer(1, 1, -2), payer(1, 1, -1), payer(2, 1, -1)],
    )
    v = line_values(src, "charges", "adjustment_plus")
    assert v[(1, 1)] == (D(0), D(60))
    assert v[(2, 1)] == (D(70), D(0))


# --- totals are sum + sum; balances; write-offs ------------------------------------------------

def test_totals_null_when_a_part_is_null(spark):
    src = world(
        spark,
        bill_headers=[bill(1)],
        bill_lines=[line(1, 1)],
        payer_lines=[payer(1, 1, -1, adjusted_amt=None)],
    )
    v = line_values(src, "pat_write_off", "ins_write_off", "total_write_off", "pat_net_revenue", "total_net_revenue")
    assert v[(1, 1)] == (None, D(0), None, None, None)


def test_balances(spark):
    src = world(
        spark,
        bill_headers=[bill(1)],
        bill_lines=[line(1, 1, pat_balance=5, ins_balance=30, resp_party_id=1, resp_party_type="CI"),
                    line(1, 2, pat_balance=5, is_pending=0)],
        payer_lines=[payer(1, 1, -1), payer(1, 1, 1, ins_srid=1, ins_category="I"),
                     payer(1, 1, 2, ins_srid=1, ins_category="I"), payer(1, 1, 3, ins_srid=1, ins_category="P"),
                     payer(1, 2, -1)],
        aging_entries=[dict(tran_id=1, sr_id=1, line_id=-1, amount=20, amt_adjusted=5, posted_date=day("2024-03-02")),
                       dict(tran_id=1, sr_id=1, line_id=-1, amount=5, amt_adjusted=9, posted_date=day("2024-03-02")),
                       dict(tran_id=1, sr_id=1, line_id=-1, amount=None, amt_adjusted=1, posted_date=day("2024-03-02")),
                       dict(tran_id=1, sr_id=2, line_id=-1, amount=50, amt_adjusted=0, posted_date=day("2024-03-02"))],
    )
    v = line_values(src, "pat_balance_due", "ins_balance_due", "total_balance_due")
    # two insurer lines match the responsible party, so the insurer balance counts twice
    assert v[(1, 1)] == (D(15), D(60), D(75))
    assert v[(1, 2)] == (D(0), D(0), D(0))


def test_patient_balance_null_without_open_entry(spark):
    src = world(spark, bill_headers=[bill(1)], bill_lines=[line(1, 1, pat_balance=5)], payer_lines=[payer(1, 1, -1)])
    assert line_values(src, "pat_balance_due", "total_balance_due")[(1, 1)] == (None, None)


# --- aging buckets -------------------------------------------------------------------------------

def test_ar_buckets_by_age(spark):
    ages = [-1, 30, 31, 60, 61, 90, 91]
    as_of = dt.date(2024, 6, 30)
    headers = [bill(i + 1, service_from=as_of - dt.timedelta(days=a)) for i, a in enumerate(ages)]
    headers.append(bill(99, service_from=None))
    lines = [line(i + 1, 1, ins_balance=10, resp_party_id=1, resp_party_type="CI") for i in range(len(ages))]
    lines.append(line(99, 1, ins_balance=10, resp_party_id=1, resp_party_type="CI"))
    payers = [payer(i + 1, 1, 1, ins_srid=1, ins_category="I") for i in range(len(ages))] + [
        payer(99, 1, 1, ins_srid=1, ins_category="I")]
    src = world(spark, bill_headers=headers, bill_lines=lines, payer_lines=payers,
                fee_prices=[])
    got = {r["tran_id"]: (r["ar_30"], r["ar_30_60"], r["ar_60_90"], r["ar_90"])
           for r in rows(charges.line_measures(src, as_of))}
    ten, zero = D(10), D(0)
    assert got[1] == got[2] == (ten, zero, zero, zero)
    assert got[3] == got[4] == (zero, ten, zero, zero)
    assert got[5] == got[6] == (zero, zero, ten, zero)
    assert got[7] == (zero, zero, zero, ten)
    assert got[99] == (zero, zero, zero, zero)


# --- receipts: payment types, allocations, defaults, payers ------------------------------------

def receipt_world(spark, recs, allocs=()):
    return world(spark, receipts=recs, receipt_allocations=list(allocs))


def test_payment_type_rules(spark):
    recs = [receipt(1, payment_type="A", unapply_amount=7, refund_amount=2),
            receipt(2, payment_type="A", unapply_amount=7),
            receipt(3, payment_type=None, paid_by="I", unapply_amount=4),
            receipt(4, payment_type="a", paid_by="I", unapply_amount=4)]
    allocs = [dict(tran_id=1, srv_tran_id=1, srv_sr_id=1, line_id=1, op_type=1, amount=3, refund_amount=1),
              dict(tran_id=3, srv_tran_id=1, srv_sr_id=1, line_id=1, op_type=1, amount=9, refund_amount=None),
              dict(tran_id=4, srv_tran_id=1, srv_sr_id=1, line_id=1, op_type=None, amount=6)]
    src = receipt_world(spark, recs, allocs)
    got = {r["receipt_id"]: r for r in rows(receipts.per_receipt_measures(src))}
    assert (got[1]["adjustment_negative"], got[1]["over_paid"], got[1]["rmp"]) == (D(8), D(0), D(0))
    # an adjustment without allocations loses its unapplied amount
    assert got[2]["adjustment_negative"] is None
    assert (got[3]["rmp"], got[3]["over_paid"]) == (D(4), D(9))
    assert (got[4]["rmp"], got[4]["over_paid"], got[4]["adjustment_negative"]) == (D(4), D(0), D(0))
    # allocations from payments only: the null payment type and the adjustment are excluded
    paid = rows(charges.paid_per_payer_line(src))
    assert [(r["amount"]) for r in paid] == [D(6)]


def test_receipt_loaded_twice_doubles_its_allocations(spark):
    src = receipt_world(spark, [receipt(1), receipt(1)],
                        [dict(tran_id=1, srv_tran_id=1, srv_sr_id=1, line_id=1, op_type=0, amount=5)])
    assert [r["amount"] for r in rows(charges.paid_per_payer_line(src))] == [D(10)]
    assert rows(charges.join_cash_allocations(src)).__len__() == 2


def test_receipt_members_and_payer_labels(spark):
    recs = [receipt(1, office_id=99, doctor_id=5555, paid_by="I", ins_type="C", insurance_carrier_id=71),
            receipt(2, office_id=12, doctor_id=1002, paid_by="I", ins_type="P", insurance_id=77),
            receipt(3, paid_by="I", ins_type="P", insurance_id=3),
            receipt(4, paid_by="p", ins_type="A"),
            receipt(5, paid_by="I", ins_type="X")]
    src = receipt_world(spark, recs)
    r = receipts.receipt_rows(src)
    got = {x["receipt_id"]: x for x in rows(r)}
    assert (got[1]["office_id"], got[1]["office_code"], got[1]["office"]) == (0, "All", "All")
    assert (got[1]["doctor_id"], got[1]["provider"], got[1]["perf_doctor_id"]) == (0, "All", 5555)
    assert (got[1]["carrier_id"], got[1]["insurance_carrier"], got[1]["plan_id"], got[1]["insurance_plan"]) == (
        71, "All Insurance Carrier", 0, "All Insurance Plan")
    assert (got[2]["office_code"], got[2]["office"]) == ("All", "Annex")
    assert (got[2]["doctor_id"], got[2]["provider"]) == (1002, None)
    # an unknown plan keeps its id with a null carrier
    assert (got[2]["plan_id"], got[2]["carrier_id"], got[2]["insurance_plan"]) == (77, None, "All Insurance Plan")
    assert (got[3]["plan_id"], got[3]["carrier_id"], got[3]["insurance_carrier"]) == (3, 70, "Mutual")
    assert (got[4]["insurance_carrier"], got[4]["patient_id"]) == ("All Insurance Carrier", None)
    assert (got[5]["carrier_id"], got[5]["plan_id"]) == (0, 0)


def test_receipt_patient_only_when_paid_by_patient(spark):
    src = receipt_world(spark, [receipt(1, paid_by="P"), receipt(2, paid_by="I"), receipt(3, paid_by="P", patient_id=42)])
    got = {r["receipt_id"]: r["patient_id"] for r in rows(receipts.receipt_rows(src))}
    assert got == {1: 1, 2: None, 3: None}


# --- charge payer labels -------------------------------------------------------------------------

def test_charge_payer_labels(spark):
    src = world(
        spark,
        bill_headers=[bill(1)],
        bill_lines=[line(1, 1), line(1, 2)],
        payer_lines=[payer(1, 1, 1, insurance_id=3), payer(1, 1, 2, insurance_id=88), payer(1, 1, -1),
                     payer(1, 1, 3, insurance_id=5)],
    )
    labelled = charges.with_charge_dimensions(charges.charge_rows(src), src).withColumns(
        charges.charge_payer_label_columns())
    got = {(r["sr_id"], r["line_id"]): (r["carrier_id"], r["insurance_carrier"], r["plan_id"], r["insurance_plan"])
           for r in rows(labelled)}
    assert got[(1, 1)] == (70, "Mutual", 3, "Basic Plan")
    assert got[(1, 2)] == (0, "Patient Responsible", 0, "Patient Responsible")
    assert got[(1, -1)] == (0, "Patient Responsible", 0, "Patient Responsible")
    assert got[(1, 3)] == (0, "Patient Responsible", 5, "Orphan Plan")
    assert got[(2, None)] == (0, "(Zero Charge)", 0, "(Zero Charge)")


# --- ordering and ties -----------------------------------------------------------------------------

def test_payer_order_puts_patient_last(spark):
    src = world(spark, payer_lines=[payer(1, 1, -1), payer(1, 1, 1000), payer(1, 1, 2), payer(1, 1, 999)])
    got = {r["line_id"]: r["line_rowid"] for r in rows(charges.payer_line_order(src))}
    # -1 sorts as 999; the tie with a real 999 goes by raw line_id
    assert got == {2: 1, -1: 2, 999: 3, 1000: 4}


def test_primary_patient_lowest_srno_and_stable_ties(spark):
    src = world(
        spark,
        patients=[dict(id=1, patient_no="P1", lastname="Doe", firstname="Jan", referral_party_id=42),
                  dict(id=2, patient_no="P2", lastname="Roe", firstname=None),
                  dict(id=3, patient_no="P3", lastname="Poe", firstname="Al")],
        patient_type_assignments=[dict(srno=5, patient_id=1, patient_type="T2"), dict(srno=5, patient_id=1, patient_type="T1"),
                                  dict(srno=9, patient_id=1, patient_type="T2"), dict(srno=1, patient_id=3, patient_type="t2"),
                                  dict(srno=2, patient_id=3, patient_type="T2"), dict(srno=1, patient_id=7, patient_type="T1")],
    )
    got = {r["patient_id"]: r for r in rows(dimensions.primary_patient(src))}
    assert set(got) == {1, 2, 3}
    assert (got[1]["patient_type"], got[1]["ref_party_id"], got[1]["patient"]) == ("T1", None, "Doe, Jan")
    assert (got[2]["patient_type"], got[2]["patient"]) == (None, None)
    # the chosen assignment decides even when its code is unknown
    assert got[3]["patient_type"] is None


# --- names ------------------------------------------------------------------------------------------

def test_names_null_when_a_part_is_null(spark):
    src = world(spark)
    names = {r["srno"]: (r["display_name"], r["creator_name"]) for r in rows(dimensions.employee_names(src))}
    assert names == {1001: ("Smith, Ann", "SmithAnn"), 1002: (None, None)}


# --- union and empty input ----------------------------------------------------------------------------

def test_union_distinct_removes_identical_rows(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(2, "y"), (3, "z")], "k int, v string")
    assert sorted(tuple(r) for r in ledger.union_distinct(a, b).collect()) == [(1, "x"), (2, "y"), (3, "z")]


def test_empty_inputs_give_empty_ledger_with_all_columns(spark):
    out = ledger.final_ledger(world(spark, patients=[], master_codes=[], procedure_codes=[]), AS_OF)
    assert out.count() == 0
    def layout(schema):
        return [(f.name, f.dataType) for f in schema.fields]

    assert layout(out.schema) == layout(ledger.empty_ledger(spark).schema)
    assert len(out.columns) == 50


def test_ledger_keys_are_unique_and_sides_differ(spark):
    src = world(
        spark,
        bill_headers=[bill(1), bill(2)],
        bill_lines=[line(1, 1), line(1, 2), line(2, 1)],
        payer_lines=[payer(1, 1, -1), payer(1, 2, -1), payer(2, 1, 1), payer(2, 1, -1)],
        receipts=[receipt(1), receipt(2), receipt(2)],
    )
    out = ledger.final_ledger(src, AS_OF)
    keys = [c for c in ledger.KEY_COLUMNS]
    assert out.groupBy(*keys).count().where(F.col("count") > 1).count() == 0
    r = {x["row_type"]: x for x in rows(out.where(F.col("row_type") == "R"))}
    assert r["R"]["gross_revenue"] == D(30)
