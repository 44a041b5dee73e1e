"""Declared column types of the fourteen billing-system export tables.

Money is decimal(18,2), ids are bigint, dates are date and entry times are
timestamps without time zone, so that taking the calendar date of an entry
time never shifts it by the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
ID = T.LongType()
TEXT = T.StringType()
DATE = T.DateType()
ENTRY_TIME = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "bill_headers": _struct(
        ("tran_id", ID),
        ("bill_no", ID),
        ("patient_id", ID),
        ("ref_id", ID),
        ("doctor_id", ID),
        ("perf_provider_id", ID),
        ("office_id", ID),
        ("createdby_id", ID),
        ("adjustment_bill", TEXT),
        ("total_amt", MONEY),
        ("service_from", DATE),
        ("created_date", ENTRY_TIME),
    ),
    "bill_lines": _struct(
        ("tran_id", ID),
        ("sr_id", ID),
        ("is_pending", ID),
        ("min_line_id", ID),
        ("ins_min_line_id", ID),
        ("resp_party_id", ID),
        ("createdby_id", ID),
        ("fee_schedule_id", ID),
        ("form_flag", TEXT),
        ("billing_id", TEXT),
        ("resp_party_type", TEXT),
        ("billing_amt", MONEY),
        ("billing_qty", MONEY),
        ("amount", MONEY),
        ("total_ins_paid", MONEY),
        ("total_patient_paid", MONEY),
        ("total_ins_writeoff", MONEY),
        ("total_patient_writeoff", MONEY),
        ("ins_balance", MONEY),
        ("pat_balance", MONEY),
        ("pat_open_credit", MONEY),
        ("service_date", DATE),
        ("created_date", ENTRY_TIME),
        ("line_note", TEXT),
    ),
    "case_codes": _struct(
        ("tran_id", ID),
        ("sr_id", ID),
        ("billing_id", TEXT),
    ),
    "payer_lines": _struct(
        ("tran_id", ID),
        ("sr_id", ID),
        ("line_id", ID),
        ("insurance_id", ID),
        ("ins_srid", ID),
        ("ins_category", TEXT),
        ("adjusted_amt", MONEY),
    ),
    "aging_entries": _struct(
        ("tran_id", ID),
        ("sr_id", ID),
        ("line_id", ID),
        ("amount", MONEY),
        ("amt_adjusted", MONEY),
        ("posted_date", DATE),
    ),
    "receipts": _struct(
        ("receipt_id", ID),
        ("patient_id", ID),
        ("office_id", ID),
        ("doctor_id", ID),
        ("insurance_id", ID),
        ("insurance_carrier_id", ID),
        ("paid_by", TEXT),
        ("ins_type", TEXT),
        ("payment_type", TEXT),
        ("amount", MONEY),
        ("refund_amount", MONEY),
        ("unapply_amount", MONEY),
        ("receipt_date", DATE),
        ("check_no", TEXT),
        ("memo", TEXT),
        ("loaded_at", ENTRY_TIME),
    ),
    "receipt_allocations": _struct(
        ("tran_id", ID),
        ("srv_tran_id", ID),
        ("srv_sr_id", ID),
        ("line_id", ID),
        ("op_type", ID),
        ("amount", MONEY),
        ("refund_amount", MONEY),
    ),
    "allocation_postings": _struct(
        ("tran_id", ID),
        ("srv_tran_id", ID),
        ("srv_sr_id", ID),
        ("line_id", ID),
        ("posted_date", DATE),
    ),
    "claim_responses": _struct(
        ("response_id", ID),
        ("tran_id", ID),
        ("sr_id", ID),
        ("line_id", ID),
        ("response_date", DATE),
        ("billed_amt", MONEY),
        ("paid_amt", MONEY),
        ("adjusted_amt", MONEY),
    ),
    "patients": _struct(
        ("id", ID),
        ("referral_party_id", ID),
        ("patient_no", TEXT),
        ("lastname", TEXT),
        ("firstname", TEXT),
        ("birth_date", DATE),
    ),
    "patient_type_assignments": _struct(
        ("srno", ID),
        ("patient_id", ID),
        ("patient_type", TEXT),
    ),
    "procedure_codes": _struct(
        ("billing_id", TEXT),
        ("descr", TEXT),
        ("category", TEXT),
    ),
    "fee_prices": _struct(
        ("schedule_id", ID),
        ("period_id", ID),
        ("cpt_code", TEXT),
        ("approved_amt", MONEY),
        ("from_date", DATE),
        ("to_date", DATE),
    ),
    "master_codes": _struct(
        ("code_set", TEXT),
        ("srno", ID),
        ("code", TEXT),
        ("name", TEXT),
        ("first_name", TEXT),
        ("parent_srno", ID),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
