"""Column layout of the revenue ledger: 25 key columns, then 25 measures."""

from __future__ import annotations

from pyspark.sql import types as T

from claimbook.sources import MONEY_SUM

KEY_TYPES: tuple[tuple[str, T.DataType], ...] = (
    ("patient_id", T.LongType()),
    ("bill_no", T.StringType()),
    ("actual_date", T.DateType()),
    ("row_type", T.StringType()),
    ("office_id", T.LongType()),
    ("office_code", T.StringType()),
    ("office", T.StringType()),
    ("doctor_id", T.LongType()),
    ("provider", T.StringType()),
    ("perf_doctor_id", T.LongType()),
    ("performing_provider", T.StringType()),
    ("carrier_id", T.LongType()),
    ("insurance_carrier", T.StringType()),
    ("plan_id", T.LongType()),
    ("insurance_plan", T.StringType()),
    ("ref_party_id", T.LongType()),
    ("referral_source", T.StringType()),
    ("patient_type", T.StringType()),
    ("patient_type_description", T.StringType()),
    ("bill_created_by", T.StringType()),
    ("cpt_created_by", T.StringType()),
    ("billheader_created_date", T.DateType()),
    ("billdetail_created_date", T.DateType()),
    ("billing_id", T.StringType()),
    ("cpt_descr", T.StringType()),
)

MEASURE_TYPES: tuple[tuple[str, T.DataType], ...] = (
    ("patient_count", T.LongType()),
    ("patient_visit_count", T.LongType()),
    *(
        (name, MONEY_SUM)
        for name in (
            "cpt_count", "charges", "adjustment_plus", "allowed_amount", "gross_revenue",
            "pat_write_off", "ins_write_off", "total_write_off", "refund", "open_credit",
            "over_paid", "rmp", "adjustment_negative", "pat_balance_due", "ins_balance_due",
            "total_balance_due", "ar_30", "ar_30_60", "ar_60_90", "ar_90", "pat_net_revenue",
            "ins_net_revenue", "total_net_revenue",
        )
    ),
)

LEDGER_TYPES = KEY_TYPES + MEASURE_TYPES
KEY_COLUMNS = tuple(name for name, _ in KEY_TYPES)
LEDGER_COLUMNS = tuple(name for name, _ in LEDGER_TYPES)
LEDGER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LEDGER_TYPES])
#: Keys that bring the rows of a ledger row together before its names and sums, which are far wider, are added.
GROUPED_BY = ("patient_id", "actual_date")
