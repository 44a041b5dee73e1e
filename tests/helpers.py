"""Building small source tables from rows, and comparing results as multisets.

Every patient, employee, bill and receipt built here is made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession

from claimbook.sources import SOURCE_SCHEMAS, Sources


def D(x) -> decimal.Decimal | None:
    return None if x is None else decimal.Decimal(str(x)).quantize(decimal.Decimal("0.01"))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SOURCE_SCHEMAS[name]
    for r in rows:
        unknown = set(r) - set(schema.fieldNames())
        assert not unknown, f"{name}: unknown columns {unknown}"
    data = []
    for r in rows:
        values = []
        for f in schema.fields:
            v = r.get(f.name)
            if v is not None and f.dataType.typeName() == "decimal":
                v = D(v)
            values.append(v)
        data.append(tuple(values))
    return spark.createDataFrame(data, schema)


def sources(spark: SparkSession, **tables: list[dict]) -> Sources:
    """Sources with every table present; tables not given are empty."""
    frames = {name: table(spark, name, tables.get(name, [])) for name in SOURCE_SCHEMAS}
    return Sources(spark, None, frames)


def employee(srno, name, first_name):
    return {"code_set": "employee", "srno": srno, "code": f"E{srno}", "name": name, "first_name": first_name}


def office(srno, code, name):
    return {"code_set": "office", "srno": srno, "code": code, "name": name}


def plan(srno, name, carrier):
    return {"code_set": "plan", "srno": srno, "code": f"PL{srno}", "name": name, "parent_srno": carrier}


def carrier(srno, name):
    return {"code_set": "carrier", "srno": srno, "code": f"CR{srno}", "name": name}


def referral(srno, name):
    return {"code_set": "referral", "srno": srno, "code": f"R{srno}", "name": name}


def patient_type(code, name):
    return {"code_set": "patient_type", "code": code, "name": name}


def rows(df: DataFrame) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def multiset(records) -> collections.Counter:
    def norm(v):
        if isinstance(v, decimal.Decimal):
            return v.quantize(decimal.Decimal("0.01"))
        if isinstance(v, float):
            return round(v, 6)
        return v

    return collections.Counter(tuple(norm(v) for v in rec) for rec in records)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def bill(tran_id, **kw) -> dict:
    row = dict(tran_id=tran_id, bill_no=tran_id + 500, patient_id=1, ref_id=10, doctor_id=1001, perf_provider_id=1001,
               office_id=11, createdby_id=1001, adjustment_bill="N", total_amt=100,
               service_from=day("2024-03-01"), created_date=dt.datetime(2024, 3, 2, 8, 0))
    row.update(kw)
    return row


def line(tran_id, sr_id, **kw) -> dict:
    row = dict(tran_id=tran_id, sr_id=sr_id, is_pending=1, min_line_id=-1, ins_min_line_id=0, resp_party_id=1,
               createdby_id=1001, fee_schedule_id=1, form_flag="H", billing_id="C100", resp_party_type="P",
               billing_amt=100, billing_qty=1, amount=100, total_ins_paid=0, total_patient_paid=0,
               total_ins_writeoff=0, total_patient_writeoff=0, ins_balance=0, pat_balance=0, pat_open_credit=0,
               service_date=None, created_date=dt.datetime(2024, 3, 2, 9, 0))
    row.update(kw)
    return row


def payer(tran_id, sr_id, line_id, **kw) -> dict:
    row = dict(tran_id=tran_id, sr_id=sr_id, line_id=line_id, insurance_id=None if line_id == -1 else 3,
               ins_srid=line_id, ins_category=None if line_id == -1 else "I", adjusted_amt=0)
    row.update(kw)
    return row


def receipt(receipt_id, **kw) -> dict:
    row = dict(receipt_id=receipt_id, patient_id=1, office_id=11, doctor_id=1001, insurance_id=3,
               insurance_carrier_id=70, paid_by="P", ins_type="P", payment_type="K", amount=10,
               refund_amount=None, unapply_amount=None, receipt_date=day("2024-03-20"),
               loaded_at=dt.datetime(2024, 3, 21))
    row.update(kw)
    return row


MASTERS = [
    employee(1001, "Smith", "Ann"), employee(1002, "Lee", None), office(11, "OF01", "Main Clinic"),
    office(12, None, "Annex"), plan(3, "Basic Plan", 70), plan(4, None, 70), plan(5, "Orphan Plan", 99),
    carrier(70, "Mutual"), carrier(71, None), referral(9001, "Walk-in"), patient_type("T1", "Self pay"),
    patient_type("T2", "Commercial"),
]
PATIENTS = [dict(id=1, referral_party_id=9001, patient_no="P1", lastname="Doe", firstname="Jan")]
CODES = [dict(billing_id="C100", descr="Office visit"), dict(billing_id="C200", descr="X-ray")]


def world(spark, **tables):
    """A small practice: masters, one patient, two codes; add or replace tables by name."""
    base = dict(master_codes=MASTERS, patients=PATIENTS, procedure_codes=CODES)
    base.update(tables)
    return sources(spark, **base)
