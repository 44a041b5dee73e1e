"""Bill lines: header and detail joined, coded, priced and numbered.

Shown versus lookup values: a line on the institutional form ('U') *shows*
its own service date and its case code; every other line shows the header's
service date and its own code.  Lookups of the description and the fee take
the line's own code and date and fall back to the case code and the header
date only when those are null, so a line can show one code and be priced by
another.

Scale: headers, lines and case codes all grow and are joined on the bill id;
the procedure codes, fee prices and code sets are fixed-size lookups that
Spark broadcasts after checking their size, so the hot office-visit code
never concentrates in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions import age_in_days as _age_in_days
from claimbook.functions import as_of_date
from claimbook.operators.dimensions import attach_name, employee_names
from claimbook.operators.numbering import numbered, numbered_by_pieces
from claimbook.sources import Sources, stored

BILLING_LINE_COLUMNS = (
    "tran_id", "sr_id", "bill_no", "service_date", "total_amount", "patient_id", "ref_id",
    "doctor_id", "perf_provider_id", "office_id", "billing_id", "cpt_descr", "billing_amt",
    "billing_qty", "adjustment_bill", "total_billing_amount", "allowed_amt", "total_ins_paid",
    "total_patient_paid", "total_ins_writeoff", "total_patient_writeoff", "is_pending",
    "min_line_id", "ins_min_line_id", "ins_balance", "pat_balance", "resp_party_id",
    "resp_party_type", "pat_open_credit", "bill_created_by", "cpt_created_by",
    "billheader_created_date", "billdetail_created_date", "rowid", "ref_rowid", "patient_rowid",
)


def _headers(src: Sources) -> DataFrame:
    return src["bill_headers"].select(
        "tran_id", "bill_no", "patient_id", "ref_id", "doctor_id", "perf_provider_id", "office_id",
        F.col("createdby_id").alias("h_createdby_id"), "adjustment_bill", "total_amt",
        "service_from", F.col("created_date").alias("h_created_date"),
    )


def _lines(src: Sources) -> DataFrame:
    return src["bill_lines"].select(
        "tran_id", "sr_id", "is_pending", "min_line_id", "ins_min_line_id", "resp_party_id",
        F.col("createdby_id").alias("l_createdby_id"), "fee_schedule_id", "form_flag",
        F.col("billing_id").alias("line_billing_id"), "resp_party_type", "billing_amt",
        "billing_qty", "amount", "total_ins_paid", "total_patient_paid", "total_ins_writeoff",
        "total_patient_writeoff", "ins_balance", "pat_balance", "pat_open_credit",
        F.col("service_date").alias("line_service_date"), F.col("created_date").alias("l_created_date"),
    )


def _case_codes(src: Sources) -> DataFrame:
    return src["case_codes"].select("tran_id", "sr_id", F.col("billing_id").alias("case_billing_id"))


def header_detail(src: Sources) -> DataFrame:
    """Every header paired with each of its lines (inner join on tran_id)."""
    return _headers(src).join(_lines(src), "tran_id", "inner")


def with_case_codes(df: DataFrame, src: Sources) -> DataFrame:
    """Left join of the alternate (case) code; a line with two case rows appears twice."""
    return df.join(_case_codes(src), ["tran_id", "sr_id"], "left")


def shown_service_date() -> Column:
    return F.when(F.col("form_flag") == F.lit("U"), F.col("line_service_date")).otherwise(
        F.col("service_from")
    )


def shown_billing_id() -> Column:
    return F.when(F.col("form_flag") == F.lit("U"), F.col("case_billing_id")).otherwise(
        F.col("line_billing_id")
    )


def lookup_code() -> Column:
    return F.coalesce(F.col("line_billing_id"), F.col("case_billing_id"))


def lookup_date() -> Column:
    return F.coalesce(F.col("line_service_date"), F.col("service_from"))


def with_effective_service(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "service_date": shown_service_date(),
            "billing_id": shown_billing_id(),
            "lookup_code": lookup_code(),
            "lookup_date": lookup_date(),
        }
    )


def coded_lines(src: Sources) -> DataFrame:
    """Header x line x case code, with shown and lookup date and code."""
    return with_effective_service(with_case_codes(header_detail(src), src))


def fee_schedule_periods(src: Sources) -> DataFrame:
    """Prices of a schedule with the validity period they belong to.

    The export already stores each price next to its period's bounds, so the
    period join is a projection; a price whose bounds are null keeps its row
    and simply never matches a date.
    """
    return src["fee_prices"].select(
        "schedule_id", "period_id", "cpt_code", "from_date", "to_date", "approved_amt"
    )


def with_procedure(df: DataFrame, src: Sources) -> DataFrame:
    """Inner join of the procedure description by the lookup code (exact text)."""
    codes = src["procedure_codes"].select(
        F.col("billing_id").alias("_proc_code"), F.col("descr").alias("cpt_descr")
    )
    return df.join(codes, df["lookup_code"] == codes["_proc_code"], "inner").drop("_proc_code")


def with_fee(df: DataFrame, src: Sources) -> DataFrame:
    """Left range join of the allowed fee: equal schedule and code, both bounds exclusive.

    Overlapping periods give one row each; a null bound never matches.  The price
    list does not grow with the bills, so it goes to them instead of their wide
    rows crowding by the few codes that most of them have.
    """
    fees = fee_schedule_periods(src).select(
        F.col("schedule_id").alias("_fee_schedule"),
        F.col("cpt_code").alias("_fee_code"),
        F.col("period_id"),
        F.col("from_date"),
        F.col("to_date"),
        F.col("approved_amt").alias("allowed_amt"),
    )
    cond = (
        (df["fee_schedule_id"] == fees["_fee_schedule"])
        & (df["lookup_code"] == fees["_fee_code"])
        & (df["lookup_date"] > fees["from_date"])
        & (df["lookup_date"] < fees["to_date"])
    )
    return df.join(F.broadcast(fees), cond, "left").drop("_fee_schedule", "_fee_code")


def with_creator_names(df: DataFrame, src: Sources) -> DataFrame:
    names = employee_names(src)
    df = attach_name(df, names, "h_createdby_id", "creator_name", "bill_created_by")
    return attach_name(df, names, "l_createdby_id", "creator_name", "cpt_created_by")


# Order that numbers the rows of a bill line's repeats deterministically, also when its bill has several headers.
LINE_TIES = (
    "from_date", "allowed_amt", "case_billing_id", "cpt_descr", "patient_id", "bill_no", "ref_id", "service_from", "office_id",
    "doctor_id", "perf_provider_id", "adjustment_bill", "h_createdby_id", "h_created_date",
)


def billing_rows(src: Sources) -> DataFrame:
    """Unnumbered billing lines with every column needed downstream.

    Besides the published columns this keeps the lookup code and date, the
    fee schedule and period, the form flag and the case code.
    """
    df = with_fee(with_procedure(coded_lines(src), src), src)
    df = with_creator_names(df, src)
    return df.withColumns(
        {
            "total_amount": F.col("total_amt"),
            "total_billing_amount": F.col("amount"),
            "billheader_created_date": F.to_date(F.col("h_created_date")),
            "billdetail_created_date": F.to_date(F.col("l_created_date")),
        }
    )


def with_bill_rowid(df: DataFrame) -> DataFrame:
    """rowid: the rows of a bill numbered by sr_id (then the tie columns)."""
    return numbered(df, ["tran_id"], ["sr_id", *LINE_TIES], "rowid")


def with_history_numbers(df: DataFrame) -> DataFrame:
    """ref_rowid and patient_rowid: numbers over all history by tran_id, sr_id.

    Both groups can be hot (every bill without a visit shares the null
    group), so they use the piece-wise numbering.  rowid already ranks a
    bill's rows by sr_id and the tie columns, so ordering by (tran_id, rowid)
    is the same order, with the k-th of several identical rows taking the
    k-th number in every numbering.  The numbers are computed on a narrow
    (tran_id, rowid, ref_id, patient_id) projection and join back on
    (tran_id, rowid), so the wide rows keep their partitioning by bill and
    are never shuffled for numbering.  Needs rowid.
    """
    keys = df.select("tran_id", "rowid", "ref_id", "patient_id")
    order = ["tran_id", "rowid"]
    visits = numbered_by_pieces(keys, "ref_id", order, "ref_rowid").select("tran_id", "rowid", "ref_rowid")
    patients = numbered_by_pieces(keys, "patient_id", order, "patient_rowid").select(
        "tran_id", "rowid", "patient_rowid"
    )
    return df.join(visits, ["tran_id", "rowid"], "inner").join(patients, ["tran_id", "rowid"], "inner")


def billing_lines(src: Sources) -> DataFrame:
    """The published billing_lines model: 36 columns, numbered per bill, visit and patient.

    The joined rows are stored once, laid by bill; the numbers per visit and patient
    are then drawn from four columns of that table instead of joining the sources
    again, and meet the wide rows where these lie.
    """
    rows = with_bill_rowid(billing_rows(src)).select(*[c for c in BILLING_LINE_COLUMNS if c not in ("ref_rowid", "patient_rowid")])
    return with_history_numbers(stored(rows, "billing-rows", "tran_id")).select(*BILLING_LINE_COLUMNS)


def with_first_flags(model: DataFrame) -> DataFrame:
    """Rows of the built billing_lines model, ready for the charge side: its numbers tell which line comes first."""
    return model.withColumns(
        {
            "is_first_of_visit": F.col("ref_rowid") == F.lit(1),
            "is_first_of_patient": F.col("patient_rowid") == F.lit(1),
        }
    )


def surviving_bills(src: Sources) -> DataFrame:
    """tran_id, ref_id and patient_id of every row that survives the inner joins of billing_lines.

    The fee and staff joins are left joins that never drop a line, so they
    are left out here: which bills have lines is all the first-line flags need.
    """
    return with_procedure(coded_lines(src), src).select("tran_id", "ref_id", "patient_id")


def first_bills(bills: DataFrame) -> DataFrame:
    """(kind, key, tran_id): the lowest bill of every visit and of every patient, nulls grouping together.

    Each row is tagged twice, once by its visit and once by its patient, and one
    partial aggregate finds the lowest bill of every group.
    """
    tagged = bills.select(
        "tran_id",
        F.explode(
            F.array(
                F.struct(F.lit("visit").alias("kind"), F.col("ref_id").alias("key")),
                F.struct(F.lit("patient").alias("kind"), F.col("patient_id").alias("key")),
            )
        ).alias("g"),
    )
    return tagged.groupBy(F.col("g.kind").alias("kind"), F.col("g.key").alias("key")).agg(F.min("tran_id").alias("tran_id"))


def flag_first_lines(df: DataFrame, firsts: DataFrame) -> DataFrame:
    """Adds is_first_of_visit and is_first_of_patient to numbered rows, given the first bills of all history."""
    per_bill = firsts.groupBy("tran_id").agg(
        F.max(F.col("kind") == F.lit("visit")).alias("_fv"),
        F.max(F.col("kind") == F.lit("patient")).alias("_fp"),
    )
    out = df.join(per_bill, "tran_id", "left")
    first_row = F.col("rowid") == F.lit(1)
    return out.withColumns(
        {
            "is_first_of_visit": first_row & F.coalesce(F.col("_fv"), F.lit(False)),
            "is_first_of_patient": first_row & F.coalesce(F.col("_fp"), F.lit(False)),
        }
    ).drop("_fv", "_fp")


def first_line_flags(df: DataFrame, bills: DataFrame | None = None) -> DataFrame:
    """Adds is_first_of_visit and is_first_of_patient, equal to ref_rowid = 1 and patient_rowid = 1.

    The first row of a visit (or patient) in (tran_id, sr_id, ties) order is
    the first row of its lowest bill.  The few first bills join back on the
    bill id, which keeps the rows partitioned by bill: no group, however
    large, is gathered in one task.  Needs rowid.  `bills`, when given, is a
    narrower frame with the same (tran_id, ref_id, patient_id) rows to
    aggregate instead of `df`.
    """
    return flag_first_lines(df, first_bills(df if bills is None else bills))


# --- projections published as their own queries ---------------------------


def join_header_detail(src: Sources) -> DataFrame:
    return header_detail(src).select(
        "tran_id", "sr_id", "bill_no", "patient_id", "ref_id", "service_from", "adjustment_bill",
        F.col("line_billing_id").alias("billing_id"), F.col("line_service_date").alias("service_date"),
        "amount",
    )


def join_case_detail(src: Sources) -> DataFrame:
    lines = src["bill_lines"].select("tran_id", "sr_id", F.col("billing_id").alias("line_billing_id"))
    return lines.join(_case_codes(src), ["tran_id", "sr_id"], "left").select(
        "tran_id", "sr_id", "line_billing_id", "case_billing_id"
    )


def effective_service(src: Sources) -> DataFrame:
    return coded_lines(src).select(
        "tran_id", "sr_id", "form_flag", "service_date", "billing_id", "lookup_code", "lookup_date"
    )


def join_procedure(src: Sources) -> DataFrame:
    return with_procedure(coded_lines(src), src).select("tran_id", "sr_id", "lookup_code", "cpt_descr")


def fee_lookup(src: Sources) -> DataFrame:
    return with_fee(coded_lines(src), src).select(
        "tran_id", "sr_id", "fee_schedule_id", "lookup_code", "lookup_date", "period_id", "allowed_amt"
    )


def join_staff_roles(src: Sources) -> DataFrame:
    names = employee_names(src)
    df = header_detail(src)
    df = attach_name(df, names, "h_createdby_id", "creator_name", "bill_created_by")
    df = attach_name(df, names, "l_createdby_id", "creator_name", "cpt_created_by")
    df = attach_name(df, names, "doctor_id", "display_name", "provider")
    df = attach_name(df, names, "perf_provider_id", "display_name", "performing_provider")
    return df.select(
        "tran_id", "sr_id", "bill_created_by", "cpt_created_by", "provider", "performing_provider"
    )


def created_dates(src: Sources) -> DataFrame:
    return header_detail(src).select(
        "tran_id",
        "sr_id",
        F.to_date("h_created_date").alias("billheader_created_date"),
        F.to_date("l_created_date").alias("billdetail_created_date"),
    )


def age_in_days(src: Sources, as_of: _dt.date | str | None = None) -> DataFrame:
    return coded_lines(src).select(
        "tran_id",
        "sr_id",
        "service_date",
        _age_in_days(as_of_date(as_of), "service_date").cast("int").alias("age_days"),
    )


def bill_line_number(src: Sources) -> DataFrame:
    return with_bill_rowid(billing_rows(src)).select("tran_id", "sr_id", "rowid")


def visit_line_number(src: Sources) -> DataFrame:
    order = ["tran_id", "sr_id", *LINE_TIES]
    return numbered_by_pieces(billing_rows(src), "ref_id", order, "ref_rowid").select(
        "ref_id", "tran_id", "sr_id", "ref_rowid"
    )


def patient_line_number(src: Sources) -> DataFrame:
    order = ["tran_id", "sr_id", *LINE_TIES]
    return numbered_by_pieces(billing_rows(src), "patient_id", order, "patient_rowid").select(
        "patient_id", "tran_id", "sr_id", "patient_rowid"
    )
