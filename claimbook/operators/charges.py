"""Charge side of the ledger: bill lines expanded to their payers and summed.

A bill line of a known patient is expanded into its payer lines (or kept
once when it has none).  Payments and open aging are summed per payer line
*before* they are joined, so nothing fans out.  One payer line, the charge
line, carries the bill line's units, charges and allowed amount so that the
expansion does not count them twice.

Scale: the fact tables (lines, payer lines, aging, allocations) meet on the
bill id and line; the only wide shuffle after them is the partial-then-final
aggregate of the 25 ledger keys.  Office, plan, carrier and staff lookups are
fixed-size code sets that Spark broadcasts after checking their size.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions import (
    PATIENT_LINE,
    PATIENT_RESPONSIBLE,
    ZERO_CHARGE,
    age_in_days,
    as_of_date,
    money,
    money_sum,
    on_charge_line,
    responsible_party_type,
)
from claimbook.operators.billing import billing_rows, first_line_flags, surviving_bills, with_bill_rowid
from claimbook.operators.dimensions import attach_name, employee_names, primary_patient
from claimbook.operators.numbering import numbered
from claimbook.operators.joins import joinable
from claimbook.operators.layout import GROUPED_BY, KEY_COLUMNS
from claimbook.sources import MONEY, MONEY_SUM, Sources

# --- payer lines ------------------------------------------------------------


def payer_order_key() -> Column:
    """Insurers first by number, the patient's share (-1) last as if it were 999."""
    lid = F.col("line_id")
    return F.when(lid == F.lit(PATIENT_LINE), F.lit(999)).otherwise(lid)


def payer_line_order(src: Sources) -> DataFrame:
    """Every payer line with line_rowid, its position among the payers of its bill line.

    A bill line has a handful of payers, so the window's groups are bounded.
    The rows are partitioned by bill id, the key every charge-side join
    shares, so the window and the later joins need no further shuffle.
    """
    pl = src["payer_lines"].repartition("tran_id").withColumn("_payer_order", payer_order_key())
    return numbered(pl, ["tran_id", "sr_id"], ["_payer_order", "line_id"], "line_rowid").drop("_payer_order")


def responsible_party_types(src: Sources) -> DataFrame:
    return src["payer_lines"].select(
        "tran_id",
        "sr_id",
        "line_id",
        "ins_category",
        responsible_party_type("ins_category").alias("resp_party_type"),
    )


def _payer_columns(src: Sources) -> DataFrame:
    return payer_line_order(src).select(
        "tran_id",
        "sr_id",
        "line_id",
        "insurance_id",
        "ins_srid",
        "ins_category",
        "adjusted_amt",
        responsible_party_type("ins_category").alias("payer_resp_party_type"),
        "line_rowid",
        F.lit(True).alias("_payer_matched"),
    )


# --- pre-aggregations ---------------------------------------------------------


def join_cash_allocations(src: Sources) -> DataFrame:
    """Allocations joined to each receipt row of theirs that is a payment (payment_type <> 'A')."""
    r = src["receipts"].where(F.col("payment_type") != F.lit("A")).select("receipt_id", "payment_type")
    a = src["receipt_allocations"]
    return a.join(r, a["tran_id"] == r["receipt_id"], "inner").select(
        a["tran_id"], "srv_tran_id", "srv_sr_id", "line_id", a["amount"], "payment_type"
    )


def paid_per_payer_line(src: Sources) -> DataFrame:
    """Money paid to each payer line by payments, adjustments excluded.

    A receipt loaded several times multiplies its allocations.  Instead of
    replicating allocation rows per copy, the payment receipts are first
    counted per id (a partial aggregate) and each allocation is weighted by
    its receipt's copy count: the same sums, and a receipt with very many
    copies cannot blow up the join.
    """
    copies = (
        src["receipts"]
        .where(F.col("payment_type") != F.lit("A"))
        .groupBy("receipt_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    a = src["receipt_allocations"]
    # Receipts grow with the data, so their counts are never gathered for a broadcast.
    weighted = a.join(copies.hint("merge"), a["tran_id"] == copies["receipt_id"], "inner").select(
        "srv_tran_id", "srv_sr_id", "line_id", (F.col("amount") * F.col("_copies")).alias("_amount")
    )
    return weighted.groupBy("srv_tran_id", "srv_sr_id", "line_id").agg(money_sum(F.col("_amount")).alias("amount"))


def filter_open_aging(src: Sources) -> DataFrame:
    """Aging entries still open: amount - amt_adjusted > 0 (nulls never are)."""
    g = src["aging_entries"]
    open_amount = money(F.col("amount") - F.col("amt_adjusted"))
    return g.withColumn("open_amount", open_amount).where(F.col("open_amount") > F.lit(0))


def open_aging_balance(src: Sources) -> DataFrame:
    """Open balance per payer line, summing only open entries."""
    return (
        filter_open_aging(src)
        .groupBy("tran_id", "sr_id", "line_id")
        .agg(money_sum(F.col("open_amount")).alias("balance"))
    )


# --- charge rows --------------------------------------------------------------


def bill_patients(src: Sources) -> DataFrame:
    """Primary-patient columns per bill of a known patient, keyed by bill id.

    Attaching the patient to the narrow header row, instead of to every
    line, means only headers travel to the patients; the wide lines stay
    partitioned by bill.  One patient can own a large share of all bills.
    """
    headers = src["bill_headers"].select("tran_id", F.col("patient_id").alias("_bill_patient"))
    pp = primary_patient(src).select(
        F.col("patient_id").alias("_pp_patient_id"),
        "ref_party_id",
        "referral_source",
        "patient_type",
        "patient_type_description",
    )
    pp = joinable(pp, "_pp_patient_id")
    return headers.join(pp, headers["_bill_patient"] == pp["_pp_patient_id"], "inner").drop(
        "_bill_patient", "_pp_patient_id"
    )


def flagged_lines(src: Sources, bills: DataFrame | None = None) -> DataFrame:
    """Billing rows with rowid and the first-line flags; with `bills` only theirs, flagged among all bills."""
    some = src
    if bills is not None:
        some = src.replace(bill_headers=src["bill_headers"].join(bills, "tran_id", "left_semi"))
    return first_line_flags(with_bill_rowid(billing_rows(some)), surviving_bills(src))


def known_patient_lines(src: Sources, lines: DataFrame | None = None) -> DataFrame:
    """Billing lines of known patients with the primary patient's type and referral.

    `lines` are billing rows that already carry rowid and the first-line
    flags; numbering precedes this inner join, so unknown patients are
    numbered and then dropped.
    """
    if lines is None:
        lines = flagged_lines(src)
    return lines.join(bill_patients(src), "tran_id", "inner")


def charge_rows(src: Sources, lines: DataFrame | None = None) -> DataFrame:
    """Known patients' billing lines expanded to their payer lines, lines without payers kept once."""
    known = known_patient_lines(src, lines)
    rows = known.join(_payer_columns(src), ["tran_id", "sr_id"], "left")
    return rows.withColumn("has_payer_line", F.coalesce(F.col("_payer_matched"), F.lit(False))).drop(
        "_payer_matched"
    )


def with_payments_and_aging(rows: DataFrame, src: Sources) -> DataFrame:
    """Attaches paid_amount and open_balance of each payer line (null when none)."""
    paid = paid_per_payer_line(src).select(
        F.col("srv_tran_id").alias("tran_id"),
        F.col("srv_sr_id").alias("sr_id"),
        "line_id",
        F.col("amount").alias("paid_amount"),
    )
    aging = open_aging_balance(src).select("tran_id", "sr_id", "line_id", F.col("balance").alias("open_balance"))
    keys = ["tran_id", "sr_id", "line_id"]
    return rows.join(paid.repartition("tran_id"), keys, "left").join(aging.repartition("tran_id"), keys, "left")


def with_charge_dimensions(rows: DataFrame, src: Sources) -> DataFrame:
    """Raw office, plan and carrier master values of each charge row."""
    offices = src.offices().select(
        F.col("srno").alias("_office_srno"), F.col("code").alias("office_code"), F.col("name").alias("office_name")
    )
    plans = src.plans().select(
        F.col("srno").alias("plan_srno"), F.col("name").alias("plan_name"), F.col("parent_srno").alias("plan_carrier")
    )
    carriers = src.carriers().select(F.col("srno").alias("carrier_srno"), F.col("name").alias("carrier_name"))
    return (
        rows.join(offices, rows["office_id"] == offices["_office_srno"], "left")
        .drop("_office_srno")
        .join(plans, F.col("insurance_id") == F.col("plan_srno"), "left")
        .join(carriers, F.col("plan_carrier") == F.col("carrier_srno"), "left")
    )


def charge_payer_label_columns() -> dict[str, Column]:
    """Carrier and plan ids and names; '(Zero Charge)' without payer, 'Patient Responsible' without plan."""
    has = F.col("has_payer_line")
    return {
        "carrier_id": F.when(~has, F.lit(0).cast("bigint")).otherwise(F.coalesce(F.col("carrier_srno"), F.lit(0).cast("bigint"))),
        "insurance_carrier": F.when(~has, F.lit(ZERO_CHARGE)).otherwise(
            F.coalesce(F.col("carrier_name"), F.lit(PATIENT_RESPONSIBLE))
        ),
        "plan_id": F.when(~has, F.lit(0).cast("bigint")).otherwise(F.coalesce(F.col("plan_srno"), F.lit(0).cast("bigint"))),
        "insurance_plan": F.when(~has, F.lit(ZERO_CHARGE)).otherwise(
            F.coalesce(F.col("plan_name"), F.lit(PATIENT_RESPONSIBLE))
        ),
    }


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def charge_measure_columns() -> dict[str, Column]:
    """Row values whose sums are the charge ledger's measures."""
    lid = F.col("line_id")
    is_patient = lid == F.lit(PATIENT_LINE)
    is_insurer = lid != F.lit(PATIENT_LINE)
    pending = F.col("is_pending") == F.lit(1)
    first_payer = F.coalesce(F.col("line_rowid"), F.lit(1)) == F.lit(1)
    adjustment = F.col("adjustment_bill") == F.lit("Y")
    ins_matches = (
        is_insurer
        & (F.col("resp_party_id") == F.col("ins_srid"))
        & (F.col("resp_party_type") == F.col("payer_resp_party_type"))
        & pending
        & (F.col("ins_balance") > F.lit(0))
    )
    return {
        "v_patient_count": F.when(first_payer & F.col("is_first_of_patient"), F.lit(1)).otherwise(F.lit(0)),
        "v_patient_visit_count": F.when(first_payer & F.col("is_first_of_visit"), F.lit(1)).otherwise(F.lit(0)),
        "v_cpt_count": F.when(~F.col("has_payer_line"), F.col("billing_qty")).otherwise(
            on_charge_line(F.col("billing_qty"), dtype=MONEY)
        ),
        "v_charges": F.when(adjustment, _zero()).otherwise(on_charge_line(F.col("total_billing_amount"), dtype=MONEY)),
        "v_adjustment_plus": F.when(
            adjustment,
            F.when(lid == F.coalesce(F.col("min_line_id"), F.lit(-2)), F.col("total_billing_amount")).otherwise(_zero()),
        ).otherwise(_zero()),
        "v_allowed_amount": on_charge_line(F.col("allowed_amt"), dtype=MONEY),
        "v_pat_write_off": F.when(is_patient, F.col("adjusted_amt")).otherwise(_zero()),
        "v_ins_write_off": F.when(is_insurer, F.col("adjusted_amt")).otherwise(_zero()),
        "v_open_credit": F.when(is_patient, F.col("pat_open_credit")).otherwise(_zero()),
        "v_pat_balance_due": F.when(
            is_patient & pending & (F.col("pat_balance") > F.lit(0)), F.col("open_balance")
        ).otherwise(_zero()),
        "v_ins_balance_due": F.when(ins_matches, F.col("ins_balance")).otherwise(_zero()),
        "v_pat_net_revenue": F.when(is_patient, F.col("paid_amount")).otherwise(_zero()),
        "v_ins_net_revenue": F.when(is_insurer, F.col("paid_amount")).otherwise(_zero()),
    }


def charge_measure_sums() -> list[Column]:
    """The summed measures; totals are the sum of two sums, so null when either is."""
    pat_wo, ins_wo = money_sum(F.col("v_pat_write_off")), money_sum(F.col("v_ins_write_off"))
    pat_bal, ins_bal = money_sum(F.col("v_pat_balance_due")), money_sum(F.col("v_ins_balance_due"))
    pat_net, ins_net = money_sum(F.col("v_pat_net_revenue")), money_sum(F.col("v_ins_net_revenue"))
    return [
        F.sum("v_patient_count").cast("bigint").alias("patient_count"),
        F.sum("v_patient_visit_count").cast("bigint").alias("patient_visit_count"),
        money_sum(F.col("v_cpt_count")).alias("cpt_count"),
        money_sum(F.col("v_charges")).alias("charges"),
        money_sum(F.col("v_adjustment_plus")).alias("adjustment_plus"),
        money_sum(F.col("v_allowed_amount")).alias("allowed_amount"),
        pat_wo.alias("pat_write_off"),
        ins_wo.alias("ins_write_off"),
        money(pat_wo + ins_wo).alias("total_write_off"),
        money_sum(F.col("v_open_credit")).alias("open_credit"),
        pat_bal.alias("pat_balance_due"),
        ins_bal.alias("ins_balance_due"),
        money(pat_bal + ins_bal).alias("total_balance_due"),
        pat_net.alias("pat_net_revenue"),
        ins_net.alias("ins_net_revenue"),
        money(pat_net + ins_net).alias("total_net_revenue"),
    ]


def ar_bucket_columns(as_of: Column, date_col: str = "actual_date", total_col: str = "total_balance_due") -> dict[str, Column]:
    """Places a group's total balance in one bucket by its age; a null date gives four zeros."""
    age = age_in_days(as_of, date_col)
    total = F.col(total_col)
    zero = F.lit(0).cast(MONEY_SUM)

    def bucket(cond: Column) -> Column:
        return F.when(cond, total).otherwise(zero).cast(MONEY_SUM)

    return {
        "ar_30": bucket(age <= F.lit(30)),
        "ar_30_60": bucket((age > F.lit(30)) & (age <= F.lit(60))),
        "ar_60_90": bucket((age > F.lit(60)) & (age <= F.lit(90))),
        "ar_90": bucket(age > F.lit(90)),
    }


def measured_charge_rows(src: Sources, lines: DataFrame | None = None) -> DataFrame:
    """Charge rows with payments, aging and the per-row measure values."""
    rows = with_payments_and_aging(charge_rows(src, lines), src)
    return rows.withColumns(charge_measure_columns())


def line_measures(src: Sources, as_of: _dt.date | str | None = None) -> DataFrame:
    """All charge measures summed per bill line (tran_id, sr_id)."""
    rows = measured_charge_rows(src)
    agg = rows.groupBy("tran_id", "sr_id").agg(
        F.max("service_date").alias("actual_date"), *charge_measure_sums()
    )
    return agg.withColumns(ar_bucket_columns(as_of_date(as_of)))


def bills_sharing_numbers(src: Sources) -> DataFrame:
    """tran_id of every bill without a number or with one that another bill has too."""
    bills = src["bill_headers"].select("tran_id", "bill_no")
    numbers = bills.groupBy("bill_no").agg(F.min("tran_id").alias("_first"), F.max("tran_id").alias("_last"))
    shared = joinable(numbers.where("_first < _last").select("bill_no"), "bill_no")
    return bills.join(shared, "bill_no", "left_semi").select("tran_id").union(bills.where("bill_no IS NULL").select("tran_id"))


def _summed_charges(rows: DataFrame, src: Sources, *within: str) -> DataFrame:
    """Names the keys of measured charge rows and sums these by key, apart for each value of the columns `within`.

    Keys are projected first and grouped after, so that names such as
    office_id always mean the projected value.
    """
    rows = with_charge_dimensions(rows, src)
    names = employee_names(src)
    rows = attach_name(rows, names, "doctor_id", "display_name", "provider")
    rows = attach_name(rows, names, "perf_provider_id", "display_name", "performing_provider")
    keyed = rows.withColumns(
        {
            "row_type": F.lit("C"),
            "office": F.col("office_name"),
            "perf_doctor_id": F.col("perf_provider_id"),
            **charge_payer_label_columns(),
        }
    )
    return keyed.groupBy(*within, *KEY_COLUMNS).agg(*charge_measure_sums()).drop(*within)


def charge_ledger_side(src: Sources, as_of: _dt.date | str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """The charge side: one row per distinct value of the 25 keys, with its measures.

    The bill number is a key, so the rows of a bill that alone has its number are
    summed where they already lie together.  Only bills that share their number, or
    have none, move once more, to meet by patient and day.
    """
    sharing = bills_sharing_numbers(src)
    shared_lines = flagged_lines(src, sharing) if lines is None else lines.join(sharing, "tran_id", "left_semi")

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"bill_no": F.col("bill_no").cast("string"), "actual_date": F.col("service_date")})

    alone = keyed(measured_charge_rows(src, lines)).join(sharing, "tran_id", "left_anti")
    met = keyed(measured_charge_rows(src, shared_lines)).repartition(*GROUPED_BY)
    sums = _summed_charges(alone, src, "tran_id").unionByName(_summed_charges(met, src))
    return sums.withColumns(ar_bucket_columns(as_of_date(as_of)))
