"""Runnable jobs: one function per published model, report or check.

Each job takes a SparkSession and the folder that holds the source
tables (`<source_dir>/<table>.parquet`) and returns a lazy DataFrame; the
caller decides whether to show, count or write it.  `final_ledger` is the
exception that also writes: it rebuilds the published ledger tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from claimbook.functions import as_of_date
from claimbook.operators import billing, charges, dimensions, ledger, receipts
from claimbook.plans import checks, claims, coding, identity, intake, receivables, reports, updates
from claimbook.sources import Sources, publish_table, publish_view, stored

AsOf = _dt.date | str | None


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


# --- models ------------------------------------------------------------------


def billing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published as the session view billing_lines."""
    return publish_view(billing.billing_lines(_src(spark, source_dir)), "billing_lines")


def staged_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published as the session view staged_receipts."""
    return publish_view(receipts.staged_receipts(_src(spark, source_dir)), "staged_receipts")


def charge_ledger(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Published as the session view charge_ledger."""
    return publish_view(ledger.charge_ledger(_src(spark, source_dir), as_of), "charge_ledger")


def receipt_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published as the session view receipt_ledger."""
    return publish_view(ledger.receipt_ledger(_src(spark, source_dir)), "receipt_ledger")


def _charges(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return ledger.charge_ledger(_src(spark, source_dir), as_of)


def _receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.receipt_ledger(_src(spark, source_dir))


def build_ledger_tables(
    spark: SparkSession, source_dir: str, as_of: AsOf = None, target_dir: str | None = None
) -> dict[str, DataFrame]:
    """Builds and publishes all ledger models and runs the declared data tests on them.

    billing_lines, both ledger sides and final_ledger are written as tables,
    each read back by the next, and staged_receipts is a view of the export.
    Every name is also a session view.  The data tests read what was stored.
    """
    src = _src(spark, source_dir)
    lines = publish_table(billing.billing_lines(src), "billing_lines", target_dir, "tran_id")
    staged = publish_view(receipts.staged_receipts(src), "staged_receipts")
    charge_side = ledger.charge_ledger(src, as_of, billing.with_first_flags(lines))
    charge_side = publish_table(charge_side, "charge_ledger", target_dir)
    receipt_side = publish_table(ledger.receipt_ledger(src), "receipt_ledger", target_dir)
    final = publish_table(ledger.combine_sides(charge_side, receipt_side), "final_ledger", target_dir)
    tests = checks.data_test_summary(lines, staged, charge_side, receipt_side, src["patients"])
    return {
        "billing_lines": lines,
        "staged_receipts": staged,
        "charge_ledger": charge_side,
        "receipt_ledger": receipt_side,
        "final_ledger": final,
        "ledger_data_tests": publish_table(tests, "ledger_data_tests", target_dir),
    }


def final_ledger(spark: SparkSession, source_dir: str, as_of: AsOf = None, target_dir: str | None = None) -> DataFrame:
    """The flagship: rebuilds the published ledger and returns the stored final_ledger."""
    return build_ledger_tables(spark, source_dir, as_of, target_dir)["final_ledger"]


def update_ledger(
    spark: SparkSession, source_dir: str, earlier_dir: str, as_of: AsOf = None, target_dir: str | None = None
) -> DataFrame:
    """Brings the stored final_ledger from the export in `earlier_dir` to that in `source_dir`; returns the changed rows."""
    return updates.update_ledger(_src(spark, earlier_dir), _src(spark, source_dir), as_of, target_dir)


def final_ledger_view(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """The final ledger as one lazy plan, without writing anything."""
    return ledger.final_ledger(_src(spark, source_dir), as_of)


def ledger_data_tests(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """The declared data tests, run on freshly built models."""
    return build_ledger_tables(spark, source_dir, as_of)["ledger_data_tests"]


# --- pieces of billing_lines ---------------------------------------------------


def join_header_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.join_header_detail(_src(spark, source_dir))


def join_case_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.join_case_detail(_src(spark, source_dir))


def effective_service(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.effective_service(_src(spark, source_dir))


def join_procedure(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.join_procedure(_src(spark, source_dir))


def fee_schedule_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.fee_schedule_periods(_src(spark, source_dir))


def fee_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.fee_lookup(_src(spark, source_dir))


def join_staff_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.join_staff_roles(_src(spark, source_dir))


def created_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.created_dates(_src(spark, source_dir))


def age_in_days(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return billing.age_in_days(_src(spark, source_dir), as_of)


def bill_line_number(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.bill_line_number(_src(spark, source_dir))


def visit_line_number(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.visit_line_number(_src(spark, source_dir))


def patient_line_number(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.patient_line_number(_src(spark, source_dir))


def display_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.display_names(_src(spark, source_dir))


def creator_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.creator_names(_src(spark, source_dir))


# --- patients ----------------------------------------------------------------


def patient_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.patient_enrichment(_src(spark, source_dir)).drop("lastname", "firstname")


def primary_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.primary_patient(_src(spark, source_dir))


def join_charge_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    lines = billing.billing_lines(src)
    return charges.known_patient_lines(src, lines).select(
        "tran_id", "sr_id", "patient_id", "ref_party_id", "referral_source", "patient_type",
        "patient_type_description", "ref_rowid", "patient_rowid",
    )


def join_receipt_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return receipts.with_receipt_patient(src["receipts"], src).select(
        "receipt_id", "paid_by", "patient_id", "ref_party_id", "referral_source", "patient_type",
        "patient_type_description",
    )


# --- charge side pieces --------------------------------------------------------


def payer_line_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return charges.payer_line_order(_src(spark, source_dir)).select("tran_id", "sr_id", "line_id", "line_rowid")


def responsible_party_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return charges.responsible_party_types(_src(spark, source_dir))


def join_payer_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return charges.charge_rows(_src(spark, source_dir)).select(
        "tran_id", "sr_id", "line_id", "insurance_id", "ins_srid", "ins_category", "adjusted_amt",
        "payer_resp_party_type", "line_rowid", "has_payer_line",
    )


def join_cash_allocations(spark: SparkSession, source_dir: str) -> DataFrame:
    return charges.join_cash_allocations(_src(spark, source_dir))


def paid_per_payer_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return charges.paid_per_payer_line(_src(spark, source_dir))


def filter_open_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return charges.filter_open_aging(_src(spark, source_dir))


def open_aging_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return charges.open_aging_balance(_src(spark, source_dir))


def join_preaggregated(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return charges.with_payments_and_aging(charges.charge_rows(src), src).select(
        "tran_id", "sr_id", "line_id", "paid_amount", "open_balance"
    )


def join_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return charges.with_charge_dimensions(charges.charge_rows(src), src).select(
        "tran_id", "sr_id", "line_id", "office_id", "office_code", "office_name", "plan_srno", "plan_name",
        "plan_carrier", "carrier_srno", "carrier_name",
    )


def charge_payer_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    rows = charges.with_charge_dimensions(charges.charge_rows(src), src)
    return rows.withColumns(charges.charge_payer_label_columns()).select(
        "tran_id", "sr_id", "line_id", "carrier_id", "insurance_carrier", "plan_id", "insurance_plan"
    )


def _line_measures(spark: SparkSession, source_dir: str, *cols: str, as_of: AsOf = None) -> DataFrame:
    return charges.line_measures(_src(spark, source_dir), as_of).select("tran_id", "sr_id", *cols)


def patient_visit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _line_measures(spark, source_dir, "patient_count", "patient_visit_count")


def procedure_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return _line_measures(spark, source_dir, "cpt_count")


def charges_per_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return _line_measures(spark, source_dir, "charges")


def adjustment_plus(spark: SparkSession, source_dir: str) -> DataFrame:
    return _line_measures(spark, source_dir, "adjustment_plus")


def allowed_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return _line_measures(spark, source_dir, "allowed_amount")


def write_offs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _line_measures(spark, source_dir, "pat_write_off", "ins_write_off", "total_write_off")


def open_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    return _line_measures(spark, source_dir, "open_credit")


def balance_due(spark: SparkSession, source_dir: str) -> DataFrame:
    return _line_measures(spark, source_dir, "pat_balance_due", "ins_balance_due", "total_balance_due")


def ar_aging(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return _line_measures(
        spark, source_dir, "actual_date", "total_balance_due", "ar_30", "ar_30_60", "ar_60_90", "ar_90", as_of=as_of
    )


def net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _line_measures(spark, source_dir, "pat_net_revenue", "ins_net_revenue", "total_net_revenue")


# --- receipt side pieces ---------------------------------------------------------


def receipt_allocation_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return receipts.receipt_allocation_totals(_src(spark, source_dir))


def _per_receipt(spark: SparkSession, source_dir: str, *cols: str) -> DataFrame:
    return receipts.per_receipt_measures(_src(spark, source_dir)).select("receipt_id", *cols)


def gross_revenue_refund(spark: SparkSession, source_dir: str) -> DataFrame:
    return _per_receipt(spark, source_dir, "gross_revenue", "refund")


def over_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    return _per_receipt(spark, source_dir, "over_paid")


def unapplied_insurance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _per_receipt(spark, source_dir, "rmp")


def adjustment_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    return _per_receipt(spark, source_dir, "adjustment_negative")


def receipt_payer_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    rows = receipts.with_receipt_payers(src["receipts"], src).withColumns(receipts.receipt_payer_label_columns())
    return rows.select("receipt_id", "paid_by", "ins_type", "carrier_id", "insurance_carrier", "plan_id", "insurance_plan")


def receipt_default_members(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return receipts.with_receipt_members(src["receipts"], src).select(
        "receipt_id", "office_id", "office_code", "office", "doctor_id", "provider", "perf_doctor_id",
        "performing_provider",
    )


def join_receipt_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return receipts.with_receipt_payers(src["receipts"], src).select(
        "receipt_id", "plan_key", "plan_name", "carrier_key", "carrier_name"
    )


# --- reports --------------------------------------------------------------------


def ar_aging_by_carrier(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.ar_aging_by_carrier(_charges(spark, source_dir, as_of))


def ar_aging_by_office(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.ar_aging_by_office(_charges(spark, source_dir, as_of))


def patient_balances(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.patient_balances(_charges(spark, source_dir, as_of))


def write_offs_by_carrier(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.write_offs_by_carrier(_charges(spark, source_dir, as_of))


def charges_by_procedure(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.charges_by_procedure(_charges(spark, source_dir, as_of))


def net_revenue_by_provider_month(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.net_revenue_by_provider_month(_charges(spark, source_dir, as_of))


def new_patients_by_month(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.new_patients_by_month(_charges(spark, source_dir, as_of))


def collection_rate_by_office_year(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.collection_rate_by_office_year(_charges(spark, source_dir, as_of))


def payer_mix_by_office(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.payer_mix_by_office(_charges(spark, source_dir, as_of))


def receipts_by_office_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.receipts_by_office_month(_receipts(spark, source_dir))


def unapplied_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unapplied_by_carrier(_receipts(spark, source_dir))


def top_procedures_by_charges(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.top_procedures_by_charges(_charges(spark, source_dir, as_of))


def charges_by_referral_source(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.charges_by_referral_source(_charges(spark, source_dir, as_of))


def ledger_by_patient_type(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.ledger_by_patient_type(final_ledger_view(spark, source_dir, as_of))


def daily_ledger_totals(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.daily_ledger_totals(final_ledger_view(spark, source_dir, as_of))


def ledger_reconciliation(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    src = _src(spark, source_dir)
    return reports.ledger_reconciliation(ledger.charge_ledger(src, as_of), ledger.receipt_ledger(src), src["receipts"])


def office_daily_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.office_daily_receipts(_src(spark, source_dir))


def approx_distinct_patients_by_office_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_patients_by_office_month(_src(spark, source_dir))


def approx_charge_quantiles_by_procedure(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_charge_quantiles_by_procedure(_src(spark, source_dir))


# --- checks ---------------------------------------------------------------------


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_not_null(receipts.staged_receipts(_src(spark, source_dir)), "receipt_id")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_unique(receipts.staged_receipts(_src(spark, source_dir)), "receipt_id")


def check_accepted_values(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Checks stored rows: on the lazy model Spark would answer from the literal row type."""
    built = stored(_charges(spark, source_dir, as_of), "checked-charge-ledger")
    return checks.check_accepted_values(built, "row_type", ["C"])


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return checks.check_relationships(ledger.receipt_ledger(src), "patient_id", src["patients"], "id")


def source_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.source_key_checks(_src(spark, source_dir))


def source_reference_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.source_reference_checks(_src(spark, source_dir))


def duplicate_line_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.duplicate_line_exports(_src(spark, source_dir))


def orphan_allocations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.orphan_allocations(_src(spark, source_dir))


def fee_period_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.fee_period_overlaps(_src(spark, source_dir))


def unpriced_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return checks.unpriced_lines(src, billing.billing_rows(src))


def shown_vs_lookup_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return checks.shown_vs_lookup_codes(billing.billing_rows(src))


# --- checks and reports beyond the ledger models ----------------------------------


def bill_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.bill_total_mismatches(_src(spark, source_dir))


def bills_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.bills_without_lines(_src(spark, source_dir))


def entry_lag_by_office(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.entry_lag_by_office(_src(spark, source_dir))


def days_in_ar_by_office(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.days_in_ar_by_office(_charges(spark, source_dir, as_of), as_of_date(as_of))


def union_distinct(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Both ledger sides unioned by position with identical rows kept once.

    The same rows as final_ledger; this form pays for the de-duplicating
    aggregate that final_ledger can skip, because the sides never share a row.
    """
    src = _src(spark, source_dir)
    return ledger.union_distinct(ledger.charge_ledger(src, as_of), ledger.receipt_ledger(src))


# --- intake, claims and statements ---------------------------------------------------


def billing_intake(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Stores the accepted and the quarantined rows of an export and counts them."""
    return intake.take_in(_src(spark, source_dir), target_dir)


def charge_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.charge_leakage(_src(spark, source_dir))


def patient_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return reports.patient_statements(ledger.charge_ledger(src), src["patients"])


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return reports.month_close_restatement(ledger.charge_ledger(src), src["receipts"])


def credit_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    return claims.credit_balances(_src(spark, source_dir))


def denial_rate_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    return claims.denial_rate_by_carrier(_src(spark, source_dir))


def payment_lag_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    return claims.payment_lag_by_carrier(_src(spark, source_dir))


def denial_risk(spark: SparkSession, source_dir: str, cutoff: _dt.date | str = "2024-01-01") -> DataFrame:
    return claims.denial_risk(_src(spark, source_dir), cutoff)


# --- receivables, coding and identity ------------------------------------------------


def time_to_payment_curve(spark: SparkSession, source_dir: str, as_of: _dt.date | str = "2024-12-31") -> DataFrame:
    return receivables.time_to_payment_curve(_src(spark, source_dir), as_of)


def payment_chances(spark: SparkSession, source_dir: str, cutoff: _dt.date | str = "2024-01-01") -> DataFrame:
    return receivables.payment_chances(_src(spark, source_dir), cutoff)


def balance_by_month_end(
    spark: SparkSession, source_dir: str, first: _dt.date | str = "2019-01-31", last: _dt.date | str = "2024-12-31"
) -> DataFrame:
    return receivables.balance_by_month_end(_src(spark, source_dir), first, last)


def unapplied_cash_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivables.unapplied_cash_matching(_src(spark, source_dir))


def underpaid_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivables.underpaid_claims(_src(spark, source_dir))


def procedure_bundles(spark: SparkSession, source_dir: str, min_share: float = 0.0001) -> DataFrame:
    return coding.procedure_bundles(_src(spark, source_dir), min_share)


def unusual_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    return coding.unusual_charges(_src(spark, source_dir))


def duplicate_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.duplicate_patients(_src(spark, source_dir))


def inferred_visits(spark: SparkSession, source_dir: str, gap: int = 1) -> DataFrame:
    return identity.inferred_visits(_src(spark, source_dir), gap)
