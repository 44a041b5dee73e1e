"""Management reports over the ledger: aging, write-offs, revenue, payer mix.

Each report is one more grouping over a ledger side, so Spark computes it
with a partial aggregate on the ledger rows followed by a small final one.
Reports that rank or take shares do so over the already-aggregated groups,
whose number is bounded by codes, carriers and offices, not by lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.functions import display_name, money, money_sum, month_start, ratio
from claimbook.operators.receipts import with_receipt_members
from claimbook.sources import MONEY_SUM, Sources


def _sums(*names: str) -> list[Column]:
    return [money_sum(F.col(n)).alias(n) for n in names]


def _count_sums(*names: str) -> list[Column]:
    return [F.sum(F.col(n)).cast("bigint").alias(n) for n in names]


def ar_aging_by_carrier(charges: DataFrame) -> DataFrame:
    return charges.groupBy("carrier_id", "insurance_carrier").agg(
        *_sums("total_balance_due", "ar_30", "ar_30_60", "ar_60_90", "ar_90")
    )


def ar_aging_by_office(charges: DataFrame) -> DataFrame:
    return charges.groupBy("office_id", "office_code", "office").agg(
        *_sums("pat_balance_due", "ins_balance_due", "total_balance_due", "ar_30", "ar_30_60", "ar_60_90", "ar_90")
    )


def patient_balances(charges: DataFrame) -> DataFrame:
    return charges.groupBy("patient_id").agg(
        *_sums("pat_balance_due", "ins_balance_due", "total_balance_due", "open_credit", "ar_90")
    )


def write_offs_by_carrier(charges: DataFrame) -> DataFrame:
    return charges.groupBy("carrier_id", "insurance_carrier").agg(
        *_sums("pat_write_off", "ins_write_off", "total_write_off", "charges")
    )


def charges_by_procedure(charges: DataFrame) -> DataFrame:
    return charges.groupBy("billing_id", "cpt_descr").agg(
        *_sums("cpt_count", "charges", "adjustment_plus", "allowed_amount")
    )


def net_revenue_by_provider_month(charges: DataFrame) -> DataFrame:
    return (
        charges.withColumn("service_month", month_start("actual_date"))
        .groupBy("doctor_id", "provider", "service_month")
        .agg(*_sums("charges", "total_write_off", "pat_net_revenue", "ins_net_revenue", "total_net_revenue"))
    )


def new_patients_by_month(charges: DataFrame) -> DataFrame:
    """Patients and visits per office and month of their first line (in bill order)."""
    return (
        charges.withColumn("service_month", month_start("actual_date"))
        .groupBy("office_id", "service_month")
        .agg(*_count_sums("patient_count", "patient_visit_count"))
    )


def collection_rate_by_office_year(charges: DataFrame) -> DataFrame:
    agg = (
        charges.withColumn("service_year", F.year("actual_date").cast("int"))
        .groupBy("office_id", "service_year")
        .agg(*_sums("charges", "total_net_revenue"))
    )
    return agg.withColumn("collection_rate", ratio(F.col("total_net_revenue"), F.col("charges")))


def payer_mix_by_office(charges: DataFrame) -> DataFrame:
    """Charges per office and carrier, and their share of the office's charges.

    The share's window runs over the aggregated (office, carrier) groups.
    """
    agg = charges.groupBy("office_id", "carrier_id", "insurance_carrier").agg(*_sums("charges"))
    office_total = F.sum("charges").over(Window.partitionBy("office_id"))
    return agg.withColumn("share", ratio(F.col("charges"), office_total))


def receipts_by_office_month(receipts: DataFrame) -> DataFrame:
    return (
        receipts.withColumn("receipt_month", month_start("actual_date"))
        .groupBy("office_id", "office", "receipt_month")
        .agg(*_sums("gross_revenue", "refund", "over_paid", "rmp", "adjustment_negative"))
    )


def unapplied_by_carrier(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("carrier_id", "insurance_carrier", "plan_id", "insurance_plan").agg(
        *_sums("rmp", "gross_revenue")
    )


def top_procedures_by_charges(charges: DataFrame, top_n: int = 10) -> DataFrame:
    """The `top_n` codes by charges in each service year (a top-k report)."""
    agg = (
        charges.where(F.col("billing_id").isNotNull() & F.col("actual_date").isNotNull())
        .withColumn("service_year", F.year("actual_date").cast("int"))
        .groupBy("service_year", "billing_id")
        .agg(*_sums("charges"))
        .where(F.col("charges").isNotNull())
    )
    rank = F.row_number().over(
        Window.partitionBy("service_year").orderBy(F.col("charges").desc(), F.col("billing_id").asc())
    )
    return (
        agg.withColumn("charge_rank", rank.cast("int"))
        .where(F.col("charge_rank") <= F.lit(top_n))
        .select("service_year", "charge_rank", "billing_id", "charges")
    )


def charges_by_referral_source(charges: DataFrame) -> DataFrame:
    return charges.groupBy("ref_party_id", "referral_source").agg(
        *_sums("charges"),
        *_count_sums("patient_count", "patient_visit_count"),
        *_sums("total_net_revenue"),
    )


def ledger_by_patient_type(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("row_type", "patient_type", "patient_type_description").agg(
        *_sums("charges", "total_write_off", "total_balance_due", "gross_revenue", "refund")
    )


def daily_ledger_totals(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("actual_date", "row_type").agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        *_sums("charges", "allowed_amount", "total_write_off", "total_net_revenue", "gross_revenue", "refund", "rmp"),
    )


def ledger_reconciliation(charges: DataFrame, receipt_side: DataFrame, receipts: DataFrame) -> DataFrame:
    """Three checks that hold on any input: receipt money is all in the ledger, and the
    AR buckets add up to the balances they split.

    Each side contributes (check, ledger part, source part) rows; one small
    aggregate lines them up, so no join of the totals is needed.
    """
    zero = F.lit(0).cast(MONEY_SUM)
    none = F.lit(None).cast(MONEY_SUM)

    def part(df: DataFrame, name: str, ledger: Column | None, source: Column | None) -> DataFrame:
        return df.select(
            F.lit(name).alias("check_name"),
            (money(ledger) if ledger is not None else none).alias("ledger_part"),
            (money(source) if source is not None else none).alias("source_part"),
        )

    aged = charges.where(F.col("actual_date").isNotNull() & F.col("total_balance_due").isNotNull())
    buckets = F.col("ar_30") + F.col("ar_30_60") + F.col("ar_60_90") + F.col("ar_90")
    parts = (
        part(receipt_side, "gross_revenue", F.col("gross_revenue"), None)
        .unionByName(part(receipts, "gross_revenue", None, F.col("amount")))
        .unionByName(part(receipt_side, "refund", F.col("refund"), None))
        .unionByName(part(receipts, "refund", None, F.col("refund_amount")))
        .unionByName(part(aged, "ar_buckets", buckets, F.col("total_balance_due")))
    )
    names = parts.sparkSession.createDataFrame(
        [("gross_revenue",), ("refund",), ("ar_buckets",)], "check_name string"
    ).select("check_name", none.alias("ledger_part"), none.alias("source_part"))
    totals = parts.unionByName(names).groupBy("check_name").agg(
        F.coalesce(money_sum(F.col("ledger_part")), zero).alias("ledger_value"),
        F.coalesce(money_sum(F.col("source_part")), zero).alias("source_value"),
    )
    return totals.withColumn("holds", F.col("ledger_value") == F.col("source_value"))


def office_daily_receipts(src: Sources, receipts: DataFrame | None = None) -> DataFrame:
    """Money received and refunded per office and day, straight from the receipts."""
    r = src["receipts"] if receipts is None else receipts
    members = with_receipt_members(r.select("office_id", "doctor_id", "receipt_date", "amount", "refund_amount"), src)
    return office_daily_totals(members)


def office_daily_totals(rows: DataFrame) -> DataFrame:
    """Sums rows that already carry the office members; also merges partial totals."""
    return rows.groupBy("office_id", "office_code", "office", "receipt_date").agg(
        money_sum(F.col("amount")).alias("gross_revenue"),
        money_sum(F.col("refund_amount")).alias("refund"),
        F.count(F.lit(1)).alias("receipt_rows"),
    )


def approx_distinct_patients_by_office_month(src: Sources, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct patients per office and service month.

    A HyperLogLog sketch (lg_config_k = 14: about 0.8% relative standard
    error) is built per partition and merged, so a very busy office and month
    is never counted in one task.  Small groups stay in the sketch's exact
    list mode, so their counts are not distorted by register collisions.
    """
    h = src["bill_headers"].select("office_id", month_start("service_from").alias("service_month"), "patient_id")
    sketch = F.hll_sketch_agg(F.col("patient_id"), lg_config_k)
    return h.groupBy("office_id", "service_month").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("distinct_patients")
    )


def approx_charge_quantiles_by_procedure(src: Sources, accuracy: int = 10000) -> DataFrame:
    """Exact line counts and approximate median and 90th percentile of line charges per code.

    percentile_approx keeps a mergeable quantile summary per group, so the
    hot office-visit code is summarised piecewise before the final merge.
    """
    lines = src["bill_lines"].where(F.col("billing_id").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return lines.groupBy("billing_id").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q")).select(
        "billing_id",
        "n_lines",
        F.col("_q")[0].alias("median_amount"),
        F.col("_q")[1].alias("p90_amount"),
    )


def entry_lag_by_office(src: Sources, late_after_days: int = 30, accuracy: int = 10000) -> DataFrame:
    """How long after the service each office enters its bills.

    lag_days is the calendar days from service_from to the entry date of the
    header; bills without a service date are counted but have no lag.
    """
    h = src["bill_headers"].select(
        "office_id", F.datediff(F.to_date("created_date"), F.col("service_from")).alias("lag_days")
    )
    return h.groupBy("office_id").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum(F.when(F.col("lag_days") > F.lit(late_after_days), 1).otherwise(0)).cast("bigint").alias("late_bills"),
        F.percentile_approx("lag_days", 0.5, accuracy).alias("median_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
    )


def days_in_ar_by_office(charges: DataFrame, as_of: Column, window_days: int = 90) -> DataFrame:
    """Days in accounts receivable per office: balance due over average daily charges.

    Average daily charges are the charges with a service date in the
    `window_days` before as_of, divided by `window_days`; null when there
    were none.
    """
    recent = (F.col("actual_date") > F.date_sub(as_of, window_days)) & (F.col("actual_date") <= as_of)
    agg = charges.groupBy("office_id", "office").agg(
        money_sum(F.col("total_balance_due")).alias("total_balance_due"),
        money_sum(F.when(recent, F.col("charges"))).alias("recent_charges"),
    )
    daily = F.col("recent_charges").cast("double") / F.lit(float(window_days))
    return agg.withColumn("days_in_ar", F.when(daily > 0, F.col("total_balance_due").cast("double") / daily))


def patient_statements(charges: DataFrame, patients: DataFrame) -> DataFrame:
    """One statement per patient who owes money, with every open service.

    Services are summed before a patient's rows meet, so a statement gathers
    only what it prints.
    """
    service = ["patient_id", "bill_no", "actual_date", "billing_id", "cpt_descr"]
    billed, adjusted = F.sum("charges"), F.sum("adjustment_plus")
    services = charges.groupBy(*service).agg(
        money(F.coalesce(billed + adjusted, billed, adjusted)).alias("charges"),
        money_sum(F.col("total_write_off")).alias("write_off"),
        money_sum(F.col("ins_net_revenue")).alias("ins_paid"),
        money_sum(F.col("pat_net_revenue")).alias("pat_paid"),
        money_sum(F.col("pat_balance_due")).alias("balance"),
        money_sum(F.col("open_credit")).alias("credit"),
    )
    by_date = F.struct("actual_date", "bill_no", "billing_id", "cpt_descr", "charges", "write_off", "ins_paid", "pat_paid", "balance")
    printed = ("bill_no", "actual_date", "billing_id", "cpt_descr", "charges", "write_off", "ins_paid", "pat_paid", "balance")
    statements = services.groupBy("patient_id").agg(
        money_sum(F.col("balance")).alias("amount_due"),
        money_sum(F.col("credit")).alias("open_credit"),
        F.sort_array(F.collect_list(F.when(F.col("balance") > 0, by_date))).alias("items"),
    )
    names = patients.groupBy(F.col("id").alias("patient_id")).agg(F.min(F.struct("patient_no", "lastname", "firstname")).alias("p"))
    return statements.where("amount_due > 0").join(names, "patient_id", "left").select(
        "patient_id",
        F.col("p.patient_no").alias("patient_no"),
        display_name("p.lastname", "p.firstname").alias("patient"),
        "amount_due",
        "open_credit",
        F.transform("items", lambda i: F.struct(*[i[c].alias(c) for c in printed])).alias("items"),
    )


def month_close_restatement(charges: DataFrame, receipts: DataFrame) -> DataFrame:
    """Charges and receipts of each month as known at its end, and as known now."""

    def known(month_of: str, amount: str, *entered: str) -> tuple[Column, Column]:
        in_time = F.lit(True)
        for day in entered:
            in_time = in_time & (F.to_date(day) <= F.last_day(month_of))
        return F.when(in_time, F.col(amount)), F.col(amount)

    months = None
    for rows, kind, day, amount, entered in (
        (charges, "charges", "actual_date", "charges", ("billheader_created_date", "billdetail_created_date")),
        (receipts, "receipts", "receipt_date", "amount", ("loaded_at",)),
    ):
        at_close, now = known(day, amount, *entered)
        part = rows.where(F.col(day).isNotNull()).groupBy(month_start(day).alias("month")).agg(
            money_sum(at_close).alias(f"{kind}_at_close"), money_sum(now).alias(f"{kind}_now")
        )
        months = part if months is None else months.unionByName(part, allowMissingColumns=True)
    sums = ("charges_at_close", "charges_now", "receipts_at_close", "receipts_now")
    totals = months.groupBy("month").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in sums])
    return totals.select(
        "month",
        "charges_at_close", "charges_now", money(F.col("charges_now") - F.col("charges_at_close")).alias("charges_change"),
        "receipts_at_close", "receipts_now", money(F.col("receipts_now") - F.col("receipts_at_close")).alias("receipts_change"),
    )
