"""Money still to come: when lines get paid and how likely, what was owed at each month end, what unapplied money settles, who underpays."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.functions import PATIENT_LINE, money, money_sum
from claimbook.operators import billing, charges
from claimbook.operators.numbering import total_before
from claimbook.plans.claims import PAYER_LINE, first_payment_dates, latest_answers, payments, service_dates
from claimbook.sources import MONEY_SUM, Sources, stored

BILL_LINE = ["tran_id", "sr_id"]
#: Money on one stretch of a patient's account; receipts and balances meet only within a stretch.
STRETCH = 1000
#: Days within which an open line's payment is foretold, and how many earlier periods of that length teach it.
CHANCE_DAYS, PAST_PERIODS = 90, 4
#: Open lines that a group needs before its own share weighs as much as that of the wider group.
PRIOR_LINES = 20.0


def time_to_payment_curve(src: Sources, as_of: _dt.date | str = "2024-12-31") -> DataFrame:
    """Share of payer lines still unpaid after each number of days (Kaplan-Meier).

    A line without a payment until `as_of` counts as unpaid for as long as it
    was watched, instead of being left out or taken as never paid.
    """
    day = F.lit(as_of).cast("date")
    lines = src["payer_lines"].select(*PAYER_LINE).distinct().join(service_dates(src), BILL_LINE).where(F.col("served") <= day)
    lines = lines.join(first_payment_dates(src).where(F.col("first_payment") <= day), PAYER_LINE, "left")
    watched = F.greatest(F.datediff(F.coalesce("first_payment", day), "served"), F.lit(0))
    payer = F.when(F.col("line_id") == PATIENT_LINE, F.lit("patient")).otherwise(F.lit("insurer"))
    by_days = lines.groupBy(payer.alias("payer"), watched.alias("days")).agg(F.count("*").alias("lines"), F.count("first_payment").alias("paid_lines"))
    longer = Window.partitionBy("payer").orderBy(F.desc("days"))
    shorter = Window.partitionBy("payer").orderBy("days")
    paid = by_days.withColumn("at_risk", F.sum("lines").over(longer)).where("paid_lines > 0")
    unpaid = F.product(1 - F.col("paid_lines") / F.col("at_risk")).over(shorter)
    return paid.select("payer", "days", "at_risk", "paid_lines", unpaid.alias("unpaid_share"))


def payment_chances(src: Sources, cutoff: _dt.date | str = "2024-01-01") -> DataFrame:
    """How likely each payer line still unpaid at `cutoff` was to be paid within 90 days, judged by what was known then.

    The lines are watched over the four 90-day periods before `cutoff`: what
    share of the lines open at a period's start was paid during it, by payer,
    age and the insurer's first answer so far.  Small groups are drawn to all
    lines of that payer and age.  Ages lie on a scale that is fine for new lines
    and ends at two years, so the learned table stays small.
    """
    day = F.lit(cutoff).cast("date")
    answers = src["claim_responses"].where("response_date IS NOT NULL").groupBy(*PAYER_LINE)
    answers = answers.agg(F.min(F.struct("response_date", "response_id", "paid_amt")).alias("answer"))
    lines = src["payer_lines"].select(*PAYER_LINE).distinct().join(service_dates(src), BILL_LINE).where(F.col("served") < day)
    lines = lines.join(first_payment_dates(src), PAYER_LINE, "left").join(answers, PAYER_LINE, "left")
    lines = stored(lines, "watched-lines")  # learned from and rated below

    def open_lines(start: Column) -> DataFrame:
        """Lines unpaid at each start of a period, with what was known of them on that day."""
        watched = lines.withColumn("start", start).where("served < start AND (first_payment IS NULL OR first_payment >= start)")
        weeks = F.least(F.datediff("start", "served"), F.lit(730)) / 7
        answered = F.when(F.col("answer.response_date") < F.col("start"), F.coalesce(F.col("answer.paid_amt") > 0, F.lit(False)).cast("string"))
        return watched.select(
            *PAYER_LINE,
            F.coalesce(F.datediff("first_payment", "start") < CHANCE_DAYS, F.lit(False)).alias("paid"),
            (F.col("line_id") == PATIENT_LINE).alias("patient"),
            F.floor(4 * F.log2(1 + weeks)).alias("age"),
            F.coalesce(answered, F.lit("none")).alias("answered"),
        )

    def share(paid: Column, n: Column, wider: Column) -> Column:
        return (paid + PRIOR_LINES * wider) / (n + PRIOR_LINES)

    past = open_lines(F.explode(F.array(*[F.date_sub(day, CHANCE_DAYS * k) for k in range(1, PAST_PERIODS + 1)])))
    overall = past.agg((F.count_if("paid") + 1) / (F.count("*") + 2)).scalar()
    groups = past.groupBy("patient", "age", "answered").agg(F.count_if("paid").alias("n_paid"), F.count("*").alias("n"))
    ages = groups.groupBy("patient", "age").agg(
        F.sum("n_paid").alias("n_paid"), F.sum("n").alias("n"), F.collect_list(F.struct("answered", "n_paid", "n")).alias("groups")
    ).withColumn("usual", share(F.col("n_paid"), F.col("n"), overall))
    by_answer = F.transform("groups", lambda g: F.struct(g.answered, share(g.n_paid, g.n, F.col("usual"))))
    ages = ages.select("patient", "age", "usual", F.map_from_entries(by_answer).alias("by_answer"))
    rated = open_lines(day).join(ages, ["patient", "age"], "left").withColumn("overall", overall)
    return rated.select(*PAYER_LINE, "paid", F.coalesce(F.col("by_answer")[F.col("answered")], "usual", "overall").alias("chance"))


def balance_by_month_end(src: Sources, first: _dt.date | str = "2019-01-31", last: _dt.date | str = "2024-12-31") -> DataFrame:
    """What each office was owed at every month end from `first` to `last`: charges less write-offs and payments so far."""
    bills = src["bill_headers"].select("tran_id", "office_id").distinct()
    lines = src["bill_lines"].groupBy(*BILL_LINE).agg(F.min(F.struct("created_date", "amount")).alias("line"))
    lines = lines.select(*BILL_LINE, F.to_date("line.created_date").alias("day"), F.col("line.amount").alias("amount"))
    refused = src["payer_lines"].groupBy(*PAYER_LINE).agg(F.min("adjusted_amt").alias("amount")).join(lines.drop("amount"), BILL_LINE)
    allocation = ["tran_id", "srv_tran_id", "srv_sr_id", "line_id"]
    posted = src["allocation_postings"].where("posted_date IS NOT NULL").groupBy(*allocation).agg(F.min("posted_date").alias("day"))
    paid = src["receipt_allocations"].join(payments(src), "tran_id", "left_semi").join(posted, allocation)
    received = F.coalesce("amount", F.lit(0)) - F.coalesce("refund_amount", F.lit(0))

    kinds = ("charges", "write_offs", "payments")
    moved = None
    for kind, rows in zip(kinds, (lines, refused, paid.select(F.col("srv_tran_id").alias("tran_id"), "day", received.alias("amount")))):
        part = rows.select("tran_id", F.last_day("day").alias("month_end"), *[money(F.col("amount") if k == kind else F.lit(None)).alias(k) for k in kinds])
        moved = part if moved is None else moved.unionByName(part)
    moved = moved.join(bills, "tran_id").groupBy("office_id", "month_end").agg(*[F.sum(k).alias(k) for k in kinds])
    months = F.sequence(F.trunc(F.lit(first).cast("date"), "month"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    calendar = bills.select("office_id").distinct().select("office_id", F.explode(months).alias("month")).select("office_id", F.last_day("month").alias("month_end"))
    filled = moved.unionByName(calendar, allowMissingColumns=True).groupBy("office_id", "month_end").agg(*[money(F.coalesce(F.sum(k), F.lit(0))).alias(k) for k in kinds])
    so_far = F.sum(F.col("charges") - F.col("write_offs") - F.col("payments")).over(Window.partitionBy("office_id").orderBy("month_end"))
    shown = F.col("month_end").between(F.lit(first).cast("date"), F.last_day(F.lit(last).cast("date")))
    return filled.withColumn("balance", money(so_far)).where(shown).select("office_id", "month_end", *kinds, "balance")


def unapplied_cash_matching(src: Sources) -> DataFrame:
    """Which open balances a patient's unapplied money would settle, oldest first on both sides.

    Receipts and balances are laid end to end along the patient's account; where
    a receipt's stretch of money overlaps a balance's, it settles that much of it.
    """
    fields = ("patient_id", "paid_by", "payment_type", "receipt_date", "unapply_amount")
    known = src.as_exported("receipts").distinct().where("receipt_id IS NOT NULL").groupBy("receipt_id")
    known = known.agg(F.count("*").alias("rows"), F.min(F.struct(*fields)).alias("receipt")).where("rows = 1").select("receipt_id", "receipt.*")
    cash = known.where("unapply_amount > 0 AND paid_by = 'P' AND coalesce(payment_type, '') <> 'A' AND patient_id IS NOT NULL")
    cash = total_before(cash, "patient_id", "receipt_date", ["receipt_id"], "unapply_amount", "cash_from")
    cash = cash.select("patient_id", "receipt_id", "cash_from", (F.col("cash_from") + F.col("unapply_amount")).alias("cash_to"))

    pending = src["bill_lines"].where("is_pending = 1 AND pat_balance > 0").select(*BILL_LINE).distinct()
    owed = charges.open_aging_balance(src).where(F.col("line_id") == PATIENT_LINE).join(src["payer_lines"].select(*PAYER_LINE), PAYER_LINE, "left_semi")
    bills = src["bill_headers"].where("patient_id IS NOT NULL").select("tran_id", "patient_id")
    owed = owed.join(pending, BILL_LINE).join(bills, "tran_id").join(service_dates(src), BILL_LINE, "left")
    owed = total_before(owed, "patient_id", "served", BILL_LINE, "balance", "owed_from")
    owed = owed.select("patient_id", *BILL_LINE, "owed_from", (F.col("owed_from") + F.col("balance")).alias("owed_to"))

    def stretches(rows: DataFrame, start: str, end: str) -> DataFrame:
        covered = F.sequence(*[F.floor(c / STRETCH).cast("bigint") for c in (F.col(start), F.col(end) - F.lit("0.01").cast("decimal(3,2)"))])
        return rows.withColumn("stretch", F.explode(covered))

    start, end = F.greatest("cash_from", "owed_from"), F.least("cash_to", "owed_to")
    met = stretches(cash, "cash_from", "cash_to").join(stretches(owed, "owed_from", "owed_to"), ["patient_id", "stretch"])
    met = met.where((start < end) & (F.floor(start / STRETCH) == F.col("stretch")))  # an overlap counts where it begins
    return met.select("patient_id", "receipt_id", *BILL_LINE, (end - start).cast(MONEY_SUM).alias("applied_amount"))


def underpaid_claims(src: Sources) -> DataFrame:
    """Bill lines whose first insurer allowed less than the fee schedule grants, with the shortfall."""
    first = src["bill_lines"].select(*BILL_LINE, F.col("ins_min_line_id").alias("line_id")).distinct()
    plans = src["payer_lines"].where(F.col("line_id") != PATIENT_LINE).groupBy(*PAYER_LINE).agg(F.min("insurance_id").alias("insurance_id"))
    allowed = latest_answers(src).where("NOT denied").select(*PAYER_LINE, "billed_amt", money(F.col("billed_amt") - F.col("adjusted_amt")).alias("insurer_allowed"))
    fees = billing.fee_lookup(src).groupBy(*BILL_LINE).agg(F.min("allowed_amt").alias("fee")).where("fee IS NOT NULL")
    claims = plans.join(first, PAYER_LINE).join(allowed.where("insurer_allowed IS NOT NULL"), PAYER_LINE).join(fees, BILL_LINE)
    claims = claims.withColumn("contract_allowed", money(F.least("fee", "billed_amt")))
    claims = claims.withColumn("shortfall", money(F.col("contract_allowed") - F.col("insurer_allowed"))).where("shortfall > 0")
    return claims.select(*PAYER_LINE, "insurance_id", "contract_allowed", "insurer_allowed", "shortfall")
