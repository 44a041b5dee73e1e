"""Insurance claims: refusals, payment delays, denial risk, and money to return.

Insurer payer lines are labelled with their carrier through the small code
sets; answers and payments are reduced to one row per payer line before they
meet them, so copied exports and repeated answers never multiply a line.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions import PATIENT_LINE, PATIENT_RESPONSIBLE, money, money_sum, ratio
from claimbook.sources import MONEY, Sources, stored

PAYER_LINE = ["tran_id", "sr_id", "line_id"]
#: Answers that a plan or code needs before its own denial rate weighs as much as the overall one.
PRIOR_ANSWERS = 20.0


def carrier_lines(src: Sources) -> DataFrame:
    """Insurer payer lines with carrier_id and insurance_carrier, each distinct pair once.

    A plan without a known carrier, and a line without a known plan, fall under
    'Patient Responsible', as on the charge side of the ledger.
    """
    plans = src.plans().select(F.col("srno").alias("insurance_id"), F.col("parent_srno").alias("_carrier"))
    carriers = src.carriers().select(F.col("srno").alias("_srno"), F.col("name").alias("_name"))
    labels = plans.join(carriers, F.col("_carrier") == F.col("_srno"), "left").drop("_carrier").distinct()
    lines = src["payer_lines"].where(F.col("line_id") != PATIENT_LINE).select(*PAYER_LINE, "insurance_id")
    return lines.join(labels, "insurance_id", "left").select(
        *PAYER_LINE,
        F.coalesce("_srno", F.lit(0)).cast("bigint").alias("carrier_id"),
        F.coalesce("_name", F.lit(PATIENT_RESPONSIBLE)).alias("insurance_carrier"),
    ).distinct()


def refused(billed: Column, adjusted: Column) -> Column:
    """Whether an answer refuses the whole claim; an unknown amount is no refusal."""
    return F.coalesce((billed > 0) & (adjusted >= billed), F.lit(False))


def latest_answers(src: Sources) -> DataFrame:
    """The last answer to each payer line's claim, and whether it refuses the claim."""
    latest = F.max(F.struct("response_date", "response_id", "billed_amt", "adjusted_amt"))  # a null date is earliest
    answers = src["claim_responses"].groupBy(*PAYER_LINE).agg(latest.alias("answer")).select(*PAYER_LINE, "answer.*")
    return answers.withColumn("denied", refused(F.col("billed_amt"), F.col("adjusted_amt")))


def denial_rate_by_carrier(src: Sources) -> DataFrame:
    """How many insurer payer lines each carrier answered, and refused in its latest answer."""
    counts = carrier_lines(src).join(latest_answers(src), PAYER_LINE, "left").groupBy("carrier_id", "insurance_carrier").agg(
        F.count("*").alias("payer_line_count"), F.count("denied").alias("answered_lines"), F.count_if("denied").alias("denied_lines")
    )
    return counts.withColumn("denial_rate", ratio(F.col("denied_lines"), F.col("answered_lines")))


def payments(src: Sources) -> DataFrame:
    """Ids of receipts that are payments; one of unknown type is none."""
    return src["receipts"].where("payment_type <> 'A'").select(F.col("receipt_id").alias("tran_id")).distinct()


def first_payment_dates(src: Sources) -> DataFrame:
    """The day on which each payer line's first payment was posted."""
    allocation = ["tran_id", "srv_tran_id", "srv_sr_id", "line_id"]
    posted = src["allocation_postings"].where("posted_date IS NOT NULL")
    posted = posted.join(src["receipt_allocations"].select(*allocation), allocation, "left_semi").join(payments(src), "tran_id", "left_semi")
    by_line = posted.groupBy(F.col("srv_tran_id").alias("tran_id"), F.col("srv_sr_id").alias("sr_id"), "line_id")
    return by_line.agg(F.min("posted_date").alias("first_payment"))


def service_dates(src: Sources) -> DataFrame:
    """(tran_id, sr_id, served): the shown service date of each bill line that has one."""
    headers = src["bill_headers"].select("tran_id", "service_from")
    on_line = F.col("form_flag").eqNullSafe("U")
    served = src["bill_lines"].select("tran_id", "sr_id", "form_flag", "service_date").join(headers, "tran_id", "left")
    served = served.select("tran_id", "sr_id", F.when(on_line, F.col("service_date")).otherwise(F.col("service_from")).alias("served"))
    return served.where("served IS NOT NULL").distinct()


def payment_lag_by_carrier(src: Sources) -> DataFrame:
    """Days from service to the first payment of insurer payer lines; negative when paid in advance."""
    paid = carrier_lines(src).join(first_payment_dates(src), PAYER_LINE)
    lags = paid.join(service_dates(src), ["tran_id", "sr_id"])
    lags = lags.withColumn("lag", F.datediff("first_payment", "served"))
    return lags.groupBy("carrier_id", "insurance_carrier").agg(
        F.count("lag").alias("paid_lines"), F.avg("lag").alias("avg_days"), F.median("lag").alias("median_days")
    )


def credit_balances(src: Sources) -> DataFrame:
    """Bills on which more was paid and written off than charged."""
    amount = F.coalesce("amount", F.lit(0).cast(MONEY)) - F.coalesce("refund_amount", F.lit(0).cast(MONEY))
    patient = F.coalesce(F.col("line_id") == PATIENT_LINE, F.lit(False))
    charges = src["bill_lines"].select("tran_id", "sr_id", "amount").distinct().groupBy("tran_id").agg(money_sum(F.col("amount")).alias("charges"))
    written_off = src["payer_lines"].select(*PAYER_LINE, "adjusted_amt").distinct().groupBy("tran_id")
    written_off = written_off.agg(money_sum(F.col("adjusted_amt")).alias("written_off"))
    paid = src["receipt_allocations"].join(payments(src), "tran_id", "left_semi").groupBy(F.col("srv_tran_id").alias("tran_id")).agg(
        money_sum(F.when(patient, amount)).alias("pat_paid"), money_sum(F.when(~patient, amount)).alias("ins_paid")
    )
    bills = src["bill_headers"].select("tran_id", "patient_id").distinct()
    for part in (charges, written_off, paid):
        bills = bills.join(part, "tran_id", "left")
    bills = bills.fillna(0, ["charges", "written_off", "pat_paid", "ins_paid"])
    credit = F.col("pat_paid") + F.col("ins_paid") + F.col("written_off") - F.col("charges")
    return bills.withColumn("credit", money(credit)).where("credit > 0")


RISK_FACTORS = ("insurance_id", "line_id", "billing_id", "form_flag")


def denial_risk(src: Sources, cutoff: _dt.date | str = "2024-01-01") -> DataFrame:
    """How likely each payer line first answered since `cutoff` was to be refused, judged by earlier answers alone.

    The plan, the payer's place, the procedure and the form each move the
    overall odds by how their own refusal rate differs from it; rates of rarely
    answered plans and codes are drawn to the overall one.  These factors are
    code sets, so the learned table is small.
    """
    day = F.lit(cutoff).cast("date")
    answers = src["claim_responses"].where("response_date IS NOT NULL").groupBy(*PAYER_LINE)
    answers = answers.agg(F.min(F.struct("response_date", "response_id", "billed_amt", "adjusted_amt")).alias("answer"))
    payers = src["payer_lines"].where(F.col("line_id") != PATIENT_LINE).groupBy(*PAYER_LINE).agg(F.min("insurance_id").alias("insurance_id"))
    forms = src["bill_lines"].groupBy("tran_id", "sr_id").agg(F.min(F.struct("billing_id", "form_flag")).alias("form"))
    lines = payers.join(answers, PAYER_LINE).join(forms, ["tran_id", "sr_id"], "left").select(
        *PAYER_LINE,
        F.col("answer.response_date").alias("answered"),
        refused(F.col("answer.billed_amt"), F.col("answer.adjusted_amt")).alias("denied"),
        F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("insurance_id", "line_id", "form.billing_id", "form.form_flag")]).alias("values"),
    )
    lines = stored(lines, "answered-lines")  # learned from and rated below
    past = lines.where(F.col("answered") < day)
    overall = past.agg((F.count_if("denied") + 1) / (F.count("*") + 2)).scalar()

    def log_odds(rate: Column) -> Column:
        return F.log(rate / (1 - rate))

    rates = past.select("denied", F.posexplode("values").alias("factor", "value")).groupBy("factor", "value")
    rates = rates.agg(F.count_if("denied").alias("n_denied"), F.count("*").alias("n")).withColumn("overall", overall)
    own = (F.col("n_denied") + PRIOR_ANSWERS * F.col("overall")) / (F.col("n") + PRIOR_ANSWERS)
    shifts = rates.select("factor", "value", (log_odds(own) - log_odds(F.col("overall"))).alias("shift"))

    rated = lines.where(F.col("answered") >= day).withColumn("odds", log_odds(overall))
    for i, name in enumerate(RISK_FACTORS):
        of_factor = shifts.where(F.col("factor") == i).select(F.col("value").alias(f"_{name}"), F.col("shift").alias("_shift"))
        rated = rated.join(of_factor, F.col("values")[i] == F.col(f"_{name}"), "left")
        rated = rated.withColumn("odds", F.col("odds") + F.coalesce("_shift", F.lit(0.0))).drop("_shift", f"_{name}")
    return rated.select(*PAYER_LINE, "denied", (1 / (1 + F.exp(-F.col("odds")))).alias("risk"))
