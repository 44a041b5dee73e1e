"""Receipt side of the ledger: payments and adjustments per date, office, payer and patient.

Allocations are summed per receipt before the join, so a receipt with many
allocations adds one row.  Offices, staff, plans and carriers are fixed-size
code sets (broadcast after Spark's size check); the patient is joined only
for receipts the patient paid, with that test inside the join condition so
every receipt is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions import ALL, ALL_CARRIERS, ALL_PLANS, PATIENT_PAID, display_name, money_sum
from claimbook.operators.dimensions import primary_patient
from claimbook.operators.joins import joinable
from claimbook.operators.layout import GROUPED_BY, KEY_COLUMNS
from claimbook.sources import MONEY, Sources


def staged_receipts(src: Sources) -> DataFrame:
    """Every receipt row and column as exported, repeats and null ids included."""
    return src.as_exported("receipts")


def receipt_allocation_totals(src: Sources) -> DataFrame:
    """Per receipt id: the allocated amount and its overpaid part (op_type = 1)."""
    a = src["receipt_allocations"]
    overpaid = F.when(
        F.col("op_type") == F.lit(1),
        F.coalesce(F.col("amount"), F.lit(0).cast(MONEY)) - F.coalesce(F.col("refund_amount"), F.lit(0).cast(MONEY)),
    ).otherwise(F.lit(0).cast(MONEY))
    return a.groupBy("tran_id").agg(
        money_sum(F.col("amount")).alias("amount"),
        money_sum(overpaid).alias("over_paid"),
    )


def with_allocation_totals(receipts: DataFrame, src: Sources) -> DataFrame:
    totals = receipt_allocation_totals(src).select(
        F.col("tran_id").alias("_alloc_receipt"),
        F.col("amount").alias("alloc_amount"),
        F.col("over_paid").alias("alloc_over_paid"),
    )
    # Receipts without an id match nothing: a second key says so, and a hash spreads them over all tasks.
    totals = joinable(totals, "_alloc_receipt").withColumn("_has_id", F.lit(True))
    keyed = receipts.withColumns(
        {
            "_join_id": F.coalesce(F.col("receipt_id"), F.xxhash64("loaded_at", "patient_id", "amount")),
            "_join_has_id": F.col("receipt_id").isNotNull(),
        }
    )
    met = (F.col("_join_id") == F.col("_alloc_receipt")) & (F.col("_join_has_id") == F.col("_has_id"))
    return keyed.join(totals, met, "left").drop("_alloc_receipt", "_has_id", "_join_id", "_join_has_id")


def plan_key() -> Column:
    """Plan id a receipt names: its insurance_id for one plan ('I' and 'P'), else 0."""
    insurer = F.col("paid_by") == F.lit("I")
    return F.when(insurer & (F.col("ins_type") == F.lit("P")), F.col("insurance_id")).otherwise(
        F.lit(0).cast("bigint")
    )


def carrier_key() -> Column:
    """Carrier id a receipt names; for one plan it is the plan's carrier (null without plan row)."""
    t = F.col("ins_type")
    by_type = (
        F.when(t == F.lit("A"), F.lit(0).cast("bigint"))
        .when(t == F.lit("C"), F.col("insurance_carrier_id"))
        .when(t == F.lit("P"), F.col("_plan_parent"))
        .otherwise(F.lit(0).cast("bigint"))
    )
    return F.when(F.col("paid_by") == F.lit("I"), by_type).otherwise(F.lit(0).cast("bigint"))


def with_receipt_payers(receipts: DataFrame, src: Sources) -> DataFrame:
    """Plan and carrier rows found through the computed keys; the carrier key needs the plan row."""
    plans = src.plans().select(
        F.col("srno").alias("_plan_srno"), F.col("name").alias("plan_name"), F.col("parent_srno").alias("_plan_parent")
    )
    carriers = src.carriers().select(F.col("srno").alias("_carrier_srno"), F.col("name").alias("carrier_name"))
    df = receipts.withColumn("plan_key", plan_key())
    df = df.join(plans, df["plan_key"] == plans["_plan_srno"], "left").withColumn("carrier_key", carrier_key())
    return df.join(carriers, df["carrier_key"] == carriers["_carrier_srno"], "left").drop(
        "_plan_srno", "_carrier_srno", "_plan_parent"
    )


def receipt_payer_label_columns() -> dict[str, Column]:
    patient_paid = F.col("paid_by") == F.lit("P")
    return {
        "carrier_id": F.col("carrier_key"),
        "insurance_carrier": F.when(patient_paid, F.lit(PATIENT_PAID)).otherwise(
            F.coalesce(F.col("carrier_name"), F.lit(ALL_CARRIERS))
        ),
        "plan_id": F.col("plan_key"),
        "insurance_plan": F.when(patient_paid, F.lit(PATIENT_PAID)).otherwise(
            F.coalesce(F.col("plan_name"), F.lit(ALL_PLANS))
        ),
    }


def with_receipt_members(receipts: DataFrame, src: Sources) -> DataFrame:
    """Office and doctor of a receipt; unknown ones become id 0 and 'All'."""
    offices = src.offices().select(
        F.col("srno").alias("_office_srno"), F.col("code").alias("_office_code"), F.col("name").alias("_office_name")
    )
    doctors = src.employees().select(
        F.col("srno").alias("_doctor_srno"), display_name("name", "first_name").alias("_doctor_name")
    )
    df = receipts.join(offices, receipts["office_id"] == offices["_office_srno"], "left")
    df = df.join(doctors, df["doctor_id"] == doctors["_doctor_srno"], "left")
    known_doctor = F.col("_doctor_srno").isNotNull()
    provider = F.when(known_doctor, F.col("_doctor_name")).otherwise(F.lit(ALL))
    return df.withColumns(
        {
            "perf_doctor_id": F.col("doctor_id"),
            "office_id": F.coalesce(F.col("_office_srno"), F.lit(0).cast("bigint")),
            "office_code": F.coalesce(F.col("_office_code"), F.lit(ALL)),
            "office": F.coalesce(F.col("_office_name"), F.lit(ALL)),
            "doctor_id": F.coalesce(F.col("_doctor_srno"), F.lit(0).cast("bigint")),
            "provider": provider,
            "performing_provider": provider,
        }
    ).drop("_office_srno", "_office_code", "_office_name", "_doctor_srno", "_doctor_name")


PATIENT_COLUMNS = ("patient_id", "ref_party_id", "referral_source", "patient_type", "patient_type_description")


def with_receipt_patient(receipts: DataFrame, src: Sources) -> DataFrame:
    """Primary patient columns, only for receipts paid by the patient ('P' exactly).

    Only those receipts (with a patient id) are shuffled to meet the
    patients; every other receipt gets null patient columns without moving,
    so insurer receipts and receipts without a patient never crowd the
    patient join.
    """
    pp = primary_patient(src).select(
        F.col("patient_id").alias("_pp_patient_id"),
        F.col("ref_party_id"),
        F.col("referral_source"),
        F.col("patient_type"),
        F.col("patient_type_description"),
    )
    pp = joinable(pp, "_pp_patient_id")
    r = receipts.withColumnRenamed("patient_id", "receipt_patient_id")
    by_patient = F.coalesce(
        (F.col("paid_by") == F.lit("P")) & F.col("receipt_patient_id").isNotNull(), F.lit(False)
    )
    joined = (
        r.where(by_patient)
        .join(pp, F.col("receipt_patient_id") == pp["_pp_patient_id"], "left")
        .withColumnRenamed("_pp_patient_id", "patient_id")
    )
    types = {f.name: f.dataType for f in pp.schema.fields}
    types["patient_id"] = types.pop("_pp_patient_id")
    others = r.where(~by_patient).withColumns({c: F.lit(None).cast(types[c]) for c in PATIENT_COLUMNS})
    return joined.unionByName(others)


def receipt_measure_columns() -> dict[str, Column]:
    """Row values of a receipt: 'A' exactly marks an adjustment; a null payment_type is a payment."""
    adjustment = F.col("payment_type") == F.lit("A")
    zero = F.lit(0).cast(MONEY)
    unapplied_less_refund = F.coalesce(F.col("unapply_amount"), zero) - F.coalesce(F.col("refund_amount"), zero)
    return {
        "v_over_paid": F.when(adjustment, zero).otherwise(F.col("alloc_over_paid")),
        "v_rmp": F.when(adjustment, zero).otherwise(
            F.when(F.col("paid_by") == F.lit("I"), F.col("unapply_amount")).otherwise(zero)
        ),
        "v_adjustment_negative": F.when(adjustment, unapplied_less_refund + F.col("alloc_amount")).otherwise(zero),
    }


def receipt_rows(src: Sources, receipts: DataFrame | None = None) -> DataFrame:
    """Each receipt with allocation totals, members, payer labels, patient and row values."""
    r = src["receipts"] if receipts is None else receipts
    r = with_receipt_patient(r, src)
    r = with_allocation_totals(r, src)
    r = with_receipt_members(r, src)
    r = with_receipt_payers(r, src)
    return r.withColumns({**receipt_payer_label_columns(), **receipt_measure_columns()})


def receipt_measure_sums() -> list[Column]:
    return [
        money_sum(F.col("amount")).alias("gross_revenue"),
        money_sum(F.col("refund_amount")).alias("refund"),
        money_sum(F.col("v_over_paid")).alias("over_paid"),
        money_sum(F.col("v_rmp")).alias("rmp"),
        money_sum(F.col("v_adjustment_negative")).alias("adjustment_negative"),
    ]




def per_receipt_measures(src: Sources) -> DataFrame:
    """The receipt measures summed per receipt id (null ids form one group)."""
    rows = with_allocation_totals(src["receipts"], src).withColumns(receipt_measure_columns())
    return rows.groupBy("receipt_id").agg(*receipt_measure_sums())


def receipt_keyed_rows(src: Sources, receipts: DataFrame | None = None) -> DataFrame:
    """Receipt rows with the 25 key columns projected (charge-only keys are typed nulls)."""
    return receipt_rows(src, receipts).withColumns(
        {
            "bill_no": F.lit(None).cast("string"),
            "actual_date": F.col("receipt_date"),
            "row_type": F.lit("R"),
            "bill_created_by": F.lit(None).cast("string"),
            "cpt_created_by": F.lit(None).cast("string"),
            "billheader_created_date": F.lit(None).cast("date"),
            "billdetail_created_date": F.lit(None).cast("date"),
            "billing_id": F.lit(None).cast("string"),
            "cpt_descr": F.lit(None).cast("string"),
        }
    )


def receipt_ledger_side(src: Sources, receipts: DataFrame | None = None) -> DataFrame:
    """One row per distinct value of the 25 keys with the summed receipt measures."""
    return receipt_keyed_rows(src, receipts).repartition(*GROUPED_BY).groupBy(*KEY_COLUMNS).agg(*receipt_measure_sums())
