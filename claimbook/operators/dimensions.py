"""Dimensions: staff names, patients with their types and referral source.

The code sets of master_codes are small, fixed-size lookups; Spark
broadcasts them on its own size estimate and falls back to a sort-merge join
beyond the threshold.  Patients grow with the data and are joined by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions import creator_name, display_name
from claimbook.sources import Sources


def employee_names(src: Sources) -> DataFrame:
    """srno, display_name ('Last, First') and creator_name ('LastFirst') of every employee."""
    e = src.employees()
    return e.select(
        "srno",
        display_name("name", "first_name").alias("display_name"),
        creator_name("name", "first_name").alias("creator_name"),
    )


def display_names(src: Sources) -> DataFrame:
    return employee_names(src).select("srno", "display_name")


def creator_names(src: Sources) -> DataFrame:
    return employee_names(src).select("srno", "creator_name")


def attach_name(
    fact: DataFrame, names: DataFrame, fk: str, name_col: str, alias: str, key_alias: str | None = None
) -> DataFrame:
    """Left joins one employee role: `alias` is the name of the employee `fact[fk]`.

    `key_alias`, when given, also keeps the matched srno (null when unknown).
    """
    cols = [F.col("srno").alias(f"_{alias}_srno"), F.col(name_col).alias(alias)]
    role = names.select(*cols)
    out = fact.join(role, fact[fk] == role[f"_{alias}_srno"], "left")
    if key_alias:
        return out.withColumnRenamed(f"_{alias}_srno", key_alias)
    return out.drop(f"_{alias}_srno")


def patient_enrichment(src: Sources) -> DataFrame:
    """Each patient with every assigned type (or one row without), type names and referral source.

    Type codes match exactly, so 't2' or ' T3' find no type; the referral
    source is found by srno.  Assignments of unknown patients do not appear.
    """
    patients = src["patients"].select(
        F.col("id").alias("patient_id"),
        "patient_no",
        "lastname",
        "firstname",
        "referral_party_id",
    )
    referrals = src.referrals().select(
        F.col("srno").alias("ref_party_id"), F.col("name").alias("referral_source")
    )
    assignments = src["patient_type_assignments"].select(
        F.col("patient_id").alias("_assigned_patient"),
        F.col("srno").alias("assignment_srno"),
        F.col("patient_type").alias("assigned_type"),
    )
    types = src.patient_types().select(
        F.col("code").alias("patient_type"), F.col("name").alias("patient_type_description")
    )
    return (
        patients.join(referrals, patients["referral_party_id"] == referrals["ref_party_id"], "left")
        .join(assignments, F.col("patient_id") == F.col("_assigned_patient"), "left")
        .join(types, F.col("assigned_type") == types["patient_type"], "left")
        .select(
            "patient_id",
            "patient_no",
            "lastname",
            "firstname",
            "assignment_srno",
            "assigned_type",
            "patient_type",
            "patient_type_description",
            "ref_party_id",
            "referral_source",
        )
    )


def primary_patient(src: Sources) -> DataFrame:
    """One row per patient with the type assigned at the lowest srno.

    Top-1 per patient is a min over a struct led by (srno, assigned code), so
    it runs as a partial aggregate instead of a window: a patient with very
    many assignments never lands whole in one task.  Nulls sort first, so a
    patient without assignments keeps its single row.
    """
    e = patient_enrichment(src)
    best = F.min(
        F.struct(
            F.col("assignment_srno"),
            F.col("assigned_type"),
            F.col("patient_type"),
            F.col("patient_type_description"),
            F.col("ref_party_id"),
            F.col("referral_source"),
            F.col("patient_no"),
            F.col("lastname"),
            F.col("firstname"),
        )
    ).alias("_best")
    return e.groupBy("patient_id").agg(best).select(
        "patient_id",
        F.col("_best.patient_no").alias("patient_no"),
        display_name("_best.lastname", "_best.firstname").alias("patient"),
        F.col("_best.patient_type").alias("patient_type"),
        F.col("_best.patient_type_description").alias("patient_type_description"),
        F.col("_best.ref_party_id").alias("ref_party_id"),
        F.col("_best.referral_source").alias("referral_source"),
    )
