"""Who and what belongs together: patient ids of one person, and bills of one visit."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.operators.components import smallest_linked
from claimbook.operators.joins import joinable
from claimbook.sources import Sources, stored


@lru_cache(maxsize=1)
def _accented() -> tuple[str, str]:
    """All letters that Unicode composes of a base letter and marks, and their base letters."""
    found = []
    for c in map(chr, range(0x80, min(0x10000, sys.maxunicode))):
        base, *marks = unicodedata.normalize("NFD", c)
        if marks and all(unicodedata.category(m).startswith("M") for m in marks):
            found.append((c, base))
    letters, bases = zip(*found)
    return "".join(letters), "".join(bases)


def plain_name(name: str) -> Column:
    """A name without case, accents and surrounding white space; null if nothing is left."""
    bare = F.lower(F.translate(F.upper(name), *_accented()))  # upper case first: it writes out letters like the German sharp s
    bare = F.regexp_replace(bare, r"\p{M}+", "")
    return F.nullif(F.regexp_replace(bare, r"(?U)^\s+|\s+$", ""), F.lit(""))


def _variants(name: str) -> Column:
    """The name, and the name without each one of its letters: names one edit apart share one of these."""
    shorter = F.transform(F.sequence(F.lit(1), F.char_length(name)), lambda i: F.overlay(name, F.lit(""), i, F.lit(1)))
    return F.array_distinct(F.concat(F.array(name), shorter))


def duplicate_patients(src: Sources) -> DataFrame:
    """The person behind every patient id: same birth date, both names at most one letter apart, or a chain of such matches.

    Ids that agree in all three first become one; names are then compared only
    where they share a variant of both, so that a birth date or surname that
    very many patients share never leads to all their pairs.
    """
    same = ["birth_date", "last", "first"]
    patients = src["patients"].select("id", "birth_date", plain_name("lastname").alias("last"), plain_name("firstname").alias("first"))
    named = stored(patients.dropna(), "patient-names")
    people = named.groupBy(*same).agg(F.min("id").alias("node"))
    keyed = people.withColumn("last_key", F.explode(_variants("last"))).withColumn("first_key", F.explode(_variants("first")))
    keyed = keyed.select(F.xxhash64("birth_date", "last_key", "first_key").alias("key"), "node", *same)
    # Most variants belong to one person only: they go before any pairing.
    keyed = keyed.withColumn("holders", F.count("*").over(Window.partitionBy("key"))).where("holders > 1").drop("holders")
    keyed = stored(keyed, "shared-name-variants")
    other = keyed.select("key", *[F.col(c).alias(f"{c}_2") for c in ("node", *same)])
    alike = [F.levenshtein(c, f"{c}_2") <= 1 for c in ("last", "first")]
    pairs = keyed.join(other, "key").where((F.col("node") < F.col("node_2")) & (F.col("birth_date") == F.col("birth_date_2")) & alike[0] & alike[1])
    roots = smallest_linked(pairs.select(F.col("node").alias("a"), F.col("node_2").alias("b")).distinct())
    people = people.join(roots, "node", "left").select(*same, F.coalesce("root", "node").alias("person_id"))
    known = named.join(joinable(people, "birth_date"), same).select("id", "person_id")
    counts = known.groupBy("person_id").agg(F.count("*").alias("id_count"))
    known = known.join(joinable(counts, "person_id"), "person_id")
    return src["patients"].select("id").join(known, "id", "left").select("id", F.coalesce("person_id", "id").alias("person_id"), F.coalesce("id_count", F.lit(1)).cast("bigint").alias("id_count"))


def inferred_visits(src: Sources, gap: int = 1) -> DataFrame:
    """A visit for every bill: its own, else the patient's nearest within `gap` days, else one made of bills close in time.

    New visits get negative ids.  Everything is worked out per patient and day,
    so a patient with very many bills is no more than a calendar long.
    """
    bills = src["bill_headers"].select("tran_id", "patient_id", "ref_id", "service_from")
    day = ["patient_id", "service_from"]
    visits = bills.where("ref_id IS NOT NULL").dropna(subset=day).groupBy(*day).agg(F.min("ref_id").alias("ref_id"))
    loose = bills.where("ref_id IS NULL").dropna(subset=day).groupBy(*day).agg(F.min("tran_id").alias("tran_id"))
    around = loose.select(*day, "tran_id", F.explode(F.sequence(F.lit(-gap), F.lit(gap))).alias("off"))
    around = around.withColumn("near_day", F.date_add("service_from", F.col("off")))
    near = around.join(visits.select("patient_id", F.col("service_from").alias("near_day"), "ref_id"), ["patient_id", "near_day"], "left")
    nearest = F.min(F.when(F.col("ref_id").isNotNull(), F.struct(F.abs("off").alias("off"), "ref_id")))
    days = near.groupBy(*day, "tran_id").agg(nearest.alias("nearest")).select(*day, "tran_id", F.col("nearest.ref_id").alias("found"))

    in_time = Window.partitionBy("patient_id").orderBy("service_from")
    fresh = days.where("found IS NULL").withColumn("since", F.datediff("service_from", F.lag("service_from").over(in_time)))
    fresh = fresh.withColumn("session", F.count_if(F.coalesce(F.col("since") > gap, F.lit(True))).over(in_time))
    made = fresh.withColumn("found", -F.min("tran_id").over(Window.partitionBy("patient_id", "session"))).select(*day, "found")
    found = days.where("found IS NOT NULL").select(*day, "found").unionByName(made).withColumn("inferred", F.lit(True))
    out = bills.withColumn("inferred", F.col("ref_id").isNull()).join(joinable(found, "patient_id"), [*day, "inferred"], "left")
    return out.select("tran_id", "patient_id", F.coalesce("ref_id", "found", -F.col("tran_id")).alias("visit_id"), "inferred")
