"""Bundles of codes, prices, persons and visits on small, made-up practices."""

from collections import defaultdict
from itertools import combinations
from math import prod

import pytest

from claimbook.operators.components import smallest_linked
from claimbook.plans import coding, identity
from claimbook.sources import Sources
from conftest import data_dir
from helpers import bill, day, line, rows, world


def test_bundles_match_all_subsets(spark):
    bills = [("a", "B ", "c"), ("A", "b"), ("a", "b", "C", "d"), ("a", "b", "c"), ("c", "a", "b", "b"), ("d",), ("", None), ("e", "d")] * 3
    lines = [line(i, k, billing_id=c) for i, codes in enumerate(bills) for k, c in enumerate(codes)]
    sets = [{c.strip().upper() for c in codes if c} for codes in bills]
    sets = [s for s in sets if s]
    counts = defaultdict(int)
    for s in sets:
        for size in range(1, len(s) + 1):
            for some in combinations(sorted(s), size):
                counts[some] += 1
    want = {}
    for some, n in counts.items():
        lift = n / len(sets) / prod(counts[c,] / len(sets) for c in some)
        if len(some) > 1 and n >= 5 and lift > 1:
            want[", ".join(some)] = (n, pytest.approx(lift))
    found = {r["codes"]: (r["bill_count"], r["lift"]) for r in rows(coding.procedure_bundles(world(spark, bill_lines=lines)))}
    assert found == want and "A, B, C" in found


def test_no_bundles_without_codes(spark):
    assert rows(coding.procedure_bundles(world(spark, bill_lines=[line(1, 1, billing_id=" ")]))) == []


def test_persons_behind_patient_ids(spark):
    # Names are made up for the test.
    people = [
        (1, "Müller", "Zoé"), (2, " MULLER", "zoe\u0301"), (3, "Muler", "Zoe"), (4, "Mule", "Zoe"), (5, "Mule", "Zo"), (6, "Mu", "Zo"),
        (7, "Groß", "Ana"), (8, "GROSS", "Anna"), (9, None, "Ana"), (10, " ", "Ana"), (11, "Li", "A"), (12, "Li", "B"), (13, "Il", "A"),
    ]
    patients = [dict(id=i, patient_no=str(i), lastname=n, firstname=f, birth_date=day("1980-02-03")) for i, n, f in people]
    patients += [dict(id=20, patient_no="20", lastname="Muler", firstname="Zoe", birth_date=day("1981-02-03")), dict(id=21, patient_no="21", lastname="Muler", firstname="Zoe")]
    found = {r["id"]: (r["person_id"], r["id_count"]) for r in rows(identity.duplicate_patients(world(spark, patients=patients)))}
    assert found == {
        **{i: (1, 5) for i in range(1, 6)}, 6: (6, 1), 7: (7, 2), 8: (7, 2), 9: (9, 1), 10: (10, 1), 11: (11, 2), 12: (11, 2), 13: (13, 1), 20: (20, 1), 21: (21, 1),
    }


def test_long_chains_become_one_group(spark):
    links = spark.range(1, 200).selectExpr("id a", "id + 1 b").union(spark.sql("SELECT 500L, 900L"))
    assert {tuple(r) for r in smallest_linked(links).collect()} == {(i, 1) for i in range(1, 201)} | {(500, 500), (900, 500)}


def test_visits_of_bills_without_one(spark):
    def made(tran_id, when, ref_id=None, patient_id=1):
        return bill(tran_id, ref_id=ref_id, patient_id=patient_id, service_from=when and day(when))

    bills = [
        made(1, "2024-01-02", 50), made(2, "2024-01-04", 40), made(3, "2024-01-03"), made(4, "2024-01-05"), made(5, "2024-01-06"), made(9, "2024-01-07"),
        made(8, "2024-01-08"), made(7, None), made(6, "2024-01-06", None, None), made(10, "2024-01-02", None, 2), made(11, "2024-01-10"),
    ]
    found = {r["tran_id"]: r["visit_id"] for r in rows(identity.inferred_visits(world(spark, bill_headers=bills)))}
    assert found == {1: 50, 2: 40, 3: 40, 4: 40, 5: -5, 9: -5, 8: -5, 7: -7, 6: -6, 10: -10, 11: -11}
    wide = {r["tran_id"]: r["visit_id"] for r in rows(identity.inferred_visits(world(spark, bill_headers=bills), gap=3))}
    assert wide[5] == 40 and wide[9] == 40 and wide[8] == -8 and wide[11] == -8


def test_every_bill_and_patient_keeps_its_row(spark):
    src = Sources(spark, data_dir("odd"))
    assert identity.inferred_visits(src).count() == src["bill_headers"].count()
    assert identity.duplicate_patients(src).count() == src["patients"].count()


def test_name_variants_of_one_person_are_dropped_before_pairing(spark, monkeypatch):
    held = {}
    monkeypatch.setattr(identity, "stored", lambda df, name: held.setdefault(name, df))
    people = [(1, "Miller", "Ann"), (2, "Miler", "Ann"), (3, "Okafor", "Ben")]  # invented names
    patients = [{"id": i, "birth_date": day("1980-01-01"), "lastname": last, "firstname": first} for i, last, first in people]
    found = {r["id"]: r["person_id"] for r in identity.duplicate_patients(world(spark, patients=patients)).collect()}
    assert found == {1: 1, 2: 1, 3: 3}
    assert {r["node"] for r in held["shared-name-variants"].collect()} == {1, 2}
