"""Intake, statements and denial risk on small, made-up practices and on the generated tables."""

import datetime as dt

from claimbook import jobs
from claimbook.operators import ledger
from claimbook.plans import claims, intake, reports
from claimbook.sources import Sources, published
from conftest import data_dir
from helpers import PATIENTS, D, bill, day, line, payer, receipt, rows, sources, world


def counts(result):
    return {(r["table_name"], r["outcome"]): r["row_count"] for r in rows(result)}


def test_intake_sets_orphans_aside_with_their_reason(spark, tmp_path):
    src = world(
        spark,
        bill_headers=[bill(1), bill(1), bill(2, patient_id=77), bill(3, patient_id=None)],
        bill_lines=[line(1, 1), line(2, 1)],
        payer_lines=[payer(1, 1, 1), payer(1, 1, 1), payer(2, 1, 1)],
        aging_entries=[dict(tran_id=1, sr_id=1, line_id=1, amount=5), dict(tran_id=1, sr_id=1, line_id=2, amount=5)],
        receipts=[receipt(100), receipt(100), receipt(101), receipt(101, amount=11), receipt(None)],
        receipt_allocations=[
            dict(tran_id=t, srv_tran_id=1, srv_sr_id=1, line_id=n, amount=5) for t, n in ((100, 1), (101, 1), (100, 9))
        ],
    )
    found = counts(intake.take_in(src, str(tmp_path)))
    assert {t: tuple(found[t, o] for o in ("accepted", "quarantined", "copy")) for t, _ in found} == {
        "bill_headers": (1, 2, 1), "bill_lines": (1, 1, 0), "payer_lines": (1, 1, 1),
        "aging_entries": (1, 1, 0), "receipts": (1, 3, 1), "receipt_allocations": (1, 2, 0),
    }
    reasons = published(spark, "quarantined_receipts", str(tmp_path)).groupBy("quarantine_reason").count()
    assert {tuple(r) for r in reasons.collect()} == {("no receipt id", 1), ("repeated receipt id", 2)}
    reasons = published(spark, "quarantined_receipt_allocations", str(tmp_path)).select("quarantine_reason")
    assert {r[0] for r in reasons.collect()} == {"no accepted payer line", "no accepted receipt"}


def test_intake_accepts_its_own_output_again(spark, tmp_path):
    odd = data_dir("odd")
    first = counts(jobs.billing_intake(spark, odd, str(tmp_path / "a")))
    assert len(first) == 18
    names = sorted({t for t, _ in first})
    again = {n: published(spark, f"accepted_{n}", str(tmp_path / "a")) for n in names}
    assert again["bill_lines"].columns == spark.read.parquet(f"{odd}/bill_lines.parquet").columns
    again["patients"] = spark.read.parquet(f"{odd}/patients.parquet")
    second = counts(intake.take_in(sources(spark).replace(**again), str(tmp_path / "b")))
    for n in names:
        assert [second[n, o] for o in ("accepted", "quarantined", "copy")] == [first[n, "accepted"], 0, 0]


def test_statement_lists_open_services_by_date(spark):
    aging = [dict(tran_id=t, sr_id=1, line_id=-1, amount=a, amt_adjusted=0) for t, a in ((1, 30), (2, 20))]
    src = world(
        spark,
        patients=[*PATIENTS, dict(id=2, patient_no="P2", lastname="Roe", firstname=None)],
        bill_headers=[bill(1, service_from=day("2024-03-05")), bill(2), bill(3), bill(4, patient_id=2)],
        bill_lines=[line(t, 1, pat_balance=9) for t in (1, 2, 3, 4)],
        payer_lines=[payer(t, 1, -1, adjusted_amt=4) for t in (1, 2, 3, 4)],
        aging_entries=aging,
    )
    (only,) = rows(reports.patient_statements(ledger.charge_ledger(src), src["patients"]))
    assert (only["patient_id"], only["patient_no"], only["patient"], only["amount_due"]) == (1, "P1", "Doe, Jan", D(50))
    assert [(i.bill_no, i.actual_date, i.charges, i.write_off, i.pat_paid, i.balance) for i in only["items"]] == [
        ("502", day("2024-03-01"), D(100), D(4), None, D(20)), ("501", day("2024-03-05"), D(100), D(4), None, D(30)),
    ]


def test_denial_risk_ranks_refused_claims_higher(spark):
    found = jobs.denial_risk(spark, data_dir("sf0.01")).toPandas()
    ranks, denied = found.risk.rank(), found.denied
    n_denied, n_paid = denied.sum(), (~denied).sum()
    assert (ranks[denied].sum() - n_denied * (n_denied + 1) / 2) / (n_denied * n_paid) > 0.65
    assert abs(found.risk.mean() - denied.mean()) < 0.05
    assert not found.duplicated(["tran_id", "sr_id", "line_id"]).any()


def test_denial_risk_without_history_is_the_same_for_all(spark):
    answers = [dict(response_id=i, tran_id=i, sr_id=1, line_id=1, response_date=day("2024-05-01"), billed_amt=10, adjusted_amt=a) for i, a in ((1, 10), (2, 0))]
    src = world(spark, bill_lines=[line(1, 1), line(2, 1)], payer_lines=[payer(1, 1, 1), payer(2, 1, 1)], claim_responses=answers)
    found = rows(claims.denial_risk(src, dt.date(2024, 1, 1)))
    assert {(r["tran_id"], r["denied"], r["risk"]) for r in found} == {(1, True, 0.5), (2, False, 0.5)}


def test_copies_of_a_bill_row_are_dropped_where_it_meets_its_bill(spark, monkeypatch, tmp_path):
    plans, store = {}, intake.stored

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, name)

    monkeypatch.setattr(intake, "stored", noted)
    intake.take_in(Sources(spark, data_dir("odd")), str(tmp_path)).collect()
    moved = [line for line in plans["judged-bill_lines"].splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not [line for line in moved if "pat_open_credit" in line]  # whole rows as keys would move twice
