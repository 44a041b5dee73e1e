"""Chances of payment: worked by hand, free of later knowledge, and right on the generated tables."""

import pytest

from claimbook import jobs
from claimbook.plans import receivables
from claimbook.sources import Sources
from conftest import data_dir
from helpers import bill, day, line, payer, receipt, rows, world

CUTOFF = "2024-01-01"


def paid_on(tran_id, posted):
    key = dict(tran_id=100, srv_tran_id=tran_id, srv_sr_id=1, line_id=-1)
    return dict(key, amount=5), dict(key, posted_date=day(posted))


def test_worked_by_hand(spark):
    served = {1: "2023-10-02", 2: "2023-10-02", 3: "2023-10-02", 4: "2023-12-31", 5: "2023-12-31", 6: "2024-01-01", 7: None}
    allocations, postings = zip(paid_on(1, "2023-10-10"), paid_on(4, "2024-03-30"), paid_on(5, "2024-03-31"))
    src = world(
        spark,
        bill_headers=[bill(t, service_from=d and day(d)) for t, d in served.items()],
        bill_lines=[line(t, 1) for t in served],
        payer_lines=[payer(t, 1, -1) for t in served for _ in range(2)],  # every line exported twice
        receipts=[receipt(100)],
        receipt_allocations=list(allocations),
        allocation_postings=list(postings),
    )
    found = {r["tran_id"]: (r["paid"], r["chance"]) for r in rows(receivables.payment_chances(src, CUTOFF))}
    # One of three lines open on October 3rd was paid within 90 days, all a day old then.
    overall = (1 + 1) / (3 + 2)
    usual = (1 + 20 * overall) / (3 + 20)
    fresh = pytest.approx((1 + 20 * usual) / (3 + 20))
    assert found == {2: (False, overall), 3: (False, overall), 4: (True, fresh), 5: (False, fresh)}


def test_without_history_every_line_has_the_same_chance(spark):
    src = world(spark, bill_headers=[bill(1), bill(2)], bill_lines=[line(1, 1), line(2, 1)], payer_lines=[payer(1, 1, 1), payer(2, 1, -1)])
    assert [(r["paid"], r["chance"]) for r in rows(receivables.payment_chances(src, "2024-03-02"))] == [(False, 0.5)] * 2
    assert rows(receivables.payment_chances(world(spark), CUTOFF)) == []


def test_later_postings_and_answers_change_no_chance(spark):
    src = Sources(spark, data_dir("sf0.001"))
    known = src.replace(
        allocation_postings=src["allocation_postings"].where(f"posted_date < '{CUTOFF}'"),
        claim_responses=src["claim_responses"].where(f"response_date < '{CUTOFF}'"),
    )
    now, then = (
        {(r["tran_id"], r["sr_id"], r["line_id"]): r["chance"] for r in rows(receivables.payment_chances(s, CUTOFF))} for s in (src, known)
    )
    assert len(now) > 500 and now == pytest.approx(then)


def test_ranking_and_mean_on_generated_tables(spark):
    found = jobs.payment_chances(spark, data_dir("sf0.01"), CUTOFF).toPandas()
    ranks, paid = found.chance.rank(), found.paid
    pairs = paid.sum() * (~paid).sum()
    assert (ranks[paid].sum() - paid.sum() * (paid.sum() + 1) / 2) / pairs > 0.9
    assert abs(found.chance.mean() - paid.mean()) < 0.005
    assert not found.duplicated(["tran_id", "sr_id", "line_id"]).any()
