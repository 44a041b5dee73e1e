"""Streams of arriving receipts and allocations end equal to the batch models.

Files land in two rounds; the stream is stopped after the first and
restarted from its checkpoint, so the test also covers a restart.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from claimbook.operators import charges, ledger
from claimbook.plans import reports
from claimbook.streaming import receipts as streams
from claimbook.streaming.partials import compact, read_partials, write_partial
from helpers import D, multiset, receipt, table, world


def receipt_rows():
    # made-up receipts: one loaded ten months late, one loaded twice, some unknown offices
    return [
        receipt(1, receipt_date=dt.date(2024, 1, 5), loaded_at=dt.datetime(2024, 1, 6)),
        receipt(2, receipt_date=dt.date(2024, 1, 5), office_id=99, loaded_at=dt.datetime(2024, 1, 7), amount=7),
        receipt(3, receipt_date=dt.date(2024, 2, 1), paid_by="I", payment_type="A", unapply_amount=3,
                loaded_at=dt.datetime(2024, 2, 2)),
        receipt(4, receipt_date=dt.date(2024, 1, 5), loaded_at=dt.datetime(2024, 11, 1), amount=5),
        receipt(4, receipt_date=dt.date(2024, 1, 5), loaded_at=dt.datetime(2024, 11, 1), amount=5),
        receipt(None, receipt_date=None, loaded_at=dt.datetime(2024, 12, 1), amount=1),
    ]


def allocation_rows():
    return [
        dict(tran_id=1, srv_tran_id=10, srv_sr_id=1, line_id=-1, op_type=1, amount=4, refund_amount=1),
        dict(tran_id=3, srv_tran_id=10, srv_sr_id=1, line_id=1, op_type=0, amount=2),
        dict(tran_id=4, srv_tran_id=11, srv_sr_id=1, line_id=1, op_type=0, amount=6),
        dict(tran_id=4, srv_tran_id=11, srv_sr_id=1, line_id=1, op_type=0, amount=None),
    ]


def land_and_stream(spark, tmp_path, name, rows, start, split):
    landing, out, ckpt = (str(tmp_path / name / p) for p in ("landing", "table", "checkpoint"))
    for part in (rows[:split], rows[split:]):
        table(spark, name, part).coalesce(1).write.mode("append").parquet(landing)
        start(streams.source_stream(spark, landing, name, 1), out, ckpt).awaitTermination()
    return out


def test_office_daily_stream_equals_batch(spark, tmp_path):
    recs = receipt_rows()
    src = world(spark, receipts=recs)
    out = land_and_stream(spark, tmp_path, "receipts", recs,
                          lambda s, t, c: streams.start_office_daily(s, src, t, c), split=2)
    got = streams.office_daily_table(spark, out)
    expected = reports.office_daily_receipts(src)
    assert multiset(got.select(*expected.columns).collect()) == multiset(expected.collect())
    assert len(os.listdir(out)) >= 2


def test_receipt_ledger_stream_equals_batch(spark, tmp_path):
    recs = receipt_rows()
    src = world(spark, receipts=recs, receipt_allocations=allocation_rows())
    out = land_and_stream(spark, tmp_path, "receipts", recs,
                          lambda s, t, c: streams.start_receipt_ledger(s, src, t, c), split=3)
    got = streams.receipt_ledger_table(spark, out)
    expected = ledger.receipt_ledger(src)
    assert got.columns == expected.columns
    assert multiset(got.collect()) == multiset(expected.collect())


def test_batch_of_allocations_gathers_no_table_on_the_driver(spark):
    src = world(spark, receipts=[receipt(7), receipt(8)],
                receipt_allocations=[dict(tran_id=7, srv_tran_id=1, srv_sr_id=1, line_id=-1, amount=5)])
    paid = charges.paid_per_payer_line(streams.tables_for_allocations(src, src["receipt_allocations"]))
    assert multiset(paid.collect()) == multiset([(1, 1, -1, D(5))])
    assert "Broadcast" not in paid._jdf.queryExecution().executedPlan().toString()


def test_paid_per_payer_line_stream_equals_batch(spark, tmp_path):
    allocs = allocation_rows()
    src = world(spark, receipts=receipt_rows(), receipt_allocations=allocs)
    out = land_and_stream(spark, tmp_path, "receipt_allocations", allocs,
                          lambda s, t, c: streams.start_paid_per_payer_line(s, src, t, c), split=2)
    got = streams.paid_per_payer_line_table(spark, out)
    expected = charges.paid_per_payer_line(src)
    assert multiset(got.select(*expected.columns).collect()) == multiset(expected.collect())


def test_rerun_of_a_batch_does_not_double_count(spark, tmp_path):
    recs = receipt_rows()
    src = world(spark, receipts=recs)
    out = land_and_stream(spark, tmp_path, "receipts", recs,
                          lambda s, t, c: streams.start_office_daily(s, src, t, c), split=2)
    before = multiset(streams.office_daily_table(spark, out).collect())
    # a replayed batch rewrites its own partial: write batch 0's partial again
    zero = read_partials(spark, out, streams.OFFICE_DAILY_SCHEMA).where(F.col("batch_id") == 0).drop("batch_id")
    staged = str(tmp_path / "staged")
    zero.write.parquet(staged)
    write_partial(spark.read.parquet(staged), out, 0)
    assert multiset(streams.office_daily_table(spark, out).collect()) == before


def test_compaction_keeps_totals(spark, tmp_path):
    recs = receipt_rows()
    src = world(spark, receipts=recs)
    out = land_and_stream(spark, tmp_path, "receipts", recs,
                          lambda s, t, c: streams.start_office_daily(s, src, t, c), split=2)
    before = multiset(streams.office_daily_table(spark, out).collect())
    folded_dir = str(tmp_path / "folded")
    compact(spark, out, folded_dir, streams.OFFICE_DAILY_SCHEMA, streams.OFFICE_DAILY_KEYS, streams.OFFICE_DAILY_SUMS)
    assert multiset(streams.office_daily_table(spark, folded_dir).collect()) == before
    assert read_partials(spark, folded_dir, streams.OFFICE_DAILY_SCHEMA).select("batch_id").distinct().count() == 1


def test_repeated_loads_count_once(spark, tmp_path):
    # Made-up receipts: a load repeated within a batch and months later, one that differs in its memo, and one without an id.
    landing, clean, checkpoint = (str(tmp_path / p) for p in ("landing", "clean", "checkpoint"))
    first = [receipt(1, loaded_at=dt.datetime(2024, 1, 9)), receipt(1, loaded_at=dt.datetime(2024, 1, 6)), receipt(None, loaded_at=dt.datetime(2024, 1, 7))]
    later = [receipt(1, loaded_at=dt.datetime(2024, 11, 1)), receipt(1, memo="x", loaded_at=dt.datetime(2024, 11, 1)), receipt(None, loaded_at=dt.datetime(2024, 12, 7))]
    for rows in (first, later, later):
        table(spark, "receipts", rows).coalesce(1).write.mode("append").parquet(landing)
        streams.start_clean_receipts(streams.source_stream(spark, landing, "receipts", 1), clean, checkpoint).awaitTermination()
    want = table(spark, "receipts", [first[1], first[2], later[1]])
    assert multiset(streams.clean_receipts_table(spark, clean).collect()) == multiset(want.collect())
