"""Published models, declared tests on stored rows, hot join keys and small worked reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimbook import jobs
from claimbook.functions import as_of_date
from claimbook.operators import billing, charges, ledger, receipts
from claimbook.plans import checks, reports
from claimbook.sources import Sources, publish_table, published, stored
from claimbook.sources.tables import read_source
from conftest import data_dir
from helpers import D, bill, multiset, rows, world

AS_OF = dt.date(2024, 3, 31)


def test_flagship_publishes_billing_lines(spark, tmp_path):
    folder = data_dir("odd")
    models = jobs.build_ledger_tables(spark, folder, AS_OF, str(tmp_path))
    built = spark.table("billing_lines")
    assert tuple(built.columns) == billing.BILLING_LINE_COLUMNS
    assert multiset(map(tuple, built.collect())) == multiset(map(tuple, billing.billing_lines(Sources(spark, folder)).collect()))
    lazy = ledger.final_ledger(Sources(spark, folder), AS_OF)
    assert multiset(map(tuple, models["final_ledger"].collect())) == multiset(map(tuple, lazy.collect()))


def test_publishing_again_keeps_earlier_frames(spark, tmp_path):
    first = publish_table(spark.range(3), "numbers", str(tmp_path))
    second = publish_table(spark.range(5), "numbers", str(tmp_path))
    assert (first.count(), second.count(), spark.table("numbers").count()) == (3, 5, 5)
    with pytest.raises(Exception, match="stopped on purpose"):
        publish_table(spark.range(1).select(F.raise_error(F.lit("stopped on purpose")).cast("int").alias("id")), "numbers", str(tmp_path))
    assert spark.table("numbers").count() == published(spark, "numbers", str(tmp_path)).count() == 5


def test_a_rebuild_replaces_the_stored_table(spark, tmp_path):
    for _ in range(2):
        built = jobs.build_ledger_tables(spark, data_dir("odd"), AS_OF, str(tmp_path))
        intake_counts = {(r["table_name"], r["outcome"]): r["row_count"] for r in rows(jobs.billing_intake(spark, data_dir("odd"), str(tmp_path)))}
    assert published(spark, "final_ledger", str(tmp_path)).count() == built["final_ledger"].count()
    assert published(spark, "accepted_receipts", str(tmp_path)).count() == intake_counts["receipts", "accepted"]


def test_an_unfinished_run_is_no_table(spark, tmp_path):
    publish_table(spark.range(3), "numbers", str(tmp_path))
    spark.range(9).write.parquet(str(tmp_path / "numbers" / "99991231T000000000000-stopped"))  # written, but never named as published
    assert published(spark, "numbers", str(tmp_path)).count() == 3


def test_checks_leave_the_published_ledger_alone(spark):
    publish_table(spark.range(2), "charge_ledger")
    jobs.check_accepted_values(spark, data_dir("odd"), AS_OF).collect()
    assert spark.table("charge_ledger").count() == published(spark, "charge_ledger").count() == 2


def test_billing_lines_read_their_joins_back(spark):
    plan = billing.billing_lines(Sources(spark, data_dir("odd")))._jdf.queryExecution().optimizedPlan().toString()
    assert "form_flag" not in plan and "case_billing_id" not in plan  # numbers come from the stored rows, not from the sources again


def test_stored_bill_lines_meet_by_bill_where_they_lie(spark, tmp_path):
    rows_by_bill = stored(spark.range(40).selectExpr("id % 7 AS tran_id", "id AS sr_id"), "numbers", "tran_id")
    lines = jobs.build_ledger_tables(spark, data_dir("odd"), AS_OF, str(tmp_path))["billing_lines"]
    for df in (rows_by_bill, lines):
        assert "Exchange" not in df.groupBy("tran_id").count()._jdf.queryExecution().executedPlan().toString()
    assert multiset(rows_by_bill.collect()) == multiset((n % 7, n) for n in range(40))
    assert multiset(lines.collect()) == multiset(published(spark, "billing_lines", str(tmp_path)).collect())
    assert not [t.name for t in spark.catalog.listTables() if not t.isTemporary]


def test_missing_declared_column_is_named(spark, tmp_path):
    read_source(spark, data_dir("odd"), "bill_lines").drop("amount").write.parquet(str(tmp_path / "bill_lines.parquet"))
    with pytest.raises(ValueError, match="amount"):
        read_source(spark, str(tmp_path), "bill_lines")


def test_each_declared_test_fails_on_a_bad_stored_row(spark, tmp_path):
    frames = {
        "lines": "SELECT CAST(NULL AS BIGINT) AS tran_id", "staged": "SELECT * FROM VALUES (1L), (1L), (NULL) AS t(receipt_id)",
        "charge": "SELECT 'X' AS row_type", "receipt": "SELECT 9L AS patient_id", "people": "SELECT 1L AS id",
    }
    tables = [publish_table(spark.sql(q), f"bad_{name}", str(tmp_path)) for name, q in frames.items()]
    summary = checks.data_test_summary(*tables)
    assert [r["failures"] for r in rows(summary)] == [1] * 5
    assert summary._jdf.queryExecution().executedPlan().toString().count("FileScan") >= 5


def test_relationships_count_every_reference(spark):
    child = spark.createDataFrame([(9,), (9,), (8,), (1,), (None,)], "patient_id long")
    missing = checks.check_relationships(child, "patient_id", spark.createDataFrame([(1,), (1,)], "id long"), "id")
    assert {r["patient_id"]: r["n_rows"] for r in rows(missing)} == {9: 2, 8: 1}


@pytest.fixture
def small_skew_limits(spark):
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    usual = {k: spark.conf.get(k, None) for k in limits}
    for k, v in limits.items():
        spark.conf.set(k, v)
    yield
    for k, v in usual.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def largest_task(df, path):
    """Rows of the fullest task, of all rows; writing keeps Spark from leaving columns out of the join."""
    df.withColumn("task", F.spark_partition_id()).write.parquet(path)
    counts = [r["count"] for r in df.sparkSession.read.parquet(path).groupBy("task").count().collect()]
    return max(counts), sum(counts)


def test_hot_keys_are_split(spark, small_skew_limits, tmp_path):
    hot = F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id"))
    ids = spark.range(0, 40_000, 1, 8)
    base = Sources(spark, data_dir("odd"))
    people = ids.select("id", F.lit(1).alias("referral_party_id"))

    def as_table(name, df):
        return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in base[name].schema])

    for spec, made in (("bill_headers", ids.select(F.col("id").alias("tran_id"), hot.alias("patient_id"))),
                       ("receipts", ids.select(F.when(F.col("id") % 2 == 1, F.col("id")).alias("receipt_id"), hot.alias("patient_id"),
                                               F.lit("P").alias("paid_by"), F.col("id").alias("amount")))):
        as_table(spec, made).write.parquet(str(tmp_path / spec))
    src = base.replace(
        patients=as_table("patients", people), bill_headers=spark.read.parquet(str(tmp_path / "bill_headers")),
        receipts=spark.read.parquet(str(tmp_path / "receipts")),
    )
    for k, joined in enumerate((charges.bill_patients(src), receipts.with_receipt_patient(src["receipts"], src), receipts.with_allocation_totals(src["receipts"], src))):
        most, total = largest_task(joined, str(tmp_path / f"joined-{k}"))
        assert total >= 39_000 and most < total * 0.4, k  # unsplit, the hot key alone holds half


def test_entry_lag_of_an_office(spark):
    entered = [(1, "2024-03-02", "2024-03-01"), (2, "2024-03-11", "2024-03-01"), (3, "2024-05-01", "2024-03-01"), (4, "2024-03-05", None)]
    bills = [bill(i, created_date=dt.datetime.fromisoformat(e), service_from=s and dt.date.fromisoformat(s)) for i, e, s in entered]
    (office,) = rows(reports.entry_lag_by_office(world(spark, bill_headers=bills)))
    assert (office["bills"], office["late_bills"], office["median_lag_days"], office["max_lag_days"]) == (4, 1, 10, 61)


def test_days_in_ar_inside_the_data(spark):
    made = [(11, "A", dt.date(2024, 3, 1), D(90), D(90)), (11, "A", dt.date(2023, 1, 1), D(500), D(0)), (12, "B", dt.date(2023, 1, 1), D(10), D(5))]
    frame = spark.createDataFrame(made, "office_id long, office string, actual_date date, charges decimal(18,2), total_balance_due decimal(18,2)")
    found = {r["office_id"]: r["days_in_ar"] for r in rows(reports.days_in_ar_by_office(frame, as_of_date(AS_OF)))}
    assert found == {11: 90.0, 12: None}  # 90 still due over 1 charged a day; nothing charged lately
