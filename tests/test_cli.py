"""The command-line runner lists the jobs and writes a job's result."""

from claimbook.__main__ import job_names, main
from conftest import data_dir


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"final_ledger", "charge_ledger", "ar_aging_by_carrier", "source_key_checks"} <= set(listed)


def test_writes_a_job_result(spark, tmp_path):
    out = str(tmp_path / "aging")
    assert main(["ar_aging_by_office", data_dir("sf0.001"), "--as-of", "2024-12-31", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert "ar_90" in written.columns and written.count() > 0
