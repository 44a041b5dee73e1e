"""Approximate aggregates stay within their stated error of the exact answer."""

import math

import pytest

from pyspark.sql import functions as F

from claimbook import jobs
from claimbook.functions import month_start
from claimbook.sources import Sources
from conftest import data_dir


@pytest.mark.parametrize("data", ["odd", "sf0.1"])
def test_distinct_patients_within_five_percent(spark, data):
    d = data_dir(data)
    approx = jobs.approx_distinct_patients_by_office_month(spark, d)
    h = Sources(spark, d)["bill_headers"]
    exact = h.groupBy("office_id", month_start("service_from").alias("service_month")).agg(
        F.countDistinct("patient_id").alias("exact")
    )
    joined = approx.join(exact, [approx.office_id.eqNullSafe(exact.office_id),
                                 approx.service_month.eqNullSafe(exact.service_month)], "full")
    rows = joined.collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        assert abs(r["distinct_patients"] - r["exact"]) <= 0.05 * r["exact"] + 1e-9


def test_charge_quantiles_within_one_percent_of_rank(spark):
    d = data_dir("sf0.01")
    got = {r["billing_id"]: r for r in jobs.approx_charge_quantiles_by_procedure(spark, d).collect()}
    lines = Sources(spark, d)["bill_lines"].where(F.col("billing_id").isNotNull() & F.col("amount").isNotNull())
    by_code = {}
    for r in lines.select("billing_id", "amount").collect():
        by_code.setdefault(r["billing_id"], []).append(r["amount"])
    assert set(got) == set(by_code)
    for code, values in by_code.items():
        values.sort()
        n = len(values)
        assert got[code]["n_lines"] == n
        for q, col in ((0.5, "median_amount"), (0.9, "p90_amount")):
            target = math.ceil(q * n)
            v = got[code][col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            tol = 0.01 * n
            assert lo - tol <= target <= hi + tol
