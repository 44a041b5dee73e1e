"""How procedure codes are billed: codes that go together, and prices far from the usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.sources import Sources

LEAST_BILLS, LEAST_LINES = 5, 20


def _code() -> Column:
    """The code in upper case without surrounding spaces; null for an empty one."""
    return F.nullif(F.upper(F.trim("billing_id")), F.lit(""))


def procedure_bundles(src: Sources, min_share: float = 0.0001) -> DataFrame:
    """Sets of two or more codes that stand on the same bills more often than chance would have it.

    Frequent sets are grown by Spark's parallel FP-growth, which deals the
    bills by code, so no task sees all bills or all pairs.
    """
    from pyspark.ml.fpm import FPGrowth  # needs numpy, which the rest of the ledger does without

    bills = src["bill_lines"].select("tran_id", _code().alias("code")).dropna().groupBy("tran_id").agg(F.collect_set("code").alias("items"))
    n = bills.count()
    needed = max(LEAST_BILLS, min_share * n)
    sets = FPGrowth(minSupport=min(1.0, (needed - 1e-6) / max(n, 1))).fit(bills).freqItemsets.where(F.col("freq") >= needed)
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("code"), (F.col("freq") / n).alias("share"))
    several = sets.where(F.size("items") > 1).select(F.array_join(F.array_sort("items"), ", ").alias("codes"), F.col("freq").alias("bill_count"), F.explode("items").alias("code"))
    by_chance = several.join(single, "code").groupBy("codes", "bill_count").agg(F.product("share").alias("chance"))
    return by_chance.select("codes", "bill_count", (F.col("bill_count") / n / F.col("chance")).alias("lift")).where("lift > 1")


def unusual_charges(src: Sources) -> DataFrame:
    """Bill lines priced far outside the middle half of their code's prices.

    Quartiles are read off the counts of a code's different prices, so a code on
    a large share of all lines is never sorted line by line.
    """
    lines = src["bill_lines"].groupBy("tran_id", "sr_id").agg(F.min(F.struct(_code().alias("code"), "billing_amt")).alias("line"))
    lines = lines.select("tran_id", "sr_id", "line.*").dropna(subset=["code", "billing_amt"])
    prices = lines.groupBy("code", "billing_amt").count()
    upto = F.sum("count").over(Window.partitionBy("code").orderBy("billing_amt"))
    ranked = prices.withColumns({"upto": upto, "n": F.sum("count").over(Window.partitionBy("code"))}).where(F.col("n") >= LEAST_LINES)

    def price_at(quarters: int) -> Column:
        return F.min(F.when(4 * F.col("upto") >= quarters * F.col("n"), F.col("billing_amt")))

    usual = ranked.groupBy("code").agg(price_at(1).alias("q1"), price_at(3).alias("q3"))
    reach = F.lit("1.5").cast("decimal(2,1)") * (F.col("q3") - F.col("q1"))
    usual = usual.select("code", (F.col("q1") - reach).cast("decimal(28,3)").alias("low"), (F.col("q3") + reach).cast("decimal(28,3)").alias("high"))
    return lines.join(usual, "code").where("billing_amt < low OR billing_amt > high").select("tran_id", "sr_id", "code", "billing_amt", "low", "high")
