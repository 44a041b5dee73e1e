"""Piece-wise numbering gives exactly the numbers of a plain window."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from claimbook.operators.numbering import numbered_by_pieces


def test_piecewise_numbers_equal_row_number(spark):
    rnd = random.Random(7)
    data = []
    for _ in range(3000):
        group = None if rnd.random() < 0.4 else rnd.randint(1, 30)
        data.append((group, rnd.randint(1, 400), rnd.randint(1, 5), rnd.choice([None, 1, 2])))
    # a repeated row and a group spanning every piece
    data += [(None, 7, 1, None)] * 3
    df = spark.createDataFrame(data, "g long, t long, s long, x long")
    order = ["t", "s", "x"]
    expected = df.withColumn(
        "rn", F.row_number().over(Window.partitionBy("g").orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    )
    got = numbered_by_pieces(df, "g", order, "rn", piece_width=16)
    key = ["g", "t", "s", "x", "rn"]
    assert sorted(map(tuple, got.select(*key).collect()), key=str) == sorted(
        map(tuple, expected.select(*key).collect()), key=str
    )


def test_numbering_plan_never_windows_over_the_group_alone(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("g"), F.col("id").alias("t"))
    plan = numbered_by_pieces(df, "g", ["t"], "rn", piece_width=8)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 2
    # the row numbers run inside a piece; the window over the bare group sums the counts of pieces
    numbers, sums = sorted(windows, key=lambda line: "row_number" not in line)
    assert "row_number" in numbers and "_piece" in numbers.rsplit("], [", 2)[1]
    assert "sum(_n" in sums and "row_number" not in sums
