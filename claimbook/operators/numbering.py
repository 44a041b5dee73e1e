"""Row numbering that stays balanced when one group holds a large share of rows.

`row_number() OVER (PARTITION BY g ORDER BY o)` sends each group to a single
task.  For visits and patients that is a problem: every bill without a visit
id shares the null group, and a single patient can own a large share of all
lines.  `numbered_by_pieces` gives the same numbers without that bottleneck:

1. Each row gets a piece, a range of the leading order column (bill id), so a
   piece never splits rows that compare unequal in the wrong order.
2. Rows are numbered inside (group, piece) with an ordinary window; a piece
   is bounded by the span of bill ids it covers.
3. Rows per (group, piece) are counted with a partial aggregate; a running
   sum over the counts of earlier pieces of the same group gives each piece
   its offset.  That window sees one row per piece, not per line.
4. The offsets join back on (group, piece), which is also how step 2 left the
   rows partitioned, so the big side is not shuffled again.

Everything is a pure function of the row values: a lost executor recomputes
the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PIECE_WIDTH = 1 << 16  # bill ids per piece


def _asc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def numbered_by_pieces(
    df: DataFrame,
    group_col: str,
    order_cols: list[str | Column],
    name: str,
    piece_col: str | None = None,
    piece_width: int = DEFAULT_PIECE_WIDTH,
) -> DataFrame:
    """Adds `name` = row_number() over (partition by group_col order by order_cols).

    Nulls in `group_col` form one group, nulls sort first.  `piece_col` is
    the leading, integral order column (the first of `order_cols` by default).
    """
    lead = piece_col or order_cols[0]
    lead_col = F.col(lead) if isinstance(lead, str) else lead
    g_null, g_val, piece = f"_{name}_gnull", f"_{name}_gval", f"_{name}_piece"
    keyed = (
        df.withColumn(g_null, F.col(group_col).isNull())
        .withColumn(g_val, F.coalesce(F.col(group_col), F.lit(0).cast(df.schema[group_col].dataType)))
        .withColumn(piece, F.floor(lead_col / F.lit(piece_width)))
    )
    keys = [g_null, g_val, piece]
    local_name = f"_{name}_local"
    local = keyed.withColumn(
        local_name,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*[_asc(c) for c in order_cols])),
    )
    before = (
        Window.partitionBy(g_null, g_val)
        .orderBy(piece)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_name = f"_{name}_offset"
    offsets = (
        keyed.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(offset_name))
    )
    return (
        local.join(offsets, on=keys, how="inner")
        .withColumn(name, (F.col(local_name) + F.col(offset_name)).cast("int"))
        .drop(g_null, g_val, piece, local_name, offset_name)
    )


def numbered(df: DataFrame, group_cols: list[str], order_cols: list[str | Column], name: str) -> DataFrame:
    """Plain row_number for groups that are bounded by nature (the lines of one bill)."""
    w = Window.partitionBy(*group_cols).orderBy(*[_asc(c) for c in order_cols])
    return df.withColumn(name, F.row_number().over(w))


def total_before(df: DataFrame, group_col: str, date_col: str, order_cols: list[str], value_col: str, name: str) -> DataFrame:
    """Adds `name`, the sum of `value_col` over the group's earlier rows by date (nulls last) and `order_cols`.

    Rows are summed up within a month, and months by their totals, so a group
    with a large share of all rows is spread over its months.
    """
    month = f"_{name}_month"
    keyed = df.withColumn(month, F.coalesce(F.date_format(date_col, "yyyyMM").cast("int"), F.lit(2**31 - 1)))
    within = Window.partitionBy(group_col, month).orderBy(date_col, *order_cols).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group_col).orderBy(month).rowsBetween(Window.unboundedPreceding, -1)
    totals = keyed.groupBy(group_col, month).agg(F.sum(value_col).alias("_total"))
    totals = totals.select(group_col, month, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    summed = keyed.withColumn("_within", F.coalesce(F.sum(value_col).over(within), F.lit(0)))
    return summed.join(totals, [group_col, month]).withColumn(name, F.col("_within") + F.col("_before")).drop(month, "_within", "_before")
