"""Column expressions shared by the ledger models.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimbook.sources.schemas import MONEY_SUM

PATIENT_LINE = -1  # line_id of the patient's share of a bill line

# Labels the ledger shows in place of a missing payer, office or doctor.
ZERO_CHARGE = "(Zero Charge)"
PATIENT_RESPONSIBLE = "Patient Responsible"
PATIENT_PAID = "Patient Paid"
ALL_CARRIERS = "All Insurance Carrier"
ALL_PLANS = "All Insurance Plan"
ALL = "All"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_name(last: str | Column, first: str | Column) -> Column:
    """'Last, First'; null when either part is null."""
    return F.concat(col(last), F.lit(", "), col(first))


def creator_name(last: str | Column, first: str | Column) -> Column:
    """Last name directly followed by first name; null when either is null."""
    return F.concat(col(last), col(first))


def responsible_party_type(ins_category: str | Column) -> Column:
    """Insurance category to responsible-party type: 'I' -> 'CI', 'P' -> 'PI', else 'P'."""
    c = col(ins_category)
    return F.when(c == F.lit("I"), F.lit("CI")).when(c == F.lit("P"), F.lit("PI")).otherwise(F.lit("P"))


def zero_like(x: Column, dtype: T.DataType | None = None) -> Column:
    return F.lit(0).cast(dtype) if dtype is not None else F.lit(0)


def on_charge_line(
    x: Column,
    line_id: str | Column = "line_id",
    min_line_id: str | Column = "min_line_id",
    ins_min_line_id: str | Column = "ins_min_line_id",
    dtype: T.DataType | None = None,
) -> Column:
    """The value a payer line carries for its bill line, so the line counts once.

    When the bill line names a first insurer line (ins_min_line_id neither null
    nor 0), that line carries `x` and every other line carries null.  Otherwise
    the first payer line (min_line_id) carries `x` and the others 0.  A null on
    either side of a comparison counts as unequal.
    """
    ins_min = col(ins_min_line_id)
    lid = col(line_id)
    return F.when(
        F.coalesce(ins_min, F.lit(0)) != F.lit(0),
        F.when(ins_min == lid, x),
    ).otherwise(F.when(col(min_line_id) == lid, x).otherwise(zero_like(x, dtype)))


def as_of_date(as_of: _dt.date | str | None) -> Column:
    """The aging date: a given date, or today's date when none is given."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast(T.DateType())


def age_in_days(as_of: Column, d: str | Column) -> Column:
    """Days from `d` to `as_of`: negative for a future date, null for a null date."""
    return F.datediff(as_of, col(d))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def money_sum(c: Column) -> Column:
    """Sum of money as decimal(28,2); skips nulls, null when all are null."""
    return F.sum(c).cast(MONEY_SUM)


def money(c: Column) -> Column:
    return c.cast(MONEY_SUM)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when either is null or the denominator is 0."""
    return F.when(denominator != F.lit(0), numerator.cast("double") / denominator.cast("double"))
