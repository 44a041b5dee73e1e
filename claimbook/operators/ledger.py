"""The revenue ledger: both sides conformed to one 50-column layout and combined.

Columns 1-25 identify a row; 26-50 are measures.  Each side pads the other
side's measures with typed zeros, so the two sides union by position with
identical types.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.operators.charges import charge_ledger_side
from claimbook.operators.layout import KEY_COLUMNS, LEDGER_SCHEMA, LEDGER_TYPES
from claimbook.operators.receipts import receipt_ledger_side
from claimbook.sources import Sources



def conform_ledger(side: DataFrame) -> DataFrame:
    """Orders a side's columns as the ledger does; measures it lacks become typed zeros."""
    present = set(side.columns)
    cols = []
    for name, dtype in LEDGER_TYPES:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        elif name in KEY_COLUMNS:
            cols.append(F.lit(None).cast(dtype).alias(name))
        else:
            cols.append(F.lit(0).cast(dtype).alias(name))
    return side.select(*cols)


def charge_ledger(src: Sources, as_of: _dt.date | str | None = None, lines: DataFrame | None = None) -> DataFrame:
    return conform_ledger(charge_ledger_side(src, as_of, lines))


def receipt_ledger(src: Sources, receipts: DataFrame | None = None) -> DataFrame:
    return conform_ledger(receipt_ledger_side(src, receipts))


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union by position that keeps one copy of identical rows."""
    return a.union(b).distinct()


def combine_sides(charges: DataFrame, receipts: DataFrame) -> DataFrame:
    """Both sides by position.  Each side is unique on its 25 keys and row_type
    differs between them, so no row can appear twice and the union needs no
    de-duplicating aggregate."""
    return charges.union(receipts)


def final_ledger(src: Sources, as_of: _dt.date | str | None = None) -> DataFrame:
    return combine_sides(charge_ledger(src, as_of), receipt_ledger(src))


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)
