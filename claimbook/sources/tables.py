"""Reading the source tables and splitting the shared code table.

Every table is read from Parquet and conformed to its declared schema with
casts that Catalyst drops when the stored type already matches, so column
pruning and filter pushdown still reach the scan.  Extra stored columns are
kept after the declared ones.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimbook.sources.schemas import SOURCE_SCHEMAS


def _require_columns(columns: list[str], schema: T.StructType) -> None:
    present = {c.lower() for c in columns}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing declared columns: {', '.join(missing)}")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Casts the declared columns to their types, keeps extra columns after them.

    A declared column that the input lacks is an error: silently inventing it
    would hide a broken export.
    """
    _require_columns(df.columns, schema)
    present = {c.lower(): c for c in df.columns}
    declared = [F.col(present[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [F.col(c) for c in df.columns if c.lower() not in {f.name for f in schema.fields}]
    return df.select(*declared, *extra)


def read_source(spark: SparkSession, source_dir: str, name: str, keep_extra_columns: bool = False) -> DataFrame:
    """Reads one source table, `<source_dir>/<name>.parquet`, with its declared types.

    A declared column that the files lack raises an error, as the reader would
    fill it with nulls.  By default only declared columns exist; with
    `keep_extra_columns` the stored schema is conformed, keeping any extra
    export columns after the declared ones.
    """
    path = os.path.join(source_dir, f"{name}.parquet")
    exported = spark.read.parquet(path)
    if keep_extra_columns:
        return conform(exported, SOURCE_SCHEMAS[name])
    _require_columns(exported.columns, SOURCE_SCHEMAS[name])
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)


@dataclass
class Sources:
    """The source tables of one export, read lazily by name.

    Tables can also be supplied directly (for example as in-memory test
    rows or streaming micro-batches) through `tables`; those are conformed to
    the declared schema as well.
    """

    spark: SparkSession
    source_dir: str | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # Rows that lie together by bill then also meet by bill and line, without moving again.
        self.spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        self.tables = {k: conform(v, SOURCE_SCHEMAS[k]) for k, v in self.tables.items()}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            if self.source_dir is None:
                raise KeyError(f"table {name} was not supplied")
            self.tables[name] = read_source(self.spark, self.source_dir, name)
        return self.tables[name]

    def as_exported(self, name: str) -> DataFrame:
        """A table with every stored column, the declared ones conformed and first."""
        if name in self.tables or self.source_dir is None:
            return self[name]
        return read_source(self.spark, self.source_dir, name, keep_extra_columns=True)

    def replace(self, **tables: DataFrame) -> "Sources":
        """A copy with some tables swapped, e.g. receipts replaced by a micro-batch."""
        merged = dict(self.tables)
        merged.update(tables)
        return Sources(self.spark, self.source_dir, merged)

    # --- code sets of master_codes ---------------------------------------

    def code_set(self, name: str) -> DataFrame:
        return self["master_codes"].where(F.col("code_set") == F.lit(name))

    def employees(self) -> DataFrame:
        """Employees: srno is the employee id, name the last name."""
        return self.code_set("employee").select("srno", "code", "name", "first_name")

    def offices(self) -> DataFrame:
        return self.code_set("office").select("srno", "code", "name")

    def plans(self) -> DataFrame:
        """Insurance plans; parent_srno is the plan's carrier."""
        return self.code_set("plan").select("srno", "code", "name", "parent_srno")

    def carriers(self) -> DataFrame:
        return self.code_set("carrier").select("srno", "code", "name")

    def referrals(self) -> DataFrame:
        return self.code_set("referral").select("srno", "code", "name")

    def patient_types(self) -> DataFrame:
        """Patient type codes; they have no srno, the code is the key."""
        return self.code_set("patient_type").select("code", "name")
