"""Data-quality checks: the declared model tests and checks of the source exports.

Every check returns its violations as a DataFrame (empty means it passes)
or a small summary with one row per tested rule.  Nothing is collected to
the driver: counts are aggregates, and the violating rows stay distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions import money
from claimbook.operators import billing, charges
from claimbook.sources import MONEY_SUM, Sources

# --- generic rules --------------------------------------------------------------


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` is null, all columns unchanged, repeats included."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of `column` held by more than one row, with n_rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > F.lit(1))
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-null values of `column` outside `values`, with n_rows."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-null values of child.`column` missing from parent.`field`, with n_rows.

    Rows are counted per value first, so a value that fills half the table
    meets the parents as one row.
    """
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    counts = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def data_test_summary(
    billing_lines: DataFrame, staged_receipts: DataFrame, charge_ledger: DataFrame, receipt_ledger: DataFrame,
    patients: DataFrame,
) -> DataFrame:
    """The five declared tests of the ledger models with their failure counts."""

    def row(model: str, column: str, test: str, failures: DataFrame) -> DataFrame:
        return failures.select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.lit(test).alias("test"),
            F.col("failures").cast("bigint").alias("failures"),
        )

    def count_rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failures"))

    parts = [
        row("billing_lines", "tran_id", "not_null", count_rows(check_not_null(billing_lines.select("tran_id"), "tran_id"))),
        row("staged_receipts", "receipt_id", "unique", count_rows(check_unique(staged_receipts.select("receipt_id"), "receipt_id"))),
        row("staged_receipts", "receipt_id", "not_null", count_rows(check_not_null(staged_receipts.select("receipt_id"), "receipt_id"))),
        row(
            "charge_ledger", "row_type", "accepted_values",
            count_rows(check_accepted_values(charge_ledger.select("row_type"), "row_type", ["C"])),
        ),
        row(
            "receipt_ledger", "patient_id", "relationships",
            check_relationships(receipt_ledger.select("patient_id"), "patient_id", patients, "id").agg(
                F.coalesce(F.sum("n_rows"), F.lit(0)).alias("failures")
            ),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == F.lit(0))


# --- checks of the source exports ------------------------------------------------

SOURCE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("bill_headers", ("tran_id",)),
    ("bill_lines", ("tran_id", "sr_id")),
    ("case_codes", ("tran_id", "sr_id")),
    ("payer_lines", ("tran_id", "sr_id", "line_id")),
    ("receipts", ("receipt_id",)),
    ("patients", ("id",)),
    ("patient_type_assignments", ("srno",)),
    ("procedure_codes", ("billing_id",)),
    ("fee_prices", ("schedule_id", "period_id", "cpt_code")),
)


def key_check(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Null keys, duplicated key values and rows beyond the first of each key."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    flagged = df.select(*keys, any_null.alias("_null_key"))
    nulls = flagged.agg(F.sum(F.col("_null_key").cast("bigint")).alias("null_key_rows"))
    counts = flagged.where(~F.col("_null_key")).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    dups = counts.agg(
        F.sum(F.when(F.col("_n") > 1, 1).otherwise(0)).cast("bigint").alias("duplicated_keys"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("excess_rows"),
    )
    label = F.struct(F.lit(table).alias("table_name"), F.lit(", ".join(keys)).alias("key_columns"))
    both = nulls.select(label.alias("t"), "null_key_rows", F.lit(None).cast("bigint").alias("duplicated_keys"),
                        F.lit(None).cast("bigint").alias("excess_rows")).unionByName(
        dups.select(label.alias("t"), F.lit(None).cast("bigint").alias("null_key_rows"), "duplicated_keys", "excess_rows")
    )
    return both.groupBy("t").agg(
        F.coalesce(F.sum("null_key_rows"), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce(F.sum("duplicated_keys"), F.lit(0)).cast("bigint").alias("duplicated_keys"),
        F.coalesce(F.sum("excess_rows"), F.lit(0)).cast("bigint").alias("excess_rows"),
    ).select("t.table_name", "t.key_columns", "null_key_rows", "duplicated_keys", "excess_rows")


def source_key_checks(src: Sources) -> DataFrame:
    out: DataFrame | None = None
    for table, keys in SOURCE_KEYS:
        part = key_check(src[table], table, keys)
        out = part if out is None else out.unionByName(part)
    assert out is not None
    return out


# child table, child columns, parent label, parent frame builder
def _reference_specs(src: Sources) -> list[tuple[str, tuple[str, ...], str, DataFrame, tuple[str, ...]]]:
    patients = src["patients"]
    headers = src["bill_headers"]
    lines = src["bill_lines"]
    payers = src["payer_lines"]
    receipts = src["receipts"]
    codes = src["procedure_codes"]
    employees, offices = src.employees(), src.offices()
    plans, carriers, referrals = src.plans(), src.carriers(), src.referrals()
    types = src.patient_types()
    payer_key = ("tran_id", "sr_id", "line_id")
    return [
        ("bill_headers", ("patient_id",), "patients.id", patients, ("id",)),
        ("receipts", ("patient_id",), "patients.id", patients, ("id",)),
        ("patient_type_assignments", ("patient_id",), "patients.id", patients, ("id",)),
        ("bill_lines", ("tran_id",), "bill_headers.tran_id", headers, ("tran_id",)),
        ("payer_lines", ("tran_id", "sr_id"), "bill_lines.tran_id+sr_id", lines, ("tran_id", "sr_id")),
        ("aging_entries", payer_key, "payer_lines.tran_id+sr_id+line_id", payers, payer_key),
        (
            "receipt_allocations", ("srv_tran_id", "srv_sr_id", "line_id"),
            "payer_lines.tran_id+sr_id+line_id", payers, payer_key,
        ),
        ("receipt_allocations", ("tran_id",), "receipts.receipt_id", receipts, ("receipt_id",)),
        ("bill_lines", ("billing_id",), "procedure_codes.billing_id", codes, ("billing_id",)),
        ("bill_headers", ("doctor_id",), "employee", employees, ("srno",)),
        ("bill_headers", ("perf_provider_id",), "employee", employees, ("srno",)),
        ("bill_headers", ("createdby_id",), "employee", employees, ("srno",)),
        ("bill_lines", ("createdby_id",), "employee", employees, ("srno",)),
        ("receipts", ("doctor_id",), "employee", employees, ("srno",)),
        ("bill_headers", ("office_id",), "office", offices, ("srno",)),
        ("receipts", ("office_id",), "office", offices, ("srno",)),
        ("payer_lines", ("insurance_id",), "plan", plans, ("srno",)),
        ("receipts", ("insurance_id",), "plan", plans, ("srno",)),
        ("receipts", ("insurance_carrier_id",), "carrier", carriers, ("srno",)),
        ("patients", ("referral_party_id",), "referral", referrals, ("srno",)),
        ("patient_type_assignments", ("patient_type",), "patient_type", types, ("code",)),
    ]


def reference_check(
    child: DataFrame, child_table: str, child_cols: Sequence[str], parent_label: str, parent: DataFrame,
    parent_cols: Sequence[str],
) -> DataFrame:
    """Child rows without null parts whose key has no parent row, and their distinct values."""
    pkeys = [f"_p{i}" for i in range(len(parent_cols))]
    parent_keys = parent.select(*[F.col(c).alias(k) for c, k in zip(parent_cols, pkeys)]).distinct()
    c = child.select(*child_cols)
    for col in child_cols:
        c = c.where(F.col(col).isNotNull())
    cond = None
    for col, k in zip(child_cols, pkeys):
        term = F.col(col) == F.col(k)
        cond = term if cond is None else cond & term
    per_value = c.groupBy(*child_cols).agg(F.count(F.lit(1)).alias("_n")).join(parent_keys, cond, "left_anti")
    child_label = "+".join(f"{child_table}.{col}" if i == 0 else col for i, col in enumerate(child_cols))
    return per_value.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).cast("bigint").alias("orphan_values"),
    ).select(F.lit(child_label).alias("child"), F.lit(parent_label).alias("parent"), "orphan_rows", "orphan_values")


def source_reference_checks(src: Sources) -> DataFrame:
    out: DataFrame | None = None
    for child_table, child_cols, parent_label, parent, parent_cols in _reference_specs(src):
        part = reference_check(src[child_table], child_table, child_cols, parent_label, parent, parent_cols)
        out = part if out is None else out.unionByName(part)
    assert out is not None
    return out


def duplicate_line_exports(src: Sources) -> DataFrame:
    """Bill lines exported more than once, and whether the copies are identical.

    Duplicated keys are found with a partial count first; only those lines'
    full rows (notes included) are then compared, so the wide rows of the
    unique majority are never shuffled.
    """
    lines = src["bill_lines"]
    dup_keys = (
        lines.groupBy("tran_id", "sr_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > F.lit(1))
    )
    dup_rows = lines.join(dup_keys.select("tran_id", "sr_id"), ["tran_id", "sr_id"], "left_semi")
    row = F.struct(*[F.col(c) for c in lines.columns])
    same = dup_rows.groupBy("tran_id", "sr_id").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return dup_keys.join(same, ["tran_id", "sr_id"], "inner").select(
        "tran_id", "sr_id", "n_rows", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def orphan_allocations(src: Sources) -> DataFrame:
    """Allocations whose payer line or receipt does not exist, with the reason."""
    a = src["receipt_allocations"]
    payer_keys = src["payer_lines"].select(
        F.col("tran_id").alias("_pt"), F.col("sr_id").alias("_ps"), F.col("line_id").alias("_pl")
    ).distinct().withColumn("_has_payer", F.lit(True))
    receipt_ids = (
        src["receipts"].select(F.col("receipt_id").alias("_rid")).where(F.col("_rid").isNotNull()).distinct()
        .withColumn("_has_receipt", F.lit(True))
    )
    joined = a.join(
        payer_keys,
        (a["srv_tran_id"] == F.col("_pt")) & (a["srv_sr_id"] == F.col("_ps")) & (a["line_id"] == F.col("_pl")),
        "left",
    ).join(receipt_ids, a["tran_id"] == F.col("_rid"), "left")
    no_payer = F.col("_has_payer").isNull()
    no_receipt = F.col("_has_receipt").isNull()
    reason = (
        F.when(no_payer & no_receipt, F.lit("neither"))
        .when(no_payer, F.lit("no payer line"))
        .when(no_receipt, F.lit("no receipt"))
    )
    return joined.where(no_payer | no_receipt).select(
        "tran_id", "srv_tran_id", "srv_sr_id", "line_id", "amount", reason.alias("reason")
    )


def fee_period_overlaps(src: Sources) -> DataFrame:
    """Pairs of periods of one schedule and code that both contain some day.

    The price list is a fixed-size table, and the join emits only pairs whose
    open intervals (from_date, to_date) intersect.
    """
    f = src["fee_prices"].where(F.col("from_date").isNotNull() & F.col("to_date").isNotNull()).select(
        "schedule_id", "cpt_code", "period_id", "from_date", "to_date"
    ).distinct()
    a = f.alias("a")
    b = f.alias("b")
    first_day = F.date_add(F.greatest(F.col("a.from_date"), F.col("b.from_date")), 1)
    last_day = F.date_sub(F.least(F.col("a.to_date"), F.col("b.to_date")), 1)
    cond = (
        (F.col("a.schedule_id") == F.col("b.schedule_id"))
        & (F.col("a.cpt_code") == F.col("b.cpt_code"))
        & (F.col("a.period_id") < F.col("b.period_id"))
        & (first_day <= last_day)
    )
    pairs = a.join(b, cond, "inner").select(
        F.col("a.schedule_id").alias("schedule_id"),
        F.col("a.cpt_code").alias("cpt_code"),
        F.col("a.period_id").alias("period_a"),
        F.col("b.period_id").alias("period_b"),
        first_day.alias("first_day"),
        last_day.alias("last_day"),
    )
    return pairs.groupBy("schedule_id", "cpt_code", "period_a", "period_b").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )


def unpriced_reason() -> Column:
    return (
        F.when(F.col("fee_schedule_id").isNull(), F.lit("no schedule"))
        .when(F.col("lookup_date").isNull(), F.lit("no date"))
        .when(F.col("_code_priced").isNull(), F.lit("code not priced"))
        .when(F.col("period_id").isNull(), F.lit("outside periods"))
        .otherwise(F.lit("price null"))
    )


def unpriced_lines(src: Sources, rows: DataFrame) -> DataFrame:
    """Billing rows without allowed amount and why the fee lookup failed."""
    priced = src["fee_prices"].select(
        F.col("schedule_id").alias("_ps"), F.col("cpt_code").alias("_pc")
    ).distinct().withColumn("_code_priced", F.lit(True))
    missing = rows.where(F.col("allowed_amt").isNull())
    joined = missing.join(
        priced, (F.col("fee_schedule_id") == F.col("_ps")) & (F.col("lookup_code") == F.col("_pc")), "left"
    )
    return joined.select(
        "tran_id", "sr_id", "fee_schedule_id", "lookup_code", "lookup_date", unpriced_reason().alias("reason")
    )


def shown_vs_lookup_codes(rows: DataFrame) -> DataFrame:
    """Billing rows whose shown code is not the code their description and fee were found by."""
    return rows.where(~F.col("billing_id").eqNullSafe(F.col("lookup_code"))).select(
        "tran_id", "sr_id", "form_flag", "billing_id", "lookup_code", "cpt_descr", "allowed_amt"
    )


def bill_total_mismatches(src: Sources) -> DataFrame:
    """Bills whose printed total differs from the sum of their exported lines.

    Repeated line exports count each time, so a doubled export shows here
    too.  A null total or a null line sum counts as a value of its own.
    """
    lines = src["bill_lines"].groupBy("tran_id").agg(
        F.sum("amount").cast("decimal(28,2)").alias("line_total"), F.count(F.lit(1)).alias("n_lines")
    )
    headers = src["bill_headers"].select("tran_id", "bill_no", "total_amt")
    return (
        headers.join(lines, "tran_id", "inner")
        .where(~F.col("total_amt").cast("decimal(28,2)").eqNullSafe(F.col("line_total")))
        .select(
            "tran_id", "bill_no", "total_amt", "line_total", "n_lines",
            (F.col("total_amt") - F.col("line_total")).cast("decimal(28,2)").alias("difference"),
        )
    )


def bills_without_lines(src: Sources) -> DataFrame:
    """Bill headers that no exported line belongs to; the ledger drops them."""
    lines = src["bill_lines"].select("tran_id").where(F.col("tran_id").isNotNull())
    return src["bill_headers"].join(lines, "tran_id", "left_anti").select(
        "tran_id", "bill_no", "patient_id", "office_id", "service_from", "total_amt"
    )


# --- charges on their way into the ledger -------------------------------------------

CHARGE_FATES = (
    "no bill", "unknown code", "unknown patient", "adjustment bill", "no payer line", "no charge line", "charged", "doubled",
)


def charge_leakage(src: Sources) -> DataFrame:
    """Where each bill line's amount ends: charged once, lost on the way, or counted twice.

    Bill lines count once however often they were exported; each takes the
    first fate that applies.  All fates are always listed.
    """
    ins_first = F.col("ins_min_line_id")
    first = F.when(F.coalesce(ins_first, F.lit(0)) != 0, ins_first).otherwise(F.col("min_line_id"))
    rows = charges.charge_rows(src).withColumn("v_charges", charges.charge_measure_columns()["v_charges"])
    reached = rows.groupBy("tran_id", "sr_id").agg(
        F.max(F.coalesce(F.col("adjustment_bill") == "Y", F.lit(False))).alias("adjustment"),
        F.max("has_payer_line").alias("has_payer"),
        F.count_if(F.col("line_id") == first).alias("n_charge_lines"),
        F.sum("v_charges").alias("in_ledger"),
    )
    coded = billing.with_procedure(billing.coded_lines(src), src).select("tran_id", "sr_id", F.lit(True).alias("coded")).distinct()
    billed = src["bill_headers"].select("tran_id", F.lit(True).alias("billed")).distinct()
    lines = src["bill_lines"].groupBy("tran_id", "sr_id").agg(F.max("amount").alias("amount"))
    lines = lines.join(billed, "tran_id", "left").join(coded, ["tran_id", "sr_id"], "left").join(reached, ["tran_id", "sr_id"], "left")
    n = F.col("n_charge_lines")
    fate = F.lit("doubled")
    for name, applies in reversed(
        list(zip(CHARGE_FATES, (F.col("billed").isNull(), F.col("coded").isNull(), n.isNull(), F.col("adjustment"), ~F.col("has_payer"), n == 0, n == 1)))
    ):
        fate = F.when(applies, F.lit(name)).otherwise(fate)
    found = lines.select(fate.alias("fate"), F.lit(1).alias("n"), "amount", "in_ledger")
    listed = src.spark.range(1).select(F.explode(F.array(*map(F.lit, CHARGE_FATES))).alias("fate"), F.lit(0).alias("n"))
    totals = found.unionByName(listed, allowMissingColumns=True).groupBy("fate").agg(
        F.sum("n").alias("line_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("line_amount"),
        F.coalesce(F.sum("in_ledger"), F.lit(0)).cast(MONEY_SUM).alias("ledger_charges"),
    )
    return totals.withColumn("difference", money(F.col("ledger_charges") - F.col("line_amount")))
