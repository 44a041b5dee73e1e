"""Mixing sources to target weights along a time-varying curriculum.

Each source gets a share of all words by its weight, at most `max_repeat`
times its own size.  Its documents form a stream in keyed-hash order: whole
passes first, then a last pass that stops where the target is met.  A
source's weight may change during training; the integral of its schedule is
its cumulative demand for words, and inverting that tells at which moment of
the training (0 to 1) each document comes up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.llm.frames import WORD, stored

Schedule = Sequence[tuple[float, float]]

#: Weights by the source's place in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: For each weight (moment, relative weight) knots, linear between them: heavy sources lead, light ones follow.
SCHEDULES: tuple[Schedule, ...] = (((0.0, 1.25), (1.0, 0.75)), ((0.0, 1.0), (1.0, 1.0)), ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5)))
HASH_RANGES = 4096


def moment_of(share: Column, schedule: Schedule) -> Column:
    """The moment by which `share` (0 to 1) of a source's words is due: the inverse of the schedule's integral."""
    areas = [(t1 - t0) * (a + b) / 2 for (t0, a), (t1, b) in zip(schedule, schedule[1:])]
    total, before, result = sum(areas), 0.0, None
    pieces = []
    for ((t0, a), (t1, b)), area in zip(zip(schedule, schedule[1:]), areas):
        due = F.greatest(share * total - before, F.lit(0.0))
        slope = (b - a) / (t1 - t0)
        # a*x + slope*x*x/2 = due, solved without cancellation and also right for slope 0
        x = F.when(due > 0, 2 * due / (a + F.sqrt(F.greatest(a * a + 2 * slope * due, F.lit(0.0))))).otherwise(0.0)
        before += area
        pieces.append((before / total, F.least(t0 + x, F.lit(t1))))
    for limit, moment in reversed(pieces):
        result = moment if result is None else F.when(share <= limit, moment).otherwise(result)
    return result


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeat: int = 3) -> DataFrame:
    """Target words per source from (source, source_size), one row per source.

    Filling works like water under a lid: in the order of lid height per
    weight, a source is capped when the level reached by those left would
    lift it over `max_repeat` times its size.  The windows run over the list
    of sources alone.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_lid = Window.orderBy("lid", "place")
    before, everything = by_lid.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    cap = max_repeat * F.col("source_size").cast("double")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("lid", cap / F.col("weight"))
        .withColumn("level", left / left_weight)
        .withColumn("open_level", F.when(F.col("level") < F.col("lid"), F.col("level")))
        .withColumn("final_level", F.first("open_level", ignorenulls=True).over(by_lid.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select(
            "source",
            "source_size",
            "place",
            F.coalesce(F.least(F.col("weight") * F.col("final_level"), cap), cap).alias("target"),
        )
    )


def mix(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    weights: Sequence[int] = WEIGHTS,
    schedules: Sequence[Schedule] = SCHEDULES,
    max_repeat: int = 3,
    seed: int = 0,
) -> DataFrame:
    """What the mix takes of every document.

    Returns `kept`, a struct of the columns in `carry`, beside size,
    source_size, target, taken and positions, the moment of each pass over the
    document (null for documents that the mix leaves out).  A null text has
    size 0, a null source is a source of its own, repeated rows are documents
    of their own, an empty table gives no rows.

    A source's stream is ordered by a keyed hash of id and text.  Sums over
    equal hash ranges give each range its offset, so that no task ever orders a
    whole source.
    """
    sized = docs.select(
        F.struct(*carry).alias("kept"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("rank"),
    ).withColumn("slot", F.pmod("rank", F.lit(HASH_RANGES)).cast("int"))
    if "text" not in carry:  # narrow rows: count the words once
        sized = stored(sized, "mix-sizes")
    slots = stored(sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")), "mix-slots")
    targets = source_targets(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")), weights, max_repeat)
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slots.select(
        F.col("source").alias("slot_source"),
        F.col("slot").alias("slot_no"),
        F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("slot_offset"),
    )
    offsets = offsets.join(targets, F.col("slot_source").eqNullSafe(F.col("source"))).drop("source")

    ahead = Window.partitionBy("source", "slot").orderBy("rank", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("in_slot", F.coalesce(F.sum("size").over(ahead), F.lit(0))).join(
        offsets, F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("slot") == F.col("slot_no"))
    )
    start, size, total = F.col("slot_offset") + F.col("in_slot"), F.col("size"), F.col("source_size")
    passes = F.when(total > 0, F.floor(F.col("target") / total)).otherwise(0)
    last_pass = F.round(F.col("target") - passes * total).cast("bigint")
    taken = passes * size + F.greatest(F.lit(0), F.least(size, last_pass - start))

    def moments(schedule: Schedule) -> Column:
        last = F.ceil(F.col("taken") / size).cast("int") - 1
        return F.transform(
            F.sequence(F.lit(0), last), lambda i: moment_of(F.least((start + i * total) / F.col("target"), F.lit(1.0)), schedule)
        )

    positions = moments(schedules[0])
    for k, schedule in enumerate(schedules[1:], 1):
        positions = F.when(F.col("place") % len(schedules) == k, moments(schedule)).otherwise(positions)
    return placed.withColumn("taken", taken.cast("bigint")).select(
        "kept", "size", "source_size", "target", "taken", F.when(F.col("taken") > 0, positions).alias("positions")
    )


def mix_report(docs: DataFrame) -> DataFrame:
    """`mix` with the doc_id as a column, range-sorted by the first moment of training that shows the document."""
    return (
        mix(docs)
        .select(F.col("kept.doc_id").alias("doc_id"), "size", "source_size", "target", "taken", "positions")
        .orderBy(F.col("positions")[0].asc_nulls_last(), "doc_id")
    )


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: one row per pass over a document, range-sorted by training position.

    Keeps all rows' columns and texts as they are.  In the last pass, a source
    meets its target within one document; that one is taken whole if at least
    half of it is due, else left out.  Documents without words are left out.
    """
    mixed = mix(docs, carry=docs.columns, **options).where(F.col("taken") > 0)
    passes = mixed.select("kept", "size", "taken", F.posexplode("positions").alias("pass", "position"))
    due = F.col("taken") - F.col("pass") * F.col("size")
    return passes.where(2 * due >= F.col("size")).orderBy("position").select("kept.*")
