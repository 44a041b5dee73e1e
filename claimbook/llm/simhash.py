"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

A fingerprint bit is the majority of that bit over the hashes of a document's
word shingles.  To find all fingerprints within `radius` bits, the 64 bits are
cut into groups, each with its own threshold: when the thresholds sum to
radius - groups + 1, any pair within the radius is within the threshold in one
group at least.  Bits that go together are put in one group, and a dynamic
program deals out the thresholds so that the estimated number of candidates is
least.  Candidates are then verified on all 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.llm.frames import column_bytes, map_batches, stored
from claimbook.llm.graphs import connected_components
from claimbook.operators.joins import joinable

BITS = 64
#: Fingerprints that meet under one key are compared among themselves up to this number.
CROWDED = 16_384


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text: ASCII letters in lower case, words split at ASCII white space, shingles with repeats."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        shingles: Iterable[bytes] = [joined]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
        shingles = [joined[a:b] for a, b in zip(starts, (ends[shingle_words - 1 :] - 1).tolist())]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, seed) for s in shingles], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) of every row, fp being the fingerprint's 64 bits as a signed long."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(t, shingle_words) for t in column_bytes(batch, "text")], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    narrow = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_batches(narrow, convert, "doc_id bigint, fp bigint")


def bit_moments(points: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and how many have bits i and j both set, over all of `points`."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float64)
        pairs = (bits.T @ bits).astype(np.int64).ravel()
        cells = np.arange(BITS * BITS + 1, dtype=np.int32)
        return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.append(pairs, len(bits)))], ["cell", "n"])

    cells = map_batches(points.select("fp"), convert, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    total = np.zeros(BITS * BITS + 1, np.int64)
    for row in cells.collect():  # 4097 sums, whatever the input
        total[row.cell] = row.n
    return int(total[-1]), total[:-1].reshape(BITS, BITS)


def correlated_groups(count: int, pairs: np.ndarray, groups: int) -> list[list[int]]:
    """Cuts the bits into equal groups, each grown around a bit from those most correlated with it."""
    share = np.diag(pairs) / max(count, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    link = np.abs(pairs / max(count, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, found = set(range(BITS)), []
    for k in range(groups):
        width = BITS // groups + (k < BITS % groups)
        order = sorted(free)
        seed = max(order, key=lambda b: link[b, order].sum())
        group = sorted(order, key=lambda b: (b != seed, -link[seed, b]))[:width]
        found.append(sorted(group))
        free -= set(group)
    return found


def _within(share: np.ndarray, limit: int) -> float:
    """Chance that two independent fingerprints differ in at most `limit` of bits set with these shares."""
    chance = np.zeros(limit + 1)
    chance[0] = 1.0
    for p in 2 * share * (1 - share):
        chance[1:] = chance[1:] * (1 - p) + chance[:-1] * p
        chance[0] *= 1 - p
    return float(chance.sum())


def _mask(bits: Sequence[int]) -> int:
    return sum(1 << b for b in bits)


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def allot_thresholds(costs: Sequence[Sequence[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds from -1 up, one a group, that sum to `total` at the least cost; costs[k][t + 1] is group k's at t."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in enumerate(group, -1):
                if spent + t not in step or cost + more < step[spent + t][0]:
                    step[spent + t] = (cost + more, [*chosen, t])
        best = step
    return best[total]


def plan_search(points: DataFrame, radius: int) -> list[tuple[int, list[int], int]]:
    """(mask, bits, threshold) of each group of bits to probe.

    Candidates at threshold 0 are counted over all fingerprints; for higher
    thresholds that count is scaled by the chance of so many differences.  The
    cost adds the keys written.  More groups mean fewer bits in each, which
    suits small inputs; fewer groups need more keys but stay selective on
    large ones.
    """
    count, pairs = bit_moments(points)
    plans = {m: correlated_groups(count, pairs, m) for m in range(max(2, radius), radius + 2)}
    groups = [g for plan in plans.values() for g in plan]
    keys = F.explode(
        F.array(*[F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(_mask(g)))).alias("key")) for i, g in enumerate(groups)])
    ).alias("k")
    met = points.select(keys).groupBy("k").count().groupBy("k.part").agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2).alias("pairs"))
    meetings = {r.part: r.pairs for r in met.collect()}  # one row a group of bits
    share, best, at = np.diag(pairs) / max(count, 1), None, 0
    for plan in plans.values():
        costs = []
        for i, group in enumerate(plan, at):
            same = max(_within(share[group], 0), 1e-30)
            balls = [sum(math.comb(len(group), d) for d in range(t + 1)) for t in range(radius + 1)]
            costs.append(
                [0.0] + [count * balls[t] + max(meetings.get(i, 0.0), count * count * same / 2) * _within(share[group], t) / same for t in range(radius + 1)]
            )
        at += len(plan)
        cost, chosen = allot_thresholds(costs, radius - len(plan) + 1)
        if best is None or cost < best[0]:
            best = (cost, [(_mask(g), g, t) for g, t in zip(plan, chosen) if t >= 0])
    return best[1]


def _flips(bits: Sequence[int], limit: int) -> list[int]:
    """Masks that flip up to `limit` of the bits."""
    return [_signed(_mask(c)) for d in range(limit + 1) for c in combinations(bits, d)]


def _roots(points: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of its component's first one, among links within the radius."""
    label, step = np.arange(len(points)), max(1, 2_000_000 // len(points))
    while True:
        before = label.copy()
        for at in range(0, len(points), step):
            near = np.bitwise_count(points[at : at + step, None] ^ points[None]) <= radius
            label[at : at + step] = np.where(near, label[None], len(points)).min(axis=1)
        while (label[label] != label).any():
            label = label[label]
        if (label == before).all():
            return label


def link_points(points: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of distinct fingerprints within `radius` bits.

    Fingerprints that share a key are compared in one task and give one link
    each at most, not all pairs.  A key shared by more than `CROWDED`
    fingerprints is not gathered: its members meet at midpoints instead.  Two
    fingerprints are within the radius exactly when a value within half of it,
    rounded up, of one is within the other half of the other, and few
    fingerprints can be that near to one value.
    """
    keys = None
    for part, (mask, bits, threshold) in enumerate(plan_search(points, radius)):
        own = F.col("fp").bitwiseAND(F.lit(_signed(mask)))
        flips = F.array(*[F.lit(x) for x in _flips(bits, threshold)])
        spread = F.explode(F.transform(flips, lambda x: own.bitwiseXOR(x))) if threshold else own
        rows = points.select("fp", F.lit(part).alias("part"), spread.alias("key"))
        keys = rows if keys is None else keys.union(rows)
    shared = stored(keys.groupBy("part", "key").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    met = keys.join(shared, ["part", "key"])

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        a, b = [], []
        for members in batch.column("members"):
            group = np.sort(members.values.to_numpy(zero_copy_only=False))
            roots = _roots(group.view(np.uint64), radius)
            linked = roots != np.arange(len(group))
            a.append(group[roots[linked]])
            b.append(group[linked])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    groups = met.where(F.col("n") <= CROWDED).groupBy("part", "key").agg(F.collect_list("fp").alias("members"))
    links = map_batches(groups.select("members"), convert, "a bigint, b bigint")
    if not shared.where(F.col("n") > CROWDED).isEmpty():
        links = links.union(_midpoint_links(met.where(F.col("n") > CROWDED).select("fp").distinct(), radius))
    return links


def _midpoint_links(points: DataFrame, radius: int) -> DataFrame:
    """Links through shared midpoints; exact for even radii, for odd ones the pairs are verified."""
    flips = F.array(*[F.lit(x) for x in _flips(range(BITS), (radius + 1) // 2)])
    near = points.select("fp", F.explode(F.transform(flips, lambda x: F.col("fp").bitwiseXOR(x))).alias("middle"))
    if radius % 2 == 0:
        first = near.groupBy("middle").agg(F.min("fp").alias("a"), F.collect_set("fp").alias("all"))
        return first.select("a", F.explode("all").alias("b")).where("a != b")
    pairs = near.withColumnRenamed("fp", "a").join(near.withColumnRenamed("fp", "b"), "middle").where("a < b")
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    component_id is the smallest doc_id reachable over links of at most
    `radius` differing bits.  Texts without words, null ones included, have
    fingerprint zero and link like any other.  Repeated rows stay; a null
    doc_id never names a component unless all its members lack an id.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    points = stored(found.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "points")
    roots = connected_components(link_points(points.select("fp"), radius))
    rooted = points.join(roots, points.fp == roots.node, "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(named, "root").select("fp", "component_id"), "components")
    return found.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest doc_id; all other rows stay.

    Rows are told apart by number, not by id: different texts under one id both
    stay, rows without an id come after those with one.  `docs` should come from
    stored files, as rows are numbered in reading order.
    """
    row = "_near_duplicate_row"
    rows = docs.withColumn(row, F.monotonically_increasing_id())
    found = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle_words, radius).select(F.col("doc_id").alias(row), "component_id")
    members = stored(found.join(rows.select(row, F.col("doc_id").cast("bigint").alias("doc_id")), row), "group-members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    stays = members.groupBy("component_id").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1").select("component_id", F.col(f"first.{row}").alias("stays"))
    gone = members.join(joinable(stays, "component_id"), "component_id").where(F.col(row) != F.col("stays")).select(row)
    return rows.join(stored(gone, "duplicates"), row, "left_anti").drop(row)
