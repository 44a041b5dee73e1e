"""Document fingerprints from content-defined chunks.

A rolling gear hash of the last 32 bytes decides where a text is cut, so an
edit moves the cuts around it and no others.  Cuts are normalised: a strict
condition holds before the usual chunk length and a lenient one after it, which
keeps lengths close together.  A fingerprint is the set of chunk digests with
their lengths; how much of one text stands in another is the weight of the
digests they share.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST, USUAL, MOST = 16, 64, 256
#: Top bits of the hash that must be zero for a cut before and after the usual length.
STRICT, LENIENT = np.uint32(0xFF000000), np.uint32(0xF0000000)
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), 1) for b in range(256)], np.uint32)
BLOCK = 1 << 20


def _candidates(text: bytes) -> tuple[list[int], list[int]]:
    """Positions after which the strict and the lenient condition allow a cut, in rising order."""
    strict, lenient = [], []
    for at in range(0, len(text), BLOCK):
        lead = min(at, 31)
        h = GEAR[np.frombuffer(text, np.uint8, min(BLOCK, len(text) - at) + lead, at - lead)]
        for step in (1, 2, 4, 8, 16):  # each step doubles the bytes that a hash covers
            shifted = h.copy()
            shifted[step:] += h[:-step] << np.uint32(step)
            h = shifted
        ends = np.flatnonzero((h[lead:] & LENIENT) == 0)
        lenient += (ends + at + 1).tolist()
        strict += (ends[(h[lead:][ends] & STRICT) == 0] + at + 1).tolist()
    return strict, lenient


def chunk_lengths(text: bytes) -> dict[int, int]:
    """Bytes of the text under each 48-bit chunk digest."""
    found: dict[int, int] = {}
    strict, lenient = _candidates(text)
    digest, at, n = xxhash.xxh3_64_intdigest, 0, len(text)
    while at < n:
        k = bisect_left(strict, at + LEAST)
        end = strict[k] if k < len(strict) else n
        if end >= at + USUAL:
            k = bisect_left(lenient, at + USUAL)
            end = min(lenient[k] if k < len(lenient) else n, at + MOST, n)
        key = digest(text[at:end]) >> 16
        found[key] = found.get(key, 0) + end - at
        at = end
    return found


def write_fingerprint(lengths: dict[int, int]) -> str:
    return ",".join([f"{key:012x}{lengths[key]:x}" for key in sorted(lengths)])


def containment(part: dict[int, int], whole: dict[int, int]) -> float:
    """The share of `part`, by length, whose chunks `whole` has too; 1 for two empty texts."""
    if not part:
        return float(not whole)
    return sum(min(n, whole[key]) for key, n in part.items() if key in whole) / sum(part.values())


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the following text's beginning."""
    k = len(text) // 4
    return text[: len(text) - k] + following[:k]


def in_id_order(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """(range, follows, doc_id, text): id ranges that each end with the row that comes next.

    There are as many ranges as shuffle partitions, however many documents, cut
    at quantiles of the ids.  Each range's first row also goes, marked, to the
    range before; the last range gets the first row of all.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col("doc_id"), F.lit(-(2**63))).cast("bigint").alias("place")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), order)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile("place", [i / n for i in range(1, n)], 0.2 / n))) if n > 1 else []
    rows = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="place", outputCol="range").transform(rows) if cuts else rows.withColumn("range", F.lit(0.0))
    heads = [tuple(r) for r in rows.groupBy("range").agg(F.min("place")).orderBy("range").collect()]  # one row a range
    before = [(place, heads[i - 1][0]) for i, (_, place) in enumerate(heads)] or [(0, 0.0)]
    heads_of = spark.createDataFrame(before, "place bigint, before double")
    following = rows.join(F.broadcast(heads_of), "place").withColumn("range", F.col("before")).drop("before")
    both = rows.withColumn("follows", F.lit(False)).unionByName(following.withColumn("follows", F.lit(True)))
    return both.repartition(n, "range").sortWithinPartitions("range", "follows", "place", "text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Every row's fingerprint, that of its edited text, and how alike they and the next row's are.

    The edit puts the beginning of the next document by id in place of the last
    quarter.  `near_edited` and `near_next` are the shares of the document found
    in the edited and in the next text.  A null text is empty, rows without an
    id come first, repeated ids follow in the order of their texts, and a lone
    row is its own next.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = None, None
        for batch in batches:
            out = []
            for place, follows, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("range", "follows", "doc_id", "text"))):
                if part == place and last is None:
                    continue  # a repeated first row of the next range
                own = chunk_lengths(text.encode())
                if part == place:
                    out.append(_compared(*last, text, own))
                part, last = place, None if follows else (doc_id, text, own)
            columns = list(zip(*out)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_id_order(docs).select("range", "follows", "doc_id", "text").mapInArrow(run, schema)


def _compared(doc_id: int | None, text: str, own: dict[int, int], next_text: str, following: dict[int, int]) -> tuple:
    changed = edited(text, next_text).encode()
    other = chunk_lengths(changed)
    return (
        doc_id, len(text), hashlib.sha256(changed).hexdigest(), write_fingerprint(own), write_fingerprint(other),
        containment(own, other), containment(own, following),
    )
