"""Removal of byte strings that occur elsewhere, by induced suffix sorting in external memory.

Sorting every suffix of a corpus would take many times its size on disk, so
only suffixes that can matter are sorted.  Every string of `length` bytes is
anchored at one of its half-length substrings, the one with the smallest hash;
equal strings are anchored alike.  Anchors that occur once anywhere rule out
their strings.  The others send their surroundings, aligned at the anchor, to
the shard of that anchor.

A shard sorts its suffixes column by column from the right: the order of one
column is induced from the order of the next, by queues that take each suffix
under (anchor, byte) in the order in which the suffixes behind it stand.
Every suffix carries how many bytes it shares with the one before it; the
induced value is one more than the least value between the two.  A suffix that
shares `length` bytes with a neighbour starts a repeated string.  The texts of a
shard stay on disk, by column, so a shard may be far larger than memory.
"""

from __future__ import annotations

import os
import tempfile
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimbook.llm.repeats import sequence_hashes

#: Window starts hashed at a time, which bounds the arrays that a long text needs.
BLOCK = 1 << 19
#: Text bytes whose repeats are settled before any shuffle.
SLICE_BYTES = 8 << 20
#: Surroundings sorted together, unless one anchor has more; rows in a block of the shard's file.
SHARD_ROWS, FILE_ROWS = 100_000, 1 << 13
BYTE_HASHES = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)
#: Stands beyond the ends of a text; no UTF-8 text has this byte.
BEYOND = 0xFF


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first start, last start, hash): which starts of `length`-byte strings each anchor stands for."""
    gram, found = length // 2, []
    for at in range(0, len(text) - length + 1, BLOCK):
        raw = np.frombuffer(text, np.uint8, min(BLOCK + length - 1, len(text) - at), at)
        key = sequence_hashes(BYTE_HASHES[raw], np.arange(len(raw) - gram + 1), gram, 0)
        low, width, span = key & ~np.uint64(BLOCK * 2 - 1) | np.arange(len(key), dtype=np.uint64), 1, length - gram + 1
        while 2 * width <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[: len(low) - span + width], low[span - width :])
        place = (low & np.uint64(BLOCK * 2 - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        found.append((place[first] + at, first + at, np.append(first[1:], len(place)) - 1 + at, key[place[first]]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)


def _text_slices(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[list[tuple]]:
    """Lists of (text, *columns) with about SLICE_BYTES of text."""
    part, size = [], 0
    for batch in batches:
        values = [batch.column(c) for c in ("text", *columns)]
        for i in range(batch.num_rows):
            part.append(tuple(v[i].as_py() for v in values))
            size += len(part[-1][0])
            if size >= SLICE_BYTES:
                yield part
                part, size = [], 0
    if part:
        yield part


def _repeated_anchors(rows: DataFrame, length: int) -> DataFrame:
    """(row, places): anchors that occur more than once, each as (anchor, first start, last start).

    An anchor that comes twice within a slice is settled there: its first place
    stands for all in the shuffle, the others travel under their row's key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _text_slices(batches, "row"):
            found = [anchors(text, length) for text, _ in part]
            row = np.repeat(np.array([r for _, r in part], np.int64), [len(f[0]) for f in found])
            anchor, first, last, key = (np.concatenate(c) for c in zip(*found))
            _, lead, group, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            known, later = (count > 1)[group], lead[group] != np.arange(len(key))
            key = np.where(later, row.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15), key).view(np.int64)
            shape = (anchor - first << 16 | last - first).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row), pa.array(key), pa.array(first.astype(np.int32)), pa.array(shape), pa.array(known)], ["row", "key", "first", "shape", "known"]
            )

    found = rows.mapInArrow(run, "row bigint, key bigint, first int, shape int, known boolean")
    met = found.withColumn("alike", F.count("*").over(Window.partitionBy("key"))).where("alike > 1 OR known")
    return met.groupBy("row").agg(F.collect_list("first").alias("firsts"), F.collect_list("shape").alias("shapes"))


def _surroundings(rows: DataFrame, length: int) -> DataFrame:
    """(key, row, start, left, right, bytes) of every repeated anchor: the strings it stands for, from `start`.

    Surroundings found twice within a slice are repeated for certain, so their
    rows get the finished span (bytes null) and one copy without a row goes out
    for the others to compare with.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for part in _text_slices(batches, "row", "firsts", "shapes"):
            alike: dict[tuple[bytes, int], list] = {}
            for text, row, firsts, shapes in part:
                for first, shape in sorted(zip(firsts, shapes)):
                    left, right = shape >> 16, shape & 0xFFFF
                    around = text[first : first + right + length]
                    met = alike.setdefault((digest(around), left), [digest(around[left : left + length // 2]), right, around, []])
                    met[3].append((row, first))
            out, spans = [], {}
            for (_, left), (key, right, around, places) in alike.items():
                one = len(places) == 1
                out.append((key, places[0][0] if one else None, places[0][1], left, right, around))
                for row, first in () if one else places:
                    spans.setdefault(row, []).append((first, first + right + length))
            for row, covered in spans.items():
                for start, end in joined(covered):
                    out.append((row.to_bytes(8), row, start, 0, end - start, None))
            columns = list(zip(*out)) or [[]] * 6
            for at in range(0, len(out), 1 << 13):
                yield pa.RecordBatch.from_arrays([pa.array(c[at : at + (1 << 13)], t) for c, t in zip(columns, types)], names)

    types, names = [pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()], ["key", "row", "start", "left", "right", "around"]
    return rows.mapInArrow(run, "key binary, row bigint, start int, left int, right int, around binary")


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans that overlap or touch, made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


class Shard:
    """Surroundings of whole anchors, by column in a scratch file of the task; only order and shared lengths are in memory.

    The file belongs to one attempt of one task and is gone when that ends; a
    task that starts anew on another executor writes its own.
    """

    def __init__(self, length: int) -> None:
        self.length, self.reach = length, length - length // 2
        self.width = self.reach + length
        self.file, self.waiting = tempfile.TemporaryFile(), []
        self.rows, self.groups = array("q"), array("q")  # four numbers a row, and its anchor

    def add(self, group: int, row: int | None, start: int, left: int, right: int, around: bytes) -> None:
        before = self.reach - left
        self.waiting.append(bytes([BEYOND]) * before + around + bytes([BEYOND]) * (self.width - before - len(around)))
        self.rows.extend((-1 if row is None else row, start - before, before, before + right))
        self.groups.append(group)
        if len(self.waiting) == FILE_ROWS:
            self._write()

    def _write(self) -> None:
        block = np.frombuffer(b"".join(self.waiting), np.uint8).reshape(-1, self.width)
        full = np.zeros((self.width, FILE_ROWS), np.uint8)
        full[:, : len(block)] = block.T
        self.file.write(full.tobytes())
        self.waiting = []

    def _column(self, c: int) -> np.ndarray:
        size = self.width * FILE_ROWS
        parts = [os.pread(self.file.fileno(), FILE_ROWS, at * size + c * FILE_ROWS) for at in range(-(-len(self.groups) // FILE_ROWS))]
        return np.frombuffer(b"".join(parts), np.uint8)[: len(self.groups)]

    def repeated(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, start, end) of the bytes that repeated strings cover around each anchor."""
        if self.waiting:
            self._write()
        self.file.flush()
        n, group = len(self.groups), np.array(self.groups)
        row, origin, low, high = np.array(self.rows).reshape(-1, 4).T
        follows = np.concatenate((group[1:] == group[:-1], [False]))  # holds for every column, as groups keep their places
        order, shared = np.arange(n), np.zeros(n + 1, np.int32)
        first, last = np.full(n, self.width), np.full(n, -1)
        for c in range(self.width - 1, -1, -1):
            if self.reach <= c < self.reach + self.length // 2:
                shared[1:n] += follows[:-1]  # the anchor itself is equal in all rows of its group
            else:
                order, shared = self._induced(order, shared, group << 8 | self._column(c)[order])
            if c <= self.reach:
                long = shared[:n] >= self.length
                long[:-1] |= long[1:]
                at = order[long]
                at = at[(low[at] <= c) & (c <= high[at])]
                first[at] = c
                last[at] = np.maximum(last[at], c)
        hit = (last >= 0) & (row >= 0)
        self.file.close()
        return row[hit], (origin + first)[hit], (origin + last + self.length)[hit]

    @staticmethod
    def _induced(order: np.ndarray, shared: np.ndarray, queue: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order and shared lengths with one more byte in front; `queue` is (anchor, that byte) by the order so far."""
        n = len(order)
        taken = np.argsort(queue, kind="stable") if (queue[1:] < queue[:-1]).any() else np.arange(n)
        queue = queue[taken]
        same = np.flatnonzero(queue[1:] == queue[:-1]) + 1
        lengths = np.zeros(n + 1, np.int32)
        if len(same):
            between = np.stack((taken[same - 1] + 1, taken[same] + 1), axis=1).ravel()
            lengths[same] = np.minimum.reduceat(shared, between)[::2] + 1
        return order[taken], lengths


def _covered(around: DataFrame, length: int) -> DataFrame:
    """(row, start, end): bytes covered by repeated strings, from surroundings that come sorted by anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, group, last = Shard(length), 0, None
        for batch in batches:
            done = []
            for key, row, start, left, right, text in zip(*(batch.column(c).to_pylist() for c in ("key", "row", "start", "left", "right", "around"))):
                if text is None:
                    done.append((row, start, start + right))
                    continue
                if key != last:
                    group, last = group + 1, key
                    if len(shard.groups) >= SHARD_ROWS:
                        yield _spans(*shard.repeated())
                        shard = Shard(length)
                shard.add(group, row, start, left, right, text)
            yield _spans(*(np.array(done, np.int64).reshape(-1, 3).T))
        if shard.groups:
            yield _spans(*shard.repeated())

    return around.mapInArrow(run, "row bigint, start int, end int")


def _spans(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(row), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["row", "start", "end"])


def remove_repeated_bytes(docs: DataFrame, length: int = 400, partitions: int | None = None) -> DataFrame:
    """Each row's UTF-8 bytes without those covered by a `length`-byte string that also starts elsewhere.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept,
    the bytes left.  Strings are compared within and across documents, never
    over their ends, on the input as it is.  A null text is empty, repeated
    rows are copies of each other, a null doc_id stays null, an empty table
    gives no rows, further columns are ignored.

    `docs` should come from stored files, as rows are numbered in reading order.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), text).repartition(
        partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), "row"
    )
    around = _surroundings(rows.join(_repeated_anchors(rows, length), "row"), length).repartition("key").sortWithinPartitions("key")
    spans = _covered(around, length).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found, out = batch.column("text"), batch.column("spans").to_pylist(), []
            for i, spans in enumerate(found):
                data, at, kept = texts[i].as_py(), 0, []
                gone = joined([(s["start"], s["end"]) for s in spans or ()])
                for start, end in gone:
                    kept.append(data[at:start])
                    at = end
                out.append((len(data), sum(b - a for a, b in gone), len(gone), b"".join([*kept, data[at:]])))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return rows.join(spans, "row", "left").mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_bytes_report(docs: DataFrame, length: int = 400) -> DataFrame:
    """`remove_repeated_bytes` with the kept bytes as their SHA-256."""
    return remove_repeated_bytes(docs, length).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
