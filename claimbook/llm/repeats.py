"""Removal of passages that occur elsewhere, by difference-cover anchors.

Two equal passages stand at arbitrary places of their documents.  A difference
cover D of a period v holds, for every distance d, two members that differ by d
modulo v.  Any two equal windows therefore have, within the first v words, a
place that is a cover position in both documents.  So it is enough to hash
short anchors at cover positions: where none repeats, no window does.  Repeated
anchors are then extended: only windows around them are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Difference covers by period, longest first; period 1 hashes every position.
COVERS = {21: (0, 1, 4, 14, 16), 7: (0, 1, 3), 1: (0,)}
#: Words hashed together; repeats within such a slice are settled before any shuffle.
SLICE_WORDS = 400_000

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], np.uint64)
_INVERSES = np.array([pow(int(f), -1, 1 << 64) for f in _FACTORS], np.uint64)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sequence_hashes(words: np.ndarray, starts: np.ndarray, length: int, which: int) -> np.ndarray:
    """64-bit hashes of the `length` word hashes from each start, by differences of one running polynomial sum."""
    power = np.full(len(words) + 1, _FACTORS[which])
    power[0] = 1
    power = np.cumprod(power)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((words if which == 0 else _scramble(words)) * power[:-1])))
    back = np.full(len(words) + 1, _INVERSES[which])
    back[0] = 1
    return _scramble((sums[starts + length] - sums[starts]) * np.cumprod(back)[starts])


def anchor_starts(n: int, window: int) -> np.ndarray:
    """Cover positions of a document of n words at which an anchor fits."""
    period = anchor_period(window)
    starts = (np.arange(0, n, period)[:, None] + np.array(COVERS[period])).ravel()
    return starts[starts <= n - anchor_length(window)]


def anchor_period(window: int) -> int:
    return next(v for v in COVERS if window >= v + v // 3 or v == 1)


def anchor_length(window: int) -> int:
    return window - anchor_period(window) + 1


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n words stand in a run of `length` from one of the starts."""
    steps = np.zeros(n + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps[:-1]) > 0


def window_starts(anchors: np.ndarray, n: int, window: int) -> np.ndarray:
    """Windows that hold a repeated anchor within their first period."""
    reach = anchor_period(window)
    return np.flatnonzero(covered(np.maximum(anchors - reach + 1, 0), reach, n + reach)[: max(0, n - window + 1)])


Choose = Callable[[dict, int], np.ndarray]


def _repeated(rows: DataFrame, choose: Choose, length: int, wide: bool) -> DataFrame:
    """(row, starts): the chosen starts of each row whose `length` words also start anywhere else.

    `choose` gets the row's columns and its number of words.  A sequence that
    comes twice within a slice is settled at once: its first start stands for
    all in the shuffle, the others travel under their row's key.  So even a
    passage found in every document reaches a task no more than once a slice.
    """

    def hashed(chunk: list[tuple[int, list[bytes], np.ndarray]]) -> pa.RecordBatch:
        sizes = np.array([len(words) for _, words, _ in chunk])
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        digest = xxhash.xxh3_64_intdigest
        words = np.fromiter((digest(w) for _, ws, _ in chunk for w in ws), np.uint64, int(offsets[-1]))
        counts = np.array([len(starts) for _, _, starts in chunk])
        at = np.concatenate([starts for _, _, starts in chunk]).astype(np.int64)
        row = np.repeat(np.array([r for r, _, _ in chunk], np.int64), counts)
        places = at + np.repeat(offsets[:-1], counts)
        key = sequence_hashes(words, places, length, 0)
        second = sequence_hashes(words, places, length, 1) if wide else np.zeros(len(key), np.uint64)
        # 95 bits tell windows apart for good; anchors only nominate them, so 48 bits do.
        key, second = (key, second >> np.uint64(33)) if wide else (key >> np.uint64(16), second)
        order = np.lexsort((key, second)) if wide else np.argsort(key, kind="stable")
        same = np.concatenate(([False], (key[order][1:] == key[order][:-1]) & (second[order][1:] == second[order][:-1])))
        later = np.zeros(len(key), bool)
        later[order] = same
        known = later.copy()
        known[order[:-1]] |= same[1:]
        key, second = np.where(later, _scramble(row.view(np.uint64)) >> np.uint64(0 if wide else 16), key), np.where(later, np.uint64(0), second)
        place = np.where(known, -1 - at, at).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(row), pa.array(place), pa.array(key.view(np.int64)), pa.array(second.astype(np.int32))], ["row", "at", "key", "second"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for batch in batches:
            others = [name for name in batch.schema.names if name not in ("row", "doc_id", "text")]
            columns = {name: batch.column(name) for name in others}
            texts = batch.column("text").cast(pa.binary())
            for i, row in enumerate(batch.column("row").to_pylist()):
                words = (texts[i].as_py() or b"").split()
                if len(words) < length:
                    continue
                starts = choose({name: _integers(column[i]) for name, column in columns.items()}, len(words))
                if len(starts):
                    chunk.append((row, words, starts))
                    size += len(words)
                if size >= SLICE_WORDS:
                    yield hashed(chunk)
                    chunk, size = [], 0
        if chunk:
            yield hashed(chunk)

    found = rows.mapInArrow(run, "row bigint, at int, key bigint, second int")
    alike = F.count("*").over(Window.partitionBy("key", "second") if wide else Window.partitionBy("key"))
    met = found.withColumn("alike", alike).where("alike > 1 OR at < 0")
    return met.groupBy("row").agg(F.collect_list(F.when(F.col("at") < 0, -1 - F.col("at")).otherwise(F.col("at"))).alias("starts"))


def _integers(value: pa.Scalar) -> np.ndarray:
    return value.values.to_numpy(zero_copy_only=False) if value.is_valid else np.zeros(0, np.int64)


def remove_repeats(docs: DataFrame, window: int = 35, partitions: int | None = None) -> DataFrame:
    """Each row's text without the words of any `window` consecutive words that also start elsewhere.

    Returns doc_id, n_words, n_removed and kept, the words left joined by one
    blank.  Words are compared unchanged, within and across documents, on the
    input as it is.  A null text has no words; repeated rows count as copies of
    each other; a null doc_id stays null; an empty table gives no rows.

    `docs` should come from stored files, as the rows are numbered in reading
    order.  All steps name the same columns, so that Spark shuffles the texts
    once and reuses that exchange.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
    ).repartition(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), "row")
    anchors = _repeated(rows, lambda _, n: anchor_starts(n, window), anchor_length(window), wide=False)
    anchors = anchors.withColumnRenamed("starts", "anchors")
    passages = _repeated(rows.join(anchors, "row"), lambda row, n: window_starts(row["anchors"], n, window), window, wide=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts, passages = batch.column("text").cast(pa.binary()), batch.column("starts")
            counts, removed, kept = [], [], []
            for i in range(batch.num_rows):
                words = (texts[i].as_py() or b"").split()
                starts = _integers(passages[i])
                if len(starts):
                    gone = covered(starts, window, len(words))
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join([w for w, out in zip(words, gone.tolist()) if not out]))
                else:
                    removed.append(0)
                    kept.append(b" ".join(words))
                counts.append(len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return rows.join(passages, "row", "left").mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def removal_report(docs: DataFrame, window: int = 35) -> DataFrame:
    """`remove_repeats` with the kept text as its SHA-256."""
    return remove_repeats(docs, window).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
