"""How far the sources of each language differ in the words they use.

Arrow's compute functions turn texts into counts inside the tasks: lower-case,
split, dictionary-encode, and a hash group-by per slice of texts, so that the
shuffle sees one row per word, source and task instead of one per occurrence.
The merged counts are dealt by word into columnar shards; each shard holds a
block of words for all sources of a language and adds its part to every pair's
distance.

Probabilities are whole numbers of billionths, smoothed and rounded down, so
that every sum is exact in whatever order it is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.llm.frames import stored
from claimbook.operators.joins import joinable

#: What separates words: every ASCII character that is no letter.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Text bytes that are split at once, and rows of counts that a task merges before it passes them on.
SLICE_BYTES, MERGE_ROWS = 8 << 20, 1 << 20
#: Rows of counts in one columnar shard, roughly; cells of its matrix that are compared at once.
SHARD_ROWS, BLOCK_CELLS = 50_000, 1 << 21
UNIT, SMOOTHING = 1_000_000_000, 5
GROUP, TERM = ["lang", "source"], ["lang", "source", "term"]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """Runs of rows with about SLICE_BYTES of text each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield pa.Table.from_batches([batch.slice(a, b - a)])


def count_terms(texts: pa.Table) -> pa.Table:
    """(lang, source, term, n, docs) of a slice: occurrences and documents of every term."""
    words = pc.split_pattern_regex(pc.ascii_lower(texts["text"]), SEPARATORS).combine_chunks()
    flat = pa.table({"row": pc.list_parent_indices(words), "term": pc.list_flatten(words)})
    flat = flat.filter(pc.not_equal(flat["term"], ""))
    encoded = flat["term"].combine_chunks().dictionary_encode()
    by_row = pa.table({"row": flat["row"], "code": encoded.indices}).group_by(["row", "code"]).aggregate([([], "count_all")])
    found = pa.table(
        {"lang": texts["lang"].take(by_row["row"]), "source": texts["source"].take(by_row["row"]), "code": by_row["code"], "n": by_row["count_all"]}
    )
    found = found.group_by([*GROUP, "code"]).aggregate([("n", "sum"), ([], "count_all")])
    return pa.table(
        [found["lang"], found["source"], encoded.dictionary.take(found["code"].combine_chunks()), found["n_sum"], found["count_all"]],
        [*TERM, "n", "docs"],
    )


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) over all documents, with a row of the empty term for every group that occurs."""

    def merged(parts: list[pa.Table]) -> pa.Table:
        total = pa.concat_tables(parts).group_by(TERM).aggregate([("n", "sum"), ("docs", "sum")])
        return total.select([*TERM, "n_sum", "docs_sum"]).rename_columns([*TERM, "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for batch in batches:
            for texts in _slices(batch):
                groups = texts.group_by(GROUP).aggregate([([], "count_all")])
                marks = pa.table([groups["lang"], groups["source"], pa.repeat("", len(groups)), pa.repeat(0, len(groups)), groups["count_all"]], [*TERM, "n", "docs"])
                parts += [marks, count_terms(texts)]
                rows += len(parts[-1])
                if rows > MERGE_ROWS:
                    parts = [merged(parts)]
                    rows = len(parts[0])
                    if rows > MERGE_ROWS // 2:
                        yield from parts.pop().combine_chunks().to_batches()
                        rows = 0
        if parts:
            yield from merged(parts).combine_chunks().to_batches()

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", *GROUP)])
    partial = filled.mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")
    return partial.groupBy(*TERM).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def probability(count: Column, total: Column, terms: Column) -> Column:
    """1 + the smoothed share in billionths, rounded down; decimals keep the product exact."""
    share = F.lit(UNIT).cast("decimal(11,0)") * (count + SMOOTHING).cast("decimal(19,0)")
    whole = F.greatest(total + SMOOTHING * terms, F.lit(1))  # 0 only in a language without kept terms
    return F.call_function("div", share, whole.cast("decimal(19,0)")) + 1


def _distances(left: str, right: str):
    """For one shard of one language: each pair of sources with the summed distance over the shard's terms."""

    def run(key: tuple, counts: pa.Table, groups: pa.Table) -> pa.Table:
        order = np.argsort(np.array(groups["source"].to_pylist(), object), kind="stable")
        names = groups["source"].take(pa.array(order)).combine_chunks()
        absent = groups["absent"].to_numpy()[order]
        sums = np.zeros((len(names), len(names)), np.int64)
        if len(counts):
            place = pc.index_in(counts["source"], names).to_numpy()
            term = counts["term"].combine_chunks().dictionary_encode()
            code, p = term.indices.to_numpy(), counts["p"].to_numpy()
            by_term = np.argsort(code, kind="stable")
            place, code, p = place[by_term], code[by_term], p[by_term]
            width = max(1, BLOCK_CELLS // len(names))
            for first in range(0, len(term.dictionary), width):
                a, b = np.searchsorted(code, (first, first + width))
                block = np.repeat(absent[:, None], min(width, len(term.dictionary) - first), axis=1)
                block[place[a:b], code[a:b] - first] = p[a:b]
                for i in range(len(names)):
                    sums[i] += np.abs(block - block[i]).sum(axis=1)
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        lang = pa.repeat(pa.scalar(key[0].as_py(), pa.string()), len(one))
        return pa.table([lang, names.take(pa.array(one)), names.take(pa.array(other)), pa.array(sums[one, other])], ["lang", left, right, "value"])

    return run


def divergences(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Pairwise distances of the sources of each language, and the terms that mark each source.

    Returns lang, source, part, item, value and rank.  Part 'pair' has one row
    per other source of the language: the summed distance of their smoothed
    probabilities over the terms found in `min_docs` documents of the language.
    Part 'term' has up to `top` terms that the source uses more than its language.

    Null texts, languages and sources count as empty ones; repeated rows are
    documents of their own; a language without kept terms has distances of 0; an
    empty table gives no rows; further columns are ignored.
    """
    everywhere = Window.partitionBy("lang", "term")
    counts = stored(
        term_counts(docs).withColumns(
            {"lang_n": F.sum("n").over(everywhere), "lang_docs": F.sum("docs").over(everywhere), "is_first": F.col("source") == F.min("source").over(everywhere)}
        ).where((F.col("term") == "") | (F.col("lang_docs") >= min_docs)),
        "term-counts",
    )
    kept = F.col("term") != ""
    sizes = counts.groupBy(*GROUP).agg(F.sum("n").alias("total"), F.count_if(kept & F.col("is_first")).alias("firsts"))
    sizes = stored(sizes, "source-sizes")
    langs = sizes.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("firsts").alias("terms"))
    groups = stored(
        sizes.drop("firsts").join(joinable(langs, "lang"), "lang").withColumn("absent", probability(F.lit(0), F.col("total"), F.col("terms"))), "source-totals"
    )
    rated = counts.where(kept).join(groups, GROUP).select(
        *TERM, "lang_n", "lang_total", "terms", probability(F.col("n"), F.col("total"), F.col("terms")).alias("p")
    )

    shards = 1 + counts.count() // SHARD_ROWS
    dealt = rated.select("lang", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"), "source", "term", "p")
    everyone = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard"), "source", "absent")
    parts = dealt.groupBy("lang", "shard").cogroup(everyone.groupBy("lang", "shard")).applyInArrow(
        _distances("source", "item"), "lang string, source string, item string, value bigint"
    )
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    above = F.col("p") - probability(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    marks = rated.select(*GROUP, F.col("term").alias("item"), above.alias("value")).where("value > 0")
    best = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    ranked = [
        part.withColumn("rank", F.row_number().over(best)).select(*GROUP, F.lit(name).alias("part"), "item", "value", "rank")
        for name, part in (("pair", pairs), ("term", marks))
    ]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
