"""Approximate nearest neighbours by cosine, with a small-world graph per shard.

Distinct vectors are dealt to shards by hash.  Each shard gets a hierarchical
navigable small-world graph, kept as flat arrays: per layer one row of
neighbour numbers for each of its vectors.  A search enters at the top layer,
walks to the nearest vector of each layer and spreads out on the lowest.
Every query searches every shard and the shards' results are merged.

Vectors are inserted, and queries answered, in blocks: each step of the walk is
taken by all searches of a block at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimbook.llm.frames import stored

#: Vectors in one shard and queries in one slice, roughly.  Every query visits every shard, so shards are as large as one task builds in a minute or two.
SHARD_ROWS, QUERY_ROWS = 32_768, 32_768
LINKS, BEAM, BLOCK = 16, 128, 256


def _cosines(vectors: np.ndarray, near: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return (vectors[near] @ rows[:, :, None])[..., 0]


def _search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` nearest vectors found for each query, and their cosines, best first; -1 fills up.

    `links` holds neighbour numbers by vector, -1 where there are fewer.  Each
    step expands the four best unexpanded vectors of every search that can still
    improve.
    """
    n_queries, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n_queries, len(vectors) + 1), bool)
    seen[:, -1] = True  # number -1
    found = np.full((n_queries, beam), -1)
    score = np.full((n_queries, beam), -np.inf, np.float32)
    width = min(beam, entries.shape[1])
    found[:, :width] = entries[:, :width]
    score[:, :width] = np.where(entries[:, :width] >= 0, _cosines(vectors, entries[:, :width], queries), -np.inf)
    seen[rows, entries[:, :width]] = True
    spent = found < 0
    active = np.arange(n_queries)
    while len(active):
        best = np.where(spent[active], -np.inf, score[active])
        step = min(4, beam)
        pick = np.argpartition(-best, step - 1, axis=1)[:, :step] if step < beam else np.tile(np.arange(beam), (len(active), 1))
        usable = np.take_along_axis(best, pick, 1) > -np.inf
        going = usable.any(axis=1)
        active, pick, usable = active[going], pick[going], usable[going]
        if not len(active):
            break
        spent[active[:, None], pick] = True
        near = np.where(usable[..., None], links[found[active[:, None], pick]], -1).reshape(len(active), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[active[:, None], near]] = -1
        seen[active[:, None], near] = True
        cosine = np.where(near >= 0, _cosines(vectors, near, queries[active]), -np.inf)
        all_found = np.concatenate((found[active], near), axis=1)
        all_score = np.concatenate((score[active], cosine), axis=1)
        all_spent = np.concatenate((spent[active], near < 0), axis=1)
        order = np.argsort(-all_score, axis=1, kind="stable")[:, :beam]
        found[active] = np.take_along_axis(all_found, order, 1)
        score[active] = np.take_along_axis(all_score, order, 1)
        spent[active] = np.take_along_axis(all_spent, order, 1)
    return found, score


def _spread_out(vectors: np.ndarray, near: np.ndarray, score: np.ndarray, links: int) -> np.ndarray:
    """Picks up to `links` of each row's candidates, best first, passing over those nearer to one picked before.

    Places left over go to the best of those passed over, so that no vector is
    left with few links.
    """
    rows, width = near.shape
    order = np.argsort(-score, axis=1, kind="stable")
    near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
    among = vectors[near] @ vectors[near].transpose(0, 2, 1)
    picked = np.zeros((rows, width), bool)
    for k in range(width):
        hidden = (picked[:, :k] & (among[:, k, :k] > score[:, k, None])).any(axis=1)
        picked[:, k] = (near[:, k] >= 0) & ~hidden & (picked.sum(axis=1) < links)
    rank = np.where(near < 0, 2 * width, np.where(picked, 0, width) + np.arange(width))
    chosen = np.take_along_axis(near, np.argsort(rank, axis=1)[:, :links], 1)
    if chosen.shape[1] < links:
        chosen = np.pad(chosen, ((0, 0), (0, links - chosen.shape[1])), constant_values=-1)
    return chosen


def _build_layer(vectors: np.ndarray, links: int) -> np.ndarray:
    """Neighbour numbers of one layer, inserting block after block."""
    graph = np.full((len(vectors), links), -1)
    for at in range(0, len(vectors), BLOCK):
        block = np.arange(at, min(at + BLOCK, len(vectors)))
        inner = vectors[block] @ vectors[block].T
        np.fill_diagonal(inner, -np.inf)
        width = min(links, len(block))
        near = np.argpartition(-inner, width - 1, axis=1)[:, :width]
        score = np.take_along_axis(inner, near, 1)
        near = np.where(score > -np.inf, near + at, -1)
        if at:
            starts = np.linspace(0, at - 1, min(at, 32)).astype(int)
            entry = starts[np.argsort(-(vectors[block] @ vectors[starts].T), axis=1)[:, :4]]
            older, cosine = _search(vectors[:at], graph[:at], vectors[block], entry, 2 * links)
            near, score = np.concatenate((near, older), axis=1), np.concatenate((score, cosine), axis=1)
        graph[block] = _spread_out(vectors, near, np.where(near >= 0, score, -np.inf), links)
        _link_back(vectors, graph, block)
    return graph


def _link_back(vectors: np.ndarray, graph: np.ndarray, block: np.ndarray) -> None:
    """Gives the new vectors' neighbours links back, each keeping the best spread of old and new ones."""
    links = graph.shape[1]
    source, target = np.repeat(block, links), graph[block].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    targets, first, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, counts)
    kept = place < 2 * links  # a hub among the new vectors takes links from this many at once
    newer = np.full((len(targets), min(int(counts.max(initial=0)), 2 * links)), -1)
    newer[np.repeat(np.arange(len(targets)), counts)[kept], place[kept]] = source[kept]
    for at in range(0, len(targets), BLOCK):
        some = targets[at : at + BLOCK]
        near = np.sort(np.concatenate((graph[some], newer[at : at + BLOCK]), axis=1), axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        score = np.where(near >= 0, _cosines(vectors, near, vectors[some]), -np.inf)
        graph[some] = _spread_out(vectors, near, score, links)


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Layers from the lowest up; layer k holds the first n / LINKS**k vectors, the lowest with twice the links."""
    layers, n = [], len(vectors)
    while not layers or n > LINKS:
        layers.append(_build_layer(vectors[:n], LINKS if layers else 2 * LINKS))
        n //= LINKS
    return layers


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Numbers of the nearest vectors found for each query, best first, -1 where there are fewer."""
    top = np.arange(min(len(layers[-1]), 4))
    entry = np.tile(top, (len(queries), 1))
    for layer in reversed(layers[1:]):
        entry = _search(vectors[: len(layer)], layer, queries, entry, 8)[0][:, :4]
    return _search(vectors, layers[0], queries, entry, beam)[0]


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows as 32-bit unit vectors; scaling by the largest component first keeps any finite norm in range."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array([c.flatten() for c in column.chunks]).to_numpy()
    return flat.astype(np.float64).reshape(len(column), -1)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) without repeated rows, ids that are null, and vectors that have no direction."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    return rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector")).distinct()


def build_index(vectors: DataFrame, ids_kept: int, shard_rows: int = SHARD_ROWS) -> tuple[DataFrame, int]:
    """A table with one row per shard, and the number of shards.

    A row holds the shard's vectors, their ids and the layers of its graph as flat arrays.

    Equal vectors are one node with their `ids_kept` smallest ids; more can't
    come among the nearest, as equals rank by id.  Spark drops the others before
    it shuffles.
    """
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    few = vectors.withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= ids_kept)
    nodes = stored(few.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = max(1, -(-nodes.count() // shard_rows))
    nodes = nodes.select(F.size("vector").alias("dim"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "vector", "ids")

    def build(table: pa.Table) -> pa.Table:
        rows = _matrix(table["vector"])
        order = np.random.default_rng(0).permutation(np.lexsort(rows.T))
        rows = rows[order]
        ids = table["ids"].to_pylist()
        layers = build_graph(_unit(rows))
        return pa.table(
            {
                "dim": table["dim"][:1].cast(pa.int32()),
                "shard": table["shard"][:1],
                "vectors": [rows.ravel()],
                "ids": [[x for i in order for x in ids[i] + [None] * (ids_kept - len(ids[i]))]],
                "layer_rows": [[len(layer) for layer in layers]],
                "links": [np.concatenate([layer.ravel() for layer in layers]).astype(np.int32)],
            },
            schema=index_schema,
        )

    index_schema = pa.schema(
        [("dim", pa.int32()), ("shard", pa.int32()), ("vectors", pa.list_(pa.float64())), ("ids", pa.list_(pa.int64())),
         ("layer_rows", pa.list_(pa.int32())), ("links", pa.list_(pa.int32()))]
    )
    schema = "dim int, shard int, vectors array<double>, ids array<bigint>, layer_rows array<int>, links array<int>"
    return stored(nodes.groupBy("dim", "shard").applyInArrow(build, schema), "graphs"), shards


def _layers(layer_rows: np.ndarray, links: np.ndarray) -> list[np.ndarray]:
    layers, at = [], 0
    for k, n in enumerate(layer_rows.tolist()):
        width = LINKS if k else 2 * LINKS
        layers.append(links[at : at + n * width].reshape(n, width))
        at += n * width
    return layers


def nearest(embeddings: DataFrame, every: int = 50, k: int = 5, shard_rows: int = SHARD_ROWS, beam: int = BEAM) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each vector whose id `every` divides.

    A query's own id is no candidate; ties go to the smaller id; the score is
    the cosine in double precision of the vectors as given.  Only vectors of
    equal length compare.  Null, zero and non-finite vectors and rows without an
    id take no part; repeated rows count once.
    """
    vectors = usable_vectors(embeddings)
    index, shards = build_index(vectors, k + 1, shard_rows)
    asked = stored(vectors.where(F.col("vec_id") % every == 0), "queries")
    slices = max(1, -(-asked.count() // QUERY_ROWS))
    queries = asked.select(
        F.size("vector").alias("dim"), F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int").alias("slice"), F.col("vec_id").alias("query_id"), "vector"
    ).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    graphs = index.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))

    def search(graph: pa.Table, questions: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
        if len(graph) and len(questions):
            asked_rows, query_ids = _matrix(questions["vector"]), questions["query_id"].to_numpy()
            rows = graph["vectors"][0].values.to_numpy().reshape(-1, asked_rows.shape[1])
            ids = graph["ids"][0].values.to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            layers, units = _layers(graph["layer_rows"][0].values.to_numpy(), graph["links"][0].values.to_numpy()), _unit(rows)
            for at in range(0, len(asked_rows), BLOCK):
                own, some = query_ids[at : at + BLOCK], asked_rows[at : at + BLOCK]
                near = search_graph(units, layers, _unit(some), beam)[:, : 4 * (k + 1)]
                dots = np.einsum("qcd,qd->qc", rows[near], some)
                cosine = dots / np.linalg.norm(rows[near], axis=2) / np.linalg.norm(some, axis=1)[:, None]
                cosine[near < 0] = np.nan
                who = ids[near]
                good = ~np.isnan(cosine)[..., None] & ~np.isnan(who.astype(float)) & (who != own[:, None, None])
                q, c, _ = np.nonzero(good)
                found.append((own[q], who[good].astype(np.int64), cosine[q, c]))
        query, vec, score = map(np.concatenate, zip(*found))
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        first = np.searchsorted(query, query)
        best = np.arange(len(query)) - first < k
        return pa.table({"query_id": query[best], "vec_id": vec[best], "score": score[best]})

    keys = ("dim", "shard", "slice")
    found = graphs.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    place = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
