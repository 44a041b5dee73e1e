"""Archives and nearest neighbours against plain versions of the same work."""

import hashlib

import numpy as np

from claimbook.llm import neighbours, warc


def test_archives_return_every_page(spark, tmp_path):
    fake = "x" * 50 + "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.1\r\n\r\n"
    pages = [
        (1, "http://a/", "é" * 700), (2, None, "é" * 700), (3, "http://c/\r\nX: y", "é" * 700), (4, "u", None), (5, "u", ""),
        (6, "u", "short"), (7, "u", "short"), (8, "u", fake), (9, "u", fake * 30), (None, "u", "é" * 700), (10, "u", "\r\n\r\n"), (11, "u", "WARC/1.1\r\n"),
    ]
    rows = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    for files in (20_000, 3):
        path = str(tmp_path / f"archives-{files}")
        warc.write_archives(rows.coalesce(1), path, files)
        found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
        assert len(found) == len(pages)
        for page_id, _, html in pages:
            raw, r = (html or "").encode(), found[page_id]
            assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
            revisit = page_id in (1, 2, None)
            assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
            assert r.payload is None if revisit else bytes(r.payload) == raw


def test_small_splits_agree(spark, tmp_path):
    rows = spark.range(300).selectExpr("id AS page_id", "'u' AS url", "concat(repeat('WARC/1.1\\r\\n', int(id % 4)), repeat(string(id), 40)) AS html")
    warc.write_archives(rows.coalesce(1), str(tmp_path / "a"))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        found = {r.page_id: bytes(r.payload).decode() for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert found == {r.page_id: r.html for r in rows.collect()}


def test_neighbours_against_all_pairs(spark):
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(3000, 16)).astype(np.float32)
    vectors[200:260] = vectors[100]  # one vector many times
    odd = [(5000, None), (5050, []), (5100, [0.0] * 16), (5150, [float("nan")] * 16), (None, [1.0] * 16), (5200, [1.0, 2.0]), (100, vectors[100].tolist())]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())] + odd, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest(rows, shard_rows=800).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == set(range(0, 3000, 50))
    for query, got in by_query.items():
        cosine = unit @ unit[query]
        cosine[query] = -2
        best = np.lexsort((np.arange(3000), -np.round(cosine, 12)))[:5]
        assert [r.rank for r in got] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in got], [cosine[r.vec_id] for r in got], atol=1e-12)
        hits += len(set(best.tolist()) & {r.vec_id for r in got})
    assert hits >= 0.9 * 5 * len(by_query)
    assert [r.vec_id for r in by_query[100]] == [200, 201, 202, 203, 204]
    assert neighbours.nearest(rows.where("vec_id < 3")).count() == 2 and neighbours.nearest(rows.where("vec_id < 0")).count() == 0
