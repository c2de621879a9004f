"""Vector operators against brute force and archives by round trip, on small rows with odd ones among them."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from casebook.llm import hamming_search, vector_dedup, warc_bundles

VECTORS = "vec_id long, embedding array<float>, label int"
NAN, INF = float("nan"), float("inf")
ODD = [(900, None, 1), (901, [0.0] * 8, 1), (902, [NAN] * 8, 1), (903, [INF] + [1.0] * 7, 1), (904, [None] + [1.0] * 7, 1), (905, [1.0] * 8, None)]


def vectors(seed, n):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 8)).astype(np.float32)
    x[n // 2 :] = x[: n - n // 2] + rng.normal(scale=0.15, size=(n - n // 2, 8)).astype(np.float32)
    x[5] = x[6] = x[7]
    x[8] = x[7] * 3
    return x, rng.integers(0, 2, n)


def test_links_equal_all_pairs(spark):
    x, label = vectors(0, 300)
    label[5:9] = 0
    rows = [(i, [float(v) for v in x[i]], int(label[i])) for i in range(len(x))]
    frame = spark.createDataFrame(rows + ODD, VECTORS).repartition(3)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    root = np.arange(len(x))
    for _ in range(20):
        root = np.array([root[near[i]].min() for i in range(len(x))])
    want = {i: (int(near[i].sum()) - 1, int(root[i]), bool(root[i] == i)) for i in range(len(x))} | {r[0]: (0, r[0], True) for r in ODD}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_vectors(frame).collect()}
    assert got == want
    assert vector_dedup.near_vectors(frame.filter("false")).count() == 0


def test_small_cells_lose_no_link(spark):
    x, _ = vectors(1, 240)
    rows = spark.createDataFrame([(i, 0, 8, [float(v) for v in x[i]], 1) for i in range(9, 240)], "id long, label long, size int, vec array<float>, copies long")
    unit = x[9:].astype(float) / np.linalg.norm(x[9:].astype(float), axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    found = vector_dedup.links(rows, 0.93, cell_rows=20).filter("n is not null").groupBy("id").agg(F.sum("n").alias("n")).collect()
    assert {r.id: r.n for r in found} == {i + 9: int(n) for i, n in enumerate(want) if n}


def test_neighbours_match_brute_force(spark):
    x, _ = vectors(2, 400)
    x *= np.linspace(0.5, 2, 400, dtype=np.float32)[:, None]
    x[20] = x[40]
    frame = spark.createDataFrame([(i, [float(v) for v in x[i]], 0) for i in range(400)] + ODD[:5] + [(906, [1.0], 0)], VECTORS)
    got = hamming_search.nearest_vectors(frame, F.col("vec_id") % 20 == 0, k=10, block_rows=150).toPandas()
    hits = 0
    for q in range(0, 400, 20):
        own = got[got["query_id"] == q].sort_values("rank")
        score = x.astype(float) @ x[q].astype(float)
        score[q] = -np.inf
        assert list(own["rank"]) == list(range(1, 11)) and np.allclose(own["score"], score[own["vec_id"]], rtol=1e-12)
        assert list(own["vec_id"]) == sorted(own["vec_id"], key=lambda v: (-own.set_index("vec_id")["score"][v], v))
        hits += len(set(own["vec_id"]) & set(np.lexsort([np.arange(400), -score])[:10]))
    assert hits >= 0.9 * 200
    few = hamming_search.nearest_vectors(frame.filter("vec_id < 5"), F.col("vec_id") % 20 == 0)
    assert few.count() == 4 and hamming_search.nearest_vectors(frame.filter("false"), F.lit(True)).count() == 0


PAGES = [(3, "http://a/", "x" * 200), (1, None, "x" * 200), (2, "http://b/\r\nWARC-Type: no", "short"), (4, "u", "short"), (5, "u", None),
         (6, "u", "é\r\n\r\n" * 50), (7, "u", "y" * 3_000_000), (None, "u", "x" * 200)]


def test_archives_give_back_the_pages(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2)
    index = warc_bundles.write_bundles(warc_bundles.page_records(pages), str(tmp_path), frame_bytes=1000)
    found = {r.record_id: r for r in warc_bundles.read_records(index, str(tmp_path)).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        r, body = found[f"urn:page:{'' if page_id is None else page_id}"], (html or "").encode()
        assert r.payload_digest == hashlib.sha256(body).hexdigest()
        if page_id == 3:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "urn:page:1", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, body)
    one = warc_bundles.read_records(index.filter("record_id = 'urn:page:6'"), str(tmp_path)).collect()
    assert [bytes(r.payload).decode() for r in one] == ["é\r\n\r\n" * 50]
    assert warc_bundles.write_bundles(warc_bundles.page_records(pages.filter("false")), str(tmp_path)).count() == 0
