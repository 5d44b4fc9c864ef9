"""Vector search against exact distances, and fingerprints against their definition."""

from __future__ import annotations

import math

import numpy as np

from riskcards.llm import vector_search
from riskcards.llm.fingerprints import compare_with_next, fingerprint, fingerprint_documents, likeness
from riskcards.llm.vector_search import nearest_vectors


def test_recall_ties_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 150)
    monkeypatch.setattr(vector_search, "LEAST_BLOCK", 100)
    rng = np.random.default_rng(0)
    data = rng.standard_normal((800, 24)).astype(np.float32)
    data[300:340] = data[10]  # many copies of one vector
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(data)]
    rows += [(5000, None, 0.0), (5001, [0.0] * 24, 0.0), (5002, [None] + [1.0] * 23, 0.0), (5003, [math.nan] * 24, 0.0), (5004, [math.inf] * 24, 0.0), (5005, [1.0], 0.0), (None, [1.0] * 24, 0.0), rows[3]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score double").repartition(5)
    got = {}
    for r in nearest_vectors(df, df.where("vec_id % 20 = 10 OR vec_id > 4999")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(10, 800, 20))
    hits = 0
    for q, found in got.items():
        found.sort()
        exact = np.sqrt(((data.astype(float) - data[q].astype(float)) ** 2).sum(1))
        want = [int(i) for i in np.lexsort((np.arange(800), exact)) if i != q][:10]
        assert [r for r, _, _ in found] == list(range(1, 11))
        assert all(abs(exact[v] - s) < 1e-12 for _, v, s in found)
        hits += len({v for _, v, _ in found} & set(want))
    assert hits >= 0.97 * 10 * len(got)
    assert [v for _, v, _ in sorted(got[10])] == list(range(300, 310))
    assert nearest_vectors(df.where("vec_id < 3"), df.where("vec_id = 1")).count() == 2
    assert nearest_vectors(df.where("vec_id < 0"), df.where("vec_id < 0")).count() == 0


def test_recall_on_embeddings_with_few_exact_distances(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas()
    data = np.array(table["embedding"].tolist(), float)
    ids = table["vec_id"].to_numpy()
    got = {(r.query_id, r.vec_id) for r in vector_search.similar_embeddings(spark, sf001).collect()}
    want = set()
    for q in np.flatnonzero(ids % 100 == 0):
        exact = ((data - data[q]) ** 2).sum(1)
        exact[q] = np.inf
        want |= {(ids[q], ids[i]) for i in np.lexsort((ids, exact))[:10]}
    assert len(got & want) >= 0.97 * len(want)
    # bounds leave few of many vectors to be compared exactly
    rng = np.random.default_rng(4)
    many = rng.standard_normal((20_000, 64))
    many /= np.linalg.norm(many, axis=1)[:, None]
    turn, centre = vector_search.rotation(64, 512), many.mean(0)
    near, error = vector_search.estimate(vector_search.encode(many, centre, turn), many[0], centre, turn)
    exact = ((many - many[0]) ** 2).sum(1)
    assert (np.abs(near - exact) <= error).mean() > 0.99
    assert (near - error <= np.partition(near + error, 10)[10]).mean() < 0.1


def test_edits_and_next_document(spark):
    rng = np.random.default_rng(1)
    texts = {i * 3: " ".join("".join(rng.choice(list("abcdefé😀"), 5)) for _ in range(rng.integers(1, 200))) for i in range(60)}
    texts |= {200: None, 201: "", 202: "x", 203: "ab", 204: "same " * 6000, 205: "same " * 6000}
    df = spark.createDataFrame([(i, t, "") for i, t in texts.items()] + [(None, "lost", "")], "doc_id long, text string, part string").repartition(7)
    ids = sorted(texts)
    for rows in (5_000, 9):
        from riskcards.llm import fingerprints

        dealt = fingerprints.ordered_neighbours
        fingerprints.ordered_neighbours = lambda d, rows=rows: dealt(d, rows)
        try:
            got = {r.doc_id: r for r in compare_with_next(df).collect()}
        finally:
            fingerprints.ordered_neighbours = dealt
        assert sorted(got) == ids
        for i, following in zip(ids, ids[1:] + ids[:1]):
            text, after = texts[i] or "", texts[following] or ""
            quarter = len(text) // 4
            edited = text[: len(text) - quarter] + after[:quarter]
            assert (got[i].n_chars, got[i].edited_text) == (len(text), edited), i
            assert got[i].fingerprint == fingerprint(text).astype(">u4").tobytes().hex()
            assert got[i].near_next == likeness(fingerprint(text), fingerprint(after))
    long = [r for r in got.values() if r.n_chars > 300 and r.doc_id < 200]
    assert np.mean([r.near_edited for r in long]) > 0.3 > 0.05 > np.mean([r.near_next for r in long])
    assert got[204].near_next == 1 and {r.doc_id: r.fingerprint for r in fingerprint_documents(df).collect()}[3] == got[3].fingerprint
    assert compare_with_next(df.where("doc_id < 0")).count() == 0


def test_order_matters():
    a, b = "first passage of the text, " * 1 + "A" + "qwertyuiop" * 3, "zxcvbnm" * 4 + " and then the second one"
    plain, moved = fingerprint(a + b), fingerprint(b + a)
    assert likeness(plain, fingerprint(a + b)) == 1 > likeness(plain, moved)


def test_blocks_return_neighbours_not_candidates(spark):
    """Made-up vectors: what a block returns is final, so no vector has to be fetched again."""
    vectors = spark.createDataFrame([(i, [float(v) for v in np.random.default_rng(i).normal(size=8)]) for i in range(60)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 3)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 9
