"""Held-out accuracy of the classifier and the mix that raking reaches."""

from __future__ import annotations

import numpy as np

from riskcards.llm import quality
from riskcards.llm.mixing import mix_documents, mixed_documents, rake, rake_table
from riskcards.llm.quality import document_quality, quality_scorer


def test_held_out_accuracy(spark, sf001):
    scored = document_quality(spark, sf001)
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    got = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert len(got) > 30 and (got.predicted == got.quality).mean() > 0.93
    assert scored.where("score NOT BETWEEN 0 AND 1 OR score IS NULL OR isnan(score)").count() == 0


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.0), (1, "", 0.0), (None, "a b", 0.0), (3, "x" * 90_000, 0.0), (4, "### ###", 0.0)], "doc_id long, text string, score double")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r[0] for r in docs.select(quality_scorer(docs, none)("text")).collect()] == [0.5] * 5
    some = spark.createDataFrame([(3, 1), (4, 0), (4, 0), (9, 1), (1, None)], "doc_id long, quality int")
    good, bad = [r[0] for r in docs.where("doc_id > 2").orderBy("doc_id").select(quality_scorer(docs, some)("text")).collect()]
    assert good > bad
    empty = docs.where("doc_id > 9")
    assert empty.select(quality_scorer(empty, some)("text")).count() == 0


def test_raking_meets_targets_and_bounds():
    tokens = np.array([900.0, 50, 30, 20])
    rows, columns = np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])
    taken = rake(tokens, [rows, columns], [np.array([0.5, 0.5]), np.array([0.6, 0.4])], 60)
    assert np.allclose([taken[:2].sum(), taken[::2].sum(), taken.sum()], [30, 36, 60], rtol=1e-3)
    assert (rake(tokens, [rows], [np.array([0.0, 1.0])], 500) <= tokens).all()


def test_mix_of_documents(spark, sf001):
    rng = np.random.default_rng(0)
    rows = [(i, "word " * int(rng.integers(5, 40)), ["a", "a", "a", "b", None][i % 5], ["en", "de"][i // 5 % 2], 1) for i in range(6000)]
    rows += [(9000, None, None, None, 1), (9000, "", "c", "en", 1), (None, "x y", "c", "xx", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_tokens int").repartition(4)
    got = mix_documents(df, {"source": {"a": 0.4, "b": 0.3}, "lang": {"en": 0.7, "de": 0.3}}, keep=0.5).toPandas()
    share = got.groupby(got.source.fillna("none")).n_tokens.sum() / got.n_tokens.sum()
    assert abs(share["a"] - 0.4) < 0.03 and abs(share["b"] - 0.3) < 0.03
    assert abs(got[got.lang == "en"].n_tokens.sum() / got.n_tokens.sum() - 0.7) < 0.03
    assert (got.doc_id == 9000).sum() == 2
    assert mix_documents(df.where("doc_id < 0")).count() == 0
    assert 0.6 < mixed_documents(spark, sf001).count() / 1000 < 0.95


def test_every_source_has_its_own_weight(spark):
    rows = [(i, "word " * 20, f"s{i % 1500}" if i < 6000 else "big", "en") for i in range(12_000)]
    rows += [(20_000 + i, "word " * 20, "rare", "en") for i in range(3)]  # the smallest source of 1502
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").repartition(4)
    got = mix_documents(df, {"source": {"rare": 0.0, "big": 0.2}}, keep=0.5).toPandas()
    assert (got.source == "rare").sum() == 0
    assert abs((got.source == "big").mean() - 0.2) < 0.02


def test_raking_a_table_equals_raking_arrays(spark):
    rows = [(i, "word " * (5 + i % 7), "abbcccc"[i % 7], ["en", "de", None][i % 3]) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    targets = {"source": {"a": 0.1, "b": 0.3}, "lang": {"en": 0.4, "de": 0.3}}
    arrays, table = [{r.doc_id: r.probability for r in mix_documents(df, targets, keep=0.5, in_memory=n).collect()} for n in (1000, 0)]
    assert arrays.keys() == table.keys() and np.allclose([arrays[i] for i in arrays], [table[i] for i in arrays])


def test_table_rounds_stop_at_what_a_cell_has(spark):
    tokens = np.array([900.0, 50, 30, 20])
    cells = [(int(t), str(i // 2), str(i % 2), "0", [0.1, 0.9][i // 2], [0.6, 0.4][i % 2], 1.0) for i, t in enumerate(tokens)]
    df = spark.createDataFrame(cells, "tokens long, level_source string, level_lang string, level_topic string, share_source double, share_lang double, share_topic double")
    got = {(int(r.level_source), int(r.level_lang)): r["take"] for r in rake_table(df, 500, rounds=3).collect()}
    rows, columns = np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])
    want = rake(tokens, [rows, columns, rows * 0], [np.array([0.1, 0.9]), np.array([0.6, 0.4]), np.array([1.0])], 500, rounds=3)
    assert np.allclose([got[k] for k in zip(rows, columns)], want)


def test_votes_of_the_nearest_by_brute_force(monkeypatch):
    """Made-up vectors with many ties: every vote is worked out one by one."""
    rng = np.random.default_rng(3)
    vectors = rng.integers(-1, 2, (400, 5)).astype(np.float32) / 2
    labels = (rng.random(400) < 0.2).astype(float)
    texts = rng.integers(-1, 2, (60, 5)).astype(np.float32) / 2
    monkeypatch.setattr(quality, "latent_vectors", lambda texts, projection: texts)
    got = quality.vote(texts, None, vectors, labels)
    for text, score in zip(texts, got):
        close = vectors @ text
        near = sorted(range(400), key=lambda i: (-close[i], i))[: quality.NEIGHBOURS]
        weight = [max(0.0, min(1.0, float(close[i]))) ** 8 * 0.5 / (labels.mean() if labels[i] else 1 - labels.mean()) for i in near]
        want = (sum(w for w, i in zip(weight, near) if labels[i]) + 0.05) / (sum(weight) + 0.1)
        assert abs(score - want) < 1e-6
