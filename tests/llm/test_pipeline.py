"""The corpus pipeline keeps its table's shape and acts on planted cases."""

from __future__ import annotations

import random

import corpus_pipeline
from riskcards.llm.mixing import mix_documents


def test_stages_on_documents_with_planted_cases(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = corpus_pipeline.run(spark, sf001)
    assert got.columns == ["doc_id", "n_tokens", "ids"] and 300 < got.count() < docs.count()

    rng = random.Random(8)  # invented texts with one shared passage, one near copy and one copy
    text = {i: " ".join(f"{rng.choice('abcdef')}{rng.randint(0, 9999)}" for _ in range(150)) for i in range(1, 5)}
    passage = " ".join(f"p{i}" for i in range(60))
    text[2] += "\n" + passage
    text[3] = text[3] + " " + passage + " the end"
    text |= {5: text[4] + " more", 6: text[1], 7: None, 8: "", 9: passage}
    df = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x") for i, t in text.items()], "doc_id long, text string, lang string, source string, n_chars long, spans string")
    kept = corpus_pipeline.keep_one_of_similar(spark, df, sf001)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 7, 8, 9]
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, kept, sf001).collect()}
    assert sorted(cut) == [1, 2, 3, 4, 7, 8]
    assert cut[2].text == text[2] and cut[7].text is None and cut[3].text == text[3].replace(passage + " ", "")
    assert cut[3].n_chars == len(cut[3].text) and cut[3].spans == "x"
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, df.where("doc_id > 99"), sf001).count() == 0


def test_mixing_keeps_documents_without_an_id(spark, sf001):
    rows = [(i if i % 2 else None, f"word{i} " * 20, "en", None if i % 3 else "s") for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = corpus_pipeline.sample_to_mix(spark, df, sf001)
    assert got.columns == df.columns
    drawn = mix_documents(df, keep=0.9).toPandas()
    without = drawn.doc_id.isna()
    assert [got.where("doc_id IS NULL").count(), got.count()] == [without.sum(), len(drawn)]
    assert abs(without.sum() - 1000 * drawn.probability[without].mean()) < 40  # three standard deviations


def test_a_row_delivered_twice_stays_once(spark, sf001):
    text = {i: " ".join(f"w{i}x{k}" for k in range(40)) for i in range(4)}
    rows = [(1, text[1]), (1, text[1]), (2, text[2]), (2, text[3]), (None, text[0]), (None, text[0]), (3, None), (3, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.text or "") for r in corpus_pipeline.keep_one_of_similar(spark, df, sf001).collect()))
    assert got == [(0, text[0]), (0, text[0]), (1, text[1]), (2, text[2]), (2, text[3]), (3, "")]
