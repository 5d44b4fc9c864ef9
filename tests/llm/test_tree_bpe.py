"""Token ids against the tokenizers library, and exact round trips."""

from __future__ import annotations

import hashlib
import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskcards.llm import tree_bpe
from riskcards.llm.byte_bpe import decoder
from riskcards.llm.tree_bpe import Encoder, encode_texts, encoded_texts, read_vocabulary


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, tree_bpe.FILE)


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def odd_texts(n: int) -> list[str]:
    """Invented texts: mixed scripts, rare white space, long runs and an end-of-text mark."""
    rng = random.Random(3)
    letters = "aaabbeètñßцдя中文字😀👍🏽 \n\t\r'st123$$%%=é́  'r'e\x1c\x1f\x85\xa0 ᠎   　​\x00"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 90))) for _ in range(n)]
    texts[::5] = [t[:9] + "<|endoftext|>" + t[9:] for t in texts[::5]]
    texts[::7] = [rng.choice("=a- ") * rng.randint(100, 900) + t for t in texts[::7]]
    return texts


def test_halves_join_to_the_ids_of_the_whole(path, library):
    encoder, rng = Encoder(read_vocabulary(path)), random.Random(4)
    for text in [*odd_texts(1500), "a" * 30_001, "中" * 3000, "ab" * 2000, " " * 999]:
        want = encoder.encode(text)
        assert want[0] == library(text)
        cut = rng.randint(0, len(text))
        assert encoder.follow(encoder.encode(text[:cut]), encoder.encode(text[cut:])) == want


def test_same_ids_as_library_in_any_parts(spark, path, library, monkeypatch):
    texts = odd_texts(200)
    rows = [*enumerate(texts), (900, None), (901, ""), (None, "no id"), (7, texts[14]), (7, texts[14]), (902, "x" * 5000), (903, " ".join(texts))]
    df = spark.createDataFrame([(i, t, "", "") for i, t in rows], "doc_id long, text string, ids string, name string").repartition(3)
    vocabulary = read_vocabulary(path)
    want = sorted((-1 if i is None else i, library(t or ""), t or "") for i, t in rows)
    for part in (64_000, 50):
        monkeypatch.setattr(tree_bpe, "PART", part)
        got = encode_texts(df, vocabulary).withColumn("back", decoder(spark, list(vocabulary.tokens))("ids")).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids, bytes(r.back).decode()) for r in got) == want
    assert encode_texts(df.where("doc_id < 0"), vocabulary).count() == 0


def test_every_document_matches_library(spark, sf0001, library):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = encoded_texts(spark, sf0001).collect()
    assert len(got) == len(docs)
    for r in got:
        ids = np.array(library(docs[r.doc_id]), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest()


def test_other_tokenizers_are_refused(path, tmp_path):
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    spec["normalizer"] = {"type": "Lowercase"}
    other = tmp_path / "tokenizer.json"
    other.write_text(json.dumps(spec))
    with pytest.raises(ValueError):
        read_vocabulary(str(other))
