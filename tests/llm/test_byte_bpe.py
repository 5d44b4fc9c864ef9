"""Token ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import tiktoken

from riskcards.llm import byte_bpe
from riskcards.llm.words import split_words
from riskcards.llm.byte_bpe import RANK_FILE, SPLIT, Encoder, Merges, decoder, encode_documents, encoded_documents, read_ranks


@pytest.fixture(scope="module")
def tokens():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks(os.path.join(folder, RANK_FILE))


@pytest.fixture(scope="module")
def library(tokens):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def odd_texts():
    """Invented texts: runs, mixed scripts, control characters, emoji and long blobs."""
    rng = random.Random(1)
    letters = "aaabbeètñßцдя中文字😀👍🏽 \n\t\r\x00'st123$$%%<|endoftext|>é́  "
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 300))) for _ in range(300)]
    plain = "ab's \n\n\t  é中$1"
    texts += ["".join(rng.choice(plain) for _ in range(rng.randint(1, 60))) for _ in range(600)]
    return texts + ["a" * k for k in range(1, 40)] + ["=" * 5000, " " * 777, "ab" * 3000, "Hello I'll say it's fine", "nananananas bananarama", "\n\n\n x"]


def test_same_ids_as_library_and_exact_round_trip(spark, tokens, library):
    rows = list(enumerate(odd_texts())) + [(9000, None), (9001, ""), (9001, "x")]
    df = spark.createDataFrame([(i, t, "") for i, t in rows], "doc_id long, text string, ids string").repartition(3)
    got = encode_documents(df, tokens)
    got = got.withColumn("back", decoder(spark, tokens)("ids")).collect()
    want = sorted((i, library.encode_ordinary(t or "")) for i, t in rows)
    assert sorted((r.doc_id, r.ids) for r in got) == want
    assert sorted((r.doc_id, bytes(r.back).decode()) for r in got) == sorted((i, t or "") for i, t in rows)


def test_merges_out_of_rank_order():
    """A made-up vocabulary in which a late merge makes an earlier one possible."""
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"ab", b"xx", b"xxx", b"abcab"]
    library = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    pieces = [b"abcabcab", b"xxxxx", b"ababc", b"zabcz", b"xxxxxxx"]
    ids, counts = Merges(tokens).replay(pieces)
    at = 0
    for piece, count in zip(pieces, counts):
        assert ids[at : at + count].tolist() == library.encode_ordinary(piece.decode())
        at += count


def mirrored_words() -> tuple[str, str]:
    """Two made-up words of 4,096 letters that share their hash under any polynomial modulo a power of two."""
    word, swap = "a", str.maketrans("ab", "ba")
    for _ in range(12):
        word += word.translate(swap)
    return word, word.translate(swap)


def test_words_built_to_share_a_hash(tokens, library):
    one, other = mirrored_words()
    assert len(set(split_words(pa.array([one, other])).hashes.tolist())) == 2
    want = [library.encode_ordinary(one), library.encode_ordinary(other)]
    assert Encoder(tokens).encode(pa.array([one, other])).to_pylist() == want
    encoder = Encoder(tokens)
    assert [encoder.encode(pa.array([t])).to_pylist()[0] for t in (one, other)] == want


def test_stretches_of_equal_hash_are_told_apart(tokens, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "run_hashes", lambda text, starts, ends: (ends - starts).astype("uint64") % 3)
    texts = ["some words of  many sizes", "others, 12 of them\n\n", "x" * 40]
    assert Encoder(tokens).encode(pa.array(texts)).to_pylist() == [library.encode_ordinary(t) for t in texts]


def test_every_document_matches_library(spark, sf0001, tokens, library):
    import hashlib

    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in encoded_documents(spark, sf0001).collect():
        ids = library.encode_ordinary(docs[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest()


def test_empty_table(spark, tokens):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), tokens).count() == 0
