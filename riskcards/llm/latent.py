"""Latent-semantic vectors of documents.

Terms are hashed: each lower-cased word, and the shape of each word as written (how many
letters of either case, digits, marks and other bytes it has, and whether it repeats the word
before), plus the length of the text in powers of two. The term-by-term products are summed over all documents in one pass; their
leading eigenvectors give the projection, so the model has a fixed size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from riskcards.llm.words import Words, slices, split_words

WORD_TERMS, SHAPE_TERMS, ECHO_TERMS, LENGTH_TERMS = 320, 168, 1, 24  # the last shape term is for repeated words
TERMS = WORD_TERMS + SHAPE_TERMS + LENGTH_TERMS

_DIGITS = 12  # bits that count one kind of byte; longer words run over into the next kind, each time alike
_KIND = np.full(256, 3, np.uint64)  # marks
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[128:] = 0, 1, 2, 4
_ONE = np.uint64(1) << _KIND * np.uint64(_DIGITS)


def _shapes(words: Words) -> np.ndarray:
    """A small number for how each word is written."""
    total = np.zeros(len(words.text) + 1, np.uint64)
    np.cumsum(_ONE[words.text], out=total[1:])
    counts = total[words.ends] - total[words.starts]
    shape = np.zeros(len(words.starts), np.uint64)
    for k, most in enumerate((2, 2, 2, 3, 1)):
        own = counts >> np.uint64(k * _DIGITS) & np.uint64((1 << _DIGITS) - 1)
        shape = shape * np.uint64(most + 1) + np.minimum(own, np.uint64(most))
    echo = np.zeros(len(shape), bool)
    echo[1:] = (words.hashes[1:] == words.hashes[:-1]) & words.inside(2)
    plain = np.uint64(SHAPE_TERMS - ECHO_TERMS)
    return np.where(echo, plain + shape % np.uint64(ECHO_TERMS), shape % plain)


def term_vectors(texts: pa.Array) -> np.ndarray:
    """One row of ``TERMS`` damped term counts per text; words and shapes weigh the same."""
    words, n = split_words(texts, lower=True), len(texts)
    row = words.row()
    size = np.diff(words.first)
    out = np.zeros((n, TERMS), np.float32)
    for low, width, term in ((0, WORD_TERMS, words.hashes), (WORD_TERMS, SHAPE_TERMS, _shapes(words))):
        at = row * width + (term % np.uint64(width)).astype(np.int64)
        part = np.log1p(np.bincount(at, minlength=n * width).reshape(n, width)[:, :width])
        out[:, low : low + width] = part / np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)
    length = np.minimum(np.ceil(np.log2(size + 1)).astype(int), LENGTH_TERMS - 1)
    out[np.arange(n), WORD_TERMS + SHAPE_TERMS + length] = 0.5
    return out


def fit_projection(docs: DataFrame, dimensions: int = 48) -> np.ndarray:
    """Matrix from term vectors to latent dimensions, most important first, fitted on every text.

    Terms weigh less the more documents they are in. An empty table gives a zero matrix.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TERMS + 1, TERMS))
        for part in slices(batches):
            x = term_vectors(part["text"])
            total[:TERMS] += x.T @ x
            total[TERMS] += (x > 0).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1)), pa.array([r.astype(np.float32).tobytes() for r in total])], names=["term", "sums"])

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(TERMS)
        for sums in rows["sums"]:
            total += np.frombuffer(sums, np.float32)
        return pd.DataFrame({"term": [key[0]], "sums": [total.tobytes()]})

    summed = docs.select("text").mapInArrow(products, "term long, sums binary").groupBy("term").applyInPandas(add, "term long, sums binary")
    total = np.zeros((TERMS + 1, TERMS))
    for r in summed.toLocalIterator():
        total[r.term] = np.frombuffer(r.sums)
    documents = total[TERMS, -LENGTH_TERMS:].sum()
    weight = np.log((1 + documents) / (1 + total[TERMS])) + 0.1
    values, vectors = np.linalg.eigh(weight[:, None] * total[:TERMS] * weight)
    vectors = vectors[:, ::-1][:, :dimensions] * (values[::-1][:dimensions] > 0)
    vectors = vectors * np.where(vectors.sum(0) < 0, -1, 1)
    return (weight[:, None] * vectors).astype(np.float32)


def latent_vectors(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Unit latent vectors of texts (zero where a text has no part in any dimension)."""
    z = term_vectors(texts) @ projection
    return z / np.maximum(np.linalg.norm(z, axis=1, keepdims=True), 1e-9)
