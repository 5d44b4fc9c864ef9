"""Remove repeated word windows, found with a count-min sketch and confirmed exactly.

First pass: each task counts into a sparse count-min sketch, and the sketches are merged by
blocks of cells. Counting every window would fill any sketch, so a window is counted through
its smallest 8-word gram: equal windows choose equal grams, hence a gram's count is never below
the count of a window that chose it, and no repeat is lost. Second pass: only windows whose
estimate is two or more are shuffled and compared exactly.

The merged sketch is a bitmap of ``2 * width`` bits (32 MB by default), whatever the size of
the corpus; it separates well up to about a billion words. A fuller sketch lets more windows
through to the exact pass but never changes the result, so raise ``width`` with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcards.llm.repeats import WINDOW_ROWS, cut_spans, repeated_spans, window_rows
from riskcards.llm.words import minimisers, slices, split_words

GRAM = 8  # words in the gram that a window is counted by
WIDTH = 1 << 27  # cells in each of the sketch's two rows
BLOCK = 1 << 16  # cells merged together
FLUSH = 4_000_000  # cells that a task gathers before it sends them on


def _cells(grams: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(width - 1)
    return grams & mask, (grams >> np.uint64(36) & mask) + np.uint64(width)


def merged_sketch(docs: DataFrame, window: int, width: int = WIDTH) -> np.ndarray:
    """Bitmap of the sketch cells whose count over all documents is two or more."""
    gram = min(GRAM, window)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for part in slices(batches):
            words = split_words(part["text"])
            _, chosen = minimisers(words.grams(gram), words.inside(window), window - gram + 1)
            held += _cells(words.grams(gram)[chosen], width)
            if sum(map(len, held)) > FLUSH:
                yield _sparse(held)
                held = []
        if held:
            yield _sparse(held)

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        count = np.zeros(BLOCK, np.int32)
        for cells in rows["cells"]:
            count += np.bincount(np.frombuffer(cells, np.uint16), minlength=BLOCK)
        return pd.DataFrame({"block": [key[0]], "bits": [np.packbits(count > 1, bitorder="little").tobytes()]})

    rows = docs.select("text").mapInArrow(partial, "block int, cells binary")
    bits = np.zeros(2 * width // 8, np.uint8)
    for row in rows.groupBy("block").applyInPandas(merge, "block int, bits binary").toLocalIterator():
        bits[row.block * BLOCK // 8 : (row.block + 1) * BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def _sparse(held: list[np.ndarray]) -> pa.RecordBatch:
    """The counted cells by block; a cell counted more than twice is listed twice."""
    cells = np.sort(np.concatenate(held))
    third = np.zeros(len(cells), bool)
    third[2:] = cells[2:] == cells[:-2]
    cells = cells[~third]
    block = (cells // np.uint64(BLOCK)).astype(np.int32)
    cuts = np.flatnonzero(np.diff(block)) + 1
    names = block[np.r_[0, cuts]] if len(block) else block
    parts = [x.tobytes() for x in np.split((cells % np.uint64(BLOCK)).astype(np.uint16), cuts)] if len(block) else []
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(parts, pa.binary())], names=["block", "cells"])


def remove_repeated_windows(docs: DataFrame, window: int = 20, width: int = WIDTH) -> DataFrame:
    """Remove each word covered by a ``window``-word run that also starts earlier.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored. Returns one row
    per document: ``doc_id, n_words, n_removed, kept_text, removed``. Null and empty texts have
    no words and give an empty ``kept_text``; texts shorter than a window lose nothing. Rows
    without an id lose nothing and take nothing from others; rows that repeat an id are cut alike.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    sketch = docs.sparkSession.sparkContext.broadcast(merged_sketch(known, window, width))
    gram = min(GRAM, window)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for part in slices(batches):
            words = split_words(part["text"])
            valid = words.inside(window)
            least, _ = minimisers(words.grams(gram), valid, window - gram + 1)
            for cells in _cells(least, width):
                valid &= (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            yield window_rows(words, part["doc_id"].to_numpy(), np.flatnonzero(valid), window)

    return cut_spans(docs, repeated_spans(known.mapInArrow(suspects, WINDOW_ROWS)))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once 20-word passages seen earlier are removed."""
    cut = remove_repeated_windows(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")
