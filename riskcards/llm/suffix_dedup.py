"""Cut long passages that repeat, found with a sparse suffix array.

A suffix is kept only where the text itself selects one (the smallest 8-word gram among 17),
about one word in nine. Every passage of 50 words has such a suffix near its start, with at
least 34 of its words to the right. Suffixes are sorted by those 34 words; neighbours that
agree are candidate matches. Each is then extended left, to every start it may stand for, and
right to the full length, and an extension that an earlier suffix shares is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskcards.llm.repeats import WINDOW_ROWS, cut_spans, repeated_spans, window_rows
from riskcards.llm.words import minimisers, mix, slices, split_words

GRAM = 8  # words in a selecting gram
MIN_WORDS = 50  # shortest passage that counts as a repeat


def _reach(min_words: int) -> tuple[int, int, int]:
    """Gram length, grams to select from, and words that a selected suffix is sorted by."""
    gram = max(1, min(GRAM, min_words // 3))
    choice = max(1, min_words // 3 + 1)
    return gram, choice, min_words - choice + 1


def sparse_suffixes(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``prefix, doc_id, start, settled``: the selected suffixes with a hash of their first words.

    Of suffixes that begin alike within a slice of documents, one goes out to meet those of other
    slices. The others are known to have a neighbour and go out under names of their own, so a
    much repeated beginning does not gather in one task.
    """
    gram, choice, prefix = _reach(min_words)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part["text"])
            _, chosen = minimisers(words.grams(gram), words.inside(min_words), choice)
            at = np.flatnonzero(chosen)
            row = words.row()[at]
            doc, start = part["doc_id"].to_numpy()[row], at - words.first[row]
            name, first, which, times = np.unique(words.grams(prefix)[at], return_index=True, return_inverse=True, return_counts=True)
            own = mix(mix(doc.astype(np.uint64)) + start.astype(np.uint64))
            own[first] = name
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.view(np.int64)), pa.array(doc), pa.array(start.astype(np.int32)), pa.array(times[which] > 1)],
                names=["prefix", "doc_id", "start", "settled"],
            )

    return docs.select("doc_id", "text").mapInArrow(select, "prefix long, doc_id long, start int, settled boolean")


def matching_suffixes(suffixes: DataFrame) -> DataFrame:
    """``doc_id, starts``: suffixes whose neighbour in the sorted order begins with the same words."""
    order = Window.partitionBy("prefix").orderBy("doc_id", "start")
    near = suffixes.withColumn("before", F.lag("start").over(order)).withColumn("after", F.lead("start").over(order))
    return near.where("settled OR before IS NOT NULL OR after IS NOT NULL").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, carry: list[str] | None = None) -> DataFrame:
    """Cut every passage of ``min_words`` or more words that also starts earlier.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored. Returns one row
    per document: ``doc_id, n_words, n_removed, kept_text, removed``. The earliest occurrence
    stays. Kept words keep their white space, and untouched texts come back unchanged (null
    stays null). Rows without an id lose nothing and take nothing from others. The columns that
    ``carry`` names come back in a struct ``carried``.
    """
    carried = [F.struct(*carry).alias("carried")] if carry else []
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *carried)
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    gram, choice, _ = _reach(min_words)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            part = part.filter(part["starts"].is_valid())
            words = split_words(part["text"])
            valid = words.inside(min_words)
            grams = words.grams(gram)
            least, _ = minimisers(grams, valid, choice)
            counts = np.diff(part["starts"].offsets.to_numpy())
            matched = np.zeros(len(grams) + choice, bool)
            matched[np.repeat(words.first[:-1], counts) + part["starts"].flatten().to_numpy()] = True
            able = np.zeros(len(valid), bool)
            for left in range(choice):  # windows that start ``left`` words before a matched suffix that they select
                able |= matched[left : left + len(valid)] & (np.r_[grams, np.zeros(choice, np.uint64)][left : left + len(valid)] == least)
            yield window_rows(words, part["doc_id"].to_numpy(), np.flatnonzero(able & valid), min_words)

    # A left join like the one that cuts, so that both read the same shuffled texts.
    matched = docs.join(matching_suffixes(sparse_suffixes(known, min_words)), "doc_id", "left")
    return cut_spans(docs, repeated_spans(matched.mapInArrow(extend, WINDOW_ROWS)), keep_spacing=True)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with repeated passages of 50 or more words cut out, and where they stood."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
