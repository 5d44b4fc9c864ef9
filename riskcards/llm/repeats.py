"""Find word windows that also start earlier, and cut the words they cover.

"Earlier" means a smaller document id, or an earlier start in the same document. Windows are
compared by 96 hash bits. The rows that are shuffled hold one window each; a window repeated
within one slice of documents is sent once, so a passage found in very many documents does
not gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskcards.llm.words import Words, slices, split_words

WINDOW_ROWS = "high long, low int, doc_id long, start int, length int, settled boolean"
WINDOW_ARROW = pa.schema([("high", pa.int64()), ("low", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32()), ("settled", pa.bool_())])


def window_rows(words: Words, ids: np.ndarray, at: np.ndarray, length: int) -> pa.RecordBatch:
    """Rows for the windows of ``length`` words that start at the word indexes ``at``.

    The first of equal windows goes out to be compared with other slices. The others are
    repeats already; runs of them go out as settled stretches under keys of their own.
    """
    row = words.row()[at]
    doc, start = ids[row], at - words.first[row]
    high, low = words.grams(length)[at], words.grams(length, 1)[at]
    order = np.lexsort((start, doc, low, high))
    same = np.zeros(len(at), bool)
    same[1:] = (high[order][1:] == high[order][:-1]) & (low[order][1:] == low[order][:-1])
    lead = np.maximum.accumulate(np.where(same, 0, np.arange(len(at)))) if len(at) else order
    later = same & ((doc[order] != doc[order][lead]) | (start[order] != start[order][lead]))
    known = np.zeros(len(at), bool)
    known[order] = later
    first = np.zeros(len(at), bool)
    first[order] = ~same
    out = [_batch(high[first], low[first], doc[first], start[first], np.full(first.sum(), length), False)]
    at, doc, start, high = at[known], doc[known], start[known], high[known]
    if len(at):
        breaks = np.flatnonzero(np.r_[True, (np.diff(at) > length) | (np.diff(row[known]) != 0)])
        last = np.r_[breaks[1:], len(at)] - 1
        key = high[breaks] ^ (doc[breaks].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ start[breaks].astype(np.uint64)
        out.append(_batch(key, key, doc[breaks], start[breaks], start[last] - start[breaks] + length, True))
    return pa.Table.from_batches(out).combine_chunks().to_batches()[0] if sum(x.num_rows for x in out) else out[0]


def _batch(high, low, doc, start, length, settled: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(high.view(np.int64)), pa.array((low >> np.uint64(32)).astype(np.uint32).view(np.int32)), pa.array(doc.astype(np.int64)), pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32)), pa.array(np.full(len(high), settled))],
        schema=WINDOW_ARROW,
    )


def repeated_spans(windows: DataFrame) -> DataFrame:
    """``doc_id, spans``: the stretches of each document covered by windows that start earlier elsewhere."""
    order = Window.partitionBy("high", "low").orderBy("doc_id", "start")
    later = windows.withColumn("place", F.rank().over(order)).where("settled OR place > 1")
    return later.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))


RANGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
CUT_ROWS = "doc_id long, n_words long, n_removed long, kept_text string, removed array<struct<start:int,end:int>>"


def cut_spans(docs: DataFrame, spans: DataFrame, keep_spacing: bool = False) -> DataFrame:
    """Remove the words covered by each document's spans.

    Returns ``doc_id, n_words, n_removed, kept_text`` and ``removed``, the merged word ranges
    (end exclusive). Kept words are joined by one space; with ``keep_spacing`` every kept word
    keeps the white space that follows it, and untouched documents stay as they are. A column
    ``carried`` of ``docs`` is passed on.
    """
    more = [c for c in docs.columns if c == "carried"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part["text"])
            n = len(words.hashes)
            edge = np.zeros(n + 1, np.int64)
            found = part["spans"]
            flat = found.flatten()
            if len(flat):
                counts = np.diff(found.offsets.to_numpy()) if found.null_count == 0 else np.array([len(x) if x.is_valid else 0 for x in found])
                begin = np.repeat(words.first[:-1], counts) + flat.field("start").to_numpy(zero_copy_only=False)
                np.add.at(edge, begin, 1)
                np.add.at(edge, begin + flat.field("length").to_numpy(zero_copy_only=False), -1)
            gone = np.cumsum(edge[:-1]) > 0
            removed = np.diff(np.r_[0, np.cumsum(gone)][words.first])
            texts, ranges = [], []
            raw = part["text"]
            for i in range(part.num_rows):
                a, b = words.first[i], words.first[i + 1]
                keep = ~gone[a:b]
                if keep_spacing and not removed[i]:
                    texts.append(raw[i].as_py())
                else:
                    texts.append(_join(words, a, b, keep, keep_spacing))
                if removed[i]:
                    change = np.flatnonzero(np.diff(np.r_[False, ~keep, False]))
                    ranges.append([{"start": int(s), "end": int(e)} for s, e in zip(change[::2], change[1::2])])
                else:
                    ranges.append([])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(words.first).astype(np.int64)), pa.array(removed.astype(np.int64)), pa.array(texts, pa.string()), pa.array(ranges, RANGES), *(part[c] for c in more)],
                names=["doc_id", "n_words", "n_removed", "kept_text", "removed", *more],
            )

    schema = CUT_ROWS + "".join(f", {c} {docs.schema[c].dataType.simpleString()}" for c in more)
    return docs.join(spans, "doc_id", "left").mapInArrow(cut, schema)


def _join(words: Words, a: int, b: int, keep: np.ndarray, keep_spacing: bool) -> str:
    """Text of the kept ones among the words ``a`` to ``b``."""
    if not keep.any():
        return ""
    starts, ends = words.starts[a:b], words.ends[a:b]
    low, high = starts[0], ends[-1]
    text = words.text[low:high]
    if keep_spacing:
        mark = np.zeros(high - low + 1, np.int8)
        until = np.r_[starts[1:], high]
        np.add.at(mark, starts[keep] - low, 1)
        np.add.at(mark, until[keep] - low, -1)
        return text[np.cumsum(mark[:-1]) > 0].tobytes().decode()
    # one separator per kept word: the byte after it, overwritten with a space
    text = np.r_[text, np.uint8(32)]
    text[ends - low] = 32
    mark = np.zeros(len(text) + 1, np.int8)
    np.add.at(mark, starts[keep] - low, 1)
    np.add.at(mark, ends[keep] - low + 1, -1)
    return text[np.cumsum(mark[:-1]) > 0][:-1].tobytes().decode()
