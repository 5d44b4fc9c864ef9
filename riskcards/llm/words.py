"""Vectorised word arithmetic on Arrow text columns, for use inside Spark tasks.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. Words and word runs are represented by 64-bit hashes computed for a whole
slice of documents at once, so a task never loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000  # text handled at once; a longer document is a slice of its own

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BARE = _LOWER.copy()
_BARE[[b for b in range(128) if not chr(b).isalnum()]] = 32
_LOW_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xA0761D6478BD642F)


_POWERS: dict[int, np.ndarray] = {}  # one table for each base, grown when a longer one is needed


def _powers(base: int, length: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, at least ``length`` of them."""
    if len(_POWERS.get(base, ())) < length:
        table = np.full(1 << max(16, int(length).bit_length()), base, np.uint64)
        table[0] = 1
        _POWERS[base] = np.cumprod(table, dtype=np.uint64, out=table)
    return _POWERS[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xA24BAED4963EE407)
    return h ^ (h >> np.uint64(32))


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each run, independent of where the run lies.

    For runs of up to a few hundred values: longer ones could be built to share a hash.
    """
    up, down = _powers(base, len(values) + 1), _powers(pow(base, -1, 2**64), len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def chunks(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each run of bytes as eight-byte numbers, the last filled up with zeros.

    Returns the numbers of all runs end to end, the place of each number in its run, and the
    index of each run's first number. An empty run has one number, 0.
    """
    numbers = np.ndarray(len(text) + 1, "<u8", np.concatenate((text, np.zeros(8, np.uint8))), strides=(1,))
    size = ends - starts
    count = np.maximum((size + 7) >> 3, 1)
    last = np.cumsum(count) - 1
    first = last - count + 1
    place = np.arange(len(starts) and last[-1] + 1) - np.repeat(first, count)
    values = numbers[np.repeat(starts, count) + 8 * place]
    values[last] &= _LOW_BYTES[size - 8 * (count - 1)]
    return values, place, first


def run_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run of bytes.

    Every chunk is mixed with its place before the chunks are added up, so patterns in a long
    word cannot cancel each other out.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    values, place, first = chunks(text, starts, ends)
    parts = mix(mix(values) + place.astype(np.uint64) * np.uint64(_BASES[0]))
    return mix(np.add.reduceat(parts, first) + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a slice of documents, in order."""

    text: np.ndarray  # all bytes of the slice, as written
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each document's first word; one more entry than documents
    edges: np.ndarray  # first byte of each document; one more entry than documents
    hashes: np.ndarray  # 64-bit hash of each word

    def row(self) -> np.ndarray:
        """Index of the document that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def grams(self, n: int, which: int = 0) -> np.ndarray:
        """Hash of the ``n`` words from each position on; runs may cross documents."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.zeros(0, np.uint64)
        at = np.arange(count)
        return _runs(self.hashes, at, at + n, _BASES[1 + which])

    def inside(self, n: int) -> np.ndarray:
        """True where ``n`` words from a position on lie in one document."""
        count = max(0, len(self.hashes) - n + 1)
        last = np.repeat(self.first[1:], np.diff(self.first))[:count]
        return np.arange(count) + n <= last


def split_words(texts: pa.Array, lower: bool = False, bare: bool = False) -> Words:
    """Split every text into words; a null text has none.

    ``lower`` folds A-Z; ``bare`` does too, and takes ASCII punctuation as white space.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    text = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    folded = (_BARE if bare else _LOWER)[text] if lower or bare else text
    solid = ~_SPACE[folded]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]  # words end with their document
    opens[edges] = solid[edges]
    closes[edges[1:] - 1] = solid[edges[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(text, starts, ends, np.searchsorted(starts, offsets), offsets, run_hashes(folded, starts, ends))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the text of a slice stays near ``limit`` bytes."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, done + limit, side="right")))
            yield batch.slice(at, end - at)
            at = end


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:count], values[width - span : width - span + count])


def minimisers(grams: np.ndarray, valid: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Content-selected positions.

    Returns, for each window of ``width`` grams, its smallest gram hash, and for each gram
    whether a valid window selects it. Equal windows select equal grams at equal offsets,
    wherever they stand.
    """
    least = sliding(np.minimum, grams, width)[: len(valid)]
    kept = np.zeros(len(grams) + width - 1, np.uint64)
    kept[width - 1 : width - 1 + len(least)] = np.where(valid[: len(least)], least, 0)
    chosen = sliding(np.maximum, kept, width)
    return least, (chosen == grams) & (chosen > 0)
