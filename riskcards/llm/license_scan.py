"""Find license texts in documents, also where words were changed, added or left out.

Texts and templates are winnowed alike: of every two neighbouring three-word grams the one of
lower hash is kept. An inverted index of the templates' grams tells where in a document a
template may stand; there, an alignment within a narrow band counts the words that match.
Places where too few of the template's words are near enough to match are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcards.llm.license_texts import LICENSE_TEXTS
from riskcards.llm.words import Words, minimisers, slices, split_words

GRAM, CHOICE = 3, 2  # words in a gram, neighbouring grams of which one is kept
BAND = 8  # words that may be added or left out before the alignment loses its place; a third of a short template's
COVERAGE = 0.8  # least share of a template's words
SAME = 0.8  # share of a stretch that another one must cover to stand in the same place
MAX_TEMPLATES = 10_000


def _winnowed(words: Words) -> np.ndarray:
    """Word positions of the kept grams."""
    return np.flatnonzero(minimisers(words.grams(GRAM), words.inside(GRAM + CHOICE - 1), CHOICE)[1])


def align(template: list[int], text: list[int], shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Best local alignment with ``text`` position minus ``template`` position within ``band`` of ``shift``.

    A matching word scores 2; a changed, added or missing one costs 1. Returns the number of
    matching words and the stretch of ``text`` they span (end exclusive).
    """
    width = 2 * band + 1
    nothing = (0, 0, -1, -1)  # score, matches, start, end
    above, best = [nothing] * (width + 1), nothing
    for i, word in enumerate(template):
        row, left = [], nothing
        for k in range(width):
            j = i + shift - band + k
            score, matches, start, end = above[k]
            if 0 <= j < len(text) and text[j] == word:
                cell = (score + 2, matches + 1, start if matches else j, j + 1)
            else:
                cell = (score - 1, matches, start, end)
            for other in (above[k + 1], left):
                if other[0] - 1 > cell[0]:
                    cell = (other[0] - 1, *other[1:])
            left = cell if cell[0] > 0 else nothing
            row.append(left)
            if left[:2] > best[:2]:
                best = left
        above = [*row, nothing]
    return best[1:]


def _most_matches(template: np.ndarray, text: np.ndarray, shift: int, band: int) -> int:
    """No alignment within the band matches more words than this."""
    near = np.zeros(len(template) + 2 * band, np.uint64)
    low, high = max(0, shift - band), min(len(text), shift + len(template) + band)
    near[low - shift + band : high - shift + band] = text[low:high]
    found = np.zeros(len(template), bool)
    for k in range(2 * band + 1):
        found |= near[k : k + len(template)] == template
    return int(found.sum())


def places(found: list[tuple], sizes: list[int]) -> list[tuple]:
    """One match for each place of a template, with whether it is the best one there.

    ``found`` has tuples of document, template, matched words, start, end and more. Of matches over
    the same stretch the best has the highest coverage; one within a longer match is not the best.
    """
    kept: list[tuple] = []
    for f in sorted(set(found), key=lambda f: (f[0], f[1], f[3], -f[2])):
        last = kept[-1] if kept else None
        if last and last[:2] == f[:2] and 2 * (min(last[4], f[4]) - f[3]) > min(last[4] - last[3], f[4] - f[3]):
            kept[-1] = max(last, f, key=lambda m: m[2])
        else:
            kept.append(f)
    kept.sort(key=lambda f: (f[0], f[3], f[4], f[1]))
    best = [True] * len(kept)
    for i, a in enumerate(kept):
        for j in range(i + 1, len(kept)):
            b = kept[j]
            if b[0] != a[0] or b[3] >= a[4]:
                break
            shared = min(a[4], b[4]) - b[3]
            in_b, in_a = shared >= SAME * (a[4] - a[3]), shared >= SAME * (b[4] - b[3])
            if in_a and in_b:
                in_b = (b[2] / sizes[b[1]], b[2], -b[1]) > (a[2] / sizes[a[1]], a[2], -a[1])
                in_a = not in_b
            best[i] &= not in_b
            best[j] &= not in_a
    return [(*f, b) for f, b in zip(kept, best)]


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """Every place where at least ``coverage`` of a template's words stand in order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id, license,
    coverage, matched_words, start, end, snippet, best``; start and end count the document's words (case
    and ASCII punctuation do not matter). Documents without a match, such as null and empty texts,
    have no row. A template needs four words. Where templates overlap, all are reported, and
    ``best`` marks the one that fits the place best. Rows that repeat an id are scanned each.
    """
    templates = LICENSE_TEXTS if templates is None else templates
    names = list(templates)
    if len(names) > MAX_TEMPLATES:
        raise ValueError(f"at most {MAX_TEMPLATES} templates are supported")
    known = split_words(pa.array(list(templates.values()), pa.string()), bare=True)
    if len(names) and np.diff(known.first).min() < GRAM + CHOICE - 1:
        raise ValueError(f"a template needs at least {GRAM + CHOICE - 1} words")
    at = _winnowed(known)
    of, place = known.row()[at], at - known.first[known.row()[at]]
    order = np.argsort(known.grams(GRAM)[at], kind="stable")
    bodies = [known.hashes[a:b] for a, b in zip(known.first, known.first[1:])]
    shared = docs.sparkSession.sparkContext.broadcast((known.grams(GRAM)[at][order], of[order], place[order], bodies))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, of, place, bodies = shared.value
        sizes = np.array([len(b) for b in bodies], np.int64)
        for part in slices(batches):
            words = split_words(part["text"], bare=True)
            at = _winnowed(words)
            own = words.grams(GRAM)[at]
            low, high = np.searchsorted(grams, own), np.searchsorted(grams, own, side="right")
            hit = np.repeat(np.arange(len(at)), high - low)
            entry = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(len(hit))
            row = words.row()[at[hit]]
            shift = at[hit] - words.first[row] - place[entry]
            size, long = sizes[of[entry]], np.diff(words.first)[row]
            room = np.minimum(long, shift + size + BAND) - np.maximum(0, shift - BAND)  # words that the template can match
            fits = np.flatnonzero(room >= coverage * size)
            found = []
            previous = None
            for i in fits[np.lexsort((shift[fits], of[entry[fits]], row[fits]))].tolist():
                r, t, s = int(row[i]), int(of[entry[i]]), int(shift[i])
                band = min(BAND, len(bodies[t]) // 3)
                if previous is not None and previous[:2] == (r, t) and s - previous[2] <= band // 2:
                    continue  # the band around the last place covers this one
                previous = (r, t, s)
                first = int(words.first[r])
                begin = max(0, s - band)
                text = words.hashes[first + begin : min(words.first[r + 1], first + s + len(bodies[t]) + band + 1)]
                if _most_matches(bodies[t], text, s - begin, band) < coverage * len(bodies[t]):
                    continue
                matched, start, end = align(bodies[t].tolist(), text.tolist(), s - begin, band)
                if matched >= coverage * len(bodies[t]):
                    start, end = start + begin, end + begin
                    found.append((r, t, matched, start, end, int(words.starts[first + start]), int(words.ends[first + end - 1])))
            found = places(found, sizes.tolist())
            raw = part["text"].cast(pa.large_string())
            offsets = words.edges
            snippets = [raw[r].as_py().encode()[a - offsets[r] : b - offsets[r]].decode() for r, _, _, _, _, a, b, _ in found]
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].take(pa.array([f[0] for f in found], pa.int64())), pa.array([names[f[1]] for f in found], pa.string()),
                    pa.array([f[2] / len(bodies[f[1]]) for f in found], pa.float64()), pa.array([f[2] for f in found], pa.int32()),
                    pa.array([f[3] for f in found], pa.int32()), pa.array([f[4] for f in found], pa.int32()), pa.array(snippets, pa.string()),
                    pa.array([f[7] for f in found], pa.bool_()),
                ],
                names=["doc_id", "license", "coverage", "matched_words", "start", "end", "snippet", "best"],
            )

    schema = "doc_id long, license string, coverage double, matched_words int, start int, end int, snippet string, best boolean"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, schema)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License texts and notices in all documents, with how much of each was found and where."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
