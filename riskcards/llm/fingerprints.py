"""Document fingerprints by order MinHash, which tell how close texts are in edit distance.

A text's overlapping runs of characters are numbered by occurrence, so repeats differ. Each of
the fingerprint's parts ranks them by a hash of its own, takes the two lowest, puts them back in
text order, and hashes the pair. Unlike plain MinHash, the parts change when passages move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcards.llm.words import mix

RUN = 9  # characters
PARTS = 32
CHOSEN = 2  # runs hashed together in each part
MAX_RANGES = 50_000  # of document ids; their bounds are sent to every task
_BLOCK = 1 << 14  # runs ranked at once
_MULTIPLIERS = np.random.default_rng(3).integers(1, 2**31, PARTS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def numbered_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hash of each character run with its occurrence number, and where it starts."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    run = max(1, min(RUN, len(chars)))
    count = len(chars) - run + 1
    h, span = chars + np.uint64(1), 1
    for bit in bin(run)[3:]:  # hashes of runs of doubled length, one character longer where the bit is set
        h = h[:-span] * np.uint64(0x9E3779B97F4A7C15) + (h[span:] ^ h[span:] >> np.uint64(31))
        span *= 2
        if bit == "1":
            h = h[: len(chars) - span] * np.uint64(0xD1342543DE82EF95) + chars[span:]
            span += 1
    h = mix(h)
    bits = max(1, int(count).bit_length())
    low = np.uint64((1 << bits) - 1)
    order = np.sort((h & ~low) | np.arange(max(count, 0), dtype=np.uint64))  # equal runs side by side, in text order
    at, h = (order & low).astype(np.int64), order & ~low
    place = np.arange(len(h))
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    nth = place - np.maximum.accumulate(np.where(new, place, 0))
    return (mix(h + nth.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32), at


def fingerprint(text: str | None) -> np.ndarray:
    """The parts of a text's fingerprint; null counts as empty, and equal texts have equal parts."""
    if not text:
        return np.zeros(PARTS, np.uint32)
    names, at = numbered_runs(text)
    low = np.full((PARTS, 0), 0, np.uint32)
    who = np.zeros((PARTS, 0), np.int64)
    for start in range(0, len(names), _BLOCK):
        rank = names[start : start + _BLOCK][None, :] * _MULTIPLIERS[:, None]
        for _ in range(min(CHOSEN, rank.shape[1])):
            best = rank.argmin(1)[:, None]
            low = np.concatenate((low, np.take_along_axis(rank, best, 1)), 1)
            who = np.concatenate((who, best + start), 1)
            np.put_along_axis(rank, best, np.uint32(2**32 - 1), 1)
    if low.shape[1] > CHOSEN:
        who = np.take_along_axis(who, np.argsort(low, axis=1, kind="stable")[:, :CHOSEN], 1)
    who = np.take_along_axis(who, np.argsort(at[who], axis=1), 1)  # back in text order
    total = np.zeros(PARTS, np.uint64)
    for column in names[who].T:
        total = mix(total * np.uint64(3) + column + np.uint64(1))
    return (total >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal parts of two fingerprints, 0 to 1."""
    return float((a == b).mean())


def _hex(parts: np.ndarray) -> str:
    return parts.astype(">u4").tobytes().hex()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint``: the fingerprint of every whole text in hexadecimal digits."""

    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([_hex(fingerprint(t.as_py())) for t in texts], pa.string())

    return docs.select("doc_id", run("text").alias("fingerprint"))


def ordered_neighbours(docs: DataFrame, rows_per_range: int = 1_000) -> DataFrame:
    """Deal documents out by ranges of ``doc_id``, each with the document that follows its range.

    Adds ``part`` and ``extra``; the extra row is the next range's first document (for the last
    range, the first of all). Only the range bounds go through the driver.
    """
    ids = docs.select("doc_id").where("doc_id IS NOT NULL")
    ranges = max(1, min(MAX_RANGES, ids.count() // rows_per_range))
    bounds = sorted(set(ids.stat.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges))) if ranges > 1 else []
    table = docs.sparkSession.sparkContext.broadcast(np.array(bounds, np.int64))

    @F.arrow_udf("int")
    def place(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(table.value, ids.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    placed = docs.where("doc_id IS NOT NULL").withColumn("part", place("doc_id"))
    firsts = placed.select("doc_id", "part").groupBy("part").agg(F.min("doc_id").alias("lead")).orderBy("part").collect()
    before = [(r["lead"], firsts[i - 1]["part"]) for i, r in enumerate(firsts)]  # the first of all follows the last range
    halo = docs.sparkSession.createDataFrame(before, "lead long, to int")
    copied = placed.join(F.broadcast(halo), placed.doc_id == halo.lead, "left")
    parts = F.when(F.col("to").isNull(), F.array(F.struct("part", F.lit(False).alias("extra")))).otherwise(
        F.array(F.struct("part", F.lit(False).alias("extra")), F.struct(F.col("to").alias("part"), F.lit(True).alias("extra")))
    )
    return copied.select("doc_id", "text", F.explode(parts).alias("dealt")).select("doc_id", "text", "dealt.part", "dealt.extra")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, its edited form, and compare them and the next document's.

    In the edited form the last quarter of the characters is replaced by the beginning of the
    next document (by ascending ``doc_id``; after the last comes the first). ``docs`` needs
    ``doc_id`` (unique) and ``text``; other columns are ignored, rows without an id are left out,
    and null texts count as empty. Of rows that repeat an id, each takes the following row as
    next. Returns ``doc_id, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited,
    near_next``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for doc_id, text, part, extra in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "part", "extra"))):
                text = text or ""
                own = fingerprint(text)
                if held is not None and held[2] == part:
                    out.append(_compared(held, text, own))
                held = None if extra else (doc_id, text, part, own)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, _TYPES)], names=_NAMES)

    dealt = ordered_neighbours(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    schema = "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return dealt.repartition("part").sortWithinPartitions("part", "extra", "doc_id").mapInArrow(run, schema)


_NAMES = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]


def _compared(held: tuple, following: str, next_parts: np.ndarray) -> tuple:
    doc_id, text, _, own = held
    quarter = len(text) // 4
    edited = text[: len(text) - quarter] + following[:quarter]
    changed = fingerprint(edited)
    return doc_id, len(text), edited, _hex(own), _hex(changed), likeness(own, changed), likeness(own, next_parts)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they respond to an edit of a quarter of the text."""
    compared = compare_with_next(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return compared.withColumn("edited_text", F.sha2("edited_text", 256)).withColumnRenamed("edited_text", "edited_sha256")
