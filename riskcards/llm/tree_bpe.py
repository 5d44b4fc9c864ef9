"""BPE encoding by tree concatenation, for tokenizers described in a ``tokenizer.json`` file.

A text is split into pieces by the tokenizer's pattern, and each piece is encoded by itself. What
the pattern leaves long is halved until it is short. The halves are encoded on their own and then
joined: a window around the join is encoded again, and it grows until its first and last token are
those that the halves had there. Two neighbouring tokens that are right for the text they cover are
right in any longer text, so the joined ids are exactly those of the whole.

Very long texts are cut into parts that different tasks encode, and joined in the same way.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from riskcards.llm.byte_bpe import SPLIT, decoder
from riskcards.llm.words import slices

FILE = "byte_bpe_50k.json"
SHORT = 128  # bytes of a piece that is encoded without halving it
WORD = 32  # bytes up to which a plain search for the next merge is fastest
PART = 64_000  # characters of a text that one task encodes at once
REMEMBERED = 250_000  # short pieces that a task keeps the ids of


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: printable ones are themselves, others follow from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer."""

    tokens: tuple[bytes, ...]  # by id
    merges: tuple[tuple[int, int, int], ...]  # left, right and merged id, first merge first
    added: tuple[tuple[str, int], ...]  # strings that are a token wherever they stand, and their ids


def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizer.json`` file; raises ValueError if it describes another kind of tokenizer."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "fuse_unk", "byte_fallback", "ignore_merges"))
    level = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    strict = not any(t.get(k) for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
    if model["type"] != "BPE" or spec.get("normalizer") or not (plain and level and strict):
        raise ValueError(f"{path}: not a plain byte-level BPE tokenizer")
    ids, letters = model["vocab"], byte_letters()
    tokens = {i: bytes(letters[c] for c in t) for t, i in ids.items()}
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens |= {i: t.encode() for t, i in added.items()}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    return Vocabulary(
        tuple(tokens.get(i, b"") for i in range(max(tokens) + 1)), tuple((ids[a], ids[b], ids[a + b]) for a, b in pairs), tuple(added.items())
    )


class Encoder(dict):
    """Encodes texts; as a dictionary, it gives the ids of a piece and keeps those of short ones."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT):
        super().__init__()
        self.tokens = vocabulary.tokens
        self.rank = {(a, b): rank for rank, (a, b, _) in enumerate(vocabulary.merges)}
        self.made = [new for _, _, new in vocabulary.merges]
        ids = {t: i for i, t in reversed(list(enumerate(vocabulary.tokens)))}
        self.byte = [ids.get(bytes([b]), -1) for b in range(256)]
        self.added = dict(vocabulary.added)
        self.between = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.pattern = regex.compile(pattern)
        # where a match ends depends on at most so many characters after it
        self.ahead = max(3, *map(len, self.added)) if self.added else 3

    def __missing__(self, piece: str) -> list[int]:
        text = piece.encode()
        if piece in self.added:
            return [self.added[piece]]
        ids = self.halved(text)
        if len(text) <= SHORT:
            self[piece] = ids
        return ids

    def split(self, text: str) -> list[str]:
        """The pieces of a text; a string of an added token is a piece of its own."""
        if self.between is None or not any(t in text for t in self.added):
            return self.pattern.findall(text)
        parts = self.between.split(text)
        return list(chain.from_iterable([p] if i % 2 else self.pattern.findall(p) for i, p in enumerate(parts)))

    def merge(self, text: bytes) -> list[int]:
        """Merge the bytes of a piece, always the leftmost pair of the earliest merge."""
        ids = [self.byte[b] for b in text]
        n, rank, last = len(ids), self.rank, len(self.made)
        if n <= WORD:
            ranks = [rank.get(pair, last) for pair in zip(ids, ids[1:])]
            while ranks and (first := min(ranks)) < last:
                i = ranks.index(first)
                new = self.made[first]
                ids[i : i + 2] = [new]
                del ranks[i]
                if i:
                    ranks[i - 1] = rank.get((ids[i - 1], new), last)
                if i < len(ranks):
                    ranks[i] = rank.get((new, ids[i + 1]), last)
            return ids
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(rank[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in rank]
        heapq.heapify(queue)
        while queue:
            first, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= n or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = self.made[first], -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (ids[left], ids[right]) in rank:
                    pair = ids[left], ids[right]
                    heapq.heappush(queue, (rank[pair], left, pair))
        return [i for i in ids if i >= 0]

    def halved(self, text: bytes) -> list[int]:
        """Ids of a piece of any length."""
        if len(text) <= SHORT:
            return self.merge(text)
        half = max(len(text) // 128, 1) * 64  # at a multiple of common token lengths, so that joins within long runs of one sign agree at once
        return self.joined(self.halved(text[:half]), self.halved(text[half:]))

    def joined(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of a piece from those of its halves."""
        size = 2
        while True:
            a, b = left[-size:], right[:size]
            window = self.merge(b"".join(self.tokens[i] for i in chain(a, b)))
            if (len(a) == len(left) or window[0] == a[0]) and (len(b) == len(right) or window[-1] == b[-1]):
                return left[: len(left) - len(a)] + window + right[len(b) :]
            size *= 2

    def settled(self, pieces: list[str]) -> int:
        """Number of leading tokens that no text after these pieces can change."""
        ends = list(accumulate(map(len, pieces)))
        return sum(len(self[p]) for p, end in zip(pieces, ends) if end <= ends[-1] - self.ahead)

    def encode(self, text: str) -> tuple[list[int], int]:
        """Token ids of a text, and how many of them no later text can change."""
        pieces = self.split(text)
        return list(chain.from_iterable(map(self.__getitem__, pieces))), self.settled(pieces)

    def follow(self, left: tuple[list[int], int], right: tuple[list[int], int]) -> tuple[list[int], int]:
        """What ``encode`` returns for two texts, one after the other, from what it returned for each."""
        (one, fixed), (two, fixed_two) = left, right
        tail = b"".join(self.tokens[i] for i in one[fixed:]).decode()
        size = 64
        while True:
            head = b"".join(self.tokens[i] for i in two[:size]).decode(errors="ignore")  # the last token may end within a character
            whole = size >= len(two)
            pieces, own = self.split(tail + head), self.split(head)
            starts = {0, *accumulate(map(len, own))}
            sure = len(head) if whole else len(head) - self.ahead
            ends = [end - len(tail) for end in accumulate(map(len, pieces))]
            meet = next((i for i, end in enumerate(ends) if end in starts and end <= sure), None)
            if meet is not None or not pieces:
                break
            size *= 4
        if not pieces:
            return one + two, len(one)
        covered, used = len(head[: ends[meet]].encode()), 0
        while covered > 0:
            covered -= len(self.tokens[two[used]])
            used += 1
        if meet == 0 and used and len(own[0]) == ends[0] and self.split(tail) == [tail]:
            middle = self.joined(one[fixed:], two[:used])  # one piece that the cut went through
        else:
            middle = list(chain.from_iterable(map(self.__getitem__, pieces[: meet + 1])))
        return one[:fixed] + middle + two[used:], fixed + (self.settled(pieces) if whole else len(middle) + fixed_two - used)


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: Vocabulary) -> Encoder:
    """One encoder for all tasks that a worker process runs."""
    return Encoder(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, ids``: token ids of every whole text, as the tokenizer gives them without adding special tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts have an
    empty list. Rows that repeat an id are encoded each, also those without an id. The string of an
    added token (such as an end-of-text mark) in a text becomes that token.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(known.value)
        for part in slices(batches):
            if len(encoder) > REMEMBERED:
                encoder.clear()
            found = [list(chain.from_iterable(map(encoder.__getitem__, encoder.split(t)))) for t in part["text"].to_pylist()]
            offsets = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32)
            ids = np.fromiter(chain.from_iterable(found), np.int32, offsets[-1])
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))], names=["doc_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for doc, name, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "name", "text"))):
                rows = [(doc, name, i, text[at : at + PART]) for i, at in enumerate(range(0, len(text), PART))]
                yield pa.RecordBatch.from_pylist([dict(zip(parts_schema.names, r)) for r in rows], parts_schema)

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(known.value)
        for batch in slices(batches):
            found = [encoder.encode(t) for t in batch["text"].to_pylist()]
            ids, fixed = pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "name", "part")), ids, fixed], names=["doc_id", "name", "part", "ids", "fixed"])

    def join(table: pa.Table) -> pa.Table:
        encoder = worker_encoder(known.value)
        rows = sorted(table.select(["part", "ids", "fixed"]).to_pylist(), key=lambda r: r["part"])
        copies = sum(r["part"] == 0 for r in rows)  # equal texts under one id
        level = [(r["ids"], r["fixed"]) for r in rows[::copies]]
        while len(level) > 1:
            level = [encoder.follow(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        return pa.table([table["doc_id"][:1].combine_chunks().take(pa.array([0] * copies)), pa.array([level[0][0]] * copies, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    parts_schema = pa.schema([("doc_id", pa.int64()), ("name", pa.string()), ("part", pa.int32()), ("text", pa.string())])
    long = docs.where(F.length("text") > PART).withColumn("name", F.sha2("text", 256))
    parts = long.mapInArrow(cut, "doc_id long, name string, part int, text string").repartition("name", "part")
    parts = parts.mapInArrow(encode_parts, "doc_id long, name string, part int, ids array<int>, fixed int")
    return docs.where(F.length("text") <= PART).mapInArrow(encode, "doc_id long, ids array<int>").unionByName(
        parts.groupBy("doc_id", "name").applyInArrow(join, "doc_id long, ids array<int>")
    )


@F.arrow_udf(BinaryType())
def packed_ids(ids: pa.Array) -> pa.Array:
    """Ids as little-endian 32-bit numbers, end to end."""
    offsets = ids.offsets.to_numpy()
    values = ids.values.to_numpy()[offsets[0] : offsets[-1]].astype("<u4")
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(((offsets - offsets[0]) * 4).astype(np.int32)), pa.py_buffer(values)])


def encoded_texts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to.

    ``tokenizer_dir`` holds the tokenizer's file and defaults to the folder that TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], FILE))
    ids = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(packed_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(decoder(spark, list(vocabulary.tokens))("ids"), 256).alias("decoded_sha256"),
    )
