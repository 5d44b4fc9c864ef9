"""Byte-level BPE: texts to token ids and back.

Texts are cut into pieces by the tokenizer's split pattern. The distinct pieces of many
documents are encoded together by replaying the merges over all of them at once: an inverted
index leads from each merge to the places where its pair stands, merges are applied in rank
order, and only the neighbours of a merged pair are looked up again.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcards.llm.words import Words, chunks, run_hashes, slices, split_words

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RARE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
SLICE = 2_000_000  # bytes of text whose pieces are encoded together
REMEMBERED = 250_000  # stretches of text that a task keeps the ids of


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token and rank on each line), in rank order."""
    with open(path, "rb") as lines:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [r for r, _ in pairs] != list(range(len(pairs))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in pairs]


class Merges:
    """The merge table of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.rank = {t: i for i, t in enumerate(tokens)}
        self.size = len(tokens)
        self.byte = np.array([self.rank[bytes([b])] for b in range(256)])
        pairs = {
            self.rank[t[:i]] * self.size + self.rank[t[i:]]: r
            for t, r in self.rank.items() for i in range(1, len(t)) if t[:i] in self.rank and t[i:] in self.rank
        }
        order = sorted(pairs)
        self.keys, self.values = np.array(order + [2**62]), np.array([pairs[k] for k in order] + [-1])

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens, -1 where there is none."""
        key = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.values[at], -1)

    def one_by_one(self, piece: bytes) -> list[int]:
        """Merge a single piece, always the leftmost pair of lowest rank."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, self.size) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == self.size:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.rank[p] for p in parts]

    def replay(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, end to end, and the number of each piece's."""
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(size)
        token = self.byte[np.frombuffer(b"".join(pieces), np.uint8)]
        n = len(token)
        piece = np.repeat(np.arange(len(pieces)), size)
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)  # place n stands for "no neighbour", as does -1
        after[ends[size > 0] - 1] = n
        before[(ends - size)[size > 0]] = -1
        token = np.append(token, 0).astype(np.int32)
        merge = np.full(n + 1, -1, np.int32)
        short = np.uint16 if self.size < 65536 else np.int32  # sorted fastest
        inner = np.flatnonzero(after[:n] < n)
        merge[inner] = self.of(token[inner], token[inner + 1])
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def note(places: np.ndarray) -> None:
            ranks = merge[places]
            places, ranks = places[ranks >= 0], ranks[ranks >= 0].astype(short)
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    rank = int(ranks[a])
                    if rank not in index:
                        index[rank] = []
                        heapq.heappush(queue, rank)
                    index[rank].append(places[a:b])

        note(inner)
        alive = np.ones(n + 1, bool)
        unordered: set[int] = set()
        while queue:
            rank = heapq.heappop(queue)
            at = np.sort(np.concatenate(index.pop(rank)))
            keep = merge[at] == rank
            keep[1:] &= at[1:] != at[:-1]
            at = at[keep]
            if not len(at):
                continue
            # of pairs that overlap in a row (as in "aaaa"), the first, third, ... merge
            chained = after[at[:-1]] == at[1:]
            if chained.any():
                place = np.arange(len(at))
                start = place.copy()
                start[1:][chained] = 0
                at = at[(place - np.maximum.accumulate(start)) % 2 == 0]
            gone = after[at]
            follow = after[gone]
            token[at] = rank
            alive[gone], merge[gone] = False, -1
            after[at] = follow
            before[follow] = at  # place n takes what has no right neighbour
            left = before[at]
            touched = np.concatenate((at, left[left >= 0]))
            right = after[touched]
            new = np.where(right < n, self.of(token[touched], token[right]), -1)
            merge[touched] = new
            early = (new >= 0) & (new < rank)
            if early.any():  # a merge that should have come before this one: such pieces are redone alone
                unordered.update(piece[touched[early]].tolist())
            note(touched)
        alive = alive[:n]
        ids, counts = token[:n][alive], np.bincount(piece[alive], minlength=len(pieces))
        if unordered:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in unordered:
                parts[i] = np.array(self.one_by_one(pieces[i]))
            ids, counts = np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))
        return ids.astype(np.int32), counts


class Encoder:
    """Encodes texts, remembering the stretches it has met.

    A stretch is a word with the space before it, or a run of white space. The split pattern
    never matches across one, so only new stretches are cut into pieces and encoded.
    """

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT):
        self.merges, self.pattern = Merges(tokens), regex.compile(pattern)
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, stretches: list[bytes]) -> None:
        found = [self.pattern.findall(s.decode()) for s in stretches]
        pieces = [p.encode() for p in dict.fromkeys(chain.from_iterable(found))]
        whole = [p for p in pieces if p in self.merges.rank]
        rest = [p for p in pieces if p not in self.merges.rank]
        ids, counts = self.merges.replay(rest) if rest else (self.ids[:0], self.counts[:0])
        ids = np.concatenate((np.array([self.merges.rank[p] for p in whole], np.int32), ids))
        counts = np.concatenate((np.ones(len(whole), np.int64), counts))
        number = dict(zip((p.decode() for p in chain(whole, rest)), range(len(pieces))))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        piece = np.fromiter(map(number.__getitem__, chain.from_iterable(found)), np.int64, sizes.sum())
        total = np.concatenate(([0], np.cumsum(counts[piece])))
        ends = total[np.cumsum(sizes)]
        counts_of = np.diff(ends, prepend=0)
        self.known.update(zip(stretches, range(len(self.known), len(self.known) + len(stretches))))
        self.starts = np.concatenate((self.starts, len(self.ids) + ends - counts_of))
        self.ids = np.concatenate((self.ids, _gather(ids, np.cumsum(counts) - counts, counts, piece)))
        self.counts = np.concatenate((self.counts, counts_of))

    def encode_stretches(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.ListArray:
        """List of token ids for each text; ``first`` is the index of its first stretch."""
        sample, which = _distinct(text, starts, ends)
        if len(self.known) + len(sample) > REMEMBERED:
            self.forget()
        raw = text.tobytes()
        listed = [raw[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist())]
        new = [s for s in listed if s not in self.known]
        if new:
            self.learn(new)
        place = np.fromiter(map(self.known.__getitem__, listed), np.int64, len(listed))[which]
        total = np.concatenate(([0], np.cumsum(self.counts[place])))
        return pa.ListArray.from_arrays(pa.array(total[first].astype(np.int32)), pa.array(_gather(self.ids, self.starts, self.counts, place)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """List of token ids per text; a null text has none."""
        texts = pc.fill_null(texts, "")
        rare = pc.match_substring_regex(texts, RARE_SPACE)
        plain = self.encode_stretches(*_stretches(split_words(texts.filter(pc.invert(rare)))))
        if not pc.any(rare).as_py():
            return plain
        # White space beyond ASCII may join a run that the fast cut would break: cut these by the pattern itself.
        found = [[p.encode() for p in self.pattern.findall(t)] for t in texts.filter(rare).to_pylist()]
        ends = np.cumsum(np.fromiter(map(len, chain.from_iterable(found)), np.int64))
        first = np.concatenate(([0], np.cumsum([len(f) for f in found])))
        text = np.frombuffer(b"".join(chain.from_iterable(found)), np.uint8)
        other = self.encode_stretches(text, np.concatenate(([0], ends[:-1])), ends, first)
        rare = rare.to_numpy(zero_copy_only=False)
        order = np.where(rare, len(plain) + np.cumsum(rare) - 1, np.cumsum(~rare) - 1)
        return pa.concat_arrays([plain, other]).take(pa.array(order))


def _distinct(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One index of each distinct run of bytes, and for each run which of these equals it.

    Runs are grouped by hash and then compared byte by byte.
    """
    _, sample, which = np.unique(run_hashes(text, starts, ends), return_index=True, return_inverse=True)
    if not len(starts):
        return sample, which
    other = sample[which]
    same = ends - starts == ends[other] - starts[other]
    values, place, first = chunks(text, starts, ends)
    run = np.repeat(np.arange(len(first)), np.diff(first, append=len(values)))
    same[run[values != values[np.minimum(first[other][run] + place, len(values) - 1)]]] = False
    if same.all():
        return sample, which
    raw = text.tobytes()
    number: dict[bytes, int] = {}
    which = np.array([number.setdefault(raw[a:b], len(number)) for a, b in zip(starts.tolist(), ends.tolist())])
    return np.unique(which, return_index=True)[1], which


def _gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The chosen runs of ``values``, end to end."""
    size = counts[which]
    total = np.cumsum(size)
    return values[np.repeat(starts[which] - total + size, size) + np.arange(total[-1] if len(total) else 0)]


def _stretches(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts at white space: bounds of all stretches in order, and each text's first."""
    text, edges = words.text, words.edges
    n = len(words.starts)
    opening = np.zeros(n, bool)
    opening[words.first[:-1][np.diff(words.first) > 0]] = True
    row = words.row()
    gap = np.where(opening, edges[row], np.concatenate(([0], words.ends[:-1]))[:n])  # where the white space before each word begins
    spaced = (words.starts > gap) & (text[words.starts - 1] == 32) if n else opening
    starts = words.starts - spaced
    # Before a word, white space is one stretch up to its last character, which stands alone unless it is the word's own space.
    last = (starts > gap) & ~spaced
    body = words.starts - 1 > gap
    tail = np.where(np.diff(words.first) > 0, words.ends[np.maximum(words.first[1:] - 1, 0)] if n else 0, edges[:-1])
    ending = tail < edges[1:]
    begin = np.concatenate((starts, starts[last] - 1, gap[body], tail[ending]))
    end = np.concatenate((words.ends, starts[last], words.starts[body] - 1, edges[1:][ending]))
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], end[order]
    return text, begin, end, np.searchsorted(begin, edges)


@lru_cache(maxsize=1)
def worker_encoder(tokens: tuple[bytes, ...], pattern: str) -> Encoder:
    """One encoder for all tasks that a worker process runs, so that they share what it has met."""
    return Encoder(tokens, pattern)


def encode_documents(docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT) -> DataFrame:
    """``doc_id, ids``: token ids of every whole text, without special tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts have
    an empty list. Rows that repeat an id are encoded each.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary.value, pattern)
        for part in slices(batches, limit=SLICE):
            yield pa.RecordBatch.from_arrays([part["doc_id"], encoder.encode(part["text"])], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decoder(spark: SparkSession, tokens: list[bytes]):
    """Function from a column of token ids to the bytes they stand for (null for null)."""
    vocabulary = spark.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        table = pa.array(vocabulary.value, pa.binary())
        out = [pa.array([], pa.binary())]
        for at in range(0, len(ids), 500):
            part = ids.slice(at, 500)
            offsets = part.offsets.to_numpy() if len(part) else np.zeros(1, np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), table.take(part.flatten()) if part.null_count == 0 else table.take(part.values.slice(offsets[0], offsets[-1] - offsets[0])))
            joined = pc.binary_join(lists, b"")
            out.append(joined if part.null_count == 0 else pc.if_else(part.is_valid(), joined, None))
        return pa.concat_arrays(out)

    return decode


def ids_text(ids: str | Column) -> Column:
    """Decimal ids joined by commas."""
    return F.array_join(F.col(ids).cast("array<string>") if isinstance(ids, str) else ids, ",")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to.

    ``tokenizer_dir`` holds the rank file and defaults to the folder that TOKENIZER_DIR names.
    """
    tokens = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    ids = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokens)
    back = ids.withColumn("decoded", decoder(spark, tokens)("ids"))
    return back.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_text("ids"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
