"""Link documents whose sets of five-word shingles overlap by a Jaccard similarity of 0.8 or more.

A partner of a document with ``n`` shingles shares at least ``0.8 n`` of them, so among any
``n // 5 + 1 + n // 20`` of its inverted lists it stands in more than ``n // 20``. Those with the
shortest lists are merged by Spark's sorting shuffle, and documents that meet others too rarely
drop out, which are nearly all that have no partner. What still meets forms clusters.

Within a cluster, a T-occurrence search (DivideSkip) finds the links: for each document the short
inverted lists are merged and counted, and the few documents that occur often enough are looked
up in the long lists by binary search. Large clusters are searched in pairs of blocks of bounded
size. Only links between groups not joined yet are returned, so a group of copies never turns
into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskcards.llm.components import components
from riskcards.llm.words import Words, mix, slices, split_words
from riskcards.sources.workspace import reliable_checkpoint

SHINGLE = 5  # words
PERCENT = 80  # least similarity, in hundredths
BLOCK = 1_000_000  # shingles of a cluster that are searched together with as many others
PROBES = 500_000  # looked up at once
COMMON = 500_000  # most frequent shingles whose counts are sent to every task; they only order the lists


def shingle_sets(words: Words, common: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document: row numbers and hashes, sorted by row and rarity.

    A text of fewer than five words has one shingle, its whole word sequence. ``common`` holds
    the sorted hashes of frequent shingles and their counts; these come last.
    """
    at = np.flatnonzero(words.inside(SHINGLE))
    row, token = words.row()[at], words.grams(SHINGLE)[at]
    counts = np.diff(words.first)
    for n in range(1, SHINGLE):
        short = np.flatnonzero(counts == n)
        if len(short):
            row, token = np.r_[row, short], np.r_[token, mix(words.grams(n)[words.first[short]] + np.uint64(n))]
    rank = token >> np.uint64(1)
    if common is not None and len(common[0]):
        place = np.minimum(np.searchsorted(common[0], token), len(common[0]) - 1)
        rank = np.where(common[0][place] == token, np.uint64(1 << 63) + common[1][place].astype(np.uint64), rank)
    order = np.lexsort((token, rank, row))
    row, token = row[order], token[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (token[1:] != token[:-1])
    return row[new], token[new]


def _set_ids(row: np.ndarray, token: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit name of each document's shingle set; equal sets have equal names."""
    size = np.bincount(row, minlength=rows)
    total = np.zeros(len(token) + 1, np.uint64)
    np.cumsum(mix(token ^ np.uint64(0x5851F42D4C957F2D)), out=total[1:])
    ends = np.cumsum(size)
    return size, mix(total[ends] - total[ends - size] + size.astype(np.uint64)).view(np.int64)


def document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id`` of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            size, name = _set_ids(*shingle_sets(split_words(part["text"], lower=True)), part.num_rows)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(size), pa.array(name)], names=["doc_id", "n_shingles", "set_id"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, set_id long")


def common_shingles(docs: DataFrame, limit: int = COMMON) -> tuple[np.ndarray, np.ndarray]:
    """The shingles found most often, sorted by hash, with their counts.

    Every task counts all its documents and reports shingles that it meets three times in a
    slice. Which ones are listed decides only the order in which lists are used.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=4_000_000):
            token, times = np.unique(shingle_sets(split_words(part["text"], lower=True))[1], return_counts=True)
            keep = times > 2
            yield pa.RecordBatch.from_arrays([pa.array(token[keep].view(np.int64)), pa.array(times[keep])], names=["token", "times"])

    top = docs.select("text").mapInArrow(count, "token long, times long").groupBy("token").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "token").limit(limit).toPandas()
    token = top["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(token)
    return token[order], top["times"].to_numpy(np.int64)[order]


def short_lists(docs: DataFrame) -> DataFrame:
    """``token, set_id, size``: the shortest inverted lists, without documents that meet others too rarely to have a partner."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            row, token = shingle_sets(split_words(part["text"], lower=True), common.value)
            size, name = _set_ids(row, token, part.num_rows)
            _, one = np.unique(name, return_index=True)  # copies within the slice are sent once
            first = np.cumsum(size) - size
            use = (np.arange(len(row)) - first[row] <= size[row] // 5 + size[row] // 20) & np.isin(row, one)
            row = row[use]
            yield pa.RecordBatch.from_arrays([pa.array(token[use].view(np.int64)), pa.array(name[row]), pa.array(size[row].astype(np.int32))], names=["token", "set_id", "size"])

    same = Window.partitionBy("token")

    def shared(lists: DataFrame) -> DataFrame:
        lists = lists.withColumn("least", F.min("set_id").over(same)).withColumn("most", F.max("set_id").over(same))
        return lists.where("least < most").select("token", "set_id", "size")

    lists = reliable_checkpoint(shared(docs.select("text").mapInArrow(post, "token long, set_id long, size int")).distinct())
    for _ in range(2):  # lists that lose members may fall to one
        able = lists.groupBy("set_id", "size").count().where("count > size div 20").select("set_id")
        lists = shared(lists.join(able, "set_id", "left_semi"))
    return lists


def search_links(row: np.ndarray, token: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Links that join ``n`` documents into their groups, given their shingle sets."""
    size = np.bincount(row, minlength=n)
    _, token = np.unique(token, return_inverse=True)
    rank = np.argsort(np.argsort(size, kind="stable"), kind="stable")  # documents by size: partners are looked for among smaller ones
    by_size = np.argsort(rank)
    size = size[by_size]
    kinds = int(token.max(initial=-1)) + 1
    entries = np.sort(token * n + rank[row])  # inverted lists, each sorted by size of document
    lists = np.concatenate(([0], np.cumsum(np.bincount(token, minlength=kinds))))
    member = entries - np.repeat(np.arange(kinds) * n, np.diff(lists))
    order = np.argsort(rank[row], kind="stable")
    sets = np.split(token[order], np.cumsum(size)[:-1]) if n else []
    group, links = np.arange(n), []
    for q in range(n):
        own = sets[q]
        need = -(-PERCENT * size[q] // 100)
        length = lists[own + 1] - lists[own]
        own = own[np.argsort(length, kind="stable")]
        skipped = min(need - 1, int(need / (np.log2(length.max() + 1) + 1)))  # long lists: counting is cheap, probing dear
        short, long = own[: len(own) - skipped], own[len(own) - skipped :]
        spans = lists[short + 1] - lists[short]
        total = np.cumsum(spans)
        met = member[np.repeat(lists[short] - total + spans, spans) + np.arange(total[-1])]
        count = np.bincount(met[met < q], minlength=q)
        able = np.flatnonzero(count >= need - skipped)
        able = able[(100 * size[able] >= PERCENT * size[q]) & (group[able] != group[q])]
        if not len(able):
            continue
        both = count[able]
        for a in range(0, len(able), step := 1 + PROBES // (len(long) + 1)):
            key = (long * n)[None, :] + able[a : a + step, None]
            both[a : a + step] += (entries[np.minimum(np.searchsorted(entries, key), len(entries) - 1)] == key).sum(1)
        for p in able[100 * both >= PERCENT * (size[q] + size[able] - both)]:
            if group[p] != group[q]:
                group[group == group[p]] = group[q]
                links.append((int(by_size[p]), int(by_size[q])))
    return links


def _blocks(lists: DataFrame) -> DataFrame:
    """``set_id, cluster, i, j``: the groups in which each document is searched.

    Partners differ in size by a quarter at most, so clusters are formed within bands of size, and
    each document joins two bands. A cluster too large for one search is dealt into blocks, and
    every pair of blocks is searched.
    """
    band = F.floor(F.log("size") / float(np.log(1.26))).cast("int")
    banded = lists.withColumn("band", F.explode(F.array(band, band + 1))).withColumn("node", F.xxhash64("set_id", "band"))
    least = banded.withColumn("least", F.min("node").over(Window.partitionBy("token", "band")))
    clusters = components(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    placed = banded.select("node", "set_id", "size").distinct().join(clusters, "node")
    blocks = placed.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    placed = placed.join(blocks, "component").withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    return placed.select("set_id", F.col("component").alias("cluster"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def _search(group: pa.Table) -> pa.Table:
    names = group["set_id"].to_numpy()
    rows, tokens, at = [], [], 0
    for part in slices(iter(group.select(["text"]).to_batches())):
        row, token = shingle_sets(split_words(part["text"], lower=True))
        rows.append(row + at)
        tokens.append(token)
        at += part.num_rows
    links = np.array(search_links(np.concatenate(rows), np.concatenate(tokens), at), np.int64).reshape(-1, 2)
    return pa.table({"a": names[links[:, 0]], "b": names[links[:, 1]]})


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group documents by links of Jaccard similarity 0.8 or more between their shingle sets.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored. Words are split
    at white space with A-Z lower-cased. Returns one row per document: ``doc_id, n_shingles,
    component_id`` (the smallest document id reachable by links). Null, empty and blank texts
    have no shingles and stay alone. Rows without an id get no component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = reliable_checkpoint(document_sets(docs))
    known = sets.where("doc_id IS NOT NULL AND n_shingles > 0")
    owners = known.groupBy("set_id").agg(F.min("doc_id").alias("owner"))
    lists = reliable_checkpoint(short_lists(docs.where("text IS NOT NULL")))

    needed = _blocks(lists).join(owners, "set_id")
    searched = docs.join(needed, docs.doc_id == needed.owner).select("set_id", "cluster", "i", "j", "text")
    groups = components(searched.groupBy("cluster", "i", "j").applyInArrow(_search, "a long, b long"))

    member = owners.join(groups.withColumnRenamed("node", "set_id"), "set_id")
    first = member.groupBy("component").agg(F.min("owner").alias("component_id"))
    linked = member.join(first, "component").select("set_id", "component_id")
    return (
        sets.join(owners, "set_id", "left").join(linked, "set_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "owner")).alias("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
