"""Hard negatives for contrastive training, by exact inner products of whole-number vectors.

For an anchor, the positives are the most similar vectors of its own label. A hard negative of a
positive is a vector of another label that is nearly as similar to the anchor, but not more.

Products are Kronecker-packed: the components of several candidates, made non-negative by a
bias, share one wide integer, each in a field of its own. One multiplication for each component of
the anchor then scores all of them, and the scores are read from the fields without any error.

Anchors and candidates are dealt into blocks of bounded size. Each pair of blocks is one task's
work and passes on only its best rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256  # whole numbers for each unit of a component
BLOCK, LEAST_BLOCK = 400_000, 10_000  # rows of a block: at most, and where more tasks could share the work
CELLS = 4_000_000  # scores that a task holds at once
EXACT_BITS = 53  # whole numbers of so many bits are exact as doubles, which multiply fastest
LONG = 2**63 - 1


def pack(vectors: np.ndarray, bias: int, width: int) -> np.ndarray:
    """Several vectors' biased components in fields of ``width`` bits of one number.

    Numbers are doubles if at least one field fits their exact range, and otherwise unbounded integers.
    """
    fields = max(1, EXACT_BITS // width)
    kind = np.float64 if width <= EXACT_BITS else object
    fill = -len(vectors) % fields
    biased = np.concatenate((vectors, np.full((fill, vectors.shape[1]), -bias, vectors.dtype))).astype(kind) + bias
    return sum(biased[i::fields] * 2 ** (width * i) for i in range(fields))


def inner_products(anchors: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Exact inner products of whole-number vectors, some anchors (rows) at a time."""
    size = vectors.shape[1]
    a, v = (int(max(-int(x.min(initial=0)), int(x.max(initial=0)))) for x in (anchors, vectors))
    width = max(1, (4 * a * v * size).bit_length())
    packed = pack(vectors, v, width).T
    fields = max(1, EXACT_BITS // width)
    whole = np.int64 if width <= EXACT_BITS else object
    of_vectors = a * (vectors.astype(whole).sum(1) + v * size)
    step = max(1, CELLS // max(1, len(vectors)))
    for at in range(0, len(anchors), step):
        some = anchors[at : at + step]
        product = ((some.astype(packed.dtype) + a) @ packed).astype(whole)
        scores = np.empty((len(some), product.shape[1] * fields), whole)
        for i in range(fields):
            scores[:, i::fields] = (product >> (width * i)) & (2**width - 1)
        scores = scores[:, : len(vectors)] - of_vectors - v * some.astype(whole).sum(1)[:, None]
        yield slice(at, at + len(some)), np.clip(scores, -LONG, LONG).astype(np.int64)


def _rows(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels, vectors and place in the table, by id; of rows that repeat an id, the smallest stays."""
    ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
    vectors = table["whole"].combine_chunks().flatten().to_numpy().reshape(-1, size)
    order = np.argsort(ids, kind="stable")
    if (ids[order][1:] == ids[order][:-1]).any():
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.concatenate(([True], ids[order][1:] != ids[order][:-1]))]
    return ids[order], labels[order], vectors[order], order


def _positives(anchors: pa.Table, vectors: pa.Table, size: int, k: int) -> list[tuple[np.ndarray, ...]]:
    """Each anchor's ``k`` best vectors of its own label: anchor, vector, score."""
    a_ids, a_labels, a, _ = _rows(anchors, size)
    v_ids, v_labels, v, _ = _rows(vectors, size)
    found = []
    for label in np.intersect1d(a_labels, v_labels):
        asked, mine = np.flatnonzero(a_labels == label), np.flatnonzero(v_labels == label)
        for part, scores in inner_products(a[asked], v[mine]):
            for i, row in zip(asked[part], scores):
                least = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else -LONG  # one more: the anchor itself may be among them
                at = np.flatnonzero((row >= least) & (v_ids[mine] != a_ids[i]))
                at = at[np.lexsort((v_ids[mine][at], -row[at]))][:k]
                found.append((np.full(len(at), a_ids[i]), v_ids[mine][at], row[at]))
    return found


def _negatives(anchors: pa.Table, vectors: pa.Table, size: int, k: int, low: int, high: int) -> list[tuple[np.ndarray, ...]]:
    """The ``k`` best vectors of other labels in each positive's range: anchor, positive, its score, vector, score."""
    a_ids, a_labels, a, place = _rows(anchors, size)
    v_ids, v_labels, v, _ = _rows(vectors, size)
    positives = [anchors["positives"][int(i)].as_py() for i in place]
    # 100 * score lies between low * positive and high * positive: as whole bounds of the score itself
    bounds = [[(-(-low * p["score"] // 100), high * p["score"] // 100) for p in ps] for ps in positives]
    least, most = (np.array([f(b[i] for b in bs) for bs in bounds]) for i, f in ((0, min), (1, max)))
    found = []
    for part, scores in inner_products(a, v):
        fits = (scores >= least[part, None]) & (scores <= most[part, None]) & (v_labels != a_labels[part, None])
        for i, row, fit in zip(range(part.start, part.stop), scores, fits):
            at = np.flatnonzero(fit)
            at = at[np.argsort(-row[at], kind="stable")]  # vectors are in order of their ids
            falling = -row[at]
            for p, (lower, upper) in zip(positives[i], bounds[i]):
                first, end = np.searchsorted(falling, -upper), np.searchsorted(falling, -lower, side="right")
                best = at[first : min(end, first + k)]
                n = len(best)
                found.append((np.full(n, a_ids[i]), np.full(n, p["vec_id"]), np.full(n, p["score"]), v_ids[best], row[best]))
    return found


def hard_negatives(vectors: DataFrame, anchors: str | Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """Hard negatives of the rows that the condition ``anchors`` selects.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding`` (an array of numbers); other columns
    are ignored. A component x counts as floor(256 x), and similarity is the exact inner product.
    Higher products come first, ties by the smaller id. For each anchor and each of its
    ``positives`` best rows of the same label, the best ``negatives`` rows of other labels are
    returned whose product is ``low`` to ``high`` percent of the positive's:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without id or label take no part, nor do those whose vector is null, holds null or
    non-finite components, or is not of the most frequent length (the smallest on ties). Zero
    vectors do. Of rows that repeat an id, the one of smallest label and vector counts. An anchor
    without positives or without negatives has no rows. Products beyond 64 bits count as the
    largest such number.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(F.expr(anchors) if isinstance(anchors, str) else anchors, F.lit(False)).alias("asked"),
    ).where(sound)
    sizes = rows.groupBy(F.size("embedding").alias("d")).agg(F.count("*").alias("n"), F.count_if("asked").alias("a")).orderBy(F.desc("n"), "d").collect()
    size, n, n_anchors = sizes[0] if sizes else (0, 0, 0)
    whole = F.transform("embedding", lambda x: F.floor(x * SCALE))
    rows = rows.where(F.size("embedding") == size).select("vec_id", "label", whole.alias("whole"), "asked")
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    across, down = max(1, -(-n_anchors // BLOCK)), max(1, -(-n // BLOCK), min(tasks, n // LEAST_BLOCK))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def compared(asked: DataFrame, find, columns: list[str], *options: int) -> DataFrame:
        """What ``find`` returns for every pair of blocks."""

        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            found = find(left, right, size, *options) if size and left.num_rows and right.num_rows else []
            parts = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * len(columns)
            return pa.table([pa.array(x, pa.int64()) for x in parts], names=columns)

        left = asked.withColumn("r", block(across)).withColumn("c", every(down)).groupBy("r", "c")
        right = rows.drop("asked").withColumn("c", block(down)).withColumn("r", every(across)).groupBy("r", "c")
        return left.cogroup(right).applyInArrow(run, ", ".join(f"{c} long" for c in columns))

    asked = rows.where("asked").select(*[F.col(c).alias(c) for c in ("vec_id", "label", "whole")])  # columns of their own, to tell both sides apart
    near = compared(asked, _positives, ["anchor_id", "vec_id", "score"], positives)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = compared(
        asked.join(near, "vec_id"), _negatives, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], negatives, low, high,
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
