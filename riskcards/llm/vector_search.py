"""Nearest neighbours by randomly rotated one-bit codes.

Vectors are centred, scaled to length one and turned at random into a space of more dimensions; a
code keeps one bit for each of them. With two correction scalars per vector, the packed bits give an
unbiased estimate of its inner product with a query, and a bound on the error. Only vectors whose
distance may be among a query's smallest are compared exactly.

Queries and vectors are dealt into blocks of bounded size, and each pair of blocks is one task's work.
Only a query's nearest vectors of each block leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_BLOCK, VECTOR_BLOCK = 20_000, 100_000  # rows per block, on average
LEAST_BLOCK = 5_000  # vectors of a block where more tasks could share the work
ERROR_BOUND = 3.0  # standard errors; the chance that a vector lies outside is about 1 in 400
BITS = 512  # least bits of a code; twice the dimensions if these are more
LEVELS = 6  # bits to which a query's coordinates are rounded


def rotation(dimensions: int, bits: int, seed: int = 11) -> np.ndarray:
    """A random turn into a space of ``bits`` dimensions that keeps lengths and angles, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimensions)))
    return (q * np.sign(np.diag(r))).T


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed bits, distance to the centre, and the share of each unit vector that its code captures."""
    rest = vectors - centre
    length = np.linalg.norm(rest, axis=1)
    unit = rest @ turn / np.maximum(length, 1e-30)[:, None]
    return np.packbits(unit > 0, axis=1).view(np.uint64), length, np.maximum(np.abs(unit).sum(1) / np.sqrt(turn.shape[1]), 1e-6)


def estimate(codes: tuple[np.ndarray, np.ndarray, np.ndarray], query: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated squared distance of a query to every coded vector, and its error bound.

    The query's coordinates are rounded to a few levels, whose binary digits are packed like the
    codes: an inner product is then a sum of counts of common bits.
    """
    bits, length, captured = codes
    size = turn.shape[1]
    rest = (query - centre) @ turn
    far = np.linalg.norm(rest)
    low = rest.min()
    step = max((rest.max() - low) / (2**LEVELS - 1), 1e-30)
    level = np.rint((rest - low) / step).astype(np.uint8)
    above = low * np.bitwise_count(bits).sum(1, dtype=np.int64)
    for digit in range(LEVELS):
        plane = np.packbits(level >> digit & 1).view(np.uint64)
        above = above + step * 2**digit * np.bitwise_count(bits & plane).sum(1, dtype=np.int64)
    product = (2 * above - rest.sum()) / np.sqrt(size) / captured * length
    spread = far * np.sqrt(np.maximum(1 - captured**2, 0)) / np.sqrt(size - 1) + step / np.sqrt(6)
    return far**2 + length**2 - 2 * product, 2 * ERROR_BOUND * length * spread / captured


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance, in double precision.

    Both tables need ``vec_id`` and ``embedding`` (an array of numbers); other columns are
    ignored. Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller id; a
    vector is never its query's neighbour under the same id. Vectors that are null, zero, hold
    null or non-finite components, have no id, or are not of the most frequent length take no part.
    Of rows that repeat an id, the one of smallest components counts.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        df = df.where(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0))
        return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    vectors, queries = usable(vectors), usable(queries)
    sizes = vectors.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").collect()
    d, n = (sizes[0]["d"], sizes[0]["count"]) if sizes else (1, 0)
    vectors, queries = vectors.where(F.size("embedding") == d), queries.where(F.size("embedding") == d)
    # Of equal vectors, only those of smallest id can be neighbours: one more than k, as one may be the query.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    stored = vectors.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")
    means = stored.agg(*[F.avg(F.col("embedding")[i]) for i in range(d)]).first()
    centre = np.array([m or 0.0 for m in means])
    bits = -(-max(BITS, 2 * d) // 64) * 64
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    rows, columns = max(1, -(-queries.count() // QUERY_BLOCK)), max(1, -(-n // VECTOR_BLOCK), min(tasks, n // LEAST_BLOCK))

    def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, d)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(d, bits)
        for batch in batches:
            packed, length, captured = encode(matrix(batch["embedding"]), centre, turn)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], pa.array([r.tobytes() for r in packed], pa.binary()), pa.array(length), pa.array(captured)], names=["vec_id", "embedding", "code", "length", "captured"])

    def search(asked: pa.Table, coded: pa.Table) -> pa.Table:
        """The ``k`` nearest vectors of a block to each query; codes tell which ones to compare exactly."""
        found = []
        if asked.num_rows and coded.num_rows:
            turn, ids, whole = rotation(d, bits), coded["vec_id"].to_numpy(), matrix(coded["embedding"])
            codes = (np.frombuffer(b"".join(coded["code"].to_pylist()), np.uint64).reshape(len(ids), -1), coded["length"].to_numpy(), coded["captured"].to_numpy())
            for query_id, query in zip(asked["vec_id"].to_numpy(), matrix(asked["embedding"])):
                near, error = estimate(codes, query, centre, turn)
                near[ids == query_id] = np.inf
                most = near + error
                limit = np.partition(most, k - 1)[k - 1] if len(ids) > k else np.inf
                able = np.flatnonzero((near - error <= limit) & (near < np.inf))
                score = np.sqrt(((whole[able] - query) ** 2).cumsum(1)[:, -1])  # added up in order, so that equal vectors tie
                best = np.lexsort((ids[able], score))[:k]
                found.append((np.full(len(best), query_id), ids[able][best], score[best]))
        parts = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, t) for t in (np.int64, np.int64, float)]
        return pa.table([pa.array(x) for x in parts], names=["query_id", "vec_id", "score"])

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked = queries.withColumn("r", block(rows)).withColumn("c", every(columns)).groupBy("r", "c")
    coded = stored.mapInArrow(code, "vec_id long, embedding array<double>, code binary, length double, captured double")
    coded = coded.withColumn("c", block(columns)).withColumn("r", every(rows)).groupBy("r", "c")
    near = asked.cogroup(coded).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = near.withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
