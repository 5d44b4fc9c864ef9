"""Score text quality by the labels of the most similar labelled documents.

Labelled documents are turned into latent-semantic vectors and broadcast. Every document is
compared with all of them by exact cosine products, in blocks, and its nearest neighbours vote
with their similarity as weight. Both labels weigh the same in total, so the rarer one is not
outvoted by its rarity: a score of 0.5 says that a text is as typical of one as of the other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcards.llm.latent import fit_projection, latent_vectors
from riskcards.llm.words import slices

MAX_LABELLED = 20_000  # labelled documents compared with, drawn by a hash of their id; 4 MB
NEIGHBOURS = 15
THRESHOLD = 0.3


def vote(texts: pa.Array, projection: np.ndarray, vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Similarity-weighted share of label 1 among the nearest labelled vectors, drawn slightly to 0.5.

    ``vectors`` are in order of their documents' ids, which decides between equally near ones.
    """
    z = latent_vectors(texts, projection)
    if not len(labels):
        return np.full(len(z), 0.5)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    worth = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    k, out = min(NEIGHBOURS, len(labels)), np.zeros(len(z))
    for at in range(0, len(z), 256):
        close = z[at : at + 256] @ vectors.T
        near = np.argpartition(-close, k - 1, axis=1)[:, :k]
        value = np.take_along_axis(close, near, 1)
        edge = value.min(1, keepdims=True)
        # where more vectors tie for the last places than there are, those of smallest id vote
        for i in np.flatnonzero((close == edge).sum(1) > (value == edge).sum(1)):
            above = near[i][value[i] > edge[i]]
            near[i] = np.r_[above, np.flatnonzero(close[i] == edge[i])[: k - len(above)]]
        weight = np.clip(value, 0, 1).astype(float) ** 8 * worth[near]
        out[at : at + 256] = ((weight * labels[near]).sum(1) + 0.05) / (weight.sum(1) + 0.1)
    return np.clip(out, 0, 1)


def quality_scorer(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED):
    """Fit on labelled documents; returns a function from a text column to its score column.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other rows are ignored). The projection is
    fitted on every text of ``docs``. At most ``max_labelled`` labelled documents are kept,
    chosen by a hash of their id. Without any, every score is 0.5. Null and empty texts are
    scored like other texts of length zero.
    """
    projection = fit_projection(docs)
    chosen = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").alias("labelled"), "quality").dropDuplicates(["labelled"])
    chosen = chosen.orderBy(F.xxhash64("labelled"), "labelled").limit(max_labelled)
    size = len(projection[0])

    def embed(batches):
        for part in slices(batches):
            z = latent_vectors(part["text"], projection)
            yield pa.RecordBatch.from_arrays([part["labelled"].cast(pa.int64()), part["quality"].cast(pa.int32()), pa.array([r.tobytes() for r in z], pa.binary())], names=["id", "quality", "vector"])

    rows = docs.join(F.broadcast(chosen), docs.doc_id == chosen.labelled).select("labelled", "quality", "text").mapInArrow(embed, "id long, quality int, vector binary")
    rows = rows.toPandas().sort_values(["id", "vector"])
    vectors = np.frombuffer(b"".join(rows["vector"]), np.float32).reshape(-1, size)
    model = docs.sparkSession.sparkContext.broadcast((projection, vectors, rows["quality"].to_numpy(float)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]))
        found = [vote(part["text"], *model.value) for part in parts]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return score


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 5 == 0


def train_scorer(docs: DataFrame, data_dir: str):
    """Scorer for ``docs`` that learns the labels table outside the held-out fifth."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return quality_scorer(docs, labels.where(~held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = docs.select("doc_id", held_out().alias("held_out"), train_scorer(docs, data_dir)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
