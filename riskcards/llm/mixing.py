"""Sample documents so that the mix of sources, languages and topics meets target weights.

Tokens are counted per cell of source, language and topic. Iterative proportional fitting rakes
the cells' tokens to the target share of every source, language and topic in turn until all
three hold, never above what a cell has. Each document is then kept with its cell's
probability, decided by a hash of its id, so that a rerun keeps the same documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcards.llm.latent import fit_projection, latent_vectors
from riskcards.llm.words import slices, split_words
from riskcards.sources.workspace import job_dir, reliable_checkpoint

AXES = ("source", "lang", "topic")
TOPICS = 8
LEVELS = [f"level_{a}" for a in AXES]
ROUNDS, SETTLED = 500, 1e-9  # raking ends when no cell moves by more than this share of all tokens
IN_MEMORY = 200_000  # cells that are raked as arrays; larger tables are raked in Spark by the same steps


def topic_and_tokens(docs: DataFrame, topics: int = TOPICS):
    """Function from a text column to ``struct<topic int, n_tokens long>``.

    The topic is the latent-semantic dimension, after the first (which all texts share), that the
    text leans on most; a text without words has topic 0. Tokens are counted as words.
    """
    projection = docs.sparkSession.sparkContext.broadcast(fit_projection(docs, topics + 1))

    @F.arrow_udf("struct<topic:int,n_tokens:long>")
    def describe(texts: pa.Array) -> pa.Array:
        topic, tokens = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for part in slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])])):
            size = np.diff(split_words(part["text"]).first)
            lean = np.abs(latent_vectors(part["text"], projection.value)[:, 1:])
            topic.append(np.where(size > 0, lean.argmax(1), 0).astype(np.int32))
            tokens.append(size.astype(np.int64))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(topic)), pa.array(np.concatenate(tokens))], names=["topic", "n_tokens"])

    return describe


def rake(tokens: np.ndarray, levels: list[np.ndarray], targets: list[np.ndarray], total: float, rounds: int = ROUNDS) -> np.ndarray:
    """Tokens to take from each cell.

    ``levels[i]`` is each cell's level on axis i and ``targets[i]`` the wanted share of each level.
    Where a target asks for more than a level has, all of it is taken.
    """
    taken = tokens * (total / max(tokens.sum(), 1))
    for _ in range(rounds):
        before = taken.copy()
        for level, target in zip(levels, targets):
            now = np.bincount(level, taken, len(target))
            taken = np.minimum(taken * (target * total / np.maximum(now, 1e-12))[level], tokens)
        if np.abs(taken - before).max(initial=0) <= SETTLED * total:
            break
    return taken


def rake_table(cells: DataFrame, total: float, rounds: int = ROUNDS) -> DataFrame:
    """``cells`` with the tokens to ``take`` from each, by the steps of ``rake``.

    ``cells`` has the columns ``tokens`` and, for each axis, the level and its target share. Each
    round is written to shared storage and replaces the round before it.
    """
    spark, folder = cells.sparkSession, job_dir(cells.sparkSession, "mixing")
    present = cells.agg(F.sum("tokens")).first()[0]
    cells = cells.withColumn("take", F.col("tokens") * F.lit(total / max(present or 0, 1)))
    for done in range(rounds):
        cells, steps = cells.withColumn("before", F.col("take")), []
        for axis, name in zip(AXES, LEVELS):
            now = cells.groupBy(name).agg(F.greatest(F.sum("take"), F.lit(1e-12)).alias("now"))
            wanted = F.col("take") * (F.col(f"share_{axis}") * total / F.col("now"))
            cells = cells.join(F.broadcast(now) if axis == "topic" else now, name).withColumn("take", F.least(wanted, F.col("tokens"))).drop("now").persist()
            steps.append(cells)
        cells.write.parquet(f"{folder}/{done}")
        for step in steps:
            step.unpersist()
        cells = spark.read.parquet(f"{folder}/{done}")
        if done:
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{done - 1}")
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        moved = cells.agg(F.max(F.abs(F.col("take") - F.col("before")))).first()[0] or 0.0
        cells = cells.drop("before")
        if moved <= SETTLED * total:
            break
    return cells


def _with_share(cells: DataFrame, axis: str, wanted: dict[str, float] | None, power: float) -> DataFrame:
    """``cells`` with the target share of each one's level on an axis.

    Without ``wanted``, shares are the present ones raised to ``power``: below 1 lifts small levels.
    """
    name = f"level_{axis}"
    present = cells.groupBy(name).agg(F.sum("tokens").alias("size"))
    if wanted is None:
        weight = F.pow(F.col("size"), F.lit(power))
        share = weight / F.lit(present.agg(F.sum(weight)).first()[0] or 1.0)
    else:
        named = cells.sparkSession.createDataFrame([(str(k), float(v)) for k, v in wanted.items()], f"{name} string, named double")
        present = present.join(named, name, "left")
        given, rest = present.agg(F.sum("named"), F.sum(F.when(F.col("named").isNull(), F.col("size")))).first()
        share = F.coalesce(F.col("named"), F.col("size") * F.lit(max(0.0, 1 - (given or 0.0)) / (rest or 1)))
    return cells.join(present.select(name, share.alias(f"share_{axis}")), name)


def _rates(cells: DataFrame, keep: float, in_memory: int) -> DataFrame:
    """Each cell's levels and the probability to keep its documents."""
    if cells.count() > in_memory:
        raked = rake_table(cells, keep * cells.agg(F.sum("tokens")).first()[0])
        return raked.select(*LEVELS, F.when(F.col("tokens") > 0, F.col("take") / F.col("tokens")).otherwise(1.0).alias("probability"))
    known = cells.toPandas()
    tokens, levels, shares = known["tokens"].to_numpy(float), [], []
    for axis, name in zip(AXES, LEVELS):
        level, names = pd.factorize(known[name])
        share = np.zeros(len(names))
        share[level] = known[f"share_{axis}"]
        levels.append(level)
        shares.append(share)
    taken = rake(tokens, levels, shares, keep * tokens.sum())
    known["probability"] = np.where(tokens > 0, taken / np.maximum(tokens, 1), 1.0)
    schema = ", ".join(f"{n} string" for n in LEVELS) + ", probability double"
    return F.broadcast(cells.sparkSession.createDataFrame(list(known[[*LEVELS, "probability"]].itertuples(index=False, name=None)), schema))


def mix_documents(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = 0.8, power: float = 0.8, seed: int = 17, in_memory: int = IN_MEMORY) -> DataFrame:
    """Sample about ``keep`` of all tokens so that the mix meets its targets.

    ``docs`` needs ``doc_id, text, source, lang``; other columns are ignored. ``targets`` maps an
    axis (source, lang, topic) to its levels' shares; axes left out are tempered by ``power``,
    and levels left out share what the named ones leave, in proportion to their tokens. Every
    source and language has a weight of its own, however many there are; up to ``in_memory`` cells
    are raked as arrays and more as a Spark table. Returns the sampled rows: ``doc_id, source, lang, topic, n_tokens, probability``. Documents without
    tokens have nothing to weigh and are kept. Rows that repeat an id are drawn alike; rows without
    an id are drawn by their text.
    """
    return _sample(docs, targets, keep, power, seed, in_memory).drop("text_hash")


def documents_in_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``mix_documents`` samples by the same options.

    Rows are found again by all that decides about them, so an id may be missing or repeated.
    """
    known = ("doc_id", "source", "lang")
    sampled = _sample(docs, **options).select("text_hash", *[F.col(c).alias(f"sampled_{c}") for c in known])
    same = F.xxhash64(docs["text"]) == sampled["text_hash"]
    for c in known:
        same &= docs[c].eqNullSafe(sampled[f"sampled_{c}"])
    return docs.join(sampled, same, "left_semi")


def _sample(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = 0.8, power: float = 0.8, seed: int = 17, in_memory: int = IN_MEMORY) -> DataFrame:
    """The rows of ``mix_documents`` and the hash of each one's text."""
    docs = docs.select("doc_id", "text", "source", "lang")
    described = docs.select(
        "doc_id", "source", "lang", *[F.coalesce(F.col(a).cast("string"), F.lit("(none)")).alias(f"level_{a}") for a in ("source", "lang")],
        F.xxhash64("text").alias("text_hash"), topic_and_tokens(docs)("text").alias("found"),
    ).select("*", F.col("found.topic").cast("string").alias("level_topic"), F.col("found.n_tokens").alias("n_tokens"))
    described = reliable_checkpoint(described)  # read twice below; holds no texts
    counted = described.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens")).persist()
    cells = counted
    for axis in AXES:
        cells = _with_share(cells, axis, (targets or {}).get(axis), power)
    rates = _rates(cells, keep, in_memory)
    counted.unpersist()
    draw = F.when(F.col("doc_id").isNull(), F.xxhash64("text_hash", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    chance = F.pmod(draw, F.lit(1 << 40)) / float(1 << 40)
    mixed = described.join(rates, LEVELS).withColumn("probability", F.when(F.col("n_tokens") == 0, 1.0).otherwise(F.col("probability")))
    return mixed.where(chance < F.col("probability")).select("doc_id", "source", "lang", F.col("found.topic").alias("topic"), "n_tokens", "probability", "text_hash")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled to a flatter mix of sources, languages and topics."""
    return mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
