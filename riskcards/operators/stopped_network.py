"""A one-hidden-layer network that stops training when held-out rows no longer gain.

Rows are packed once into shards of bounded size. In every epoch each shard trains on from the
same weights with small batches, and the results are averaged by the rows behind them. One shard in
one task is plain training. The same pass measures the loss on the tenth of the rows that is held
out, which decides when to stop. Only the weights travel between epochs.

Shards, held-out rows, batches and sums depend on ids and the seed alone, so a rerun gives the
same network.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import reliable_checkpoint

SHARD_ROWS = 50_000
BATCH = 200
HELD_OUT = 10  # one row in so many
PATIENCE, LEAST_GAIN = 10, 1e-4  # epochs without a gain of this much before training stops
SHRINK = 1e-4  # strength of the penalty on large weights


def _split(weights: np.ndarray, inputs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    hidden = (len(weights) - 1) // (inputs + 2)
    a, b = inputs * hidden, (inputs + 1) * hidden
    return weights[:a].reshape(inputs, hidden), weights[a:b], weights[b:-1], weights[-1:]


def probabilities(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Probability of class 1 for each row of ``x``."""
    into, bias, out, base = _split(weights, x.shape[1])
    return 1 / (1 + np.exp(-np.clip(np.maximum(x @ into + bias, 0) @ out + base, -500, 500)))


def gradient(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Gradient of the mean log loss plus the penalty on ``weights``."""
    into, bias, out, base = _split(weights, x.shape[1])
    active = np.maximum(x @ into + bias, 0)
    off = (1 / (1 + np.exp(-np.clip(active @ out + base, -500, 500))) - y) / len(y)
    back = np.outer(off, out) * (active > 0)
    shrink = SHRINK / len(y)
    return np.concatenate([(x.T @ back + shrink * into).ravel(), back.sum(0), active.T @ off + shrink * out, [off.sum()]])


def _train(state: np.ndarray, steps: int, x: np.ndarray, y: np.ndarray, rate: float, order: np.ndarray) -> np.ndarray:
    """One epoch of adaptive steps; ``state`` holds the weights and their two running moments."""
    weights, mean, square = state.copy()
    for at in range(0, len(order), BATCH):
        rows = order[at : at + BATCH]
        g = gradient(weights, x[rows], y[rows])
        steps += 1
        mean = 0.9 * mean + 0.1 * g
        square = 0.999 * square + 0.001 * g * g
        weights = weights - rate * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-8)
    return np.stack([weights, mean, square])


@dataclass
class Network:
    features: list[str]
    weights: np.ndarray
    losses: list[float]  # held-out log loss before each epoch

    def prob(self, df: DataFrame) -> DataFrame:
        """``df`` with ``prob``, the network's probability of class 1."""
        weights, inputs = self.weights, len(self.features)

        @F.pandas_udf("double")
        def predict(x: pd.Series) -> pd.Series:
            return pd.Series(probabilities(weights, np.stack(x.to_numpy())) if len(x) else np.zeros(0))

        return df.withColumn("prob", predict(F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in self.features])))


def stop_at(losses: Sequence[float]) -> bool:
    """Whether the last ``PATIENCE`` losses all failed to beat the best one before them by ``LEAST_GAIN``."""
    best, stale = math.inf, 0
    for loss in losses:
        stale = 0 if loss < best - LEAST_GAIN else stale + 1
        best = min(best, loss)
    return stale >= PATIENCE


def fit_stopped_network(
    train: DataFrame, id_col: str, features: Sequence[str], label_col: str, hidden: int = 100, max_epochs: int = 100, seed: int = 42, rate: float = 0.001,
) -> Network:
    """Fit ``features -> hidden rectified units -> probability of label 1``; a null feature counts as 0.

    Returns the weights of the epoch with the smallest held-out loss. Without rows, or without any
    held-out row, they are those of the start or of the last epoch.
    """
    inputs = len(features)
    draw = np.random.default_rng(seed)
    bound, out_bound = math.sqrt(6 / (inputs + hidden)), math.sqrt(6 / (hidden + 1))
    weights = np.concatenate([draw.uniform(-bound, bound, inputs * hidden), np.zeros(hidden), draw.uniform(-out_bound, out_bound, hidden), [0.0]])
    state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])

    shards = max(1, math.ceil(train.count() / SHARD_ROWS))
    key = F.xxhash64(F.col(id_col), F.lit(seed))
    rows = train.select(
        F.pmod(key, F.lit(shards)).cast("int").alias("shard"), F.col(id_col).alias("id"), (F.pmod(F.xxhash64(key), F.lit(HELD_OUT)) == 0).alias("held"),
        F.col(label_col).cast("double").alias("y"), *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"x{i}") for i, c in enumerate(features)],
    )

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        numbers = part[["held", "y", *[f"x{i}" for i in range(inputs)]]].to_numpy(float)
        return pd.DataFrame({"shard": [part["shard"].iloc[0]], "numbers": [numbers.tobytes()]})

    packed = reliable_checkpoint(rows.groupBy("shard").applyInPandas(pack, "shard int, numbers binary"))
    losses: list[float] = []
    best, steps = weights, 0
    for epoch in range(max_epochs + 1):

        def advance(batches: Iterator[pd.DataFrame], state=state, steps=steps, epoch=epoch) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for shard, numbers in zip(batch["shard"], batch["numbers"]):
                    table = np.frombuffer(numbers).reshape(-1, inputs + 2)
                    held, used = table[table[:, 0] == 1], table[table[:, 0] == 0]
                    p = np.clip(probabilities(state[0], held[:, 2:]), 1e-12, 1 - 1e-12)
                    loss = -np.where(held[:, 1] == 1, np.log(p), np.log(1 - p)).sum()
                    order = np.random.default_rng([seed, epoch, shard]).permutation(len(used))
                    trained = _train(state, steps, used[:, 2:], used[:, 1], rate, order)
                    sums = np.concatenate([[len(used), math.ceil(len(used) / BATCH) * len(used), len(held), loss], (trained * len(used)).ravel()])
                    yield pd.DataFrame({"place": np.arange(len(sums)), "value": sums})

        # Decimal sums do not depend on the order in which shards arrive.
        summed = packed.mapInPandas(advance, "place int, value double").groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,14)")).cast("double").alias("value"))
        sums = summed.toPandas().sort_values("place")["value"].to_numpy()
        if not len(sums) or not sums[0]:
            break
        if sums[2]:
            losses.append(sums[3] / sums[2])
            if losses[-1] == min(losses):
                best = state[0]
            if stop_at(losses):
                break
        if epoch < max_epochs:
            state = (sums[4:] / sums[0]).reshape(3, -1)
            steps += round(sums[1] / sums[0])
    return Network(list(features), best if losses else state[0], losses)
