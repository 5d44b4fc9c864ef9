"""Points scorecards that outlive the run that built them.

A card is saved as a folder of its own and becomes current only when its path is added to the
list of published cards, which happens last. A reader therefore never sees a half-written card, and
earlier cards stay as they are.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import PDO, PEO, points_factor
from .binning import BinningModel
from .scorecard import logistic_points

BINS = (
    "attribute string, bin_id int, kind string, lower double, upper double, categories array<string>, "
    "count bigint, event bigint, woe double, coefficient double, intercept double, points double"
)
MODEL = "intercept double, pdo double, peo double, utilisation_median double"


@dataclass
class Card:
    """Bins with their points, and what else scoring needs."""

    bins: pd.DataFrame  # the columns of ``BINS``
    intercept: float
    utilisation_median: float | None = None
    pdo: float = PDO
    peo: float = PEO

    @classmethod
    def from_fit(cls, table: pd.DataFrame, slopes: dict[str, float], intercept: float, utilisation_median: float | None = None) -> "Card":
        """The card of a logit on WoE columns; ``table`` is the binning table. A null value has WoE 0."""
        bins = table[table["attribute"].isin(list(slopes))].assign(intercept=float(intercept))
        applied = bins["woe"].where(bins["kind"] != "missing", 0.0)
        if len(bins):
            bins = logistic_points(bins.assign(applied=applied), slopes, intercept, woe_col="applied")
        else:
            bins = bins.assign(coefficient=[], points=[])
        return cls(bins[[c.split()[0] for c in BINS.split(", ")]].reset_index(drop=True), float(intercept), utilisation_median)

    def bin_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (r.attribute, int(r.bin_id), r.kind, *(None if pd.isna(v) else float(v) for v in (r.lower, r.upper)),
             None if r.categories is None else [str(c) for c in r.categories], int(r.count), int(r.event), *map(float, (r.woe, r.coefficient, r.intercept, r.points)))
            for r in self.bins.itertuples(index=False)
        ]
        return spark.createDataFrame(rows, BINS)

    def publish(self, spark: SparkSession, folder: str, name: str) -> None:
        """Save the card as ``folder/name``, a new folder, and make it the current one of ``folder``."""
        self.bin_frame(spark).coalesce(1).write.parquet(f"{folder}/{name}/bins")
        model = (self.intercept, self.pdo, self.peo, self.utilisation_median)
        spark.createDataFrame([model], MODEL).coalesce(1).write.parquet(f"{folder}/{name}/model")
        spark.createDataFrame([(name, time.time_ns())], "name string, published bigint").coalesce(1).write.mode("append").parquet(f"{folder}/published")

    @classmethod
    def current(cls, spark: SparkSession, folder: str) -> "Card":
        """The card of ``folder`` that was published last."""
        name = spark.read.parquet(f"{folder}/published").orderBy(F.desc("published"), F.desc("name")).first()["name"]
        model = spark.read.parquet(f"{folder}/{name}/model").first()
        bins = spark.read.parquet(f"{folder}/{name}/bins").orderBy("attribute", "bin_id").toPandas()
        return cls(bins, model["intercept"], model["utilisation_median"], model["pdo"], model["peo"])

    def score(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """Columns ``keep``, ``score``, ``prob`` and ``reasons`` of every row.

        A null or a text level that the card does not know gets the points of WoE 0. ``reasons``
        are the attributes that cost points against their best bin, largest loss first.
        Raises ValueError if ``df`` lacks an attribute of the card.
        """
        model = BinningModel(self.bins)
        missing = [a for a in model.attributes if a not in df.columns]
        if missing:
            raise ValueError(f"the scorecard needs columns that the table lacks: {', '.join(missing)}")
        base = points_factor(self.pdo) * self.intercept + self.peo
        neutral = base / max(1, len(model.attributes))
        points = df.select(*keep, *[model.value_column(a, "points", neutral).alias(f"_points_{i}") for i, a in enumerate(model.attributes)])
        total, losses = F.lit(0.0 if model.attributes else base), []
        for i, a in enumerate(model.attributes):
            mine = F.col(f"_points_{i}")
            best = self.bins.loc[self.bins["attribute"] == a, "points"].max()
            total = total + mine
            losses.append(F.struct((mine - F.lit(float(best))).alias("loss"), F.lit(a).alias("attribute")))
        reasons = F.transform(F.array_sort(F.filter(F.array(*losses), lambda x: x["loss"] < 0)), lambda x: x["attribute"]) if losses else F.array().cast("array<string>")
        scored = points.select(*keep, total.alias("score"), reasons.alias("reasons"))
        return scored.select(*keep, "score", (1 / (1 + F.pow(F.lit(2.0), (F.col("score") - self.peo) / self.pdo))).alias("prob"), "reasons")
