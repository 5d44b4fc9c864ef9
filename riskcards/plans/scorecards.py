"""Logistic scorecard jobs: points per bin, the presentable card and its checks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import PDO, PEO
from ..operators import scorecard as SC
from ..operators.woe import MISSING
from ..sources import catalog as cat
from ..sources.tables import write_table
from ..sources.workspace import job_dir
from .common import load
from .models import fit_regularised
from .woe import fitted_fixed_woe, scorecard_weights

SCORECARD_SCHEMA = (
    "attribute string, bin string, count bigint, event bigint, count_share double, event_rate double, "
    "woe double, coefficient double, points double"
)


def logistic_scorecard_table(spark: SparkSession, data_dir: str) -> tuple[pd.DataFrame, float]:
    """Train binning table of the fixed bins with the regularised logit's points.

    The Missing bin carries WoE 0, the value scoring applies to missing values, so
    a row's points always add up to its score."""
    enc, _ = fitted_fixed_woe(spark, data_dir)
    fit, _ = fit_regularised(spark, data_dir)
    bins = enc.table.copy()
    bins["woe"] = [0.0 if b == MISSING else w for b, w in zip(bins["bin"], bins["woe"])]
    card = SC.logistic_points(bins, fit.slopes, fit.intercept, PDO, PEO)
    return card, fit.intercept


def _card_frame(spark: SparkSession, card: pd.DataFrame) -> DataFrame:
    rows = [
        (r.attribute, r.bin, int(r.count), int(r.event), float(r.count_share), float(r.event_rate), float(r.woe),
         None if pd.isna(r.coefficient) else float(r.coefficient), None if r.points is None or pd.isna(r.points) else float(r.points))
        for r in card.itertuples(index=False)
    ]
    return spark.createDataFrame(rows, SCORECARD_SCHEMA)


def build_logistic_scorecard(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Points per bin (pdo 20, 600 at even odds) from the regularised WoE logit.

    The scorecard is written as a table and the intercept kept beside it with pdo
    and peo, so that the card can be reloaded and applied without refitting."""
    card, intercept = logistic_scorecard_table(spark, data_dir)
    base = job_dir(spark, "logistic_scorecard", data_dir, output_dir=output_dir)
    write_table(_card_frame(spark, card), f"{base}/card")
    write_table(
        spark.createDataFrame([(float(intercept), PDO, PEO)], "intercept double, pdo double, peo double"), f"{base}/scaling"
    )
    return spark.read.parquet(f"{base}/card").select("attribute", "bin", "woe", "coefficient", "points")


def scorecard_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes of the logistic scorecard and whether each has points, plus their count."""
    card, _ = logistic_scorecard_table(spark, data_dir)
    per = _card_frame(spark, card).groupBy("attribute").agg(F.bool_or(F.col("points").isNotNull()).alias("has_points"))
    per = per.withColumn("n_with_points", F.lit(None).cast("long"))
    total = per.agg(
        F.lit("TOTAL").alias("attribute"),
        F.lit(None).cast("boolean").alias("has_points"),
        F.sum(F.col("has_points").cast("long")).alias("n_with_points"),
    )
    return per.unionByName(total)


def clean_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic scorecard made presentable: unscored and empty bins removed, display
    names, sorted by attribute weight then points, rates in percent, short labels."""
    card, _ = logistic_scorecard_table(spark, data_dir)
    card = card[card["points"].notna() & (card["count"] > 0)].copy()

    def label(attribute: str, b: str) -> str:
        if b == MISSING:
            return MISSING
        if attribute == "EXT_SOURCE_2":
            k = int(b)
            return SC.interval_label(k / 5.0, (k + 1) / 5.0)
        return SC.category_label([b], False)

    card["label"] = [label(a, b) for a, b in zip(card["attribute"], card["bin"])]
    frame = spark.createDataFrame(
        [(r.attribute, r.label, 100.0 * float(r.count_share), 100.0 * float(r.event_rate), float(r.points)) for r in card.itertuples(index=False)],
        "attribute string, label string, count_share_pct double, event_rate_pct double, points double",
    )
    weights = scorecard_weights(spark, data_dir).select("attribute", "weight_pct")
    named = cat.display_names(spark, frame, load(spark, data_dir, "attribute_catalog"))
    return (
        named.join(F.broadcast(weights), "attribute", "left")
        .orderBy(F.col("weight_pct").desc_nulls_last(), F.col("points"))
        .select("display_name", "label", "count_share_pct", "event_rate_pct", "points")
    )
