"""From raw tables to a saved points scorecard, and from the saved card to scores.

The card draws on the application and on the applicant's history with this and other lenders.
Scoring later needs only the saved card and the raw tables of the applicants to be scored.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import binning as B
from ..operators import features as feat
from ..operators import logit as L
from ..operators import metrics as M
from ..operators import selection as SEL
from ..operators.card import Card
from ..sources import catalog as cat
from ..sources.tables import write_table
from ..sources.workspace import job_dir, reliable_checkpoint
from .binning import _table_frame
from .common import ID, LABEL, applications_split, load
from .features import build_feature_table
from .selection import VIF_LIMIT, encoded_counts

# Smallest pre-bins of counts that are above zero for few applicants, as shares of the rows.
RARE_COUNTS = {
    "N_BUREAU_CURR_BAD_30": 0.005,
    "N_BUREAU_CURR_BAD_60": 0.0025,
    "N_HC_BAD_30_CURR": 0.00025,
    "N_HC_BAD_30_QRT": 0.00025,
    "N_HC_BAD_30_YR": 0.00025,
    "COUNT_CC_OVER_LIMIT_CURR": 0.01,
    "TIMES_CC_OVER_LIMIT_QRT": 0.01,
}
NOT_EMPLOYED = {"DAYS_EMPLOYED": [365243.0]}  # placeholder for people without a job
LEAST_IV, MOST_IV, LEAST_QUALITY = 0.02, 1.0, 0.01
HISTORY = ("bureau", "previous_application", "pos_cash_balance", "credit_card_balance")


def _catalogued(spark: SparkSession, data_dir: str, columns: list[str]) -> dict[str, list[str]]:
    features = [c for c in columns if c not in (ID, LABEL, "dataset")]
    return cat.roles_by_name(spark, features, load(spark, data_dir, "attribute_catalog"))


def select_binned_attributes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Which attributes are worth modelling: bins of every catalogued application column over all
    rows, special codes apart, with the attribute's information value, binning quality and whether
    both are good enough. Saves the selected columns as WoE with id and outcome."""
    apps = reliable_checkpoint(load(spark, data_dir, "applications"))
    roles = _catalogued(spark, data_dir, apps.columns)
    options = B.BinningOptions(special_codes=NOT_EMPLOYED)
    table = B.fit_bins(apps, roles[cat.NUMERICAL], roles[cat.CATEGORICAL], LABEL, options).where("count > 0").toPandas()
    quality = B.binning_quality(table)
    quality["selected"] = quality["total_iv"].between(LEAST_IV, MOST_IV) & (quality["quality"] >= LEAST_QUALITY)
    kept = table[table["attribute"].isin(quality.loc[quality["selected"], "attribute"])]
    base = job_dir(spark, "selected_attributes", data_dir, output_dir=output_dir)
    write_table(B.BinningModel(kept, NOT_EMPLOYED).transform(apps, keep=(ID, LABEL)), f"{base}/woe")
    scores = spark.createDataFrame(
        [(r.attribute, float(r.total_iv), float(r.quality), bool(r.selected)) for r in quality.itertuples(index=False)],
        "attribute string, total_iv double, quality double, selected boolean",
    )
    return _table_frame(spark, table).drop("event_rate").join(F.broadcast(scores), "attribute")


def select_terms(train: DataFrame) -> list[str]:
    """Terms that stepwise selection by BIC keeps on the WoE columns of ``train``, without collinear or positive ones."""
    data, features = encoded_counts(train)
    try:
        model, _ = SEL.stepwise(data, features, math.log(max(2.0, float(data.agg(F.sum("n")).first()[0] or 0))))
        model, _ = SEL.drop_high_vif(data, features, model, VIF_LIMIT)
        return list(SEL.drop_positive_slopes(data, features, model, features)[0].terms)
    finally:
        data.unpersist()


def fit_history_card(spark: SparkSession, data_dir: str, base: str) -> Card:
    """Fit the card on the Train applicants, save it with its reports under ``base``, and publish it."""
    table = build_feature_table(spark, data_dir, f"{base}/features")
    train = table.where(F.col("dataset") == "Train")
    roles = _catalogued(spark, data_dir, table.columns)
    bins = B.fit_bins(train, roles[cat.NUMERICAL], roles[cat.CATEGORICAL], LABEL, B.BinningOptions(min_prebin_overrides=RARE_COUNTS)).toPandas()
    strength = bins.groupby("attribute")["iv"].sum()
    useful = bins[bins["attribute"].isin(strength[strength >= LEAST_IV].index)]
    encoded = reliable_checkpoint(B.BinningModel(useful).transform(table, keep=(ID, LABEL, "dataset")))
    woe = encoded.where(F.col("dataset") == "Train").drop("dataset")
    terms = select_terms(woe) if len(useful) else []
    fit = L.fit_logit(L.as_counts(woe, terms, LABEL), terms, l2=1.0, c=1.0)
    median = feat.fit_utilisation_median(load(spark, data_dir, "credit_card_balance"))
    card = Card.from_fit(useful, fit.slopes, fit.coef[0], median)

    name = uuid.uuid4().hex
    write_table(_table_frame(spark, bins), f"{base}/{name}/binning_table")
    write_table(spark.createDataFrame([(c,) for c in roles[cat.UNCLASSIFIED]], "attribute string"), f"{base}/{name}/unclassified")
    risk = L.logistic_prob(fit.slopes, float(fit.coef[0]))
    counts = M.score_counts(encoded.where("dataset IS NOT NULL"), risk, LABEL, ["dataset"])
    write_table(M.auc_from_counts(counts, ["dataset"]).select("dataset", "gini"), f"{base}/{name}/gini")
    card.publish(spark, base, name)
    return card


def build_history_scorecard(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Points scorecard with the history features: every bin of the selected attributes, its
    coefficient and its points (20 double the odds, 600 at even odds). The card is saved for later
    scoring, beside the binning table, the columns the catalog lacks and Train and Test Gini."""
    return fit_history_card(spark, data_dir, job_dir(spark, "history_scorecard", data_dir, output_dir=output_dir, resume=True)).bin_frame(spark)


def score_applicants(spark: SparkSession, data_dir: str, card: Card) -> DataFrame:
    """Score the applicants of ``data_dir`` with a saved card; nothing is fitted and no outcome is read."""
    apps = feat.application_row_features(load(spark, data_dir, "applications").drop(LABEL))
    histories = [load(spark, data_dir, t) for t in HISTORY]
    return card.score(feat.add_history_features(apps, *histories, utilisation_median=card.utilisation_median), [ID])


def card_drift(scored: DataFrame, attributes: list[str]) -> DataFrame:
    """Compare Test with Train rows in every bin.

    ``scored`` has ``dataset``, ``TARGET``, ``prob`` and one column for each of ``attributes`` with
    the number of the row's bin.
    """
    bins = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("int").alias("bin_id")) for a in attributes])).alias("bin")
    test, train = F.col("dataset") == "Test", F.col("dataset") == "Train"
    counts = scored.select("dataset", LABEL, "prob", bins).groupBy("bin.attribute", "bin.bin_id").agg(
        F.count_if(train).alias("train_count"), F.count_if(test).alias("test_count"),
        F.avg(F.when(test, F.col("prob"))).alias("expected_rate"), F.avg(F.when(test, F.col(LABEL))).alias("default_rate"),
    )
    whole = Window.partitionBy("attribute")
    p, q = (F.col(c) / F.sum(c).over(whole) for c in ("train_count", "test_count"))
    shares = counts.withColumn("p", p).withColumn("q", q)
    psi = F.when((F.col("p") > 0) & (F.col("q") > 0), (F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p")))
    return shares.select("attribute", "bin_id", "train_count", "test_count", psi.alias("psi"), "expected_rate", "default_rate")


def monitor_scorecard(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Does the saved scorecard hold for applicants it was not built on? Mix of applicants in every
    bin and in score bands of 20 points, and expected against actual defaults."""
    base = job_dir(spark, "history_scorecard", data_dir, output_dir=output_dir, resume=True)
    fit_history_card(spark, data_dir, base)
    card = Card.current(spark, base)
    apps = feat.application_row_features(applications_split(spark, data_dir)).where("dataset IS NOT NULL")
    table = feat.add_history_features(apps, *[load(spark, data_dir, t) for t in HISTORY], utilisation_median=card.utilisation_median)
    model = B.BinningModel(card.bins)
    places = {f"bin_of_{a}": model.bin_number(a) for a in model.attributes}
    scored = card.score(table.withColumns(places), ["dataset", LABEL, *places])
    scored = scored.select("dataset", LABEL, "prob", *[F.col(c).alias(c.removeprefix("bin_of_")) for c in places], F.floor(F.col("score") / card.pdo).alias("SCORE"))
    return card_drift(scored, [*model.attributes, "SCORE"])


def score_with_saved_scorecard(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and save the history scorecard, load it again and score every application from the raw
    tables: score, probability of default and the attributes that cost most points."""
    base = job_dir(spark, "history_scorecard", data_dir, output_dir=output_dir, resume=True)
    fit_history_card(spark, data_dir, base)
    path = job_dir(spark, "history_scores", data_dir, output_dir=output_dir)
    write_table(score_applicants(spark, data_dir, Card.current(spark, base)), path)
    return spark.read.parquet(path)
