"""Variable selection for the logistic scorecard on the optimally binned WoE features.

Bidirectional stepwise search by AIC (k = 2) and by BIC (k = ln n) on Train rows,
then every variable with a VIF above 10 is dropped at once, then variables with a
positive slope (WoE is higher for safer groups, so a positive slope contradicts
the binning) are dropped one at a time, first in column order, with a refit after
each removal.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import binning as B
from ..operators import selection as SEL
from ..sources.workspace import reliable_checkpoint
from .binning import fitted_binning
from .common import ID, LABEL

VIF_LIMIT = 10.0


def selection_data(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Train rows with every binned attribute as WoE, in ``(features, n, events)`` form,
    written to the checkpoint folder; constant columns are left out."""
    table, apps, _ = fitted_binning(spark, data_dir)
    return encoded_counts(B.BinningModel(table).transform(apps.where(F.col("dataset") == "Train"), keep=(ID, LABEL)))


def encoded_counts(train: DataFrame) -> tuple[DataFrame, list[str]]:
    """:func:`selection_data` of a table that is already encoded."""
    feats = [c for c in train.columns if c not in (ID, LABEL)]
    spread = train.agg(*[(F.max(c) - F.min(c)).alias(c) for c in feats]).first()
    feats = [c for c in feats if spread[c] is not None and spread[c] > 0]
    data = reliable_checkpoint(SEL.counts_frame(train, feats, LABEL))
    return data, feats


def stepwise_logit_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected logit variables under AIC and under BIC, with the variables dropped for a
    high VIF or a positive slope; one row per (criterion, variable considered)."""
    data, feats = selection_data(spark, data_dir)
    n = float(data.agg(F.sum("n")).first()[0])
    rows = []
    for criterion, k in (("AIC", 2.0), ("BIC", math.log(n))):
        model, history = SEL.stepwise(data, feats, k)
        entered = {h["term"]: h["step"] for h in history if h["action"] == "add"}
        after_vif, vif_dropped = SEL.drop_high_vif(data, feats, model, VIF_LIMIT)
        final, sign_dropped = SEL.drop_positive_slopes(data, feats, after_vif, feats)
        coef = dict(zip(("intercept",) + final.terms, final.beta))
        rows.append((criterion, "intercept", None, float(coef["intercept"]), "selected", float(SEL.information_criterion(final, k))))
        for t in model.terms:
            status = "dropped_vif" if t in vif_dropped else "dropped_positive" if t in sign_dropped else "selected"
            rows.append((criterion, t, entered.get(t), float(coef[t]) if t in coef else None, status,
                         float(SEL.information_criterion(final, k))))
    data.unpersist()
    return spark.createDataFrame(
        rows, "criterion string, term string, step int, coefficient double, status string, final_criterion double"
    )
