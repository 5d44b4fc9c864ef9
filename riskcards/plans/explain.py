"""Explanations of the fixed-bin logistic scorecard: response curves and counterfactuals.

The scorecard's logit is ``b0 + sum_a b_a * woe_a`` with every slope negative, so
each attribute moves the score on its own. That makes both explanations exact
column arithmetic: an ICE curve is the score recomputed with one raw value
replaced, and the smallest set of bin changes that approves a declined applicant
takes the attributes with the largest achievable logit drop first.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import logistic
from ..functions.ranking import exact_quantiles
from ..operators import counterfactual as CF
from ..operators.sampling import sample_n
from ..operators.woe import MISSING
from .common import ID
from .woe import FIXED_BIN_ATTRIBUTES, FIXED_COEFFICIENTS, fitted_fixed_woe, fixed_logit, woe_table_fixed_bins

ICE_FEATURE, ICE_ROWS, ICE_SEED, ICE_POINTS, ICE_RANGE = "EXT_SOURCE_2", 75, 1234, 100, (0.05, 0.95)
CUTOFF = 0.1  # applicants with a higher probability of default are declined
LOGIT_CUTOFF = math.log(CUTOFF / (1 - CUTOFF))
IMMUTABLE = ("CODE_GENDER",)
MUTABLE = [a for a in FIXED_BIN_ATTRIBUTES if a not in IMMUTABLE]
# Most distinct approved WoE vectors that may be broadcast as prototypes.
MAX_PROTOTYPES = 200_000


def ice_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred ICE curves of the scorecard's probability over EXT_SOURCE_2 for 75 sampled
    applications, plus their mean (rows with a null id)."""
    enc, apps = fitted_fixed_woe(spark, data_dir)
    lo, hi = ICE_RANGE
    q = exact_quantiles(apps.select(ICE_FEATURE), [], ICE_FEATURE, [lo, hi]).orderBy("q_index").collect()
    q_lo, q_hi = float(q[0]["quantile"]), float(q[1]["quantile"])
    grid = [q_lo + i * (q_hi - q_lo) / (ICE_POINTS - 1) for i in range(ICE_POINTS)]
    rows = sample_n(apps, ICE_ROWS, ICE_SEED, ID)
    curves = rows.select(
        ID, *[a for a in FIXED_BIN_ATTRIBUTES if a != ICE_FEATURE],
        F.posexplode(F.array(*[F.lit(v) for v in grid])).alias("grid_index", ICE_FEATURE),
    )
    prob = logistic(fixed_logit(enc.woe_columns()))
    curves = curves.select(ID, F.col("grid_index").cast("int").alias("grid_index"), F.col(ICE_FEATURE).alias("value"), prob.alias("_p"))
    first = F.first(F.when(F.col("grid_index") == 0, F.col("_p")), ignorenulls=True).over(Window.partitionBy(ID))
    ice = curves.select(ID, "grid_index", "value", (F.col("_p") - first).alias("ice"))
    pdp = ice.groupBy("grid_index", "value").agg(F.avg("ice").alias("ice")).select(
        F.lit(None).cast("long").alias(ID), "grid_index", "value", "ice"
    )
    return ice.unionByName(pdp)


def _bin_woe(spark: SparkSession, data_dir: str) -> tuple[pd.DataFrame, object, DataFrame]:
    """Bins of the fixed-bin table with the WoE scoring gives them (Train WoE; 0 for
    Missing and bins unseen on Train), the fitted encoder and the split applications."""
    enc, apps = fitted_fixed_woe(spark, data_dir)
    train_woe = {(a, b): w for a, b, w in zip(enc.table["attribute"], enc.table["bin"], enc.table["woe"])}
    bins = woe_table_fixed_bins(spark, data_dir).select("attribute", "bin").toPandas()
    bins["woe"] = [0.0 if b == MISSING else float(train_woe.get((a, b), 0.0)) for a, b in zip(bins["attribute"], bins["bin"])]
    return bins, enc, apps


def declined_rows(enc, apps: DataFrame) -> DataFrame:
    """``SK_ID_CURR``, the five WoE columns and the logit of applications the scorecard
    declines (probability above ``CUTOFF``)."""
    w = apps.select(ID, *[enc.woe_column(a).alias(a) for a in FIXED_BIN_ATTRIBUTES])
    return w.withColumn("logit", fixed_logit()).where(F.col("logit") > LOGIT_CUTOFF)


def sparse_counterfactual_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declined applications with their counterfactual: ``found``, ``n_changed``,
    ``new_prob`` and ``changes`` (array of attribute, new WoE), gender untouched.

    The reachable values of an attribute are the WoE of the bins of the fixed-bin
    table, but for its missing bin; the best is the one with the lowest ``b_a * woe``."""
    bins, enc, apps = _bin_woe(spark, data_dir)
    best: dict[str, float | None] = {}
    for a in MUTABLE:
        cand = bins[(bins["attribute"] == a) & (bins["bin"] != MISSING)]
        b = FIXED_COEFFICIENTS[a]
        best[a] = float(min(cand["woe"], key=lambda w: b * w)) if len(cand) else None
    cf = CF.sparse_changes(declined_rows(enc, apps), "logit", FIXED_COEFFICIENTS, best, MUTABLE, cutoff=LOGIT_CUTOFF)
    return cf.withColumn("new_prob", logistic(F.col("new_score")))


def sparse_counterfactuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every declined application, whether a change of mutable bins approves it,
    how many attributes change and the new probability."""
    return sparse_counterfactual_frame(spark, data_dir).select(ID, "found", "n_changed", "new_prob")


def counterfactual_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant with a counterfactual and per attribute: the WoE change, its size and
    its rank (largest first, ties by attribute name)."""
    return CF.change_table(sparse_counterfactual_frame(spark, data_dir), ID, FIXED_BIN_ATTRIBUTES)


def _distance(a: list[Column], b: list[Column]) -> Column:
    return F.sqrt(sum(((x - y) * (x - y) for x, y in zip(a, b)), F.lit(0.0)))


def prototype_counterfactuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each declined application, the nearest approved applicant with the same gender
    bin (Euclidean distance in WoE space), and the fewest of that applicant's values that the
    scorecard approves when the declined one takes them over, largest gain first. Every value of
    the answer is thus a real bin's.

    Approved applicants are reduced to their distinct WoE vectors, whose number is
    bounded by the product of the attributes' bin counts; that bound is checked
    before the vectors are broadcast, grouped by gender bin, into an equi-join."""
    bins, enc, apps = _bin_woe(spark, data_dir)
    bound = 1
    for a in FIXED_BIN_ATTRIBUTES:
        bound *= len(set(bins.loc[bins["attribute"] == a, "woe"]) | {0.0})
    if bound > MAX_PROTOTYPES:
        raise ValueError(f"up to {bound} distinct approved WoE vectors; too many to broadcast as prototypes")
    woe = apps.select(*[enc.woe_column(a).alias(a) for a in FIXED_BIN_ATTRIBUTES]).withColumn("logit", fixed_logit())
    gender = IMMUTABLE[0]
    protos = (
        woe.where(F.col("logit") <= LOGIT_CUTOFF)
        .select(*FIXED_BIN_ATTRIBUTES)
        .distinct()
        .groupBy(F.col(gender).alias("_g"))
        .agg(F.collect_list(F.struct(*[F.col(a).alias(a) for a in FIXED_BIN_ATTRIBUTES])).alias("_protos"))
    )
    dec = declined_rows(enc, apps)
    joined = dec.join(F.broadcast(protos), dec[gender] == protos["_g"], "left")
    mine = [F.col(a) for a in FIXED_BIN_ATTRIBUTES]

    def dist_to(p):
        return _distance(mine, [p[a] for a in FIXED_BIN_ATTRIBUTES])

    with_d = F.transform(F.col("_protos"), lambda p: F.struct(dist_to(p).alias("d"), p.alias("p")))
    nearest = F.array_min(with_d)  # smallest distance first, then the smaller vector
    near = joined.withColumn("_near", nearest)
    out = CF.sparse_changes(near, "logit", FIXED_COEFFICIENTS, {a: F.col("_near.p")[a] for a in MUTABLE}, MUTABLE, cutoff=LOGIT_CUTOFF)
    found = F.coalesce("found", F.lit(False))

    def new_value(a: str) -> Column:
        changed = F.try_element_at(F.filter("changes", lambda c: c["attribute"] == a), F.lit(1))["new_value"]
        return F.when(found, F.coalesce(changed, F.col(a))).alias(f"cf_{a}")

    return out.select(
        ID, found.alias("found"), F.col("_near.d").alias("prototype_distance"), "n_changed",
        logistic(F.col("logit")).alias("prob"), logistic(F.col("new_score")).alias("new_prob"), *[new_value(a) for a in FIXED_BIN_ATTRIBUTES],
    )
