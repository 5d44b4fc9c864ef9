"""Tree-based models on the fixed-bin WoE features and the scorecards built from them.

All models are fitted on Train rows of the seeded split and score every
application. Fitting reads histograms from Spark (one aggregate per tree level,
one pass for a whole forest, one aggregate per boosting round); scoring compiles
the model into CASE expressions, so applying a model is a projection with no UDF,
join or shuffle.

Stump ensembles are additive in their features, which is what turns them into
points scorecards: each attribute's points for a bin are its stumps' summed
contribution at the bin's WoE, plus an equal share of the constant.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import PEO, logistic, logit_clipped, points_factor
from ..functions.distributions import normal_p
from ..functions.ranking import running_totals
from ..operators import metrics as M
from ..operators import trees as TR
from ..operators.woe import MISSING
from ..sources import catalog as cat
from ..sources.workspace import reliable_checkpoint
from .common import ID, LABEL, load
from .woe import FIXED_BIN_ATTRIBUTES, fitted_fixed_woe, scored_applications, woe_table_fixed_bins

FEATURES = list(FIXED_BIN_ATTRIBUTES)

# Settings of the single rule tree, the stump forest and the boosted stumps.
TREE_DEPTH, TREE_MIN_LEAF = 3, 0.05
FOREST_TREES, FOREST_MIN_LEAF, FOREST_SEED = 500, 0.0025, 1234
BOOST_ROUNDS, BOOST_RATE, BOOST_BASE = 100, 0.5, 0.5
EPS = 1e-9


def woe_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SK_ID_CURR, TARGET, dataset`` and the five Train-fitted WoE columns, written to
    the checkpoint folder once so that every fit and scoring pass reads the small
    projected table instead of re-deriving the split and the encoding."""
    enc, apps = fitted_fixed_woe(spark, data_dir)
    return reliable_checkpoint(enc.transform(apps, keep=(ID, LABEL, "dataset")))


def _train(w: DataFrame) -> DataFrame:
    return w.where(F.col("dataset") == "Train")


# ---------------------------------------------------------------- single tree


def fitted_tree(spark: SparkSession, data_dir: str) -> tuple[TR.Tree, DataFrame]:
    w = woe_frame(spark, data_dir)
    return TR.fit_monotone_tree(_train(w), FEATURES, LABEL, TREE_DEPTH, TREE_MIN_LEAF), w


def monotone_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf and leaf default rate of every application under the depth-3 monotone tree."""
    tree, w = fitted_tree(spark, data_dir)
    return w.select(ID, tree.leaf_expr("id").cast("int").alias("leaf_id"), tree.leaf_expr("value").alias("prob"))


def tree_node_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, default share and WoE against the root for every node, counted on Train.

    Each row carries the ids of the nodes on its path (one array literal per leaf),
    so one grouped aggregate counts every node at once."""
    tree, w = fitted_tree(spark, data_dir)
    counts = (
        _train(w)
        .select(F.explode(tree.path_ids_expr()).alias("node_id"), F.col(LABEL).alias("_y"))
        .groupBy("node_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("_y").cast("long").alias("bads"))
    )
    depth = F.create_map(*[x for nd in tree.nodes.values() for x in (F.lit(nd.node_id), F.lit(nd.depth))])
    root = Window.partitionBy(F.lit(0))
    all_bads = F.max(F.when(F.col("node_id") == 0, F.col("bads"))).over(root)
    all_goods = F.max(F.when(F.col("node_id") == 0, F.col("n") - F.col("bads"))).over(root)
    goods = F.col("n") - F.col("bads")
    woe = F.when((goods > 0) & (F.col("bads") > 0), F.log((goods / all_goods) / (F.col("bads") / all_bads)))
    return counts.select(
        F.col("node_id").cast("int").alias("node_id"),
        depth[F.col("node_id")].cast("int").alias("depth"),
        F.col("n").cast("long").alias("n"),
        (100.0 * F.col("bads") / F.col("n")).alias("pct_bad"),
        woe.alias("woe"),
    )


def extract_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable rule per leaf: up to three path conditions, Train rows, defaults and points."""
    tree, w = fitted_tree(spark, data_dir)
    paths = tree.path_conditions()
    width = max([TREE_DEPTH] + [len(p) for p in paths.values()])
    rules = []
    for leaf_id, conds in sorted(paths.items()):
        texts = [f"{f} {op} {round(t, 3)}" for f, op, t in conds] + ["-"] * (width - len(conds))
        rules.append((leaf_id, *texts[:TREE_DEPTH]))
    schema = "leaf_id int, " + ", ".join(f"rule_{i + 1} string" for i in range(TREE_DEPTH))
    rule_frame = spark.createDataFrame(rules, schema)
    counts = (
        _train(w)
        .groupBy(tree.leaf_expr("id").cast("int").alias("leaf_id"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).cast("long").alias("bads"))
    )
    p = F.col("bads") / F.col("n")
    points = F.lit(points_factor()) * logit_clipped(p, EPS) + F.lit(PEO)
    return (
        F.broadcast(rule_frame)
        .join(counts, "leaf_id", "left")
        .select("leaf_id", *[f"rule_{i + 1}" for i in range(TREE_DEPTH)],
                F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                F.coalesce("bads", F.lit(0)).cast("long").alias("bads"), points.alias("points"))
    )


# ---------------------------------------------------------------- stump forest


def fitted_forest(spark: SparkSession, data_dir: str) -> tuple[list[TR.Stump], DataFrame]:
    w = woe_frame(spark, data_dir)
    stumps = TR.fit_stump_forest(_train(w), FEATURES, LABEL, ID, FOREST_TREES, FOREST_MIN_LEAF, seed=FOREST_SEED)
    return stumps, w


def _sum_columns(cols: list[Column], start: float = 0.0) -> Column:
    return reduce(lambda a, b: a + b, cols, F.lit(float(start)))


def forest_prob(stumps: list[TR.Stump]) -> Column:
    """Mean of the trees' leaf default rates."""
    n = len(stumps)
    parts = TR.additive_expr(stumps, FEATURES, scale=1.0 / n)
    return _sum_columns(list(parts.values()), TR.stump_constant(stumps) / n)


def _clipped_logit(p: float) -> float:
    q = min(max(p, EPS), 1.0 - EPS)
    return math.log(q / (1.0 - q))


def forest_margin(stumps: list[TR.Stump]) -> Column:
    """Mean over trees of the logit of the leaf probability (clipped to [1e-9, 1-1e-9])."""
    n = len(stumps)
    parts = TR.additive_expr(stumps, FEATURES, transform=_clipped_logit, scale=1.0 / n)
    const = sum(_clipped_logit(s.left) for s in stumps if s.feature is None) / n
    return _sum_columns(list(parts.values()), const)


def monotone_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of default of every application: mean over 500 bootstrapped monotone stumps."""
    stumps, w = fitted_forest(spark, data_dir)
    return w.select(ID, forest_prob(stumps).alias("prob"))


def forest_logit_average(spark: SparkSession, data_dir: str, trees: list[int] | None = None) -> DataFrame:
    """Forest score as the mean of the trees' logits; ``trees`` restricts it to a subset of tree ids."""
    stumps, w = fitted_forest(spark, data_dir)
    if trees is not None:
        keep = set(trees)
        stumps = [s for s in stumps if s.tree_id in keep]
    margin = forest_margin(stumps)
    return w.select(ID, margin.alias("margin")).select(ID, "margin", logistic(F.col("margin")).alias("prob"))


def _bin_representatives(spark: SparkSession, data_dir: str) -> pd.DataFrame:
    """Bins of the fixed-bin table (all applications) with the WoE scoring gives them:
    the Train WoE, 0 for Missing and for bins unseen on Train. Bins of numerical
    attributes sort by their number, Missing last; others by label."""
    enc, _ = fitted_fixed_woe(spark, data_dir)
    train_woe = {(a, b): w for a, b, w in zip(enc.table["attribute"], enc.table["bin"], enc.table["woe"])}
    bins = woe_table_fixed_bins(spark, data_dir).select("attribute", "bin", "count", "event", "count_share").toPandas()
    bins["woe"] = [0.0 if b == MISSING else float(train_woe.get((a, b), 0.0)) for a, b in zip(bins["attribute"], bins["bin"])]
    bins["numeric"] = bins["attribute"] == "EXT_SOURCE_2"
    bins["order"] = [
        (1, 0.0, b) if b == MISSING else ((0, float(b), "") if num else (0, 0.0, b))
        for b, num in zip(bins["bin"], bins["numeric"])
    ]
    ranked = sorted(range(len(bins)), key=lambda i: (bins["attribute"].iloc[i], bins["order"].iloc[i]))
    return bins.iloc[ranked].reset_index(drop=True)


def _points_frame(spark: SparkSession, bins: pd.DataFrame) -> DataFrame:
    rows = [(a, b, float(p)) for a, b, p in zip(bins["attribute"], bins["bin"], bins["points"])]
    return spark.createDataFrame(rows, "attribute string, bin string, points double")


def forest_points_table(spark: SparkSession, data_dir: str) -> pd.DataFrame:
    stumps, _ = fitted_forest(spark, data_dir)
    bins = _bin_representatives(spark, data_dir)
    f, k = points_factor(), len(FEATURES)
    by_attr = {a: [s for s in stumps if s.feature == a] for a in FEATURES}
    bins = bins[[len(by_attr[a]) > 0 for a in bins["attribute"]]].copy()
    bins["points"] = [
        f * float(np.mean([_clipped_logit(s.value_at(w)) for s in by_attr[a]])) + PEO / k
        for a, w in zip(bins["attribute"], bins["woe"])
    ]
    return bins


def forest_scorecard_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per bin from the forest's stumps on each attribute (pdo 20, 600 at even odds)."""
    return _points_frame(spark, forest_points_table(spark, data_dir))


# ---------------------------------------------------------------- boosted stumps


def fitted_boosting(spark: SparkSession, data_dir: str) -> tuple[list[TR.Stump], float, DataFrame]:
    w = woe_frame(spark, data_dir)
    stumps, base = TR.fit_boosted_stumps(_train(w), FEATURES, LABEL, BOOST_ROUNDS, BOOST_RATE, BOOST_BASE)
    return stumps, base, w


def boosted_margin(stumps: list[TR.Stump], base: float) -> Column:
    parts = TR.additive_expr(stumps, FEATURES)
    return _sum_columns(list(parts.values()), base + TR.stump_constant(stumps))


def monotone_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and probability of every application under 100 monotone boosted stumps."""
    stumps, base, w = fitted_boosting(spark, data_dir)
    return w.select(ID, boosted_margin(stumps, base).alias("margin")).select(
        ID, "margin", logistic(F.col("margin")).alias("prob")
    )


def boosted_points_table(spark: SparkSession, data_dir: str) -> tuple[pd.DataFrame, list[TR.Stump], float, DataFrame]:
    """Points per bin of the attributes some stump uses: ``f * sum of their leaf values at
    the bin's WoE + (f * (base + constant stumps) + 600) / K``, so a row's points add up
    to ``f * margin + 600``."""
    stumps, base, w = fitted_boosting(spark, data_dir)
    used = [a for a in FEATURES if any(s.feature == a for s in stumps)]
    bins = _bin_representatives(spark, data_dir)
    bins = bins[bins["attribute"].isin(used)].copy()
    f = points_factor()
    shift = (f * (base + TR.stump_constant(stumps)) + PEO) / max(len(used), 1)
    bins["points"] = [
        f * sum(s.value_at(wv) for s in stumps if s.feature == a) + shift for a, wv in zip(bins["attribute"], bins["woe"])
    ]
    return bins, stumps, base, w


def boosted_scorecard_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per bin from the boosted stumps' summed margins plus a share of the base score."""
    bins, _, _, _ = boosted_points_table(spark, data_dir)
    return _points_frame(spark, bins)


def points_columns(stumps: list[TR.Stump], base: float, attributes: list[str]) -> dict[str, Column]:
    """Per-row points of each used attribute, as CASE expressions on its WoE column."""
    f = points_factor()
    shift = (f * (base + TR.stump_constant(stumps)) + PEO) / max(len(attributes), 1)
    parts = TR.additive_expr(stumps, attributes, scale=f)
    return {a: parts[a] + F.lit(shift) for a in attributes}


def _point_weights(stumps: list[TR.Stump], base: float, w: DataFrame) -> DataFrame:
    used = [a for a in FEATURES if any(s.feature == a for s in stumps)]
    cols = points_columns(stumps, base, used)
    sig = w.agg(*[F.stddev_pop(c).alias(a) for a, c in cols.items()])
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("sigma")) for a in used])
    long = sig.select(F.explode(pairs).alias("p")).select("p.*")
    tot = F.sum("sigma").over(Window.partitionBy(F.lit(0)))
    return long.select("attribute", "sigma", F.when(tot > 0, 100.0 * F.col("sigma") / tot).alias("weight_pct"))


def point_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attribute's share of the summed population standard deviation of its per-row points."""
    stumps, base, w = fitted_boosting(spark, data_dir)
    return _point_weights(stumps, base, w)


def combine_equal_points(bins: pd.DataFrame) -> pd.DataFrame:
    """Merge bins of an attribute that carry equal points.

    Numerical attributes merge runs of adjacent bins in bin order (Missing stays on
    its own); categorical attributes merge every level with the same points,
    whatever their order. Counts and events are pooled and the event rate recomputed.
    """
    out = []
    for a, g in bins.groupby("attribute", sort=True):
        g = g.sort_values("order", kind="mergesort") if "order" in g else g
        numeric = bool(g["numeric"].iloc[0]) if "numeric" in g else False
        groups: list[dict] = []
        for r in g.itertuples(index=False):
            key = round(float(r.points), 9)
            is_missing = r.bin == MISSING
            target = None
            if numeric:
                last = groups[-1] if groups else None
                if last is not None and not is_missing and not last["missing_only"] and last["key"] == key:
                    target = last
            else:
                target = next((x for x in groups if x["key"] == key), None)
            if target is None:
                target = {"key": key, "points": float(r.points), "members": [], "count": 0, "event": 0, "share": 0.0,
                          "missing_only": numeric and is_missing, "has_missing": False}
                groups.append(target)
            target["members"].append(r.bin)
            target["count"] += int(r.count)
            target["event"] += int(r.event)
            target["share"] += float(r.count_share)
            target["has_missing"] = target["has_missing"] or is_missing
        for i, x in enumerate(groups, start=1):
            numeric_members = [m for m in x["members"] if m != MISSING]
            out.append({
                "attribute": a, "group_id": i, "points": x["points"], "count": x["count"], "event": x["event"],
                "event_rate": x["event"] / x["count"] if x["count"] else None, "has_missing": x["has_missing"],
                "count_share": x["share"], "members": list(x["members"]),
                "lower": numeric_members[0] if numeric and numeric_members else None,
                "upper": numeric_members[-1] if numeric and numeric_members else None,
            })
    return pd.DataFrame(out)


COMBINED_SCHEMA = "attribute string, group_id int, points double, count bigint, event bigint, event_rate double, has_missing boolean"


def combine_equal_point_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted scorecard with equal-point neighbouring bins merged."""
    bins, _, _, _ = boosted_points_table(spark, data_dir)
    merged = combine_equal_points(bins)
    rows = [
        (r.attribute, int(r.group_id), float(r.points), int(r.count), int(r.event),
         None if r.event_rate is None else float(r.event_rate), bool(r.has_missing))
        for r in merged.itertuples(index=False)
    ]
    return spark.createDataFrame(rows, COMBINED_SCHEMA)


def _compact_card(spark: SparkSession, data_dir: str, bins: pd.DataFrame, weights: DataFrame | None) -> DataFrame:
    """Merged scorecard with display names, bin labels, rates in percent and weights."""
    merged = combine_equal_points(bins)

    def label(r) -> str:
        if r.lower is not None:
            lo, hi = float(r.lower) / 5.0, (float(r.upper) + 1.0) / 5.0
            text = f"[{lo:g}, {hi:g})"
            return text + ", Missing" if r.has_missing else text
        return ", ".join(r.members)

    rows = [
        (r.attribute, int(r.group_id), label(r), float(r.points), int(r.count), float(100.0 * r.count_share),
         None if r.event_rate is None else float(100.0 * r.event_rate))
        for r in merged.itertuples(index=False)
    ]
    card = spark.createDataFrame(
        rows, "attribute string, group_id int, bins string, points double, count bigint, count_pct double, event_rate_pct double"
    )
    card = cat.display_names(spark, card, load(spark, data_dir, "attribute_catalog"))
    if weights is not None:
        card = card.join(F.broadcast(weights.select("attribute", "weight_pct")), "attribute", "left")
    else:
        card = card.withColumn("weight_pct", F.lit(None).cast("double"))
    return card.select("attribute", "display_name", "group_id", "bins", "points", "count", "count_pct", "event_rate_pct", "weight_pct")


def build_boosted_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: fixed WoE bins, monotone boosted stumps, points per bin, point weights
    and the compact card with equal-point bins merged and display names attached."""
    bins, stumps, base, w = boosted_points_table(spark, data_dir)
    return _compact_card(spark, data_dir, bins, _point_weights(stumps, base, w))


def build_forest_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: fixed WoE bins, a monotone stump forest, points per bin and the compact card."""
    bins = forest_points_table(spark, data_dir)
    return _compact_card(spark, data_dir, bins, None)


# ---------------------------------------------------------------- comparison


def surrogate_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of the forest's mean logit on an intercept and the WoE features,
    with the share of feature coefficients that are positive."""
    from ..functions.linalg import least_squares

    stumps, w = fitted_forest(spark, data_dir)
    scored = w.select(*FEATURES, forest_margin(stumps).alias("_m"))
    coef = least_squares(scored, FEATURES, "_m")
    terms = ["intercept"] + FEATURES
    share = float(np.mean([c > 0 for c in coef[1:]]))
    rows = [(t, float(c), share) for t, c in zip(terms, coef)]
    return spark.createDataFrame(rows, "term string, coefficient double, share_positive double")


def model_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model, SK_ID_CURR, dataset, TARGET, prob`` for every fitted model and application."""
    from .networks import fitted_network_scores

    w = woe_frame(spark, data_dir)
    tree = TR.fit_monotone_tree(_train(w), FEATURES, LABEL, TREE_DEPTH, TREE_MIN_LEAF)
    forest = TR.fit_stump_forest(_train(w), FEATURES, LABEL, ID, FOREST_TREES, FOREST_MIN_LEAF, seed=FOREST_SEED)
    boost, base = TR.fit_boosted_stumps(_train(w), FEATURES, LABEL, BOOST_ROUNDS, BOOST_RATE, BOOST_BASE)
    keep = [F.col(ID), F.col("dataset"), F.col(LABEL)]
    logit_model = scored_applications(spark, data_dir).select(F.lit("score_from_woe").alias("model"), *keep, "prob")
    frames = [
        logit_model,
        w.select(F.lit("monotone_decision_tree").alias("model"), *keep, tree.leaf_expr("value").alias("prob")),
        w.select(F.lit("monotone_random_forest").alias("model"), *keep, forest_prob(forest).alias("prob")),
        w.select(F.lit("monotone_boosting").alias("model"), *keep, logistic(boosted_margin(boost, base)).alias("prob")),
        fitted_network_scores(spark, w, FEATURES).select(F.lit("neural_network_benchmark").alias("model"), *keep, "prob"),
    ]
    return reduce(DataFrame.unionByName, frames)


def evaluate_model_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test Gini of every fitted model (exact AUC, ties counting one half)."""
    probs = model_probabilities(spark, data_dir)
    counts = M.score_counts(probs, F.col("prob"), LABEL, ["model", "dataset"]).where(F.col("dataset").isNotNull())
    return M.auc_from_counts(counts, ["model", "dataset"]).select("model", "dataset", "gini")


def paired_gini_tests(probs: DataFrame) -> DataFrame:
    """Compare every pair of models on the same rows: ``model, SK_ID_CURR, TARGET, prob``.

    Each defaulter is placed among the non-defaulters by every model, and each non-defaulter among
    the defaulters (equal probabilities count half). The variance of the difference between two
    models' places gives the standard error of the difference between their Ginis.
    """
    models = [r.model for r in probs.select("model").distinct().orderBy("model").collect()]
    counts = M.score_counts(probs, F.col("prob"), LABEL, ["model"])
    sums = running_totals(counts, "s", ["good", "bad"], ["model"], inclusive=False)
    places = counts.groupBy("model").agg(F.sum("good").alias("goods"), F.sum("bad").alias("bads")).join(sums, "model").select(
        "model", F.col("s").alias("prob"),
        F.when(F.col("goods") > 0, (F.col("cum_good") + F.col("good") / 2) / F.col("goods")).alias("defaulter"),
        F.when(F.col("bads") > 0, 1 - (F.col("cum_bad") + F.col("bad") / 2) / F.col("bads")).alias("other"),
    )
    placed = probs.join(places, ["model", "prob"]).withColumn("place", F.when(F.col(LABEL) == 1, F.col("defaulter")).otherwise(F.col("other")))
    rows = placed.groupBy(ID, LABEL).pivot("model", models).agg(F.first("place"))
    stats = []
    for i, a in enumerate(models):
        for b in models[i + 1 :]:
            bad, x, y = F.col(LABEL) == 1, F.col(f"`{a}`"), F.col(f"`{b}`")
            error = [F.var_samp(F.when(side, x - y)) / F.count_if(side & x.isNotNull()) for side in (bad, ~bad)]
            stats.append(F.struct(
                F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), (2 * F.avg(F.when(bad, x)) - 1).alias("gini_a"), (2 * F.avg(F.when(bad, y)) - 1).alias("gini_b"),
                (2 * F.sqrt(error[0] + error[1])).alias("se"),
            ))
    if not stats:
        stats = [F.lit(None).cast("struct<model_a:string,model_b:string,gini_a:double,gini_b:double,se:double>")]
    tests = rows.agg(F.array(*stats).alias("t")).select(F.explode("t").alias("t")).select("t.*").where("model_a IS NOT NULL")
    z = F.when(F.col("se") > 0, F.col("difference") / F.col("se"))
    tests = tests.withColumn("difference", F.col("gini_a") - F.col("gini_b")).withColumn("z", z)
    return tests.select("model_a", "model_b", "gini_a", "gini_b", "difference", "se", "z", normal_p(F.col("z")).alias("p_value"))


def gini_difference_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the gap between two models' Test Ginis could be chance, for every pair of fitted models."""
    return paired_gini_tests(reliable_checkpoint(model_probabilities(spark, data_dir).where(F.col("dataset") == "Test")))
