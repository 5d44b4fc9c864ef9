"""Cross-validated grid search over the tree, forest, boosting and network settings.

Folds are stratified: within each class, applications are ranked by a seeded hash
of their id and dealt to folds in turn, so every fold has the class mix of Train
and the assignment does not depend on partitioning.

Trees and boosting work on Train collapsed to ``(fold, distinct WoE vector)`` with
row and default counts, which gives exactly the same fits as the rows themselves.
Single trees of all settings and folds grow together, one aggregate per level. The forests,
boosted models and networks are small fits on a bounded table: Spark deals them out, one task for each
setting and fold. Forests with fewer trees and boosting with fewer rounds are beginnings of the longest
fit, and shallow trees are deep ones cut off. Every setting is also refitted on all of Train.
Held-out AUC is exact (ties count one half).
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import seeded_rank
from ..operators import ensembles as EN
from ..operators import metrics as M
from ..operators import network as NN
from ..operators import trees as TR
from ..sources.workspace import reliable_checkpoint
from .common import ID, LABEL
from .networks import HIDDEN_UNITS, NETWORK_SEED
from .trees import FEATURES, FOREST_SEED, woe_frame

FOLD_SEED = 8
TREE_GRID = {"max_depth": [3, 10, 15], "min_leaf_share": [0.0025, 0.005, 0.01], "folds": 5}
FOREST_GRID = {"n_trees": [10, 100, 250, 500], "max_depth": [1, 5, 10], "min_leaf_share": [0.0025, 0.005, 0.01], "folds": 3}
BOOST_GRID = {"rounds": [75, 100, 250], "max_depth": [1, 3, 5], "rate": [0.1, 0.3, 0.5], "folds": 3}
# L-BFGS, or gradient descent at three step sizes.
NETWORK_GRID = {"settings": [("l-bfgs", 0.03), ("gd", 0.01), ("gd", 0.001), ("gd", 0.0001)], "folds": 5, "max_iter": 100}


def with_folds(train: DataFrame, folds: int, name: str) -> DataFrame:
    """Stratified fold number ``0..folds-1``: within each class, the rank by seeded hash modulo ``folds``."""
    ranked = seeded_rank(train, ID, FOLD_SEED, [LABEL], rank_col="_fr")
    return ranked.withColumn(name, ((F.col("_fr") - 1) % folds).cast("int")).drop("_fr")


def collapsed(train: DataFrame, fold_col: str) -> DataFrame:
    return train.groupBy(F.col(fold_col).alias("fold"), *FEATURES).agg(
        F.count(F.lit(1)).cast("double").alias("_n"), F.sum(LABEL).cast("double").alias("_e")
    )


def _held_out_auc(counts: DataFrame, scorers: list[tuple[int, int, Column]]) -> pd.DataFrame:
    """Exact AUC of each model ``m`` on the rows of its held-out fold ``k``: ``(m, auc)``."""
    scored = counts.select(
        F.explode(F.filter(F.array(*[F.when(F.col("fold") == k, F.struct(F.lit(m).alias("m"), s.alias("s"))) for m, k, s in scorers]),
                           lambda x: x.isNotNull())).alias("r"),
        "_n", "_e",
    )
    per_score = scored.groupBy(F.col("r.m").alias("m"), F.col("r.s").alias("s")).agg(
        F.sum(F.col("_n") - F.col("_e")).cast("long").alias("good"), F.sum("_e").cast("long").alias("bad")
    )
    return M.auc_from_counts(per_score, ["m"]).select("m", "auc").toPandas()


def _gini_by_dataset(w: DataFrame, named: list[tuple[str, Column]]) -> pd.DataFrame:
    """Train and Test Gini of each named probability column over the distinct WoE vectors."""
    counts = TR.right_sized(reliable_checkpoint(collapsed(w, "dataset")))
    long = counts.select("fold", "_n", "_e", F.explode(F.array(*[F.struct(F.lit(n).alias("setting"), c.alias("p")) for n, c in named])).alias("x"))
    per_score = long.groupBy("x.setting", F.col("fold").alias("dataset"), F.col("x.p").alias("s")).agg(
        F.sum(F.col("_n") - F.col("_e")).cast("long").alias("good"), F.sum("_e").cast("long").alias("bad")
    )
    return M.auc_from_counts(per_score, ["setting", "dataset"]).select("setting", "dataset", "gini").toPandas()


def _summarise(learner: str, settings: list[str], per_fold: pd.DataFrame, gini: pd.DataFrame | None) -> list[tuple]:
    mean = per_fold.groupby("setting")["auc"].mean()
    best = max(settings, key=lambda s: (mean.get(s, -1.0), -settings.index(s)))
    rows = []
    for s in settings:
        tg = te = None
        if gini is not None:
            g = gini[gini["setting"] == s].set_index("dataset")["gini"]
            tg, te = (float(g["Train"]) if "Train" in g else None), (float(g["Test"]) if "Test" in g else None)
        rows.append((learner, s, float(mean.get(s, np.nan)), s == best, tg, te))
    return rows


def _tree_search(w: DataFrame, train: DataFrame) -> list[tuple]:
    k = TREE_GRID["folds"]
    counts = TR.right_sized(reliable_checkpoint(collapsed(with_folds(train, k, "fold5"), "fold5")))
    settings = list(itertools.product(TREE_GRID["max_depth"], TREE_GRID["min_leaf_share"]))
    specs = [TR.TreeSpec(d, s, f) for d, s in settings for f in range(k)] + [TR.TreeSpec(d, s, None) for d, s in settings]
    trees = TR.fit_monotone_trees(counts, FEATURES, specs)
    names = [f"max_depth={d}, min_leaf_share={s}" for d, s in settings]
    scorers = [(i, specs[i].held_out, trees[i].leaf_expr("value")) for i in range(len(settings) * k)]
    auc = _held_out_auc(counts, scorers)
    auc["setting"] = [names[m // k] for m in auc["m"]]
    full = trees[len(settings) * k:]
    gini = _gini_by_dataset(w, [(n, t.leaf_expr("value")) for n, t in zip(names, full)])
    return _summarise("monotone_decision_tree", names, auc, gini)


def vector_counts(w: DataFrame, folds: int) -> pd.DataFrame:
    """Rows and defaults of each distinct WoE vector in each fold of Train; Test rows have fold -1.

    Their number is bounded by the product of the attributes' bins, whatever the number of rows."""
    train = with_folds(w.where(F.col("dataset") == "Train"), folds, "fold")
    tagged = train.unionByName(w.where(F.col("dataset") == "Test").withColumn("fold", F.lit(-1)))
    return collapsed(tagged, "fold").orderBy("fold", *FEATURES).toPandas()


def array_auc(score: np.ndarray, n: np.ndarray, events: np.ndarray) -> float | None:
    """Exact AUC of scored counts, ties counting one half; None if a class is empty."""
    _, place = np.unique(score, return_inverse=True)
    good, bad = np.bincount(place, n - events), np.bincount(place, events)
    pairs = good.sum() * bad.sum()
    return float((bad * (np.cumsum(good) - good / 2)).sum() / pairs) if pairs else None


def _dealt_search(spark: SparkSession, counts: pd.DataFrame, folds: int, learner: str, fits: list, predictions) -> list[tuple]:
    """Search the settings of a learner, with one task for each fit and held-out fold, and one that refits on all folds.

    ``predictions(fit, rows, x)`` fits on ``rows`` and yields the name and probabilities of every setting it serves."""
    values = [np.unique(counts[f]) for f in FEATURES]
    x = np.column_stack([np.searchsorted(v, counts[f]) for f, v in zip(FEATURES, values)]).astype(np.uint8)
    fold, n, events = (counts[c].to_numpy() for c in ("fold", "_n", "_e"))
    tasks = [(i, k) for i in range(len(fits)) for k in range(-1, folds)]

    def run(batches):
        for i, held in (task for pdf in batches for task in zip(pdf["fit"], pdf["held"])):
            use = (fold >= 0) & (fold != held)
            rows = []
            for name, prob in predictions(fits[i], EN.ArrayRows(x[use], n[use], events[use], FOREST_SEED), x):
                aucs = [array_auc(prob[at], n[at], events[at]) for at in ([fold == held] if held >= 0 else [fold >= 0, fold < 0])]
                rows.append((name, held, *aucs, *[None] * (2 - len(aucs))))
            yield pd.DataFrame(rows, columns=["setting", "held", "auc", "test_auc"])

    spread = spark.createDataFrame(tasks, "fit int, held int").repartition(len(tasks), "fit", "held")
    found = spread.mapInPandas(run, "setting string, held int, auc double, test_auc double").toPandas()
    refits = found[found["held"] < 0]
    gini = pd.concat([
        pd.DataFrame({"setting": refits["setting"], "dataset": d, "gini": 2 * refits[c] - 1}) for d, c in (("Train", "auc"), ("Test", "test_auc"))
    ])
    return _summarise(learner, sorted(refits["setting"]), found[found["held"] >= 0], gini)


def _forest_search(w: DataFrame, counts: pd.DataFrame) -> list[tuple]:
    sizes, depths = FOREST_GRID["n_trees"], FOREST_GRID["max_depth"]

    def predictions(share, rows, x):
        growth = EN.Growth(max(depths), True, share, max(1, math.isqrt(len(FEATURES))), seed=FOREST_SEED)
        trees = EN.fit_forest(rows, [growth], max(sizes))[0]
        for depth in depths:
            total = np.zeros(len(x))
            for i, tree in enumerate(trees, 1):
                total = total + tree.predict(x, depth)
                if i in sizes:
                    yield f"n_trees={i}, max_depth={depth}, min_leaf_share={share}", total / i

    return _dealt_search(w.sparkSession, counts, FOREST_GRID["folds"], "monotone_random_forest", FOREST_GRID["min_leaf_share"], predictions)


def _boost_search(w: DataFrame, counts: pd.DataFrame) -> list[tuple]:
    rounds = BOOST_GRID["rounds"]

    def predictions(fit, rows, x):
        rate, depth = fit
        trees = EN.boost(rows, [EN.Growth(depth, True, 1.0, boosted=True)], [rate], max(rounds))[0]
        for n in rounds:
            yield f"rounds={n}, max_depth={depth}, rate={rate}", EN.boosted_prediction(trees[:n], x)

    fits = list(itertools.product(BOOST_GRID["rate"], BOOST_GRID["max_depth"]))
    return _dealt_search(w.sparkSession, counts, BOOST_GRID["folds"], "monotone_boosting", fits, predictions)


def _network_search(w: DataFrame) -> list[tuple]:
    counts = vector_counts(w, NETWORK_GRID["folds"])
    values = [np.unique(counts[f]) for f in FEATURES]

    def predictions(fit, rows, x):
        solver, step = fit
        woe, used = (np.column_stack([v[bins[:, i]] for i, v in enumerate(values)]) for bins in (x, rows.x))
        weights = NN.fit_network(used, rows.n, rows.events, HIDDEN_UNITS, NETWORK_GRID["max_iter"], NETWORK_SEED, step, solver)
        yield f"solver={solver}, step_size={step}", NN.network_prob(weights, woe)

    rows = _dealt_search(w.sparkSession, counts, NETWORK_GRID["folds"], "neural_network_benchmark", NETWORK_GRID["settings"], predictions)
    return [row if row[3] else (*row[:4], None, None) for row in rows]  # Gini is reported for the chosen network only


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated AUC of every setting of each learner, the chosen setting per
    learner, and Train and Test Gini of the settings refitted on all of Train."""
    w = woe_frame(spark, data_dir)
    train = w.where(F.col("dataset") == "Train")
    counts = vector_counts(w, FOREST_GRID["folds"])
    rows = _tree_search(w, train) + _forest_search(w, counts) + _boost_search(w, counts) + _network_search(w)
    return spark.createDataFrame(
        rows, "learner string, setting string, mean_cv_auc double, chosen boolean, train_gini double, test_gini double"
    )

