"""Tree, forest, boosting and PCA jobs checked against their laws and brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskcards.functions.columns import PEO, points_factor
from riskcards.operators import trees as TR
from riskcards.plans import pca as pp
from riskcards.plans import trees as tp


@pytest.fixture(scope="module")
def woe(spark, sf001):
    return tp.woe_frame(spark, sf001)


@pytest.fixture(scope="module")
def train_pdf(woe):
    return woe.where(F.col("dataset") == "Train").toPandas()


def _tree_value(tree: TR.Tree, row: dict) -> float:
    nd = tree.nodes[0]
    while nd.feature is not None:
        nd = tree.nodes[nd.left] if row[nd.feature] <= nd.threshold else tree.nodes[nd.right]
    return nd.value


def test_tree_laws(spark, woe, train_pdf):
    tree = TR.fit_monotone_tree(woe.where(F.col("dataset") == "Train"), tp.FEATURES, "TARGET", 3, 0.05)
    leaves = tree.leaves()
    assert 1 <= len(leaves) <= 8
    n_train = len(train_pdf)
    assert all(lf.n >= 0.05 * n_train for lf in leaves)
    # Leaf probabilities are the Train default rates of the rows routed there.
    scored = woe.where(F.col("dataset") == "Train").select(tree.leaf_expr("id").alias("leaf"), "TARGET").toPandas()
    rates = scored.groupby("leaf")["TARGET"].mean()
    for lf in leaves:
        assert rates[lf.node_id] == pytest.approx(lf.value, abs=1e-12)
    # Raising any one feature never raises the probability.
    values = {f: np.sort(train_pdf[f].unique()) for f in tp.FEATURES}
    rng = np.random.default_rng(0)
    for _ in range(300):
        row = {f: float(rng.choice(values[f])) for f in tp.FEATURES}
        for f in tp.FEATURES:
            up = dict(row, **{f: row[f] + abs(rng.normal()) + 1e-6})
            assert _tree_value(tree, up) <= _tree_value(tree, row) + 1e-12


def test_node_statistics_add_up(spark, sf001):
    nodes = tp.tree_node_statistics(spark, sf001).toPandas().set_index("node_id")
    tree, _ = tp.fitted_tree(spark, sf001)
    for nd in tree.nodes.values():
        if nd.feature is not None:
            assert nodes.loc[nd.left, "n"] + nodes.loc[nd.right, "n"] == nodes.loc[nd.node_id, "n"]
    assert nodes.loc[0, "woe"] == pytest.approx(0.0, abs=1e-12)


def test_poisson_draws_change_at_the_distribution_function():
    steps = np.cumsum([math.exp(-1.0) / math.factorial(i) for i in range(12)])
    assert TR._poisson_from_uniform(np.append(steps - 1e-12, steps + 1e-12)).tolist() == [*range(12), *range(1, 13)]
    assert TR._poisson_from_uniform(np.array([0.0, 1 - 2.0**-53])).tolist() == [0, 18] and TR._poisson_from_uniform(np.array([])).size == 0


def test_forest_histograms_are_sums_of_each_rows_draws(spark):
    rows = [(i % 40, x, z, y) for i in range(60) for x, z, y in ((0.5 * (i % 3), float(i % 2), i % 2), (None, -0.0, 1), (1.0, 0.0, None if i == 7 else 0))]
    df = spark.createDataFrame(rows, "id long, x double, z double, y int").coalesce(1)
    got = TR.forest_histograms(df, ["x", "z"], "y", "id", 5, 3)
    hashed = np.array([r.h for r in df.select(F.xxhash64("id", F.lit(3)).alias("h")).collect()]).astype(np.uint64)
    want = []
    for t in range(5):
        u = (TR._mix64(hashed ^ np.uint64((t + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)) / 2.0**53
        for j, f in enumerate(["x", "z"]):
            sums = {}
            for row, w in zip(rows, TR._poisson_from_uniform(u)):
                n, e = sums.get(row[j + 1], (0, 0))
                sums[row[j + 1]] = n + w, e + w * (math.nan if row[3] is None else row[3])
            want += [(t, f, v, n, e) for v, (n, e) in sums.items()]
    key = lambda r: str([None if v is None or v != v else v for v in r])
    assert sorted(map(key, got.itertuples(index=False, name=None))) == sorted(key((t, f, v, float(n), float(e))) for t, f, v, n, e in want)


def test_forest_does_not_depend_on_partitioning(woe):
    train = woe.where(F.col("dataset") == "Train")
    a = TR.fit_stump_forest(train.repartition(3), tp.FEATURES, "TARGET", "SK_ID_CURR", 60, 0.0025, seed=7)
    b = TR.fit_stump_forest(train.repartition(7), tp.FEATURES, "TARGET", "SK_ID_CURR", 60, 0.0025, seed=7)
    assert [(s.feature, s.threshold) for s in a] == [(s.feature, s.threshold) for s in b]
    assert np.allclose([s.left for s in a], [s.left for s in b]) and np.allclose([s.right for s in a], [s.right for s in b])
    assert all(s.left >= s.right for s in a)


def _boost_by_rows(pdf: pd.DataFrame, feats: list[str], rounds: int, rate: float) -> tuple[list, float]:
    """Row-level boosting written out directly: same split rule, computed on every row."""
    x = pdf[feats].to_numpy(float)
    y = pdf["TARGET"].to_numpy(float)
    margin = np.zeros(len(pdf))
    stumps = []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        g, h = p - y, p * (1 - p)
        best = None
        for j, f in enumerate(feats):
            vals = np.unique(x[:, j])
            for a, b in zip(vals[:-1], vals[1:]):
                left = x[:, j] <= a
                gl, hl, gr, hr = g[left].sum(), h[left].sum(), g[~left].sum(), h[~left].sum()
                if hl < 1 or hr < 1:
                    continue
                wl, wr = -gl / (hl + 1), -gr / (hr + 1)
                if wl < wr:
                    continue
                gain = gl**2 / (hl + 1) + gr**2 / (hr + 1) - (gl + gr) ** 2 / (hl + hr + 1)
                if gain > 1e-12 and (best is None or gain > best[0]):
                    best = (gain, j, (a + b) / 2, wl, wr)
        if best is None:
            v = -rate * g.sum() / (h.sum() + 1)
            stumps.append((None, 0.0, v, v))
            margin = margin + v
        else:
            _, j, t, wl, wr = best
            stumps.append((feats[j], t, rate * wl, rate * wr))
            margin = margin + np.where(x[:, j] <= t, rate * wl, rate * wr)
    return stumps, margin


def test_boosting_matches_row_level_version(woe, train_pdf):
    stumps, base = TR.fit_boosted_stumps(woe.where(F.col("dataset") == "Train"), tp.FEATURES, "TARGET", 15, 0.5, 0.5)
    ref, ref_margin = _boost_by_rows(train_pdf, tp.FEATURES, 15, 0.5)
    assert base == 0.0
    assert [(s.feature, round(s.threshold, 9)) for s in stumps] == [(f, round(t, 9)) for f, t, _, _ in ref]
    assert np.allclose([s.left for s in stumps], [r[2] for r in ref], atol=1e-9)
    got = TR._stump_margin(train_pdf[tp.FEATURES].to_numpy(float), tp.FEATURES, stumps, base)
    assert np.allclose(got, ref_margin, atol=1e-9)


def test_boosted_points_add_up_to_score(spark, sf001):
    bins, stumps, base, w = tp.boosted_points_table(spark, sf001)
    margin = tp.boosted_margin(stumps, base)
    used = sorted(set(bins["attribute"]))
    pts = tp.points_columns(stumps, base, used)
    rows = w.select(margin.alias("m"), sum(pts.values(), F.lit(0.0)).alias("p")).toPandas()
    assert np.allclose(rows["p"], points_factor() * rows["m"] + PEO, atol=1e-6)
    # The per-bin table gives the same points as the per-row expression.
    for a in used:
        sub = bins[bins["attribute"] == a]
        for wv, p in zip(sub["woe"], sub["points"]):
            direct = points_factor() * sum(s.value_at(wv) for s in stumps if s.feature == a)
            shift = (points_factor() * (base + TR.stump_constant(stumps)) + PEO) / len(used)
            assert p == pytest.approx(direct + shift, abs=1e-9)


def test_combine_equal_points_merges_only_what_it_may():
    bins = pd.DataFrame(
        {
            "attribute": ["N"] * 5 + ["C"] * 3,
            "bin": ["0", "1", "2", "3", "Missing", "a", "b", "Missing"],
            "count": [10, 20, 30, 40, 5, 7, 8, 9],
            "event": [1, 2, 3, 4, 0, 1, 1, 1],
            "count_share": [0.1] * 8,
            "points": [5.0, 5.0, 7.0, 5.0, 5.0, 3.0, 4.0, 3.0],
            "numeric": [True] * 5 + [False] * 3,
            "order": [(0, 0.0, ""), (0, 1.0, ""), (0, 2.0, ""), (0, 3.0, ""), (1, 0.0, "Missing"),
                      (0, 0.0, "a"), (0, 0.0, "b"), (1, 0.0, "Missing")],
        }
    )
    out = tp.combine_equal_points(bins)
    n = out[out["attribute"] == "N"]
    assert list(n["count"]) == [30, 30, 40, 5]  # 0+1 merge; 3 does not join them across 2
    assert list(n["has_missing"]) == [False, False, False, True]
    c = out[out["attribute"] == "C"]
    assert list(c["count"]) == [16, 8] and list(c["has_missing"]) == [True, False]
    assert c["event_rate"].iloc[0] == pytest.approx(2 / 16)


def test_pca_matches_numpy(spark, sf001):
    fit, apps = pp.fitted_housing_pca(spark, sf001)
    train = apps.where(F.col("dataset") == "Train").select(*pp.HOUSING).toPandas().dropna()
    z = (train - train.mean()) / train.std(ddof=1)
    vals, vecs = np.linalg.eigh(np.corrcoef(z.to_numpy().T))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    assert np.allclose(fit.eigenvalues, vals, atol=1e-8)
    for j in range(len(vals)):
        v = vecs[:, j] * (1 if vecs[np.argmax(np.abs(vecs[:, j])), j] > 0 else -1)
        assert np.allclose(fit.vectors[:, j], v, atol=1e-6)
    k = int(np.argmax(np.cumsum(vals) / vals.sum() >= 0.8)) + 1
    assert fit.k == k
    reduced = pp.pca_reduce(spark, sf001).toPandas().set_index("SK_ID_CURR")
    assert list(reduced.columns) == [f"pc_{j + 1}" for j in range(k)]
    all_apps = apps.select("SK_ID_CURR", *pp.HOUSING).toPandas().set_index("SK_ID_CURR")
    full = all_apps.dropna()
    proj = ((full - fit.means) / fit.sds).to_numpy() @ fit.vectors[:, :k]
    assert np.allclose(reduced.loc[full.index].to_numpy(), proj, atol=1e-8)
    assert reduced.drop(full.index).isna().all().all()
    variance = pp.pca_variance_explained(spark, sf001).toPandas()
    assert math.isclose(variance["cum_pct"].iloc[-1], 100.0, rel_tol=1e-9)


def test_models_grown_together_equal_single_fits(woe):
    from riskcards.plans import tuning as tu

    train = woe.where(F.col("dataset") == "Train")
    counts = tu.collapsed(tu.with_folds(train, 3, "fold3"), "fold3")
    tree = TR.fit_monotone_tree(train, tp.FEATURES, "TARGET", 3, 0.05)
    many = TR.fit_monotone_trees(counts, tp.FEATURES, [TR.TreeSpec(2, 0.01, 0), TR.TreeSpec(3, 0.05, None)])
    got = many[1]
    assert sorted((n.node_id, n.feature, n.threshold, n.n, n.events) for n in got.nodes.values()) == sorted(
        (n.node_id, n.feature, n.threshold, n.n, n.events) for n in tree.nodes.values()
    )


def test_stratified_folds(woe):
    from riskcards.plans import tuning as tu

    pdf = tu.with_folds(woe.where(F.col("dataset") == "Train"), 5, "fold").toPandas()
    sizes = pdf.groupby(["TARGET", "fold"]).size().unstack()
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
