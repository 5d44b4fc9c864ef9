"""Monotone trees, stump forests and boosted stumps on binned (WoE) features.

Every learner works from histograms: one Spark aggregate per tree level (or per
boosting round) gives sums per ``(node, feature, value)``; split search runs on the
driver over those sums, whose size is bounded by nodes x features x distinct
values, never by rows. Features are expected to be binned (WoE columns), so the
distinct values per feature are few.

Monotonicity: every feature is constrained so that the predicted default
probability never rises with it. A split is kept only if the left child (lower
values) is at least as risky as the right one, and child values stay inside the
bounds passed down from the ancestors (the midpoint of a constrained split bounds
the subtree), which makes the whole tree monotone, not just each split.

Fitted models compile to column expressions (one CASE chain per feature for
stumps), so scoring is a projection that stays in whole-stage code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



@dataclass
class Node:
    node_id: int
    depth: int
    n: float
    events: float
    lo: float = 0.0
    hi: float = 1.0
    feature: str | None = None
    threshold: float | None = None
    left: int | None = None
    right: int | None = None

    @property
    def value(self) -> float:
        return self.events / self.n if self.n > 0 else 0.0


@dataclass
class Tree:
    nodes: dict[int, Node] = field(default_factory=dict)

    def leaves(self) -> list[Node]:
        return [n for n in self.nodes.values() if n.feature is None]

    def leaf_expr(self, what: str = "id") -> Column:
        """CASE expression routing a row to its leaf (``x <= threshold`` goes left);
        returns the leaf id or the leaf's value."""

        def rec(nid: int) -> Column:
            nd = self.nodes[nid]
            if nd.feature is None:
                return F.lit(nd.node_id if what == "id" else float(nd.value))
            return F.when(F.col(nd.feature) <= F.lit(float(nd.threshold)), rec(nd.left)).otherwise(rec(nd.right))

        return rec(0)

    def path_ids_expr(self) -> Column:
        """Array of the node ids on a row's path from the root to its leaf."""
        paths: dict[int, list[int]] = {}

        def walk(nid: int, path: list[int]) -> None:
            nd = self.nodes[nid]
            if nd.feature is None:
                paths[nid] = path + [nid]
                return
            walk(nd.left, path + [nid])
            walk(nd.right, path + [nid])

        walk(0, [])

        def rec(nid: int) -> Column:
            nd = self.nodes[nid]
            if nd.feature is None:
                return F.array(*[F.lit(i) for i in paths[nid]])
            return F.when(F.col(nd.feature) <= F.lit(float(nd.threshold)), rec(nd.left)).otherwise(rec(nd.right))

        return rec(0)

    def path_conditions(self) -> dict[int, list[tuple[str, str, float]]]:
        """Leaf id to its conditions from the root: (feature, '<=' or '>', threshold)."""
        out: dict[int, list[tuple[str, str, float]]] = {}

        def rec(nid: int, path: list[tuple[str, str, float]]) -> None:
            nd = self.nodes[nid]
            if nd.feature is None:
                out[nid] = path
                return
            rec(nd.left, path + [(nd.feature, "<=", nd.threshold)])
            rec(nd.right, path + [(nd.feature, ">", nd.threshold)])

        rec(0, [])
        return out


def _histogram(df: DataFrame, features: Sequence[str], node: Column, weight: Column, events: Column) -> pd.DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    long = df.select(node.alias("node"), weight.alias("w"), events.alias("e"), F.explode(pairs).alias("p"))
    return (
        long.groupBy("node", "p.feature", "p.value")
        .agg(F.sum("w").alias("n"), F.sum("e").alias("events"))
        .toPandas()
    )


def _best_split(hist: pd.DataFrame, node: Node, min_leaf: float, features: Sequence[str]):
    """Best Gini split of a node under the monotone constraint and bounds."""
    best = None
    parent_imp = node.n * 2 * node.value * (1 - node.value)
    for f in features:
        h = hist[hist["feature"] == f].sort_values("value")
        if len(h) < 2:
            continue
        vals = h["value"].to_numpy()
        cn = np.cumsum(h["n"].to_numpy())
        ce = np.cumsum(h["events"].to_numpy())
        tn, te = cn[-1], ce[-1]
        for k in range(len(vals) - 1):
            nl, el = cn[k], ce[k]
            nr, er = tn - nl, te - el
            if nl < min_leaf or nr < min_leaf or nl <= 0 or nr <= 0:
                continue
            vl, vr = el / nl, er / nr
            if vl < vr or vr < node.lo - 1e-12 or vl > node.hi + 1e-12:
                continue
            imp = nl * 2 * vl * (1 - vl) + nr * 2 * vr * (1 - vr)
            gain = parent_imp - imp
            if gain > 1e-12 and (best is None or gain > best[0]):
                best = (gain, f, (vals[k] + vals[k + 1]) / 2.0, nl, el, nr, er)
    return best


def fit_monotone_tree(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    max_depth: int = 3,
    min_leaf_share: float = 0.05,
    weight: Column | None = None,
) -> Tree:
    """Gini tree grown level by level, one aggregate job per level."""
    w = weight if weight is not None else F.lit(1.0)
    data = df.select(*features, F.col(label_col).cast("double").alias("_y"), w.cast("double").alias("_w"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tot = data.agg(F.sum("_w"), F.sum(F.col("_w") * F.col("_y"))).first()
        tree = Tree({0: Node(0, 0, float(tot[0] or 0), float(tot[1] or 0))})
        min_leaf = min_leaf_share * tree.nodes[0].n
        frontier = [0]
        next_id = 1
        for depth in range(max_depth):
            if not frontier:
                break
            hist = _histogram(data, features, tree.leaf_expr("id"), F.col("_w"), F.col("_w") * F.col("_y"))
            new_frontier = []
            for nid in frontier:
                nd = tree.nodes[nid]
                split = _best_split(hist[hist["node"] == nid], nd, min_leaf, features)
                if split is None:
                    continue
                _, f, thr, nl, el, nr, er = split
                mid = (el / nl + er / nr) / 2.0
                left = Node(next_id, depth + 1, nl, el, lo=mid, hi=nd.hi)
                right = Node(next_id + 1, depth + 1, nr, er, lo=nd.lo, hi=mid)
                nd.feature, nd.threshold, nd.left, nd.right = f, float(thr), left.node_id, right.node_id
                tree.nodes[left.node_id] = left
                tree.nodes[right.node_id] = right
                new_frontier += [left.node_id, right.node_id]
                next_id += 2
            frontier = new_frontier
        return tree
    finally:
        data.unpersist()


# ------------------------------------------------------------------- stumps


@dataclass
class Stump:
    """A depth-1 tree: ``x <= threshold`` gives ``left`` else ``right`` (no split: both equal)."""

    tree_id: int
    feature: str | None
    threshold: float
    left: float
    right: float

    def value_at(self, x: float) -> float:
        return self.left if self.feature is None or x <= self.threshold else self.right


def additive_expr(stumps: Sequence[Stump], features: Sequence[str], transform=None, scale: float = 1.0) -> dict[str, Column]:
    """One CASE chain per feature summing ``transform(leaf)`` of the stumps on it, times
    ``scale``. Breakpoints are the stumps' thresholds; the expression size grows with
    the distinct thresholds, not the number of stumps."""
    tf = transform or (lambda v: v)
    out: dict[str, Column] = {}
    for f in features:
        mine = [s for s in stumps if s.feature == f]
        if not mine:
            continue
        thr = sorted({s.threshold for s in mine})
        # value on each interval: (-inf, t0], (t0, t1], ..., (t_last, inf)
        probes = [thr[0] - 1.0] + [(a + b) / 2 for a, b in zip(thr[:-1], thr[1:])] + [thr[-1] + 1.0]
        vals = [scale * sum(tf(s.value_at(p)) for s in mine) for p in probes]
        expr = None
        for t, v in zip(thr, vals[:-1]):
            c = F.col(f) <= F.lit(float(t))
            expr = F.when(c, F.lit(float(v))) if expr is None else expr.when(c, F.lit(float(v)))
        out[f] = expr.otherwise(F.lit(float(vals[-1])))
    return out


def _poisson_from_uniform(u: np.ndarray) -> np.ndarray:
    """Inverse CDF of Poisson(1) at ``u`` (vectorised)."""
    k = np.zeros(u.shape, dtype=np.int8)
    cdf = term = math.exp(-1.0)
    for i in range(1, 20):
        more = u >= cdf
        if not more.any():
            break
        k += more
        term = term / i
        cdf = cdf + term
    return k.astype(np.int64)


_MASK64 = (1 << 64) - 1


def _mix64(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser over uint64 arrays."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def forest_histograms(
    df: DataFrame, features: Sequence[str], label_col: str, id_col: str, n_trees: int, seed: int
) -> pd.DataFrame:
    """Bootstrap-weighted ``(tree, feature, value, n, events)`` sums of every tree in one pass.

    Row weights are Poisson(1) draws from a hash of ``(id, seed, tree)``, so the
    forest does not depend on partitioning. Each partition reduces its rows with
    numpy; Spark sums the partial histograms. Rows with equal features and label are
    added up once for each tree, and only these sums are dealt out to the features."""
    schema = T.StructType(
        [T.StructField("tree", T.IntegerType()), T.StructField("feature", T.StringType()),
         T.StructField("value", T.DoubleType()), T.StructField("n", T.DoubleType()), T.StructField("events", T.DoubleType())]
    )
    feats = list(features)

    def part(batches):
        acc: dict[tuple[int, str, float], list[float]] = {}
        for pdf in batches:
            base = pdf["_h"].to_numpy().astype(np.uint64)
            alike = pdf.groupby([*feats, "_y"], dropna=False).ngroup().to_numpy()
            kinds = pdf.iloc[np.unique(alike, return_index=True)[1]]
            y = kinds["_y"].to_numpy(dtype=float)
            codes = {f: np.unique(kinds[f].to_numpy(dtype=float), return_inverse=True) for f in feats}
            for t in range(n_trees):
                h = _mix64(base ^ np.uint64(((t + 1) * 0x9E3779B97F4A7C15) & _MASK64))
                u = (h >> np.uint64(11)).astype(np.float64) / float(1 << 53)
                wgt = np.bincount(alike, weights=_poisson_from_uniform(u))
                for f in feats:
                    uniq, inv = codes[f]
                    wn = np.bincount(inv, weights=wgt, minlength=len(uniq))
                    we = np.bincount(inv, weights=wgt * y, minlength=len(uniq))
                    for k, v in enumerate(uniq):
                        key = (t, f, float(v))
                        cur = acc.get(key)
                        if cur is None:
                            acc[key] = [wn[k], we[k]]
                        else:
                            cur[0] += wn[k]
                            cur[1] += we[k]
        if acc:
            keys = list(acc)
            yield pd.DataFrame(
                {
                    "tree": [k[0] for k in keys],
                    "feature": [k[1] for k in keys],
                    "value": [k[2] for k in keys],
                    "n": [acc[k][0] for k in keys],
                    "events": [acc[k][1] for k in keys],
                }
            )

    h = F.xxhash64(F.col(id_col).cast("long"), F.lit(seed))
    data = df.select(*[F.col(f).cast("double").alias(f) for f in feats], F.col(label_col).cast("double").alias("_y"), h.alias("_h"))
    return (
        data.mapInPandas(part, schema)
        .groupBy("tree", "feature", "value")
        .agg(F.sum("n").alias("n"), F.sum("events").alias("events"))
        .toPandas()
    )


def fit_stump_forest(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    id_col: str,
    n_trees: int = 500,
    min_leaf_share: float = 0.0025,
    max_features: int | None = None,
    seed: int = 0,
) -> list[Stump]:
    """Bootstrapped monotone stumps; each tries ``max_features`` (default sqrt(p))
    features drawn from a seeded generator per tree."""
    feats = list(features)
    k = max_features or max(1, int(math.sqrt(len(feats))))
    hist = forest_histograms(df, feats, label_col, id_col, n_trees, seed)
    stumps = []
    for t in range(n_trees):
        ht = hist[hist["tree"] == t]
        tot_n = ht[ht["feature"] == feats[0]]["n"].sum()
        tot_e = ht[ht["feature"] == feats[0]]["events"].sum()
        root = Node(0, 0, float(tot_n), float(tot_e))
        rng = np.random.default_rng([seed, t])
        cand = list(rng.choice(feats, size=min(k, len(feats)), replace=False))
        split = _best_split(ht, root, min_leaf_share * tot_n, cand)
        if split is None:
            v = root.value
            stumps.append(Stump(t, None, 0.0, v, v))
        else:
            _, f, thr, nl, el, nr, er = split
            stumps.append(Stump(t, f, float(thr), el / nl, er / nr))
    return stumps


def _stump_margin(x: np.ndarray, feats: list[str], stumps: Sequence[Stump], base: float) -> np.ndarray:
    """Margin of the stumps so far on a block of feature rows (numpy)."""
    m = np.full(x.shape[0], base)
    index = {f: i for i, f in enumerate(feats)}
    for s in stumps:
        if s.feature is None:
            m += s.left
        else:
            m += np.where(x[:, index[s.feature]] <= s.threshold, s.left, s.right)
    return m


def _gradient_histogram(data: DataFrame, feats: list[str], stumps: Sequence[Stump], base: float) -> pd.DataFrame:
    """Gradient and Hessian sums of log loss per ``(feature, value)`` under the current
    margin. Each partition reduces its rows to at most features x values partial sums;
    the partials are summed on the driver, so a round is one stage with no shuffle."""
    schema = T.StructType(
        [T.StructField("feature", T.StringType()), T.StructField("value", T.DoubleType()),
         T.StructField("g", T.DoubleType()), T.StructField("h", T.DoubleType())]
    )
    model = list(stumps)

    def part(batches):
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            n, e = pdf["_n"].to_numpy(dtype=float), pdf["_e"].to_numpy(dtype=float)
            p = 1.0 / (1.0 + np.exp(-_stump_margin(x, feats, model, base)))
            g, h = n * p - e, n * p * (1.0 - p)
            for j, f in enumerate(feats):
                uniq, inv = np.unique(x[:, j], return_inverse=True)
                yield pd.DataFrame({
                    "feature": f, "value": uniq,
                    "g": np.bincount(inv, weights=g, minlength=len(uniq)),
                    "h": np.bincount(inv, weights=h, minlength=len(uniq)),
                })

    parts = data.mapInPandas(part, schema).toPandas()
    return parts.groupby(["feature", "value"], as_index=False)[["g", "h"]].sum()


def fit_boosted_stumps(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    rounds: int = 100,
    rate: float = 0.5,
    base_score: float = 0.5,
    reg_lambda: float = 1.0,
    min_child_weight: float = 1.0,
    rows_per_partition: int = 50_000,
) -> tuple[list[Stump], float]:
    """Second-order boosting of monotone stumps on log loss.

    Rows are collapsed once to distinct feature vectors with row and event counts
    (a grouped aggregate with map-side combining). Binned features have few
    distinct vectors, so every later round works on that small table, whatever the
    number of rows; each round is one pass computing gradient and Hessian sums per
    ``(feature, value)`` under the margin of the stumps so far."""
    feats = list(features)
    base = math.log(base_score / (1 - base_score))
    collapsed = df.groupBy(*[F.col(f).cast("double").alias(f) for f in feats]).agg(
        F.count(F.lit(1)).cast("double").alias("_n"), F.sum(F.col(label_col)).cast("double").alias("_e")
    )
    n_vectors = collapsed.count()
    data = collapsed.repartition(max(1, math.ceil(n_vectors / rows_per_partition))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stumps: list[Stump] = []
        for r in range(rounds):
            hist = _gradient_histogram(data, feats, stumps, base)
            best = None
            for f in feats:
                hf = hist[hist["feature"] == f].sort_values("value")
                gt, ht = hf["g"].sum(), hf["h"].sum()
                cg, ch = np.cumsum(hf["g"].to_numpy()), np.cumsum(hf["h"].to_numpy())
                vals = hf["value"].to_numpy()
                for k in range(len(vals) - 1):
                    gl, hl = cg[k], ch[k]
                    gr, hr = gt - gl, ht - hl
                    if hl < min_child_weight or hr < min_child_weight:
                        continue
                    wl, wr = -gl / (hl + reg_lambda), -gr / (hr + reg_lambda)
                    if wl < wr:  # margin must not rise with the feature
                        continue
                    gain = gl * gl / (hl + reg_lambda) + gr * gr / (hr + reg_lambda) - gt * gt / (ht + reg_lambda)
                    if gain > 1e-12 and (best is None or gain > best[0]):
                        best = (gain, f, (vals[k] + vals[k + 1]) / 2.0, wl, wr)
            if best is None:
                h0 = hist[hist["feature"] == feats[0]]
                v = -rate * h0["g"].sum() / (h0["h"].sum() + reg_lambda)
                stumps.append(Stump(r, None, 0.0, v, v))
            else:
                _, f, thr, wl, wr = best
                stumps.append(Stump(r, f, float(thr), rate * wl, rate * wr))
        return stumps, base
    finally:
        data.unpersist()


def stump_constant(stumps: Sequence[Stump]) -> float:
    """Sum of the leaf values of stumps that did not split (they add a constant)."""
    return float(sum(s.left for s in stumps if s.feature is None))


# ------------------------------------------------------------ many models at once


@dataclass
class TreeSpec:
    """One tree to grow: its depth and leaf share, trained on rows whose ``fold`` differs
    from ``held_out`` (``None`` trains on every row)."""

    max_depth: int
    min_leaf_share: float
    held_out: int | None = None


def _trains(spec, fold_col: str) -> Column:
    return F.lit(True) if spec.held_out is None else F.col(fold_col) != F.lit(spec.held_out)


def _route(x: np.ndarray, feats: list[str], tree: Tree) -> np.ndarray:
    """Leaf id of every row of ``x`` (numpy), walking the tree's splits level by level."""
    index = {f: i for i, f in enumerate(feats)}
    node = np.zeros(len(x), dtype=np.int64)
    pending = [0]
    while pending:
        nxt = []
        for nid in pending:
            nd = tree.nodes[nid]
            if nd.feature is None:
                continue
            here = node == nid
            go_left = x[:, index[nd.feature]] <= nd.threshold
            node[here & go_left] = nd.left
            node[here & ~go_left] = nd.right
            nxt += [nd.left, nd.right]
        pending = nxt
    return node


def right_sized(df: DataFrame, rows_per_partition: int = 50_000) -> DataFrame:
    """``df`` in as many partitions as its rows need: small summaries become one task
    per pass instead of one per shuffle partition, large tables stay spread out."""
    n = df.count()
    return df.repartition(max(1, math.ceil(n / rows_per_partition)))


def fit_monotone_trees(
    counts: DataFrame, features: Sequence[str], specs: Sequence[TreeSpec], fold_col: str = "fold"
) -> list[Tree]:
    """Grow many monotone trees together on ``(fold, features..., _n, _e)`` counts.

    Each level is one single-stage pass: every partition routes its rows through the
    trees still growing (numpy) and reduces them to ``(tree, node, feature, value)``
    sums; the partials are added on the driver. The number of jobs is the greatest
    depth, not the number of trees."""
    feats = list(features)
    data = right_sized(counts.select(F.col(fold_col).alias("_fold"), *[F.col(f).cast("double").alias(f) for f in feats], "_n", "_e"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    schema = T.StructType(
        [T.StructField("m", T.IntegerType()), T.StructField("node", T.LongType()), T.StructField("feature", T.StringType()),
         T.StructField("value", T.DoubleType()), T.StructField("n", T.DoubleType()), T.StructField("events", T.DoubleType())]
    )
    try:
        tot = data.groupBy("_fold").agg(F.sum("_n").alias("n"), F.sum("_e").alias("e")).toPandas()
        trees: list[Tree] = []
        for s in specs:
            sub = tot if s.held_out is None else tot[tot["_fold"] != s.held_out]
            trees.append(Tree({0: Node(0, 0, float(sub["n"].sum()), float(sub["e"].sum()))}))
        frontier = {m: [0] for m in range(len(specs))}
        next_id = {m: 1 for m in range(len(specs))}
        depth = 0
        while True:
            live = [m for m, f in frontier.items() if f and depth < specs[m].max_depth]
            if not live:
                break
            snapshot = {m: Tree(dict(trees[m].nodes)) for m in live}
            held = {m: specs[m].held_out for m in live}

            def part(batches, snapshot=snapshot, held=held):
                for pdf in batches:
                    x = pdf[feats].to_numpy(dtype=float)
                    fold = pdf["_fold"].to_numpy()
                    n, e = pdf["_n"].to_numpy(dtype=float), pdf["_e"].to_numpy(dtype=float)
                    for m, tree in snapshot.items():
                        use = np.ones(len(pdf), bool) if held[m] is None else fold != held[m]
                        if not use.any():
                            continue
                        leaf = _route(x[use], feats, tree)
                        for j, f in enumerate(feats):
                            key = pd.MultiIndex.from_arrays([leaf, x[use][:, j]], names=["node", "value"])
                            g = pd.DataFrame({"n": n[use], "events": e[use]}, index=key).groupby(level=[0, 1]).sum()
                            yield g.reset_index().assign(m=m, feature=f)[["m", "node", "feature", "value", "n", "events"]]

            hist = data.mapInPandas(part, schema).toPandas()
            hist = hist.groupby(["m", "node", "feature", "value"], as_index=False)[["n", "events"]].sum()
            for m in range(len(specs)):
                if m not in live:
                    frontier[m] = []
                    continue
                tree, spec = trees[m], specs[m]
                min_leaf = spec.min_leaf_share * tree.nodes[0].n
                hm = hist[hist["m"] == m]
                new = []
                for nid in frontier[m]:
                    nd = tree.nodes[nid]
                    split = _best_split(hm[hm["node"] == nid], nd, min_leaf, feats)
                    if split is None:
                        continue
                    _, f, thr, nl, el, nr, er = split
                    mid = (el / nl + er / nr) / 2.0
                    a, b = next_id[m], next_id[m] + 1
                    tree.nodes[a] = Node(a, depth + 1, nl, el, lo=mid, hi=nd.hi)
                    tree.nodes[b] = Node(b, depth + 1, nr, er, lo=nd.lo, hi=mid)
                    nd.feature, nd.threshold, nd.left, nd.right = f, float(thr), a, b
                    new += [a, b]
                    next_id[m] += 2
                frontier[m] = new
            depth += 1
        return trees
    finally:
        data.unpersist()
