"""Exact ranks, running sums and quantiles without a single-task window.

A window partitioned by class alone (or by nothing) moves every row of a class
through one task. The helpers here split the order into range buckets, total each
bucket in a small aggregate, and run windows only inside buckets, so the work is
spread evenly and the result is still exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import hash_unit_key

_ROWS_PER_BUCKET = 20_000
_CUT_BITS = 16  # hash buckets that a cut is looked for in, as a power of two


def seeded_rank(
    df: DataFrame,
    id_col: str,
    seed: int,
    partition_cols: Sequence[str] = (),
    rank_col: str = "_rank",
) -> DataFrame:
    """Add the exact 1-based rank of each row within ``partition_cols`` in the order of
    ``(hash(id, seed), id)``.

    The hash is uniform, so its top bits split every partition into buckets of
    nearly equal size. Bucket totals give each bucket's offset; the row number inside
    the bucket completes the rank. No task ever holds more than one bucket.
    """
    parts = list(partition_cols)
    u = hash_unit_key(id_col, seed)
    df = df.withColumn("_u", u)
    n_total = df.count()
    bits = max(0, min(20, math.ceil(math.log2(max(n_total, 1) / _ROWS_PER_BUCKET)))) if n_total else 0
    df = df.withColumn("_b", F.shiftright(F.col("_u"), 60 - bits))
    counts = df.groupBy(*parts, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*parts).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_b", F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*parts, "_b").orderBy("_u", id_col)
    ranked = df.withColumn("_rn", F.row_number().over(within))
    cond = [ranked["_b"] == offsets["_b"]] + [ranked[c].eqNullSafe(offsets[c]) for c in parts]
    out = ranked.join(offsets, cond, "inner").select(
        *[ranked[c] for c in df.columns if c not in ("_u", "_b")],
        (offsets["_off"] + ranked["_rn"]).alias(rank_col),
    )
    return out


def hash_cuts(df: DataFrame, id_col: str, seed: int, wanted: Callable[[Column], Column], class_col: str | None = None) -> DataFrame:
    """``class, cut``: the last ``(hash(id, seed), id)`` among the first ``wanted(n)`` rows of each class of ``n`` rows.

    Hash buckets are counted first, and only the rows of the one bucket that holds the cut
    are ranked. Rows are then told apart by comparing them with the cut, so no other column
    is shuffled. Null classes and classes of which no row is wanted have no cut.
    """
    key = F.col(class_col) if class_col else F.lit(0)
    hashed = df.select(key.alias("class"), F.col(id_col).alias("_id"), hash_unit_key(id_col, seed).alias("_u")).where("class IS NOT NULL")
    hashed = hashed.withColumn("_b", F.shiftright("_u", 60 - _CUT_BITS))
    counts = hashed.groupBy("class", "_b").agg(F.count(F.lit(1)).alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy("class").orderBy("_b"))
    total = F.sum("_c").over(Window.partitionBy("class"))
    placed = counts.select("class", "_b", (upto - F.col("_c")).alias("_before"), upto.alias("_upto"), wanted(total).alias("_k"))
    holding = placed.where("_before < _k AND _k <= _upto")
    order = Window.partitionBy("class").orderBy("_u", "_id")
    inside = hashed.join(F.broadcast(holding), ["class", "_b"]).withColumn("_rn", F.row_number().over(order))
    return inside.where("_rn = _k - _before").select("class", F.struct("_u", "_id").alias("cut"))


def _with_const_key(df: DataFrame, parts: list[str]) -> tuple[DataFrame, list[str]]:
    if parts:
        return df, parts
    return df.withColumn("_all", F.lit(0)), ["_all"]


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    descending: bool = False,
    inclusive: bool = True,
    buckets: int = 128,
) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows of the same partition ordered at or
    before this row (``inclusive``) or strictly before it.

    ``df`` should hold one row per distinct ``order_col`` value per partition (sum
    duplicates first), and partition columns must be non-null. Buckets come from
    approximate quantiles of the order column; only their totals need a window over
    the whole partition, and that window runs on a table of ``buckets`` rows.
    """
    parts0 = list(partition_cols)
    df, parts = _with_const_key(df, parts0)
    o = F.col(order_col)
    key = -o if descending else o
    df = df.withColumn("_ord", key.cast("double"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*parts).agg(F.percentile_approx("_ord", probs, 10000).alias("_bounds"))
    df = df.join(F.broadcast(bounds), parts)
    df = df.withColumn("_bk", F.size(F.array_distinct(F.filter("_bounds", lambda b: b < F.col("_ord")))))
    tot = df.groupBy(*parts, "_bk").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    wb = Window.partitionBy(*parts).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    tot = tot.select(
        *parts, "_bk", *[F.coalesce(F.sum(f"_t_{c}").over(wb), F.lit(0)).alias(f"_o_{c}") for c in sum_cols]
    )
    df = df.join(tot, parts + ["_bk"])
    end = 0 if inclusive else -1
    wr = Window.partitionBy(*parts, "_bk").orderBy("_ord").rowsBetween(Window.unboundedPreceding, end)
    out = df.select(
        *[F.col(c) for c in df.columns if not c.startswith("_")],
        *[(F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(wr), F.lit(0))).alias(f"cum_{c}") for c in sum_cols],
    )
    return out


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value_col`` per group.

    Returns ``(group..., q_index int, prob double, n bigint, quantile double)``; NULL
    values are ignored and an empty group gives a NULL quantile. The quantile at
    ``p`` is ``x[r] + (h - r)(x[r+1] - x[r])`` with ``h = (n-1)p``, ``r = floor(h)``
    over the sorted values ``x`` (the mean of the middle two for the median of an
    even count).

    An approximate quantile pass brackets each needed rank with a narrow value
    range; one counting pass finds how many values fall below the bracket, and only
    the distinct values inside the bracket are ranked. A sketch can miss its stated
    error, so the result is checked: if a needed rank fell outside its bracket, the
    computation is repeated with a bracket ten times wider (the widest bracket is the
    whole range, which is always exact). Memory never grows with the number of
    distinct values, unlike an exact percentile aggregate.
    """
    groups0 = list(group_cols)
    base = df.select(*groups0, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    base, groups = _with_const_key(base, groups0)
    # Groups of at most 2 * accuracy values are ranked directly: a sketch's ranks are too
    # coarse there for the two neighbouring ranks an interpolated quantile needs.
    sizes = base.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    small_keys = sizes.where(F.col("_n") <= F.lit(2 * accuracy)).select(*groups)
    small_keys = F.broadcast(small_keys)  # like all tables with one row per group here
    small = _small_group_quantiles(base.join(small_keys, groups, "left_semi"), groups, probs)
    big = base.join(small_keys, groups, "left_anti")
    eps = 3.0 / accuracy
    res = _bracketed_quantiles(big, groups, "_v", probs, accuracy, eps).persist()
    while eps < 1.0:
        missed = res.where(F.col("quantile").isNull() & (F.col("n") > 0))
        if not missed.limit(1).count():
            break
        eps = min(1.0, eps * 10)
        # Only the groups that missed are computed again; their keys are few (one per group).
        failed = missed.select(*groups).distinct()
        again = _bracketed_quantiles(big.join(F.broadcast(failed), groups, "left_semi"), groups, "_v", probs, accuracy, eps)
        res = res.join(F.broadcast(failed), groups, "left_anti").unionByName(again).persist()
    out = res.unionByName(small.select(*res.columns))
    return out.drop("_all") if not groups0 else out


def _small_group_quantiles(base: DataFrame, groups: list[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of groups with few values: distinct values with their counts are
    ranked by a window per group (bounded by the group's size), and each value is
    kept only for the quantiles whose two neighbouring ranks it covers."""
    nq = len(probs)
    d = base.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    d = d.withColumn("_first", F.coalesce(F.sum("_c").over(before), F.lit(0))).withColumn("_n", F.sum("_c").over(whole))
    d = d.withColumn("_last", F.col("_first") + F.col("_c") - 1)
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])

    def r0(i):
        return F.floor((F.col("_n") - 1).cast("double") * prob_arr[i]).cast("long")

    def r1(i):
        return F.least(r0(i) + 1, F.col("_n") - 1)

    def covers(r):
        return (F.col("_first") <= r) & (r <= F.col("_last"))

    hits = F.filter(F.sequence(F.lit(0), F.lit(nq - 1)), lambda i: covers(r0(i)) | covers(r1(i)))
    long = d.select(*groups, "_v", "_n", "_first", "_last", F.explode(hits).alias("_qi"))
    vals = long.groupBy(*groups, "_qi").agg(
        F.first("_n").alias("_n"),
        F.max(F.when(covers(r0(F.col("_qi"))), F.col("_v"))).alias("_x0"),
        F.max(F.when(covers(r1(F.col("_qi"))), F.col("_v"))).alias("_x1"),
    )
    p = prob_arr[F.col("_qi")]
    frac = (F.col("_n") - 1).cast("double") * p - F.floor((F.col("_n") - 1).cast("double") * p)
    q = F.when((frac == 0) | (F.col("_x0") == F.col("_x1")), F.col("_x0")).otherwise(F.col("_x0") + frac * (F.col("_x1") - F.col("_x0")))
    return vals.select(
        *groups, F.col("_qi").cast("int").alias("q_index"), p.alias("prob"), F.col("_n").alias("n"), q.alias("quantile")
    )


def _bracketed_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    accuracy: int,
    eps: float,
) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value_col`` per group.

    Returns ``(group..., q_index int, prob double, n bigint, quantile double)``; NULL
    values are ignored and an empty group gives a NULL quantile. The quantile at
    ``p`` is ``x[r] + (h - r)(x[r+1] - x[r])`` with ``h = (n-1)p``, ``r = floor(h)``
    over the sorted values ``x`` (the mean of the middle two for the median of an
    even count).

    An approximate quantile pass brackets each needed rank with a narrow value
    range; one counting pass finds how many values fall below the bracket, and only
    the values inside the bracket are sorted. Memory never grows with the number of
    distinct values, unlike an exact percentile aggregate.
    """
    groups0 = list(group_cols)
    base = df.select(*groups0, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    base, groups = _with_const_key(base, groups0)
    lo_p = [max(0.0, p - eps) for p in probs]
    hi_p = [min(1.0, p + eps) for p in probs]
    stats = base.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", lo_p, accuracy).alias("_lo"),
        F.percentile_approx("_v", hi_p, accuracy).alias("_hi"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    # Widen the end brackets to the exact extremes.
    stats = stats.select(
        *groups, "_n",
        F.array(*[(F.col("_min") if lo_p[i] == 0.0 else F.col("_lo")[i]) for i in range(len(probs))]).alias("_lo"),
        F.array(*[(F.col("_max") if hi_p[i] == 1.0 else F.col("_hi")[i]) for i in range(len(probs))]).alias("_hi"),
    )
    joined = base.join(F.broadcast(stats), groups)
    below = joined.groupBy(*groups).agg(
        *[F.sum(F.when(F.col("_v") < F.col("_lo")[i], 1).otherwise(0)).alias(f"_c{i}") for i in range(len(probs))]
    )
    in_bracket = joined.select(
        *groups, "_v",
        F.explode(
            F.filter(
                F.sequence(F.lit(0), F.lit(len(probs) - 1)),
                lambda i: (F.col("_v") >= F.col("_lo")[i]) & (F.col("_v") <= F.col("_hi")[i]),
            )
        ).alias("_qi"),
    )
    below_long = below.select(
        *groups,
        F.explode(
            F.arrays_zip(
                F.sequence(F.lit(0), F.lit(len(probs) - 1)).alias("qi"),
                F.array(*[F.col(f"_c{i}") for i in range(len(probs))]).alias("c"),
            )
        ).alias("_z"),
    ).select(*groups, F.col("_z.qi").alias("_qi"), F.col("_z.c").alias("_below"))
    # Ties are counted first, so a heavily repeated value is one row here, not many.
    distinct_in = in_bracket.groupBy(*groups, "_qi", "_v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*groups, "_qi").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        distinct_in.join(below_long, groups + ["_qi"])
        .withColumn("_first", F.col("_below") + F.coalesce(F.sum("_c").over(w), F.lit(0)))
        .withColumn("_last", F.col("_first") + F.col("_c") - 1)
    )
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    targets = stats.select(
        *groups, "_n",
        F.explode(F.sequence(F.lit(0), F.lit(len(probs) - 1))).alias("_qi"),
    ).withColumn("_p", prob_arr[F.col("_qi")])
    targets = targets.withColumn("_h", (F.col("_n") - 1).cast("double") * F.col("_p")).withColumn(
        "_r0", F.floor("_h").cast("long")
    ).withColumn("_r1", F.least(F.col("_r0") + 1, F.col("_n") - 1))

    def has(r: str):
        return (F.col("_first") <= F.col(r)) & (F.col(r) <= F.col("_last"))

    picked = ranked.join(targets.select(*groups, "_qi", "_r0", "_r1"), groups + ["_qi"]).where(has("_r0") | has("_r1"))
    vals = picked.groupBy(*groups, "_qi").agg(
        F.max(F.when(has("_r0"), F.col("_v"))).alias("_x0"),
        F.max(F.when(has("_r1"), F.col("_v"))).alias("_x1"),
    )
    res = targets.join(vals, groups + ["_qi"], "left")
    frac = F.col("_h") - F.col("_r0")
    q = F.when(F.col("_x0") == F.col("_x1"), F.col("_x0")).otherwise(F.col("_x0") + frac * (F.col("_x1") - F.col("_x0")))
    q = F.when(frac == 0, F.col("_x0")).otherwise(q)
    return res.select(
        *groups0,
        F.col("_qi").cast("int").alias("q_index"),
        F.col("_p").alias("prob"),
        F.col("_n").alias("n"),
        q.alias("quantile"),
    )

