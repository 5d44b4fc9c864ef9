"""Univariate and bivariate reports over many columns at once.

Columns are unpivoted into a long ``(attribute, value)`` form, numbers and text
separately, and every statistic is one grouped aggregate over that form; the
number of jobs does not grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.distributions import normal_p
from ..functions.linalg import column_means, correlation_expr, pairwise_moments_frame
from ..functions.ranking import exact_quantiles

Z90 = 1.645  # two-sided 90% normal quantile used for the error bars


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def unpivot_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., attribute, num, txt)``: one row per (row, column); numeric columns
    fill ``num`` (as double) and text columns ``txt``. NULLs are kept."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    structs = []
    for c in columns:
        if is_numeric(fields[c]):
            structs.append(F.struct(F.lit(c).alias("attribute"), F.col(c).cast("double").alias("num"), F.lit(None).cast("string").alias("txt")))
        else:
            structs.append(F.struct(F.lit(c).alias("attribute"), F.lit(None).cast("double").alias("num"), F.col(c).cast("string").alias("txt")))
    return df.select(*keep, F.explode(F.array(*structs)).alias("_p")).select(*keep, "_p.*")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(attribute, num, txt, n)``: rows per distinct non-null value of each column."""
    long = unpivot_values(df, columns).where(F.col("num").isNotNull() | F.col("txt").isNotNull())
    return long.groupBy("attribute", "num", "txt").agg(F.count(F.lit(1)).alias("n"))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(attribute, n_distinct)`` over non-null values (text compares exactly)."""
    vc = value_counts(df, columns)
    return vc.groupBy("attribute").agg(F.count(F.lit(1)).alias("n_distinct"))


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: distinct count, mode (smallest on ties), Spark type, % missing, and
    min, max, exact median and mean for numbers."""
    cols = list(columns or df.columns)
    fields = {f.name: f.dataType for f in df.schema.fields}
    rows = df.count()
    vc = value_counts(df, cols)
    per = vc.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("n").alias("_present"),
        F.min(F.struct((-F.col("n")).alias("k"), F.col("num"), F.col("txt"))).alias("_mode"),
        F.min("num").alias("min"),
        F.max("num").alias("max"),
        (F.sum(F.col("num") * F.col("n")) / F.sum(F.when(F.col("num").isNotNull(), F.col("n")))).alias("mean"),
    )
    num_cols = [c for c in cols if is_numeric(fields[c])]
    if num_cols:
        long_num = unpivot_values(df.select(*num_cols), num_cols).select("attribute", "num")
        med = exact_quantiles(long_num, ["attribute"], "num", [0.5]).select("attribute", F.col("quantile").alias("median"))
    else:
        med = None
    names = df.sparkSession.createDataFrame(
        [(c, fields[c].simpleString(), i) for i, c in enumerate(cols)], "attribute string, dtype string, _pos int"
    )
    out = names.join(F.broadcast(per), "attribute", "left")
    if med is not None:
        out = out.join(F.broadcast(med), "attribute", "left")
    else:
        out = out.withColumn("median", F.lit(None).cast("double"))
    mode_num = F.col("_mode.num")
    int_like = F.col("dtype").isin("tinyint", "smallint", "int", "bigint")
    mode_text = (
        F.when(mode_num.isNull(), F.col("_mode.txt"))
        .when(int_like, mode_num.cast("long").cast("string"))
        .otherwise(mode_num.cast("string"))
    )
    return out.select(
        "attribute",
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        mode_text.alias("mode"),
        "dtype",
        (100.0 * (F.lit(rows) - F.coalesce(F.col("_present"), F.lit(0))) / F.lit(rows)).alias("pct_missing"),
        "min",
        "max",
        "median",
        "mean",
        "_pos",
    ).orderBy("_pos").drop("_pos")


def frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count of each non-null value as a % of all rows (NULLs in the denominator)."""
    rows = df.count()
    long = unpivot_values(df, columns).select("attribute", F.coalesce(F.col("txt"), text_of(F.col("num"))).alias("value"))
    counts = long.where(F.col("value").isNotNull()).groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("attribute", "value", "n", (100.0 * F.col("n") / F.lit(rows)).alias("pct")).orderBy(
        "attribute", F.col("n").desc(), "value"
    )


def missing_counts(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """``(attribute, m0, m1, p0, p1)``: rows missing / present with label 0 / 1, one pass."""
    y = F.col(label_col)
    aggs = []
    for i, c in enumerate(columns):
        miss = F.col(c).isNull()
        aggs += [
            F.sum(F.when(miss & (y == 0), 1).otherwise(0)).alias(f"m0_{i}"),
            F.sum(F.when(miss & (y == 1), 1).otherwise(0)).alias(f"m1_{i}"),
            F.sum(F.when(~miss & (y == 0), 1).otherwise(0)).alias(f"p0_{i}"),
            F.sum(F.when(~miss & (y == 1), 1).otherwise(0)).alias(f"p1_{i}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("attribute"),
            F.col(f"m0_{i}").cast("long").alias("m0"),
            F.col(f"m1_{i}").cast("long").alias("m1"),
            F.col(f"p0_{i}").cast("long").alias("p0"),
            F.col(f"p1_{i}").cast("long").alias("p1"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def missing_value_report(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Columns with any NULL: count missing and the default rate of missing and present rows."""
    mc = missing_counts(df, columns, label_col)
    n_m = F.col("m0") + F.col("m1")
    n_p = F.col("p0") + F.col("p1")
    return (
        mc.where(n_m > 0)
        .select(
            "attribute",
            n_m.alias("n_missing"),
            (F.col("m1") / n_m).alias("bad_rate_missing"),
            F.when(n_p > 0, F.col("p1") / n_p).alias("bad_rate_present"),
        )
        .orderBy(F.col("n_missing").desc(), "attribute")
    )


def missingness_pvalues(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Wald test of ``TARGET ~ is_missing`` in closed form from the 2x2 counts: the slope
    is the log odds ratio and its error the root of the summed reciprocal cells."""
    mc = missing_counts(df, columns, label_col).where((F.col("m0") + F.col("m1")) > 0)
    cells = [F.col(c).cast("double") for c in ("m0", "m1", "p0", "p1")]
    ok = (F.col("m0") > 0) & (F.col("m1") > 0) & (F.col("p0") > 0) & (F.col("p1") > 0)
    beta = F.when(ok, F.log((cells[1] * cells[2]) / (cells[0] * cells[3])))
    se = F.when(ok, F.sqrt(sum((F.lit(1.0) / c for c in cells), F.lit(0.0))))
    out = mc.select("attribute", beta.alias("beta"), se.alias("se")).withColumn("z", F.col("beta") / F.col("se"))
    return out.withColumn("p_value", F.when(F.col("z").isNotNull(), normal_p(F.col("z"))))


def default_rate_by_level(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Default rate per non-null level (as text) with a 90% error bar, both over all
    non-null rows of the attribute (``err_reference``) and over the level's rows."""
    long = unpivot_values(df, columns, keep=[label_col]).select(
        "attribute", F.coalesce(F.col("txt"), text_of(F.col("num"))).alias("level"), F.col(label_col).alias("_y")
    )
    g = long.where(F.col("level").isNotNull()).groupBy("attribute", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_y").alias("bad_rate"), F.stddev_samp("_y").alias("_sd")
    )
    tot = g.groupBy("attribute").agg(F.sum("n").alias("_N"))
    g = g.join(F.broadcast(tot), "attribute")
    return g.select(
        "attribute",
        "level",
        "n",
        "bad_rate",
        (Z90 * F.col("_sd") / F.sqrt(F.col("_N"))).alias("err_reference"),
        (Z90 * F.col("_sd") / F.sqrt(F.col("n"))).alias("err_group"),
    )


def quantile_edges(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """``(attribute, edges array<double>)``: exact interpolated quantiles, sorted, repeats dropped."""
    long = unpivot_values(df.select(*columns), columns).select("attribute", "num")
    q = exact_quantiles(long, ["attribute"], "num", probs)
    return q.where(F.col("quantile").isNotNull()).groupBy("attribute").agg(
        F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("edges")
    )


def default_rate_by_quantile(df: DataFrame, columns: Sequence[str], label_col: str, n_quantiles: int = 4) -> DataFrame:
    """Default rate over right-closed quantile bins; the first bin includes the minimum
    and repeated edges are kept once. A value equal to an edge goes to the lower bin."""
    probs = [i / n_quantiles for i in range(n_quantiles + 1)]
    edges = quantile_edges(df, columns, probs)
    long = unpivot_values(df, columns, keep=[label_col]).where(F.col("num").isNotNull())
    j = long.join(F.broadcast(edges), "attribute")
    inner = F.slice(F.col("edges"), 2, 1_000_000)
    bin_ = F.size(F.filter(inner, lambda e: e < F.col("num")))
    bin_ = F.least(bin_, F.greatest(F.size("edges") - 2, F.lit(0)))
    g = j.withColumn("bin", bin_.cast("int")).groupBy("attribute", "bin", "edges").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(label_col)).alias("bad_rate"), F.stddev_samp(F.col(label_col)).alias("_sd")
    )
    last = F.size("edges") - 1
    return g.select(
        "attribute",
        "bin",
        F.col("edges")[F.col("bin")].alias("lower"),
        F.col("edges")[F.least(F.col("bin") + 1, last)].alias("upper"),
        "n",
        "bad_rate",
        (Z90 * F.col("_sd") / F.sqrt(F.col("n"))).alias("err_group"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlations in long form, every ordered pair,
    diagonal included; NULL for fewer than 2 shared rows or a constant column."""
    cols = list(columns)
    center = column_means(df, cols)
    mom = pairwise_moments_frame(df, cols, center)
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "k int, name string")
    r = mom.select("i", "j", F.col("n").cast("long").alias("n_pairs"), correlation_expr().alias("correlation"))
    both = r.unionByName(r.where(F.col("i") != F.col("j")).select(F.col("j").alias("i"), F.col("i").alias("j"), "n_pairs", "correlation"))
    a = names.select(F.col("k").alias("i"), F.col("name").alias("var1"))
    b = names.select(F.col("k").alias("j"), F.col("name").alias("var2"))
    diag_one = F.when((F.col("i") == F.col("j")) & F.col("correlation").isNotNull(), F.lit(1.0)).otherwise(F.col("correlation"))
    return both.join(F.broadcast(a), "i").join(F.broadcast(b), "j").select("var1", "var2", "n_pairs", diag_one.alias("correlation"))


def correlation_screen(corr: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs among variables that have some off-diagonal ``abs(r) > threshold``."""
    hot = corr.where((F.col("var1") != F.col("var2")) & (F.abs("correlation") > threshold)).select(F.col("var1").alias("v")).distinct()
    return (
        corr.join(F.broadcast(hot.withColumnRenamed("v", "var1")), "var1", "left_semi")
        .join(F.broadcast(hot.withColumnRenamed("v", "var2")), "var2", "left_semi")
        .select("var1", "var2", "correlation")
    )


def text_of(num: Column) -> Column:
    """Number as text, integers without a fractional part."""
    return F.when(num == F.floor(num), num.cast("long").cast("string")).otherwise(num.cast("string"))

