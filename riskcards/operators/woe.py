"""Weight of evidence: binning tables, WoE encoding and information value.

With ``g`` a bin's share of all goods (non-events) and ``b`` its share of all bads
(events) of the attribute: ``WoE = ln(g / b)`` (higher is safer),
``IV = sum (g - b) * WoE`` and ``JS = 1/2 sum [g ln(g/m) + b ln(b/m)]`` with
``m = (g + b) / 2``. A bin lacking either class gets WoE, IV and JS of 0.

All attributes are binned in one job: the table is unpivoted to
``(attribute, bin)`` pairs and counted with a single grouped aggregate, so the
number of jobs does not grow with the number of attributes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MISSING = "Missing"


def level_bin(col: str) -> Column:
    """One bin per exact level (as text); NULL is the 'Missing' bin."""
    return F.coalesce(F.col(col).cast("string"), F.lit(MISSING))


def floor_bin(col: str, scale: float) -> Column:
    """Bin ``floor(x * scale)`` as text; NULL is the 'Missing' bin."""
    b = F.floor(F.col(col) * F.lit(scale)).cast("bigint").cast("string")
    return F.coalesce(b, F.lit(MISSING))


def unpivot_bins(df: DataFrame, bins: Mapping[str, Column], label_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(keep..., label, attribute, bin)``, one row per (row, attribute)."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), e.cast("string").alias("bin")) for a, e in bins.items()])
    return df.select(*keep, F.col(label_col).alias("_y"), F.explode(pairs).alias("_p")).select(
        *keep, "_y", F.col("_p.attribute").alias("attribute"), F.col("_p.bin").alias("bin")
    )


def with_woe_stats(counts: DataFrame, by: str = "attribute") -> DataFrame:
    """From ``(attribute, ..., count, event)`` add non_event, count_share, event_rate,
    woe, iv and js, with totals taken per attribute.

    ``counts`` is already aggregated (one row per bin), so the per-attribute window
    runs over a table the size of the binning table.
    """
    w = Window.partitionBy(by)
    c = counts.withColumn("non_event", F.col("count") - F.col("event"))
    c = (
        c.withColumn("_rows", F.sum("count").over(w))
        .withColumn("_goods", F.sum("non_event").over(w))
        .withColumn("_bads", F.sum("event").over(w))
    )
    g = F.col("non_event") / F.col("_goods")
    b = F.col("event") / F.col("_bads")
    both = (F.col("non_event") > 0) & (F.col("event") > 0)
    woe = F.when(both, F.log(g / b)).otherwise(F.lit(0.0))
    m = (g + b) / 2
    js = F.when(both, 0.5 * (g * F.log(g / m) + b * F.log(b / m))).otherwise(F.lit(0.0))
    c = c.withColumns(
        {
            "count_share": F.col("count") / F.col("_rows"),
            "event_rate": F.when(F.col("count") > 0, F.col("event") / F.col("count")),
            "woe": woe,
            "iv": F.when(both, (g - b) * F.log(g / b)).otherwise(F.lit(0.0)),
            "js": js,
        }
    )
    return c.drop("_rows", "_goods", "_bads")


def woe_table(df: DataFrame, bins: Mapping[str, Column], label_col: str = "TARGET") -> DataFrame:
    """Binning table for fixed bins: one row per (attribute, non-empty bin)."""
    long = unpivot_bins(df, bins, label_col)
    counts = long.groupBy("attribute", "bin").agg(
        F.count(F.lit(1)).alias("count"), F.sum(F.col("_y").cast("long")).alias("event")
    )
    return with_woe_stats(counts).select(
        "attribute", "bin", "count", "non_event", "event", "count_share", "event_rate", "woe", "iv", "js"
    )


def information_value(table: DataFrame) -> DataFrame:
    """Total IV per attribute from a binning table."""
    return table.groupBy("attribute").agg(F.sum("iv").alias("iv"))


def iv_strength(iv: Column) -> Column:
    """Below 0.02 Generally Unpredictive, below 0.1 Weak, below 0.3 Medium, else Strong."""
    return (
        F.when(iv < 0.02, F.lit("Generally Unpredictive"))
        .when(iv < 0.1, F.lit("Weak"))
        .when(iv < 0.3, F.lit("Medium"))
        .otherwise(F.lit("Strong"))
    )


def rank_by_iv(iv: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Label, keep (IV at least ``threshold``) and rank attributes by IV, ties by name."""
    w = Window.orderBy(F.col("iv").desc(), F.col("attribute"))
    return iv.select(
        "attribute",
        "iv",
        iv_strength(F.col("iv")).alias("strength"),
        (F.col("iv") >= threshold).alias("kept"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


class FixedBinWoe:
    """WoE encoder for attributes with fixed bin expressions, fitted on a table.

    ``fit`` counts bins once (one job for all attributes) and keeps the small
    mapping ``(attribute, bin) -> woe`` on the driver; ``transform`` replaces each
    attribute with a CASE expression over its bin, so scoring is a pure projection
    with no join or shuffle. ``missing='zero'`` gives NULL values WoE 0, as does
    every bin not seen in the fitting data; ``missing='empirical'`` uses the
    Missing bin's own WoE.
    """

    def __init__(self, bins: Mapping[str, Column], label_col: str = "TARGET", missing: str = "zero"):
        self.bins = dict(bins)
        self.label_col = label_col
        self.missing = missing
        self.table: pd.DataFrame | None = None

    def fit(self, df: DataFrame) -> "FixedBinWoe":
        self.table = woe_table(df, self.bins, self.label_col).toPandas()
        return self

    def woe_column(self, attribute: str) -> Column:
        assert self.table is not None, "fit first"
        rows = self.table[self.table["attribute"] == attribute]
        b = self.bins[attribute]
        expr = None
        for bin_label, w in zip(rows["bin"], rows["woe"]):
            if bin_label == MISSING and self.missing == "zero":
                continue
            cond = b == F.lit(bin_label)
            expr = F.when(cond, F.lit(float(w))) if expr is None else expr.when(cond, F.lit(float(w)))
        return F.lit(0.0) if expr is None else expr.otherwise(F.lit(0.0))

    def transform(self, df: DataFrame, keep: Sequence[str] = ("SK_ID_CURR",)) -> DataFrame:
        return df.select(*keep, *[self.woe_column(a).alias(a) for a in self.bins])

    def woe_columns(self) -> dict[str, Column]:
        return {a: self.woe_column(a) for a in self.bins}
