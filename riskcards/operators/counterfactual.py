"""Sparse counterfactuals of an additive (logistic) score.

For a score ``z = b0 + sum_a b_a * x_a`` every attribute's contribution moves
independently, so the fewest attribute changes that bring ``z`` to a cutoff take
the attributes in order of their largest achievable drop. Everything is a
column expression over arrays of at most one entry per attribute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sparse_changes(
    df: DataFrame,
    score_col: str,
    coefficients: Mapping[str, float],
    best: Mapping[str, float | Column | None],
    mutable: Sequence[str],
    cutoff: float = 0.0,
) -> DataFrame:
    """Add ``found``, ``n_changed``, ``new_score`` and ``changes`` (attribute, new value)
    to rows whose ``score_col`` is above ``cutoff``.

    ``best[a]`` is the value that attribute ``a`` may move to, the same for all rows or a column;
    moving ``a`` there drops the score by ``b_a * (x_a - best[a])``."""

    def target(a: str) -> Column:
        return best[a] if isinstance(best[a], Column) else F.lit(float(best[a]))

    moves = F.array(*[
        F.struct(
            (F.lit(float(coefficients[a])) * (F.col(a) - target(a))).alias("gain"),
            F.lit(a).alias("attribute"),
            target(a).alias("new_value"),
        )
        for a in mutable if best.get(a) is not None
    ])
    useful = F.filter(moves, lambda m: m["gain"] > 0)
    ordered = F.array_sort(
        useful,
        lambda x, y: F.when(x["gain"] > y["gain"], -1)
        .when(x["gain"] < y["gain"], 1)
        .otherwise(F.when(x["attribute"] < y["attribute"], -1).when(x["attribute"] > y["attribute"], 1).otherwise(0)),
    )
    cum = F.transform(ordered, lambda m, i: F.aggregate(F.slice(ordered, 1, i + 1), F.lit(0.0), lambda acc, x: acc + x["gain"]))
    pos = F.array_position(F.transform(cum, lambda c: F.col(score_col) - c <= F.lit(cutoff)), True).cast("int")
    found = pos > 0
    return df.select(
        "*",
        found.alias("found"),
        F.when(found, pos).alias("n_changed"),
        F.when(found, F.col(score_col) - F.try_element_at(cum, pos)).alias("new_score"),
        F.when(found, F.slice(ordered, 1, pos)).alias("changes"),
    )


def change_table(cf: DataFrame, id_col: str, attributes: Sequence[str]) -> DataFrame:
    """``(id, attribute, change, abs_change, rank)`` for every attribute of rows with a
    counterfactual; unchanged attributes have change 0; rank 1 is the largest change,
    ties by attribute name."""
    per_attr = F.array(*[
        F.struct(
            F.lit(a).alias("attribute"),
            F.coalesce(
                F.try_element_at(F.filter(F.col("changes"), lambda m: m["attribute"] == F.lit(a)), F.lit(1))["new_value"] - F.col(a),
                F.lit(0.0),
            ).alias("change"),
        )
        for a in attributes
    ])
    long = cf.where(F.col("found")).select(id_col, F.explode(per_attr).alias("_c")).select(id_col, "_c.attribute", "_c.change")
    long = long.withColumn("abs_change", F.abs("change"))
    w = Window.partitionBy(id_col).orderBy(F.col("abs_change").desc(), F.col("attribute"))
    return long.select(id_col, "attribute", "change", "abs_change", F.row_number().over(w).cast("int").alias("rank"))
