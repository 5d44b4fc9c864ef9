"""Splits, samples and case selection.

Spark has no row order, so every draw here is a function of a seeded hash of the
row's id: the same seed gives the same rows on any partitioning or rerun.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import hash_unit_key
from ..functions.ranking import hash_cuts

TRAIN, TEST, TOTAL = "Train", "Test", "Total"


def split_train_test(
    df: DataFrame,
    id_col: str = "SK_ID_CURR",
    label_col: str = "TARGET",
    test_share: float = 0.3,
    seed: int = 8,
    dataset_col: str = "dataset",
) -> DataFrame:
    """Tag every row 'Train' or 'Test' with exact class proportions.

    Within each label value with ``n`` rows, exactly ``round(test_share * n)`` (half
    away from zero) rows are Test: those first in the order of ``hash(id, seed)``.
    Rows with a null label get a null tag, and rows that repeat an id stay together. Rows are
    compared with one cut per class (:func:`hash_cuts`), so the split adds no shuffle of ``df``.
    """
    share = F.lit(Decimal(str(test_share)))
    cuts = hash_cuts(df, id_col, seed, lambda n: F.round(share * n, 0).cast("long"), label_col)
    cuts = cuts.select(F.col("class").alias("_class"), F.col("cut").alias("_cut"))
    first = F.coalesce(_hash_order(id_col, seed) <= F.col("_cut"), F.lit(False))
    tag = F.when(F.col(label_col).isNotNull(), F.when(first, TEST).otherwise(TRAIN))
    joined = df.join(F.broadcast(cuts), F.col(label_col) == F.col("_class"), "left")
    return joined.withColumn(dataset_col, tag).drop("_class", "_cut")


def _hash_order(id_col: str, seed: int) -> Column:
    return F.struct(hash_unit_key(id_col, seed).alias("_u"), F.col(id_col).alias("_id"))


def sample_n(df: DataFrame, n: int, seed: int, id_col: str = "SK_ID_CURR") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows without replacement, chosen by seeded hash.

    Rows behind the cut are dropped where they are read, so about ``n`` rows are moved in all.
    """
    cut = hash_cuts(df, id_col, seed, lambda rows: F.least(F.lit(n), rows)).select("cut")
    chosen = df.join(F.broadcast(cut), _hash_order(id_col, seed) <= F.col("cut")).drop("cut")
    return chosen.orderBy(hash_unit_key(id_col, seed), F.col(id_col)).limit(n)


def select_cases(df: DataFrame, predicate: Column, k: int, id_col: str = "SK_ID_CURR") -> DataFrame:
    """The first ``k`` rows by id that satisfy ``predicate`` (e.g. actual defaulters)."""
    return df.where(predicate).orderBy(F.col(id_col)).limit(k)


def concat_train_test(
    train: DataFrame, test: DataFrame, dataset_col: str = "dataset"
) -> DataFrame:
    """Stack two tables on the columns they share, tagging each row with its origin."""
    shared = [c for c in train.columns if c in set(test.columns) and c != dataset_col]
    return train.select(*shared, F.lit(TRAIN).alias(dataset_col)).unionByName(
        test.select(*shared, F.lit(TEST).alias(dataset_col))
    )
