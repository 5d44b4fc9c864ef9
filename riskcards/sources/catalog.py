"""The attribute catalog: statistical roles and display names of columns.

The catalog is a small fixed table (one row per attribute), so it is broadcast
into joins and may be collected to the driver to build column lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERICAL, CATEGORICAL, UNCLASSIFIED = "numerical", "categorical", "unclassified"

_NAMES = T.StructType([T.StructField("attribute", T.StringType(), False), T.StructField("_pos", T.IntegerType(), False)])


def column_names_frame(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """A one-column frame of column names (in order) from a table's schema."""
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], _NAMES)


def resolve_roles(
    spark: SparkSession, columns: Sequence[str], catalog: DataFrame
) -> DataFrame:
    """``(attribute, role)`` for each column: numerical when the catalog row with the
    exact same name says Quantitative, categorical for Categorical or Binary,
    unclassified when no catalog name matches exactly. Catalog rows naming absent
    columns produce nothing."""
    names = column_names_frame(spark, columns)
    cat = catalog.select(F.col("ATTRIBUTE").alias("attribute"), "DATA_TYPE")
    role = (
        F.when(F.col("DATA_TYPE") == "Quantitative", F.lit(NUMERICAL))
        .when(F.col("DATA_TYPE").isin("Categorical", "Binary"), F.lit(CATEGORICAL))
        .otherwise(F.lit(UNCLASSIFIED))
    )
    return names.join(F.broadcast(cat), "attribute", "left").select("attribute", role.alias("role"), "_pos")


def roles_by_name(spark: SparkSession, columns: Sequence[str], catalog: DataFrame) -> dict[str, list[str]]:
    """Role to column names, in the columns' order (the catalog is small)."""
    rows = resolve_roles(spark, columns, catalog).orderBy("_pos").collect()
    out: dict[str, list[str]] = {NUMERICAL: [], CATEGORICAL: [], UNCLASSIFIED: []}
    for r in rows:
        out[r["role"]].append(r["attribute"])
    return out


def display_names(spark: SparkSession, names: DataFrame, catalog: DataFrame, name_col: str = "attribute") -> DataFrame:
    """Add ``display_name``: the catalog's clean name for ``name_col`` matched ignoring
    case (an exact match wins, then the smallest catalog name); unknown names keep
    themselves. ``names`` may repeat a name; the lookup is built once per distinct name."""
    cat = catalog.select(
        F.col("ATTRIBUTE").alias("_cat_attr"), F.col("CLEAN_ATTRIBUTE").alias("_clean"), F.lower("ATTRIBUTE").alias("_key")
    )
    distinct = names.select(F.col(name_col).alias("_name")).distinct()
    j = distinct.join(F.broadcast(cat), F.lower(F.col("_name")) == F.col("_key"), "left")
    w = Window.partitionBy("_name").orderBy((F.col("_cat_attr") != F.col("_name")).asc_nulls_last(), F.col("_cat_attr"))
    lookup = j.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "_name", F.coalesce(F.col("_clean"), F.col("_name")).alias("display_name")
    )
    return names.join(F.broadcast(lookup), F.col(name_col) == F.col("_name"), "left").drop("_name")
