"""Applications under readable names, for people who do not know the source columns."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import catalog as cat
from ..sources.tables import write_table
from ..sources.workspace import job_dir
from .common import ID, LABEL, load

OUTCOMES = {1: "Default", 0: "Non-default"}


def readable_names(names: dict[str, str], fixed: list[str]) -> dict[str, str]:
    """New name of each column, where that leaves all names distinct, ignoring case.

    ``fixed`` are the other columns of the table. A column whose new name would clash keeps its own.
    """
    new = dict(names)
    while True:
        taken = Counter(n.lower() for n in [*new.values(), *fixed])
        clashing = [c for c, n in new.items() if n != c and taken[n.lower()] > 1]
        if not clashing:
            return new
        new |= {c: c for c in clashing}


def readable_applications(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write all applications under the catalog's display names with the outcome in words, and read
    the table back with the outcome also as a number. Id and ``TARGET`` keep their names."""
    apps = load(spark, data_dir, "applications")
    columns = [c for c in apps.columns if c not in (ID, LABEL)]
    shown = cat.display_names(spark, spark.createDataFrame([(c,) for c in columns], "attribute string"), load(spark, data_dir, "attribute_catalog"))
    names = readable_names({r.attribute: r.display_name for r in shown.collect()}, [ID, LABEL, "outcome", "outcome_code"])
    outcome = F.when(F.col(LABEL) == 1, OUTCOMES[1]).when(F.col(LABEL) == 0, OUTCOMES[0])
    path = job_dir(spark, "readable_applications", data_dir, output_dir=output_dir)
    write_table(apps.select(ID, LABEL, *[F.col(c).alias(names[c]) for c in columns], outcome.alias("outcome")), path)
    return spark.read.parquet(path).withColumn("outcome_code", (F.col("outcome") == OUTCOMES[1]).cast("int"))
