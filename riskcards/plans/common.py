"""Shared building blocks of the jobs: loading the tables and tagging the split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.sampling import split_train_test
from ..sources.tables import read_table

ID, LABEL = "SK_ID_CURR", "TARGET"
TEST_SHARE, SPLIT_SEED = 0.3, 8


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def applications_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """All application columns plus the ``dataset`` tag of the seeded 70/30 split."""
    return split_train_test(load(spark, data_dir, "applications"), ID, LABEL, TEST_SHARE, SPLIT_SEED)


# DuckDB form of the split, used by the reference SQL of the jobs: the same md5-based
# hash order and the same exact per-class Test count round(0.3 * n).
SPLIT_SQL = """
split AS (
  SELECT SK_ID_CURR, TARGET,
         CASE WHEN TARGET IS NULL THEN NULL
              WHEN row_number() OVER (PARTITION BY TARGET ORDER BY u, SK_ID_CURR) <= k THEN 'Test'
              ELSE 'Train' END AS dataset
  FROM (
    SELECT SK_ID_CURR, TARGET,
           CAST(('0x' || substr(md5(CAST(SK_ID_CURR AS VARCHAR) || ':8'), 1, 15)) AS BIGINT) AS u,
           (3 * count(*) OVER (PARTITION BY TARGET) + 5) // 10 AS k
    FROM applications
  )
)"""
