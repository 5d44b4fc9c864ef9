"""Reading and writing the loan tables.

Every table is read with an explicit schema, so that a change in the upstream
extract fails loudly instead of silently changing types. Double columns have
NaN turned into NULL on entry: Spark orders NaN above every number, which would
otherwise leak into range predicates and bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


APPLICATIONS = _schema(
    ("SK_ID_CURR", L), ("TARGET", I), ("NAME_CONTRACT_TYPE", S), ("CODE_GENDER", S),
    ("FLAG_OWN_CAR", S), ("FLAG_OWN_REALTY", S), ("CNT_CHILDREN", I),
    ("AMT_INCOME_TOTAL", D), ("AMT_CREDIT", D), ("AMT_ANNUITY", D), ("AMT_GOODS_PRICE", D),
    ("NAME_TYPE_SUITE", S), ("NAME_INCOME_TYPE", S), ("NAME_EDUCATION_TYPE", S),
    ("NAME_FAMILY_STATUS", S), ("DAYS_BIRTH", I), ("DAYS_EMPLOYED", I), ("OWN_CAR_AGE", D),
    ("FLAG_WORK_PHONE", I), ("FLAG_EMAIL", I), ("OCCUPATION_TYPE", S), ("CNT_FAM_MEMBERS", D),
    ("REGION_RATING_CLIENT", I), ("WEEKDAY_APPR_PROCESS_START", S),
    ("HOUR_APPR_PROCESS_START", I), ("REG_REGION_NOT_WORK_REGION", I), ("ORGANIZATION_TYPE", S),
    ("EXT_SOURCE_1", D), ("EXT_SOURCE_2", D), ("EXT_SOURCE_3", D),
    ("DAYS_LAST_PHONE_CHANGE", D), ("AMT_REQ_CREDIT_BUREAU_YEAR", D),
    ("APARTMENTS_AVG", D), ("APARTMENTS_MODE", D), ("APARTMENTS_MEDI", D),
    ("BASEMENTAREA_AVG", D), ("BASEMENTAREA_MODE", D), ("BASEMENTAREA_MEDI", D),
    ("LIVINGAREA_AVG", D), ("LIVINGAREA_MODE", D), ("LIVINGAREA_MEDI", D),
)

BUREAU = _schema(
    ("SK_ID_CURR", L), ("SK_ID_BUREAU", L), ("CREDIT_ACTIVE", S), ("CREDIT_CURRENCY", S),
    ("DAYS_CREDIT", I), ("CREDIT_DAY_OVERDUE", I), ("DAYS_CREDIT_ENDDATE", D),
    ("AMT_CREDIT_SUM", D), ("AMT_CREDIT_SUM_DEBT", D), ("CREDIT_TYPE", S),
)

PREVIOUS_APPLICATION = _schema(
    ("SK_ID_CURR", L), ("SK_ID_PREV", L), ("NAME_CONTRACT_TYPE", S), ("NAME_CONTRACT_STATUS", S),
    ("AMT_APPLICATION", D), ("AMT_CREDIT", D), ("DAYS_DECISION", I), ("DAYS_TERMINATION", D),
    ("CNT_PAYMENT", D), ("NAME_YIELD_GROUP", S),
)

POS_CASH_BALANCE = _schema(
    ("SK_ID_CURR", L), ("SK_ID_PREV", L), ("MONTHS_BALANCE", I), ("CNT_INSTALMENT", D),
    ("CNT_INSTALMENT_FUTURE", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", I), ("SK_DPD_DEF", I),
)

CREDIT_CARD_BALANCE = _schema(
    ("SK_ID_CURR", L), ("SK_ID_PREV", L), ("MONTHS_BALANCE", I), ("AMT_BALANCE", D),
    ("AMT_CREDIT_LIMIT_ACTUAL", D), ("AMT_DRAWINGS_CURRENT", D), ("SK_DPD", I), ("SK_DPD_DEF", I),
    ("NAME_CONTRACT_STATUS", S),
)

ATTRIBUTE_CATALOG = _schema(("ATTRIBUTE", S), ("DATA_TYPE", S), ("CLEAN_ATTRIBUTE", S))

SCHEMAS: dict[str, T.StructType] = {
    "applications": APPLICATIONS,
    "bureau": BUREAU,
    "previous_application": PREVIOUS_APPLICATION,
    "pos_cash_balance": POS_CASH_BALANCE,
    "credit_card_balance": CREDIT_CARD_BALANCE,
    "attribute_catalog": ATTRIBUTE_CATALOG,
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column; other columns are untouched."""
    exprs: list[Column] = []
    changed = False
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
            changed = True
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs) if changed else df


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one table of the loan model with its explicit schema.

    ``fmt`` is ``parquet`` or ``csv`` (header row, ``NA`` and empty fields as null,
    gzip detected from the file name by Spark). ``schema`` overrides the built-in
    one, for tables this library does not know.
    """
    schema = schema or SCHEMAS[name]
    path = table_path(data_dir, name, "csv" if fmt == "csv" else fmt)
    return read_path(spark, path, schema, fmt)


def read_path(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        df = reader.parquet(path)
    elif fmt == "csv":
        df = reader.option("header", True).option("nullValue", "NA").option("mode", "FAILFAST").csv(path)
    else:
        df = reader.format(fmt).load(path)
    return nan_to_null(df)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Write a stage's output to ``path``, which must not exist yet.

    Parquet is the default. ``fmt='csv'`` writes gzip-compressed CSV with a header,
    the form the raw extracts arrive in.
    """
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).option("compression", "gzip").csv(path)
    else:
        w.format(fmt).save(path)
