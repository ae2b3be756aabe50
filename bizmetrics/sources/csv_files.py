"""Read the business tables straight from headerless CSV files.

Catalogue files quote restaurant names with single quotes (a doubled quote inside is an
apostrophe); all files are comma-separated with ``yyyy-MM-dd`` dates and no header. The
schemas are given, never inferred. ``mode`` is Spark's CSV mode: ``FAILFAST`` stops at the
first malformed line, ``PERMISSIVE`` keeps it with nulls and its text in ``_corrupt``.
For quarantining bad lines with a reason, load through :mod:`bizmetrics.sources.landing`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bizmetrics.sources.tables import MEALS, STOCK

ORDER_LINES_CSV = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("meal_id", T.LongType()),
        T.StructField("order_quantity", T.IntegerType()),
    ]
)


def _read(spark: SparkSession, path: str, schema: T.StructType, mode: str) -> DataFrame:
    if mode == "PERMISSIVE":
        schema = T.StructType(schema.fields + [T.StructField("_corrupt", T.StringType())])
    reader = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("quote", "'")
        .option("escape", "'")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", mode)
    )
    if mode == "PERMISSIVE":
        reader = reader.option("columnNameOfCorruptRecord", "_corrupt")
    return reader.csv(path)


def read_meals(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """The catalogue: ``meal_id,'eatery',meal_price,meal_cost``."""
    return _read(spark, path, MEALS, mode)


def read_order_lines(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Order lines: ``order_date,user_id,order_id,meal_id,order_quantity``."""
    return _read(spark, path, ORDER_LINES_CSV, mode)


def read_stock(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Stock purchases: ``stocking_date,meal_id,stocked_quantity``."""
    return _read(spark, path, STOCK, mode)
