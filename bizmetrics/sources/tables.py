"""Typed access to the business tables stored as Parquet.

The tables are ``meals`` (the catalogue), ``meal_updates`` (its change feed),
``order_lines`` (one line of one order, the big fact), ``stock`` (purchases of meals),
``user_segments`` (segment history) and ``landing_lines`` (raw CSV lines as delivered).
Each is read with its declared schema, so a file with drifted types fails loudly
instead of silently changing the meaning of a metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEALS = T.StructType(
    [
        T.StructField("meal_id", T.LongType()),
        T.StructField("eatery", T.StringType()),
        T.StructField("meal_price", T.DecimalType(12, 2)),
        T.StructField("meal_cost", T.DecimalType(12, 2)),
    ]
)

MEAL_UPDATES = T.StructType(
    MEALS.fields
    + [
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("meal_id", T.LongType()),
        T.StructField("order_quantity", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

STOCK = T.StructType(
    [
        T.StructField("stocking_date", T.DateType()),
        T.StructField("meal_id", T.LongType()),
        T.StructField("stocked_quantity", T.IntegerType()),
    ]
)

USER_SEGMENTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

LANDING_LINES = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "meals": MEALS,
    "meal_updates": MEAL_UPDATES,
    "order_lines": ORDER_LINES,
    "stock": STOCK,
    "user_segments": USER_SEGMENTS,
    "landing_lines": LANDING_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one business table from ``data_dir/<name>.parquet`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def meals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meals")


def stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock")


def meal_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meal_updates")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_segments")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")
