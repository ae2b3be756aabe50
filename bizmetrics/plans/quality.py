"""Data-quality and catalogue-maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizmetrics.operators import quality as qa
from bizmetrics.plans.output import persist
from bizmetrics.sources import tables as tb


def order_lines_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns order lines with redelivered whole-row repeats removed."""
    return persist(spark, qa.distinct_rows(tb.order_lines(spark, data_dir)), "order_lines_clean")


def unknown_meal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that cannot be priced because their meal is unknown."""
    return qa.unknown_meal_lines(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir))


def stock_date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock purchases not dated on the first of a month."""
    return qa.stock_date_anomalies(tb.stock(spark, data_dir))


def late_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that arrived more than a week after they were placed."""
    return qa.late_lines(tb.order_lines(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns counts of known defects in order lines and stock."""
    out = qa.quality_report(
        tb.order_lines(spark, data_dir), tb.stock(spark, data_dir), tb.meals(spark, data_dir)
    )
    return persist(spark, out, "data_quality_report")


def meals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the catalogue after merging its change feed."""
    out = qa.merge_meal_updates(tb.meals(spark, data_dir), tb.meal_updates(spark, data_dir))
    return persist(spark, out, "meals_upsert")
