"""Long-running streaming jobs over a folder where order-line files arrive.

Each launcher starts one Structured Streaming query that checks ``source_dir`` for new
Parquet files every ``every`` and keeps its progress in ``checkpoint``; restarting a
launcher with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from bizmetrics.sources import tables as tb
from bizmetrics.streaming import kpi_refresh, orders


def run_order_load(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, every: str = "1 minute"
) -> StreamingQuery:
    """Append every distinct arriving order line to ``target`` exactly once."""
    stream = orders.read_order_stream(spark, source_dir)
    return orders.start_order_load(stream, target, checkpoint, "processingTime", every)


def run_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    data_dir: str,
    target: str,
    checkpoint: str,
    every: str = "1 minute",
) -> StreamingQuery:
    """Write each closed day's revenue to ``target``; prices come from ``data_dir``."""
    stream = orders.read_order_stream(spark, source_dir)
    return orders.start_daily_revenue(
        stream, tb.meals(spark, data_dir), target, checkpoint, "processingTime", every
    )


def run_monthly_active_users(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, every: str = "1 minute"
) -> StreamingQuery:
    """Keep the monthly active users table at ``target`` current."""
    stream = orders.read_order_stream(spark, source_dir)
    return orders.start_monthly_active_users(stream, target, checkpoint, "processingTime", every)


def run_kpi_refresh(
    spark: SparkSession, source_dir: str, store: str, checkpoint: str, every: str = "5 minutes"
) -> StreamingQuery:
    """Keep the monthly KPI table in ``store`` current, reprocessing touched months only."""
    stream = orders.read_order_stream(spark, source_dir)
    return kpi_refresh.start_kpi_refresh(stream, store, checkpoint, "processingTime", every)
