"""Keep the monthly KPI table current as order lines arrive, late ones included.

Each micro-batch of arriving lines:

1. is appended to a history partitioned by month, as its distinct orders and as one row per
   user with a bit for each active day (repeats are harmless: every KPI is a distinct count);
2. lowers the users' recorded first months where it holds an earlier one, and moves those
   users' registrations by deltas (+1 in the new month, -1 in the old one);
3. marks the months it touches, the month before each (whose next-month retention may
   change) and the months that gained or lost a registration;
4. recomputes the other per-month base counts of only those months, reading only their
   partitions of the history (plus the following month, for retention);
5. writes the merged base and the KPI table derived from it as new versions.

Progress is the stream's checkpoint; a batch replayed after a stop recomputes the same
months from the same history and finds its versions already written, so the final table
equals the batch report over all lines however often the job was stopped.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizmetrics.functions.periods import period_start
from bizmetrics.operators.users import kpi_base_from_months, kpi_from_base
from bizmetrics.streaming.orders import (
    read_latest_version,
    read_version_before,
    start_query,
    write_version,
)

ORDERS = "order_id long, period date"
USER_DAYS = "user_id long, days int, batch_id long, period date"
FIRST_MONTHS = "user_id long, old date, period date, batch_id long"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _shift(month: dt.date, n: int) -> dt.date:
    m = month.month - 1 + n
    return dt.date(month.year + m // 12, m % 12 + 1, 1)


def _registration_moves(spark: SparkSession, users_path: str, first_path: str, batch_id: int) -> dict[dt.date, int]:
    """By how many registrations each month changes with the users of batch ``batch_id``.

    Users whose first month the batch lowers are appended to the table of first months, with
    the month before. A replayed batch is compared with earlier batches only, so it appends
    the same rows again, and each user counts once.
    """
    none, own = F.lit(None).cast("date"), F.col("batch_id") == batch_id
    users = spark.read.schema(USER_DAYS).parquet(users_path).where(own)
    seen = users.select("user_id", none.alias("old"), F.col("period").alias("new"))
    known = _read(spark, first_path, FIRST_MONTHS)
    if known is not None:
        seen = seen.union(known.where(~own).select("user_id", "period", none))
    firsts = seen.groupBy("user_id").agg(F.min("old").alias("old"), F.min("new").alias("period"))
    moves = firsts.where(F.col("period").isNotNull() & (F.col("old").isNull() | (F.col("period") < F.col("old"))))
    moves.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(first_path)
    moved = spark.read.schema(FIRST_MONTHS).parquet(first_path).where(own)
    changes: Counter = Counter()
    for old, new, count in moved.groupBy("old", "period").agg(F.count_distinct("user_id")).collect():
        changes[new] += count
        if old is not None:
            changes[old] -= count
    return dict(changes)


def refresh_batch(spark: SparkSession, batch: DataFrame, store: str, batch_id: int) -> None:
    """Apply one batch of arrived order lines to the KPI store at ``store``."""
    users_path, orders_path, first_path = f"{store}/user_months", f"{store}/orders", f"{store}/first_months"
    base_root, kpi_root = f"{store}/base", f"{store}/kpi"
    lines = batch.select(period_start("order_date", "month").alias("period"), "order_date", "user_id", "order_id")
    touched = [r["period"] for r in lines.select("period").distinct().collect()]
    if not touched:
        return
    lines.select("period", "order_id").distinct().write.mode("append").partitionBy("period").parquet(orders_path)
    day = F.expr("shiftleft(1, day(order_date) - 1)")
    users = lines.where(F.col("user_id").isNotNull()).groupBy("user_id", "period").agg(F.bit_or(day).alias("days"))
    users = users.withColumn("batch_id", F.lit(batch_id))
    users.write.mode("append").partitionBy("batch_id", "period").parquet(users_path)
    changes = _registration_moves(spark, users_path, first_path, batch_id)

    affected = sorted(set(touched) | {_shift(m, -1) for m in touched} | set(changes))
    wanted = sorted(set(affected) | {_shift(m, 1) for m in affected})
    previous = read_version_before(spark, base_root, batch_id)
    before = {} if previous is None else {r["period"]: r["new_users"] for r in previous.collect()}
    regs = spark.createDataFrame(
        [(m, before.get(m, 0) + changes.get(m, 0)) for m in affected], "period date, new_users long"
    )
    orders = spark.read.schema(ORDERS).parquet(orders_path).where(F.col("period").isin(affected))
    # Dealt by user alone, which serves both the union of the days and the order of the months.
    months = spark.read.schema(USER_DAYS).parquet(users_path).where(F.col("period").isin(wanted)).repartition("user_id")
    fresh = kpi_base_from_months(
        months.groupBy("user_id", "period").agg(F.bit_count(F.bit_or("days")).alias("days")),
        orders.groupBy("period").agg(F.count_distinct("order_id").alias("orders")),
        regs,
    )
    base = fresh if previous is None else previous.where(~F.col("period").isin(affected)).unionByName(fresh)
    write_version(base, base_root, batch_id)
    write_version(kpi_from_base(read_latest_version(spark, base_root)), kpi_root, batch_id)


def start_kpi_refresh(
    stream: DataFrame,
    store: str,
    checkpoint: str,
    trigger: str = "availableNow",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run :func:`refresh_batch` on every micro-batch of ``stream``."""
    spark = stream.sparkSession

    def refresh(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(spark, batch, store, batch_id)

    writer = stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return start_query(writer, trigger, processing_time)


def current_kpis(spark: SparkSession, store: str) -> DataFrame:
    """The newest KPI table in ``store``."""
    return read_latest_version(spark, f"{store}/kpi")
