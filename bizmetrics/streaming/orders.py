"""Structured Streaming jobs over order lines as they arrive.

Order lines land as Parquet files in a folder, roughly in ``received_at`` order. Each job
reads that folder as a stream, keeps its progress in a checkpoint below the session's
checkpoint folder, and can be stopped and restarted at any point without losing or
doubling a line:

* :func:`start_order_load` appends every distinct line to a table once, whatever the order
  in which lines arrive;
* :func:`start_daily_revenue` keeps running daily revenue, writes each day once it is
  closed (a week after it ends, by arrival time) and ignores lines arriving later;
* :func:`start_monthly_active_users` keeps exact monthly active users current, late lines
  included, writing the whole monthly table as a new version after every batch.

Versioned tables (:func:`write_version`, :func:`read_latest_version`) hold one small
table per batch with a ``version`` column; a batch replayed after a failure finds its
version already written and writes nothing.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from bizmetrics.functions.numeric import MONEY
from bizmetrics.functions.periods import period_start
from bizmetrics.operators.relations import sized_dimension
from bizmetrics.sources.tables import ORDER_LINES

ORDER_COLUMNS = [f.name for f in ORDER_LINES.fields]
SEEN_LINES = StructType([*ORDER_LINES.fields, StructField("order_month", StringType())])

USER_MONTHS = "period date, user_id long, order_month string"

#: A day is closed this many days after it ends; later lines for it are dropped.
CLOSE_AFTER_DAYS = 7


def read_order_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Order-line files arriving in ``source_dir`` (any depth) as a stream."""
    reader = spark.readStream.schema(ORDER_LINES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_query(writer, trigger: str, processing_time: str | None) -> StreamingQuery:
    if trigger == "availableNow":
        return writer.trigger(availableNow=True).start()
    if trigger == "processingTime":
        return writer.trigger(processingTime=processing_time or "1 minute").start()
    raise ValueError("trigger must be 'availableNow' or 'processingTime'")


def _month_name(date_col: str) -> Column:
    return F.coalesce(F.date_format(date_col, "yyyy-MM"), F.lit("none"))


def append_new_lines(
    batch: DataFrame, target_path: str, date_col: str = "received_at", month_col: str = "arrival_month"
) -> list[str]:
    """:func:`append_new_rows` for the order lines of ``batch``, whose repeats were received at the same time."""
    return append_new_rows(batch.select(*ORDER_COLUMNS), target_path, date_col, month_col, "received_at")


def append_new_rows(
    rows: DataFrame, target_path: str, date_col: str, month_col: str, range_col: str | None = None
) -> list[str]:
    """Append the distinct ``rows`` that the table at ``target_path`` lacks.

    The table is partitioned by the month of ``date_col``, and repeats of a row carry the
    same date, so only the months of the new rows are read. Of those months, only rows between
    the least and greatest new ``range_col`` (``date_col`` unless given) can be repeated. Rows
    that arrive in its order meet none, and are appended without a join. A batch that was partly
    written before a stop is completed when it comes again. Returns the months of the new rows.
    """
    columns, value = rows.columns, F.col(range_col or date_col)
    # As text, which keeps a time without a zone as it is.
    ends = F.min(value).cast("string").alias("low"), F.max(value).cast("string").alias("high")
    spans = rows.groupBy(_month_name(date_col).alias("month")).agg(*ends).collect()
    months = [r["month"] for r in spans]
    rows = rows.distinct().withColumn(month_col, _month_name(date_col))
    try:
        there = rows.sparkSession.read.parquet(target_path)
    except AnalysisException:
        there = None
    if there is not None:
        low = min((r["low"] for r in spans if r["low"]), default=None)
        high = max((r["high"] for r in spans if r["high"]), default=None)
        kind = rows.schema[range_col or date_col].dataType
        inside = value.isNull() | value.between(F.lit(low).cast(kind), F.lit(high).cast(kind))
        there = there.where(F.col(month_col).cast("string").isin(months) & inside)
        if there.head(1):
            there = there.toDF(*(f"_{c}" for c in there.columns))
            same = [rows[c].eqNullSafe(there[f"_{c}"]) for c in columns]
            rows = rows.join(there, reduce(and_, same), "left_anti")
    rows.write.mode("append").partitionBy(month_col).parquet(target_path)
    return months


def read_loaded_lines(spark: SparkSession, target_path: str) -> DataFrame:
    """The lines that :func:`start_order_load` has appended."""
    return spark.read.schema(ORDER_LINES).parquet(target_path).select(*ORDER_COLUMNS)


def start_order_load(
    stream: DataFrame,
    target_path: str,
    checkpoint: str,
    trigger: str = "availableNow",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each distinct arriving order line, however late, to the table at ``target_path``."""
    writer = stream.writeStream.foreachBatch(lambda batch, _: append_new_lines(batch, target_path)).option(
        "checkpointLocation", checkpoint
    )
    return start_query(writer, trigger, processing_time)


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Append ``df`` as version ``version`` of the table at ``root``, once.

    A version is one small file, which appears whole or not at all.
    """
    spark = df.sparkSession
    try:
        done = spark.read.parquet(root).where(F.col("version") == version).limit(1).count() > 0
    except AnalysisException:
        done = False
    if not done:
        df.withColumn("version", F.lit(version).cast("long")).coalesce(1).write.mode("append").parquet(root)


def read_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the newest version of a table written by :func:`write_version`."""
    t = spark.read.parquet(root)
    latest = t.agg(F.max("version").alias("version"))
    return t.join(F.broadcast(latest), "version").drop("version")


def read_version_before(spark: SparkSession, root: str, version: int) -> DataFrame | None:
    """The rows of the newest version below ``version``, or None when there is none."""
    try:
        t = spark.read.parquet(root).where(F.col("version") < version)
    except AnalysisException:
        return None
    latest = t.agg(F.max("version")).first()[0]
    if latest is None:
        return None
    return t.where(F.col("version") == latest).drop("version")


def _daily_totals(lines: DataFrame, meals: DataFrame) -> DataFrame:
    """Revenue and number of priced lines per order date."""
    dim, _ = sized_dimension(meals.select("meal_id", "meal_price").where(F.col("meal_price").isNotNull()))
    per_meal = lines.groupBy("order_date", "meal_id").agg(F.sum("order_quantity").alias("q"), F.count("*").alias("n"))
    return per_meal.join(dim, "meal_id").groupBy("order_date").agg(
        F.sum(F.col("q") * F.col("meal_price")).cast(MONEY).alias("revenue"), F.sum("n").alias("lines")
    )


def read_closed_days(spark: SparkSession, target_path: str) -> DataFrame:
    """The latest ``revenue`` and ``lines`` of every day that :func:`start_daily_revenue` closed."""
    latest = spark.read.parquet(target_path).groupBy("order_date")
    return latest.agg(F.max_by("revenue", "lines").alias("revenue"), F.max("lines").alias("lines"))


def start_daily_revenue(
    stream: DataFrame,
    meals: DataFrame,
    target_path: str,
    checkpoint: str,
    trigger: str = "availableNow",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Write each day's revenue and line count once the day is closed.

    A line counts when it arrives at most :data:`CLOSE_AFTER_DAYS` calendar days after its
    order date and can be priced; every line, counted or not, advances the arrival clock.
    Days whose end plus a week has passed on that clock are appended to the target.

    The stream itself holds no state. Lines that count are kept once each in a table below
    ``checkpoint``, by order month, and a batch reads only the months that it touches or
    closes. If a file comes out of order with lines that still count for a closed day, the
    day is appended again; :func:`read_closed_days` gives its latest totals. A replayed
    batch finds its lines, clock and days written, and writes nothing.
    """
    spark = stream.sparkSession
    seen_path, clock_path = f"{checkpoint}/counted_lines", f"{checkpoint}/arrival_clock"

    def close_days(batch: DataFrame, batch_id: int) -> None:
        earlier = read_version_before(spark, clock_path, batch_id)
        before = earlier.first()["clock"] if earlier is not None else None
        newest = batch.agg(F.max("received_at")).first()[0]
        clock = max((c for c in (before, newest) if c is not None), default=None)
        on_time = F.datediff(F.col("received_at").cast("date"), F.col("order_date")) <= CLOSE_AFTER_DAYS
        months = append_new_lines(
            batch.where(on_time & F.col("order_quantity").isNotNull()), seen_path, "order_date", "order_month"
        )
        if clock is None:
            return
        # Days that end before these have been closed by the batches up to the last, and up to this one.
        closed_before, closed_now = (c and c.date() - timedelta(days=CLOSE_AFTER_DAYS + 1) for c in (before, clock))
        month, touched = F.col("order_month"), F.col("order_month").isin(months)
        if closed_before is None:
            touched = F.lit(True)
        elif closed_before < closed_now:
            touched = touched | month.between(f"{closed_before:%Y-%m}", f"{closed_now:%Y-%m}")
        lines = spark.read.schema(SEEN_LINES).parquet(seen_path)
        closed = _daily_totals(lines.where(touched & (F.col("order_date") <= F.lit(closed_now))), meals)
        try:
            written = spark.read.parquet(target_path).select("order_date", "lines")
            closed = closed.join(written, ["order_date", "lines"], "left_anti")
        except AnalysisException:
            pass
        closed.select("order_date", "revenue", "lines").write.mode("append").parquet(target_path)
        # The clock comes last: a batch that stops before closes its days when it comes again.
        write_version(spark.createDataFrame([(clock,)], "clock timestamp_ntz"), clock_path, batch_id)

    writer = stream.writeStream.foreachBatch(close_days).option("checkpointLocation", checkpoint)
    return start_query(writer, trigger, processing_time)


def start_monthly_active_users(
    stream: DataFrame,
    target_root: str,
    checkpoint: str,
    trigger: str = "availableNow",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep exact monthly active users current; no line is too late to count.

    The stream itself holds no state. Distinct (month, user) pairs are kept in a table below
    ``checkpoint``, by month. Each batch adds its new pairs, counts the months that it touches
    again and writes the monthly counts, one row per month, as a new version of ``target_root``.
    A replayed batch finds its pairs and its version written.
    """
    spark = stream.sparkSession
    seen_path = f"{checkpoint}/user_months"

    def count_users(batch: DataFrame, batch_id: int) -> None:
        active = batch.where(F.col("user_id").isNotNull())
        pairs = active.select(period_start("order_date", "month").alias("period"), "user_id")
        months = append_new_rows(pairs, seen_path, "period", "order_month")
        seen = spark.read.schema(USER_MONTHS).parquet(seen_path).where(F.col("order_month").isin(months))
        counts = seen.groupBy("period").agg(F.count("*").alias("active_users"))
        previous = read_version_before(spark, target_root, batch_id)
        if previous is not None:
            counts = counts.unionByName(previous.where(~_month_name("period").isin(months)))
        write_version(counts, target_root, batch_id)

    writer = stream.writeStream.foreachBatch(count_users).option("checkpointLocation", checkpoint)
    return start_query(writer, trigger, processing_time)
