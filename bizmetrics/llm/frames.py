"""Small DataFrame helpers shared by the operators on documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.plans.output import persist

#: Words are separated by these six characters and nothing else.
SPACE = r"[ \t\n\x0B\f\r]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), body).getItem(0)


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, to compute it once."""
    return persist(df.sparkSession, df, name)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Let jobs that run inside send at most ``rows`` rows at a time to Python, then restore the setting.

    Python workers keep the memory of their largest batch, and texts are long.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def spread_join(large: DataFrame, small: DataFrame, key: str, parts: int = 16) -> DataFrame:
    """Left join on ``key`` (nulls match) that deals each key of ``large`` over ``parts`` tasks.

    ``small`` must hold each key once. Its rows are repeated ``parts`` times, so a key that
    holds a third of ``large`` is still joined by several tasks.
    """
    left = large.withColumn("_part", F.pmod(F.xxhash64(*large.columns), F.lit(parts)))
    right = small.withColumnRenamed(key, "_key").withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    )
    match = left[key].eqNullSafe(right["_key"]) & (left["_part"] == right["_copy"])
    return left.join(right, match, "left").drop("_part", "_key", "_copy")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def thinned(rows: DataFrame, key: str, wanted: int) -> DataFrame:
    """About ``wanted`` of ``rows``, those with the lowest hashes of ``key``; all if there are fewer.

    A bounded sample is drawn from these, so that no task sends a sample of its own.
    """
    share = min(1.0, wanted / max(1, rows.count()))
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int(share * (1 << 40)) + 1)
