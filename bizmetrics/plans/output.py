"""Where jobs that maintain a table write it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizmetrics.session import new_output_path, write_table


def persist(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table below the checkpoint folder and read it back.

    Reading the written table back cuts the lineage, so what callers see is exactly what
    was stored, and a lost executor never recomputes the job.
    """
    path = new_output_path(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)
