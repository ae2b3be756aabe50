"""Runnable jobs: each reads the business tables from a folder and returns its result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet file per table
(``order_lines.parquet``, ``meals.parquet`` ...). Jobs whose purpose is to maintain a
table write it below the session's checkpoint folder and return what they wrote.
``result_sql(name)`` gives an independent SQL statement of a job's result, written for
DuckDB over the same tables, used to test the job.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL text stored beside the jobs as ``sql/<name>.sql``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
