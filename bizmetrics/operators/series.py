"""Operators over a time series: one row per period, ordered by period.

The windows here have no partition key: a series holds one row per period (a few hundred
months or a few thousand days), so the whole series fits one task by construction. Never
apply them to per-user rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.functions.numeric import ratio


def with_previous(
    series: DataFrame,
    value: str,
    order_by: str = "period",
    default: int | None = 0,
    name: str = "previous",
) -> DataFrame:
    """Add the previous row's ``value`` (the latest earlier period present).

    The first row gets ``default``. Ordering by the value column instead of the period
    reproduces reports that sorted by the metric; the period then breaks ties.
    """
    order = [order_by] if order_by == "period" else [order_by, "period"]
    w = Window.orderBy(*order)
    prev = F.lag(value, 1).over(w)
    if default is not None:
        prev = F.coalesce(prev, F.lit(default))
    return series.withColumn(name, prev.cast("long"))


def with_delta(series: DataFrame, value: str, order_by: str = "period") -> DataFrame:
    """Add ``delta = value - previous``, where the first row's previous value is 0."""
    w = Window.orderBy(order_by)
    prev = F.coalesce(F.lag(value, 1).over(w), F.lit(0))
    return series.withColumn("delta", (F.col(value) - prev).cast("long"))


def with_growth(
    series: DataFrame,
    value: str,
    first: int = 1,
    order_by: str = "period",
    digits: int = 2,
) -> DataFrame:
    """Add ``previous`` and ``growth = (value - previous) / previous`` rounded to ``digits``.

    Growth is a fraction (0.05 is five percent). The first row's previous value is
    ``first``; a previous value of 0 gives a null growth.
    """
    out = with_previous(series, value, order_by, default=first)
    return out.withColumn(
        "growth",
        ratio(F.col(value) - F.col("previous"), F.col("previous"), digits, result_type=f"decimal(20,{digits})"),
    )


def growth_alerts(
    series: DataFrame,
    value: str,
    yellow: float = -0.02,
    red: float = -0.05,
) -> DataFrame:
    """Flag falling periods: ``red`` when growth is at or below ``red``, else ``yellow``.

    Output adds ``growth`` (as in :func:`with_growth`), ``declined`` (value below the
    previous value) and ``flag`` (``red``, ``yellow`` or ``none``).
    """
    g = with_growth(series, value)
    flag = (
        F.when(F.col("growth") <= F.lit(Decimal(str(red))), "red")
        .when(F.col("growth") <= F.lit(Decimal(str(yellow))), "yellow")
        .otherwise("none")
    )
    return g.withColumn("declined", F.col(value) < F.col("previous")).withColumn("flag", flag)
