"""Unit economics: average revenue per user (overall, per period, per segment) and
orders per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.functions.numeric import MONEY, integral_divide, ratio, to_units
from bizmetrics.functions.periods import months_between_periods, period_start
from bizmetrics.operators.relations import registration_dates, sales_by, user_revenue
from bizmetrics.operators.users import current_segments


def mean_revenue() -> Column:
    """Aggregate: mean of ``revenue`` to the cent, half away from zero."""
    return ratio(F.sum("revenue"), F.count("*"), 2, numerator_scale=2)


def arpu(revenue_per_user: DataFrame) -> DataFrame:
    """One row: ``arpu``, the mean revenue per user."""
    return revenue_per_user.agg(mean_revenue().alias("arpu"))


def period_arpu(
    lines: DataFrame, meals: DataFrame, grain: str = "month", week_start: int = 1
) -> DataFrame:
    """Per period: ``revenue``, distinct paying ``users`` and ``arpu`` = revenue / users."""
    per_user = sales_by(
        lines,
        meals,
        [period_start("order_date", grain, week_start).alias("period"), "user_id"],
        require_user=True,
    )
    return (
        per_user.groupBy("period")
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.count("*").alias("users"))
        .withColumn("arpu", ratio("revenue", "users", 2, numerator_scale=2))
    )


def avg_orders_per_user(orders_per_user: DataFrame) -> DataFrame:
    """One row: ``avg_orders`` (two decimals) and ``avg_orders_int`` (truncated).

    The truncated value is what an integer average returns in engines that divide
    integers without a fractional part.
    """
    total, users = F.sum("orders"), F.count("*")
    return orders_per_user.agg(
        ratio(total, users, 2, result_type="decimal(20,2)").alias("avg_orders"),
        integral_divide(to_units(total, 0), to_units(users, 0)).alias("avg_orders_int"),
    )


def arpu_by_segment(lines: DataFrame, meals: DataFrame, segments: DataFrame) -> DataFrame:
    """Per current segment: ``users`` and ``arpu``; users without one form a null segment."""
    seg = current_segments(segments).select("user_id", "segment")
    return (
        user_revenue(lines, meals)
        .join(seg, "user_id", "left")
        .groupBy("segment")
        .agg(
            F.count("*").alias("users"),
            mean_revenue().alias("arpu"),
        )
    )


def period_order_value(lines: DataFrame, meals: DataFrame, grain: str = "month") -> DataFrame:
    """Per period: ``revenue``, distinct ``orders`` and ``order_value`` = revenue / orders.

    Over priced lines (null users included); the average order value is rounded to cents
    half away from zero.
    """
    per_order = sales_by(
        lines, meals, [period_start("order_date", grain).alias("period"), "order_id"]
    )
    return (
        per_order.groupBy("period")
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.count("*").alias("orders"))
        .withColumn("order_value", ratio("revenue", "orders", 2, numerator_scale=2))
    )


def cohort_revenue(lines: DataFrame, meals: DataFrame) -> DataFrame:
    """Revenue of each monthly registration cohort by months since registration.

    A user's cohort is the month of their first order over all their lines. Output:
    ``cohort, months_since, revenue`` and ``cumulative_revenue`` (running over months
    since registration within the cohort).
    """
    cohorts = registration_dates(lines).select(
        "user_id", period_start("first_order_date", "month").alias("cohort")
    )
    per_user = sales_by(
        lines, meals, ["user_id", period_start("order_date", "month").alias("period")], require_user=True
    )
    per_cohort = (
        per_user.join(cohorts, "user_id")
        .groupBy("cohort", months_between_periods(F.col("period"), F.col("cohort")).alias("months_since"))
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    )
    # A cohort holds one row per month since registration, so this window is small.
    w = Window.partitionBy("cohort").orderBy("months_since").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_cohort.withColumn("cumulative_revenue", F.sum("revenue").over(w).cast(MONEY))
