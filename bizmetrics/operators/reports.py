"""Executive reports: labelled dates, top users, ranked and pivoted tables.

Ranks follow the competition rule: 1 plus the number of rows in the same period with a
strictly larger measure, so ties share a rank and leave a gap.
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.functions.labels import date_label
from bizmetrics.functions.periods import in_months, in_range, period_start
from bizmetrics.operators.relations import MAX_BROADCAST_BYTES, cost_by, sales_by, sized_dimension


def date_report(lines: DataFrame, styles: Sequence[str]) -> DataFrame:
    """Every order line's date with one ``<style>_label`` column per style."""
    return lines.select(
        "order_date", *[date_label("order_date", s).alias(f"{s}_label") for s in styles]
    )


def top_users(
    lines: DataFrame,
    n: int = 3,
    months: Sequence[int] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """The ``n`` users with the most distinct orders, with their rank.

    Keeps at most ``n`` users by orders descending, then ``user_id`` ascending; a tie
    crossing the cut is decided by ``user_id``. ``months`` keeps order dates in those
    months of any year; ``start``/``end`` keep a half-open date range.
    """
    kept = lines.where(F.col("user_id").isNotNull() & in_range("order_date", start, end))
    if months is not None:
        kept = kept.where(in_months("order_date", list(months)))
    counts = kept.groupBy("user_id").agg(F.count_distinct("order_id").alias("orders"))
    # A global top-n: each task keeps its own n best before one task merges them.
    top = counts.orderBy(F.desc("orders"), F.asc("user_id")).limit(n)
    # Everyone with more orders than a kept user is kept too, so ranking the at most n
    # survivors gives the rank among all users.
    rank = F.rank().over(Window.orderBy(F.desc("orders")))
    return top.select("user_id", "orders", rank.cast("long").alias("rank"))


def top_users_per_period(lines: DataFrame, n: int = 3, grain: str = "month") -> DataFrame:
    """For every period, the ``n`` users with the most distinct orders and their rank."""
    counts = (
        lines.where(F.col("user_id").isNotNull())
        .groupBy(period_start("order_date", grain).alias("period"), "user_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    order = Window.partitionBy("period").orderBy(F.desc("orders"), F.asc("user_id"))
    # Filtering on row_number lets Spark keep only n rows per period in every task
    # before the shuffle, so a period never gathers all of its users in one task.
    top = counts.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n)
    rank = F.rank().over(Window.partitionBy("period").orderBy(F.desc("orders")))
    return top.select("period", "user_id", "orders", rank.cast("long").alias("rank"))


def competition_rank(df: DataFrame, partition: Sequence[str], measure: str) -> DataFrame:
    """Add ``rank`` = 1 + rows in the same partition with a strictly larger ``measure``.

    Counts rows per distinct measure value first; the window then sorts distinct values
    only. For a count measure over N items a partition holds at most sqrt(2N) distinct
    values, however many rows share a partition.
    """
    values = df.groupBy(*partition, measure).agg(F.count("*").alias("_k"))
    w = Window.partitionBy(*partition).orderBy(F.desc(measure)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = values.withColumn(
        "rank", (F.coalesce(F.sum("_k").over(w), F.lit(0)) + 1).cast("long")
    ).drop("_k")
    # Many rows may share one measure value (every restaurant with one user), so the
    # ranks are broadcast when their size is proven small.
    return df.join(ranked, [*partition, measure])


def eatery_user_rank(
    lines: DataFrame, meals: DataFrame, grain: str = "quarter", max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Distinct users and competition rank of every restaurant in every period."""
    dim, small = sized_dimension(meals.select("meal_id", "eatery"), max_broadcast_bytes)
    known = lines.where(F.col("user_id").isNotNull() & F.col("meal_id").isNotNull())
    bought = known.select("meal_id", "user_id", period_start("order_date", grain).alias("period"))
    if not small:
        # A large catalogue is joined with one row per meal, user and period.
        bought = bought.distinct()
    users = bought.join(dim, "meal_id").groupBy("eatery", "period").agg(F.count_distinct("user_id").alias("users"))
    return competition_rank(users, ["period"], "users").select("eatery", "period", "users", "rank")


def period_column(day: dt.date | str) -> str:
    """Pivot column name of a period start: ``p_YYYY_MM_DD``."""
    text = day.isoformat() if isinstance(day, dt.date) else str(day)
    return "p_" + text.replace("-", "_")


def _pivot(df: DataFrame, key: str, periods: Sequence[str], value, agg) -> DataFrame:
    days = [dt.date.fromisoformat(p) for p in periods]
    out = df.groupBy(key).pivot("period", days).agg(agg(value))
    return out.select(key, *[F.col(f"`{d}`").alias(period_column(d)) for d in days])


def revenue_pivot(
    lines: DataFrame, meals: DataFrame, periods: Sequence[str], grain: str = "month"
) -> DataFrame:
    """Revenue per user with one column per listed period start; null where none."""
    start = min(periods)
    end = _period_end(max(periods), grain)
    kept = lines.where(in_range("order_date", start, end))
    per = sales_by(
        kept, meals, ["user_id", period_start("order_date", grain).alias("period")], require_user=True
    )
    per = per.where(F.col("period").isin([dt.date.fromisoformat(p) for p in periods]))
    return _pivot(per, "user_id", periods, "revenue", F.first)


def cost_pivot(
    stock: DataFrame, meals: DataFrame, periods: Sequence[str], grain: str = "month"
) -> DataFrame:
    """Stock cost per restaurant with one column per listed period start."""
    start = min(periods)
    end = _period_end(max(periods), grain)
    kept = stock.where(in_range("stocking_date", start, end))
    per = cost_by(kept, meals, [period_start("stocking_date", grain).alias("period")], ["eatery"])
    per = per.where(F.col("period").isin([dt.date.fromisoformat(p) for p in periods]))
    return _pivot(per, "eatery", periods, "cost", F.first)


def rank_pivot(
    lines: DataFrame, meals: DataFrame, periods: Sequence[str], grain: str = "quarter"
) -> DataFrame:
    """Each restaurant's rank per listed period; every restaurant with lines is a row."""
    ranks = eatery_user_rank(lines, meals, grain)
    return _pivot(ranks, "eatery", periods, "rank", F.first)


def _period_end(start: str, grain: str) -> str:
    months = {"month": 1, "quarter": 3, "year": 12}[grain]
    d = dt.date.fromisoformat(start)
    m = d.month - 1 + months
    return dt.date(d.year + m // 12, m % 12 + 1, 1).isoformat()
