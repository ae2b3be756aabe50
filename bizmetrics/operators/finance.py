"""Revenue, cost and profit.

Revenue is what users paid for priced order lines; cost is what the business paid for the
stock it bought (not the cost of what it sold). Profit subtracts the two after each side
has been aggregated on its own, because joining the raw facts would multiply rows.
Restaurant names are compared exactly, and a missing name is a group of its own.

``start`` and ``end`` keep a half-open range of order and stocking dates; either may be left
out. ``months`` keeps those months of every year.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.functions.numeric import MONEY, ratio
from bizmetrics.functions.periods import in_months, in_range, period_start
from bizmetrics.operators.relations import (
    cost_by,
    costed_stock,
    priced_lines,
    sales_by,
    sized_dimension,
)


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` treating null as an ordinary key value; keys appear once."""
    lt, rt = left.alias("_l"), right.alias("_r")
    cond = reduce(
        lambda a, b: a & b, [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    )
    rest_l = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    rest_r = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    return lt.join(rt, cond, how).select(*key_cols, *rest_l, *rest_r)


def total_cost(
    stock: DataFrame, meals: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """One row: ``cost``, the cost of all stock bought; null when nothing is costed."""
    kept = stock.where(in_range("stocking_date", start, end))
    return costed_stock(kept, meals).agg(F.sum("cost").cast(MONEY).alias("cost"))


def user_bill(lines: DataFrame, meals: DataFrame, user_id: int) -> DataFrame:
    """One row: ``revenue`` paid by one user over all time; null if nothing is priced."""
    mine = lines.where(F.col("user_id") == F.lit(user_id))
    return priced_lines(mine, meals).agg(F.sum("revenue").cast(MONEY).alias("revenue"))


def revenue_by_period(
    lines: DataFrame,
    meals: DataFrame,
    grain: str = "week",
    months: Sequence[int] | None = None,
    week_start: int = 1,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Revenue per period, optionally keeping only order dates in ``months`` of any year.

    The filters apply to the order date before truncation, so a week that starts in
    an earlier month is labelled with that earlier day but holds only the kept days.
    """
    kept = lines.where(in_range("order_date", start, end))
    if months is not None:
        kept = kept.where(in_months("order_date", list(months)))
    return sales_by(
        kept, meals, [period_start("order_date", grain, week_start).alias("period")]
    ).select("period", "revenue")


def top_meals_by_cost(
    stock: DataFrame,
    meals: DataFrame,
    n: int = 5,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """The ``n`` meals with the highest stock cost; ties go to the smaller ``meal_id``."""
    return (
        cost_by(stock.where(in_range("stocking_date", start, end)), meals, ["meal_id"])
        .orderBy(F.desc("cost"), F.asc("meal_id"))
        .limit(n)
    )


def avg_period_cost(
    stock: DataFrame,
    meals: DataFrame,
    months: Sequence[int] = (1, 2, 3, 4, 5, 6, 7, 8),
    grain: str = "month",
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """One row: ``avg_cost``, the mean of per-period stock cost over kept periods.

    A period is kept when its month of the year is in ``months``; the mean is rounded to
    cents, half away from zero, and is null when no period is kept.
    """
    kept = stock.where(in_range("stocking_date", start, end))
    totals = cost_by(
        kept, meals, [period_start("stocking_date", grain).alias("period")]
    ).where(in_months("period", list(months)))
    return totals.agg(
        ratio(F.sum("cost"), F.count("*"), 2, numerator_scale=2).alias("avg_cost")
    )


def revenue_and_cost(
    lines: DataFrame,
    stock: DataFrame,
    meals: DataFrame,
    by_eatery: bool = False,
    grain: str | None = None,
    how: str = "inner",
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Revenue and cost side by side per eatery and/or period; ``how`` picks the join.

    With ``how="full"`` a key present on one side only gets 0 on the other.
    """
    keys: list[str] = []
    line_keys, stock_keys = [], []
    if grain is not None:
        keys.append("period")
        line_keys.append(period_start("order_date", grain).alias("period"))
        stock_keys.append(period_start("stocking_date", grain).alias("period"))
    meal_keys = ["eatery"] if by_eatery else []
    keys = meal_keys + keys
    revenue = sales_by(lines.where(in_range("order_date", start, end)), meals, line_keys, meal_keys=meal_keys)
    cost = cost_by(stock.where(in_range("stocking_date", start, end)), meals, stock_keys, meal_keys=meal_keys)
    joined = join_on(revenue, cost, keys, how)
    if how != "inner":
        joined = joined.withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY))
        joined = joined.withColumn("cost", F.coalesce("cost", F.lit(0)).cast(MONEY))
    return joined.withColumn("profit", (F.col("revenue") - F.col("cost")).cast(MONEY))


def profit(
    lines: DataFrame,
    stock: DataFrame,
    meals: DataFrame,
    by: str = "eatery",
    grain: str = "month",
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Revenue minus stock cost per restaurant (``by="eatery"``) or per ``grain`` period.

    Only keys present on both sides are returned, highest profit first for restaurants and
    in period order for periods.
    """
    if by == "eatery":
        out = revenue_and_cost(lines, stock, meals, by_eatery=True, start=start, end=end)
        return out.select("eatery", "profit").orderBy(F.desc("profit"), F.asc_nulls_first("eatery"))
    if by == "period":
        out = revenue_and_cost(lines, stock, meals, grain=grain, start=start, end=end)
        return out.select("period", "profit").orderBy("period")
    raise ValueError("by must be 'eatery' or 'period'")


def finance_summary(
    lines: DataFrame,
    stock: DataFrame,
    meals: DataFrame,
    grain: str = "month",
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Revenue, cost, profit and margin per period with sales or purchases.

    ``margin = profit / revenue`` to four decimals, null when revenue is 0.
    """
    out = revenue_and_cost(lines, stock, meals, grain=grain, how="full", start=start, end=end)
    return out.select(
        "period",
        "revenue",
        "cost",
        "profit",
        ratio("profit", "revenue", 4, numerator_scale=2).alias("margin"),
    ).orderBy("period")


def eatery_period_pnl(
    lines: DataFrame,
    stock: DataFrame,
    meals: DataFrame,
    grain: str = "month",
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Revenue, cost and profit per (eatery, period) present on either side."""
    out = revenue_and_cost(lines, stock, meals, by_eatery=True, grain=grain, how="full", start=start, end=end)
    return out.select("eatery", "period", "revenue", "cost", "profit")


def top_meals_by_revenue(
    lines: DataFrame,
    meals: DataFrame,
    n: int = 5,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """The ``n`` meals with the most revenue, with units and eatery; ties to smaller id."""
    kept = lines.where(in_range("order_date", start, end))
    top = (
        sales_by(kept, meals, ["meal_id"], with_units=True)
        .orderBy(F.desc("revenue"), F.asc("meal_id"))
        .limit(n)
    )
    # ``top`` has at most n rows, so attaching the eatery is a join against n rows.
    return top.join(meals.select("meal_id", "eatery"), "meal_id").select(
        "meal_id", "eatery", "units", "revenue"
    )


def meal_period_sales(lines: DataFrame, meals: DataFrame, grain: str = "month") -> DataFrame:
    """Units, revenue and distinct users of each meal per period, over priced lines."""
    per_user = (
        lines.where(F.col("order_quantity").isNotNull() & F.col("meal_id").isNotNull())
        .groupBy("meal_id", period_start("order_date", grain).alias("period"), "user_id")
        .agg(F.sum("order_quantity").alias("q"))
    )
    dim, _ = sized_dimension(meals.select("meal_id", "meal_price"))
    return (
        per_user.join(dim, "meal_id")
        .groupBy("meal_id", "period")
        .agg(
            F.sum("q").cast("long").alias("units"),
            F.sum(F.col("q") * F.col("meal_price")).cast(MONEY).alias("revenue"),
            F.count("user_id").alias("users"),
        )
    )


def sold_margin(lines: DataFrame, meals: DataFrame, grain: str = "month") -> DataFrame:
    """Units, revenue, cost of the units sold, and margin of each meal per period.

    Cost and margin are null for a meal without a unit cost. Lines are added up before the
    catalogue is joined, so a popular meal is one row per period there.
    """
    sold = (
        lines.where(F.col("order_quantity").isNotNull() & F.col("meal_id").isNotNull())
        .groupBy("meal_id", period_start("order_date", grain).alias("period"))
        .agg(F.sum("order_quantity").alias("units"))
    )
    revenue, cost = F.col("units") * F.col("meal_price"), F.col("units") * F.col("meal_cost")
    return sold.join(meals.select("meal_id", "meal_price", "meal_cost"), "meal_id").select(
        "meal_id",
        "period",
        "units",
        revenue.cast(MONEY).alias("revenue"),
        cost.cast(MONEY).alias("sold_cost"),
        (revenue - cost).cast(MONEY).alias("margin"),
    )


def daily_sales(lines: DataFrame, meals: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per order date over priced lines."""
    per_order = sales_by(lines, meals, ["order_date", "order_id"], with_units=True)
    return per_order.groupBy("order_date").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("units").cast("long").alias("units"),
        F.count("order_id").alias("orders"),
    )


def oversold_meals(
    lines: DataFrame, stock: DataFrame, meals: DataFrame, grain: str = "month"
) -> DataFrame:
    """Meal-periods where units ordered exceed units bought, with the shortfall."""
    known, _ = sized_dimension(meals.select("meal_id"))
    ordered = (
        lines.where(F.col("order_quantity").isNotNull())
        .groupBy("meal_id", period_start("order_date", grain).alias("period"))
        .agg(F.sum("order_quantity").cast("long").alias("ordered_units"))
        .join(known, "meal_id", "left_semi")
    )
    stocked = (
        stock.where(F.col("stocked_quantity").isNotNull())
        .groupBy("meal_id", period_start("stocking_date", grain).alias("period"))
        .agg(F.sum("stocked_quantity").cast("long").alias("stocked_units"))
    )
    return (
        ordered.join(stocked, ["meal_id", "period"], "left")
        .withColumn("stocked_units", F.coalesce("stocked_units", F.lit(0)).cast("long"))
        .where(F.col("ordered_units") > F.col("stocked_units"))
        .withColumn("shortfall", F.col("ordered_units") - F.col("stocked_units"))
        .select("meal_id", "period", "ordered_units", "stocked_units", "shortfall")
    )


def sell_through(
    lines: DataFrame, stock: DataFrame, meals: DataFrame, grain: str = "month"
) -> DataFrame:
    """Units sold against units bought per meal and period, for catalogue meals.

    One row per (meal_id, period) with sales or purchases; a missing side is 0, and
    ``sell_through = sold_units / bought_units`` to four decimals, null with no purchase.
    """
    known, _ = sized_dimension(meals.select("meal_id"))
    sold = (
        lines.where(F.col("order_quantity").isNotNull())
        .groupBy("meal_id", period_start("order_date", grain).alias("period"))
        .agg(F.sum("order_quantity").cast("long").alias("sold_units"))
    )
    bought = (
        stock.where(F.col("stocked_quantity").isNotNull())
        .groupBy("meal_id", period_start("stocking_date", grain).alias("period"))
        .agg(F.sum("stocked_quantity").cast("long").alias("bought_units"))
    )
    both = sold.join(bought, ["meal_id", "period"], "full").join(known, "meal_id", "left_semi")
    return both.select(
        "meal_id",
        "period",
        F.coalesce("sold_units", F.lit(0)).cast("long").alias("sold_units"),
        F.coalesce("bought_units", F.lit(0)).cast("long").alias("bought_units"),
    ).withColumn(
        "sell_through", ratio("sold_units", "bought_units", 4, result_type="decimal(38,4)")
    )


def eatery_concentration(
    lines: DataFrame, meals: DataFrame, n: int = 10, grain: str = "month"
) -> DataFrame:
    """How much of each period's revenue the biggest restaurants hold.

    Per period: ``eateries`` with revenue, ``revenue``, ``top_revenue`` of the ``n``
    restaurants with most revenue, ``top_share = top_revenue / revenue`` and the
    Herfindahl index ``hhi`` = sum of squared revenue shares, both to four decimals (null
    when revenue is 0). A missing restaurant name is a restaurant of its own.
    """
    per = sales_by(
        lines, meals, [period_start("order_date", grain).alias("period")], meal_keys=["eatery"]
    )
    order = Window.partitionBy("period").orderBy(F.desc("revenue"), F.asc_nulls_first("eatery"))
    # Filtering on row_number keeps at most n rows per period in every task.
    top = (
        per.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") <= n)
        .groupBy("period")
        .agg(F.sum("revenue").cast(MONEY).alias("top_revenue"))
    )
    totals = per.groupBy("period").agg(
        F.count("*").alias("eateries"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum(F.col("revenue").cast("decimal(20,2)") * F.col("revenue").cast("decimal(20,2)")).alias("_sq"),
    )
    # One row per period on each side.
    return totals.join(top, "period").select(
        "period",
        "eateries",
        F.col("revenue").cast(MONEY).alias("revenue"),
        "top_revenue",
        ratio("top_revenue", "revenue", 4, numerator_scale=2).alias("top_share"),
        ratio("_sq", F.col("revenue") * F.col("revenue"), 4, numerator_scale=4).alias("hhi"),
    )


def monthly_books(lines: DataFrame, stock: DataFrame, meals: DataFrame) -> DataFrame:
    """Revenue, cost, profit and distinct orders per month with priced lines or costed purchases."""
    priced = priced_lines(lines, meals).groupBy(period_start("order_date").alias("period"), "order_id")
    sales = priced.agg(F.sum("revenue").alias("revenue")).groupBy("period").agg(
        F.sum("revenue").alias("revenue"), F.count("order_id").alias("orders")
    )
    costs = cost_by(stock, meals, [period_start("stocking_date").alias("period")])
    both = join_on(sales, costs, ["period"], "full")
    revenue, cost = (F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("revenue", "cost"))
    return both.select(
        "period",
        revenue.alias("revenue"),
        cost.alias("cost"),
        (revenue - cost).cast(MONEY).alias("profit"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
    )


def contract_review(
    lines: DataFrame, stock: DataFrame, meals: DataFrame, start: str, end: str, previous_start: str
) -> DataFrame:
    """Each restaurant's revenue, cost, profit and rank in a range of days, with the profit of the range before.

    The earlier range runs from ``previous_start`` to ``start``. Spellings of a name that
    differ in case or outer spaces are one restaurant. The rank is over one row per restaurant.
    """
    named = meals.withColumn("eatery", F.upper(F.trim("eatery")))
    now = revenue_and_cost(lines, stock, named, by_eatery=True, how="full", start=start, end=end)
    before = revenue_and_cost(lines, stock, named, by_eatery=True, how="full", start=previous_start, end=start)
    both = join_on(now, before.select("eatery", F.col("profit").alias("previous_profit")), ["eatery"], "left")
    rank = F.rank().over(Window.orderBy(F.desc("profit"))).cast("long")
    return both.select("eatery", "revenue", "cost", "profit", rank.alias("rank"), "previous_profit")


def unusual_days(lines: DataFrame, meals: DataFrame, level_days: int = 35, weeks: int = 13, spreads: int = 6) -> DataFrame:
    """Days whose revenue is far from what their weekday and the recent level suggest.

    A day's ratio is its revenue over the median of the ``level_days`` days before. It is
    compared with the median ratio of the same weekday in the ``weeks`` weeks before, and the
    day is reported if they differ by more than ``spreads`` times those ratios' median
    deviation. Medians aren't moved by single odd days. All windows are over days.
    """
    bounds = lines.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    days = bounds.select(F.explode(F.sequence("first", "last")).alias("order_date"))
    sales = days.join(sales_by(lines, meals, ["order_date"]), "order_date", "left")
    revenue = F.coalesce("revenue", F.lit(0)).cast(MONEY)

    def median(values: F.Column, n: int) -> F.Column:
        ordered = F.sort_array(values)
        return (F.get(ordered, F.lit((n - 1) // 2)) + F.get(ordered, F.lit(n // 2))) / 2

    def before(n: int, *by: F.Column) -> Window:
        return Window.partitionBy(*by).orderBy("order_date").rowsBetween(-n, -1)

    recent = F.collect_list(F.col("revenue").cast("double")).over(before(level_days))
    level = F.when(F.size(recent) == level_days, median(recent, level_days))
    levelled = sales.withColumn("revenue", revenue).withColumn("level", level)
    levelled = levelled.withColumn("ratio", F.when(F.col("level") > 0, F.col("revenue").cast("double") / F.col("level")))
    alike = F.collect_list("ratio").over(before(weeks, F.weekday("order_date")))
    judged = levelled.withColumn("alike", alike).where((F.size("alike") == weeks) & F.col("ratio").isNotNull())
    judged = judged.withColumn("usual", median(F.col("alike"), weeks))
    spread = median(F.transform("alike", lambda r: F.abs(r - F.col("usual"))), weeks)
    return judged.where(F.abs(F.col("ratio") - F.col("usual")) > spreads * spread).select(
        "order_date",
        "revenue",
        (F.col("usual") * F.col("level")).alias("expected_revenue"),
        F.when(F.col("ratio") > F.col("usual"), "high").otherwise("low").alias("direction"),
    )
