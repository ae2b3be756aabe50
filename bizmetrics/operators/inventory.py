"""Stock against sales: what sold units cost to buy, and how many units to buy next.

Order lines are added up per meal and month first. All further work is on tables whose size
follows from the catalogue and the calendar, so very popular meals need no special care.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.functions.numeric import MONEY
from bizmetrics.functions.periods import period_start
from bizmetrics.operators.prices import unit_costs

#: How much the month before last counts, against the last one, in a forecast. Each meal is
#: forecast with the weight that has served it best so far.
WEIGHTS = (0.5, 0.7, 0.85, 0.95)


def _by_meal(*order: str) -> Window:
    return Window.partitionBy("meal_id").orderBy(*order)


def fifo_cost_of_sales(lines: DataFrame, stock: DataFrame, meals: DataFrame, updates: DataFrame) -> DataFrame:
    """What each meal's sales of a month cost, with the oldest purchases used up first.

    The units sold up to a month's end, and those bought up to each purchase, are running
    totals. A total of sales falls into the range of one purchase, and all earlier ones are
    used up. Units may be bought after they are sold.

    Returns per meal and month with sales: ``units_sold``; ``cost_of_sales``;
    ``unmatched_units``, sold but never bought; and ``units_left``, bought by the month's end
    and not yet sold. Purchases of no or unknown quantity or cost are left out.
    """
    known = meals.select("meal_id")
    sold = (
        lines.where(F.col("order_quantity").isNotNull())
        .groupBy("meal_id", period_start("order_date").alias("period"))
        .agg(F.sum("order_quantity").alias("sold"))
        .join(known, "meal_id", "left_semi")
    )
    daily = stock.where("stocked_quantity > 0").groupBy("meal_id", "stocking_date").agg(F.sum("stocked_quantity").alias("units"))
    batches = unit_costs(daily, meals, updates).withColumn("spent", F.col("units") * F.col("unit_cost"))
    monthly = batches.groupBy("meal_id", period_start("stocking_date").alias("period")).agg(F.sum("units").alias("bought"))

    so_far = _by_meal("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (
        sold.unionByName(monthly, allowMissingColumns=True)
        .groupBy("meal_id", "period")
        .agg(F.sum("sold").alias("units_sold"), F.sum("bought").alias("bought"))
        .withColumn("used", F.greatest(F.coalesce(F.sum("units_sold").over(so_far), F.lit(0)), F.lit(0)))
        .withColumn("stocked", F.coalesce(F.sum("bought").over(so_far), F.lit(0)))
        .where("units_sold IS NOT NULL")
    )
    by_date = _by_meal("stocking_date")
    up_to = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = batches.select(
        F.col("meal_id").alias("bought_meal"),
        "unit_cost",
        (F.sum("units").over(up_to) - F.col("units")).alias("low"),
        F.sum("units").over(up_to).alias("high"),
        (F.sum("spent").over(up_to) - F.col("spent")).alias("spent_before"),
        F.lead("units").over(by_date).isNull().alias("last"),
    )
    within = (F.col("used") > F.col("low")) & ((F.col("used") <= F.col("high")) | F.col("last"))
    matched = totals.join(ranges, (F.col("meal_id") == F.col("bought_meal")) & within, "left")
    from_last = F.when(F.col("high").isNotNull(), F.least("used", "high"))
    spent = F.coalesce(F.col("spent_before") + (from_last - F.col("low")) * F.col("unit_cost"), F.lit(0)).cast(MONEY)
    costed = matched.withColumn("spent", spent).withColumn("unmatched", F.col("used") - F.coalesce(from_last, F.lit(0)))

    def since_last(column: str) -> F.Column:
        return F.col(column) - F.coalesce(F.lag(column).over(_by_meal("period")), F.lit(0))

    return costed.select(
        "meal_id",
        "period",
        "units_sold",
        since_last("spent").cast(MONEY).alias("cost_of_sales"),
        since_last("unmatched").alias("unmatched_units"),
        F.greatest(F.col("stocked") - F.col("used"), F.lit(0)).alias("units_left"),
    )


def demand_forecast(lines: DataFrame, meals: DataFrame, months: int = 12) -> DataFrame:
    """Each meal's forecast of units for the last ``months`` months and the one after them.

    A meal's share of all units sold is averaged over the past, recent months counting more.
    How much more is fitted to the meal: of several weights, a forecast uses the one whose
    earlier forecasts missed by least. The share is taken of the coming month's total, which
    is last month's, moved half as much as it moved at the same time a year before.

    Returns ``meal_id, period, forecast_units, previous_units, actual_units`` (null for the
    coming month). A forecast uses only lines of earlier months.
    """
    start = period_start("order_date").alias("period")
    demand = lines.groupBy("meal_id", start).agg(F.sum("order_quantity").alias("units"))
    # At most one row per month of the calendar.
    total = demand.groupBy("period").agg(F.sum("units").alias("total"))
    bounds = total.agg(F.min("period").alias("first"), F.max("period").alias("last"))
    first = F.least("first", F.add_months("last", -months))
    calendar = bounds.select("last", F.explode(F.sequence(first, F.add_months("last", 1), F.expr("INTERVAL 1 MONTH"))).alias("period"))
    by_month = Window.orderBy("period")
    filled = calendar.join(total, "period", "left").withColumn("total", F.greatest(F.coalesce("total", F.lit(0)), F.lit(0)))
    moved = F.lag("total", 12).over(by_month) / F.lag("total", 13).over(by_month)
    moved = F.when(F.lag("total", 13).over(by_month) > 0, F.sqrt(moved)).otherwise(1.0)
    expected = F.lag("total").over(by_month) * moved
    dated = filled.select("last", "period", "total", (F.row_number().over(by_month) - 1).alias("month_no"), expected.alias("expected"))
    # The calendar is read once and attached to every meal as a literal.
    known = F.array(*(F.struct(*(F.lit(v) for v in row)) for row in dated.collect()))
    typed = known.cast("array<struct<last:date,period:date,total:bigint,month_no:int,expected:double>>")
    every = meals.select("meal_id", F.explode(typed).alias("m")).select("meal_id", "m.*")
    grid = every.join(demand, ["meal_id", "period"], "left").withColumn("units", F.coalesce("units", F.lit(0)))
    before = _by_meal("period").rowsBetween(Window.unboundedPreceding, -1)
    share = F.when(F.col("total") > 0, F.col("units") / F.col("total")).otherwise(0.0)

    tried, no = grid.withColumn("share", share), F.col("month_no")
    for i, weight in enumerate(WEIGHTS):
        own = F.pow(F.lit(1 / weight), no)
        level = F.sum(F.col("share") * own).over(before) / F.sum(own).over(before)
        tried = tried.withColumn(f"f{i}", F.greatest(F.coalesce(level * F.col("expected"), F.lit(0.0)), F.lit(0.0)))
    for i in range(len(WEIGHTS)):
        missed = F.coalesce(F.sum(F.abs(F.col(f"f{i}") - F.col("units"))).over(before), F.lit(0.0))
        tried = tried.withColumn(f"e{i}", missed)
    best = reduce(lambda rest, i: F.when(F.col(f"e{i}") <= F.least(*(f"e{k}" for k in range(len(WEIGHTS)))), F.col(f"f{i}")).otherwise(rest), range(len(WEIGHTS)), F.lit(0.0))
    return tried.select(
        "meal_id",
        "period",
        best.alias("forecast_units"),
        F.coalesce(F.lag("units").over(_by_meal("period")), F.lit(0)).alias("previous_units"),
        F.when(F.col("period") <= F.col("last"), F.col("units")).alias("actual_units"),
        "last",
    ).where(F.col("period") > F.add_months("last", -months)).drop("last")
