"""The price of every meal over time, and sales at the prices of their day.

The catalogue holds one price per meal; its change feed says when prices changed. From both
follows a history with one row per meal and range of time. Order lines are added up per
meal and day before they meet it, so a very popular meal is a row a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.functions.numeric import MONEY, money
from bizmetrics.functions.periods import period_start
from bizmetrics.operators.relations import sized_dimension


def settled_changes(updates: DataFrame) -> DataFrame:
    """The change that holds for each meal and instant: ``meal_id, changed_at, op, meal_price``.

    Upserts without a price are ignored. Of several changes at one instant a delete wins,
    then the highest price.
    """
    usable = updates.where((F.col("op") == "delete") | F.col("meal_price").isNotNull())
    rank = F.struct((F.col("op") == "delete").alias("is_delete"), "meal_price")
    chosen = usable.groupBy("meal_id", "changed_at").agg(F.max_by(F.struct("op", "meal_price"), rank).alias("c"))
    return chosen.select("meal_id", "changed_at", "c.*")


def price_history(meals: DataFrame, updates: DataFrame) -> DataFrame:
    """Every price with its range of time: ``meal_id, meal_price, valid_from, valid_to``.

    ``valid_from`` belongs to the range, ``valid_to`` doesn't. The catalogue's price has no
    ``valid_from``, as it holds before any change; a price in force has no ``valid_to``. A
    deleted meal has no row until its next upsert.
    """
    no_time = F.lit(None).cast("timestamp_ntz")
    start = meals.select("meal_id", no_time.alias("changed_at"), F.lit("upsert").alias("op"), "meal_price")
    by_time = Window.partitionBy("meal_id").orderBy(F.asc_nulls_first("changed_at"))
    return (
        start.unionByName(settled_changes(updates))
        .withColumn("valid_to", F.lead("changed_at").over(by_time))
        .where(F.col("op") != "delete")
        .select("meal_id", "meal_price", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def revenue_at_valid_prices(lines: DataFrame, meals: DataFrame, history: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue per period at the price in force at the end of each order date.

    Returns ``period, revenue, catalogue_revenue`` (at the catalogue's own prices) and
    ``unpriced_lines``, those without a valid price. Lines of unknown quantity are left out.
    """
    daily = (
        lines.where(F.col("order_quantity").isNotNull())
        .groupBy("meal_id", "order_date")
        .agg(F.sum("order_quantity").alias("units"), F.count("*").alias("lines"))
    )
    # A change at any time of a day decides that day's price, as the day's end comes after it.
    day_prices = history.select(
        F.col("meal_id").alias("priced_meal"),
        F.col("meal_price").alias("valid_price"),
        F.coalesce(F.col("valid_from").cast("date"), F.lit("0001-01-01").cast("date")).alias("first_day"),
        F.coalesce(F.col("valid_to").cast("date"), F.lit("9999-12-31").cast("date")).alias("end_day"),
    ).where("first_day < end_day")
    in_force = (
        (F.col("meal_id") == F.col("priced_meal"))
        & (F.col("order_date") >= F.col("first_day"))
        & (F.col("order_date") < F.col("end_day"))
    )
    catalogue, _ = sized_dimension(meals.select("meal_id", "meal_price"))
    priced = daily.join(catalogue, "meal_id", "left").join(day_prices, in_force, "left")

    def total(price: str) -> F.Column:
        return F.coalesce(F.sum(F.col("units") * F.col(price)), F.lit(0)).cast(MONEY)

    return priced.groupBy(period_start("order_date", grain).alias("period")).agg(
        total("valid_price").alias("revenue"),
        total("meal_price").alias("catalogue_revenue"),
        F.coalesce(F.sum(F.when(F.col("valid_price").isNull(), F.col("lines"))), F.lit(0)).alias("unpriced_lines"),
    )


def unit_costs(purchases: DataFrame, meals: DataFrame, updates: DataFrame) -> DataFrame:
    """``purchases`` (meal_id, stocking_date, ...) with ``unit_cost`` as of the end of the stocking date.

    That is the cost in the meal's latest upsert that names one, the highest if several share
    the instant, else the catalogue's. Purchases of unknown cost are left out.
    """
    known = updates.where((F.col("op") == "upsert") & F.col("meal_cost").isNotNull())
    day = F.col("changed_at").cast("date")
    last = known.groupBy("meal_id", day.alias("day")).agg(
        F.max(F.struct("changed_at", "meal_cost")).getField("meal_cost").alias("unit_cost")
    )
    by_day = Window.partitionBy("meal_id").orderBy(F.asc_nulls_first("day"))
    start = meals.select("meal_id", F.lit(None).cast("date").alias("day"), F.col("meal_cost").alias("unit_cost"))
    ranges = start.unionByName(last).withColumn("end_day", F.lead("day").over(by_day)).withColumnRenamed("meal_id", "costed_meal")
    in_force = (
        (F.col("meal_id") == F.col("costed_meal"))
        & (F.col("day").isNull() | (F.col("stocking_date") >= F.col("day")))
        & (F.col("end_day").isNull() | (F.col("stocking_date") < F.col("end_day")))
    )
    joined = purchases.join(ranges, in_force).where(F.col("unit_cost").isNotNull())
    return joined.select(*purchases.columns, money("unit_cost").alias("unit_cost"))
