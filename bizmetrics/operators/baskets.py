"""Meals that are ordered together, for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.functions.numeric import ratio
from bizmetrics.operators.relations import sized_dimension

#: Of a larger order, one task pairs so many meals with all others at most.
MEALS_PER_TASK = 1000


def order_pairs(items: DataFrame, meals_per_task: int = MEALS_PER_TASK) -> DataFrame:
    """How many orders contain both of two meals: ``meal_id, companion_id, orders_together``.

    ``items`` holds distinct pairs of ``order_id`` and ``meal_id``. Every pair of meals comes
    once, with ``meal_id`` the smaller. The meals of a very large order are dealt over
    several tasks, each of which pairs its share with all the order's meals.
    """
    sizes = items.groupBy("order_id").agg(F.count("*").alias("size"))
    large = sizes.where(F.col("size") > meals_per_task).select(
        "order_id", F.ceil(F.col("size") / meals_per_task).cast("int").alias("parts")
    )
    sized = items.join(large, "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = sized.select("order_id", "meal_id", F.pmod(F.xxhash64("meal_id"), F.col("parts")).cast("int").alias("part"))
    every = sized.select(
        "order_id", F.col("meal_id").alias("companion_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    together = dealt.join(every, ["order_id", "part"]).where(F.col("meal_id") < F.col("companion_id"))
    return together.groupBy("meal_id", "companion_id").agg(F.count("*").alias("orders_together"))


def companions(lines: DataFrame, meals: DataFrame, n: int = 5, meals_per_task: int = MEALS_PER_TASK) -> DataFrame:
    """The ``n`` meals most often ordered together with each meal of the catalogue.

    Returns ``meal_id, companion_id, orders_together, rank`` and ``share``, the part of the
    meal's orders that hold the companion too. Of equally frequent companions those with
    smaller ids stay, with equal ranks. A meal counts once per order.
    """
    known, _ = sized_dimension(meals.select("meal_id"))
    in_order = lines.where(F.col("order_id").isNotNull() & F.col("meal_id").isNotNull())
    items = in_order.join(known, "meal_id", "left_semi").select("order_id", "meal_id").distinct()
    pairs = order_pairs(items, meals_per_task)
    # Each pair also counts for its other meal. Written as an explode, the pairs are counted once.
    ends = F.array(
        F.struct("meal_id", "companion_id"),
        F.struct(F.col("companion_id").alias("meal_id"), F.col("meal_id").alias("companion_id")),
    )
    both_ways = pairs.select(F.explode(ends).alias("e"), "orders_together").select("e.*", "orders_together")
    most = Window.partitionBy("meal_id").orderBy(F.desc("orders_together"), "companion_id")
    kept = both_ways.withColumn("place", F.row_number().over(most)).where(F.col("place") <= n)
    orders = items.groupBy("meal_id").agg(F.count("*").alias("orders"))
    return kept.join(orders, "meal_id").select(
        "meal_id",
        "companion_id",
        "orders_together",
        F.rank().over(Window.partitionBy("meal_id").orderBy(F.desc("orders_together"))).cast("long").alias("rank"),
        ratio("orders_together", "orders", 4, result_type="decimal(20,4)").alias("share"),
    )
