"""Relations that most metrics share, each defined once.

* priced lines: order lines whose meal is in the catalogue and whose quantity is known;
  ``revenue = order_quantity * meal_price``. Repeated rows and corrections (zero or
  negative quantities) count, as they do in the books.
* costed stock: purchases whose meal is in the catalogue and whose quantity and unit cost
  are known; ``cost = stocked_quantity * meal_cost``.
* per-user revenue, per-user distinct orders, first order (registration) and activity
  (distinct period and user pairs).

The catalogue is joined as a broadcast only if Spark's estimate of its size is within a
bound; a larger catalogue is joined with a shuffle after the fact side has been
pre-aggregated to one row per (grouping keys, meal), so that a popular meal costs one row
per group instead of one row per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizmetrics.functions.numeric import MONEY
from bizmetrics.functions.periods import period_start

#: Largest table, in bytes as Spark estimates them, that is shipped whole to every task.
MAX_BROADCAST_BYTES = 64 << 20


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when Spark estimates ``df`` at no more than ``max_bytes``.

    The estimate follows from the sizes of the files that are read, so no job runs.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) <= max_bytes


def sized_dimension(dim: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """``dim`` marked for broadcast when it is estimated to be small, and whether it was.

    For tables as stored, at most filtered; the size of derived ones shows only at run time,
    when Spark chooses their join by itself.
    """
    small = fits_broadcast(dim, max_bytes)
    return (F.broadcast(dim) if small else dim), small


#: How many of the most frequent keys a skew-split join serves by broadcast.
HOT_KEYS = 10_000


def skew_split_join(
    fact: DataFrame, dim: DataFrame, key: str, hot_keys: int = HOT_KEYS
) -> DataFrame:
    """Inner equi-join of a large ``fact`` with a ``dim`` too large to broadcast.

    The ``hot_keys`` keys with the most fact rows are joined against their own dimension
    rows, at most ``hot_keys`` rows and so safe to broadcast; all other keys take the
    shuffle join. A key holding a third of all fact rows is therefore never one task's
    work, whatever the adaptive-execution settings. The result equals ``fact.join(dim)``.
    """
    hot = (
        fact.groupBy(key).agg(F.count("*").alias("_rows"))
        .orderBy(F.desc("_rows"), F.asc(key))
        .limit(hot_keys)
        .select(key)
    )
    hot_ids = F.broadcast(hot)
    hot_dim = F.broadcast(dim.join(hot_ids, key, "left_semi"))
    hot_part = fact.join(hot_ids, key, "left_semi").join(hot_dim, key)
    cold_part = fact.join(hot_ids, key, "left_anti").join(dim, key)
    return hot_part.unionByName(cold_part)


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def priced_lines(
    lines: DataFrame,
    meals: DataFrame,
    meal_columns: Sequence[str] = (),
    require_user: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Order lines that can be priced, with ``meal_price``, ``revenue`` and ``meal_columns``."""
    keep = ["meal_id", "meal_price", *[c for c in meal_columns if c != "meal_price"]]
    dim, small = sized_dimension(meals.select(*keep), max_broadcast_bytes)
    cond = F.col("order_quantity").isNotNull() & F.col("meal_id").isNotNull()
    if require_user:
        cond = cond & F.col("user_id").isNotNull()
    kept = lines.where(cond)
    joined = kept.join(dim, "meal_id") if small else skew_split_join(kept, dim, "meal_id")
    return joined.withColumn("revenue", F.col("order_quantity") * F.col("meal_price"))


def sales_by(
    lines: DataFrame,
    meals: DataFrame,
    keys: Sequence[str | Column],
    meal_keys: Sequence[str] = (),
    require_user: bool = False,
    with_units: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Revenue (and optionally units) of priced lines per ``keys`` and ``meal_keys``.

    ``keys`` are columns or expressions of the order lines; ``meal_keys`` are catalogue
    columns such as ``eatery``. Output: the key columns, ``revenue`` as decimal(38,2) and,
    with ``with_units``, ``units`` as bigint.
    """
    key_cols = _cols(keys)
    cond = F.col("order_quantity").isNotNull() & F.col("meal_id").isNotNull()
    if require_user:
        cond = cond & F.col("user_id").isNotNull()
    dim = meals.select("meal_id", "meal_price", *meal_keys)
    dim, small = sized_dimension(dim, max_broadcast_bytes)
    base = lines.where(cond)
    if small:
        agg = (
            base.join(dim, "meal_id")
            .groupBy(*key_cols, *meal_keys)
            .agg(
                F.sum(F.col("order_quantity") * F.col("meal_price")).alias("revenue"),
                F.sum("order_quantity").alias("units"),
            )
        )
    else:
        # Pre-aggregate per (keys, meal) so the shuffle join sees one row per group and
        # meal, then price: sum(q * p) == p * sum(q) exactly in decimal arithmetic.
        keyed_by_meal = any(isinstance(k, str) and k == "meal_id" for k in keys)
        with_meal = key_cols if keyed_by_meal else [*key_cols, F.col("meal_id")]
        pre = base.groupBy(*with_meal).agg(F.sum("order_quantity").alias("q"))
        names = pre.columns[: len(key_cols)]
        agg = (
            skew_split_join(pre, dim, "meal_id")
            .groupBy(*names, *meal_keys)
            .agg(
                F.sum(F.col("q") * F.col("meal_price")).alias("revenue"),
                F.sum("q").alias("units"),
            )
        )
    agg = agg.withColumn("revenue", F.col("revenue").cast(MONEY))
    if with_units:
        return agg.withColumn("units", F.col("units").cast("long"))
    return agg.drop("units")


def costed_stock(
    stock: DataFrame,
    meals: DataFrame,
    meal_columns: Sequence[str] = (),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Stock rows with a known meal, quantity and unit cost, with ``cost``."""
    keep = ["meal_id", "meal_cost", *[c for c in meal_columns if c != "meal_cost"]]
    dim, _ = sized_dimension(
        meals.where(F.col("meal_cost").isNotNull()).select(*keep), max_broadcast_bytes
    )
    return (
        stock.where(F.col("stocked_quantity").isNotNull() & F.col("meal_id").isNotNull())
        .join(dim, "meal_id")
        .withColumn("cost", F.col("stocked_quantity") * F.col("meal_cost"))
    )


def cost_by(
    stock: DataFrame,
    meals: DataFrame,
    keys: Sequence[str | Column],
    meal_keys: Sequence[str] = (),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Stock cost per ``keys`` (stock columns) and ``meal_keys`` (catalogue columns)."""
    return (
        costed_stock(stock, meals, meal_keys, max_broadcast_bytes)
        .groupBy(*_cols(keys), *meal_keys)
        .agg(F.sum("cost").cast(MONEY).alias("cost"))
    )


def user_revenue(lines: DataFrame, meals: DataFrame) -> DataFrame:
    """Revenue per user over all time: ``user_id, revenue``; users with a priced line."""
    return sales_by(lines, meals, ["user_id"], require_user=True)


def user_orders(lines: DataFrame) -> DataFrame:
    """Distinct orders per user over all lines: ``user_id, orders``."""
    return (
        lines.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def first_orders(lines: DataFrame) -> DataFrame:
    """Each user's first and last order date and distinct orders (registration).

    Aggregated per (user, order) first and then per user, so the distinct count needs no
    row expansion and an account with many lines is reduced before the second shuffle.
    """
    per_order = (
        lines.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "order_id")
        .agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    )
    return per_order.groupBy("user_id").agg(
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
        F.count("order_id").alias("orders"),
    )


def registration_dates(lines: DataFrame) -> DataFrame:
    """Each user's earliest order date: ``user_id, first_order_date``."""
    return (
        lines.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("order_date").alias("first_order_date"))
    )


def activity(lines: DataFrame, grain: str = "month", week_start: int = 1) -> DataFrame:
    """Distinct (period, user) pairs over lines with a known user."""
    return (
        lines.where(F.col("user_id").isNotNull())
        .select(period_start("order_date", grain, week_start).alias("period"), "user_id")
        .distinct()
    )
