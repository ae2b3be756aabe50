"""Data quality: repeated deliveries, unknown meals, off-calendar purchases, late lines,
a defect report, and merging the catalogue change feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizmetrics.operators.relations import sized_dimension

#: Lines that reach the platform more than this many days after the order are late.
LATE_AFTER_DAYS = 7


def delay_days(lines: DataFrame) -> DataFrame:
    """Add ``delay_days``: calendar date of ``received_at`` minus ``order_date``."""
    return lines.withColumn(
        "delay_days", F.datediff(F.col("received_at").cast("date"), F.col("order_date")).cast("int")
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns, nulls equal to nulls."""
    return df.distinct()


def unknown_meal_lines(lines: DataFrame, meals: DataFrame) -> DataFrame:
    """Order lines whose meal is null or missing from the catalogue (repeats kept)."""
    known, _ = sized_dimension(meals.select("meal_id"))
    # An anti join keeps rows whose key is null, since nothing matches them.
    return lines.join(known, "meal_id", "left_anti").select(*lines.columns)


def stock_date_anomalies(stock: DataFrame) -> DataFrame:
    """Stock rows not dated on the first of a month, with that month's ``period``."""
    return stock.where(F.dayofmonth("stocking_date") != 1).withColumn(
        "period", F.trunc("stocking_date", "month")
    )


def late_lines(lines: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Order lines received more than ``days`` days after they were placed."""
    return (
        delay_days(lines)
        .where(F.col("delay_days") > days)
        .select("order_date", "user_id", "order_id", "meal_id", "received_at", "delay_days")
    )


def _unpivot(table: str, row: DataFrame, checks: list[str]) -> DataFrame:
    return row.select(
        F.lit(table).alias("table_name"),
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("failing")) for c in checks]
            )
        ).alias("r"),
    ).select("table_name", "r.check_name", "r.failing")


def quality_report(lines: DataFrame, stock: DataFrame, meals: DataFrame) -> DataFrame:
    """Rows failing each known defect check, one row per (table_name, check_name).

    Each table is grouped once on all its columns: repeated rows collapse with their
    count, and every check is a count-weighted sum over the distinct rows, so the report
    costs one shuffle per table.
    """
    known, _ = sized_dimension(meals.select("meal_id", F.lit(True).alias("_known")))

    def grouped(df: DataFrame) -> DataFrame:
        g = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        return g.join(known, "meal_id", "left")

    def weighted(cond) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0))

    gl = grouped(lines)
    line_delay = F.datediff(F.col("received_at").cast("date"), F.col("order_date"))
    line_row = gl.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_rows"),
        weighted(F.col("user_id").isNull()).alias("null_user"),
        weighted(F.col("meal_id").isNull()).alias("null_meal"),
        weighted(F.col("meal_id").isNotNull() & F.col("_known").isNull()).alias("unknown_meal"),
        weighted(F.col("order_quantity").isNull()).alias("null_quantity"),
        weighted(F.col("order_quantity") <= 0).alias("nonpositive_quantity"),
        weighted(line_delay > LATE_AFTER_DAYS).alias("late_over_7_days"),
    )
    gs = grouped(stock)
    stock_row = gs.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_rows"),
        weighted(F.dayofmonth("stocking_date") != 1).alias("not_first_of_month"),
        weighted(F.col("meal_id").isNotNull() & F.col("_known").isNull()).alias("unknown_meal"),
        weighted(F.col("stocked_quantity").isNull()).alias("null_quantity"),
    )
    return _unpivot(
        "order_lines",
        line_row,
        [
            "rows",
            "repeated_rows",
            "null_user",
            "null_meal",
            "unknown_meal",
            "null_quantity",
            "nonpositive_quantity",
            "late_over_7_days",
        ],
    ).unionByName(
        _unpivot(
            "stock",
            stock_row,
            ["rows", "repeated_rows", "not_first_of_month", "unknown_meal", "null_quantity"],
        )
    )


def merge_meal_updates(meals: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the catalogue change feed: the latest change per meal wins.

    Among changes at the same instant a delete wins, then the highest price, the highest
    cost and the greatest restaurant name (nulls lowest). Upserts without a price are
    ignored. A delete removes the meal; an upsert replaces or inserts it. Meals without
    changes are kept as they are.
    """
    usable = updates.where((F.col("op") == "delete") | F.col("meal_price").isNotNull())
    chosen = usable.groupBy("meal_id").agg(
        F.max_by(
            F.struct("op", "eatery", "meal_price", "meal_cost"),
            F.struct(
                "changed_at",
                (F.col("op") == "delete").alias("is_delete"),
                "meal_price",
                "meal_cost",
                "eatery",
            ),
        ).alias("c")
    )
    changed = chosen.select("meal_id")
    upserts = chosen.where(F.col("c.op") != "delete").select(
        "meal_id",
        F.col("c.eatery").alias("eatery"),
        F.col("c.meal_price").cast("decimal(12,2)").alias("meal_price"),
        F.col("c.meal_cost").cast("decimal(12,2)").alias("meal_cost"),
    )
    untouched = meals.join(changed, "meal_id", "left_anti").select(
        "meal_id", "eatery", "meal_price", "meal_cost"
    )
    return untouched.unionByName(upserts)
