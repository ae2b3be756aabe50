"""Executive report jobs: date labels, top users, pivots and restaurant ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizmetrics.operators import baskets
from bizmetrics.operators import reports as rep
from bizmetrics.sources import tables as tb

#: Month starts of the summer revenue report, the winter cost report and the quarters
#: of the restaurant ranking.
SUMMER_MONTHS = ("2024-06-01", "2024-07-01", "2024-08-01")
WINTER_MONTHS = ("2024-11-01", "2024-12-01")
RANKED_QUARTERS = ("2024-04-01", "2024-07-01", "2024-10-01")


def _labels(spark: SparkSession, data_dir: str, style: str) -> DataFrame:
    return rep.date_report(tb.order_lines(spark, data_dir), [style])


def order_dates_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line's date as e.g. '01 viernes, junio 2018'."""
    return _labels(spark, data_dir, "custom")


def order_dates_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line's date as e.g. 'viernes, 1 de junio de 2018'."""
    return _labels(spark, data_dir, "long")


def order_dates_executive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line's date as e.g. 'viernes 01, junio de 2018'."""
    return _labels(spark, data_dir, "executive")


def order_dates_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line's date as e.g. 'lunes 02 de diciembre del 2024'."""
    return _labels(spark, data_dir, "full")


def order_dates_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line's date as e.g. 'lun 01-dic 2024'."""
    return _labels(spark, data_dir, "short")


def top_users_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three users with most orders in August of any year, ranked."""
    return rep.top_users(tb.order_lines(spark, data_dir), n=3, months=[8])


def top_users_each_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three users with most orders in every month, ranked."""
    return rep.top_users_per_period(tb.order_lines(spark, data_dir), n=3)


def user_revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per user in June, July and August 2024, one column per month."""
    return rep.revenue_pivot(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir), SUMMER_MONTHS)


def eatery_cost_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock cost per restaurant in November and December 2024."""
    return rep.cost_pivot(tb.stock(spark, data_dir), tb.meals(spark, data_dir), WINTER_MONTHS)


def eatery_rank_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's rank by distinct users in Q2, Q3 and Q4 2024."""
    return rep.rank_pivot(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir), RANKED_QUARTERS)


def eatery_user_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and rank of every restaurant in every quarter."""
    return rep.eatery_user_rank(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir))


def meal_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five meals most often ordered together with each meal, for cross-selling."""
    return baskets.companions(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir), n=5)
