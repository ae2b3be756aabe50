"""Finance jobs over the business tables: revenue, cost, profit and sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizmetrics.operators import finance as fin
from bizmetrics.operators import inventory, prices
from bizmetrics.plans.output import persist
from bizmetrics.sources import tables as tb

#: The catering account that holds the largest share of orders; its bill is audited.
AUDITED_USER = 777000000000001


def total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of all stock ever bought."""
    return fin.total_cost(tb.stock(spark, data_dir), tb.meals(spark, data_dir))


def user_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything the audited catering account has paid."""
    return fin.user_bill(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir), AUDITED_USER)


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per Monday-start week over June order dates of every year."""
    return fin.revenue_by_period(
        tb.order_lines(spark, data_dir), tb.meals(spark, data_dir), "week", months=[6]
    )


def top_meals_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five meals the business spent most on."""
    return fin.top_meals_by_cost(tb.stock(spark, data_dir), tb.meals(spark, data_dir), n=5)


def avg_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly stock cost over January to August of every year."""
    return fin.avg_period_cost(tb.stock(spark, data_dir), tb.meals(spark, data_dir))


def profit_by_eatery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue minus stock cost per restaurant."""
    return fin.profit(
        tb.order_lines(spark, data_dir), tb.stock(spark, data_dir), tb.meals(spark, data_dir)
    )


def profit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue minus stock cost per calendar month with both."""
    return fin.profit(
        tb.order_lines(spark, data_dir),
        tb.stock(spark, data_dir),
        tb.meals(spark, data_dir),
        by="period",
    )


def monthly_finance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the monthly revenue, cost, profit and margin report."""
    out = fin.finance_summary(
        tb.order_lines(spark, data_dir), tb.stock(spark, data_dir), tb.meals(spark, data_dir)
    )
    return persist(spark, out, "monthly_finance_summary")


def eatery_monthly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost and profit per restaurant and month."""
    return fin.eatery_period_pnl(
        tb.order_lines(spark, data_dir), tb.stock(spark, data_dir), tb.meals(spark, data_dir)
    )


def top_meals_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling meals by revenue."""
    return fin.top_meals_by_revenue(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir))


def oversold_meals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meal-months that sold more units than were bought."""
    return fin.oversold_meals(
        tb.order_lines(spark, data_dir), tb.stock(spark, data_dir), tb.meals(spark, data_dir)
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and orders per order date."""
    return fin.daily_sales(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir))


def meal_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and users of each meal per month."""
    return fin.meal_period_sales(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir))


def meal_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold against units bought per meal and month."""
    return fin.sell_through(
        tb.order_lines(spark, data_dir), tb.stock(spark, data_dir), tb.meals(spark, data_dir)
    )


def eatery_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue share of the ten biggest restaurants and the Herfindahl index."""
    return fin.eatery_concentration(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir), n=10)


def meal_sold_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue minus the cost of the units sold, per meal and month, to price menus."""
    return fin.sold_margin(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir))


def revenue_at_valid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the price history of every meal; returns monthly revenue at the prices of each order's day."""
    meals = tb.meals(spark, data_dir)
    history = persist(spark, prices.price_history(meals, tb.meal_updates(spark, data_dir)), "price_history")
    return prices.revenue_at_valid_prices(tb.order_lines(spark, data_dir), meals, history)


def fifo_cost_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each meal's monthly sales cost to buy, oldest purchases first, and the units left over."""
    return inventory.fifo_cost_of_sales(
        tb.order_lines(spark, data_dir),
        tb.stock(spark, data_dir),
        tb.meals(spark, data_dir),
        tb.meal_updates(spark, data_dir),
    )


def purchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes each meal's forecast for the coming month; returns it with those of the last twelve."""
    out = inventory.demand_forecast(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir))
    every = persist(spark, out, "past_and_coming_forecasts")
    persist(spark, every.where("actual_units IS NULL"), "purchase_forecast")
    return every


def eatery_contract_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns each restaurant's results of 2024 beside its profit of 2023, for contract talks."""
    out = fin.contract_review(
        tb.order_lines(spark, data_dir),
        tb.stock(spark, data_dir),
        tb.meals(spark, data_dir),
        start="2024-01-01",
        end="2025-01-01",
        previous_start="2023-01-01",
    )
    return persist(spark, out, "eatery_contract_review")


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose revenue is far from what their weekday and the recent sales level suggest."""
    return fin.unusual_days(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir))
