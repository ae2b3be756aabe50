"""Prices over time, companions, cost of sales and forecasts on small made-up tables."""

import datetime as dt
import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizmetrics.operators import baskets, inventory, prices
from bizmetrics.sources import tables as tb
from tests.conftest import data_dir


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def lines_of(spark, rows: list[tuple]):
    """Rows of (date, user, order, meal, quantity)."""
    return spark.createDataFrame([(day(r[0]), *r[1:], dt.datetime(2024, 1, 1)) for r in rows], tb.ORDER_LINES)


def meals_of(spark, *rows: tuple):
    return spark.createDataFrame([(m, "E", Decimal(p), c and Decimal(c)) for m, p, c in rows], tb.MEALS)


def updates_of(spark, *rows: tuple):
    """Rows of (meal, price, cost, op, time)."""
    typed = [(m, "E", p and Decimal(p), c and Decimal(c), op, dt.datetime.fromisoformat(at)) for m, p, c, op, at in rows]
    return spark.createDataFrame(typed, tb.MEAL_UPDATES)


def test_prices_of_deleted_returning_and_twice_changed_meals(spark):
    meals = meals_of(spark, (1, "10", "4"), (2, "5", None))
    updates = updates_of(
        spark,
        (1, "11", None, "upsert", "2024-02-10T12:00"),
        (1, "12", None, "upsert", "2024-02-10T12:00"),
        (1, None, None, "upsert", "2024-02-11T00:00"),
        (1, None, None, "delete", "2024-02-20T00:00"),
        (1, "99", None, "upsert", "2024-02-20T00:00"),
        (1, "20", None, "upsert", "2024-03-01T23:59"),
        (3, "7", None, "upsert", "2024-03-05T00:00"),
    )
    history = prices.price_history(meals, updates)
    ranges = sorted((r.meal_id, r.meal_price, r.valid_from, r.valid_to) for r in history.collect() if r.meal_id != 2)
    at = dt.datetime.fromisoformat
    assert ranges[0][:2] == (1, 10) and ranges[0][2:] == (None, at("2024-02-10T12:00"))
    assert ranges[1:] == [
        (1, 12, at("2024-02-10T12:00"), at("2024-02-20T00:00")),
        (1, 20, at("2024-03-01T23:59"), None),
        (3, 7, at("2024-03-05T00:00"), None),
    ]
    lines = lines_of(spark, [
        ("2024-02-09", 1, 1, 1, 1), ("2024-02-10", 1, 2, 1, 1), ("2024-02-19", 1, 3, 1, 1), ("2024-02-20", 1, 4, 1, 1),
        ("2024-02-29", 1, 5, None, 1), ("2024-03-01", 1, 6, 1, 2), ("2024-03-04", 1, 7, 3, 1), ("2024-03-05", 1, 8, 3, 1),
        ("2024-03-05", 1, 8, 3, None),
    ])
    got = sorted(tuple(r) for r in prices.revenue_at_valid_prices(lines, meals, history).collect())
    assert got == [(day("2024-02-01"), 34, 40, 2), (day("2024-03-01"), 47, 20, 1)]


@pytest.mark.parametrize("meals_per_task", [2, 1000])
def test_companions_in_very_large_orders(spark, meals_per_task):
    orders = {1: range(40), 2: [3, 5, 5], 3: [3, 5, 7], 4: [9], 5: [100, 3]}
    rows = [("2024-01-01", None, order, meal, None) for order, held in orders.items() for meal in held]
    known = meals_of(spark, *((m, "1", None) for m in range(41)))
    got = baskets.companions(lines_of(spark, rows), known, 2, meals_per_task)
    together = {}
    for held in orders.values():
        for a, b in itertools.permutations(sorted({m for m in held if m < 41}), 2):
            together[a, b] = together.get((a, b), 0) + 1
    expected = []
    for meal in range(40):
        best = sorted((-n, b) for (a, b), n in together.items() if a == meal)[:2]
        expected += [(meal, b, -n, 1 + sum(m < n for m, _ in best)) for n, b in best]
    assert sorted(tuple(r)[:4] for r in got.collect()) == sorted(expected)
    assert got.where("meal_id = 3 AND companion_id = 5").first().share == Decimal("0.75")


def test_units_are_costed_from_the_oldest_purchase_on(spark):
    stock = [("2024-01-01", 1, 10), ("2024-02-01", 1, 10), ("2024-02-01", 1, 0), ("2024-02-01", 1, None), ("2024-01-01", 2, 5)]
    bought = spark.createDataFrame([(day(d), m, q) for d, m, q in stock], tb.STOCK)
    updates = updates_of(spark, (1, "9", "3", "upsert", "2024-02-01T18:00"), (1, "9", None, "upsert", "2024-02-01T19:00"))
    lines = lines_of(spark, [("2024-01-05", 1, 1, 1, 12), ("2024-02-05", 1, 2, 1, -4), ("2024-03-05", 1, 3, 1, 20), ("2024-03-05", 1, 3, 2, 1)])
    got = inventory.fifo_cost_of_sales(lines, bought, meals_of(spark, (1, "9", "2"), (2, "9", None)), updates)
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, day("2024-01-01"), 12, 26, 0, 0),
        (1, day("2024-02-01"), -4, -10, 0, 12),
        (1, day("2024-03-01"), 20, 34, 8, 0),
        (2, day("2024-03-01"), 1, 0, 1, 0),
    ]


def test_forecasts_beat_last_month_and_ignore_later_lines(spark):
    lines, meals = (tb.read_table(spark, data_dir("sf0.01"), n) for n in ("order_lines", "meals"))
    rows = {(r.meal_id, r.period): r for r in inventory.demand_forecast(lines, meals).collect()}
    assert len(rows) == 13 * meals.count()
    known = [r for r in rows.values() if r.actual_units is not None]
    missed = sum(abs(r.forecast_units - r.actual_units) for r in known)
    assert missed < 0.9 * sum(abs(r.previous_units - r.actual_units) for r in known)
    cut = day("2024-10-01")
    changed = lines.withColumn("order_quantity", F.when(F.col("order_date") >= F.lit(cut), 50).otherwise(F.col("order_quantity")))
    for r in inventory.demand_forecast(changed, meals).where(F.col("period") <= F.lit(cut)).collect():
        assert r.forecast_units == pytest.approx(rows[r.meal_id, r.period].forecast_units)
    assert inventory.demand_forecast(lines.limit(0), meals).count() == 0
