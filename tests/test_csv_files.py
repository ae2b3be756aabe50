"""Typed reads of headerless CSV files with single-quoted names."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from bizmetrics.sources import csv_files


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "part.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_meals_with_quotes_and_no_final_newline(spark):
    # Made-up catalogue lines for the test.
    path = _write("1,'North Grill',10,4\n2,'Chef Lu''s, Canteen',2.5,1\n3,'Café Ñandú',50,20")
    rows = sorted(tuple(r) for r in csv_files.read_meals(spark, path).collect())
    assert rows == [
        (1, "North Grill", Decimal("10.00"), Decimal("4.00")),
        (2, "Chef Lu's, Canteen", Decimal("2.50"), Decimal("1.00")),
        (3, "Café Ñandú", Decimal("50.00"), Decimal("20.00")),
    ]


def test_stock_and_orders(spark):
    stock = csv_files.read_stock(spark, _write("2018-06-01,0,42\n2018-12-01,18,1322\n"))
    assert sorted(tuple(r) for r in stock.collect()) == [
        (dt.date(2018, 6, 1), 0, 42),
        (dt.date(2018, 12, 1), 18, 1322),
    ]
    orders = csv_files.read_order_lines(spark, _write("2018-06-01,15,1,3,2\n"))
    assert orders.first()["order_quantity"] == 2


def test_malformed_line_fails_or_is_kept_aside(spark):
    path = _write("2018-06-01,0,42\n2018-06-01,zero,42\n")
    with pytest.raises(Exception):
        csv_files.read_stock(spark, path).collect()
    kept = csv_files.read_stock(spark, path, mode="PERMISSIVE").collect()
    assert [r["_corrupt"] for r in kept] == [None, "2018-06-01,zero,42"]
