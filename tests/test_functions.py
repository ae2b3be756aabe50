"""Exact rounding of ratios, calendar periods, and the command line."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from bizmetrics.functions.numeric import ratio
from bizmetrics.functions.periods import in_range, months_between_periods, period_start


@pytest.mark.parametrize(
    "n,d,digits,scale,want",
    [
        (29, 200, 2, 0, D("0.15")),  # 0.145 rounds away from zero
        (-29, 200, 2, 0, D("-0.15")),
        (1, 3, 2, 0, D("0.33")),
        (2, 3, 2, 0, D("0.67")),
        (1, 8, 2, 0, D("0.13")),  # 0.125
        (5, -2, 0, 0, D("-3")),  # -2.5 away from zero
        (7, 0, 2, 0, None),
        (0, 5, 4, 0, D("0.0000")),
        (D("120.05"), 3, 2, 2, D("40.02")),  # money over a count: 40.0166...
        (D("0.05"), 2, 2, 2, D("0.03")),  # 0.025
        (D("-0.05"), 2, 2, 2, D("-0.03")),
        (10**17, 3, 2, 0, D("33333333333333333.33")),
    ],
)
def test_ratio_rounds_half_away_from_zero_exactly(spark, n, d, digits, scale, want):
    n_type = f"decimal(38,{scale})" if scale else "long"
    df = spark.range(1).select(F.lit(n).cast(n_type).alias("n"), F.lit(d).cast("long").alias("d"))
    got = df.select(ratio("n", "d", digits, numerator_scale=scale).alias("r")).first()["r"]
    assert got == want


def test_periods(spark):
    days = ["2024-06-02", "2024-06-03", "2024-12-31", "2021-01-01"]
    df = spark.createDataFrame([(dt.date.fromisoformat(x),) for x in days], "d date")
    got = df.select(
        period_start("d", "day").alias("day"),
        period_start("d", "week").alias("monday"),
        period_start("d", "week", week_start=7).alias("sunday"),
        period_start("d", "month").alias("month"),
        period_start("d", "quarter").alias("quarter"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2024, 6, 2), dt.date(2024, 5, 27), dt.date(2024, 6, 2), dt.date(2024, 6, 1), dt.date(2024, 4, 1)),
        (dt.date(2024, 6, 3), dt.date(2024, 6, 3), dt.date(2024, 6, 2), dt.date(2024, 6, 1), dt.date(2024, 4, 1)),
        (dt.date(2024, 12, 31), dt.date(2024, 12, 30), dt.date(2024, 12, 29), dt.date(2024, 12, 1), dt.date(2024, 10, 1)),
        (dt.date(2021, 1, 1), dt.date(2020, 12, 28), dt.date(2020, 12, 27), dt.date(2021, 1, 1), dt.date(2021, 1, 1)),
    ]
    with pytest.raises(ValueError):
        period_start("d", "fortnight")
    with pytest.raises(ValueError):
        period_start("d", "week", week_start=0)
    spans = df.select(months_between_periods(F.lit(dt.date(2025, 2, 1)), period_start("d", "month"))).collect()
    assert [r[0] for r in spans] == [8, 8, 2, 49]
    kept = df.where(in_range("d", "2024-06-03", "2025-01-01")).count()
    assert kept == 2
