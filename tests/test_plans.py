"""Physical plans: no Python in the hot path, no cartesian products, filters pushed down."""

import contextlib
import io

import pytest

from bizmetrics.plans import result_sql_names
from bizmetrics.operators.users import kpi_dashboard
from bizmetrics.plans import economics, finance, reports
from bizmetrics.sources.tables import order_lines
from tests.conftest import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_month_ranges_reach_the_scan(spark):
    text = plan(reports.user_revenue_pivot(spark, data_dir("sf0.001")))
    assert "PushedFilters" in text
    assert "GreaterThanOrEqual(order_date,2024-06-01)" in text
    assert "LessThan(order_date,2024-09-01)" in text
    text = plan(reports.eatery_cost_pivot(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(stocking_date,2024-11-01)" in text


def test_user_filter_reaches_the_scan(spark):
    text = plan(finance.user_bill(spark, data_dir("sf0.001")))
    assert "EqualTo(user_id,777000000000001)" in text


def test_small_catalogue_is_broadcast_and_only_used_columns_are_read(spark):
    text = plan(economics.user_revenue(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<user_id:bigint,meal_id:bigint,order_quantity:int>" in text


def test_top_users_per_month_limits_rows_before_the_shuffle(spark):
    text = plan(reports.top_users_each_month(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_the_kpi_report_scans_the_lines_twice(spark):
    text = plan(kpi_dashboard(order_lines(spark, data_dir("sf0.001"))))
    assert text.split("\n\n")[0].count("Scan parquet") == 2
