"""Invariants between user KPIs over the sf0.01 tables."""

import datetime as dt

from pyspark.sql import functions as F

from bizmetrics.operators import users as us
from bizmetrics.sources import tables as tb
from tests.conftest import data_dir


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)


def test_retained_this_month_are_retained_next_month(spark):
    lines = tb.order_lines(spark, data_dir("sf0.01"))
    ret = {r["period"]: r["retained_users"] for r in us.retention(lines).collect()}
    life = {r["period"]: r["retained_users"] for r in us.lifecycle(lines).collect()}
    for month, retained in ret.items():
        nxt = _next_month(month)
        assert retained == life.get(nxt, 0), month


def test_running_registrations_end_at_all_users(spark):
    lines = tb.order_lines(spark, data_dir("sf0.01"))
    last = us.registrations(lines, cumulative=True).orderBy(F.desc("period")).first()
    users = lines.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert last["total_users"] == users


def test_lifecycle_adds_up_to_monthly_active_users(spark):
    lines = tb.order_lines(spark, data_dir("sf0.01"))
    life = us.lifecycle(lines).select(
        "period", (F.col("new_users") + F.col("retained_users") + F.col("resurrected_users")).alias("n")
    )
    mau = us.active_users(lines)
    diff = life.join(mau, "period", "full").where(
        F.col("n").isNull() | F.col("active_users").isNull() | (F.col("n") != F.col("active_users"))
    )
    assert diff.count() == 0
