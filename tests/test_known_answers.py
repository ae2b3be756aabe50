"""Known answers on a small hand-made fixture, and invariants between operators.

The fixture: meal 4 is sold but never stocked, meal 5 stocked but never sold; a two-line
order; a Sunday and a Monday; a week that crosses the year; falling active users; an
empty April; returning users; totals on bin, bucket and quartile bounds.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from bizmetrics.operators import distribution as dist
from bizmetrics.operators import finance as fin
from bizmetrics.operators import relations as rel
from bizmetrics.operators import reports as rep
from bizmetrics.operators import series as ser
from bizmetrics.operators import unit_economics as ue
from bizmetrics.operators import users as us
from bizmetrics.operators.quality import quality_report
from bizmetrics.sources.tables import MEALS, ORDER_LINES, STOCK, USER_SEGMENTS

JAN, FEB, MAR, MAY = (dt.date(2021, m, 1) for m in (1, 2, 3, 5))


@pytest.fixture(scope="module")
def tables(spark):
    meals = spark.createDataFrame(
        [
            (1, "North Grill", D("10"), D("4")),
            (2, "North Grill", D("2.5"), D("1")),
            (3, "South Bowl", D("50"), D("20")),
            (4, "East Bakery", D("5"), D("2")),
            (5, "West Deli", D("8"), D("3")),
        ],
        MEALS,
    )
    raw = [
        ("2021-01-01", 1, 101, 1, 2),
        ("2021-01-01", 1, 101, 2, 4),
        ("2021-01-03", 2, 102, 3, 1),
        ("2021-01-04", 3, 103, 3, 5),
        ("2021-02-10", 1, 104, 1, 12),
        ("2021-02-11", 4, 105, 4, 2),
        ("2021-03-05", 2, 106, 3, 5),
        ("2021-05-20", 4, 107, 1, 3),
        ("2021-05-21", 5, 108, 3, 2),
    ]
    lines = spark.createDataFrame(
        [
            (dt.date.fromisoformat(d), u, o, m, q, dt.datetime.fromisoformat(d + " 12:00:00"))
            for d, u, o, m, q in raw
        ],
        ORDER_LINES,
    )
    stock = spark.createDataFrame(
        [
            (dt.date.fromisoformat(d), m, q)
            for d, m, q in [
                ("2021-01-01", 1, 10),
                ("2021-01-01", 3, 8),
                ("2021-02-01", 1, 10),
                ("2021-02-01", 2, 5),
                ("2021-03-01", 3, 6),
                ("2021-04-01", 5, 10),
            ]
        ],
        STOCK,
    )
    return lines, stock, meals


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_costs_and_bills(tables):
    lines, stock, meals = tables
    assert fin.total_cost(stock, meals).first()["cost"] == D("395.00")
    bills = [fin.user_bill(lines, meals, u).first()["revenue"] for u in range(1, 6)]
    assert bills == [D(v) for v in ("150", "300", "250", "40", "100")]
    assert fin.user_bill(lines, meals, 999).first()["revenue"] is None
    assert rows(fin.top_meals_by_cost(stock, meals, n=2), "meal_id", "cost") == [(1, D("80")), (3, D("280"))]
    assert fin.avg_period_cost(stock, meals, months=(1, 2)).first()["avg_cost"] == D("122.50")


def test_weeks_start_on_the_chosen_day(tables):
    lines, _, meals = tables
    monday = fin.revenue_by_period(lines, meals, "week", months=[1])
    assert rows(monday, "period", "revenue") == [(dt.date(2020, 12, 28), D("80")), (dt.date(2021, 1, 4), D("250"))]
    sunday = fin.revenue_by_period(lines, meals, "week", months=[1], week_start=7)
    assert rows(sunday, "period", "revenue") == [(dt.date(2020, 12, 27), D("30")), (dt.date(2021, 1, 3), D("300"))]


def test_profit(tables):
    lines, stock, meals = tables
    assert rows(fin.profit(lines, stock, meals), "eatery", "profit") == [
        ("North Grill", D("95")),
        ("South Bowl", D("370")),
    ]
    assert rows(fin.profit(lines, stock, meals, by="period"), "period", "profit") == [
        (JAN, D("130")),
        (FEB, D("85")),
        (MAR, D("130")),
    ]


def test_registrations_and_active_users(tables):
    lines, _, _ = tables
    regs = us.registrations(lines, cumulative=True)
    assert rows(regs, "period", "new_users", "total_users") == [(JAN, 3, 3), (FEB, 1, 4), (MAY, 1, 5)]
    mau = us.active_users(lines)
    assert rows(mau, "period", "active_users") == [(JAN, 3), (FEB, 2), (MAR, 1), (MAY, 2)]
    prev = ser.with_previous(mau, "active_users")
    assert [r["previous"] for r in prev.orderBy("period").collect()] == [0, 3, 2, 1]
    by_value = ser.with_previous(mau, "active_users", order_by="active_users")
    assert rows(by_value, "period", "previous") == [(JAN, 2), (FEB, 1), (MAR, 0), (MAY, 2)]
    delta = ser.with_delta(mau, "active_users")
    assert [r["delta"] for r in delta.orderBy("period").collect()] == [3, -1, -1, 1]
    growth = ser.with_growth(mau, "active_users")
    assert [r["growth"] for r in growth.orderBy("period").collect()] == [D(v) for v in ("2.00", "-0.33", "-0.50", "1.00")]
    orders = ser.with_growth(us.order_counts(lines), "orders")
    assert [r["growth"] for r in orders.orderBy("period").collect()] == [D(v) for v in ("2.00", "-0.33", "-0.50", "1.00")]


def test_retention_and_lifecycle(tables):
    lines, _, _ = tables
    ret = us.retention(lines)
    assert [r["retention_rate"] for r in ret.orderBy("period").collect()] == [D(v) for v in ("0.33", "0", "0", "0")]
    life = us.lifecycle(lines)
    assert rows(life, "period", "new_users", "retained_users", "resurrected_users") == [
        (JAN, 3, 0, 0),
        (FEB, 1, 1, 0),
        (MAR, 0, 0, 1),
        (MAY, 1, 0, 1),
    ]


def test_lifecycle_adds_up_to_active_users(tables):
    lines, _, _ = tables
    life = us.lifecycle(lines).withColumn(
        "total", F.col("new_users") + F.col("retained_users") + F.col("resurrected_users")
    )
    assert rows(life, "period", "total") == rows(us.active_users(lines), "period", "active_users")


def test_unit_economics(tables):
    lines, _, meals = tables
    ur = rel.user_revenue(lines, meals)
    assert ue.arpu(ur).first()["arpu"] == D("168.00")
    avg = ue.avg_orders_per_user(rel.user_orders(lines)).first()
    assert (avg["avg_orders"], avg["avg_orders_int"]) == (D("1.60"), 1)
    hist = dist.histogram(ur, "revenue", digits=-2)
    assert rows(hist, "bin", "users") == [(D("0"), 1), (D("100"), 1), (D("200"), 1), (D("300"), 2)]
    oh = dist.histogram(rel.user_orders(lines), "orders")
    assert rows(oh, "bin", "users") == [(1, 2), (2, 3)]
    b = dist.buckets(ur, "revenue", [150, 300], ["low", "mid", "high"])
    assert rows(b, "bucket", "users") == [("high", 1), ("low", 2), ("mid", 2)]
    q = dist.quartile_frame(ur, "revenue").first()
    assert (q["mean"], q["p25"], q["p50"], q["p75"]) == (168.0, D("100"), D("150"), D("250"))
    values = dist.quartile_values(dist.quartile_frame(ur, "revenue"))
    assert dist.count_in_iqr(ur, "revenue", values).first()["users"] == 1
    assert dist.skew_of(values) == "positive"


def test_counts_add_up_to_users(tables):
    lines, _, meals = tables
    ur = rel.user_revenue(lines, meals)
    n = ur.count()
    assert dist.histogram(ur, "revenue", -2).agg(F.sum("users")).first()[0] == n
    assert dist.buckets(ur, "revenue", [150, 300], ["a", "b", "c"]).agg(F.sum("users")).first()[0] == n


def test_top_users_and_rank_pivot(tables):
    lines, _, meals = tables
    top = rep.top_users(lines, n=2, months=[1])
    assert rows(top, "user_id", "orders", "rank") == [(1, 1, 1), (2, 1, 1)]
    piv = rep.rank_pivot(lines, meals, ["2021-01-01", "2021-04-01"], grain="quarter")
    assert rows(piv, "eatery", "p_2021_01_01", "p_2021_04_01") == [
        ("East Bakery", 2, None),
        ("North Grill", 2, 1),
        ("South Bowl", 1, 1),
    ]


def test_pivot_cells_sum_to_long_form(tables):
    lines, _, meals = tables
    piv = rep.revenue_pivot(lines, meals, ["2021-01-01", "2021-02-01", "2021-03-01"])
    cells = piv.select(
        F.coalesce(F.sum("p_2021_01_01"), F.lit(0))
        + F.coalesce(F.sum("p_2021_02_01"), F.lit(0))
        + F.coalesce(F.sum("p_2021_03_01"), F.lit(0))
    ).first()[0]
    long = fin.revenue_by_period(lines.where(F.month("order_date") <= 3), meals, "month").agg(F.sum("revenue")).first()[0]
    assert cells == long


def test_large_catalogue_path_gives_the_same_answers(tables):
    lines, _, meals = tables
    keys = ["user_id", F.trunc("order_date", "month").alias("period")]
    small = rel.sales_by(lines, meals, keys, meal_keys=["eatery"], with_units=True)
    large = rel.sales_by(lines, meals, keys, meal_keys=["eatery"], with_units=True, max_broadcast_bytes=0)
    cols = ("user_id", "period", "eatery", "revenue", "units")
    assert rows(small, *cols) == rows(large, *cols)


def test_large_catalogue_path_with_meal_keys(tables):
    lines, _, meals = tables
    small = rel.sales_by(lines, meals, ["meal_id"], with_units=True)
    large = rel.sales_by(lines, meals, ["meal_id"], with_units=True, max_broadcast_bytes=0)
    assert rows(small, "meal_id", "revenue", "units") == rows(large, "meal_id", "revenue", "units")
    assert rows(small, "meal_id", "revenue") == [(1, D("170")), (2, D("10")), (3, D("650")), (4, D("10"))]


def test_large_catalogue_path_of_user_reports(tables, spark):
    lines, _, meals = tables
    segments = spark.createDataFrame([(1, "gold", dt.datetime(2021, 1, 1))], USER_SEGMENTS)
    for report in (
        us.new_vs_returning_revenue,
        lambda *t, **size: us.segment_activity(*t, segments, **size),
        rep.eatery_user_rank,
    ):
        small, large = report(lines, meals), report(lines, meals, max_broadcast_bytes=0)
        want, got = (sorted(map(tuple, df.collect()), key=str) for df in (small, large))
        assert want and got == want


def test_skew_split_join_equals_the_plain_join(tables):
    lines, _, meals = tables
    dim = meals.select("meal_id", "meal_price")
    for hot in (0, 1, 2, 100):
        split = rel.skew_split_join(lines, dim, "meal_id", hot_keys=hot)
        plain = lines.join(dim, "meal_id")
        assert rows(split, "order_id", "meal_id", "meal_price") == rows(plain, "order_id", "meal_id", "meal_price")
    priced = rel.priced_lines(lines, meals, max_broadcast_bytes=0)
    assert rows(priced, "order_id", "meal_id", "revenue") == rows(rel.priced_lines(lines, meals), "order_id", "meal_id", "revenue")


def test_repartitioned_input_changes_nothing(tables):
    lines, stock, meals = tables
    a = us.kpi_dashboard(lines)
    b = us.kpi_dashboard(lines.repartition(7, "order_id"))
    assert rows(a, *a.columns) == rows(b, *b.columns)


def test_margin_of_units_sold(tables):
    lines, _, meals = tables
    got = {(r["meal_id"], r["period"]): tuple(r)[2:] for r in fin.sold_margin(lines, meals).collect()}
    assert got[(1, FEB)] == (12, D("120.00"), D("48.00"), D("72.00"))
    assert got[(3, JAN)] == (6, D("300.00"), D("120.00"), D("180.00"))


def test_retention_of_a_restaurants_customers(tables):
    lines, _, meals = tables
    got = {(r["eatery"], r["period"]): tuple(r)[2:] for r in us.eatery_retention(lines, meals).collect()}
    # User 1 orders there in January and February, user 4 in May only.
    assert got[("North Grill", JAN)] == (2, 1, 1, D("0.50"), D("0.50"))
    assert got[("North Grill", dt.date(2021, 4, 1))] == (1, 0, 0, D("0.00"), D("0.00"))


def test_profit_of_meals_without_a_restaurant(spark):
    meals = spark.createDataFrame([(1, None, D("10"), D("4")), (2, "A", D("3"), D("1"))], MEALS)
    day = dt.date(2021, 1, 1)
    lines = spark.createDataFrame([(day, 1, 1, 1, 3, dt.datetime(2021, 1, 1)), (day, 1, 1, 2, 1, dt.datetime(2021, 1, 1))], ORDER_LINES)
    stock = spark.createDataFrame([(day, 1, 5), (day, 2, 9)], STOCK)
    got = {r["eatery"]: r["profit"] for r in fin.profit(lines, stock, meals).collect()}
    assert got == {None: D("10.00"), "A": D("-6.00")}


def by_key(df, n=1):
    """Rows as a dict from the first ``n`` columns to the others."""
    out = {tuple(r)[:n]: tuple(r)[n:] for r in df.collect()}
    return {k[0]: v for k, v in out.items()} if n == 1 else out


def test_weekly_and_daily_retention(spark):
    days = [(dt.date(2020, 12, 30), 1), (dt.date(2021, 1, 5), 1), (dt.date(2021, 1, 6), 2), (dt.date(2021, 1, 7), 2)]
    lines = spark.createDataFrame(days, "order_date date, user_id bigint")
    week = dt.date(2020, 12, 28)
    assert by_key(us.retention(lines, "week")) == {week: (1, 1, D("1.00")), dt.date(2021, 1, 4): (2, 0, D("0.00"))}
    assert by_key(us.lifecycle(lines, "week")) == {week: (1, 0, 0), dt.date(2021, 1, 4): (1, 1, 0)}
    assert by_key(us.retention(lines, "day"))[dt.date(2021, 1, 6)] == (1, 1, D("1.00"))


def test_date_ranges(tables):
    lines, stock, meals = tables
    assert fin.total_cost(stock, meals, start="2021-02-01", end="2021-04-01").first()["cost"] == D("165.00")
    assert rows(fin.revenue_by_period(lines, meals, "month", start="2021-02-11"), "period", "revenue") == [
        (FEB, D("10")),
        (MAR, D("250")),
        (MAY, D("130")),
    ]
    assert by_key(fin.top_meals_by_cost(stock, meals, end="2021-02-01")) == {3: (D("160"),), 1: (D("40"),)}
    assert fin.avg_period_cost(stock, meals, start="2021-03-01").first()["avg_cost"] == D("75.00")
    assert rows(fin.profit(lines, stock, meals, by="period", end="2021-02-01"), "period", "profit") == [(JAN, D("130"))]
    assert by_key(fin.top_meals_by_revenue(lines, meals, n=1, start="2021-05-21")) == {3: ("South Bowl", 2, D("100"))}


def test_stickiness_and_alerts(tables):
    lines, _, _ = tables
    assert by_key(us.stickiness(lines)) == {
        JAN: (D("0.10"), 3, D("0.0323")),
        FEB: (D("0.07"), 2, D("0.0357")),
        MAR: (D("0.03"), 1, D("0.0323")),
        MAY: (D("0.06"), 2, D("0.0323")),
    }
    assert by_key(us.mau_alerts(lines)) == {
        JAN: (3, D("2.00"), False, "none"),
        FEB: (2, D("-0.33"), True, "red"),
        MAR: (1, D("-0.50"), True, "red"),
        MAY: (2, D("1.00"), False, "none"),
    }


def test_kpi_report(tables):
    lines, _, _ = tables
    none = D("0.00")
    assert by_key(us.kpi_dashboard(lines)) == {
        JAN: (3, 3, 3, D("2.00"), 3, D("2.00"), D("0.33"), D("0.0323")),
        FEB: (1, 4, 2, D("-0.33"), 2, D("-0.33"), none, D("0.0357")),
        MAR: (0, 4, 1, D("-0.50"), 1, D("-0.50"), none, D("0.0323")),
        MAY: (1, 5, 2, D("1.00"), 2, D("1.00"), none, D("0.0323")),
    }


def test_cohorts(tables):
    lines, _, meals = tables
    third = D("0.3333")
    assert by_key(us.cohort_activity(lines), 2) == {
        (JAN, 0): (3, 3, D("1.0000")),
        (JAN, 1): (1, 3, third),
        (JAN, 2): (1, 3, third),
        (FEB, 0): (1, 1, D("1.0000")),
        (FEB, 3): (1, 1, D("1.0000")),
        (MAY, 0): (1, 1, D("1.0000")),
    }
    assert by_key(ue.cohort_revenue(lines, meals), 2) == {
        (JAN, 0): (D("330"), D("330")),
        (JAN, 1): (D("120"), D("450")),
        (JAN, 2): (D("250"), D("700")),
        (FEB, 0): (D("10"), D("10")),
        (FEB, 3): (D("30"), D("40")),
        (MAY, 0): (D("100"), D("100")),
    }


def test_stock_against_sales(tables):
    lines, stock, meals = tables
    assert by_key(fin.oversold_meals(lines, stock, meals), 2) == {
        (2, JAN): (4, 0, 4),
        (1, FEB): (12, 10, 2),
        (4, FEB): (2, 0, 2),
        (1, MAY): (3, 0, 3),
        (3, MAY): (2, 0, 2),
    }
    through = by_key(fin.sell_through(lines, stock, meals), 2)
    assert through[(1, JAN)] == (2, 10, D("0.2000"))
    assert through[(2, JAN)] == (4, 0, None)
    assert through[(5, dt.date(2021, 4, 1))] == (0, 10, D("0.0000"))


def test_finance_reports(tables):
    lines, stock, meals = tables
    apr = dt.date(2021, 4, 1)
    assert by_key(fin.finance_summary(lines, stock, meals)) == {
        JAN: (D("330"), D("200"), D("130"), D("0.3939")),
        FEB: (D("130"), D("45"), D("85"), D("0.6538")),
        MAR: (D("250"), D("120"), D("130"), D("0.5200")),
        apr: (D("0"), D("30"), D("-30"), None),
        MAY: (D("130"), D("0"), D("130"), D("1.0000")),
    }
    pnl = by_key(fin.eatery_period_pnl(lines, stock, meals), 2)
    assert len(pnl) == 8
    assert pnl[("North Grill", JAN)] == (D("30"), D("40"), D("-10"))
    assert pnl[("West Deli", apr)] == (D("0"), D("30"), D("-30"))
    top = by_key(fin.eatery_concentration(lines, meals, n=1))
    assert top[JAN] == (2, D("330"), D("300"), D("0.9091"), D("0.8347"))
    value = by_key(ue.period_order_value(lines, meals))
    assert value[JAN] == (D("330"), 3, D("110.00")) and value[MAY] == (D("130"), 2, D("65.00"))


def test_new_and_returning_users_and_best_users(tables):
    lines, _, meals = tables
    assert by_key(us.new_vs_returning_revenue(lines, meals)) == {
        JAN: (D("330"), D("0")),
        FEB: (D("10"), D("120")),
        MAR: (D("0"), D("250")),
        MAY: (D("100"), D("30")),
    }
    assert rows(rep.top_users_per_period(lines, n=1), "period", "user_id", "orders", "rank") == [
        (JAN, 1, 1, 1),
        (FEB, 1, 1, 1),
        (MAR, 2, 1, 1),
        (MAY, 4, 1, 1),
    ]


def test_customer_segments(spark, tables):
    lines, _, meals = tables
    day = dt.datetime(2021, 1, 1)
    segments = spark.createDataFrame(
        [(1, "office", day), (1, "family", day + dt.timedelta(1)), (2, "family", day)],
        "user_id bigint, segment string, updated_at timestamp_ntz",
    )
    assert by_key(ue.arpu_by_segment(lines, meals, segments)) == {"family": (2, D("225.00")), None: (3, D("130.00"))}
    kept = by_key(us.segment_retention(lines, segments), 2)
    assert kept[("family", JAN)] == (2, 1, D("0.50")) and kept[(None, MAY)] == (2, 0, D("0.00"))


def test_defect_report(tables):
    lines, stock, meals = tables
    odd = lines.limit(0).union(lines.where("order_id = 108")).union(lines.where("order_id = 108"))
    unknown = lines.where("order_id = 107").withColumn("meal_id", F.lit(99).cast("long")).withColumn("order_quantity", F.lit(0))
    late = lines.where("order_id = 106").withColumn("received_at", F.lit("2021-03-13 00:00:00").cast("timestamp_ntz"))
    nobody = late.withColumn("user_id", F.lit(None).cast("long"))
    got = by_key(quality_report(odd.union(unknown).union(late).union(nobody), stock, meals), 2)
    assert {check: n for (table, check), (n,) in got.items() if table == "order_lines"} == {
        "rows": 5,
        "repeated_rows": 1,
        "null_user": 1,
        "null_meal": 0,
        "unknown_meal": 1,
        "null_quantity": 0,
        "nonpositive_quantity": 1,
        "late_over_7_days": 2,
    }
    assert got[("stock", "rows")] == (6,) and got[("stock", "not_first_of_month")] == (0,)


def test_date_labels(spark):
    days = spark.createDataFrame([(dt.date(2018, 6, 1),), (dt.date(2021, 9, 4),)], "order_date date")
    got = by_key(rep.date_report(days, ["custom", "long", "executive", "full", "short"]))
    assert got == {
        dt.date(2018, 6, 1): (
            "01 viernes, junio 2018",
            "viernes, 1 de junio de 2018",
            "viernes 01, junio de 2018",
            "viernes 01 de junio del 2018",
            "vie 01-jun 2018",
        ),
        dt.date(2021, 9, 4): (
            "04 sábado, setiembre 2021",
            "sábado, 4 de setiembre de 2021",
            "sábado 04, setiembre de 2021",
            "sábado 04 de setiembre del 2021",
            "sáb 04-set 2021",
        ),
    }


def test_the_mean_is_not_rounded(spark):
    revenue = spark.createDataFrame([(1, D("100")), (2, D("100")), (3, D("100.01"))], "user_id int, revenue decimal(38,2)")
    assert dist.quartile_frame(revenue, "revenue").first()["mean"] == 300.01 / 3
