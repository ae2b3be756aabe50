"""Streaming jobs on small made-up arrival files, stopped and restarted between files."""

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal as D

import pytest

from bizmetrics.operators.users import kpi_dashboard
from bizmetrics.sources.tables import MEALS, ORDER_LINES
from bizmetrics.streaming import kpi_refresh, orders


def _line(order_day, user, order, meal, qty, received):
    return (
        dt.date.fromisoformat(order_day),
        user,
        order,
        meal,
        qty,
        dt.datetime.fromisoformat(received),
    )


# Made-up arrivals: each list is one delivered file, in arrival order.
WAVES = [
    [
        _line("2024-01-01", 1, 10, 1, 2, "2024-01-01 10:00:00"),
        _line("2024-01-01", 1, 10, 1, 2, "2024-01-01 10:00:00"),  # delivered twice
        _line("2024-01-01", 2, 11, 2, 1, "2024-01-02 09:00:00"),
    ],
    [
        _line("2024-01-01", 3, 12, 1, 5, "2024-01-09 10:00:00"),  # eight days late: dropped
        _line("2024-01-08", 3, 13, 2, 4, "2024-01-09 11:00:00"),
        _line("2024-01-08", None, 14, 99, 1, "2024-01-09 12:00:00"),  # unknown meal, no user
    ],
    [
        _line("2024-01-20", 4, 15, 1, 1, "2024-01-20 08:00:00"),
        _line("2023-12-15", 5, 16, 1, 1, "2024-01-20 09:00:00"),  # very late, still a user
    ],
]


def _land(spark, folder, index, rows):
    path = os.path.join(folder, f"arrival={index:03d}")
    spark.createDataFrame(rows, ORDER_LINES).coalesce(1).write.parquet(path)
    stamp = time.time() - 1000 + index
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))


def _run_waves(spark, start, waves=WAVES):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, checkpoint, target = f"{root}/landing", f"{root}/checkpoint", f"{root}/out"
    for i, rows in enumerate(waves):
        _land(spark, source, i, rows)
        query = start(orders.read_order_stream(spark, source, 1), target, checkpoint)
        query.awaitTermination()
        query.stop()
    return target


def _meals(spark):
    return spark.createDataFrame([(1, "North Grill", D("10"), D("4")), (2, "South Bowl", D("3"), D("1"))], MEALS)


def test_daily_revenue_closes_days_and_drops_late_lines(spark):
    meals = _meals(spark)
    target = _run_waves(spark, lambda s, t, c: orders.start_daily_revenue(s, meals, t, c))
    got = sorted(tuple(r) for r in orders.read_closed_days(spark, target).collect())
    # 2024-01-01: 2 x 10 once (the repeat counts once) + 1 x 3; the late line is not counted.
    # 2024-01-08 closes on 2024-01-16, passed by the last arrival; 2024-01-20 is still open.
    assert got == [
        (dt.date(2024, 1, 1), D("23.00"), 2),
        (dt.date(2024, 1, 8), D("12.00"), 1),
    ]


def test_a_stop_between_writes_loses_no_day(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, checkpoint, target = f"{root}/landing", f"{root}/checkpoint", f"{root}/out"

    def run():
        stream = orders.read_order_stream(spark, source, 1)
        orders.start_daily_revenue(stream, _meals(spark), target, checkpoint).awaitTermination()

    for i, rows in enumerate(WAVES):
        _land(spark, source, i, rows)
        for step in ("_daily_totals", "write_version"):
            with monkeypatch.context() as stopped:
                stopped.setattr(orders, step, lambda *_: 1 / 0)
                with pytest.raises(Exception, match="division by zero"):
                    run()
        run()
    got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert got == [(dt.date(2024, 1, 1), D("23.00"), 2), (dt.date(2024, 1, 8), D("12.00"), 1)]


def test_order_load_keeps_each_distinct_line_once(spark):
    target = _run_waves(spark, lambda s, t, c: orders.start_order_load(s, t, c))
    got = sorted((tuple(r) for r in orders.read_loaded_lines(spark, target).collect()), key=str)
    want = sorted({r for wave in WAVES for r in wave}, key=str)
    assert got == want


def test_monthly_active_users_count_late_lines(spark):
    target = _run_waves(spark, lambda s, t, c: orders.start_monthly_active_users(s, t, c))
    got = sorted(tuple(r) for r in orders.read_latest_version(spark, target).collect())
    assert got == [(dt.date(2023, 12, 1), 1), (dt.date(2024, 1, 1), 4)]


def test_monthly_active_users_keep_no_state_and_survive_a_replay(spark, monkeypatch):
    queries, write = [], orders.write_version

    def start(stream, target, checkpoint):
        queries.append(orders.start_monthly_active_users(stream, target, checkpoint))
        return queries[-1]

    def stop(df, root, version):
        raise RuntimeError("stopped before the counts are written")

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, checkpoint, target = f"{root}/landing", f"{root}/checkpoint", f"{root}/out"
    for i, rows in enumerate(WAVES):
        _land(spark, source, i, rows)
        monkeypatch.setattr(orders, "write_version", stop)
        with pytest.raises(Exception, match="stopped before"):
            start(orders.read_order_stream(spark, source, 1), target, checkpoint).awaitTermination()
        monkeypatch.setattr(orders, "write_version", write)
        start(orders.read_order_stream(spark, source, 1), target, checkpoint).awaitTermination()
    rows = {tuple(r) for r in orders.read_latest_version(spark, target).select("period", "active_users").collect()}
    assert rows == {(dt.date(2023, 12, 1), 1), (dt.date(2024, 1, 1), 4)}
    assert all(not p["stateOperators"] for q in queries for p in q.recentProgress)


def test_versions_are_written_once(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    df = spark.createDataFrame([(1,)], "x int")
    orders.write_version(df, root, 3)
    orders.write_version(df, root, 3)
    orders.write_version(spark.createDataFrame([(2,)], "x int"), root, 4)
    assert [tuple(r) for r in orders.read_latest_version(spark, root).collect()] == [(2,)]
    assert spark.read.parquet(root).count() == 2


def test_incremental_kpis_equal_the_batch_report(spark):
    target = _run_waves(spark, lambda s, t, c: kpi_refresh.start_kpi_refresh(s, t, c))
    got = kpi_refresh.current_kpis(spark, target)
    all_rows = spark.createDataFrame([r for wave in WAVES for r in wave], ORDER_LINES)
    want = kpi_dashboard(all_rows)
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_replayed_refresh_batch_changes_nothing(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "kpi")
    frames = [spark.createDataFrame(rows, ORDER_LINES) for rows in WAVES]
    kpi_refresh.refresh_batch(spark, frames[0], store, 0)
    kpi_refresh.refresh_batch(spark, frames[1], store, 1)
    # A stop after the batch's writes: the same batch id arrives again.
    kpi_refresh.refresh_batch(spark, frames[1], store, 1)
    kpi_refresh.refresh_batch(spark, frames[2], store, 2)
    got = kpi_refresh.current_kpis(spark, store)
    want = kpi_dashboard(spark.createDataFrame([r for wave in WAVES for r in wave], ORDER_LINES))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_lines_out_of_order_are_neither_lost_nor_doubled(spark):
    # Made-up arrivals: the third file is days older than the second, and repeats a line.
    waves = [WAVES[0], WAVES[2], [_line("2024-01-02", 8, 20, 1, 3, "2024-01-03 10:00:00"), WAVES[0][0]]]
    target = _run_waves(spark, lambda s, t, c: orders.start_order_load(s, t, c), waves)
    got = sorted((tuple(r) for r in orders.read_loaded_lines(spark, target).collect()), key=str)
    assert got == sorted({r for wave in waves for r in wave}, key=str)
    meals = _meals(spark)
    target = _run_waves(spark, lambda s, t, c: orders.start_daily_revenue(s, meals, t, c), waves)
    days = {r["order_date"]: r["revenue"] for r in orders.read_closed_days(spark, target).collect()}
    assert days == {dt.date(2024, 1, 1): D("23.00"), dt.date(2024, 1, 2): D("30.00")}


def test_a_half_written_batch_is_completed(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "lines")
    batch = spark.createDataFrame([r for wave in WAVES for r in wave], ORDER_LINES)
    orders.append_new_lines(batch.limit(3), target)
    orders.append_new_lines(batch, target)
    orders.append_new_lines(batch, target)
    assert orders.read_loaded_lines(spark, target).count() == batch.distinct().count()


def test_lines_in_order_are_appended_without_a_join(spark, monkeypatch):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "lines")
    first, later = (spark.createDataFrame(rows, ORDER_LINES) for rows in (WAVES[0], WAVES[2]))
    orders.append_new_lines(first, target)
    with monkeypatch.context() as watched:
        watched.setattr(type(later), "join", lambda *_: 1 / 0)
        orders.append_new_lines(later, target)
        with pytest.raises(ZeroDivisionError):
            orders.append_new_lines(first, target)
    assert orders.read_loaded_lines(spark, target).count() == 4


def test_kpi_history_holds_a_row_per_user_and_month(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "kpi")
    # Made-up lines: one user orders twice on each of three days.
    rows = [_line(f"2024-01-0{d}", 1, 10 * d + n, 1, 1, f"2024-01-0{d} 10:00:00") for d in (1, 2, 3) for n in (1, 2)]
    kpi_refresh.refresh_batch(spark, spark.createDataFrame(rows, ORDER_LINES), store, 0)
    users = spark.read.parquet(f"{store}/user_months").select("user_id", "days").collect()
    assert [tuple(r) for r in users] == [(1, 0b111)]
