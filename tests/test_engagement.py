"""Waits between orders by hand, and audiences larger than a sketch holds. All users are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizmetrics.operators import engagement
from bizmetrics.sources.tables import USER_SEGMENTS


def test_waits_that_are_still_open_count_as_long_as_they_can_be_seen(spark):
    # User 1 returns after 2 days and again after 5; user 2 after 2; user 3 never, seen for 4 days.
    days = [(1, 1), (1, 3), (1, 8), (2, 1), (2, 3), (2, 3), (3, 4), (None, 30)]
    lines = spark.createDataFrame([(u, dt.date(2024, 1, d)) for u, d in days], "user_id bigint, order_date date")
    got = sorted(tuple(r) for r in engagement.time_to_next_order(lines).collect())
    assert [r[:4] for r in got] == [(False, 5, 2, 1), (True, 2, 3, 2)]
    assert [r[4] for r in got] == [pytest.approx(1 / 2), pytest.approx(1 / 3)]


def test_audiences_larger_than_a_sketch(spark):
    users = spark.range(120_000).withColumnRenamed("id", "user_id")
    start = F.lit("2024-01-01").cast("date")
    lines = users.withColumn("order_date", F.date_add(start, (F.col("user_id") % 60).cast("int")))
    segments = users.where("user_id % 3 = 0").select("user_id", F.lit("a").alias("segment"), F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("updated_at"))
    summary = engagement.daily_audience(lines, segments.to(USER_SEGMENTS))
    rows = engagement.audience_overlap(summary, ("2024-01-01", "2024-01-31"), ("2024-01-16", "2024-03-01")).collect()
    got = {r.segment: r for r in rows}
    for segment, size in (("a", 40_000), (None, 80_000)):
        r = got[segment]
        for value, share in ((r.first_users, 30 / 60), (r.second_users, 45 / 60), (r.both_users, 15 / 60), (r.either_users, 1)):
            assert abs(value - share * size) < 0.05 * size * max(share, 0.5)
    apart = engagement.audience_overlap(summary, ("2024-01-01", "2024-01-02"), ("2025-01-01", "2025-02-01")).collect()
    assert {(r.second_users, r.both_users, r.either_users == r.first_users) for r in apart} == {(0.0, 0.0, True)}
