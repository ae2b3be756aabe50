"""Catalogue merge and current segments on small made-up histories."""

import datetime as dt
from decimal import Decimal as D

from bizmetrics.operators.quality import merge_meal_updates
from bizmetrics.operators.users import current_segments
from bizmetrics.sources.tables import MEAL_UPDATES, MEALS, USER_SEGMENTS

T1 = dt.datetime(2024, 1, 1, 10, 0)
T2 = dt.datetime(2024, 2, 1, 10, 0)


def test_latest_change_wins_and_deletes_remove(spark):
    meals = spark.createDataFrame(
        [
            (1, "Old Grill", D("10"), D("4")),
            (2, "Keep Me", D("5"), D("2")),
            (3, "Gone Soon", D("7"), D("3")),
            (4, "Tie Place", D("9"), D("4")),
            (5, "Price Less", D("6"), D("2")),
        ],
        MEALS,
    )
    updates = spark.createDataFrame(
        [
            (1, "Old Grill", D("11"), D("4"), "upsert", T1),
            (1, "New Grill", D("12"), None, "upsert", T2),
            (3, None, None, None, "delete", T2),
            (3, "Gone Soon", D("8"), D("3"), "upsert", T1),
            # Same instant: the delete wins over the upsert.
            (4, "Tie Place", D("9.5"), D("4"), "upsert", T2),
            (4, None, None, None, "delete", T2),
            # A later upsert without a price is ignored.
            (5, "Price Less", None, D("2"), "upsert", T2),
            # Same instant, two prices: the higher one wins; a repeated row changes nothing.
            (6, "Brand New", D("3"), D("1"), "upsert", T1),
            (6, "Brand New", D("4"), D("1"), "upsert", T1),
            (6, "Brand New", D("4"), D("1"), "upsert", T1),
        ],
        MEAL_UPDATES,
    )
    got = {r["meal_id"]: tuple(r)[1:] for r in merge_meal_updates(meals, updates).collect()}
    assert got == {
        1: ("New Grill", D("12.00"), None),
        2: ("Keep Me", D("5.00"), D("2.00")),
        5: ("Price Less", D("6.00"), D("2.00")),
        6: ("Brand New", D("4.00"), D("1.00")),
    }


def test_current_segment_latest_then_greatest_null_lowest(spark):
    rows = [
        (1, "student", T1),
        (1, "family", T2),
        (2, "office", T2),
        (2, "Office ", T2),
        (3, None, T2),
        (3, "senior", T2),
        (4, None, T2),
        (4, "premium", T1),
    ]
    got = {r["user_id"]: (r["segment"], r["updated_at"]) for r in current_segments(spark.createDataFrame(rows, USER_SEGMENTS)).collect()}
    assert got == {
        1: ("family", T2),
        2: ("office", T2),
        3: ("senior", T2),
        4: (None, T2),
    }
