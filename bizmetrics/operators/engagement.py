"""How often users come back: rolling activity, waits between orders, weekly flow and audiences.

Lines are first reduced to distinct days or weeks per user, so an account with very many
lines has a row per day. Series windows hold one row per day or week of the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.functions.numeric import ratio
from bizmetrics.functions.periods import in_range, shifted
from bizmetrics.operators.relations import activity
from bizmetrics.operators.users import current_segments

#: Sketches hold up to 2**14 users exactly; beyond that their error is about 1 %.
SKETCH_SIZE = 14


def _by_period(*group: str) -> Window:
    return Window.partitionBy(*group).orderBy("period")


def _without_gaps(series: DataFrame, present: str, days: int = 1) -> DataFrame:
    """``series`` with rows of zeros for missing periods, up to the last one where ``present`` isn't 0."""
    end = F.max(F.when(F.col(present) > 0, F.col("period"))).over(Window.partitionBy())
    following = F.coalesce(F.lead("period").over(_by_period()), F.date_add("period", days))
    step = F.expr(f"INTERVAL {days} DAYS")
    dated = series.withColumn("until", F.date_sub(following, days)).withColumn("end", end)
    dated = dated.withColumn("day", F.explode(F.sequence("period", "until", step)))
    values = [F.when(F.col("day") == F.col("period"), F.col(c)).otherwise(0).alias(c) for c in series.columns if c != "period"]
    return dated.where("day <= end").select(F.col("day").alias("period"), *values)


def rolling_active_users(lines: DataFrame, days: int = 28) -> DataFrame:
    """Users active on each day, and in the ``days`` days up to it, with the former's share.

    An active day makes a user count from then until their next active day, for ``days`` days
    at most. Starts and ends of these spans, added up day by day, give distinct users without
    a distinct count per window.
    """
    active = activity(lines, "day").withColumn("next", F.lead("period").over(_by_period("user_id")))
    end = F.least("next", F.date_add("period", days))
    edges = F.array(
        F.struct("period", F.lit(1).alias("daily"), F.lit(1).alias("change")),
        F.struct(end.alias("period"), F.lit(0).alias("daily"), F.lit(-1).alias("change")),
    )
    changes = active.select(F.explode(edges).alias("e")).groupBy("e.period").agg(
        F.sum("e.daily").alias("daily_users"), F.sum("e.change").alias("change")
    )
    running = _by_period().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = _without_gaps(changes, "daily_users").withColumn("active_users", F.sum("change").over(running))
    return counted.select(
        "period", "daily_users", "active_users",
        ratio("daily_users", "active_users", 4, result_type="decimal(20,4)").alias("stickiness"),
    )


def time_to_next_order(lines: DataFrame) -> DataFrame:
    """Survival curve of the wait for a user's next order day, after the first one and later ones.

    Users who haven't ordered again yet count as waiting for as long as they can be observed.
    Returns ``after_first, days, waiting, returned, share_not_returned``, with a row for each
    number of days after which someone came back.
    """
    days = activity(lines, "day")
    # One row: the last day on which anyone ordered.
    last = days.agg(F.max("period")).first()[0]
    waits = days.select(
        F.lag("period").over(_by_period("user_id")).isNull().alias("after_first"),
        F.lead("period").over(_by_period("user_id")).alias("next"),
        "period",
    )
    lasted = F.date_diff(F.coalesce("next", F.lit(last).cast("date")), "period")
    by_days = waits.groupBy("after_first", lasted.alias("days")).agg(
        F.count("*").alias("waits"), F.count("next").alias("returned")
    )
    group = Window.partitionBy("after_first")
    longer = group.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = by_days.withColumn("waiting", F.sum("waits").over(longer)).where("returned > 0")
    so_far = group.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stayed = F.product(1 - F.col("returned") / F.col("waiting")).over(so_far)
    return left.select("after_first", "days", "waiting", "returned", stayed.alias("share_not_returned"))


def user_flow(lines: DataFrame) -> DataFrame:
    """Each week's active users as new, retained and resurrected, with those lost since the week before.

    ``retention_rate`` is the share of a week's users who are active in the next one; it is 0
    in the last week, and null in weeks without users.
    """
    seen = activity(lines, "week").select("period", F.lag("period").over(_by_period("user_id")).alias("before"), F.lead("period").over(_by_period("user_id")).alias("next"))
    after, names = shifted("period", "week", 1), ("active_users", "new_users", "retained_users", "lost_users")

    def counted(period: F.Column, *flags) -> F.Column:
        return F.struct(period.alias("period"), *(F.lit(f).cast("int").alias(n) for f, n in zip(flags, names)))

    kept = F.coalesce(F.col("before") == shifted("period", "week", -1), F.lit(False))
    lost = F.coalesce(F.col("next") != after, F.lit(True))
    events = F.array(counted(F.col("period"), 1, F.col("before").isNull(), kept, 0), counted(after, 0, 0, 0, lost))
    weeks = seen.select(F.explode(events).alias("e")).groupBy("e.period").agg(*(F.sum(f"e.{n}").alias(n) for n in names))
    stayed = F.coalesce(F.lead("retained_users").over(_by_period()), F.lit(0))
    return _without_gaps(weeks, "active_users", 7).select(
        "period", "active_users", "new_users", "retained_users",
        (F.col("active_users") - F.col("new_users") - F.col("retained_users")).alias("resurrected_users"),
        "lost_users",
        ratio(stayed, "active_users", 2, result_type="decimal(20,2)").alias("retention_rate"),
    )


def daily_audience(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """A sketch of the users of each day and current segment: ``period, segment, users``.

    Users without a segment are the null one. A sketch has a fixed greatest size.
    """
    current = current_segments(segments).select("user_id", "segment")
    return activity(lines, "day").join(current, "user_id", "left").groupBy("period", "segment").agg(
        F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users")
    )


def audience_overlap(audience: DataFrame, first: Sequence[str], second: Sequence[str]) -> DataFrame:
    """Estimated users of each segment in two ranges of days, in both and in either.

    ``audience`` comes from :func:`daily_audience`. Ranges are a first day and the day after
    the last; they may overlap.
    """
    day_in = [in_range("period", *days) for days in (first, second)]
    used = audience.where(day_in[0] | day_in[1]).groupBy("segment").agg(
        *(F.theta_union_agg(F.when(inside, F.col("users")), SKETCH_SIZE).alias(n) for inside, n in zip(day_in, "ab"))
    )

    def estimate(sketch: F.Column) -> F.Column:
        return F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0))

    return used.select(
        "segment",
        estimate(F.col("a")).alias("first_users"),
        estimate(F.col("b")).alias("second_users"),
        estimate(F.theta_intersection("a", "b")).alias("both_users"),
        estimate(F.coalesce(F.theta_union("a", "b", SKETCH_SIZE), "a", "b")).alias("either_users"),
    )
