"""User-centric KPIs: registrations, active users, retention, lifecycle, cohorts.

A user registers with their first order; there is no separate user table. Only lines with
a known ``user_id`` count as activity. Distinct counts never add up across periods (MAU is
not a sum of DAU), so every grain is counted from its own (period, user) pairs.

Per-user windows are partitioned by user and hold one row per active period of that user,
so even an account with a large share of all lines contributes only a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.functions.numeric import MONEY, ratio
from bizmetrics.functions.periods import months_between_periods, period_start, shifted
from bizmetrics.operators.relations import MAX_BROADCAST_BYTES, activity, registration_dates, sized_dimension
from bizmetrics.operators.series import growth_alerts


def _known_users(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("user_id").isNotNull())


def active_users(lines: DataFrame, grain: str = "month", week_start: int = 1) -> DataFrame:
    """Distinct users with a line in each period: ``period, active_users``."""
    return (
        _known_users(lines)
        .groupBy(period_start("order_date", grain, week_start).alias("period"))
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


def active_users_approx(lines: DataFrame, grain: str = "month", lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per period, as a double, from mergeable HLL sketches.

    Each task keeps a sketch of at most ``2**lg_k`` slots per period, so memory does not
    grow with the number of users. Small periods are counted from the sketch's exact
    list of hashed users; large ones have a relative standard error of about
    ``1.04 / sqrt(2**lg_k)`` (0.8 % for the default).
    """
    sketch = F.hll_sketch_agg("user_id", lg_k)
    return (
        _known_users(lines)
        .groupBy(period_start("order_date", grain).alias("period"))
        .agg(F.hll_sketch_estimate(sketch).cast("double").alias("active_users"))
    )


def registrations(lines: DataFrame, grain: str = "month", cumulative: bool = False) -> DataFrame:
    """Users whose first order falls in each period: ``period, new_users``.

    With ``cumulative`` adds ``total_users``, the running count of registered users.
    """
    out = (
        registration_dates(lines)
        .groupBy(period_start("first_order_date", grain).alias("period"))
        .agg(F.count("*").alias("new_users"))
    )
    if cumulative:
        w = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn("total_users", F.sum("new_users").over(w).cast("long"))
    return out


def order_counts(lines: DataFrame, grain: str = "month") -> DataFrame:
    """Distinct orders per period over all lines: ``period, orders``."""
    return lines.groupBy(period_start("order_date", grain).alias("period")).agg(
        F.count_distinct("order_id").alias("orders")
    )


def retention(lines: DataFrame, grain: str = "month") -> DataFrame:
    """Share of a period's users active again in the next calendar period.

    Labelled with the earlier period; the last period has 0 retained users because the
    next one is not observed yet. Output: ``period, active_users, retained_users,
    retention_rate`` (two decimals).
    """
    return retention_from_activity(activity(lines, grain), grain)


def retention_from_activity(
    pairs: DataFrame, grain: str = "month", by: tuple[str, ...] = ()
) -> DataFrame:
    """:func:`retention` from distinct (``period``, ``user_id``) pairs, per ``by`` columns.

    ``by`` columns must be attributes of the user (such as a segment), so that a user's
    periods all fall in one group.
    """
    w = Window.partitionBy("user_id").orderBy("period")
    nxt = F.lead("period").over(w)
    flagged = pairs.withColumn("kept", nxt == shifted("period", grain, 1))
    return (
        flagged.groupBy(*by, "period")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("kept")).alias("retained_users"),
        )
        .withColumn(
            "retention_rate",
            ratio("retained_users", "active_users", 2, result_type="decimal(20,2)"),
        )
    )


def lifecycle(lines: DataFrame, grain: str = "month") -> DataFrame:
    """Split each period's active users into new, retained and resurrected.

    New users are in their first active period; retained users were active in the
    previous calendar period; resurrected users were active before, but not then.
    """
    pairs = activity(lines, grain)
    w = Window.partitionBy("user_id").orderBy("period")
    prev = F.lag("period").over(w)
    labelled = pairs.withColumn(
        "state",
        F.when(prev.isNull(), "new")
        .when(prev == shifted("period", grain, -1), "retained")
        .otherwise("resurrected"),
    )
    return labelled.groupBy("period").agg(
        F.count_if(F.col("state") == "new").alias("new_users"),
        F.count_if(F.col("state") == "retained").alias("retained_users"),
        F.count_if(F.col("state") == "resurrected").alias("resurrected_users"),
    )


def cohort_activity(lines: DataFrame) -> DataFrame:
    """Active users of each monthly registration cohort by months since registration."""
    pairs = activity(lines, "month")
    with_cohort = pairs.withColumn(
        "cohort", F.min("period").over(Window.partitionBy("user_id"))
    )
    counts = with_cohort.groupBy(
        "cohort", months_between_periods(F.col("period"), F.col("cohort")).alias("months_since")
    ).agg(F.count("*").alias("users"))
    # One row per (cohort, month offset): a cohort window holds at most one row per month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("users"))).over(
        Window.partitionBy("cohort")
    )
    return (
        counts.withColumn("cohort_size", size.cast("long"))
        .withColumn("rate", ratio("users", "cohort_size", 4, result_type="decimal(20,4)"))
        .select("cohort", "months_since", "users", "cohort_size", "rate")
    )


def stickiness(lines: DataFrame) -> DataFrame:
    """Average DAU over MAU per month.

    ``avg_dau`` is the number of distinct (day, user) pairs over the calendar days of the
    month (two decimals); ``stickiness`` is that over MAU (four decimals).
    """
    daily = (
        _known_users(lines)
        .select("order_date", "user_id")
        .distinct()
        .groupBy(period_start("order_date", "month").alias("period"), "user_id")
        .agg(F.count("*").alias("days"))
    )
    monthly = daily.groupBy("period").agg(
        F.sum("days").alias("pairs"), F.count("*").alias("mau")
    )
    ndays = F.dayofmonth(F.last_day("period"))
    return monthly.select(
        "period",
        ratio("pairs", ndays, 2, result_type="decimal(20,2)").alias("avg_dau"),
        "mau",
        ratio("pairs", ndays * F.col("mau"), 4, result_type="decimal(20,4)").alias("stickiness"),
    )


def mau_alerts(lines: DataFrame, yellow: float = -0.02, red: float = -0.05) -> DataFrame:
    """Monthly active users with growth and a red / yellow / none decline flag."""
    return growth_alerts(active_users(lines, "month"), "active_users", yellow, red).select(
        "period", "active_users", "growth", "declined", "flag"
    )


def _monthly_user_revenue(lines: DataFrame, meals: DataFrame, max_broadcast_bytes: int) -> DataFrame:
    """Revenue of every user in every month with a line; null where none could be priced."""
    dim, small = sized_dimension(meals.select("meal_id", "meal_price"), max_broadcast_bytes)
    by = ["user_id", period_start("order_date", "month").alias("period")]
    sold = _known_users(lines)
    if not small:
        # A large catalogue is joined with one row per user, month and meal.
        sold = sold.groupBy(*by, "meal_id").agg(F.sum("order_quantity").alias("order_quantity"))
        by = ["user_id", "period"]
    revenue = F.sum(F.col("order_quantity") * F.col("meal_price"))
    return sold.join(dim, "meal_id", "left").groupBy(*by).agg(revenue.alias("revenue"))


def new_vs_returning_revenue(
    lines: DataFrame, meals: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Monthly revenue from users in their registration month versus returning users."""
    per_user = (
        _monthly_user_revenue(lines, meals, max_broadcast_bytes)
        .withColumn("registered", F.min("period").over(Window.partitionBy("user_id")))
        .where(F.col("revenue").isNotNull())
    )
    is_new = F.col("period") == F.col("registered")
    return per_user.groupBy("period").agg(
        F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), F.lit(0)).cast(MONEY).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), F.lit(0)).cast(MONEY).alias("returning_revenue"),
    )


def current_segments(segments: DataFrame) -> DataFrame:
    """Each user's segment on their latest row; ties to the greatest value, null lowest.

    One pass of ``max_by`` per user: the latest instant first, then the greatest segment.
    Segment text is kept exactly as given.
    """
    latest = segments.groupBy("user_id").agg(
        F.max_by(
            F.struct("segment", "updated_at"),
            F.struct("updated_at", F.coalesce(F.col("segment").isNotNull(), F.lit(False)), "segment"),
        ).alias("cur")
    )
    return latest.select("user_id", "cur.segment", "cur.updated_at")


def segment_activity(
    lines: DataFrame, meals: DataFrame, segments: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Monthly active users and revenue per current customer segment."""
    per_user = _monthly_user_revenue(lines, meals, max_broadcast_bytes)
    seg = current_segments(segments).select("user_id", "segment")
    return (
        per_user.join(seg, "user_id", "left")
        .groupBy("segment", "period")
        .agg(
            F.count("*").alias("active_users"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        )
    )


def kpi_base(lines: DataFrame) -> DataFrame:
    """Per-month counts behind the KPI report, one row per month with order lines.

    Columns: ``period, new_users, active_users, retained_users, orders, pairs`` where
    ``pairs`` counts distinct (day, user) pairs.

    All user counts come from one row per user and active month, so the lines are scanned
    twice: once for those rows and once for distinct orders.
    """
    user_months = (
        _known_users(lines)
        .select("order_date", "user_id")
        .distinct()
        .groupBy("user_id", period_start("order_date", "month").alias("period"))
        .agg(F.count("*").alias("days"))
    )
    return kpi_base_from_months(user_months, order_counts(lines))


def kpi_base_from_months(
    user_months: DataFrame, orders: DataFrame, registrations_by_month: DataFrame | None = None
) -> DataFrame:
    """:func:`kpi_base` from one row per user and active month and from the orders of each month.

    ``user_months`` holds ``user_id, period, days``, with the number of days that the user was
    active; ``orders`` holds ``period, orders``. ``registrations_by_month`` (``period,
    new_users``) overrides the registrations counted from ``user_months``, for a caller that
    holds only some months of them.
    """
    w = Window.partitionBy("user_id").orderBy("period")
    users = (
        user_months.withColumn("first", F.lag("period").over(w).isNull())
        .withColumn("kept", F.lead("period").over(w) == shifted("period", "month", 1))
        .groupBy("period")
        .agg(
            F.count_if("first").alias("new_users"),
            F.count("*").alias("active_users"),
            F.count_if("kept").alias("retained_users"),
            F.sum("days").alias("pairs"),
        )
    )
    # Every side holds one row per month, so these joins are between small tables.
    if registrations_by_month is not None:
        users = users.drop("new_users").join(registrations_by_month, "period", "left")
    return orders.join(users, "period", "left").select(
        "period",
        F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
        "active_users",
        "retained_users",
        "orders",
        "pairs",
    )


def kpi_from_base(base: DataFrame) -> DataFrame:
    """The monthly user-KPI report from :func:`kpi_base` rows.

    Growth compares each month with the previous month that had activity (1 before the
    first); the running total of registrations carries through months without any. All
    of it is one pass of windows over the base, which holds one row per month.
    """
    running = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)

    def growth(col: str) -> F.Column:
        prev = F.coalesce(F.last(col, ignorenulls=True).over(before), F.lit(1))
        g = ratio(F.col(col) - prev, prev, 2, result_type="decimal(20,2)")
        return F.when(F.col(col).isNotNull(), g)

    ndays = F.dayofmonth(F.last_day("period"))
    return base.select(
        "period",
        "new_users",
        F.sum("new_users").over(running).cast("long").alias("total_users"),
        "active_users",
        growth("active_users").alias("growth"),
        "orders",
        growth("orders").alias("order_growth"),
        ratio("retained_users", "active_users", 2, result_type="decimal(20,2)").alias(
            "retention_rate"
        ),
        ratio("pairs", ndays * F.col("active_users"), 4, result_type="decimal(20,4)").alias(
            "stickiness"
        ),
    )


def kpi_dashboard(lines: DataFrame) -> DataFrame:
    """The monthly user-KPI report, one row per month with order lines.

    Columns: registrations and their running total, active users and growth, distinct
    orders and their growth, next-month retention and stickiness.
    """
    return kpi_from_base(kpi_base(lines))


def segment_retention(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Next-month retention per current customer segment and month.

    Users without a current segment form the null segment. Output: ``segment, period,
    active_users, retained_users, retention_rate``.
    """
    seg = current_segments(segments).select("user_id", "segment")
    pairs = activity(lines, "month").join(seg, "user_id", "left")
    return retention_from_activity(pairs, "month", by=("segment",))


def eatery_retention(lines: DataFrame, meals: DataFrame) -> DataFrame:
    """How many of each restaurant's monthly customers order again the next month, per quarter.

    ``retained`` counts those who order anywhere, ``returned`` those who order from the same
    restaurant. A null restaurant is a group of its own.
    """
    months = activity(lines, "month").withColumnRenamed("period", "month")

    def next_month(*who: str):
        following = F.lead("month").over(Window.partitionBy(*who).orderBy("month"))
        return F.coalesce(following == shifted("month", "month", 1), F.lit(False))

    again = months.withColumn("again", next_month("user_id"))
    visits = (
        lines.where(F.col("user_id").isNotNull() & F.col("meal_id").isNotNull())
        .select("meal_id", "user_id", period_start("order_date", "month").alias("month"))
        .distinct()
        .join(meals.select("meal_id", "eatery"), "meal_id")
        .select("eatery", "user_id", "month")
        .distinct()
        .withColumn("back", next_month("eatery", "user_id"))
    )
    counted = (
        visits.join(again, ["user_id", "month"])
        .groupBy("eatery", period_start("month", "quarter").alias("period"))
        .agg(
            F.count("*").alias("customer_months"),
            F.count_if("again").alias("retained"),
            F.count_if("back").alias("returned"),
        )
    )
    return counted.select(
        "*",
        ratio("retained", "customer_months", 2, result_type="decimal(20,2)").alias("retention_rate"),
        ratio("returned", "customer_months", 2, result_type="decimal(20,2)").alias("return_rate"),
    )
