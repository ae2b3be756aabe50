"""User KPI jobs: registrations, active users, growth, retention, cohorts, segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizmetrics.operators import engagement
from bizmetrics.operators import series as ser
from bizmetrics.operators import users as us
from bizmetrics.operators.relations import activity, first_orders
from bizmetrics.plans.output import persist
from bizmetrics.sources import tables as tb


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users per month; a user registers with their first order."""
    return us.registrations(tb.order_lines(spark, data_dir)).orderBy("period")


def registrations_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users per month with the cumulative number of registered users."""
    return us.registrations(tb.order_lines(spark, data_dir), cumulative=True).orderBy("period")


def mau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active users."""
    return us.active_users(tb.order_lines(spark, data_dir), "month").orderBy("period")


def dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users."""
    return us.active_users(tb.order_lines(spark, data_dir), "day").orderBy("period")


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per Monday-start week."""
    return us.active_users(tb.order_lines(spark, data_dir), "week").orderBy("period")


def quarterly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per calendar quarter."""
    return us.active_users(tb.order_lines(spark, data_dir), "quarter").orderBy("period")


def mau_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated monthly active users from fixed-size sketches."""
    return us.active_users_approx(tb.order_lines(spark, data_dir), "month").orderBy("period")


def dau_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated daily active users from fixed-size sketches."""
    return us.active_users_approx(tb.order_lines(spark, data_dir), "day").orderBy("period")


def mau_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active users beside the previous active month's value (0 first)."""
    return ser.with_previous(us.active_users(tb.order_lines(spark, data_dir)), "active_users")


def mau_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in monthly active users from the previous active month."""
    return ser.with_delta(us.active_users(tb.order_lines(spark, data_dir)), "active_users")


def mau_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month growth of active users, as a fraction."""
    return ser.with_growth(us.active_users(tb.order_lines(spark, data_dir)), "active_users")


def order_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per month and their month-over-month growth."""
    return ser.with_growth(us.order_counts(tb.order_lines(spark, data_dir)), "orders")


def mau_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months where active users fell, flagged yellow (2 %) or red (5 %)."""
    return us.mau_alerts(tb.order_lines(spark, data_dir)).orderBy("period")


def retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's users active again the next calendar month."""
    return us.retention(tb.order_lines(spark, data_dir)).orderBy("period")


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (month, user) pairs."""
    return activity(tb.order_lines(spark, data_dir), "month")


def stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily active users over monthly active users."""
    return us.stickiness(tb.order_lines(spark, data_dir)).orderBy("period")


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's active users split into new, retained and resurrected."""
    return us.lifecycle(tb.order_lines(spark, data_dir)).orderBy("period")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users of each registration cohort by months since registration."""
    return us.cohort_activity(tb.order_lines(spark, data_dir))


def first_order_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration date, last order date and distinct orders of every user."""
    return first_orders(tb.order_lines(spark, data_dir))


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue from newly registered versus returning users."""
    return us.new_vs_returning_revenue(
        tb.order_lines(spark, data_dir), tb.meals(spark, data_dir)
    ).orderBy("period")


def current_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns each user's current segment."""
    out = us.current_segments(tb.user_segments(spark, data_dir))
    return persist(spark, out, "current_user_segments")


def segment_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active users and revenue per current customer segment."""
    return us.segment_activity(
        tb.order_lines(spark, data_dir), tb.meals(spark, data_dir), tb.user_segments(spark, data_dir)
    )


def monthly_kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the monthly user-KPI report."""
    out = us.kpi_dashboard(tb.order_lines(spark, data_dir))
    return persist(spark, out, "monthly_kpi_dashboard")


def segment_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each segment's monthly users active again the next calendar month."""
    return us.segment_retention(tb.order_lines(spark, data_dir), tb.user_segments(spark, data_dir))


def eatery_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month retention of each restaurant's customers per quarter."""
    return us.eatery_retention(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active in the 28 days up to every day, and the share of them active that day."""
    return engagement.rolling_active_users(tb.order_lines(spark, data_dir), days=28)


def time_to_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long users take to order again, counting those who haven't yet."""
    return engagement.time_to_next_order(tb.order_lines(spark, data_dir))


def weekly_user_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's new, retained, resurrected and lost users, with retention into the next week."""
    return engagement.user_flow(tb.order_lines(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes a daily audience summary; returns each segment's reach in the last two quarters of 2024 from it."""
    summary = engagement.daily_audience(tb.order_lines(spark, data_dir), tb.user_segments(spark, data_dir))
    audience = persist(spark, summary, "daily_audience")
    return engagement.audience_overlap(audience, ("2024-07-01", "2024-10-01"), ("2024-10-01", "2025-01-01"))
