"""Unit-economics and distribution jobs over revenue and orders per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizmetrics.operators import distribution as dist
from bizmetrics.operators import unit_economics as ue
from bizmetrics.operators import relations as rel
from bizmetrics.plans.output import persist
from bizmetrics.sources import tables as tb

#: Revenue bucket bounds and their labels (Spanish, as the business reports them).
REVENUE_BOUNDS = (150, 300)
REVENUE_LABELS = ("ingreso_bajo", "ingreso_medio", "ingreso_alto")
#: Order-count bucket bounds and their labels.
ORDER_BOUNDS = (8, 15)
ORDER_LABELS = ("pedido_bajo", "pedido_medio", "pedido_alto")


def _user_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.user_revenue(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir))


def _revenue_base(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """Revenue per user, checkpointed once, and its exact quartile row as values."""
    ur = _user_revenue(spark, data_dir).checkpoint()
    return ur, dist.quartile_values(dist.quartile_frame(ur, "revenue"))


def user_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue brought in by each user."""
    return _user_revenue(spark, data_dir)


def user_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders placed by each user."""
    return rel.user_orders(tb.order_lines(spark, data_dir))


def arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average revenue per user over all time."""
    return ue.arpu(_user_revenue(spark, data_dir))


def weekly_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Monday week's revenue over its distinct paying users."""
    out = ue.period_arpu(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir), "week")
    return out.select("period", "arpu").orderBy("period")


def monthly_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue over its distinct paying users."""
    out = ue.period_arpu(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir), "month")
    return out.select("period", "revenue", "users", "arpu").orderBy("period")


def avg_orders_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distinct orders per user, exact and truncated."""
    return ue.avg_orders_per_user(rel.user_orders(tb.order_lines(spark, data_dir)))


def revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per revenue rounded to the nearest hundred."""
    return dist.histogram(_user_revenue(spark, data_dir), "revenue", digits=-2).orderBy("bin")


def orders_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per exact number of orders."""
    return dist.histogram(rel.user_orders(tb.order_lines(spark, data_dir)), "orders").orderBy("bin")


def revenue_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in low, middle and high revenue groups."""
    return dist.buckets(_user_revenue(spark, data_dir), "revenue", REVENUE_BOUNDS, REVENUE_LABELS)


def orders_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in low, middle and high order-count groups."""
    return dist.buckets(
        rel.user_orders(tb.order_lines(spark, data_dir)), "orders", ORDER_BOUNDS, ORDER_LABELS
    )


def revenue_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact interpolated quartiles of revenue per user."""
    q = dist.quartile_frame(_user_revenue(spark, data_dir), "revenue")
    return q.select("mean", *[F.col(c).cast("double").alias(c) for c in ("p25", "p50", "p75")])


def revenue_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of revenue per user from a fixed-size sketch (rank error 1/10000)."""
    q = dist.approx_quantiles(_user_revenue(spark, data_dir), "revenue")
    return q.select(F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"))


def users_in_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with revenue strictly between the first and third quartiles."""
    ur, q = _revenue_base(spark, data_dir)
    return dist.count_in_iqr(ur, "revenue", q)


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users outside the 1.5 x IQR fences, with the fences."""
    ur, q = _revenue_base(spark, data_dir)
    out = dist.outliers(ur, "revenue", q, k=1.5)
    return out.select(
        "user_id",
        "revenue",
        *[F.col(c).cast("double").alias(c) for c in ("iqr", "lower_fence", "upper_fence")],
    )


def revenue_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction of skew of revenue per user: mean against median."""
    return dist.skew_direction(dist.quartile_frame(_user_revenue(spark, data_dir), "revenue"))


def user_revenue_with_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's revenue beside the overall quartiles."""
    ur, q = _revenue_base(spark, data_dir)
    out = dist.with_quartiles(ur, "revenue", q)
    return out.select(
        "user_id", "revenue", *[F.col(c).cast("double").alias(c) for c in ("p25", "p50", "p75")]
    )


def arpu_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average revenue per user for each current customer segment."""
    return ue.arpu_by_segment(
        tb.order_lines(spark, data_dir), tb.meals(spark, data_dir), tb.user_segments(spark, data_dir)
    )


def unit_economics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the one-row unit-economics report."""
    ur, q = _revenue_base(spark, data_dir)
    lines = tb.order_lines(spark, data_dir)
    counts = ur.agg(
        ue.mean_revenue().alias("arpu"),
        F.count_if(dist.in_iqr("revenue", q)).alias("users_in_iqr"),
        F.count_if(dist.is_outlier("revenue", q)).alias("outliers"),
    ).first()
    row = {
        "paying_users": q["n"],
        "arpu": counts["arpu"],
        "avg_orders": ue.avg_orders_per_user(rel.user_orders(lines)).first()["avg_orders"],
        "mean": q["mean"],
        "p25": None if q["p25"] is None else float(q["p25"]),
        "p50": None if q["p50"] is None else float(q["p50"]),
        "p75": None if q["p75"] is None else float(q["p75"]),
        "users_in_iqr": counts["users_in_iqr"],
        "outliers": counts["outliers"],
        "skew": dist.skew_of(q),
    }
    out = spark.createDataFrame([row], SUMMARY_SCHEMA)
    return persist(spark, out, "unit_economics_summary")


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("paying_users", T.LongType()),
        T.StructField("arpu", T.DecimalType(38, 2)),
        T.StructField("avg_orders", T.DecimalType(20, 2)),
        T.StructField("mean", T.DoubleType()),
        T.StructField("p25", T.DoubleType()),
        T.StructField("p50", T.DoubleType()),
        T.StructField("p75", T.DoubleType()),
        T.StructField("users_in_iqr", T.LongType()),
        T.StructField("outliers", T.LongType()),
        T.StructField("skew", T.StringType()),
    ]
)


def monthly_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order value per month: revenue over distinct orders."""
    out = ue.period_order_value(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir))
    return out.select("period", "revenue", "orders", "order_value").orderBy("period")


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and cumulative revenue of each registration cohort by month of life."""
    return ue.cohort_revenue(tb.order_lines(spark, data_dir), tb.meals(spark, data_dir))
