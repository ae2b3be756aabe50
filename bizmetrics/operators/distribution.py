"""Distributions of a per-entity value: exact and approximate quantiles, histograms,
buckets, interquartile tests, outliers and skew.

Exact quantiles use the continuous definition: with values sorted ``v1..vn`` and
``h = 1 + (n - 1) q``, ``j = floor(h)``, the quantile is ``v(j) + (h - j)(v(j+1) - v(j))``.
Spark's exact ``percentile`` merges all values in one task, so it is not used. Instead:

1. ties are collapsed to (value, count) rows, which are checkpointed once;
2. approximate quantiles of the distinct values cut them into balanced buckets, and one
   aggregate counts the rows per bucket (both results are bounded by the bucket count);
3. the buckets that hold the wanted ranks are found from the running bucket totals, and
   only those buckets are sorted to read the values at the exact ranks.

The work is distributed and the largest sort is about one bucket of distinct values,
whatever the number of rows and however many rows share one value.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Number of buckets the distinct values are cut into for exact quantiles.
QUANTILE_BUCKETS = 128
#: Accuracy of the approximate quantiles that pick bucket bounds (1 / rank error).
BOUND_ACCURACY = 10_000

QUARTILES = (0.25, 0.5, 0.75)


def _bucket_expr(value: Column, bounds: list) -> Column:
    """Index of the bucket holding ``value``: the number of bounds at or below it.

    Built as a balanced tree of comparisons with literal bounds, so each row does about
    log2(len(bounds)) comparisons inside generated code.
    """

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(value < F.lit(bounds[mid - 1]), build(lo, mid - 1)).otherwise(build(mid, hi))

    return build(0, len(bounds))


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float] = QUARTILES,
    buckets: int = QUANTILE_BUCKETS,
) -> DataFrame:
    """One row: ``n``, ``total`` (sum of values) and ``q0, q1, ...`` exact quantiles.

    Quantiles are decimals (exact interpolation of the input decimals); null values are
    ignored and every column is null (``n`` is 0) when there is no value. Runs three small
    Spark jobs eagerly (tie collapse, bounds and bucket totals); the returned DataFrame
    reads only the buckets that hold the wanted ranks.
    """
    v = F.col(value)
    counted = (
        df.where(v.isNotNull()).groupBy(value).agg(F.count("*").alias("_c")).checkpoint()
    )
    fractions = [i / buckets for i in range(1, buckets)]
    head = counted.agg(
        F.sum("_c").alias("n"),
        F.sum(v * F.col("_c")).alias("total"),
        F.percentile_approx(value, fractions, BOUND_ACCURACY).alias("bounds"),
    ).first()
    n = int(head["n"] or 0)
    qcols = [f"q{i}" for i in range(len(probs))]
    if n == 0:
        return df.sparkSession.range(1).select(
            F.lit(0).cast("long").alias("n"),
            F.lit(None).cast("decimal(38,2)").alias("total"),
            *[F.lit(None).cast("decimal(38,6)").alias(c) for c in qcols],
        )
    bounds = sorted({b for b in head["bounds"] if b is not None})
    bucket = _bucket_expr(v, bounds)
    totals = sorted(
        (r["b"], r["c"])
        for r in counted.groupBy(bucket.alias("b")).agg(F.sum("_c").alias("c")).collect()
    )
    # Running totals give each bucket's first rank; find the bucket of every wanted rank.
    starts, acc = {}, 0
    for b, c in totals:
        starts[b] = acc
        acc += c

    def locate(rank: int) -> tuple[int, int]:
        for b, c in totals:
            if rank <= starts[b] + c:
                return b, rank - starts[b]
        raise AssertionError("rank beyond the number of values")

    targets = []  # per prob: (bucket, local rank) of v(j) and v(j+1), and the fraction
    for q in probs:
        h = 1 + (n - 1) * Decimal(str(q))
        j = int(h)
        frac = h - j
        targets.append((locate(j), locate(min(j + 1, n)), frac))
    wanted = sorted({t for lo, hi, _ in targets for t in (lo, hi)})
    wanted_buckets = sorted({b for b, _ in wanted})
    w = Window.partitionBy("_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        counted.withColumn("_b", bucket)
        .where(F.col("_b").isin(wanted_buckets))
        .withColumn("_hi", F.sum("_c").over(w))
        .withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
    )

    def at(target: tuple[int, int]) -> Column:
        b, r = target
        hit = (F.col("_b") == b) & (F.col("_lo") <= r) & (F.col("_hi") >= r)
        return F.max(F.when(hit, v))

    aggs = []
    for i, (lo, hi, frac) in enumerate(targets):
        lo_v, hi_v = at(lo), at(hi)
        q = lo_v + F.lit(frac) * (hi_v - lo_v)
        aggs.append(q.cast("decimal(38,6)").alias(qcols[i]))
    return ranked.agg(*aggs).select(
        F.lit(n).cast("long").alias("n"),
        F.lit(head["total"]).cast("decimal(38,2)").alias("total"),
        *qcols,
    )


def approx_quantiles(
    df: DataFrame, value: str, probs: Sequence[float] = QUARTILES, accuracy: int = 10_000
) -> DataFrame:
    """One row of approximate quantiles ``q0, q1, ...`` as doubles.

    Each result is an actual value whose rank is within ``n / accuracy`` of the wanted
    rank. The sketch has a fixed size, so memory does not grow with the number of rows.
    """
    arr = F.percentile_approx(value, list(probs), accuracy)
    out = df.agg(arr.alias("_q"))
    return out.select(*[F.col("_q")[i].cast("double").alias(f"q{i}") for i in range(len(probs))])


def histogram(df: DataFrame, value: str, digits: int | None = None) -> DataFrame:
    """Entities per bin: ``bin, users``.

    With ``digits`` the value is rounded half away from zero to that many decimals
    (negative rounds to tens, hundreds ...); otherwise each exact value is a bin.
    """
    b = F.col(value) if digits is None else F.round(F.col(value), digits)
    if digits is not None:
        b = b.cast(f"decimal(38,{max(digits, 0)})")
    return df.where(F.col(value).isNotNull()).groupBy(b.alias("bin")).agg(
        F.count("*").alias("users")
    )


def buckets(
    df: DataFrame, value: str, bounds: Sequence, labels: Sequence[str]
) -> DataFrame:
    """Entities per labelled bucket: ``bucket, users``.

    Bucket ``i`` holds values below ``bounds[i]`` not taken by an earlier bucket; the last
    label takes the rest. A value on a bound goes to the higher bucket.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    expr = None
    for bound, label in zip(bounds, labels):
        cond = F.col(value) < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.otherwise(labels[-1]) if expr is not None else F.lit(labels[-1])
    return df.groupBy(expr.alias("bucket")).agg(F.count("*").alias("users"))


def quartile_values(quartiles: DataFrame) -> dict:
    """The single row of a :func:`quartile_frame` as Python values (a bounded collect)."""
    return quartiles.first().asDict()


def _lit(value, decimal_type: str = "decimal(38,6)"):
    return F.lit(value).cast(decimal_type)


def with_quartiles(df: DataFrame, value: str, quartiles: dict) -> DataFrame:
    """Every row beside the overall ``p25, p50, p75`` (from :func:`quartile_values`)."""
    return df.select(
        "*", *[_lit(quartiles[c]).alias(c) for c in ("p25", "p50", "p75")]
    )


def quartile_frame(df: DataFrame, value: str) -> DataFrame:
    """One row: ``n, total, mean, p25, p50, p75`` with exact decimal quartiles.

    ``mean`` is a double; ``total`` and the quartiles stay exact for comparisons.
    """
    q = exact_quantiles(df, value, QUARTILES)
    return q.select(
        "n",
        "total",
        F.when(F.col("n") > 0, F.col("total").cast("double") / F.col("n")).alias("mean"),
        F.col("q0").alias("p25"),
        F.col("q1").alias("p50"),
        F.col("q2").alias("p75"),
    )


def in_iqr(value: str, quartiles: dict) -> Column:
    """Whether ``p25 < value < p75``, both strict."""
    return (F.col(value) > _lit(quartiles["p25"])) & (F.col(value) < _lit(quartiles["p75"]))


def count_in_iqr(df: DataFrame, value: str, quartiles: dict) -> DataFrame:
    """One row: ``users`` for whom :func:`in_iqr` holds."""
    return df.agg(F.count_if(in_iqr(value, quartiles)).alias("users"))


def fences(quartiles: dict, k: float = 1.5) -> dict:
    """``iqr`` and the ``lower_fence`` / ``upper_fence`` at ``k`` IQRs, exact decimals."""
    p25, p75 = quartiles["p25"], quartiles["p75"]
    if p25 is None or p75 is None:
        return {"iqr": None, "lower_fence": None, "upper_fence": None}
    kk = Decimal(str(k))
    iqr = p75 - p25
    return {"iqr": iqr, "lower_fence": p25 - kk * iqr, "upper_fence": p75 + kk * iqr}


def is_outlier(value: str, quartiles: dict, k: float = 1.5) -> Column:
    """Whether ``value`` lies outside ``[p25 - k*iqr, p75 + k*iqr]``.

    The comparison is exact in decimals; a value on a fence is not an outlier.
    """
    f = fences(quartiles, k)
    lo, hi = _lit(f["lower_fence"], "decimal(38,8)"), _lit(f["upper_fence"], "decimal(38,8)")
    return (F.col(value) < lo) | (F.col(value) > hi)


def outliers(df: DataFrame, value: str, quartiles: dict, k: float = 1.5) -> DataFrame:
    """Rows for which :func:`is_outlier` holds, with ``iqr`` and both fences."""
    f = fences(quartiles, k)
    return df.where(is_outlier(value, quartiles, k)).select(
        "*", *[_lit(f[c], "decimal(38,8)").alias(c) for c in ("iqr", "lower_fence", "upper_fence")]
    )


def skew_of(quartiles: dict) -> str | None:
    """``positive``, ``negative`` or ``symmetric`` as the exact mean is above, below or at
    the median; ``total`` is compared with ``p50 * n`` so no rounding can flip it."""
    n, total, p50 = quartiles["n"], quartiles["total"], quartiles["p50"]
    if not n or total is None or p50 is None:
        return None
    lhs, rhs = Decimal(total), Decimal(p50) * n
    return "positive" if lhs > rhs else "negative" if lhs < rhs else "symmetric"


def skew_direction(quartiles: DataFrame) -> DataFrame:
    """One row: ``mean, p50, skew`` from a :func:`quartile_frame` row."""
    lhs, rhs = F.col("total"), F.col("p50") * F.col("n")
    skew = (
        F.when(lhs > rhs, "positive").when(lhs < rhs, "negative").when(lhs == rhs, "symmetric")
    )
    return quartiles.select("mean", F.col("p50").cast("double").alias("p50"), skew.alias("skew"))
