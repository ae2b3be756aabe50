"""Exact quantiles against a brute-force computation, and approximate ones within bounds."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizmetrics.operators import distribution as dist
from bizmetrics.plans import economics, users
from tests.conftest import data_dir


def brute_quantile(values, q):
    v = sorted(values)
    n = len(v)
    h = 1 + (n - 1) * Decimal(str(q))
    j = int(h)
    lo = v[j - 1]
    hi = v[min(j, n - 1)]
    return lo + (h - j) * (hi - lo)


def _frame(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id long, revenue decimal(38,2)")


CASES = {
    "one value": [Decimal("5.00")],
    "two values": [Decimal("1.00"), Decimal("2.00")],
    "ties and a hot value": [Decimal("7.50")] * 40 + [Decimal(i) / 4 for i in range(80)],
    "negatives": [Decimal("-3.25"), Decimal("0"), Decimal("2.75"), Decimal("-1.00"), Decimal("9.99")],
    "spread": [Decimal(random.Random(7).randint(-50000, 900000)) / 100 for _ in range(3000)],
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_exact_quantiles_match_brute_force(spark, case):
    values = CASES[case]
    # Few buckets so that wanted ranks fall inside shared buckets and across bounds.
    out = dist.exact_quantiles(_frame(spark, values), "revenue", (0.25, 0.5, 0.75), buckets=8).first()
    assert out["n"] == len(values)
    for i, q in enumerate((0.25, 0.5, 0.75)):
        assert out[f"q{i}"] == brute_quantile(values, q), (case, q)


def test_exact_quantiles_ignore_nulls_and_handle_empty(spark):
    df = spark.createDataFrame([(1, None), (2, Decimal("4.00"))], "id long, revenue decimal(38,2)")
    row = dist.exact_quantiles(df, "revenue").first()
    assert row["n"] == 1 and row["q1"] == Decimal("4.00")
    empty = df.where(F.lit(False))
    row = dist.exact_quantiles(empty, "revenue").first()
    assert row["n"] == 0 and row["q0"] is None


def test_outliers_and_iqr_are_strict(spark):
    values = [Decimal(v) for v in ("0", "100", "150", "250", "300")]
    df = _frame(spark, values)
    q = dist.quartile_values(dist.quartile_frame(df, "revenue"))
    # p25 = 100, p75 = 250: only 150 lies strictly inside.
    assert dist.count_in_iqr(df, "revenue", q).first()["users"] == 1
    assert dist.outliers(df, "revenue", q).count() == 0


def test_approx_quartiles_have_bounded_rank_error(spark):
    folder = data_dir("sf0.01")
    exact = sorted(r["revenue"] for r in economics.user_revenue(spark, folder).collect())
    n = len(exact)
    row = economics.revenue_quartiles_approx(spark, folder).first()
    for col, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        value = Decimal(str(row[col]))
        ranks = [i + 1 for i, v in enumerate(exact) if v == value]
        assert ranks, (col, value)
        assert any(abs(r / n - q) <= 0.01 for r in ranks)


@pytest.mark.parametrize("approx,exact", [("mau_approx", "mau"), ("dau_approx", "dau")])
def test_approx_active_users_within_five_percent(spark, approx, exact):
    folder = data_dir("sf0.01")
    want = {r["period"]: r["active_users"] for r in getattr(users, exact)(spark, folder).collect()}
    got = {r["period"]: r["active_users"] for r in getattr(users, approx)(spark, folder).collect()}
    assert set(got) == set(want)
    for p, v in want.items():
        assert abs(got[p] - v) <= 0.05 * v


try:
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st
except ImportError:
    given = None


if given is not None:

    @settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(
        st.lists(
            st.integers(min_value=-50_000, max_value=50_000).map(lambda c: Decimal(c) / 100),
            min_size=1,
            max_size=60,
        ),
        st.integers(min_value=2, max_value=6),
    )
    def test_exact_quantiles_property(spark, values, n_buckets):
        # Few distinct values and few buckets: ties and wanted ranks across bucket edges.
        values = [v.quantize(Decimal("1")) / 10 for v in values]
        out = dist.exact_quantiles(_frame(spark, values), "revenue", (0.1, 0.5, 0.9), buckets=n_buckets).first()
        for i, q in enumerate((0.1, 0.5, 0.9)):
            assert out[f"q{i}"] == brute_quantile(values, q)
