"""Exact decimal arithmetic for money and ratios.

Ratios are rounded half away from zero. Dividing decimals and rounding afterwards can round
twice (Spark keeps a limited scale after a division), so every ratio here is computed as an
integral division of scaled integers, which is exact whatever the session settings.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_units(value: Column | str, scale: int) -> Column:
    """``value`` times ``10**scale`` as an integral decimal (exact for values of that scale)."""
    return (_col(value) * F.lit(10**scale)).cast("decimal(38,0)")


def integral_divide(a: Column, b: Column) -> Column:
    """Exact integral quotient ``a div b`` as a long; null when ``b`` is zero."""
    return F.when(b == 0, F.lit(None).cast("long")).otherwise(
        F.call_function("div", a, b)
    )


def ratio(
    numerator: Column | str,
    denominator: Column | str,
    digits: int = 2,
    numerator_scale: int = 0,
    result_type: str | None = None,
) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``digits`` decimals.

    ``numerator`` is a decimal with at most ``numerator_scale`` decimals (money has 2) or an
    integer; ``denominator`` is an integer count, or a decimal of the same scale. A zero
    or null denominator gives null. The result is a decimal with ``digits`` decimals.
    """
    n = to_units(numerator, numerator_scale)
    d = to_units(denominator, numerator_scale)
    num2 = F.abs(n) * F.lit(2 * 10**digits) + F.abs(d)
    quotient = integral_divide(num2, F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    scaled = signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-digits))
    return scaled.cast(result_type or f"decimal(38,{digits})")


def money(value: Column | str) -> Column:
    """Cast an exact money amount to the reporting type ``decimal(38,2)``."""
    return _col(value).cast(MONEY)
