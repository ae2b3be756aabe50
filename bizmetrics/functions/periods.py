"""Calendar periods as ``DateType`` columns.

A period is the first day of the day, week, month or quarter a date falls in. Weeks start
on a configurable weekday (ISO numbering, 1 = Monday ... 7 = Sunday); a week that spans a
month or a year boundary is one whole week.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year")


def period_start(date: Column | str, grain: str = "month", week_start: int = 1) -> Column:
    """First day of the ``grain`` period holding ``date``, as a date."""
    d = F.col(date) if isinstance(date, str) else date
    d = d.cast("date")
    if grain == "day":
        return d
    if grain == "week":
        if not 1 <= week_start <= 7:
            raise ValueError("week_start must be 1 (Monday) to 7 (Sunday)")
        # weekday(): Monday = 0 ... Sunday = 6
        return F.date_sub(d, F.pmod(F.weekday(d) + 1 - week_start, F.lit(7)))
    if grain in ("month", "quarter", "year"):
        return F.trunc(d, grain)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def shifted(period: Column | str, grain: str, n: int) -> Column:
    """The start of the period ``n`` periods after the one that starts at ``period``."""
    if grain in ("day", "week"):
        return F.date_add(period, n * {"day": 1, "week": 7}[grain])
    return F.add_months(period, n * {"month": 1, "quarter": 3, "year": 12}[grain])


def month_start(date: Column | str) -> Column:
    return period_start(date, "month")


def months_between_periods(later: Column, earlier: Column) -> Column:
    """Whole calendar months from one month start to another (both first-of-month dates)."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")


def in_months(date: Column | str, months: list[int]) -> Column:
    """True when ``date`` falls in one of the listed months of the year, in any year."""
    d = F.col(date) if isinstance(date, str) else date
    return F.month(d).isin(list(months))


def in_range(date: Column | str, start: str | None, end: str | None) -> Column:
    """Half-open ``[start, end)`` date range; either bound may be omitted.

    Written as plain comparisons so that Parquet scans receive it as a pushed filter.
    """
    d = F.col(date) if isinstance(date, str) else date
    cond = F.lit(True)
    if start is not None:
        cond = cond & (d >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (d < F.lit(end).cast("date"))
    return cond
