"""Dates for partitioning and age-based storage periods.

Old data is kept in coarser partitions: a date at least ``years`` calendar years before
``as_of`` goes to its year, else one at least ``months`` calendar months before goes to
its month, else it keeps its own day. Boundaries crossed are counted, not time elapsed:
with ``as_of`` 2024-07-01, 2024-04-30 is three months back (month tier) while 2024-05-01
is two (day tier). ``timestampdiff`` counts whole elapsed months and would get this
wrong, so the gaps are computed from year and month numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TIER_DAY = "day"
TIER_MONTH = "month"
TIER_YEAR = "year"


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def partition_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp; NULL stays NULL."""
    return F.to_date(_as_column(ts))


def _gaps(d: Column, as_of: dt.date) -> tuple[Column, Column]:
    year_gap = F.lit(as_of.year) - F.year(d)
    month_gap = year_gap * 12 + F.lit(as_of.month) - F.month(d)
    return year_gap, month_gap


def period_tier(
    d: str | Column, as_of: dt.date, months: int = 3, years: int = 2
) -> Column:
    """'year', 'month' or 'day' by calendar age of date ``d``; NULL for a NULL date."""
    d = _as_column(d)
    year_gap, month_gap = _gaps(d, as_of)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(year_gap >= years, F.lit(TIER_YEAR))
        .when(month_gap >= months, F.lit(TIER_MONTH))
        .otherwise(F.lit(TIER_DAY))
    )


def period_start(
    d: str | Column, as_of: dt.date, months: int = 3, years: int = 2
) -> Column:
    """First day of the storage period of date ``d``: its year, its month or itself."""
    d = _as_column(d)
    year_gap, month_gap = _gaps(d, as_of)
    # trunc keeps a DATE; date_trunc would turn it into a zoned timestamp.
    return (
        F.when(year_gap >= years, F.trunc(d, "year"))
        .when(month_gap >= months, F.trunc(d, "month"))
        .otherwise(d)
    )
