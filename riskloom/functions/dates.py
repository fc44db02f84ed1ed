"""Date helpers: sargable ranges instead of EXTRACT(...) = n predicates.

``year(d) = n`` is evaluated after the scan, while a half-open range on the
column is pushed into the Parquet reader (row-group and partition pruning).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def add_months(d: dt.date, n: int) -> dt.date:
    m = d.year * 12 + (d.month - 1) + n
    return dt.date(m // 12, m % 12 + 1, 1)


def in_range(c: Column | str, start: dt.date, end_exclusive: dt.date) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (c >= F.lit(start)) & (c < F.lit(end_exclusive))


def ts_in_range(c: Column | str, start: dt.date, end_exclusive: dt.date) -> Column:
    """Range on a zone-less timestamp column from date bounds (midnights)."""
    c = F.col(c) if isinstance(c, str) else c
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end_exclusive, dt.time())
    return (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))


def year_range(c: Column | str, year: int) -> Column:
    return in_range(c, dt.date(year, 1, 1), dt.date(year + 1, 1, 1))


def month_name(month: Column) -> Column:
    """English month name of a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")


def quarter_months(quarter: str) -> tuple[int, int]:
    """Months kept for 'Q1'..'Q4'; any other text keeps the whole year."""
    q = {"Q1": (1, 3), "Q2": (4, 6), "Q3": (7, 9), "Q4": (10, 12)}
    return q.get(quarter, (1, 12))
