"""Text helpers counted in Unicode code points (Spark strings are UTF-8, and
``substring``/``length`` count code points)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ELLIPSIS = "…"


def first_chars(c: Column, n: int) -> Column:
    return F.substring(c, 1, n)


def last_chars(c: Column, n: int) -> Column:
    # substring with a negative start counts from the end; shorter text is kept whole
    return F.when(F.length(c) <= n, c).otherwise(F.substring(c, -n, n))


def shorten(c: Column, max_len: int = 26, keep: int = 24) -> Column:
    return F.when(F.length(c) <= max_len, c).otherwise(F.concat(F.substring(c, 1, keep), F.lit(ELLIPSIS)))


def blank(c: Column) -> Column:
    """Null or empty after trimming spaces."""
    return c.isNull() | (F.trim(c) == F.lit(""))


def null_or_empty(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def product_label(name: Column, family: Column) -> Column:
    return F.coalesce(name, family, F.lit("Unknown"))
