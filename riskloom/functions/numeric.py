"""Exact rounding helpers.

Three rounding rules meet in this domain: half away from zero (warehouse SQL
``ROUND``), half to even (Python ``round``) and half up (JavaScript
``Math.round``). On doubles the result depends on binary representation and on
summation order, so averages and shares are computed from exact decimal sums
and integer counts and rounded with Spark's integral ``div`` (exact on
decimals). Everything stays a built-in expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC = "decimal(38,6)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """A double as an exact decimal (Spark casts through its shortest decimal form)."""
    return col(c).cast(DEC)


def idiv(a: Column, b: Column) -> Column:
    """Exact truncating integer division; null when b is 0."""
    return F.call_function("div", a.cast(DEC), b.cast(DEC))


def round_ratio_half_away(num: Column, den: Column, scale: int = 1) -> Column:
    """num/den rounded half away from zero to ``scale`` decimals, as double.

    Null when den is 0 or null. num/den must be exact (integral or decimal).
    """
    m = 10**scale
    n, d = num.cast(DEC), den.cast(DEC)
    q = idiv(F.lit(2 * m) * F.abs(n) + F.abs(d), F.lit(2) * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(signed.cast("double") / F.lit(float(m)))


def round_ratio_half_even(num: Column, den: Column, scale: int = 0) -> Column:
    """num/den rounded half to even to ``scale`` decimals, as double (den > 0)."""
    m = 10**scale
    n, d = num.cast(DEC) * F.lit(m), den.cast(DEC)
    an, ad = F.abs(n), F.abs(d)
    q = idiv(an, ad)
    r2 = (an - q.cast(DEC) * ad) * F.lit(2)
    up = (r2 > ad) | ((r2 == ad) & (q % 2 == 1))
    qq = F.when(up, q + 1).otherwise(q)
    signed = F.when((n < 0) != (d < 0), -qq).otherwise(qq)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(signed.cast("double") / F.lit(float(m)))


def round_ratio_half_up(num: Column, den: Column) -> Column:
    """floor(num/den + 0.5) as bigint (JavaScript Math.round of the exact ratio)."""
    n, d = num.cast(DEC), den.cast(DEC)
    # floor((2n + d) / 2d) for d > 0, using floor division that handles negatives
    a = F.lit(2) * n + d
    b = F.lit(2) * d
    q = idiv(a, b)
    neg_rem = (a < 0) & (q.cast(DEC) * b != a)
    return F.when(d == 0, F.lit(None).cast("bigint")).otherwise(F.when(neg_rem, q - 1).otherwise(q))


def round_half_away(c: Column | str, scale: int = 1) -> Column:
    """A double rounded half away from zero on its exact decimal value."""
    return F.round(exact(c), scale).cast("double")


def round_half_even(c: Column | str, scale: int = 0) -> Column:
    return F.bround(exact(c), scale).cast("double")


def round_half_up(c: Column | str) -> Column:
    """JavaScript Math.round: floor(x + 0.5)."""
    return F.floor(exact(c) + F.lit(0.5).cast(DEC)).cast("bigint")


def avg_round_half_away(total: Column, n: Column, scale: int = 1, empty: float | None = 0.0) -> Column:
    """Mean from an exact sum and a count, rounded half away; ``empty`` when n = 0."""
    r = round_ratio_half_away(total, n, scale)
    return r if empty is None else F.coalesce(r, F.lit(float(empty)))
