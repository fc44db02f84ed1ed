"""Risk-tier predicates, group scores and band rules.

Two definitions of "high" exist on purpose: the cohort view only counts an
Implemented booking as high when its duration exceeds p90 (or it is still in
Backlog), while the product/territory/finance rollups count any booking whose
duration exceeds p90. Status compares exactly: stray variants such as
'implemented' or 'Backlog ' belong to no tier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numeric import DEC, idiv

IMPLEMENTED = "Implemented"
BACKLOG = "Backlog"

DEFAULT_P75 = 21.0
DEFAULT_P90 = 55.0


def is_implemented() -> Column:
    return F.coalesce(F.col("status") == F.lit(IMPLEMENTED), F.lit(False))


def is_backlog() -> Column:
    return F.coalesce(F.col("status") == F.lit(BACKLOG), F.lit(False))


def cohort_low(p75: float) -> Column:
    return is_implemented() & (F.coalesce(F.col("mtti_days"), F.lit(9999.0)) <= F.lit(float(p75)))


def cohort_medium(p75: float, p90: float) -> Column:
    m = F.col("mtti_days")
    return is_implemented() & F.coalesce((m > F.lit(float(p75))) & (m <= F.lit(float(p90))), F.lit(False))


def cohort_high(p90: float) -> Column:
    return is_backlog() | (is_implemented() & F.coalesce(F.col("mtti_days") > F.lit(float(p90)), F.lit(False)))


def rollup_high(p90: float) -> Column:
    return is_backlog() | F.coalesce(F.col("mtti_days") > F.lit(float(p90)), F.lit(False))


def implemented_mtti() -> Column:
    """mtti_days of Implemented rows, else null (the rows averaged for avg_mtti)."""
    return F.when(is_implemented(), F.col("mtti_days"))


def count_if(c: Column) -> Column:
    return F.count_if(c)


def group_score(total: Column, high: Column, medium: Column) -> Column:
    """min(100, round_half_even((75*high + 40*medium)/total)), 0 for an empty group."""
    num = (F.lit(75) * high + F.lit(40) * medium).cast(DEC)
    den = total.cast(DEC)
    q = idiv(num, den)
    r2 = (num - q.cast(DEC) * den) * F.lit(2)
    rounded = F.when((r2 > den) | ((r2 == den) & (q % 2 == 1)), q + 1).otherwise(q)
    return F.when(total == 0, F.lit(0)).otherwise(F.least(F.lit(100), rounded.cast("int"))).cast("int")


def spike(total: Column, high: Column) -> Column:
    """high/total > 0.15, evaluated exactly as 20*high > 3*total."""
    return (total > 0) & (F.lit(20) * high > F.lit(3) * total)


def score_tier(score: Column) -> Column:
    return F.when(score >= 65, "High").when(score >= 35, "Medium").otherwise("Low")


def duration_tier(mtti: Column, p75: float, p90: float) -> Column:
    """'High' above p90, 'Medium' above p75, else 'Low'; null stays null."""
    return (
        F.when(mtti.isNull(), F.lit(None).cast("string"))
        .when(mtti > F.lit(float(p90)), "High")
        .when(mtti > F.lit(float(p75)), "Medium")
        .otherwise("Low")
    )


def band_ge(x: Column, hi: float, lo: float, top: str, mid: str, low: str) -> Column:
    return F.when(x >= hi, top).when(x >= lo, mid).otherwise(low)


def band_gt(x: Column, hi: float, lo: float, top: str, mid: str, low: str) -> Column:
    return F.when(x > hi, top).when(x > lo, mid).otherwise(low)
