"""Overview KPIs and status bands.

All inputs are single-row totals or per-month rows, so they are combined
with cross joins of one-row frames (no driver round-trip).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import numeric
from riskloom.functions.tiers import band_ge, band_gt


def _chosen(rollup: DataFrame, name: str, prefix: str) -> DataFrame:
    """One row with the chosen name's bookings and avg_mtti (nulls when not chosen/absent)."""
    rows = rollup.where(F.lit(bool(name)) & (F.col("name") == F.lit(name)))
    return rows.agg(
        F.max("bookings").alias(f"{prefix}_bookings"), F.max(numeric.exact("avg_mtti")).alias(f"{prefix}_mtti")
    )


def dashboard_kpis(cohort: DataFrame, finance_totals: DataFrame, products: DataFrame, territories: DataFrame,
                   product: str = "", territory: str = "") -> DataFrame:
    months = cohort.agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("total").alias("total"),
        F.sum("high").alias("high"),
        F.sum(F.col("low") + F.col("medium") + F.col("high")).alias("scored"),
        F.sum(numeric.exact("avg_mtti")).alias("mtti_sum"),
    )
    leak = finance_totals.select(numeric.exact("leakage").alias("leakage"))
    row = (
        months.crossJoin(leak)
        .crossJoin(_chosen(products, product, "p"))
        .crossJoin(_chosen(territories, territory, "t"))
    )
    p_m, t_m = F.col("p_mtti"), F.col("t_mtti")
    monthly_mean = numeric.round_ratio_half_up(F.col("mtti_sum"), F.col("months"))
    avg_mtti = (
        F.when(p_m.isNotNull() & t_m.isNotNull(), numeric.round_ratio_half_up(p_m + t_m, F.lit(2)))
        .when(p_m.isNotNull(), numeric.round_ratio_half_up(p_m, F.lit(1)))
        .when(t_m.isNotNull(), numeric.round_ratio_half_up(t_m, F.lit(1)))
        .otherwise(F.coalesce(monthly_mean, F.lit(0)))
    )
    return row.select(
        F.coalesce(F.col("t_bookings"), F.col("total"), F.lit(0)).cast("bigint").alias("total_bookings"),
        F.coalesce(F.col("high"), F.lit(0)).cast("bigint").alias("high"),
        F.coalesce(numeric.round_ratio_half_away(F.col("high") * 100, F.col("scored"), 1), F.lit(0.0)).alias(
            "high_pct"
        ),
        numeric.round_ratio_half_up(F.coalesce(F.col("leakage"), F.lit(0)), F.lit(1_000_000)).alias(
            "revenue_at_risk_m"
        ),
        avg_mtti.cast("int").alias("avg_mtti"),
    )


def kpi_bands(kpis: DataFrame) -> DataFrame:
    return kpis.select(
        band_ge(F.col("high_pct"), 5, 2, "above", "approaching", "within").alias("high_pct_band"),
        F.when(F.col("revenue_at_risk_m") > 0, "exposed").otherwise("none").alias("revenue_band"),
        band_gt(F.col("avg_mtti"), 30, 20, "exceeds", "nearing", "on_track").alias("mtti_band"),
    )


def table_bands(cohort: DataFrame, finance: DataFrame) -> DataFrame:
    c = cohort.select("month", F.col("avg_mtti").alias("c_mtti"), "avg_score")
    f = finance.select("month", F.col("avg_mtti").alias("f_mtti"))
    j = c.join(f, "month", "full_outer")
    return j.select(
        F.col("month").cast("int").alias("month"),
        F.when(F.col("c_mtti").isNotNull(), band_gt(F.col("c_mtti"), 42, 38, "red", "amber", "green")).alias(
            "cohort_mtti_band"
        ),
        F.when(F.col("avg_score").isNotNull(), F.when(F.col("avg_score") >= 45, "red").otherwise("amber")).alias(
            "score_band"
        ),
        F.when(F.col("f_mtti").isNotNull(), band_gt(F.col("f_mtti"), 25, 15, "red", "amber", "green")).alias(
            "finance_mtti_band"
        ),
    ).orderBy("month")
