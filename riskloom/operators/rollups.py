"""Dimension rollups, header facts, the leakage rate and duration benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import dates, numeric, tiers
from riskloom.functions.text import blank
from riskloom.sources.tables import live_orders

ROLLUP_COLUMNS = ["created_date", "status", "mtti_days"]


def _rollup_aggs(p75: float, p90: float):
    m = tiers.implemented_mtti()
    return [
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(tiers.rollup_high(p90)).alias("high"),
        F.count_if(tiers.cohort_medium(p75, p90)).alias("medium"),
        F.sum(numeric.exact(m)).alias("mtti_sum"),
        F.count(m).alias("mtti_n"),
    ]


def _ranked(agg: DataFrame, limit: int) -> DataFrame:
    """Top ``limit`` groups by bookings, ties by name; rank after the limit.

    The limit runs as a distributed top-k (TakeOrderedAndProject); the
    window that numbers the rows only sees the ``limit`` kept rows.
    """
    order = [F.col("bookings").desc(), F.col("name").asc()]
    top = agg.orderBy(*order).limit(limit)
    return top.select(
        "name",
        F.col("bookings").cast("bigint").alias("bookings"),
        numeric.avg_round_half_away(F.col("mtti_sum"), F.col("mtti_n"), 1).alias("avg_mtti"),
        tiers.group_score(F.col("bookings"), F.col("high"), F.col("medium")).alias("avg_score"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    ).orderBy("rank")


def product_rollup(orders: DataFrame, since="2022-01-01", p75: float = tiers.DEFAULT_P75,
                   p90: float = tiers.DEFAULT_P90, limit: int = 20) -> DataFrame:
    """Top product families by live bookings since a date."""
    since = dates.as_date(since)
    live = live_orders(
        orders,
        F.col("created_date") >= F.lit(since),
        ~blank(F.col("product_family")),
        columns=ROLLUP_COLUMNS + ["product_family"],
    )
    agg = live.groupBy(F.col("product_family").alias("name")).agg(*_rollup_aggs(p75, p90))
    return _ranked(agg, limit)


def territory_rollup(orders: DataFrame, accounts: DataFrame, since="2022-01-01",
                     p75: float = tiers.DEFAULT_P75, p90: float = tiers.DEFAULT_P90,
                     limit: int = 25) -> DataFrame:
    """Top client territories by live bookings since a date.

    Bookings are first reduced to one partial row per account (map-side
    combine, so a client holding a large share of all bookings costs one row
    per task), and only those rows meet the account table.
    """
    since = dates.as_date(since)
    live = live_orders(
        orders,
        F.col("created_date") >= F.lit(since),
        F.col("pmc_id").isNotNull(),
        columns=ROLLUP_COLUMNS + ["pmc_id"],
    )
    per_account = live.groupBy("pmc_id").agg(*_rollup_aggs(p75, p90))
    acc = accounts.where(F.col("territory").isNotNull()).select(F.col("id").alias("pmc_id"), "territory")
    joined = per_account.join(acc, "pmc_id", "inner")
    agg = joined.groupBy(F.col("territory").alias("name")).agg(
        *[F.sum(c).alias(c) for c in ("bookings", "high", "medium", "mtti_sum", "mtti_n")]
    )
    return _ranked(agg, limit)


def _since_rows(orders: DataFrame, since) -> DataFrame:
    since = dates.as_date(since)
    return live_orders(orders, F.col("created_date") >= F.lit(since), columns=["created_date"])


def meta_years(orders: DataFrame, since="2022-01-01") -> DataFrame:
    """Live bookings per calendar year since a date."""
    rows = _since_rows(orders, since)
    return (
        rows.groupBy(F.year("created_date").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("bookings"))
        .orderBy("year")
    )


def meta_summary(orders: DataFrame, since="2022-01-01") -> DataFrame:
    """Years present (newest first), their total bookings and the latest month.

    Rows are first reduced per year, so the final single-row aggregate only
    sees one row per calendar year.
    """
    rows = _since_rows(orders, since)
    per_year = rows.groupBy(F.year("created_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.max("created_date").alias("last")
    )
    agg = per_year.agg(
        F.sort_array(F.collect_list("year"), asc=False).alias("ys"),
        F.sum("n").alias("n"),
        F.max("last").alias("last"),
    )
    return agg.select(
        F.transform(F.col("ys"), lambda y: y.cast("string")).alias("years"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_bookings"),
        F.date_format("last", "yyyy-MM").alias("last_month"),
    )


FALLBACK_LEAKAGE_RATE = 0.37


def leakage_rate(orders: DataFrame, since="2020-01-01") -> DataFrame:
    """Historical non-conversion rate with its range check and fallback."""
    since = dates.as_date(since)
    live = live_orders(orders, F.col("created_date") >= F.lit(since), columns=["status"])
    status = F.col("status")
    agg = live.agg(
        F.count_if(~status.isin(tiers.IMPLEMENTED, tiers.BACKLOG)).alias("num"),
        F.count_if(status != F.lit(tiers.BACKLOG)).alias("den"),
    )
    rate = numeric.round_ratio_half_away(F.col("num"), F.col("den"), 4)
    out = agg.select(
        F.try_divide(F.col("num").cast("double"), F.col("den").cast("double")).alias("raw_rate"),
        rate.alias("rate"),
    )
    in_range = F.coalesce((F.col("rate") >= 0.01) & (F.col("rate") <= 0.99), F.lit(False))
    return out.select(
        "raw_rate",
        "rate",
        F.when(in_range, F.col("rate")).otherwise(F.lit(FALLBACK_LEAKAGE_RATE)).alias("used_rate"),
        in_range.alias("in_range"),
    )


def duration_benchmark_scan(benchmark: DataFrame) -> DataFrame:
    """The pre-aggregated benchmark, newest activation month first.

    The benchmark has a fixed size (one row per month, hierarchy and category
    from an upstream system), so numbering it in one ordered window is cheap.
    """
    order = [F.col("activation_month").desc(), F.col("prod_hierarchy").asc(), F.col("category").asc()]
    return benchmark.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "activation_month", "prod_hierarchy", "category",
        "avg_mtti", "median_mtti", "avg_mttr", "median_mttr",
    ).orderBy("position")


def duration_benchmark_rollup(orders: DataFrame) -> DataFrame:
    """Mean and exact median days to go-live per creation month and family.

    The exact median keeps a value->count map per group; durations are day
    counts, so a group's map is bounded by its number of distinct durations,
    not by its number of bookings.
    """
    live = live_orders(
        orders,
        F.col("status") == F.lit(tiers.IMPLEMENTED),
        F.col("mtti_days").isNotNull(),
        F.col("created_date").isNotNull(),
        columns=["created_date", "product_family", "mtti_days"],
    )
    agg = live.groupBy(
        F.date_format("created_date", "yyyyMM").alias("activation_month"), "product_family"
    ).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(numeric.exact("mtti_days")).alias("s"),
        F.percentile(F.col("mtti_days"), 0.5).alias("median_mtti"),
    )
    return agg.select(
        "activation_month",
        "product_family",
        F.col("bookings").cast("bigint").alias("bookings"),
        (F.col("s").cast("double") / F.col("bookings")).alias("avg_mtti"),
        F.col("median_mtti").cast("double").alias("median_mtti"),
        F.lit(None).cast("double").alias("avg_mttr"),
        F.lit(None).cast("double").alias("median_mttr"),
    ).orderBy("activation_month", "product_family")
