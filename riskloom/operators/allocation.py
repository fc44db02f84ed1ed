"""Resource-allocation list: accounts with the most open backlog bookings.

Backlog bookings are aggregated per account *before* they meet the account
table: the partial aggregate folds a hot client into one row per task, and
the join then runs on one row per account. Everything after the top-N cut
works on at most ``limit`` (<= 500) accounts, so numbering, paging and the
per-account order lists use small windows and broadcasts with a proven bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import numeric, tiers
from riskloom.functions.text import first_chars, last_chars, product_label
from riskloom.sources.tables import live_orders

MAX_ACCOUNTS = 500
DAY_COLUMNS = ["on_hold_days", "referred_sales_days", "initial_outreach_days", "blocked_days", "sla_violations"]
FLAG_COLUMNS = ["dependency_delay", "prev_deployed", "special_handling"]
FIRST_OF = {"top_product": "product_name", "sales_type": "sales_type", "impl_type": "impl_type",
            "product_family": "product_family"}


def _first_non_null(c: str) -> Column:
    """Value of the row with the smallest order_id among rows where it is set."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("order_id")))


def allocation_accounts(orders: DataFrame, accounts: DataFrame, limit: int = 200) -> DataFrame:
    limit = max(0, min(int(limit), MAX_ACCOUNTS))
    backlog = live_orders(
        orders,
        F.col("status") == F.lit(tiers.BACKLOG),
        F.col("pmc_id").isNotNull(),
        columns=["pmc_id", *FIRST_OF.values(), *DAY_COLUMNS, *FLAG_COLUMNS],
    )
    per_account = backlog.groupBy("pmc_id").agg(
        F.count(F.lit(1)).alias("orders"),
        *[_first_non_null(src).alias(name) for name, src in FIRST_OF.items()],
        *[F.sum(numeric.exact(F.coalesce(F.col(c), F.lit(0.0)))).alias(f"_{c}") for c in DAY_COLUMNS],
        *[F.max(F.when(F.col(c), 1).otherwise(0)).alias(c) for c in FLAG_COLUMNS],
    )
    eligible = accounts.where(
        (F.col("account_recordtype_name") == F.lit("PMC Account")) & F.col("name").isNotNull()
    ).select(
        F.col("id").alias("pmc_id"), F.col("name").alias("pmc_name"), "territory", "business_type", "csm_model",
        "total_properties", "total_units",
    )
    joined = per_account.join(eligible, "pmc_id", "inner")
    order = [F.col("orders").desc(), F.col("pmc_id").asc()]
    top = joined.orderBy(*order).limit(limit)
    return top.select(
        "pmc_id",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "pmc_name", "territory", "business_type", "csm_model",
        numeric.round_half_away(F.coalesce(F.col("total_properties"), F.lit(0.0)), 0).alias("sites"),
        numeric.round_half_away(F.coalesce(F.col("total_units"), F.lit(0.0)), 0).alias("units"),
        F.col("orders").cast("bigint").alias("orders"),
        *FIRST_OF.keys(),
        *[numeric.avg_round_half_away(F.col(f"_{c}"), F.col("orders"), 1).alias(c) for c in DAY_COLUMNS[:4]],
        numeric.avg_round_half_away(F.col("_sla_violations"), F.col("orders"), 1).alias("sla_violations"),
        *[F.col(c).cast("int").alias(c) for c in FLAG_COLUMNS],
    ).orderBy("rank")


def allocation_orders(orders: DataFrame, accounts_ranked: DataFrame, detail_accounts: int = 100,
                      per_account: int = 5) -> DataFrame:
    """The ``per_account`` smallest-id open backlog bookings of the top accounts.

    The account ids (at most ``detail_accounts``) are broadcast into a
    semi-join; ``row_number() <= k`` lets Catalyst insert a per-partition
    group limit before the shuffle, so a hot client ships at most k rows per
    task.
    """
    ids = accounts_ranked.where(F.col("rank") <= detail_accounts).select("pmc_id")
    backlog = live_orders(
        orders,
        F.col("status") == F.lit(tiers.BACKLOG),
        columns=["pmc_id", "product_name", "product_family", "mtti_days"],
    ).join(F.broadcast(ids), "pmc_id", "left_semi")
    w = Window.partitionBy("pmc_id").orderBy("order_id")
    kept = backlog.withColumn("position", F.row_number().over(w)).where(F.col("position") <= per_account)
    return kept.select(
        "pmc_id",
        "order_id",
        last_chars(F.col("order_id"), 8).alias("order_ref"),
        first_chars(product_label(F.col("product_name"), F.col("product_family")), 40).alias("product"),
        F.col("mtti_days").alias("mtti_actual"),
        F.col("position").cast("int").alias("position"),
    )


def account_feature_rows(accounts_ranked: DataFrame) -> DataFrame:
    """Account rows shaped as model feature rows (averaged booking values)."""
    def cat(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("Unknown")).alias(c)

    return accounts_ranked.select(
        "pmc_id",
        cat("impl_type"), cat("product_family"), cat("sales_type"), cat("business_type"), cat("territory"),
        cat("csm_model"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in DAY_COLUMNS[:3]],
        F.col("sites").alias("pmc_properties"),
        F.col("units").alias("pmc_units"),
        "dependency_delay",
        F.coalesce(F.col("blocked_days"), F.lit(0.0)).alias("blocked_days"),
        "prev_deployed",
        "special_handling",
        F.coalesce(F.col("sla_violations"), F.lit(0.0)).alias("sla_violations"),
    )


def filter_allocation(rows: DataFrame, tier: str = "All", territory: str = "All", search: str = "") -> DataFrame:
    """Tier, exact territory and literal case-insensitive name filters."""
    out = rows
    if tier != "All":
        out = out.where(F.col("tier") == F.lit(tier))
    if territory != "All":
        out = out.where(F.col("territory") == F.lit(territory))
    if search:
        out = out.where(F.lower(F.col("name")).contains(F.lower(F.lit(search))))
    return out


def allocation_search(rows: DataFrame, tier: str = "All", territory: str = "All", search: str = "") -> DataFrame:
    kept = filter_allocation(rows, tier, territory, search)
    return kept.select("rank", "pmc_id", "name", "territory").orderBy("rank")


def allocation_page(search_rows: DataFrame, page: int = 1, page_size: int = 10) -> DataFrame:
    """One page of the filtered list; the page number is clamped to the pages present.

    The list holds at most 500 accounts, so one ordered window numbers it.
    """
    w_all = Window.partitionBy()
    numbered = search_rows.select(
        "rank", "pmc_id", "name", "territory",
        F.row_number().over(Window.orderBy("rank")).alias("_i"),
        F.count(F.lit(1)).over(w_all).alias("_n"),
    )
    total_pages = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(page_size))).cast("int")
    p = F.least(F.greatest(F.lit(int(page)), F.lit(1)), total_pages)
    out = numbered.withColumn("total_pages", total_pages).withColumn("page", p)
    out = out.where((F.col("_i") > (F.col("page") - 1) * page_size) & (F.col("_i") <= F.col("page") * page_size))
    return out.select("rank", "pmc_id", "name", "territory", "page", "total_pages").orderBy("rank")


def allocation_territories(rows: DataFrame) -> DataFrame:
    """Distinct non-empty territories in UTF-16 code-unit order."""
    vals = rows.where(F.col("territory").isNotNull() & (F.col("territory") != "")).select("territory").distinct()
    key = F.encode(F.col("territory"), "UTF-16BE")
    return vals.select(
        "territory", F.row_number().over(Window.orderBy(key)).cast("int").alias("position")
    ).orderBy("position")


def tier_counts(full: DataFrame) -> DataFrame:
    agg = full.agg(
        F.count(F.lit(1)).alias("All"),
        *[F.count_if(F.col("tier") == t).alias(t) for t in ("High", "Medium", "Low")],
    )
    return agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("tier"), F.col(t).cast("bigint").alias("accounts"))
                      for t in ("All", "High", "Medium", "Low")])
        ).alias("t")
    ).select("t.tier", "t.accounts")


def client_search(accounts_ranked: DataFrame, q: str = "ridge", limit: int = 8) -> DataFrame:
    """Type-ahead: first ``limit`` accounts by rank whose name contains q, ignoring case."""
    if len(q.strip()) < 2:
        return accounts_ranked.sparkSession.createDataFrame(
            [], "position int, rank int, pmc_id string, pmc_name string"
        )
    hits = accounts_ranked.where(F.lower(F.col("pmc_name")).contains(F.lower(F.lit(q))))
    top = hits.orderBy("rank").limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy("rank")).cast("int").alias("position"), "rank", "pmc_id", "pmc_name"
    ).orderBy("position")
