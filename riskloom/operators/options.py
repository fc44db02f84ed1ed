"""Option lists for the scoring service and the dashboard.

All lists of a table are counted in one pass over it, as (list, value) pairs
with a partial count in every task. What is then sorted and cut are distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import lookups
from riskloom.functions.text import blank
from riskloom.sources.tables import live_accounts, live_orders, once


@dataclass(frozen=True)
class OptionList:
    """The values of a column, in ascending order or ``by_count`` with the most frequent first, the first ``limit`` of them."""

    column: str
    by_count: bool = False
    limit: int | None = None
    skip_blank: bool = False


def _counts(rows: DataFrame, lists: dict[str, OptionList]) -> DataFrame:
    """(option_list, value, n) of every non-null value."""
    values = [F.when(~blank(F.col(o.column)), F.col(o.column)) if o.skip_blank else F.col(o.column) for o in lists.values()]
    pairs = F.array(*[F.struct(F.lit(name).alias("option_list"), v.alias("value")) for name, v in zip(lists, values)])
    return rows.select(F.explode(pairs).alias("o")).select("o.*").where("value IS NOT NULL").groupBy("option_list", "value").agg(F.count("*").alias("n"))


def _numbered(tables: list[tuple[DataFrame, dict[str, OptionList]]], lead_all: Sequence[str] = ()) -> DataFrame:
    """All lists with positions from 1; those in ``lead_all`` start with 'All'."""
    lists = {name: option for _, own in tables for name, option in own.items()}
    counts = reduce(DataFrame.union, [_counts(rows, own) for rows, own in tables])
    by_count = F.col("option_list").isin([name for name, o in lists.items() if o.by_count])
    order = Window.partitionBy("option_list").orderBy(F.when(by_count, -F.col("n")), "value")
    placed = counts.select("option_list", F.row_number().over(order).alias("position"), "value")
    limited = {name: o.limit for name, o in lists.items() if o.limit}
    kept = placed.where(F.col("position") <= lookups.lookup(limited, F.col("option_list"), F.lit(2**31 - 1)))
    if lead_all:
        alls = counts.sparkSession.createDataFrame([(name, 1, "All") for name in lead_all], "option_list string, position int, value string")
        kept = kept.withColumn("position", F.col("position") + F.col("option_list").isin(*lead_all).cast("int")).union(alls)
    return kept.orderBy("option_list", "position")


def dropdown_options(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Option lists loaded by the scoring service."""
    order_lists = {
        "sales_type": OptionList("sales_type", skip_blank=True),
        "implementation_type": OptionList("impl_type"),
        "product_family": OptionList("product_family", by_count=True, limit=25, skip_blank=True),
        "sol_pm_primary": OptionList("product_family", by_count=True, limit=60, skip_blank=True),
    }
    live = live_orders(orders, columns=["sales_type", "impl_type", "product_family"])
    return _numbered([(live, order_lists), (live_accounts(accounts), {"business_type": OptionList("business_type", limit=30)})])


FEED_LISTS = ("category", "product_name", "backlog_reason", "cancel_reason")


def dashboard_dropdown_options(feed: DataFrame, orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Dashboard option lists; each feed list is led by 'All'."""
    feed_lists = {name: OptionList(name) for name in FEED_LISTS} | {"product_name": OptionList("product_name", by_count=True, limit=80)}
    order_lists = {
        "impl_type": OptionList("impl_type"),
        "product_family": OptionList("product_family", by_count=True, limit=25, skip_blank=True),
        "sales_type": OptionList("sales_type", skip_blank=True),
        "impl_status": OptionList("status"),
    }
    account_lists = {
        "business_type": OptionList("business_type", by_count=True, limit=25),
        "territory": OptionList("territory", by_count=True, limit=30),
        "csm_model": OptionList("csm_model"),
    }
    lines = once(feed.select("line_id", *FEED_LISTS), "line_id")
    live = live_orders(orders, columns=["impl_type", "product_family", "sales_type", "status"])
    return _numbered([(lines, feed_lists), (live, order_lists), (live_accounts(accounts), account_lists)], FEED_LISTS)


def solution_groups(options: DataFrame, keywords: Sequence[tuple[str, str]] = lookups.SOLUTION_KEYWORDS) -> DataFrame:
    """Group the 'sol_pm_primary' option list (at most 60 names) into families.

    The first of ``keywords`` (keyword, group) that a name contains decides its group, whatever the case. Groups
    are listed in the order in which the keywords name them, then 'Other'.
    """
    groups = [*dict.fromkeys(group for _, group in keywords), "Other"]
    group = F.lit("Other")
    for keyword, name in reversed(keywords):
        group = F.when(F.lower("name").contains(keyword.lower()), name).otherwise(group)
    names = options.where(F.col("option_list") == "sol_pm_primary").select(F.col("value").alias("name"), F.col("position").alias("_pos"))
    grouped = names.withColumn("group_name", group).withColumn("_g", F.array_position(F.array(*map(F.lit, groups)), F.col("group_name")))
    return grouped.select(
        "name",
        "group_name",
        F.dense_rank().over(Window.orderBy("_g")).cast("int").alias("group_position"),
        F.row_number().over(Window.partitionBy("group_name").orderBy("_pos")).cast("int").alias("item_position"),
    ).orderBy("group_position", "item_position")
