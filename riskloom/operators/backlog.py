"""The open backlog over time, from the status changes of bookings.

Changes are reduced to the last one per booking and month (or night) before
anything is joined. Repeated change rows need no removal, since the latest of
equal rows is the same row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import dates, tiers
from riskloom.operators.allocation import MAX_ACCOUNTS
from riskloom.sources.tables import live_orders


def _instant() -> Column:
    """Order of a booking's changes; of two in one instant, the larger id is later."""
    return F.struct("changed_at", "change_id")


def _before(day: dt.date) -> Column:
    return F.col("changed_at") < F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def backlog_history(history: DataFrame, orders: DataFrame, as_of="2026-06-30") -> DataFrame:
    """Open bookings, their value and mean age at each month's end, and how many entered or left.

    Only bookings that enter or leave count in a month; running totals over the months give the rest.
    """
    last_month = dates.as_date(as_of).replace(day=1)
    changes = history.where(F.col("order_id").isNotNull() & _before(dates.add_months(last_month, 1)))
    states = changes.groupBy("order_id", F.trunc(F.col("changed_at").cast("date"), "month").alias("month")).agg(
        F.coalesce(F.max_by("new_status", _instant()) == tiers.BACKLOG, F.lit(False)).cast("int").alias("open")
    )
    by_month = Window.partitionBy("order_id").orderBy("month")
    moves = states.withColumn("move", F.col("open") - F.lag("open", 1, 0).over(by_month))
    moved = moves.join(live_orders(orders, columns=["created_date", "year1_charge"]), "order_id")
    created = F.datediff("created_date", F.lit(dt.date(1970, 1, 1)))
    months = moved.groupBy("month").agg(
        F.count_if(F.col("move") == 1).alias("entered"),
        F.count_if(F.col("move") == -1).alias("left_backlog"),
        F.sum(F.coalesce("year1_charge", F.lit(0)).cast("decimal(18,2)") * F.col("move")).alias("value"),
        F.sum(F.when(F.col("created_date").isNotNull(), F.col("move")).otherwise(0)).alias("dated"),
        F.sum(F.coalesce(created, F.lit(0)) * F.col("move")).alias("created"),
    )
    # One row a month from here on.
    upto = Window.orderBy("month")
    total = {c: F.sum(c).over(upto.rowsBetween(Window.unboundedPreceding, 0)) for c in ("value", "dated", "created")}
    following = F.coalesce(F.add_months(F.lead("month").over(upto), -1), F.lit(last_month))
    open_orders = F.sum(F.col("entered") - F.col("left_backlog")).over(upto.rowsBetween(Window.unboundedPreceding, 0))
    filled = months.select(
        open_orders.alias("open_orders"), *[t.alias(c) for c, t in total.items()], "entered", "left_backlog",
        F.sequence("month", following, F.expr("interval 1 month")).alias("months"),
    ).select("*", F.posexplode("months").alias("later", "start"))
    month_end = F.last_day("start")
    days = F.datediff(month_end, F.lit(dt.date(1970, 1, 1))) * F.col("dated") - F.col("created")
    age = F.try_divide(days.cast("double"), F.col("dated"))
    return filled.select(
        month_end.alias("month_end"), "open_orders", F.col("value").cast("decimal(28,2)").alias("open_value"), age.alias("avg_age_days"),
        *[F.when(F.col("later") == 0, F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c) for c in ("entered", "left_backlog")],
    )


def allocation_changes(history: DataFrame, orders: DataFrame, accounts: DataFrame, night1="2026-03-31", night2="2026-06-30",
                       limit: int = 200) -> DataFrame:
    """Accounts on the allocation list of one of two nights only."""
    limit = max(0, min(int(limit), MAX_ACCOUNTS))
    nights = {"before": _before(dates.as_date(night1) + dt.timedelta(1)), "after": _before(dates.as_date(night2) + dt.timedelta(1))}
    status = history.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        *[F.max_by("new_status", F.when(night, _instant())).alias(name) for name, night in nights.items()]
    ).where((F.col("before") == tiers.BACKLOG) | (F.col("after") == tiers.BACKLOG))
    counts = status.join(live_orders(orders, columns=["pmc_id"]), "order_id").groupBy("pmc_id").agg(
        *[F.count_if(F.col(name) == tiers.BACKLOG).alias(f"orders_{name}") for name in nights]
    )
    clients = accounts.where((F.col("account_recordtype_name") == "PMC Account") & F.col("name").isNotNull())
    counts = counts.join(clients.select(F.col("id").alias("pmc_id"), F.col("name").alias("pmc_name")), "pmc_id").checkpoint(eager=True)

    def listed(name: str) -> DataFrame:
        order = [F.col(f"orders_{name}").desc(), F.col("pmc_id")]
        top = counts.where(F.col(f"orders_{name}") > 0).orderBy(*order).limit(limit)
        return top.withColumn(f"rank_{name}", F.row_number().over(Window.orderBy(*order)).cast("int"))

    both = listed("before").join(listed("after"), ["pmc_id", "pmc_name", "orders_before", "orders_after"], "full")
    return both.where(F.col("rank_before").isNull() | F.col("rank_after").isNull()).select(
        "pmc_id", "pmc_name", F.when(F.col("rank_before").isNull(), "entered").otherwise("left").alias("change"),
        "rank_before", "rank_after", "orders_before", "orders_after",
    )


def go_live_forecast(scored: DataFrame, as_of="2026-06-30") -> DataFrame:
    """Expected go-lives per month and territory.

    ``scored`` has created_date, predicted_mtti, territory and year1_charge of the open backlog.
    Bookings that should be live already are expected on ``as_of``.
    """
    as_of = F.lit(dates.as_date(as_of))
    rows = scored.withColumn("expected", F.date_add("created_date", F.col("predicted_mtti")))
    month = F.when(F.col("expected").isNotNull(), F.trunc(F.greatest("expected", as_of), "month"))
    return rows.groupBy(month.alias("go_live_month"), "territory").agg(
        F.count("*").alias("bookings"),
        F.count_if(F.col("expected") < as_of).alias("overdue"),
        F.sum(F.coalesce("year1_charge", F.lit(0)).cast("decimal(18,2)")).cast("decimal(28,2)").alias("year1_value"),
    )
