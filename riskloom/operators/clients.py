"""Per-client views over bookings and the finance feed.

Where tables are joined, they are aggregated per client before they meet, so a
client with very many rows reaches the join as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import numeric, tiers
from riskloom.sources.tables import live_orders, once


def booking_reconciliation(orders: DataFrame, feed: DataFrame, rows_per_task: int = 500_000) -> DataFrame:
    """Bookings per client and month in the orders and in the feed; null clients and null months are groups too.

    Nearly every row has an id and many a group of their own, which a task keeps in memory. So the number of
    parts follows from the number of rows, not from their compressed size.
    """
    parts = (orders.count() + feed.count()) // rows_per_task + 1

    def dated(rows: DataFrame, day: str, in_orders: int) -> DataFrame:
        month = F.date_format(F.col(day).cast("date"), "yyyy-MM").alias("booking_month")
        return rows.select("pmc_id", month, F.lit(in_orders).alias("orders"), F.lit(1 - in_orders).alias("lines"))

    booked = live_orders(orders.repartition(parts, "order_id"), columns=["pmc_id", "created_date"])
    lines = once(feed.repartition(parts, "line_id").select("line_id", "pmc_id", "order_created"), "line_id")
    both = dated(booked, "created_date", 1).union(dated(lines, "order_created", 0)).repartition(parts, "pmc_id", "booking_month")
    sums = both.groupBy("pmc_id", "booking_month").agg(F.sum("orders").alias("orders"), F.sum("lines").alias("lines"))
    state = F.when(F.col("lines") == 0, "crm_only").when(F.col("orders") == 0, "feed_only").when(F.col("orders") == F.col("lines"), "equal")
    return sums.select("*", (F.col("orders") - F.col("lines")).alias("difference"), state.otherwise("different").alias("state"))


def client_risk_profile(accounts: DataFrame, orders: DataFrame, feed: DataFrame, p90: float = tiers.DEFAULT_P90) -> DataFrame:
    """Backlog, delivery record, cancellations and churn of every client account, those without bookings included."""
    clients = accounts.where((F.col("is_deleted") == F.lit(False)) & (F.col("account_recordtype_name") == "PMC Account"))
    booked = live_orders(orders, F.col("pmc_id").isNotNull(), columns=["pmc_id", "status", "mtti_days", "year1_charge", "created_date"])
    days = tiers.implemented_mtti()
    delivery = booked.groupBy("pmc_id").agg(
        F.count("*").alias("bookings"),
        F.count_if(tiers.is_backlog()).alias("backlog"),
        F.sum(F.when(tiers.is_backlog(), F.col("year1_charge"))).alias("backlog_value"),
        F.count_if(tiers.is_implemented()).alias("implemented"),
        F.count_if(days > p90).alias("late"),
        F.try_divide(F.sum(numeric.exact(days)).cast("double"), F.count(days)).alias("avg_mtti"),
        F.max("created_date").alias("last_booking"),
    )
    lost = (F.col("cancel_flag") == 1) | (F.col("churn_flag") == 1)
    lines = once(feed.where(F.col("pmc_id").isNotNull() & lost).select("line_id", "pmc_id", "cancel_flag", "churn_flag"), "line_id")
    losses = lines.groupBy("pmc_id").agg(
        F.count_if(F.col("cancel_flag") == 1).alias("cancelled"), F.count_if(F.col("churn_flag") == 1).alias("churned")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return clients.select(F.col("id").alias("pmc_id"), "name").join(delivery, "pmc_id", "left").join(losses, "pmc_id", "left").select(
        "pmc_id", "name", count("bookings"), count("backlog"),
        F.coalesce("backlog_value", F.lit(0)).cast("decimal(28,2)").alias("backlog_value"),
        count("implemented"), count("late"), "avg_mtti", "last_booking", count("cancelled"), count("churned"),
    )


def _compared_name(name: Column) -> Column:
    """Lower case, outer spaces gone, each run of spaces as one."""
    return F.lower(F.regexp_replace(F.trim(name), " +", " "))


def _with_losses(names: DataFrame, losses: int) -> DataFrame:
    """Every text that a name becomes when up to ``losses`` of its characters are left out."""
    without_one = lambda text: F.transform(
        F.sequence(F.lit(0), F.length(text)), lambda i: F.concat(F.left(text, i), F.substring(text, i + 2, F.length(text)))
    )
    left = F.array("name")
    for _ in range(losses):
        left = F.array_distinct(F.concat(left, F.flatten(F.transform(left, without_one))))
    return names.select("name", F.explode(left).alias("rest"))


def feed_client_match(feed: DataFrame, accounts: DataFrame, max_distance: int = 1) -> DataFrame:
    """Client accounts for the names on feed lines that carry no client id.

    Names that are ``max_distance`` edits apart or less have a text in common that both become by losing that
    many characters, so only names that share one are compared. Both sides are distinct names.
    """
    named = F.trim("name") != ""
    lines = once(feed.where(F.col("pmc_id").isNull()).select("line_id", F.col("pmc_name").alias("name")), "line_id").where(named)
    wanted = lines.groupBy(_compared_name(F.col("name")).alias("name")).agg(F.count("*").alias("lines"))
    clients = accounts.where((F.col("is_deleted") == F.lit(False)) & named)
    known = clients.groupBy(_compared_name(F.col("name")).alias("name")).agg(F.count("*").alias("clients"), F.min("id").alias("id"))
    meeting = _with_losses(wanted, max_distance).join(_with_losses(known, max_distance).withColumnRenamed("name", "known"), "rest").select("name", "known").distinct()
    near = meeting.withColumn("distance", F.levenshtein("name", "known")).where(F.col("distance") <= max_distance)
    found = near.join(known.withColumnRenamed("name", "known"), "known").groupBy("name", "distance").agg(F.sum("clients").alias("clients"), F.min("id").alias("id"))
    best = found.groupBy("name").agg(F.min(F.struct("distance", "clients", "id")).alias("best")).select("name", "best.*")
    candidates = F.coalesce("clients", F.lit(0))
    state = F.when(candidates == 1, "matched").when(candidates > 1, "ambiguous").otherwise("unmatched")
    return wanted.join(best, "name", "left").select(
        F.col("name").alias("feed_name"), "lines", "distance", candidates.alias("candidates"), F.when(candidates == 1, F.col("id")).alias("pmc_id"), state.alias("state")
    )


def served_score_accuracy(served: DataFrame, orders: DataFrame, p75: float = tiers.DEFAULT_P75) -> DataFrame:
    """How well the scores of each model release foretold the bookings that followed them."""
    went_live = (F.col("status") == "Implemented") & (F.col("mtti_days") > 0) & (F.col("mtti_days") < 1000)
    booked = live_orders(orders, columns=["status", "mtti_days"]).select("order_id", F.when(went_live, F.col("mtti_days")).alias("days"), F.lit(True).alias("booked"))
    rows = once(served, "score_id").join(booked, "order_id", "left").withColumn("late", F.col("days") > p75)
    error = F.col("predicted_mtti") - F.col("days")
    # A release has at most 101 scores: the pairs of a late and a timely booking follow from their counts.
    by_score = rows.groupBy("model_version", "score").agg(
        F.count("*").alias("served"), F.count("booked").alias("booked"), F.count("days").alias("completed"), F.count_if("late").alias("late"),
        F.count_if(~F.col("late")).alias("timely"), F.sum(error).alias("error"), F.sum(F.abs(error)).alias("abs_error"), F.count(error).alias("errors"),
    )
    lower = Window.partitionBy("model_version").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    scored = F.col("score").isNotNull()
    below = F.coalesce(F.sum(F.when(scored, F.col("timely"))).over(lower), F.lit(0))
    pairs = by_score.withColumn("won", F.when(scored, F.col("late") * (below + F.col("timely") / 2)))
    total = lambda c: F.sum(c).alias(c)
    both = F.sum(F.when(scored, F.col("late"))) * F.sum(F.when(scored, F.col("timely")))
    return pairs.groupBy("model_version").agg(
        *[total(c) for c in ("served", "booked", "completed", "late")], F.try_divide(F.sum("error"), F.sum("errors")).alias("mean_error"),
        F.try_divide(F.sum("abs_error"), F.sum("errors")).alias("mean_abs_error"), F.try_divide(F.sum("won"), both).alias("auc"),
    )
