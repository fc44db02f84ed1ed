"""Bookings over time: periods in each status, chances to go live, lasting shifts of the late share.

Everything is counted per booking, day or month first, so that the windows that
follow run over counts. What has to be added up along a busy client's whole
history is added up per month and then inside each month.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import dates, tiers
from riskloom.sources.tables import live_orders, once

UNKNOWN = "Unknown"


def _completed() -> Column:
    """Bookings that went live, with a usable duration."""
    return (F.col("status") == "Implemented") & (F.col("mtti_days") > 0) & (F.col("mtti_days") < 1000)


def _midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def days_between(start: Column, end: Column) -> Column:
    """Days with fractions between two zone-less instants; no time zone's clock change counts."""
    seconds = lambda c: F.hour(c) * 3600 + F.minute(c) * 60 + F.date_part(F.lit("SECOND"), c).cast("double")
    return F.datediff(end.cast("date"), start.cast("date")) + (seconds(end) - seconds(start)) / 86400


def status_periods(history: DataFrame, orders: DataFrame, before: dt.date | None = None) -> DataFrame:
    """order_id, pmc_id, status, started, ended, next_status of every live booking's periods.

    Each status change starts a period that lasts until the booking's next change; the last one has no end.
    Of two changes in one instant, the one with the larger id is later. Changes from ``before`` on are ignored.
    """
    changes = history.where(F.col("order_id").isNotNull())
    if before:
        changes = changes.where(F.col("changed_at") < _midnight(before))
    changes = once(changes.select("change_id", "order_id", "changed_at", "new_status"), "change_id")
    following = Window.partitionBy("order_id").orderBy("changed_at", "change_id")
    periods = changes.select(
        "order_id", F.col("new_status").alias("status"), F.col("changed_at").alias("started"),
        F.lead("changed_at").over(following).alias("ended"), F.lead("new_status").over(following).alias("next_status"),
    )
    return periods.join(live_orders(orders, columns=["pmc_id"]), "order_id").select("order_id", "pmc_id", *periods.columns[1:])


def _medians(values: DataFrame, by: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` for each group, from its distinct values with their counts."""
    counts = values.groupBy(*by, value).agg(F.count("*").alias("n"))
    group = Window.partitionBy(*by)
    upto = F.sum("n").over(group.orderBy(value))
    placed = counts.select(*by, value, (upto - F.col("n")).alias("below"), upto.alias("upto"), F.sum("n").over(group).alias("all"))
    middle = placed.where((2 * F.col("below") <= F.col("all")) & (2 * F.col("upto") >= F.col("all")))
    # With an even count whose halves meet between two values both qualify; else one value covers the middle.
    inside = (2 * F.col("below") < F.col("all")) & (2 * F.col("upto") > F.col("all"))
    return middle.groupBy(*by).agg(F.coalesce(F.max(F.when(inside, F.col(value))), F.avg(value)).alias("median"))


def status_flow(periods: DataFrame, as_of="2026-06-30") -> DataFrame:
    """How often bookings move from each status to each other one, and how long they stay before.

    ``periods`` are those of ``status_periods`` up to ``as_of``; unfinished ones last until the end of that day.
    """
    end = _midnight(dates.as_date(as_of) + dt.timedelta(1))
    keys = ["from_status", "to_status", "ended"]
    timed = periods.select(
        F.col("status").alias("from_status"), F.col("next_status").alias("to_status"), F.col("ended").isNotNull().alias("ended"),
        days_between(F.col("started"), F.coalesce("ended", end)).alias("days"),
    )
    flows = timed.groupBy(*keys).agg(F.count("*").alias("periods"), F.avg("days").alias("avg_days"))
    medians = _medians(timed, keys, "days")
    same = [flows[k].eqNullSafe(medians[k]) for k in keys]
    finished = F.sum(F.when(F.col("ended"), F.col("periods"))).over(Window.partitionBy("from_status"))
    joined = flows.join(medians, same).select(*[flows[k] for k in keys], "periods", "avg_days", "median")
    return joined.select(*keys, "periods", F.when(F.col("ended"), F.col("periods") / finished).alias("share"), "avg_days", F.col("median").alias("median_days"))


def advice_follow_up(answers: DataFrame, history: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """What became, within ``days``, of the bookings that were open at a client when it got each advice.

    A booking counts for an advice at t if it is open at t, under its status at t + ``days``. Each of its changes
    therefore matters twice, at its instant and ``days`` before. Where the two together change what the booking
    counts as, it makes a step up or down, and each advice reads the sums of its client's steps.
    """
    periods = status_periods(history, orders).where("pmc_id IS NOT NULL AND (ended IS NULL OR started < ended)")
    span = F.make_interval(days=F.lit(days))
    outcome = F.when(F.col("status") == "Implemented", "went_live").when(F.col("status") == tiers.BACKLOG, "still_open").otherwise("other")
    is_open = F.coalesce(F.col("status") == tiers.BACKLOG, F.lit(False))
    now = F.struct(F.col("started").alias("at"), is_open.alias("open"), F.lit(None).cast("string").alias("outcome"))
    later = F.struct((F.col("started") - span).alias("at"), F.lit(None).cast("boolean").alias("open"), outcome.alias("outcome"))
    in_order = Window.partitionBy("order_id").orderBy("at")
    known = lambda c: F.last(c, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    counted = periods.select("order_id", "pmc_id", F.inline(F.array(now, later))).select("order_id", "pmc_id", "at", F.when(known("open"), known("outcome")).alias("outcome"))
    moves = counted.withColumn("before", F.lag("outcome").over(in_order)).where("NOT outcome <=> before")
    outcomes = ["went_live", "still_open", "other"]
    is_one = lambda c, o: F.when(F.col(c) == o, 1).otherwise(0)
    month = (F.year("at") * 12 + F.month("at")).alias("month")
    steps = moves.select("pmc_id", month, "at", "outcome", "before").repartition("pmc_id", "month").select(
        "pmc_id", "month", "at", *[(is_one("outcome", o) - is_one("before", o)).alias(o) for o in outcomes]
    )
    asked = answers.where("pmc_id IS NOT NULL AND answered_at IS NOT NULL").withColumnRenamed("answered_at", "at")
    given = asked.select("pmc_id", month, "at", "answer_id", "tier").repartition("pmc_id", "month")
    rows = steps.unionByName(given.withColumns({o: F.lit(0) for o in outcomes}), allowMissingColumns=True)
    within = Window.partitionBy("pmc_id", "month").orderBy("at", F.col("answer_id").isNotNull())
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.select("pmc_id", "month", "answer_id", "tier", *[F.sum(o).over(upto).alias(o) for o in outcomes], F.lead("at").over(within).isNull().alias("ends_month"))
    earlier = Window.partitionBy("pmc_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    before = summed.where("ends_month").select("pmc_id", "month", *[F.coalesce(F.sum(o).over(earlier), F.lit(0)).alias(f"{o}_before") for o in outcomes])
    # Every month of an answer is in ``before``. An inner join would filter one use of the steps by month, and compute them twice.
    counts = summed.where("answer_id IS NOT NULL").join(before, ["pmc_id", "month"], "left").select("answer_id", "pmc_id", "tier", *[(F.col(o) + F.col(f"{o}_before")).alias(o) for o in outcomes])
    return counts.select("answer_id", "pmc_id", "tier", sum((F.col(o) for o in outcomes[1:]), F.col(outcomes[0])).alias("open_orders"), *outcomes)


def go_live_chances(orders: DataFrame, as_of="2026-06-30", horizons: tuple[int, ...] = (30, 90)) -> DataFrame:
    """Chance of every open booking to go live within some days, by the Kaplan-Meier estimate of its product family.

    Finished bookings tell after how many days they went live; open ones only that it takes longer than their age.
    """
    day = F.lit(dates.as_date(as_of))
    is_open = F.col("status") == tiers.BACKLOG
    live = live_orders(orders, F.col("created_date") <= day, is_open | _completed(), columns=["product_family", "status", "mtti_days", "created_date"])
    rows = live.select(
        "order_id", F.coalesce("product_family", F.lit(UNKNOWN)).alias("product_family"), is_open.alias("open"),
        F.datediff(day, "created_date").alias("age_days"), F.when(is_open, F.datediff(day, "created_date")).otherwise(F.col("mtti_days")).cast("double").alias("days"),
    )
    # One row for each family and duration from here on.
    counts = rows.groupBy("product_family", "days").agg(F.count_if(~F.col("open")).alias("finished"), F.count("*").alias("n"))
    longest_first = Window.partitionBy("product_family").orderBy(F.desc("days"))
    at_risk = counts.withColumn("at_risk", F.sum("n").over(longest_first)).where("finished > 0")
    steps = at_risk.select("product_family", "days", (1 - F.col("finished") / F.col("at_risk")).alias("step"), F.lit(None).cast("int").alias("age_days"), F.lit(0).alias("ahead"))
    ages = rows.where("open").select("product_family", "age_days").distinct()
    asked = ages.select("product_family", "age_days", F.explode(F.array(*[F.lit(h) for h in (0, *horizons)])).alias("ahead"))
    points = asked.select("product_family", (F.col("age_days") + F.col("ahead")).cast("double").alias("days"), F.lit(1.0).alias("step"), "age_days", "ahead")
    survived = F.product("step").over(Window.partitionBy("product_family").orderBy("days"))  # rows of equal days included
    curve = steps.unionByName(points).select("product_family", "age_days", "ahead", survived.alias("share")).where("age_days IS NOT NULL")
    at = {h: F.max(F.when(F.col("ahead") == h, F.col("share"))) for h in (0, *horizons)}
    chances = curve.groupBy("product_family", "age_days").agg(*[(1 - at[h] / at[0]).alias(f"chance_{h}") for h in horizons])
    return rows.where("open").select("order_id", "product_family", "age_days").join(chances, ["product_family", "age_days"]).select("order_id", "product_family", "age_days", *chances.columns[2:])


def _runs(shares: list[float], least: int = 6, critical: float = 1.36) -> Iterator[tuple[int, int]]:
    """Cut a series where its sum strays farthest from its mean's, as long as chance hardly explains it (5 % level)."""
    waiting = [(0, len(shares))]
    while waiting:
        start, end = waiting.pop()
        part = shares[start:end]
        n, mean = len(part), math.fsum(part) / max(1, len(part))
        spread = math.sqrt(math.fsum((x - mean) ** 2 for x in part) / max(1, n))
        strays = [abs(math.fsum(part[:i]) - i * mean) for i in range(least, n - least + 1)]
        most = max(strays, default=0.0)
        if max(part) > min(part) and most > critical * spread * math.sqrt(n):
            cut = start + least + strays.index(most)
            waiting += [(cut, end), (start, cut)]
        else:
            yield start, end


def risk_shifts(orders: DataFrame, first="2021-01-01", last="2026-06-01", late_after: float = 21.0) -> DataFrame:
    """Runs of months between which a product family's share of late go-lives shifted lastingly."""
    month = F.trunc(F.date_add("created_date", F.floor("mtti_days").cast("int")), "month")
    live = live_orders(orders, _completed(), F.col("created_date").isNotNull(), columns=["product_family", "created_date", "mtti_days"])
    shares = live.groupBy(F.coalesce("product_family", F.lit(UNKNOWN)).alias("product_family"), month.alias("month")).agg(
        F.avg((F.col("mtti_days") > late_after).cast("int")).alias("share")
    ).where(F.col("month").between(dates.as_date(first), dates.as_date(last)))

    def cut(months: pd.DataFrame) -> pd.DataFrame:  # one row a month
        months = months.sort_values("month")
        values, before, rows = months["share"].tolist(), None, []
        for start, end in _runs(values):
            mean = math.fsum(values[start:end]) / (end - start)
            rows.append((months["product_family"].iloc[0], months["month"].iloc[start], end - start, mean, None if before is None else mean - before))
            before = mean
        return pd.DataFrame(rows, columns=["product_family", "first_month", "months", "late_share", "change"])

    return shares.groupBy("product_family").applyInPandas(cut, "product_family string, first_month date, months int, late_share double, change double")


def duration_sketches(durations: DataFrame, k: int = 1000) -> DataFrame:
    """One summary per creation month of training durations (created_date, mtti): rows, and a sketch of their distribution."""
    month = F.trunc("created_date", "month").alias("month")
    return durations.groupBy(month).agg(F.count("*").alias("rows"), F.kll_sketch_agg_double("mtti", F.lit(k)).alias("sketch"))


def threshold_trend(sketches: DataFrame, months: int = 12, k: int = 1000) -> DataFrame:
    """Thresholds of the ``months`` that end with each month, from the stored summaries alone."""
    ends = F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month"))).alias("end")
    merged = sketches.select(ends, "rows", "sketch").groupBy("end").agg(F.sum("rows").alias("training_rows"), F.kll_merge_agg_double("sketch", F.lit(k)).alias("sketch"))
    span = sketches.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    every = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return every.join(merged, F.col("month") == F.col("end"), "left").select(
        "month", F.coalesce("training_rows", F.lit(0)).alias("training_rows"), *[quantile(q).alias(name) for q, name in ((0.5, "p50"), (0.75, "p75"), (0.9, "p90"))]
    )
