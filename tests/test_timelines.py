"""Timelines, thresholds and request sheets on small made-up rows with known results."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.operators import features, options, requests, timelines
from riskloom.operators.clients import feed_client_match
from riskloom.sources import schemas
from riskloom.sources.tables import Tables


def orders(spark, rows):
    """Orders that differ from an empty live one in the given fields."""
    blank = {f.name: None for f in schemas.ORDERS.fields} | {"is_deleted": False, "last_modified": dt.datetime(2026, 7, 1)}
    return spark.createDataFrame([blank | {"order_id": str(i)} | r for i, r in enumerate(rows)], schemas.ORDERS)


def test_shifts_are_found_where_they_were_planted(spark):
    rows = []
    for n in range(40):
        start = dt.date(2021 + n // 12, n % 12 + 1, 1)
        for family, late in (("shifts", 1 if n < 25 else 6), ("steady", 3), (None, 0)):
            rows += [{"status": "Implemented", "product_family": family, "created_date": start, "mtti_days": 25.5 if i < late else 3.0} for i in range(10)]
    found = timelines.risk_shifts(orders(spark, rows)).orderBy("product_family", "first_month").collect()
    first = dt.date(2021, 1, 1)
    assert [tuple(r)[:3] for r in found] == [("Unknown", first, 40), ("shifts", first, 25), ("shifts", dt.date(2023, 2, 1), 15), ("steady", first, 40)]
    assert [r.late_share for r in found] == pytest.approx([0, 0.1, 0.6, 0.3]) and found[2].change == pytest.approx(0.5)
    assert timelines.risk_shifts(orders(spark, rows[:1]).limit(0)).isEmpty()


def test_trailing_thresholds_have_the_right_ranks(spark, sf001):
    durations = features.training_durations(Tables(spark, sf001).orders, dated=True)
    rows = [(r.created_date.year * 12 + r.created_date.month, r.mtti) for r in durations.collect()]
    trend = jobs.threshold_trend(spark, sf001).orderBy("month").collect()
    assert len(trend) == max(m for m, _ in rows) - min(m for m, _ in rows) + 1
    for r in trend:
        end = r.month.year * 12 + r.month.month
        values = sorted(v for m, v in rows if end - 12 < m <= end)
        assert r.training_rows == len(values)
        for q, found in ((0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            low, high = values.index(found) + 1, len(values) - values[::-1].index(found)
            assert low - q * len(values) <= max(1, 0.01 * len(values)) >= q * len(values) - high


def test_months_without_training_rows_are_listed(spark):
    rows = [{"created_date": dt.date(2021, 1, 9), "mtti_days": 4.0}, {"created_date": dt.date(2022, 3, 1), "mtti_days": 8.0}]
    trend = timelines.threshold_trend(timelines.duration_sketches(features.training_durations(orders(spark, rows), dated=True))).orderBy("month").collect()
    assert [(r.training_rows, r.p50, r.p90) for r in trend] == [(1, 4.0, 4.0)] * 12 + [(0, None, None)] * 2 + [(1, 8.0, 8.0)]


def test_periods_of_a_booking_have_no_gaps(spark, tiny):
    t = Tables(spark, tiny)
    periods = timelines.status_periods(t.history, t.orders, dt.date(2026, 7, 1)).orderBy("order_id", "started", F.col("ended").asc_nulls_last()).collect()
    for one, following in zip(periods, periods[1:]):
        assert (one.ended is None) == (one.order_id != following.order_id)
        assert one.ended is None or (one.ended, one.next_status) == (following.started, following.status) or one.started == one.ended


def test_follow_up_of_advice_on_odd_histories(spark):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(n)
    booked = orders(spark, [{"pmc_id": "a"}, {"pmc_id": "a"}, {"pmc_id": "a"}, {"pmc_id": None}, {"pmc_id": "b", "is_deleted": None}, {"pmc_id": "a"}])
    changes = [
        (1, "0", day(0), "Backlog"), (2, "0", day(50), "Implemented"),
        (3, "1", day(0), "Backlog"), (4, "1", day(40), None), (5, "1", day(60), "Backlog"),
        (6, "2", day(10), "On Hold"), (7, "2", day(10), "Backlog"), (8, "2", day(45), "Implemented"), (9, "2", day(45), "Backlog"),
        (10, "3", day(0), "Backlog"), (11, "4", day(0), "Backlog"), (12, None, day(0), "Backlog"), (13, "9", day(0), "Backlog"),
    ]
    rows = [(i, o, at, None, status) for i, o, at, status in changes]
    history = spark.createDataFrame(rows + rows[::2], schemas.TABLES["order_status_history"])
    asked = [(1, "a", day(0)), (2, "a", day(10)), (3, "a", day(20)), (4, "a", day(40)), (5, "a", day(70)), (6, "b", day(20)), (7, None, day(20)), (8, "c", day(20)), (9, "a", day(-40)), (10, "a", day(20))]
    answers = spark.createDataFrame([(i, client, "High", at) for i, client, at in asked], "answer_id long, pmc_id string, tier string, answered_at timestamp_ntz")
    found = timelines.advice_follow_up(answers, history, booked).orderBy("answer_id").collect()
    assert [(r.answer_id, r.open_orders, r.went_live, r.still_open, r.other) for r in found] == [
        (1, 2, 0, 2, 0), (2, 3, 0, 2, 1), (3, 3, 1, 1, 1), (4, 2, 1, 1, 0), (5, 2, 0, 2, 0), (6, 0, 0, 0, 0), (8, 0, 0, 0, 0), (9, 0, 0, 0, 0), (10, 3, 1, 1, 1),
    ]


def test_follow_up_finds_the_status_periods_once(spark, tiny):
    rows = jobs.advice_follow_up(spark, tiny)
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Window [lead(changed_at") == 1


@pytest.mark.parametrize("amount, label", [
    (0.0, "$0"), (523.5, "$523.5"), (999.0, "$999"), (12.3456, "$12.346"), (1000.0, "$1K"), (1500.0, "$2K"), (340_499.99, "$340K"),
    (999_999.0, "$1000K"), (1_000_000.0, "$1.0M"), (1_250_000.0, "$1.3M"), (100.0, "$100"), (None, None),
])
def test_money_labels(spark, amount, label):
    assert spark.createDataFrame([(amount,)], "a double").select(requests.money_label(F.col("a"))).first()[0] == label


def test_request_sheets_keep_rejected_requests(spark):
    asked = spark.createDataFrame([(1, "c", 2_000_000.0), (2, "x", 900.0), (3, None, None)], "request_id long, pmc_id string, net_ext_year1_charge double")
    scored = spark.createDataFrame([(1, 70, "High", 9.5), (2, 10, "Low", 2.0), (3, None, None, None)], "request_id long, score int, risk_tier string, predicted_mtti double")
    clients = spark.createDataFrame([("c", " Oak ")], "id string, name string")
    rows = requests.request_report(scored, asked, clients).orderBy("request_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, " Oak ", 70, "High", 9.5, "$1.4M", "$600K", ["Assign Senior EM", "Flag Finance", "Weekly CSM"]),
        (2, None, 10, "Low", 2.0, "$90", "$810", ["Standard process"]),
        (3, None, None, None, None, None, None, []),
    ]


def test_solution_keywords_can_be_chosen(spark):
    names = ["Data Hub", "leasing desk", "Desk of Data", "Plain"]
    listed = spark.createDataFrame([("sol_pm_primary", i + 1, n) for i, n in enumerate(names)] + [("other", 1, "Data")], "option_list string, position int, value string")
    rows = options.solution_groups(listed, [("Desk", "Work"), ("DATA", "Facts")]).collect()
    assert [tuple(r) for r in rows] == [("leasing desk", "Work", 1, 1), ("Desk of Data", "Work", 1, 2), ("Data Hub", "Facts", 2, 1), ("Plain", "Other", 3, 1)]
    assert {r.group_name for r in options.solution_groups(listed).collect()} == {"Screening & Leasing", "Other"}


def test_feed_names_within_two_edits(spark):
    draw = random.Random(1)
    names = ["".join(draw.choices("ab é", k=draw.randint(1, 6))) for _ in range(60)]
    feed = spark.createDataFrame([(i, None, n) for i, n in enumerate(names)], "line_id long, pmc_id string, pmc_name string")
    known = spark.createDataFrame([(f"c{i}", n[::-1], False) for i, n in enumerate(names[:25])], "id string, name string, is_deleted boolean")
    clean = lambda n: " ".join(n.split())
    apart = {(r.a, r.b): r.d for r in spark.createDataFrame([(clean(a), clean(b[::-1])) for a in names for b in names[:25]], "a string, b string").selectExpr("a", "b", "levenshtein(a, b) d").collect()}
    for row in feed_client_match(feed, known, 2).collect():
        near = [apart[row.feed_name, clean(n[::-1])] for n in names[:25] if n.strip()]
        best = min(near)
        assert (row.distance, row.candidates) == ((best, near.count(best)) if best <= 2 else (None, 0))
