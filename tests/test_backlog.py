"""Backlog history, list changes, forecasts, client profiles and feature drift on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from riskloom.operators import backlog, clients, drift
from riskloom.operators.features import CATEGORICAL, FEATURES, FLAGS
from tests.test_rules import ORDER_SCHEMA, order

HISTORY = "change_id long, order_id string, changed_at timestamp_ntz, new_status string"
ACCOUNTS = "id string, name string, account_recordtype_name string, is_deleted boolean"
FEED = "line_id long, pmc_id string, order_created timestamp_ntz, cancel_flag int, churn_flag int"


def _tables(spark):
    jan = dt.date(2025, 1, 1)
    orders = [
        order("o1", "Backlog", None, jan, year1_charge=Decimal("10.50")),
        order("o1", "Backlog", None, jan, year1_charge=Decimal("10.50")),  # exact copy counts once
        order("o2", "Implemented", 60.0, None, pmc_id="A2"),
        order("o3", "Backlog", None, jan, deleted=True),
        order("o4", "Implemented", 20.0, jan, pmc_id=None),
    ]
    at = dt.datetime
    history = [
        (1, "o1", at(2025, 1, 31, 23, 59), "Backlog"),
        (1, "o1", at(2025, 1, 31, 23, 59), "Backlog"),
        (2, "o2", at(2025, 1, 5), "Backlog"),
        (3, "o2", at(2025, 3, 5), "On Hold"),
        (4, "o2", at(2025, 3, 5), "Implemented"),  # same instant: the larger id is later
        (5, "o3", at(2024, 1, 5), "Backlog"),
        (6, None, at(2024, 1, 5), "Backlog"),
        (7, "o1", at(2025, 5, 1), None),
    ]
    accounts = [("A1", "One", "PMC Account", False), ("A2", "Two", "PMC Account", False), ("A3", "Three", "PMC Account", False), ("V", "Vendor", "Vendor", False)]
    return spark.createDataFrame(orders, ORDER_SCHEMA), spark.createDataFrame(history, HISTORY), spark.createDataFrame(accounts, ACCOUNTS)


def test_backlog_history_fills_months_and_balances(spark):
    orders, history, _ = _tables(spark)
    got = [tuple(r) for r in backlog.backlog_history(history, orders, "2025-04-10").orderBy("month_end").collect()]
    value = Decimal("10.50")
    assert got == [
        (dt.date(2025, 1, 31), 2, value, 30.0, 2, 0),
        (dt.date(2025, 2, 28), 2, value, 58.0, 0, 0),
        (dt.date(2025, 3, 31), 1, value, 89.0, 0, 1),
        (dt.date(2025, 4, 30), 1, value, 119.0, 0, 0),
    ]


def test_allocation_changes_swap_with_the_nights(spark):
    orders, history, accounts = _tables(spark)
    there = [tuple(r) for r in backlog.allocation_changes(history, orders, accounts, "2025-02-01", "2025-03-05").collect()]
    back = [tuple(r) for r in backlog.allocation_changes(history, orders, accounts, "2025-03-05", "2025-02-01").collect()]
    assert there == [("A2", "Two", "left", 2, None, 1, 0)]
    assert back == [("A2", "Two", "entered", None, 2, 0, 1)]


def test_overdue_go_lives_are_expected_now(spark):
    rows = [(dt.date(2025, 1, 1), 10, "West", Decimal("5.00")), (dt.date(2025, 5, 30), 2, "West", None), (None, 3, "West", Decimal("1.00"))]
    scored = spark.createDataFrame(rows, "created_date date, predicted_mtti int, territory string, year1_charge decimal(18,2)")
    got = {tuple(r) for r in backlog.go_live_forecast(scored, "2025-05-15").collect()}
    assert got == {
        (dt.date(2025, 5, 1), "West", 1, 1, Decimal("5.00")), (dt.date(2025, 6, 1), "West", 1, 0, Decimal("0.00")), (None, "West", 1, 0, Decimal("1.00")),
    }


def test_clients_are_compared_and_profiled(spark):
    orders, _, accounts = _tables(spark)
    jan = dt.datetime(2025, 1, 9)
    feed = spark.createDataFrame([(1, "A1", jan, 1, 0), (1, "A1", jan, 1, 0), (2, "A1", jan, None, 1), (3, None, jan, 0, 0), (4, "a1", None, 0, 0)], FEED)
    got = {(r.pmc_id, r.booking_month): (r.orders, r.lines, r.difference, r.state) for r in clients.booking_reconciliation(orders, feed).collect()}
    assert got == {
        ("A1", "2025-01"): (1, 2, -1, "different"), (None, "2025-01"): (1, 1, 0, "equal"), ("A2", None): (1, 0, 1, "crm_only"), ("a1", None): (0, 1, -1, "feed_only"),
    }
    profiles = sorted(tuple(r) for r in clients.client_risk_profile(accounts, orders, feed).collect())
    assert profiles == [
        ("A1", "One", 1, 1, Decimal("10.50"), 0, 0, None, dt.date(2025, 1, 1), 1, 1),
        ("A2", "Two", 1, 0, Decimal("0.00"), 1, 1, 60.0, None, 0, 0),
        ("A3", "Three", 0, 0, Decimal("0.00"), 0, 0, None, None, 0, 0),
    ]


def test_more_bookings_are_compared_in_more_parts(spark):
    orders, _, _ = _tables(spark)
    lines = spark.range(2000).selectExpr("id line_id", "string(id) pmc_id", "timestamp'2025-01-09' order_created")
    compared = clients.booking_reconciliation(orders, lines, rows_per_task=100).withColumn("part", F.spark_partition_id())
    sizes = [r["count"] for r in compared.where("lines > 0").groupBy("part").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 300


def test_drift_is_zero_for_equal_sets_and_counts_unseen_values(spark):
    schema = ", ".join(f"{f} {'string' if f in CATEGORICAL else 'int' if f in FLAGS else 'double'}" for f in FEATURES)
    row = lambda i, text: tuple(text if f in CATEGORICAL else i % 2 if f in FLAGS else float(i) for f in FEATURES)
    training = spark.createDataFrame([row(i, "a") for i in range(20)], schema)
    other = spark.createDataFrame([row(0, "b"), row(1, "a")], schema)
    assert all(r.psi == 0 and r.unseen in (0, None) for r in drift.feature_drift(training, training).collect())
    got = {r.feature: r for r in drift.feature_drift(training, other).collect()}
    assert len(got) == 16 and got["territory"].unseen == 1 and got["pmc_units"].unseen is None
    assert got["pmc_units"].psi > 1 and got["prev_deployed"].psi == 0
    assert all(r.psi is None for r in drift.feature_drift(training, other.limit(0)).collect())
