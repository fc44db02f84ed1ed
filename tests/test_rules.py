"""Hand-made rows for what generated data rarely holds: ties, half-way rounding,
null flags, stray status spellings, JSON variants, blank and odd text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskloom.functions import numeric, tiers
from riskloom.operators import allocation, factors, features, requests, rollups

ORDER_SCHEMA = (
    "order_id string, pmc_id string, created_date date, is_deleted boolean, status string, mtti_days double, "
    "impl_type string, product_family string, product_name string, sales_type string, on_hold_days double, "
    "referred_sales_days double, initial_outreach_days double, pmc_properties double, pmc_units double, "
    "dependency_delay boolean, blocked_days double, prev_deployed boolean, special_handling boolean, "
    "sla_violations double, year1_charge decimal(18,2), last_modified timestamp_ntz"
)


def order(order_id, status, mtti, created=dt.date(2025, 1, 15), deleted=False, **kw):
    base = dict(
        order_id=order_id, pmc_id=kw.get("pmc_id", "A1"), created_date=created, is_deleted=deleted, status=status,
        mtti_days=mtti, impl_type=kw.get("impl_type"), product_family=kw.get("product_family"),
        product_name=kw.get("product_name"), sales_type=kw.get("sales_type"), on_hold_days=kw.get("on_hold_days"),
        referred_sales_days=kw.get("referred_sales_days"), initial_outreach_days=None, pmc_properties=None,
        pmc_units=kw.get("pmc_units"), dependency_delay=kw.get("dependency_delay"),
        blocked_days=kw.get("blocked_days"), prev_deployed=kw.get("prev_deployed"),
        special_handling=kw.get("special_handling"), sla_violations=kw.get("sla_violations"),
        year1_charge=kw.get("year1_charge"), last_modified=dt.datetime(2026, 1, 1),
    )
    return tuple(base[c.split()[0]] for c in ORDER_SCHEMA.split(", "))


def test_exact_rounding_helpers(spark):
    rows = [(25, 10), (-25, 10), (1, 3), (5, 2), (7, 2), (1, 0)]
    df = spark.createDataFrame(rows, "n long, d long")
    out = df.select(
        numeric.round_ratio_half_away(F.col("n"), F.col("d"), 0).alias("away"),
        numeric.round_ratio_half_even(F.col("n"), F.col("d"), 0).alias("even"),
        numeric.round_ratio_half_up(F.col("n"), F.col("d")).alias("up"),
    ).collect()
    assert [r.away for r in out] == [3.0, -3.0, 0.0, 3.0, 4.0, None]
    assert [r.even for r in out] == [2.0, -2.0, 0.0, 2.0, 4.0, None]
    assert [r.up for r in out] == [3, -2, 0, 3, 4, None]


def test_group_score_half_even_and_empty(spark):
    # (75*1 + 40*0)/2 = 37.5 -> 38 (even); (75*1)/6 = 12.5 -> 12; empty -> 0; capped at 100
    df = spark.createDataFrame([(2, 1, 0), (6, 1, 0), (0, 0, 0), (1, 2, 0)], "t long, h long, m long")
    got = [r.s for r in df.select(tiers.group_score(F.col("t"), F.col("h"), F.col("m")).alias("s")).collect()]
    assert got == [38, 12, 0, 100]


def test_factor_rules_order_ties_and_zero_points(spark):
    feats = spark.createDataFrame(
        [("x", "New", 0, "Data Migration", 90.0, 1, 10.0, 0.1, 1, 100.0, 60000.0),
         ("y", "Add-On", 1, "Other", 0.0, 0, 0.0, 0.0, 0, 0.0, 0.0)],
        "order_id string, impl_type string, prev_deployed int, product_family string, on_hold_days double, "
        "dependency_delay int, blocked_days double, sla_violations double, special_handling int, "
        "referred_sales_days double, pmc_units double",
    )
    rows = factors.risk_factors(feats).collect()
    x = [(r.position, r.name, r.points) for r in rows if r.order_id == "x"]
    # on hold 28, impl 22, family 20, referred 15 tie with dependency 15 -> rule order keeps dependency first
    assert x == [
        (1, "On Hold Days (historical)", 28), (2, "Implementation Type", 22), (3, "Product Family", 20),
        (4, "Previously Deployed Product", 18), (5, "Dependency Delay", 15),
    ]
    assert [r for r in rows if r.order_id == "y"] == []
    share = factors.factor_share(feats).where("order_id = 'x'").orderBy("position").collect()
    assert share[0].share_pct == 100.0 and share[0].max_points == 28


def test_sla_factor_may_score_zero(spark):
    feats = spark.createDataFrame(
        [("z", "Add-On", 1, "Other", 0.0, 0, 0.0, 0.1, 0, 0.0, 0.0)],
        "order_id string, impl_type string, prev_deployed int, product_family string, on_hold_days double, "
        "dependency_delay int, blocked_days double, sla_violations double, special_handling int, "
        "referred_sales_days double, pmc_units double",
    )
    rows = factors.risk_factors(feats).collect()
    assert [(r.name, r.points) for r in rows] == [("SLA Violation Count", 0)]
    share = factors.factor_share(feats).collect()
    assert share[0].share_pct is None


def test_request_validation_and_defaults(spark):
    # made-up requests for the test
    reqs = spark.createDataFrame(
        [(1, "", "New", None, "  ", "West", 2.0, 10.0, 0.0, 0, None, 100.0),
         (2, "Upsell", "New", "Leasing Suite", "Conventional", "West", None, 10.0, 50.0, 2, None, -5.0)],
        "request_id long, sales_type string, implementation_type string, product_family string, "
        "business_type string, territory string, total_sites double, total_units double, pmc_total_units double, "
        "num_existing_solutions int, sol_pm_primary string, net_ext_year1_charge double",
    )
    v = {r.request_id: r for r in requests.request_validation(reqs).collect()}
    assert v[1].missing == ["sales_type", "product_family", "solutions"] and not v[1].valid
    assert v[2].missing == [] and v[2].valid
    f = {r.request_id: r for r in features.request_features(reqs).collect()}
    assert f[1].sales_type == "Unknown" and f[1].business_type == "  " and f[1].pmc_units == 10.0
    assert f[1].prev_deployed == 0 and f[2].prev_deployed == 1 and f[2].pmc_units == 50.0
    assert f[2].pmc_properties == 0.0
    desc = factors.factor_descriptions(features.request_features(reqs)).where("request_id = 2").collect()
    assert [(d.name, d.points) for d in desc] == [("Implementation Type", 22)]


def test_revenue_impact_rounding_and_missing_charge(spark):
    pred = spark.createDataFrame([(1, 50), (2, 35), (3, 90)], "request_id long, score int")
    reqs = spark.createDataFrame([(1, 101.0), (2, None), (3, -20.0)], "request_id long, net_ext_year1_charge double")
    got = {r.request_id: r for r in requests.revenue_impact(pred, reqs).collect()}
    assert got[1].at_risk == 51 and got[1].expected == 50.0  # 50.5 rounds half up
    assert got[2].at_risk is None and got[3].expected is None


def test_pmc_recommendations_json_variants(spark):
    # made-up service answers for the test
    rows = [
        (1, "H", "High", '["a", "b", "c", "d"]'),
        (2, "M", "Medium", '{"actions": ["x"]}'),
        (3, "M", "Medium", '{"recommendations": [{"k": 1}]}'),
        (4, "L", "Low", '{"summary": "no list"}'),
        (5, "L", "Low", "[]"),
        (6, "L", None, "not json"),
        (7, "L", "Weird", "  [\"spaced\"]  "),
        (8, "H", "High", '{"actions": "one string"}'),
        (9, "H", "High", None),
    ]
    df = spark.createDataFrame(
        [(a, p, t, r, dt.datetime(2026, 1, 1)) for a, p, t, r in rows],
        "answer_id long, pmc_id string, tier string, raw string, answered_at timestamp_ntz",
    )
    out = {}
    for r in factors.pmc_recommendations(df).collect():
        out.setdefault(r.answer_id, []).append((r.action, r.ai))
    assert out[1] == [("a", True), ("b", True), ("c", True)]
    assert out[2] == [("x", True)]
    assert out[3] == [('{"k":1}', True)]
    assert [a for a, _ in out[4]] == ["Proceed with standard implementation process",
                                      "Monitor key milestones on routine cadence"] and out[4][0][1] is True
    assert all(not ai for _, ai in out[5]) and len(out[5]) == 2
    assert out[6][0][0] == "Schedule proactive CSM check-in within 5 business days" and not out[6][0][1]
    assert out[7] == [("spaced", True)]
    assert len(out[8]) == 3 and not out[8][0][1]
    assert len(out[9]) == 3 and not out[9][0][1]


def test_allocation_page_clamps(spark):
    rows = spark.createDataFrame(
        [(i, f"p{i}", f"n{i}", "T") for i in range(1, 24)], "rank int, pmc_id string, name string, territory string"
    )
    last = allocation.allocation_page(rows, page=99).collect()
    assert [r.rank for r in last] == [21, 22, 23] and last[0].page == 3 and last[0].total_pages == 3
    first = allocation.allocation_page(rows, page=-2).collect()
    assert [r.rank for r in first] == list(range(1, 11))
    empty = allocation.allocation_page(rows.limit(0), page=1).collect()
    assert empty == []


def test_search_is_literal_and_case_insensitive(spark):
    rows = spark.createDataFrame(
        [(1, "a", "Oak RIDGE [LLC]", "West"), (2, "b", "Pine", "East"), (3, "c", None, "West")],
        "rank int, pmc_id string, name string, territory string",
    )
    assert [r.pmc_id for r in allocation.allocation_search(rows, search="ridge [l").collect()] == ["a"]
    assert [r.pmc_id for r in allocation.allocation_search(rows, territory="West").collect()] == ["a", "c"]


def test_leakage_rate_fallback(spark):
    rows = [order("o1", "Backlog", None, created=dt.date(2021, 1, 1))]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    r = rollups.leakage_rate(df).collect()[0]
    assert r.raw_rate is None and r.rate is None and r.used_rate == 0.37 and r.in_range is False
