"""Laws the queries promise, checked on the generated tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.operators import training
from riskloom.operators import features as feat
from riskloom.sources.tables import Tables


def test_split_is_stratified_and_order_independent(spark, sf001):
    labels = jobs.training_labels(spark, sf001)
    split = training.stratified_split(labels)
    shares = split.groupBy("is_high_risk").agg(F.avg(F.col("in_test").cast("double")).alias("s"),
                                               F.count(F.lit(1)).alias("n")).collect()
    for r in shares:
        assert abs(r.s - 0.2) <= 0.01
    shuffled = training.stratified_split(labels.repartition(5).orderBy(F.rand(7)))
    a = {r.order_id: r.in_test for r in split.collect()}
    b = {r.order_id: r.in_test for r in shuffled.collect()}
    assert a == b and len(a) == labels.count()


def test_sample_size_and_repeatability(spark, sf001):
    ts = jobs.training_set(spark, sf001)
    n = ts.count()
    s1 = training.training_sample(ts)
    m = s1.count()
    assert abs(m - 0.15 * n) <= max(0.005 * n, 50)
    s2 = training.training_sample(ts.repartition(3).orderBy(F.rand(3)))
    assert sorted(r.order_id for r in s1.collect()) == sorted(r.order_id for r in s2.collect())
    capped = training.training_sample(ts, cap=100)
    assert capped.count() == 100
    assert set(r.order_id for r in capped.collect()) <= set(r.order_id for r in s1.collect())


def test_thresholds_monotone_and_approx_within_rank(spark, sf001):
    exact = jobs.mtti_thresholds(spark, sf001).first()
    approx = jobs.mtti_thresholds_approx(spark, sf001).first()
    assert exact.p50 <= exact.p75 <= exact.p90 and approx.p50 <= approx.p75 <= approx.p90
    vals = sorted(r.mtti for r in jobs.training_set(spark, sf001).select("mtti").collect())
    n = len(vals)
    for q, v in ((0.5, approx.p50), (0.75, approx.p75), (0.9, approx.p90)):
        ranks = [i + 1 for i, x in enumerate(vals) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_encoder_indices_have_no_gaps(spark, sf001):
    enc = jobs.encoder_table(spark, sf001)
    for r in enc.groupBy("column_name").agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"),
                                            F.count(F.lit(1)).alias("n")).collect():
        assert r.lo == 0 and r.hi == r.n - 1


def test_booking_join_keeps_every_live_order(spark, sf001):
    t = Tables(spark, sf001)
    joined = feat.booking_account_join(t.orders, t.accounts)
    live = t.orders.where("is_deleted = false").select("order_id").distinct().count()
    assert joined.count() == live and joined.select("order_id").distinct().count() == live


def test_meta_years_sum_matches_summary(spark, sf001):
    total = sum(r.bookings for r in jobs.meta_years(spark, sf001).collect())
    assert total == jobs.meta_summary(spark, sf001).first().total_bookings


def test_finance_split_adds_up(spark, sf001):
    k = jobs.finance_kpis(spark, sf001).first()
    t = jobs.finance_totals(spark, sf001).first()
    assert abs(k.safe_value + k.recoverable + k.leakage - t.est_value) < 1e-6


def test_risk_breakdown_shares(spark, sf001):
    rows = jobs.risk_breakdown(spark, sf001).collect()
    assert abs(sum(r.pct_of_scored for r in rows) - 100.0) <= 0.2
