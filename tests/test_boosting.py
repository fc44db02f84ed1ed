"""Boosted trees: known splits, exact repeatability, odd training rows; one trainer at a time; the backtest."""

from __future__ import annotations

import tempfile
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import features as feat
from riskloom.operators import requests as req
from riskloom.plans import boosting, models, scoring
from riskloom.plans.boosting import TreeParams, Trees
from riskloom.sources.files import lease
from riskloom.sources.tables import Tables


def fitted(rows, target, binary=False, **params):
    data = rows.withColumn("key", F.xxhash64("a", "b")).coalesce(1)
    return Trees.of(boosting.fit_trees(data, ["a", "b"], target, binary, boosting.range_limits(data, ["a", "b"]), TreeParams(**params)))


def test_one_tree_finds_the_steps_of_its_target(spark):
    rows = spark.range(400).selectExpr("double(id % 20) a", "double(id div 20) b", "IF(id % 20 > 9, 5, IF(id div 20 > 4, 1, 0)) y")
    trees = fitted(rows, "y", num_trees=1, max_depth=2, step_size=1.0, row_share=1.0, feature_share=1.0, leaf_penalty=1e-9)
    assert trees.feature[0].tolist()[:2] == [0, 1]
    points = np.array([[0.0, 0.0], [9.0, 4.0], [9.0, 5.0], [10.0, 0.0], [np.nan, 3.0]])
    assert trees.predict(points) == pytest.approx([0, 0, 1, 5, 0], abs=1e-6)
    assert trees.importances(2).sum() == pytest.approx(1) and trees.predict(points[:0]).tolist() == []


def test_constant_rows_give_the_mean_and_equal_importances(spark):
    rows = spark.range(30).selectExpr("1.0D a", "2.0D b", "IF(id < 10, 1, 0) y")
    trees = fitted(rows, "y", binary=True, num_trees=3)
    assert 1 / (1 + np.exp(-trees.predict(np.array([[7.0, 7.0]])))) == pytest.approx([1 / 3], abs=0.02)
    assert trees.importances(2).tolist() == [0.5, 0.5]


def test_order_of_the_rows_does_not_matter(spark):
    rows = spark.range(2000).selectExpr("rand(1) a", "rand(2) b").selectExpr("*", "a * b y").checkpoint()
    one, other = (fitted(r, "y", num_trees=5) for r in (rows, rows.orderBy("b")))
    assert np.array_equal(one.feature, other.feature) and one.value == pytest.approx(other.value)


def test_more_rows_than_one_task_holds_all_take_part(spark):
    rows = [(f"o{i}", *["ab"[i % 2]] * 6, *[float(i % 7)] * 5, 0, float(i % 3), 0, 0, 0.0, float(5 + 10 * (i % 7))) for i in range(3000)]
    kinds = ["string"] * 7 + ["double"] * 5 + ["int", "double", "int", "int", "double", "double"]
    training = spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in zip(["order_id", *feat.FEATURES, "mtti"], kinds)))
    fit = lambda **params: models.fit_models(training, tempfile.mkdtemp(prefix="run-models-") + "/one", "one", TreeParams(num_trees=30, **params))
    whole, parts = fit(), fit(max_rows=450)  # fewer rows than the test part has
    assert parts.training_rows == 3000 and len(parts.classifier.value) == len(parts.regressor.value) == 30
    assert parts.auc > 0.99 and whole.auc > 0.99
    log_days = lambda bundle: [r[0] for r in models.score_columns(training, bundle).orderBy("order_id").select("log_pred").collect()]
    assert np.abs(np.subtract(log_days(parts), log_days(whole))).mean() < 0.2


def test_later_trees_continue_the_earlier_ones(spark):
    data = spark.range(2000).selectExpr("rand(1) a", "rand(2) b").selectExpr("*", "a * b y").withColumn("key", F.xxhash64("a", "b")).coalesce(1).checkpoint()
    limits, params = boosting.range_limits(data, ["a", "b"]), TreeParams(num_trees=6)
    fit = lambda *more: boosting.fit_trees(data, ["a", "b"], "y", False, limits, params, *more).checkpoint()
    first = fit(range(2))
    both = Trees.of(first.union(fit(range(2, 6), Trees.of(first))))
    once = Trees.of(fit())
    assert np.array_equal(both.feature, once.feature) and both.value == pytest.approx(once.value)


def test_only_one_job_trains_and_a_stopped_one_is_replaced(spark, tiny):
    t, store = Tables(spark, tiny), tempfile.mkdtemp(prefix="run-models-")
    train = lambda _: scoring.train_or_load(spark, t.orders, t.accounts, store, TreeParams(num_trees=2))
    with ThreadPoolExecutor(2) as pool:
        (first, _), (second, _) = pool.map(train, range(2))
    assert first.version == second.version and models.model_versions(spark, store).count() == 1
    with lease(spark, store, expires=1.0) as alone:
        assert alone
        time.sleep(1.5)  # renewed meanwhile
        with lease(spark, store, expires=1.0) as other:
            assert not other
    open(f"{store}/leases/7", "w").close()  # left by a job that was stopped
    with lease(spark, store, expires=60.0) as alone:
        assert not alone
    time.sleep(1.1)
    with lease(spark, store, expires=1.0) as alone:
        assert alone


def test_backtest_learns_from_earlier_bookings_and_publishes_nothing(spark, sf001):
    t, out = Tables(spark, sf001), tempfile.mkdtemp(prefix="run-backtest-")
    rows = {r.tier: r for r in scoring.backtest(t.orders, t.accounts, f"{out}/one", "2025-01-01", TreeParams(num_trees=60)).collect()}
    every, parts = rows.pop("All"), rows.values()
    later = feat.training_set(t.orders, t.accounts, "2025-01-01")
    earlier = feat.training_set(t.orders, t.accounts, "2020-01-01", F.col("created_date") < "2025-01-01")
    p75 = earlier.agg(F.percentile("mtti", 0.75)).first()[0]
    assert every.bookings == later.count() == sum(r.bookings for r in parts)
    assert every.late == later.where(F.col("mtti") > p75).count() == sum(r.late for r in parts)
    assert every.auc >= 0.6 and all(r.auc is None for r in parts) and rows["High"].late_share > rows["Low"].late_share
    assert models.load_current(spark, out) is None
    none = {r.tier: r for r in scoring.backtest(t.orders, t.accounts, f"{out}/two", "2027-01-01", TreeParams(num_trees=2)).collect()}
    assert none["All"].asDict() == {"tier": "All", "bookings": 0, "late": 0, "late_share": None, "avg_mtti": None, "avg_predicted": None, "auc": None}


def test_every_request_has_a_row_and_only_valid_ones_a_score(spark, tiny):
    t = Tables(spark, tiny)
    bundle, _ = scoring.train_or_load(spark, t.orders, t.accounts, tempfile.mkdtemp(prefix="run-models-"), TreeParams(num_trees=2))
    valid = {r.request_id: r.valid for r in req.request_validation(t.requests).collect()}
    predicted = scoring.predict_requests(t.requests, bundle)
    assert {r.request_id: r.score is not None for r in predicted.collect()} == valid
    assert all(set(r[1:]) == {None} for r in predicted.where("score IS NULL").collect())
    impact = req.revenue_impact(predicted, t.requests).collect()
    assert len(impact) == len(valid) and all(r.at_risk is None for r in impact if not valid[r.request_id])
    lines = scoring.scored_requests_export_rows(t.requests, bundle).select("request_id", "factor").collect()
    assert {r.request_id for r in lines} == set(valid) and len(set(lines)) == len(lines)
