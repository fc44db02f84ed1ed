"""Model jobs with few trees: scores of listed rows equal those of all bookings; prompts cover requests and accounts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from riskloom.operators import features as feat
from riskloom.plans import models, scoring
from riskloom.plans.models import TreeParams
from riskloom.sources.tables import Tables


@pytest.fixture(scope="module")
def scored(spark, tiny):
    t = Tables(spark, tiny)
    params = TreeParams(num_trees=3, max_depth=3)
    bundle, loaded = scoring.train_or_load(spark, t.orders, t.accounts, tempfile.mkdtemp(prefix="run-models-"), params)
    assert not loaded
    return t, bundle


def test_listed_bookings_have_the_scores_of_all_bookings(spark, scored):
    t, bundle = scored
    whole = {r.order_id: r.score for r in scoring.score_bookings(t.orders, t.accounts, bundle).collect()}
    listed = scoring.cohort_bookings_scored(t.orders, t.accounts, bundle, 2025, 1).collect()
    assert listed and all(whole[r.order_id] == r.score for r in listed)
    tiers = [r.tier for r in listed]
    assert tiers == sorted(tiers, key=["High", "Medium", "Low"].index)


def test_prompts_state_score_and_facts_of_requests_and_accounts(spark, scored):
    t, bundle = scored
    accounts = scoring.allocation_full(t.orders, t.accounts, bundle, 20, 5)
    rows = scoring.prompt_column(t.requests, accounts, bundle).collect()
    assert sum(r.subject == "account" for r in rows) == accounts.count() > 0
    assert sum(r.subject == "request" for r in rows) == scoring.predict_requests(t.requests, bundle).where("score IS NOT NULL").count() > 0
    assert all(f"{r.score} of 100 ({r.tier})" in r.prompt and "Facts: " in r.prompt for r in rows)


def test_new_bookings_never_move_training_rows_into_the_test_part(spark, scored):
    t, bundle = scored
    rows = feat.training_set(t.orders, t.accounts)
    thresholds = spark.range(1).selectExpr(f"double({bundle.p75}) AS p75")
    flags = lambda r: {x.order_id: x.in_test for x in models.held_out_flag(models.labeled_training(r, thresholds), bundle.path).select("order_id", "in_test").collect()}
    before = flags(rows)
    after = flags(rows.union(rows.withColumn("order_id", F.concat("order_id", F.lit("-new")))))
    assert len(after) == 2 * len(before) and all(after[k] == v for k, v in before.items())
    assert scoring.model_auc(spark, t.orders, t.accounts, bundle).first().auc == pytest.approx(bundle.auc)
    versions = models.model_versions(spark, bundle.path.rsplit("/versions/", 1)[0]).collect()
    assert [(v.model_version, v.is_current, v.auc) for v in versions] == [(bundle.version, True, bundle.auc)]
