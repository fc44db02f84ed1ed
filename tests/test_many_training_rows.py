"""Queries that need the models, where there are more training rows than one task holds and more held-out ones too."""

from __future__ import annotations

import os
import tempfile

import pytest

from riskloom import jobs
from riskloom.plans.boosting import TreeParams

FEW = TreeParams(num_trees=3, max_rows=100)
QUERIES = [
    "allocation_bands",
    "feature_importances",
    "predict_requests",
    "tier_counts",
    "allocation_full",
    "cohort_bookings_scored",
    "cohort_drilldown_export",
    "model_auc",
    "go_live_forecast",
    "model_versions",
    "prompt_column",
    "recommendations",
    "request_report",
    "retrain_models",
    "score_backlog_bookings",
    "revenue_impact",
    "score_bookings",
    "train_or_load_models",
    "scored_csv_export",
]


@pytest.fixture(scope="module")
def folder(spark, tiny):
    """The small tables under a path of their own, and so with models of their own."""
    own = tempfile.mkdtemp(prefix="run-tables-")
    for name in os.listdir(tiny):
        os.symlink(os.path.join(tiny, name), os.path.join(own, name))
    assert jobs.train_or_load_models(spark, own, FEW).first().training_rows > 5 * FEW.max_rows
    return own


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_rows(spark, folder, query):
    params = {"params": FEW} if query == "retrain_models" else {}
    assert getattr(jobs, query)(spark, folder, **params).collect()
