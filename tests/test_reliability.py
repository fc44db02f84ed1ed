"""Results that must not go stale, depend on partitioning, or accept malformed answers."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.operators import factors, rollups, training
from riskloom.sources import schemas
from riskloom.sources.tables import Tables


@pytest.mark.parametrize("raw, ai, actions", [
    ('["a"] and more', False, 2),
    ('["a"], ["b"]', False, 2),
    ('["a"]} x {"b":1', False, 2),
    ("plain words", False, 2),
    (None, False, 2),
    ("[]", False, 2),
    ("7", False, 2),
    ('{"other": 1}', True, 2),
    ('{"actions": "call"}', False, 2),
    (' ["a", "b", "c", "d"] ', True, ["a", "b", "c"]),
    ('[{"z": 1.0, "a": "x"}, null, true]', True, ['{"z":1.0,"a":"x"}', "null", "true"]),
    ('{"recommendations": ["say \\"hi\\"", 2]}', True, ['say "hi"', "2"]),
])
def test_answers_are_used_only_when_they_are_one_json_value(spark, raw, ai, actions):
    """The answers are made up for the test."""
    answers = spark.createDataFrame([(1, "p", None, raw)], "answer_id long, pmc_id string, tier string, raw string")
    rows = factors.pmc_recommendations(answers).orderBy("position").collect()
    assert all(r.ai is ai for r in rows)
    assert len(rows) == actions if isinstance(actions, int) else [r.action for r in rows] == actions


def test_benchmark_mean_is_not_rounded(spark, tiny):
    blank = {f.name: None for f in schemas.ORDERS.fields}
    one = Tables(spark, tiny).orders.where("created_date is not null").first().asDict()
    rows = [blank | {"order_id": str(i), "is_deleted": False, "status": "Implemented", "mtti_days": d, "product_family": "P",
                     "created_date": one["created_date"], "last_modified": one["last_modified"]} for i, d in enumerate((1.0, 1.0, 2.0))]
    got = rollups.duration_benchmark_rollup(spark.createDataFrame(rows, schemas.ORDERS)).first()
    assert got.avg_mtti == 4 / 3 and got.median_mtti == 1


def test_split_and_sample_are_exact_under_any_partitioning(spark):
    rows = spark.range(1_200_000).select(F.col("id").cast("string").alias("order_id"), (F.col("id") % 4 == 0).cast("int").alias("is_high_risk"))
    parts = [training.stratified_split(rows.repartition(n)).where("in_test").select("order_id") for n in (3, 11)]
    assert parts[0].count() == parts[1].count() == 240_000 and parts[0].exceptAll(parts[1]).isEmpty()
    samples = [training.training_sample(rows.repartition(n), 0.15, 80_000) for n in (3, 11)]
    assert samples[0].count() == samples[1].count() == 80_000 and samples[0].exceptAll(samples[1]).isEmpty()


def test_rejected_requests_are_stored_with_their_missing_fields(spark, tiny):
    checked = jobs.request_validation(spark, tiny)
    stored = spark.read.parquet(jobs.work_dir(spark, tiny, "requests/quarantine"))
    assert stored.select("request_id").distinct().count() == checked.where("not valid").count() > 0
    assert stored.where("size(missing) = 0").isEmpty()


def test_high_risk_families_can_be_chosen(spark, tiny):
    named = lambda rows: {r.name for r in rows.select("name").distinct().collect()}
    assert named(jobs.risk_factors(spark, tiny)) - named(jobs.risk_factors(spark, tiny, families=["none"]))
