"""Jobs that keep state or write files: streams, exports, models."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskloom import reference_sql
from riskloom.plans import exports, models
from riskloom.sources.tables import Tables
from riskloom.streaming import rollups as streams
from tests.conftest import assert_same_rows, duck


def _split_into_files(spark, df, folder, parts):
    df.repartition(parts).write.mode("overwrite").parquet(folder)


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="run-riskloom-")


def test_stream_batches_are_computed_once(spark, scratch):
    """Groups that pass the stateful step, counted while a first batch is stored and two later ones are merged."""
    src = f"{scratch}/once_src"
    for first in (0, 5, 5):  # the last batch updates every group of the second
        spark.range(first, first + 10).coalesce(1).write.mode("append").parquet(src)
    passed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def seen(n):
        passed.add(1)
        return n

    rows = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(src)
    counts = rows.groupBy("id", (F.col("id") % 2).alias("part")).agg(F.count("*").alias("n")).select("id", "part", seen("n").alias("n"))
    streams._run(counts, f"{scratch}/once_table", f"{scratch}/once_ckpt", ["id"], "part", "update")
    stored = {r.id: r.n for r in spark.read.parquet(f"{scratch}/once_table").collect()}
    assert stored == {i: 1 if i < 5 else 3 if i < 10 else 2 for i in range(15)}
    assert passed.value == 30


def test_client_backlog_stream_ignores_late_and_repeated_changes(spark, tiny, scratch):
    t = Tables(spark, tiny)
    src = f"{scratch}/history_src"
    # the newest changes arrive first, and some arrive twice
    for part in ("changed_at >= '2025-06-01'", "changed_at < '2023-01-01'", "changed_at >= '2023-01-01' AND changed_at < '2025-09-01'"):
        t.history.where(part).coalesce(1).write.mode("append").parquet(src)
    run = lambda: streams.client_backlog_stream(spark, src, t.orders, f"{scratch}/cb_table", f"{scratch}/cb_ckpt", max_files=1)
    want = duck(tiny).execute(reference_sql.CLIENT_BACKLOG_STREAM).fetchall()
    assert_same_rows(run().collect(), want, run().columns)  # the second run finds nothing new


def test_cohort_csv_file(spark, sf001, scratch):
    rows, path = exports.cohort_csv_export(Tables(spark, sf001).orders, f"{scratch}/csv", 2025)
    local = path.replace("file:", "")
    with open(local, newline="", encoding="utf-8") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["Risk cohort 2025"]
    assert lines[1][:3] == ["Month", "Total", "Low"]
    assert lines[-1][0] == "TOTAL" and len(lines) == 2 + rows.count()
    with open(local, encoding="utf-8") as fh:
        assert all(line.startswith('"') for line in fh)


def test_finance_csv_file_name(spark, sf001, scratch):
    _, path = exports.finance_csv_export(Tables(spark, sf001).orders, f"{scratch}/fin", 2025, "Q2")
    assert "/year=2025/period=Q2_2025/run=" in path and path.endswith("/finance_forecast_Q2_2025.csv")
    assert glob.glob(f"{scratch}/fin/year=2025/period=Q2_2025/*/_staging-*") == []


def test_model_store_planted_signal_and_round_trip(spark, scratch):
    # made-up training rows with a planted signal: 'New' bookings take longer
    rows = spark.range(4000).select(
        F.concat(F.lit("o"), F.col("id").cast("string")).alias("order_id"),
        F.when(F.col("id") % 2 == 0, "New").otherwise("Add-On").alias("impl_type"),
        F.lit("Fam").alias("product_family"), F.lit("Upsell").alias("sales_type"),
        F.lit("B").alias("business_type"), F.lit("T").alias("territory"), F.lit("C").alias("csm_model"),
        (F.col("id") % 7).cast("double").alias("on_hold_days"), F.lit(0.0).alias("referred_sales_days"),
        F.lit(0.0).alias("initial_outreach_days"), F.lit(1.0).alias("pmc_properties"),
        F.lit(100.0).alias("pmc_units"), F.lit(0).alias("dependency_delay"), F.lit(0.0).alias("blocked_days"),
        F.lit(1).alias("prev_deployed"), F.lit(0).alias("special_handling"), F.lit(0.0).alias("sla_violations"),
        F.when(F.col("id") % 2 == 0, 40.0 + 10 * (F.col("id") % 7)).otherwise(5.0 + F.col("id") % 11).alias("mtti"),
    )
    store = f"{scratch}/models"
    bundle = models.fit_version(spark, rows, store, models.TreeParams(num_trees=5))
    assert bundle.auc > 0.9
    loaded = models.load_current(spark, store)
    assert loaded.version == bundle.version
    a = models.score_columns(rows, bundle).select("order_id", "p_high", "log_pred").orderBy("order_id").collect()
    b = models.score_columns(rows, loaded).select("order_id", "p_high", "log_pred").orderBy("order_id").collect()
    assert a == b
    imp = models.feature_importances(loaded)
    assert len(imp) == 16 and abs(sum(v for _, _, v in imp) - 1.0) < 1e-9
