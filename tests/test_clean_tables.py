"""Clean tables: whole versions only, reported rows, same results as from the extracts without removing repeats."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.sources import snapshots
from riskloom.sources.tables import Tables, live_orders, read_table
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def clean(spark, tiny):
    folder = tempfile.mkdtemp(prefix="run-clean-")
    return folder, {r.table: r for r in jobs.load_clean_tables(spark, tiny, folder).collect()}


def test_loads_report_rows_and_remove_only_repeats(spark, tiny, clean):
    folder, reports = clean
    assert set(reports) == set(snapshots.LAYOUT)
    for name, (key, _) in snapshots.LAYOUT.items():
        raw, rows = read_table(spark, tiny, name), read_table(spark, folder, name)
        assert rows.schema.names == raw.schema.names and [f.dataType for f in rows.schema] == [f.dataType for f in raw.schema]
        assert (reports[name].rows_read, reports[name].rows_written) == (raw.count(), rows.count())
        assert rows.exceptAll(raw.distinct()).isEmpty() and raw.distinct().exceptAll(rows).isEmpty()
        assert key is None or rows.select(key).distinct().count() == rows.count()


def test_jobs_give_the_same_results_and_no_longer_remove_repeats(spark, tiny, clean):
    folder, _ = clean
    for job in (jobs.cohort_year, jobs.finance_monthly, jobs.territory_rollup, jobs.feed_cohort, jobs.training_set, jobs.status_flow, jobs.dashboard_dropdown_options):
        assert_same_rows(job(spark, folder).collect(), job(spark, tiny).collect(), job(spark, tiny).columns)
    plans = [live_orders(Tables(spark, d).orders, columns=["status"])._jdf.queryExecution().optimizedPlan().toString() for d in (tiny, folder)]
    assert "Aggregate" in plans[0] and "Aggregate" not in plans[1]


def test_readers_keep_their_version_and_never_see_half_a_load(spark, tiny):
    folder, changed = (tempfile.mkdtemp(prefix="run-clean-") for _ in range(2))
    before = snapshots.load(spark, tiny, "crm_accounts", folder)
    n = before.count()
    accounts = read_table(spark, tiny, "crm_accounts")
    accounts.limit(5).write.parquet(f"{changed}/crm_accounts.parquet")
    accounts.limit(5).write.parquet(f"{folder}/crm_accounts/versions/half")  # left by a load that was stopped
    assert read_table(spark, folder, "crm_accounts").count() == n
    snapshots.load(spark, changed, "crm_accounts", folder)
    assert (before.count(), read_table(spark, folder, "crm_accounts").count()) == (n, 5)
    assert [r.is_current for r in snapshots.versions(spark, folder, ["crm_accounts"]).orderBy("version").collect()] == [False, True]


def test_faulty_extracts_fail_before_anything_is_published(spark, tiny):
    bad, out = (tempfile.mkdtemp(prefix="run-clean-") for _ in range(2))
    orders, accounts = read_table(spark, tiny, "crm_orders"), read_table(spark, tiny, "crm_accounts")
    orders.withColumn("mtti_days", F.col("mtti_days").cast("string")).drop("status").write.parquet(f"{bad}/crm_orders.parquet")
    accounts.union(accounts.limit(1)).write.parquet(f"{bad}/crm_accounts.parquet")
    for name, message in (("crm_orders", "missing column status; column mtti_days is string"), ("crm_accounts", "occurs more than once")):
        with pytest.raises(snapshots.SchemaMismatch, match=message):
            snapshots.load(spark, bad, name, out)
        assert not os.path.exists(f"{out}/{name}")
