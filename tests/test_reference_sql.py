"""Spark results against the reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from riskloom import jobs, reference_sql
from tests.conftest import assert_same_rows, duck

CASES = [
    ("cohort_year", jobs.cohort_year, reference_sql.COHORT_YEAR),
    ("cohort_rolling12", jobs.cohort_rolling12, reference_sql.COHORT_ROLLING12),
    ("leakage_rate", jobs.leakage_rate, reference_sql.LEAKAGE_RATE),
    ("meta_years", jobs.meta_years, reference_sql.META_YEARS),
    ("product_rollup", jobs.product_rollup, reference_sql.PRODUCT_ROLLUP),
    ("territory_rollup", jobs.territory_rollup, reference_sql.TERRITORY_ROLLUP),
    ("feed_cohort", jobs.feed_cohort, reference_sql.FEED_COHORT),
    ("reasons_backlog_top10", jobs.reasons_backlog_top10, reference_sql.REASONS_BACKLOG_TOP10),
    ("reasons_cancel_top10", jobs.reasons_cancel_top10, reference_sql.REASONS_CANCEL_TOP10),
    ("training_set", jobs.training_set, reference_sql.TRAINING_SET),
    ("mtti_thresholds", jobs.mtti_thresholds, reference_sql.MTTI_THRESHOLDS),
    ("duration_benchmark_rollup", jobs.duration_benchmark_rollup, reference_sql.DURATION_BENCHMARK_ROLLUP),
    ("mtti_tier", jobs.mtti_tier, reference_sql.MTTI_TIER),
    ("allocation_accounts", jobs.allocation_accounts, reference_sql.ALLOCATION_ACCOUNTS),
    ("finance_monthly", jobs.finance_monthly, reference_sql.FINANCE_MONTHLY),
    ("request_validation", jobs.request_validation, reference_sql.REQUEST_VALIDATION),
    ("booking_account_join", jobs.booking_account_join, reference_sql.BOOKING_ACCOUNT_JOIN),
    ("feature_projection", jobs.feature_projection, reference_sql.FEATURE_PROJECTION),
    ("cohort_totals", jobs.cohort_totals, reference_sql.COHORT_TOTALS),
    ("risk_breakdown", jobs.risk_breakdown, reference_sql.RISK_BREAKDOWN),
    ("backlog_reason_labels", jobs.backlog_reason_labels, reference_sql.BACKLOG_REASON_LABELS),
    ("duration_benchmark_scan", jobs.duration_benchmark_scan, reference_sql.DURATION_BENCHMARK_SCAN),
    ("encoder_table", jobs.encoder_table, reference_sql.ENCODER_TABLE),
    ("allocation_orders", jobs.allocation_orders, reference_sql.ALLOCATION_ORDERS),
    ("allocation_territories", jobs.allocation_territories, reference_sql.ALLOCATION_TERRITORIES),
    ("client_search", jobs.client_search, reference_sql.CLIENT_SEARCH),
    ("cohort_bookings", jobs.cohort_bookings, reference_sql.COHORT_BOOKINGS),
    ("booking_features", jobs.booking_features, reference_sql.BOOKING_FEATURES),
    ("encode_categoricals", jobs.encode_categoricals, reference_sql.ENCODE_CATEGORICALS),
    ("training_summary", jobs.training_summary, reference_sql.TRAINING_SUMMARY),
    ("dropdown_options", jobs.dropdown_options, reference_sql.DROPDOWN_OPTIONS),
    ("dashboard_dropdown_options", jobs.dashboard_dropdown_options, reference_sql.DASHBOARD_DROPDOWN_OPTIONS),
    ("request_prefill", jobs.request_prefill, reference_sql.REQUEST_PREFILL),
    ("table_bands", jobs.table_bands, reference_sql.TABLE_BANDS),
    ("dashboard_kpis", jobs.dashboard_kpis, reference_sql.DASHBOARD_KPIS),
    ("kpi_bands", jobs.kpi_bands, reference_sql.KPI_BANDS),
    ("client_backlog_stream", jobs.client_backlog_stream, reference_sql.CLIENT_BACKLOG_STREAM),
    ("factor_track_record", jobs.factor_track_record, reference_sql.FACTOR_TRACK_RECORD),
    ("status_flow", jobs.status_flow, reference_sql.STATUS_FLOW),
    ("advice_follow_up", jobs.advice_follow_up, reference_sql.ADVICE_FOLLOW_UP),
    ("go_live_chances", jobs.go_live_chances, reference_sql.GO_LIVE_CHANCES),
    ("feed_client_match", jobs.feed_client_match, reference_sql.FEED_CLIENT_MATCH),
    ("served_score_accuracy", jobs.served_score_accuracy, reference_sql.SERVED_SCORE_ACCURACY),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, job, sql, folder):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    df = job(spark, data_dir)
    got = df.collect()
    con = duck(data_dir)
    want = con.execute(sql).fetchall()
    assert_same_rows(got, want, df.columns)
