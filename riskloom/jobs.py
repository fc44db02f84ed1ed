"""Entry points: one function per query, taking (spark, data_dir, **params).

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``, or one of
clean tables that ``load_clean_tables`` published. Jobs
that store results (models, exports, refreshed rollups, streaming tables)
write under the shared folder named by ``spark.checkpoint.dir``, in a
sub-folder keyed by the input folder, and return a DataFrame describing
what they produced.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import dates, tiers
from riskloom.functions.lookups import HIGH_RISK_FAMILIES, SOLUTION_KEYWORDS
from riskloom.operators import allocation as alloc
from riskloom.operators import backlog, clients, cohorts, drift, factors, features, feed, finance, kpis, options, requests, rollups, timelines, training
from riskloom.plans import exports, models, refresh, scoring
from riskloom.plans.boosting import TreeParams
from riskloom.sources import snapshots
from riskloom.sources.tables import Tables, live_orders, table_path
from riskloom.streaming import rollups as streams

P75, P90 = tiers.DEFAULT_P75, tiers.DEFAULT_P90


def _t(spark: SparkSession, data_dir: str) -> Tables:
    ensure_checkpoint_dir(spark)
    return Tables(spark, data_dir)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder named by the session."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{models.checkpoint_root(spark)}/riskloom/rdd-checkpoints")


def work_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{models.checkpoint_root(spark)}/riskloom/{job}/{key}"


def stored(rows: DataFrame, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Write rows to a new folder of a stored table and read them back."""
    path = f"{work_dir(spark, data_dir, table)}/run={uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- cohorts

def cohort_year(spark, data_dir, year=2025, p75=P75, p90=P90) -> DataFrame:
    return cohorts.cohort_year(_t(spark, data_dir).orders, year, p75, p90)


def cohort_filtered(spark, data_dir, year=2025, p75=P75, p90=P90, sales_type="", product="", impl_type="",
                    territory="") -> DataFrame:
    t = _t(spark, data_dir)
    return cohorts.cohort_filtered(t.orders, t.accounts, year, p75, p90, sales_type, product, impl_type, territory)


def cohort_rolling12(spark, data_dir, as_of="2026-06-15", p75=P75, p90=P90) -> DataFrame:
    return cohorts.cohort_rolling12(_t(spark, data_dir).orders, as_of, p75, p90)


def cohort_totals(spark, data_dir, year=2025, p75=P75, p90=P90) -> DataFrame:
    return cohorts.cohort_totals(cohort_year(spark, data_dir, year, p75, p90))


def risk_breakdown(spark, data_dir, year=2025, p75=P75, p90=P90) -> DataFrame:
    return cohorts.risk_breakdown(cohort_totals(spark, data_dir, year, p75, p90))


def cohort_bookings(spark, data_dir, year=2025, month=1) -> DataFrame:
    t = _t(spark, data_dir)
    return cohorts.cohort_bookings(t.orders, t.accounts, year, month)


def cohort_csv_export(spark, data_dir, year=2025, p75=P75, p90=P90, out_dir=None) -> DataFrame:
    t = _t(spark, data_dir)
    rows, _ = exports.cohort_csv_export(t.orders, out_dir or work_dir(spark, data_dir, "exports/cohort"), year, p75, p90)
    return rows


def order_risk_monthly_stream(spark, data_dir, p75=P75, p90=P90, source=None, max_files=None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    # Other thresholds or another source give other counts, so they have a table and checkpoint of their own.
    base = work_dir(spark, f"{source or data_dir}|{p75}|{p90}", "streams/order_risk_monthly")
    return streams.order_risk_monthly_stream(
        spark, source or table_path(data_dir, "crm_orders"), f"{base}/table", f"{base}/checkpoint", p75, p90,
        max_files,
    )


def refresh_risk_rollups(spark, data_dir, p75=P75, p90=P90, as_of="2026-06-15", out_dir=None,
                         run_key=None) -> DataFrame:
    t = _t(spark, data_dir)
    return refresh.refresh_risk_rollups(
        spark, t.orders, t.accounts, t.feed, out_dir or work_dir(spark, data_dir, "rollups"), p75, p90, as_of,
        run_key,
    )


# ---------------------------------------------------------------- rollups and finance

def product_rollup(spark, data_dir, since="2022-01-01", p75=P75, p90=P90) -> DataFrame:
    return rollups.product_rollup(_t(spark, data_dir).orders, since, p75, p90)


def territory_rollup(spark, data_dir, since="2022-01-01", p75=P75, p90=P90) -> DataFrame:
    t = _t(spark, data_dir)
    return rollups.territory_rollup(t.orders, t.accounts, since, p75, p90)


def meta_years(spark, data_dir, since="2022-01-01") -> DataFrame:
    return rollups.meta_years(_t(spark, data_dir).orders, since)


def meta_summary(spark, data_dir, since="2022-01-01") -> DataFrame:
    return rollups.meta_summary(_t(spark, data_dir).orders, since)


def leakage_rate(spark, data_dir, since="2020-01-01") -> DataFrame:
    return rollups.leakage_rate(_t(spark, data_dir).orders, since)


def duration_benchmark_scan(spark, data_dir) -> DataFrame:
    return rollups.duration_benchmark_scan(_t(spark, data_dir).benchmark)


def duration_benchmark_rollup(spark, data_dir) -> DataFrame:
    return rollups.duration_benchmark_rollup(_t(spark, data_dir).orders)


def finance_monthly(spark, data_dir, year=2025, quarter="", p90=P90, rate=None) -> DataFrame:
    return finance.finance_monthly(_t(spark, data_dir).orders, year, quarter, p90, rate)


def finance_totals(spark, data_dir, year=2025, quarter="", p90=P90, rate=None) -> DataFrame:
    return finance.finance_totals(_t(spark, data_dir).orders, year, quarter, p90, rate)


def finance_exact_leakage(spark, data_dir, year=2025, quarter="", p90=P90, rate=None) -> DataFrame:
    return finance.finance_exact_leakage(_t(spark, data_dir).orders, year, quarter, p90, rate)


def finance_kpis(spark, data_dir, year=2025, quarter="", p90=P90, rate=None, reduction=0.25) -> DataFrame:
    return finance.finance_kpis(finance_totals(spark, data_dir, year, quarter, p90, rate), reduction)


def finance_csv_export(spark, data_dir, year=2025, quarter="", p90=P90, rate=None, out_dir=None) -> DataFrame:
    t = _t(spark, data_dir)
    rows, _ = exports.finance_csv_export(
        t.orders, out_dir or work_dir(spark, data_dir, "exports/finance"), year, quarter, p90, rate
    )
    return rows


def dashboard_kpis(spark, data_dir, year=2025, product="", territory="", p75=P75, p90=P90, rate=None) -> DataFrame:
    t = _t(spark, data_dir)
    return kpis.dashboard_kpis(
        cohorts.cohort_year(t.orders, year, p75, p90),
        finance.finance_totals(t.orders, year, "", p90, rate),
        rollups.product_rollup(t.orders, "2022-01-01", p75, p90),
        rollups.territory_rollup(t.orders, t.accounts, "2022-01-01", p75, p90),
        product,
        territory,
    )


def kpi_bands(spark, data_dir, year=2025, product="", territory="", p75=P75, p90=P90, rate=None) -> DataFrame:
    return kpis.kpi_bands(dashboard_kpis(spark, data_dir, year, product, territory, p75, p90, rate))


def table_bands(spark, data_dir, year=2025, p75=P75, p90=P90, rate=None) -> DataFrame:
    t = _t(spark, data_dir)
    return kpis.table_bands(
        cohorts.cohort_year(t.orders, year, p75, p90), finance.finance_monthly(t.orders, year, "", p90, rate)
    )


# ---------------------------------------------------------------- options

def dropdown_options(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return options.dropdown_options(t.orders, t.accounts)


def dashboard_dropdown_options(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return options.dashboard_dropdown_options(t.feed, t.orders, t.accounts)


def solution_groups(spark, data_dir, keywords=SOLUTION_KEYWORDS) -> DataFrame:
    return options.solution_groups(dropdown_options(spark, data_dir), keywords)


# ---------------------------------------------------------------- feed

def feed_cohort(spark, data_dir, start_date="2025-01-01", end_date="2025-12-31", category="All",
                product="All") -> DataFrame:
    return feed.feed_cohort(_t(spark, data_dir).feed, start_date, end_date, category, product)


def reasons_backlog_top10(spark, data_dir, year=2025) -> DataFrame:
    return feed.reasons_top10(_t(spark, data_dir).feed, "backlog", year)


def reasons_cancel_top10(spark, data_dir, year=2025) -> DataFrame:
    return feed.reasons_top10(_t(spark, data_dir).feed, "cancel", year)


def cancel_reason_shares(spark, data_dir, year=2025) -> DataFrame:
    return feed.cancel_reason_shares(reasons_cancel_top10(spark, data_dir, year))


def backlog_reason_labels(spark, data_dir, year=2025) -> DataFrame:
    return feed.backlog_reason_labels(reasons_backlog_top10(spark, data_dir, year))


def feed_cohort_stream(spark, data_dir, source=None, max_files=None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    base = work_dir(spark, source or data_dir, "streams/feed_cohort")
    return streams.feed_cohort_stream(
        spark, source or table_path(data_dir, "booking_feed"), f"{base}/table", f"{base}/checkpoint", max_files
    )


def reasons_stream_counts(spark, data_dir, source=None, max_files=None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    base = work_dir(spark, source or data_dir, "streams/reason_counts")
    return streams.reasons_stream_counts(
        spark, source or table_path(data_dir, "booking_feed"), f"{base}/table", f"{base}/checkpoint", max_files
    )


def client_backlog_stream(spark, data_dir, source=None, max_files=None) -> DataFrame:
    t = _t(spark, data_dir)
    base = work_dir(spark, source or data_dir, "streams/client_backlog")
    path = source or table_path(data_dir, "order_status_history")
    return streams.client_backlog_stream(spark, path, t.orders, f"{base}/table", f"{base}/checkpoint", max_files)


# ---------------------------------------------------------------- clean tables

def load_clean_tables(spark, data_dir, folder=None) -> DataFrame:
    """Publish a clean version of every table; returns how many rows each load read and wrote."""
    ensure_checkpoint_dir(spark)
    return snapshots.load_all(spark, data_dir, folder or work_dir(spark, data_dir, "clean"))


def _clean_table(spark, data_dir, name, folder) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return snapshots.load(spark, data_dir, name, folder or work_dir(spark, data_dir, "clean"))


def orders_snapshot_load(spark, data_dir, folder=None) -> DataFrame:
    return _clean_table(spark, data_dir, "crm_orders", folder)


def accounts_snapshot_load(spark, data_dir, folder=None) -> DataFrame:
    return _clean_table(spark, data_dir, "crm_accounts", folder)


def feed_snapshot_load(spark, data_dir, folder=None) -> DataFrame:
    return _clean_table(spark, data_dir, "booking_feed", folder)


# ---------------------------------------------------------------- features and rules

def booking_account_join(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return features.booking_account_join(t.orders, t.accounts)


def feature_projection(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return features.feature_projection(t.orders, t.accounts)


def booking_features(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return features.booking_features(t.orders, t.accounts)


def request_features(spark, data_dir) -> DataFrame:
    return features.request_features(_t(spark, data_dir).requests)


def risk_factors(spark, data_dir, families=HIGH_RISK_FAMILIES) -> DataFrame:
    return factors.risk_factors(features.rule_features(_t(spark, data_dir).orders), families)


def factor_share(spark, data_dir, families=HIGH_RISK_FAMILIES) -> DataFrame:
    return factors.factor_share(features.rule_features(_t(spark, data_dir).orders), families)


def factor_track_record(spark, data_dir, families=HIGH_RISK_FAMILIES) -> DataFrame:
    t = _t(spark, data_dir)
    thresholds = training.mtti_thresholds(features.training_durations(t.orders))
    return factors.track_record(features.training_set(t.orders, t.accounts), thresholds, families)


def factor_descriptions(spark, data_dir) -> DataFrame:
    return factors.factor_descriptions(request_features(spark, data_dir))


def pmc_recommendations(spark, data_dir) -> DataFrame:
    return factors.pmc_recommendations(_t(spark, data_dir).answers)


def request_validation(spark, data_dir) -> DataFrame:
    """Missing fields of every request; rejected requests are also written to a quarantine table."""
    checked = requests.request_validation(_t(spark, data_dir).requests)
    stored(checked.where("not valid"), spark, data_dir, "requests/quarantine")
    return checked


def request_prefill(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    clients = alloc.allocation_accounts(t.orders, t.accounts, 200)
    opts = options.dashboard_dropdown_options(t.feed, t.orders, t.accounts)
    return requests.request_prefill(t.requests, clients, opts)


# ---------------------------------------------------------------- training data

def training_set(spark, data_dir, since="2020-01-01") -> DataFrame:
    t = _t(spark, data_dir)
    return features.training_set(t.orders, t.accounts, since)


def mtti_thresholds(spark, data_dir) -> DataFrame:
    return training.mtti_thresholds(features.training_durations(_t(spark, data_dir).orders))


def mtti_thresholds_approx(spark, data_dir) -> DataFrame:
    return training.mtti_thresholds_approx(features.training_durations(_t(spark, data_dir).orders))


def training_labels(spark, data_dir) -> DataFrame:
    ts = features.training_durations(_t(spark, data_dir).orders)
    return training.training_labels(ts, training.mtti_thresholds(ts))


def training_summary(spark, data_dir) -> DataFrame:
    return training.training_summary(training_labels(spark, data_dir))


def stratified_split(spark, data_dir) -> DataFrame:
    return training.stratified_split(training_labels(spark, data_dir))


def training_sample(spark, data_dir, rate=0.15, cap=80_000, seed=42) -> DataFrame:
    return training.training_sample(training_set(spark, data_dir), rate, cap, seed)


def encoder_table(spark, data_dir) -> DataFrame:
    return features.encoder_table(training_set(spark, data_dir))


def encode_categoricals(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    encoder = features.encoder_table(features.training_set(t.orders, t.accounts)).checkpoint(eager=True)
    rows = features.feature_projection(t.orders, t.accounts)
    return features.encode_categoricals(rows, encoder)


# ---------------------------------------------------------------- models

def _bundle(spark, data_dir, params: TreeParams | None = None):
    t = _t(spark, data_dir)
    return scoring.train_or_load(spark, t.orders, t.accounts, models.default_store(spark, data_dir), params)


def train_or_load_models(spark, data_dir, params: TreeParams | None = None) -> DataFrame:
    bundle, loaded = _bundle(spark, data_dir, params)
    return scoring.train_or_load_frame(spark, bundle, loaded)


def retrain_models(spark, data_dir, params: TreeParams | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return scoring.retrain(spark, t.orders, t.accounts, models.default_store(spark, data_dir), params)


def model_auc(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    bundle, _ = _bundle(spark, data_dir)
    return scoring.model_auc(spark, t.orders, t.accounts, bundle)


def model_versions(spark, data_dir, params: TreeParams | None = None) -> DataFrame:
    _bundle(spark, data_dir, params)
    return models.model_versions(spark, models.default_store(spark, data_dir))


def model_backtest(spark, data_dir, cutoff="2025-01-01", params: TreeParams | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return scoring.backtest(t.orders, t.accounts, f"{work_dir(spark, data_dir, 'backtests')}/{uuid.uuid4().hex}", cutoff, params)


def feature_importances(spark, data_dir) -> DataFrame:
    bundle, _ = _bundle(spark, data_dir)
    return scoring.feature_importances(spark, bundle)


def score_bookings(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    bundle, _ = _bundle(spark, data_dir)
    return scoring.score_bookings(t.orders, t.accounts, bundle)


def mtti_tier(spark, data_dir, p75=P75, p90=P90) -> DataFrame:
    live = live_orders(_t(spark, data_dir).orders, columns=["mtti_days"])
    return live.select("order_id", "mtti_days", tiers.duration_tier(F.col("mtti_days"), p75, p90).alias("tier"))


def score_backlog_bookings(spark, data_dir, as_of=None, out_path=None) -> DataFrame:
    t = _t(spark, data_dir)
    bundle, _ = _bundle(spark, data_dir)
    as_of = as_of or dt.date.today().isoformat()
    scores = scoring.score_backlog_bookings(t.orders, t.accounts, bundle, as_of)
    path = out_path or work_dir(spark, data_dir, "scores/backlog")
    scoring.write_backlog_scores(scores, path)
    stored = spark.read.parquet(path).where(F.col("as_of") == F.lit(dt.date.fromisoformat(str(as_of))))
    return stored.select("order_id", "pmc_id", "score", "tier", "predicted_mtti", "factors",
                         F.col("as_of").cast("date").alias("as_of"), "model_version")


def predict_requests(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    bundle, _ = _bundle(spark, data_dir)
    scored = scoring.predict_requests(t.requests, bundle).withColumn("model_version", F.lit(bundle.version))
    return stored(scored, spark, data_dir, "requests/scored").drop("model_version")


def revenue_impact(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return requests.revenue_impact(predict_requests(spark, data_dir), t.requests)


def request_report(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return requests.request_report(predict_requests(spark, data_dir), t.requests, t.accounts)


def prompt_column(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    bundle, _ = _bundle(spark, data_dir)
    return scoring.prompt_column(t.requests, scoring.allocation_full(t.orders, t.accounts, bundle), bundle)


def scored_csv_export(spark, data_dir, out_dir=None) -> DataFrame:
    t = _t(spark, data_dir)
    bundle, _ = _bundle(spark, data_dir)
    rows = scoring.scored_requests_export_rows(t.requests, bundle).checkpoint(eager=True)
    exports.write_scored_csv(rows.drop("position"), out_dir or work_dir(spark, data_dir, "exports/scored"))
    return rows.drop("submitted_date", "position")


# ---------------------------------------------------------------- allocation

def allocation_accounts(spark, data_dir, limit=200) -> DataFrame:
    t = _t(spark, data_dir)
    return alloc.allocation_accounts(t.orders, t.accounts, limit)


def allocation_orders(spark, data_dir, detail_accounts=100) -> DataFrame:
    t = _t(spark, data_dir)
    return alloc.allocation_orders(t.orders, alloc.allocation_accounts(t.orders, t.accounts, 200), detail_accounts)


def allocation_full(spark, data_dir, limit=200) -> DataFrame:
    t = _t(spark, data_dir)
    bundle, _ = _bundle(spark, data_dir)
    return scoring.allocation_full(t.orders, t.accounts, bundle, limit)


def _search_rows(spark, data_dir, tier, limit):
    if tier == "All":
        t = _t(spark, data_dir)
        return scoring.allocation_list(t.orders, t.accounts, limit)
    return allocation_full(spark, data_dir, limit)


def allocation_search(spark, data_dir, tier="All", territory="All", search="", limit=200) -> DataFrame:
    return alloc.allocation_search(_search_rows(spark, data_dir, tier, limit), tier, territory, search)


def allocation_page(spark, data_dir, tier="All", territory="All", search="", page=1, limit=200) -> DataFrame:
    return alloc.allocation_page(allocation_search(spark, data_dir, tier, territory, search, limit), page)


def allocation_territories(spark, data_dir, limit=200) -> DataFrame:
    t = _t(spark, data_dir)
    return alloc.allocation_territories(scoring.allocation_list(t.orders, t.accounts, limit))


def tier_counts(spark, data_dir, limit=200) -> DataFrame:
    return alloc.tier_counts(allocation_full(spark, data_dir, limit))


def allocation_changes(spark, data_dir, night1="2026-03-31", night2="2026-06-30", limit=200) -> DataFrame:
    t = _t(spark, data_dir)
    return backlog.allocation_changes(t.history, t.orders, t.accounts, night1, night2, limit)


def allocation_bands(spark, data_dir, limit=200) -> DataFrame:
    return scoring.allocation_bands(allocation_full(spark, data_dir, limit))


def backlog_history(spark, data_dir, as_of="2026-06-30") -> DataFrame:
    t = _t(spark, data_dir)
    return backlog.backlog_history(t.history, t.orders, as_of)


def go_live_forecast(spark, data_dir, as_of="2026-06-30") -> DataFrame:
    t = _t(spark, data_dir)
    bundle, _ = _bundle(spark, data_dir)
    return backlog.go_live_forecast(scoring.backlog_forecast_rows(t.orders, t.accounts, bundle), as_of)


def booking_reconciliation(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return clients.booking_reconciliation(t.orders, t.feed)


def client_risk_profile(spark, data_dir, p90=P90) -> DataFrame:
    t = _t(spark, data_dir)
    return clients.client_risk_profile(t.accounts, t.orders, t.feed, p90)


def feature_drift(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    in_backlog = features.booking_features(t.orders, t.accounts, F.col("status") == tiers.BACKLOG)
    return drift.feature_drift(features.training_set(t.orders, t.accounts), in_backlog)


def status_flow(spark, data_dir, as_of="2026-06-30") -> DataFrame:
    """Moves between statuses; the periods behind them are stored as a table of their own."""
    t = _t(spark, data_dir)
    periods = timelines.status_periods(t.history, t.orders, dates.as_date(as_of) + dt.timedelta(1))
    return timelines.status_flow(stored(periods, spark, data_dir, "orders/status_periods"), as_of)


def advice_follow_up(spark, data_dir, days=30) -> DataFrame:
    t = _t(spark, data_dir)
    return timelines.advice_follow_up(t.answers, t.history, t.orders, days)


def go_live_chances(spark, data_dir, as_of="2026-06-30") -> DataFrame:
    return timelines.go_live_chances(_t(spark, data_dir).orders, as_of)


def risk_shifts(spark, data_dir, first="2021-01-01", last="2026-06-01") -> DataFrame:
    return timelines.risk_shifts(_t(spark, data_dir).orders, first, last)


def threshold_trend(spark, data_dir) -> DataFrame:
    """Thresholds of each trailing year, from stored monthly summaries."""
    durations = features.training_durations(_t(spark, data_dir).orders, dated=True)
    return timelines.threshold_trend(stored(timelines.duration_sketches(durations), spark, data_dir, "training/duration_sketches"))


def feed_client_match(spark, data_dir, max_distance=1) -> DataFrame:
    t = _t(spark, data_dir)
    return clients.feed_client_match(t.feed, t.accounts, max_distance)


def served_score_accuracy(spark, data_dir, p75=P75) -> DataFrame:
    t = _t(spark, data_dir)
    return clients.served_score_accuracy(t.served, t.orders, p75)


def client_search(spark, data_dir, q="ridge") -> DataFrame:
    t = _t(spark, data_dir)
    return alloc.client_search(alloc.allocation_accounts(t.orders, t.accounts, 200), q)


def recommendations(spark, data_dir, limit=200) -> DataFrame:
    return factors.recommendations(allocation_full(spark, data_dir, limit))


def cohort_bookings_scored(spark, data_dir, year=2025, month=1) -> DataFrame:
    t = _t(spark, data_dir)
    bundle, _ = _bundle(spark, data_dir)
    return scoring.cohort_bookings_scored(t.orders, t.accounts, bundle, year, month)


def cohort_drilldown_export(spark, data_dir, year=2025, out_dir=None) -> DataFrame:
    """Every booking of a year with its score, also written as CSV files for each month in a new folder."""
    t = _t(spark, data_dir)
    bundle, _ = _bundle(spark, data_dir)
    rows = stored(scoring.cohort_drilldown(t.orders, t.accounts, bundle, year), spark, data_dir, "scores/drilldown")
    exports.write_drilldown_csv(rows, f"{out_dir or work_dir(spark, data_dir, 'exports/drilldown')}/run={uuid.uuid4().hex}")
    return rows
