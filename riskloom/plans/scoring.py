"""Scoring with the saved models: bookings, allocation accounts, requests.

Every result is one lazy plan over the inputs; the models are applied with
``transform`` on distributed rows (no driver loop), and the factor rules are
column expressions evaluated in the same stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions import dates, lookups, tiers
from riskloom.functions.text import first_chars, last_chars
from riskloom.operators import allocation as alloc
from riskloom.operators import cohorts
from riskloom.operators import factors as fac
from riskloom.operators import features as feat
from riskloom.operators import requests as req
from riskloom.operators import training as tr
from riskloom.plans import models
from riskloom.plans.exports import numbered_within
from riskloom.plans.models import ModelBundle, TreeParams
from riskloom.sources.tables import live_orders


def train_or_load(spark: SparkSession, orders: DataFrame, accounts: DataFrame, store: str,
                  params: TreeParams | None = None) -> tuple[ModelBundle, bool]:
    """Use the published models when present, else train and publish them."""
    return models.load_or_fit(spark, feat.training_set(orders, accounts), store, params)


def train_or_load_frame(spark: SparkSession, bundle: ModelBundle, loaded: bool) -> DataFrame:
    return spark.createDataFrame(
        [(loaded, bundle.training_rows, bundle.p75, bundle.p90, bundle.auc)],
        "loaded boolean, training_rows bigint, p75 double, p90 double, auc double",
    )


def retrain(spark: SparkSession, orders: DataFrame, accounts: DataFrame, store: str,
            params: TreeParams | None = None) -> DataFrame:
    """Fit a new version on current data; scoring switches once it is published."""
    bundle = models.fit_version(spark, feat.training_set(orders, accounts), store, params)
    return spark.createDataFrame(
        [("ok", round(bundle.auc, 4), bundle.p75, bundle.p90, bundle.path)],
        "status string, auc double, p75 double, p90 double, model_path string",
    )


def model_auc(spark: SparkSession, orders: DataFrame, accounts: DataFrame, bundle: ModelBundle) -> DataFrame:
    """ROC area of the classifier on the current rows that the split of its training held out."""
    training = feat.training_set(orders, accounts)
    thresholds = spark.range(1).select(F.lit(bundle.p75).alias("p75"))
    labeled = models.held_out_flag(models.labeled_training(training, thresholds), bundle.path)
    test = labeled.where(F.col("in_test"))
    scored = models.score_columns(test, bundle).select("is_high_risk", "p_high").checkpoint(eager=True)
    n = scored.count()
    auc = models.exact_auc(scored) if n else None
    return spark.createDataFrame([(n, auc)], "test_rows bigint, auc double")


def feature_importances(spark: SparkSession, bundle: ModelBundle) -> DataFrame:
    return spark.createDataFrame(
        models.feature_importances(bundle), "feature string, label string, importance double"
    )


def score_bookings(orders: DataFrame, accounts: DataFrame, bundle: ModelBundle, *conds) -> DataFrame:
    """score, tier and predicted days for every live booking."""
    rows = feat.booking_features(orders, accounts, *conds)
    scored = models.score_columns(rows, bundle)
    score = models.risk_score(F.col("p_high"))
    return scored.select(
        "order_id",
        score.alias("score"),
        tiers.score_tier(score).alias("tier"),
        models.predicted_days(F.col("log_pred")).alias("predicted_mtti"),
    )


def backtest(orders: DataFrame, accounts: DataFrame, path: str, cutoff="2025-01-01", params: TreeParams | None = None) -> DataFrame:
    """How well models of all bookings created before ``cutoff`` would have scored the later ones.

    Encoder and thresholds come from the earlier bookings alone too. The models
    are stored below ``path`` and never published. One row for all later
    bookings and one for each score tier, also where none has it.
    """
    created, cutoff = F.col("created_date"), dates.as_date(cutoff)
    earlier = feat.training_set(orders, accounts, "2020-01-01", created < F.lit(cutoff))
    bundle = models.fit_models(earlier, path, f"before-{cutoff}", params or TreeParams(), hold_out=False)
    later = models.score_columns(feat.training_set(orders, accounts, "2020-01-01", created >= F.lit(cutoff)), bundle)
    scored = later.select(
        F.array(F.lit("All"), tiers.score_tier(models.risk_score(F.col("p_high")))).alias("tiers"),
        (F.col("mtti") > bundle.p75).cast("int").alias("late"), "mtti", "p_high",
        models.predicted_days(F.col("log_pred")).alias("predicted"),
    ).checkpoint(eager=True)
    auc = models.exact_auc(scored, "late") if scored.select("late").distinct().count() == 2 else None
    figures = scored.select(F.explode("tiers").alias("tier"), "late", "mtti", "predicted").groupBy("tier").agg(
        F.count("*").alias("bookings"), F.sum("late").alias("late"), F.avg("late").alias("late_share"),
        F.avg("mtti").alias("avg_mtti"), F.avg("predicted").alias("avg_predicted"),
    )
    rows = orders.sparkSession.createDataFrame([("All", auc), ("High", None), ("Medium", None), ("Low", None)], "tier string, auc double")
    return rows.join(figures, "tier", "left").fillna(0, ["bookings", "late"]).select(*figures.columns, "auc")


def backlog_forecast_rows(orders: DataFrame, accounts: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Predicted days, creation date, territory and first-year value of every open backlog booking."""
    in_backlog = F.col("status") == F.lit(tiers.BACKLOG)
    scored = models.score_columns(feat.booking_features(orders, accounts, in_backlog), bundle)
    days = scored.select("order_id", "territory", models.predicted_days(F.col("log_pred")).alias("predicted_mtti"))
    return days.join(live_orders(orders, in_backlog, columns=["created_date", "year1_charge"]), "order_id")


def allocation_bands(scored_accounts: DataFrame) -> DataFrame:
    """Colour band of each listed account's predicted duration."""
    return scored_accounts.select("pmc_id", "rank", "mtti", tiers.band_gt(F.col("mtti"), 70, 40, "red", "amber", "green").alias("mtti_band"))


def score_backlog_bookings(orders: DataFrame, accounts: DataFrame, bundle: ModelBundle, as_of) -> DataFrame:
    """Open backlog bookings with scores, tiers, predicted days and factor lists."""
    rows = feat.booking_features(orders, accounts, F.col("status") == F.lit(tiers.BACKLOG))
    scored = models.score_columns(rows, bundle)
    score = models.risk_score(F.col("p_high"))
    return scored.select(
        "order_id",
        "pmc_id",
        score.alias("score"),
        tiers.score_tier(score).alias("tier"),
        models.predicted_days(F.col("log_pred")).alias("predicted_mtti"),
        fac.factor_array().alias("factors"),
        F.lit(dt.date.fromisoformat(str(as_of))).alias("as_of"),
        F.lit(bundle.version).alias("model_version"),
    )


def write_backlog_scores(scores: DataFrame, path: str) -> None:
    """Replace only the ``as_of`` partition of the stored score table."""
    (
        scores.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .parquet(path)
    )


def _listed(orders: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows of the listed orders (500 at most), before any join or shuffle."""
    return orders.join(F.broadcast(listed.select("order_id")), "order_id", "left_semi")


def allocation_full(orders: DataFrame, accounts: DataFrame, bundle: ModelBundle, limit: int = 200,
                    detail_accounts: int = 100) -> DataFrame:
    """Scored allocation list with factors and first open bookings per account."""
    ranked = alloc.allocation_accounts(orders, accounts, limit).checkpoint(eager=True)
    acc_rows = models.score_columns(alloc.account_feature_rows(ranked), bundle)
    acc_score = models.risk_score(F.col("p_high"))
    acc_scored = acc_rows.select(
        "pmc_id",
        acc_score.alias("score"),
        tiers.score_tier(acc_score).alias("tier"),
        models.predicted_days(F.col("log_pred")).alias("mtti"),
        fac.factor_array().alias("factors"),
    )

    detail = alloc.allocation_orders(orders, ranked, detail_accounts)
    detail = detail.checkpoint(eager=True)
    order_feats = feat.booking_features(_listed(orders, detail), accounts)
    order_scores = models.score_columns(order_feats, bundle).select(
        "order_id", models.risk_score(F.col("p_high")).alias("score"),
        models.predicted_days(F.col("log_pred")).alias("mtti"),
    )
    per_account = (
        detail.join(order_scores, "order_id", "left")
        .groupBy("pmc_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("position", F.col("order_ref").alias("id"), "product", "score", "mtti")
                )
            ).alias("_orders")
        )
        .select(
            "pmc_id",
            F.transform(
                "_orders",
                lambda o: F.struct(o["id"].alias("id"), o["product"].alias("product"),
                                   o["score"].alias("score"), o["mtti"].alias("mtti")),
            ).alias("active_orders"),
        )
    )
    out = ranked.join(acc_scored, "pmc_id").join(per_account, "pmc_id", "left")
    empty = F.array().cast("array<struct<id:string,product:string,score:int,mtti:int>>")
    return out.select(
        "rank",
        "pmc_id",
        F.coalesce(F.col("pmc_name"), F.lit("Unknown PMC")).alias("name"),
        F.coalesce(F.col("territory"), F.lit("")).alias("territory"),
        "sites",
        "units",
        "orders",
        F.coalesce(F.col("top_product"), F.lit("")).alias("top_product"),
        F.coalesce(F.col("sales_type"), F.lit("")).alias("sales_type"),
        "score",
        "tier",
        "mtti",
        "factors",
        F.coalesce(F.col("active_orders"), empty).alias("active_orders"),
    ).orderBy("rank")


def allocation_list(orders: DataFrame, accounts: DataFrame, limit: int = 200) -> DataFrame:
    """The allocation rows without scores (rank, pmc_id, name, territory)."""
    ranked = alloc.allocation_accounts(orders, accounts, limit)
    return ranked.select(
        "rank", "pmc_id", F.coalesce(F.col("pmc_name"), F.lit("Unknown PMC")).alias("name"),
        F.coalesce(F.col("territory"), F.lit("")).alias("territory"),
    )


def cohort_bookings_scored(orders: DataFrame, accounts: DataFrame, bundle: ModelBundle, year: int = 2025,
                           month: int = 1) -> DataFrame:
    """The month drill-down scored and re-ordered High, Medium, Low."""
    listed = cohorts.cohort_bookings(orders, accounts, year, month).checkpoint(eager=True)
    start = dt.date(year, month, 1)
    in_month = orders.where(dates.in_range("created_date", start, dates.add_months(start, 1)))
    feats = feat.booking_features(_listed(in_month, listed), accounts)
    scored = models.score_columns(feats, bundle)
    score = models.risk_score(F.col("p_high"))
    s = scored.select(
        "order_id", score.alias("score"), models.predicted_days(F.col("log_pred")).alias("predicted_mtti"),
        tiers.score_tier(score).alias("tier"),
    )
    j = listed.join(s, "order_id")
    tier_rank = F.when(F.col("tier") == "High", 0).when(F.col("tier") == "Medium", 1).otherwise(2)
    w = Window.orderBy(tier_rank, F.col("position"))
    return j.select(
        "order_id", "order_ref", "pmc_name", "product", "status", "score", "predicted_mtti", "tier",
        F.row_number().over(w).cast("int").alias("position"),
    ).orderBy("position")


def cohort_drilldown(orders: DataFrame, accounts: DataFrame, bundle: ModelBundle, year: int = 2025) -> DataFrame:
    """Every booking of a year with its score, in its place within the month: High first, then by status and id."""
    in_year = dates.year_range("created_date", year)
    scored = models.score_columns(feat.booking_features(orders, accounts, in_year), bundle)
    score = models.risk_score(F.col("p_high"))
    created = live_orders(orders, in_year, columns=["created_date", "status"]).select("order_id", F.month("created_date").alias("month"), F.col("status").alias("_status"))
    rows = scored.drop("status").join(created, "order_id").select(
        "month", "order_id", last_chars(F.col("order_id"), 10).alias("order_ref"), first_chars(F.col("pmc_name"), 50).alias("pmc_name"),
        first_chars(F.col("product"), 40).alias("product"), "_status", score.alias("score"), tiers.score_tier(score).alias("tier"),
        models.predicted_days(F.col("log_pred")).alias("predicted_mtti"),
    )
    tier_rank = F.when(F.col("tier") == "High", 0).when(F.col("tier") == "Medium", 1).otherwise(2)
    placed = numbered_within(rows, "month", tier_rank, F.col("_status").desc_nulls_last(), F.col("order_id"))
    status = F.coalesce("_status", F.lit("Unknown")).alias("status")
    return placed.select("month", "position", "order_id", "order_ref", "pmc_name", "product", status, "score", "tier", "predicted_mtti")


def predict_requests(requests: DataFrame, bundle: ModelBundle) -> DataFrame:
    """One row per what-if request; a request that fails validation isn't scored and has only nulls beside its id."""
    valid = req.request_validation(requests).where("valid").select("request_id")
    scored = models.score_columns(feat.request_features(requests.join(valid, "request_id", "left_semi")), bundle)
    score = models.risk_score(F.col("p_high"))
    days = F.bround(F.greatest(F.lit(1.0), F.expm1(F.col("log_pred"))), 1)
    mtti_tier = tiers.duration_tier(days, bundle.p75, bundle.p90)
    predicted = scored.select(
        "request_id",
        score.alias("score"),
        tiers.score_tier(score).alias("risk_tier"),
        days.alias("predicted_mtti"),
        mtti_tier.alias("mtti_tier"),
        lookups.lookup(lookups.TIER_RECOMMENDATIONS, mtti_tier).alias("recommendation"),
    )
    return requests.select("request_id").join(predicted, "request_id", "left")


def _prompt(subject: str, facts: dict[str, Column], days: Column, factors: Column) -> Column:
    """Prompt text of one scored row; facts that are null or blank are left out."""
    known = [F.when(F.trim(c.cast("string")) != "", F.concat(F.lit(f"{name} "), c.cast("string"))) for name, c in facts.items()]
    causes = F.transform(factors, lambda f: F.concat(f["name"], F.lit(" "), f["points"].cast("string")))
    return F.concat(
        F.lit(f"Suggest up to three actions that make the go-live of this {subject} safer, as a JSON list of strings.\n"),
        F.format_string("The model rates it %d of 100 (%s) and expects it to go live in %.0f days.\n", "score", "tier", days.cast("double")),
        F.lit("Facts: "), F.concat_ws("; ", *known),
        F.lit("\nWhat adds to the rating, with points: "),
        F.when(F.size(factors) > 0, F.array_join(causes, "; ")).otherwise("nothing in particular"),
    )


def prompt_column(requests: DataFrame, scored_accounts: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Prompt texts for the recommendation service, for each scored request and account.

    ``scored_accounts`` are rows of ``allocation_full``. Returns subject
    (request or account), id, score, tier and prompt; no service is called here.
    """
    factors = fac.factor_descriptions(feat.request_features(requests)).groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "name", "points"))).alias("factors")
    )
    scored = predict_requests(requests, bundle).where("score IS NOT NULL").withColumnRenamed("risk_tier", "tier")
    rows = scored.join(requests, "request_id").join(factors, "request_id", "left")
    facts = {
        "sale": "sales_type", "implementation": "implementation_type", "product": "product_family",
        "client business": "business_type", "region": "territory", "sites": "total_sites", "units": "total_units",
    }
    by_request = _prompt("booking request", {k: F.col(c) for k, c in facts.items()}, F.col("predicted_mtti"), F.col("factors"))
    facts = {
        "client": "name", "region": "territory", "sites": "sites", "units": "units", "open bookings": "orders",
        "most booked product": "top_product", "sale": "sales_type",
    }
    by_account = _prompt("client's open bookings", {k: F.col(c) for k, c in facts.items()}, F.col("mtti"), F.col("factors"))
    return rows.select(
        F.lit("request").alias("subject"), F.col("request_id").cast("string").alias("id"), "score", "tier", by_request.alias("prompt")
    ).union(scored_accounts.select(F.lit("account"), "pmc_id", "score", "tier", by_account))


def scored_requests_export_rows(requests: DataFrame, bundle: ModelBundle) -> DataFrame:
    """One row per request and factor with inputs, score, revenue impact and text."""
    predicted = predict_requests(requests, bundle)
    impact = req.revenue_impact(predicted, requests).select("request_id", "at_risk", "expected")
    factor_rows = fac.factor_descriptions(feat.request_features(requests))
    base = predicted.join(requests, "request_id").join(impact, "request_id", "left")
    j = base.join(factor_rows, "request_id")
    return j.select(
        "request_id", "sales_type", "implementation_type", "product_family", "business_type", "territory",
        "total_sites", "total_units", "score", F.col("risk_tier").alias("tier"), "predicted_mtti", "at_risk",
        "expected", F.col("name").alias("factor"), "points", "recommendation",
        F.to_date("submitted_at").alias("submitted_date"), "position",
    )
