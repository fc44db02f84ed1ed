"""What-if scoring requests: validation, prefill from a client, revenue impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import lookups, numeric
from riskloom.functions.text import null_or_empty

REQUIRED_TEXT = ["sales_type", "implementation_type", "product_family", "business_type", "territory"]


def request_validation(requests: DataFrame) -> DataFrame:
    """Missing required fields per request, in a fixed order; valid when none."""
    checks = [F.when(null_or_empty(F.col(c)), F.lit(c)) for c in REQUIRED_TEXT]
    n = F.col("num_existing_solutions")
    checks.append(F.when(n.isNull() | (n < 1), F.lit("solutions")))
    missing = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return requests.select("request_id", missing.alias("missing")).withColumn("valid", F.size("missing") == 0)


def request_prefill(requests: DataFrame, clients: DataFrame, options: DataFrame) -> DataFrame:
    """Prefill territory, size and sales type from the chosen client.

    ``clients`` is the allocation list (at most 500 rows) and the valid
    territory list is cut to 30 entries, so both are broadcast; the valid
    sales types are an option list of distinct values and are joined
    without a hint, leaving the strategy to AQE.
    """
    valid_territories = options.where(F.col("option_list") == "territory").select(
        F.col("value").alias("_vt")
    ).distinct()
    valid_sales = options.where(F.col("option_list") == "sales_type").select(F.col("value").alias("_vs")).distinct()
    c = clients.select(
        F.col("pmc_id"), F.col("territory").alias("_ct"), F.col("sites").alias("_cs"), F.col("units").alias("_cu"),
        F.col("sales_type").alias("_cst"), F.lit(True).alias("_m"),
    )
    r = requests.where(F.col("pmc_id").isNotNull()).select(
        "request_id", "pmc_id", "territory", "total_sites", "total_units", "sales_type"
    )
    j = r.join(F.broadcast(c), "pmc_id", "left")
    j = j.join(F.broadcast(valid_territories), j["_ct"] == F.col("_vt"), "left")
    j = j.join(valid_sales, j["_cst"] == F.col("_vs"), "left")
    matched = F.coalesce(F.col("_m"), F.lit(False))
    return j.select(
        "request_id",
        F.when(matched & F.col("_vt").isNotNull(), F.col("_ct")).otherwise(F.col("territory")).alias("territory"),
        F.when(matched & (F.col("_cs") > 0), F.col("_cs")).otherwise(F.col("total_sites")).alias("total_sites"),
        F.when(matched & (F.col("_cu") > 0), F.col("_cu")).otherwise(F.col("total_units")).alias("total_units"),
        F.when(matched & (F.col("_cst") != "") & F.col("_vs").isNotNull(), F.col("_cst"))
        .otherwise(F.col("sales_type")).alias("sales_type"),
        matched.alias("matched"),
    )


def revenue_impact(predicted: DataFrame, requests: DataFrame) -> DataFrame:
    """At-risk and expected first-year revenue when a positive charge is stated."""
    j = predicted.select("request_id", "score").join(
        requests.select("request_id", F.col("net_ext_year1_charge").alias("charge")), "request_id"
    )
    charge = numeric.exact("charge")
    positive = F.coalesce(F.col("charge") > 0, F.lit(False))
    at_risk = F.floor(charge * F.col("score") / F.lit(100) + F.lit(0.5).cast("decimal(38,6)")).cast("bigint")
    return j.select(
        "request_id",
        F.col("charge").cast("double").alias("charge"),
        F.col("score").cast("int").alias("score"),
        F.when(positive, at_risk).alias("at_risk"),
        F.when(positive, (charge - at_risk).cast("double")).alias("expected"),
    )


def money_label(amount: Column) -> Column:
    """Short text of a dollar amount: $1.2M, $340K or $523.5; ties round up."""
    exact = numeric.exact(amount)
    scaled = lambda unit, decimals: F.round(exact / F.lit(unit), decimals).cast(f"decimal(38,{decimals})").cast("string")
    plain = F.regexp_replace(F.round(exact, 3).cast("decimal(38,3)").cast("string"), r"\.?0+$", "")
    return F.when(exact >= 1_000_000, F.concat(F.lit("$"), scaled(1_000_000, 1), F.lit("M"))).when(
        exact >= 1_000, F.concat(F.lit("$"), scaled(1_000, 0), F.lit("K"))
    ).otherwise(F.concat(F.lit("$"), plain))


def request_report(predicted: DataFrame, requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Result sheet of every request: client, score, money at risk as short labels, and what to do.

    Requests that failed validation keep their row, without score, labels and tags.
    """
    impact = revenue_impact(predicted, requests).select("request_id", "at_risk", "expected")
    clients = accounts.select(F.col("id").alias("pmc_id"), F.col("name").alias("client_name"))
    rows = predicted.join(impact, "request_id").join(requests.select("request_id", "pmc_id"), "request_id").join(clients, "pmc_id", "left")
    tags = F.lit(None).cast("array<string>")
    for tier, texts in lookups.TIER_TAGS.items():
        tags = F.when(F.col("risk_tier") == tier, F.array(*map(F.lit, texts))).otherwise(tags)
    return rows.select(
        "request_id", "client_name", "score", "risk_tier", "predicted_mtti", money_label(F.col("at_risk")).alias("at_risk_label"),
        money_label(F.col("expected")).alias("expected_label"), F.coalesce(tags, F.array().cast("array<string>")).alias("tags"),
    )
