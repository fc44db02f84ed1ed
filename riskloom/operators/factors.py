"""Explainable rule-based risk factors, descriptions, shares and actions.

The ten rules become one array expression per row: each rule yields a
(points, rule order, name) struct or null, nulls are filtered out, the array
is sorted by (-points, rule order) and cut to five. No UDF and no shuffle:
factors are computed where the row lives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import lookups

FACTOR_TYPE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("points", T.IntegerType())])
)

#: Names of the rules, in their order.
RULES = (
    "Implementation Type",
    "Previously Deployed Product",
    "Product Family",
    "On Hold Days (historical)",
    "Dependency Delay",
    "Total Blocked Days",
    "SLA Violation Count",
    "Special Handling Required",
    "Referred to Sales Days",
    "PMC Total Units",
)


def _rule(order: int, cond: Column, points: Column | int) -> Column:
    pts = points if isinstance(points, Column) else F.lit(points)
    return F.when(
        F.coalesce(cond, F.lit(False)),
        F.struct(
            (-pts.cast("int")).alias("k"),
            F.lit(order).alias("ord"),
            F.lit(RULES[order - 1]).alias("name"),
            pts.cast("int").alias("points"),
        ),
    )


def factor_array(families=lookups.HIGH_RISK_FAMILIES, limit: int = 5) -> Column:
    """array<struct<name,points>> of the firing rules, strongest first.

    Reads the feature columns impl_type, prev_deployed, product_family,
    on_hold_days, dependency_delay, blocked_days, sla_violations,
    special_handling, referred_sales_days and pmc_units.
    """
    on_hold = F.col("on_hold_days")
    blocked = F.col("blocked_days")
    sla = F.col("sla_violations")
    referred = F.col("referred_sales_days")
    rules = [
        _rule(1, F.col("impl_type") == F.lit("New"), 22),
        _rule(2, F.col("prev_deployed") == 0, 18),
        _rule(3, F.col("product_family").isin(*families), 20),
        _rule(4, on_hold > 20, F.least(F.lit(28), F.floor(on_hold / 3))),
        _rule(5, F.col("dependency_delay") == 1, 15),
        _rule(6, blocked > 5, F.least(F.lit(20), F.floor(blocked / 2))),
        _rule(7, sla > 0, F.least(F.lit(18), F.floor(sla * 5))),
        _rule(8, F.col("special_handling") == 1, 10),
        _rule(9, referred > 15, F.least(F.lit(15), F.floor(referred / 5))),
        _rule(10, F.col("pmc_units") > 50000, 8),
    ]
    fired = F.filter(F.array(*rules), lambda x: x.isNotNull())
    ranked = F.slice(F.sort_array(fired), 1, limit)
    return F.transform(ranked, lambda x: F.struct(x["name"].alias("name"), x["points"].alias("points")))


def explode_factors(df: DataFrame, key: str, factors: str = "factors") -> DataFrame:
    """One row per (key, position) from a factor array column."""
    return df.select(key, F.posexplode(factors).alias("pos", "f")).select(
        key,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.name").alias("name"),
        F.col("f.points").cast("int").alias("points"),
    )


def risk_factors(features: DataFrame, families=lookups.HIGH_RISK_FAMILIES) -> DataFrame:
    """Rows (order_id, position, name, points) for every live booking."""
    with_f = features.select("order_id", factor_array(families).alias("factors"))
    return explode_factors(with_f, "order_id")


def factor_share(features: DataFrame, families=lookups.HIGH_RISK_FAMILIES) -> DataFrame:
    """Each factor's points as a share of the strongest factor of its booking.

    The maximum is taken from the per-row array before exploding, so no
    window (and no shuffle by order) is needed.
    """
    with_f = features.select("order_id", factor_array(families).alias("factors"))
    with_max = with_f.select(
        "order_id", "factors", F.array_max(F.transform("factors", lambda f: f["points"])).alias("max_points")
    )
    rows = with_max.select(
        "order_id", "max_points", F.posexplode("factors").alias("pos", "f")
    )
    return rows.select(
        "order_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.points").cast("int").alias("points"),
        F.col("max_points").cast("int").alias("max_points"),
        F.when(F.col("max_points") > 0, F.lit(100.0) * F.col("f.points") / F.col("max_points")).alias("share_pct"),
    )


def default_factors() -> Column:
    """The two factors shown when no rule fires."""
    return F.array(
        F.struct(F.lit("Implementation Type").alias("name"), F.lit(10).alias("points")),
        F.struct(F.lit("Product Family").alias("name"), F.lit(8).alias("points")),
    )


def factors_or_default(factors: Column) -> Column:
    return F.when(F.size(factors) == 0, default_factors()).otherwise(factors)


def factor_descriptions(request_features: DataFrame, families=lookups.HIGH_RISK_FAMILIES) -> DataFrame:
    """Top factors of each request with their descriptions (two defaults when none fire)."""
    with_f = request_features.select(
        "request_id", factors_or_default(factor_array(families)).alias("factors")
    )
    rows = explode_factors(with_f, "request_id")
    return rows.withColumn(
        "description", lookups.lookup(lookups.FACTOR_DESCRIPTIONS, F.col("name"), lookups.DEFAULT_DESCRIPTION)
    )


def urgency(score: Column, mtti: Column) -> Column:
    return (
        F.when((score >= 65) | (mtti > 55), "immediate")
        .when((score >= 35) | (mtti > 21), "this-week")
        .otherwise("standard")
    )


def recommendations(scored: DataFrame, key: str = "pmc_id") -> DataFrame:
    """Rule-based next actions per scored row with columns score, mtti, factors.

    Actions come from the row's three strongest positive factors, looked up
    in the fixed action table; with none, one default action by score band.
    """
    actions = {k: v[0] for k, v in lookups.FACTOR_ACTIONS.items()}
    owners = {k: v[1] for k, v in lookups.FACTOR_ACTIONS.items()}
    positive = F.filter("factors", lambda f: f["points"] > 0)
    # factors are already strongest first with ties in rule order; keep that order
    top3 = F.slice(positive, 1, 3)

    def as_action(f: Column) -> Column:
        name = f["name"]
        return F.struct(
            lookups.lookup(actions, name, F.concat(F.lit("Address elevated "), F.lower(name), F.lit(" risk"))).alias(
                "action"
            ),
            lookups.lookup(owners, name, lookups.GENERIC_OWNER).alias("owner"),
        )

    def default_action(a: tuple[str, str]) -> Column:
        return F.array(F.struct(F.lit(a[0]).alias("action"), F.lit(a[1]).alias("owner")))

    score = F.col("score")
    fallback = (
        F.when(score >= 65, default_action(lookups.DEFAULT_ACTION_HIGH))
        .when(score >= 35, default_action(lookups.DEFAULT_ACTION_MEDIUM))
        .otherwise(default_action(lookups.DEFAULT_ACTION_LOW))
    )
    recs = F.when(F.size(top3) > 0, F.transform(top3, as_action)).otherwise(fallback)
    rows = scored.select(
        key, "score", "mtti", urgency(score, F.col("mtti")).alias("urgency"), F.posexplode(recs).alias("pos", "r")
    )
    return rows.select(
        key,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("score").cast("int").alias("score"),
        F.col("mtti").cast("int").alias("mtti"),
        "urgency",
        F.col("r.action").alias("action"),
        F.col("r.owner").alias("owner"),
    )


def _fallback_actions(tier: Column) -> Column:
    def arr(t: str) -> Column:
        return F.array(*[F.lit(a) for a in lookups.FALLBACK_TIER_ACTIONS[t]])

    return F.when(tier == "High", arr("High")).when(tier == "Low", arr("Low")).otherwise(arr("Medium"))


def pmc_recommendations(answers: DataFrame) -> DataFrame:
    """Parse logged service answers into at most three actions each.

    The answer must be a single JSON value. A list is used as is; an object
    gives its 'actions' value, else its 'recommendations' value, else the
    tier's standard list (still marked as a service answer). A used value
    that is not a non-empty list, or text that is not one JSON value, falls back to the
    tier's standard actions. Items that are no strings keep their own JSON text.
    """
    raw = F.col("raw")
    # The parser stops after the first value. Inside a list and inside an object, text after it is an error.
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]"))), "$", "array<variant>")
    single = (F.size(listed) == 1) & F.try_parse_json(F.concat(F.lit('{"v":'), raw, F.lit("}"))).isNotNull()
    parsed = answers.select("answer_id", "pmc_id", "tier", "raw", F.when(single, F.try_parse_json(raw)).alias("v"))
    kind = F.schema_of_variant("v")
    has = lambda name: kind.startswith("OBJECT") & F.try_variant_get("v", f"$.{name}", "variant").isNotNull()
    path = F.when(kind.startswith("ARRAY"), "$").when(has("actions"), "$.actions").when(has("recommendations"), "$.recommendations")
    found = parsed.withColumn("path", path).withColumn("standard", F.coalesce(kind.startswith("OBJECT") & path.isNull(), F.lit(False)))

    def item(source: str, i: int) -> Column:
        value = F.try_variant_get("v", f"{source}[{i}]", "variant")
        text = F.coalesce(F.get_json_object("raw", f"{source}[{i}]"), F.lit("null"))
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get("v", f"{source}[{i}]", "string")).otherwise(text)

    def items(source: str) -> Column:
        size = F.size(F.try_variant_get("v", source, "array<variant>"))
        return F.when(size > 0, F.slice(F.array(*[item(source, i) for i in range(3)]), F.lit(1), F.least(size, F.lit(3))))

    used = F.lit(None).cast("array<string>")
    for source in ("$", "$.actions", "$.recommendations"):
        used = F.when(F.col("path") == source, items(source)).otherwise(used)
    chosen = found.withColumn("used", used)
    actions = F.coalesce("used", _fallback_actions(F.col("tier")))
    rows = chosen.select(
        "answer_id", "pmc_id", (F.col("used").isNotNull() | F.col("standard")).alias("ai"), F.posexplode(actions).alias("pos", "action")
    )
    return rows.select("answer_id", "pmc_id", (F.col("pos") + 1).cast("int").alias("position"), "action", "ai")


def track_record(training: DataFrame, thresholds: DataFrame, families=lookups.HIGH_RISK_FAMILIES) -> DataFrame:
    """How bookings on which each rule fires turned out, beside all others: one row per rule, also if it never fires.

    ``training`` has the model features and mtti; a booking is late if it took longer than the p75 of ``thresholds``.
    """
    rows = training.crossJoin(F.broadcast(thresholds.select("p75"))).select(
        factor_array(families, len(RULES)).alias("fired"), "mtti", (F.col("mtti") > F.col("p75")).cast("int").alias("late")
    )
    # Every booking counts once under null, which gives the totals in the same pass.
    each = F.concat("fired", F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(0).alias("points"))))
    sums = rows.select(F.explode(each).alias("f"), "mtti", "late").groupBy(F.col("f.name").alias("factor")).agg(
        F.count("*").alias("fired"), F.avg("f.points").alias("avg_points"), F.sum("late").alias("late"), F.sum("mtti").alias("mtti")
    )
    total = sums.where("factor IS NULL").select(F.col("fired").alias("all_rows"), F.col("late").alias("all_late"), F.col("mtti").alias("all_mtti"))
    rules = training.sparkSession.createDataFrame([(n,) for n in RULES], "factor string")
    joined = rules.join(sums, "factor", "left").join(total, F.lit(True), "left").fillna(0, ["fired", "late", "mtti", "all_rows", "all_late", "all_mtti"])
    others = F.col("all_rows") - F.col("fired")
    share, other_share = F.try_divide("late", "fired"), F.try_divide(F.col("all_late") - F.col("late"), others)
    return joined.select(
        "factor", "fired", "avg_points", share.alias("late_share"), F.try_divide("mtti", F.col("fired")).alias("avg_mtti"),
        other_share.alias("other_late_share"), F.try_divide(F.col("all_mtti") - F.col("mtti"), others).alias("other_avg_mtti"),
        F.try_divide(share, other_share).alias("lift"),
    )
