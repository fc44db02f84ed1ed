"""Model features: the order/account join, the 16-column projection, request
rows and the label encoder.

The order -> account join is a many-to-one left join on ``pmc_id``. Accounts
are a dimension, but one that grows with the business, so no broadcast is
forced: AQE converts the join to a broadcast at runtime when the account side
is small and otherwise keeps a sort-merge join whose skewed partitions (one
client holds a large share of all bookings; null keys) it splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import dates
from riskloom.functions.text import null_or_empty, product_label
from riskloom.sources.tables import live_orders

CATEGORICAL = ["impl_type", "product_family", "sales_type", "business_type", "territory", "csm_model"]
FEATURES = [
    "impl_type", "product_family", "sales_type", "business_type", "territory", "csm_model",
    "on_hold_days", "referred_sales_days", "initial_outreach_days", "pmc_properties", "pmc_units",
    "dependency_delay", "blocked_days", "prev_deployed", "special_handling", "sla_violations",
]
NUMERIC = ["on_hold_days", "referred_sales_days", "initial_outreach_days", "pmc_properties", "pmc_units",
           "blocked_days", "sla_violations"]
FLAGS = ["dependency_delay", "prev_deployed", "special_handling"]
ORDER_FEATURE_COLUMNS = ["impl_type", "product_family", "sales_type"] + NUMERIC + FLAGS
ACCOUNT_FEATURE_COLUMNS = ["business_type", "territory", "csm_model"]
#: Values of all encoders together that one broadcast row may hold.
MAX_MAPPED_VALUES = 2_000


def truth(c: Column) -> Column:
    """Three-valued boolean to 0/1: only true gives 1."""
    return F.when(c, F.lit(1)).otherwise(F.lit(0)).cast("int")


def feature_columns() -> list[Column]:
    out = []
    for f in FEATURES:
        if f in CATEGORICAL:
            out.append(F.coalesce(F.col(f), F.lit("Unknown")).alias(f))
        elif f in FLAGS:
            out.append(truth(F.col(f)).alias(f))
        else:
            out.append(F.coalesce(F.col(f), F.lit(0.0)).cast("double").alias(f))
    return out


def with_account(orders: DataFrame, accounts: DataFrame, columns: list[str]) -> DataFrame:
    """Left join of order rows to the listed account columns (plus ``matched``)."""
    acc = accounts.select(F.col("id").alias("_acc_id"), *columns)
    joined = orders.join(acc, orders["pmc_id"] == acc["_acc_id"], "left")
    return joined.withColumn("_matched", F.col("_acc_id").isNotNull()).drop("_acc_id")


def booking_account_join(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    live = live_orders(orders, columns=["pmc_id", "created_date", "status"])
    cols = ["name", "business_type", "territory", "csm_model", "account_recordtype_name",
            "total_properties", "total_units"]
    j = with_account(live, accounts, cols)
    return j.select("order_id", "pmc_id", "created_date", "status", *cols, F.col("_matched").alias("matched"))


def _featured(orders: DataFrame, accounts: DataFrame, *conds: Column, extra: list[str] = ()) -> DataFrame:
    live = live_orders(orders, *conds, columns=["pmc_id"] + ORDER_FEATURE_COLUMNS + list(extra))
    return with_account(live, accounts, ACCOUNT_FEATURE_COLUMNS + (["name"] if "name" in extra else []))


def feature_projection(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """16 features with defaults plus the raw target, for every live booking."""
    j = _featured(orders, accounts, extra=["mtti_days"])
    return j.select("order_id", *feature_columns(), F.col("mtti_days").alias("mtti"))


def booking_features(orders: DataFrame, accounts: DataFrame, *conds: Column) -> DataFrame:
    """Display labels plus the 16 features for every live booking."""
    live = live_orders(
        orders, *conds, columns=["pmc_id", "status", "product_name"] + ORDER_FEATURE_COLUMNS
    )
    j = with_account(live, accounts, ACCOUNT_FEATURE_COLUMNS + ["name"])
    return j.select(
        "order_id",
        "pmc_id",
        F.coalesce(F.col("name"), F.lit("Unknown PMC")).alias("pmc_name"),
        product_label(F.col("product_name"), F.col("product_family")).alias("product"),
        F.coalesce(F.col("status"), F.lit("Unknown")).alias("status"),
        *feature_columns(),
    )


def rule_features(orders: DataFrame) -> DataFrame:
    """order_id and the features that the factor rules read; none of them needs the account."""
    live = live_orders(orders, columns=ORDER_FEATURE_COLUMNS)
    return live.withColumns({c: F.lit(None).cast("string") for c in ACCOUNT_FEATURE_COLUMNS}).select("order_id", *feature_columns())


def training_durations(orders: DataFrame, since="2020-01-01", dated: bool = False) -> DataFrame:
    """order_id and mtti of the training rows, for thresholds and labels; with their created_date if ``dated``."""
    date = ["created_date"] if dated else []
    m = F.col("mtti_days")
    live = live_orders(orders, F.col("created_date") >= F.lit(dates.as_date(since)), (m > 0) & (m < 1000), columns=["mtti_days", *date])
    return live.select("order_id", *date, m.alias("mtti"))


def training_set(orders: DataFrame, accounts: DataFrame, since="2020-01-01", *conds: Column) -> DataFrame:
    """Live bookings since a date with 0 < mtti < 1000, features and target; ``conds`` narrow the orders further."""
    since = dates.as_date(since)
    m = F.col("mtti_days")
    j = _featured(
        orders, accounts, F.col("created_date") >= F.lit(since), (m > 0) & (m < 1000), *conds, extra=["mtti_days"]
    )
    return j.select("order_id", *feature_columns(), F.col("mtti_days").alias("mtti"))


def request_features(requests: DataFrame) -> DataFrame:
    """A what-if request as a feature row with the service's fixed defaults."""
    def text(c: str) -> Column:
        return F.when(null_or_empty(F.col(c)), F.lit("Unknown")).otherwise(F.col(c))

    units = F.when(F.col("pmc_total_units").isNotNull() & (F.col("pmc_total_units") != 0), F.col("pmc_total_units"))
    return requests.select(
        "request_id",
        text("implementation_type").alias("impl_type"),
        text("product_family").alias("product_family"),
        text("sales_type").alias("sales_type"),
        text("business_type").alias("business_type"),
        text("territory").alias("territory"),
        F.lit("Unknown").alias("csm_model"),
        F.lit(0.0).alias("on_hold_days"),
        F.lit(0.0).alias("referred_sales_days"),
        F.lit(0.0).alias("initial_outreach_days"),
        F.coalesce(F.col("total_sites"), F.lit(0.0)).alias("pmc_properties"),
        F.coalesce(units, F.col("total_units"), F.lit(0.0)).alias("pmc_units"),
        F.lit(0).alias("dependency_delay"),
        F.lit(0.0).alias("blocked_days"),
        F.when(F.coalesce(F.col("num_existing_solutions"), F.lit(0)) > 0, 1).otherwise(0).alias("prev_deployed"),
        F.lit(0).alias("special_handling"),
        F.lit(0.0).alias("sla_violations"),
    )


def encoder_table(training: DataFrame) -> DataFrame:
    """Each categorical value's index in code-point order, per column.

    The six columns are stacked into (column, value) pairs and de-duplicated
    with a partial aggregate, so the window that numbers them sees only the
    distinct values of each column.
    """
    stacked = training.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORICAL])
        ).alias("kv")
    ).select("kv.column_name", "kv.value").distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return stacked.select(
        "column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("idx")
    ).orderBy("column_name", "idx")


def encode(features: DataFrame, encoder: DataFrame, values: int) -> DataFrame:
    """Replace each categorical by its index; unseen values become 0.

    An encoder of few ``values`` goes to every task as one row of maps; a larger one is joined column by column.
    """
    if values <= MAX_MAPPED_VALUES:
        entry = F.struct("value", "idx")
        maps = [F.map_from_entries(F.collect_list(F.when(F.col("column_name") == c, entry))).alias(f"_{c}_map") for c in CATEGORICAL]
        joined = features.crossJoin(F.broadcast(encoder.agg(*maps)))
        index = {f"{c}_enc": F.coalesce(F.try_element_at(f"_{c}_map", F.col(c)), F.lit(0)) for c in CATEGORICAL}
        return joined.withColumns(index).drop(*[f"_{c}_map" for c in CATEGORICAL])
    out = features
    for c in CATEGORICAL:
        enc = encoder.where(F.col("column_name") == F.lit(c)).select(F.col("value").alias(c), F.col("idx").alias(f"{c}_enc"))
        out = out.join(enc, c, "left").withColumn(f"{c}_enc", F.coalesce(F.col(f"{c}_enc"), F.lit(0)))
    return out


def encode_categoricals(features: DataFrame, encoder: DataFrame) -> DataFrame:
    enc = encode(features, encoder, encoder.count())
    return enc.select("order_id", *[f"{c}_enc" for c in CATEGORICAL])
