"""Declared schemas of the raw extracts.

Reading with a declared schema (instead of inferring it) keeps every job on
the same types and lets the snapshot loaders reject a changed extract before
anything is written.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("pmc_id", T.StringType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("mtti_days", T.DoubleType()),
        T.StructField("impl_type", T.StringType()),
        T.StructField("product_family", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales_type", T.StringType()),
        T.StructField("on_hold_days", T.DoubleType()),
        T.StructField("referred_sales_days", T.DoubleType()),
        T.StructField("initial_outreach_days", T.DoubleType()),
        T.StructField("pmc_properties", T.DoubleType()),
        T.StructField("pmc_units", T.DoubleType()),
        T.StructField("dependency_delay", T.BooleanType()),
        T.StructField("blocked_days", T.DoubleType()),
        T.StructField("prev_deployed", T.BooleanType()),
        T.StructField("special_handling", T.BooleanType()),
        T.StructField("sla_violations", T.DoubleType()),
        T.StructField("year1_charge", T.DecimalType(18, 2)),
        T.StructField("last_modified", T.TimestampNTZType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("business_type", T.StringType()),
        T.StructField("territory", T.StringType()),
        T.StructField("csm_model", T.StringType()),
        T.StructField("total_properties", T.DoubleType()),
        T.StructField("total_units", T.DoubleType()),
        T.StructField("account_recordtype_name", T.StringType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("last_modified", T.TimestampNTZType()),
    ]
)

FEED = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("order_created", T.TimestampNTZType()),
        T.StructField("category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("pmc_id", T.StringType()),
        T.StructField("pmc_name", T.StringType()),
        T.StructField("backlog_reason", T.StringType()),
        T.StructField("cancel_reason", T.StringType()),
        T.StructField("activation_flag", T.IntegerType()),
        T.StructField("backlog_flag", T.IntegerType()),
        T.StructField("cancel_flag", T.IntegerType()),
        T.StructField("churn_flag", T.IntegerType()),
        T.StructField("units", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

BENCHMARK = T.StructType(
    [
        T.StructField("activation_month", T.StringType()),
        T.StructField("prod_hierarchy", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("avg_mtti", T.DoubleType()),
        T.StructField("median_mtti", T.DoubleType()),
        T.StructField("avg_mttr", T.DoubleType()),
        T.StructField("median_mttr", T.DoubleType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("pmc_id", T.StringType()),
        T.StructField("sales_type", T.StringType()),
        T.StructField("implementation_type", T.StringType()),
        T.StructField("product_family", T.StringType()),
        T.StructField("business_type", T.StringType()),
        T.StructField("territory", T.StringType()),
        T.StructField("total_sites", T.DoubleType()),
        T.StructField("total_units", T.DoubleType()),
        T.StructField("pmc_total_units", T.DoubleType()),
        T.StructField("num_existing_solutions", T.IntegerType()),
        T.StructField("sol_pm_primary", T.StringType()),
        T.StructField("net_ext_year1_charge", T.DoubleType()),
    ]
)

ANSWERS = T.StructType(
    [
        T.StructField("answer_id", T.LongType()),
        T.StructField("pmc_id", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("answered_at", T.TimestampNTZType()),
    ]
)

STATUS_HISTORY = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("old_status", T.StringType()),
        T.StructField("new_status", T.StringType()),
    ]
)

SERVED_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("served_at", T.TimestampNTZType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("predicted_mtti", T.DoubleType()),
        T.StructField("order_id", T.StringType()),
    ]
)

TABLES = {
    "crm_orders": ORDERS,
    "crm_accounts": ACCOUNTS,
    "booking_feed": FEED,
    "duration_benchmark": BENCHMARK,
    "score_requests": REQUESTS,
    "advisor_answers": ANSWERS,
    "order_status_history": STATUS_HISTORY,
    "served_scores": SERVED_SCORES,
}
