"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant computes, over views named after the raw tables, what the
query of the same name returns with its default parameters. Tests run them in
DuckDB and compare with the Spark results.
"""

LIVE = "(SELECT DISTINCT * FROM crm_orders WHERE is_deleted = false)"
FEED = "(SELECT DISTINCT * FROM booking_feed WHERE order_created IS NOT NULL)"

_COHORT_MEASURES = """
    count(*) AS total,
    count(*) FILTER (WHERE status = 'Implemented' AND coalesce(mtti_days, 9999) <= 21) AS low,
    count(*) FILTER (WHERE status = 'Implemented' AND mtti_days > 21 AND mtti_days <= 55) AS medium,
    count(*) FILTER (WHERE status = 'Backlog' OR (status = 'Implemented' AND mtti_days > 55)) AS high,
    avg(mtti_days) FILTER (WHERE status = 'Implemented') AS am
"""

_COHORT_TAIL = """
    total, low, medium, high,
    coalesce(round(am, 1), 0) AS avg_mtti,
    CAST(CASE WHEN total = 0 THEN 0 ELSE least(100, round_even((75 * high + 40 * medium) / total, 0)) END AS INTEGER)
        AS avg_score,
    total > 0 AND high / total > 0.15 AS is_spike
"""

COHORT_YEAR = f"""
WITH agg AS (
  SELECT CAST(month(created_date) AS INTEGER) AS month, {_COHORT_MEASURES}
  FROM {LIVE} WHERE created_date >= DATE '2025-01-01' AND created_date < DATE '2026-01-01'
  GROUP BY 1)
SELECT month, monthname(make_date(2000, month, 1)) AS label, {_COHORT_TAIL}
FROM agg ORDER BY month
"""

COHORT_ROLLING12 = f"""
WITH agg AS (
  SELECT date_trunc('month', created_date) AS m, {_COHORT_MEASURES}
  FROM {LIVE} WHERE created_date >= DATE '2025-07-01' AND created_date < DATE '2026-07-01'
  GROUP BY 1)
SELECT strftime(m, '%Y%m') AS month_key, strftime(m, '%b') || ' ''' || strftime(m, '%y') AS label, {_COHORT_TAIL}
FROM agg ORDER BY month_key
"""

LEAKAGE_RATE = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE status NOT IN ('Implemented', 'Backlog')) AS num,
         count(*) FILTER (WHERE status <> 'Backlog') AS den
  FROM {LIVE} WHERE created_date >= DATE '2020-01-01')
SELECT CASE WHEN den = 0 THEN NULL ELSE num / den END AS raw_rate,
       CASE WHEN den = 0 THEN NULL ELSE round(num / den, 4) END AS rate,
       CASE WHEN den > 0 AND round(num / den, 4) BETWEEN 0.01 AND 0.99 THEN round(num / den, 4) ELSE 0.37 END
           AS used_rate,
       coalesce(den > 0 AND round(num / den, 4) BETWEEN 0.01 AND 0.99, false) AS in_range
FROM c
"""

META_YEARS = f"""
SELECT CAST(year(created_date) AS INTEGER) AS year, count(*) AS bookings
FROM {LIVE} WHERE created_date >= DATE '2022-01-01' GROUP BY 1 ORDER BY 1
"""

_ROLLUP_MEASURES = """
    count(*) AS bookings,
    count(*) FILTER (WHERE status = 'Backlog' OR mtti_days > 55) AS high,
    count(*) FILTER (WHERE status = 'Implemented' AND mtti_days > 21 AND mtti_days <= 55) AS medium,
    avg(mtti_days) FILTER (WHERE status = 'Implemented') AS am
"""

_ROLLUP_TAIL = """
SELECT name, bookings, coalesce(round(am, 1), 0) AS avg_mtti,
       CAST(CASE WHEN bookings = 0 THEN 0 ELSE least(100, round_even((75 * high + 40 * medium) / bookings, 0)) END
            AS INTEGER) AS avg_score,
       CAST(row_number() OVER (ORDER BY bookings DESC, name) AS INTEGER) AS rank
FROM agg ORDER BY rank LIMIT {limit}
"""

PRODUCT_ROLLUP = f"""
WITH agg AS (
  SELECT product_family AS name, {_ROLLUP_MEASURES}
  FROM {LIVE} WHERE created_date >= DATE '2022-01-01' AND product_family IS NOT NULL AND trim(product_family) <> ''
  GROUP BY 1)
{_ROLLUP_TAIL.format(limit=20)}
"""

TERRITORY_ROLLUP = f"""
WITH agg AS (
  SELECT a.territory AS name, {_ROLLUP_MEASURES}
  FROM {LIVE} o JOIN crm_accounts a ON o.pmc_id = a.id
  WHERE o.created_date >= DATE '2022-01-01' AND a.territory IS NOT NULL
  GROUP BY 1)
{_ROLLUP_TAIL.format(limit=25)}
"""

FEED_COHORT = f"""
SELECT strftime(order_created, '%Y-%m') AS cohort_month, category, product_name, pmc_id, pmc_name,
       backlog_reason, cancel_reason, count(*) AS total_bookings,
       sum(activation_flag) AS activated, sum(backlog_flag) AS backlog, sum(cancel_flag) AS cancelled,
       sum(churn_flag) AS churned,
       coalesce(sum(CASE WHEN regexp_full_match(trim(units, ' '), '[+-]?[0-9]+')
                         THEN TRY_CAST(trim(units, ' ') AS BIGINT) END), 0) AS total_units
FROM {FEED}
WHERE order_created >= TIMESTAMP '2025-01-01 00:00:00' AND order_created < TIMESTAMP '2026-01-01 00:00:00'
GROUP BY ALL
"""

_REASONS = """
WITH c AS (
  SELECT {reason} AS reason, count(*) AS count FROM {feed}
  WHERE {flag} = 1 AND {reason} IS NOT NULL
    AND order_created >= TIMESTAMP '2025-01-01 00:00:00' AND order_created < TIMESTAMP '2026-01-01 00:00:00'
  GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, reason) AS INTEGER) AS rank, reason, count
FROM c ORDER BY rank LIMIT 10
"""

REASONS_BACKLOG_TOP10 = _REASONS.format(reason="backlog_reason", flag="backlog_flag", feed=FEED)
REASONS_CANCEL_TOP10 = _REASONS.format(reason="cancel_reason", flag="cancel_flag", feed=FEED)

_TRAINING = f"""
SELECT o.order_id,
       coalesce(o.impl_type, 'Unknown') AS impl_type, coalesce(o.product_family, 'Unknown') AS product_family,
       coalesce(o.sales_type, 'Unknown') AS sales_type, coalesce(a.business_type, 'Unknown') AS business_type,
       coalesce(a.territory, 'Unknown') AS territory, coalesce(a.csm_model, 'Unknown') AS csm_model,
       coalesce(o.on_hold_days, 0) AS on_hold_days, coalesce(o.referred_sales_days, 0) AS referred_sales_days,
       coalesce(o.initial_outreach_days, 0) AS initial_outreach_days,
       coalesce(o.pmc_properties, 0) AS pmc_properties, coalesce(o.pmc_units, 0) AS pmc_units,
       CAST(CASE WHEN o.dependency_delay THEN 1 ELSE 0 END AS INTEGER) AS dependency_delay,
       coalesce(o.blocked_days, 0) AS blocked_days,
       CAST(CASE WHEN o.prev_deployed THEN 1 ELSE 0 END AS INTEGER) AS prev_deployed,
       CAST(CASE WHEN o.special_handling THEN 1 ELSE 0 END AS INTEGER) AS special_handling,
       coalesce(o.sla_violations, 0) AS sla_violations, o.mtti_days AS mtti
FROM {LIVE} o LEFT JOIN crm_accounts a ON o.pmc_id = a.id
WHERE o.created_date >= DATE '2020-01-01' AND o.mtti_days > 0 AND o.mtti_days < 1000
"""

TRAINING_SET = _TRAINING

MTTI_THRESHOLDS = f"""
SELECT count(*) AS training_rows, quantile_cont(mtti, 0.5) AS p50, quantile_cont(mtti, 0.75) AS p75,
       quantile_cont(mtti, 0.9) AS p90
FROM ({_TRAINING})
"""

DURATION_BENCHMARK_ROLLUP = f"""
SELECT strftime(created_date, '%Y%m') AS activation_month, product_family, count(*) AS bookings,
       avg(mtti_days) AS avg_mtti, quantile_cont(mtti_days, 0.5) AS median_mtti,
       CAST(NULL AS DOUBLE) AS avg_mttr, CAST(NULL AS DOUBLE) AS median_mttr
FROM {LIVE} WHERE status = 'Implemented' AND mtti_days IS NOT NULL AND created_date IS NOT NULL
GROUP BY 1, 2
"""

MTTI_TIER = f"""
SELECT order_id, mtti_days,
       CASE WHEN mtti_days IS NULL THEN NULL WHEN mtti_days > 55 THEN 'High' WHEN mtti_days > 21 THEN 'Medium'
            ELSE 'Low' END AS tier
FROM {LIVE}
"""

ALLOCATION_ACCOUNTS = f"""
WITH b AS (SELECT * FROM {LIVE} WHERE status = 'Backlog' AND pmc_id IS NOT NULL),
agg AS (
  SELECT pmc_id, count(*) AS orders,
         arg_min(product_name, order_id) FILTER (WHERE product_name IS NOT NULL) AS top_product,
         arg_min(sales_type, order_id) FILTER (WHERE sales_type IS NOT NULL) AS sales_type,
         arg_min(impl_type, order_id) FILTER (WHERE impl_type IS NOT NULL) AS impl_type,
         arg_min(product_family, order_id) FILTER (WHERE product_family IS NOT NULL) AS product_family,
         round(avg(coalesce(on_hold_days, 0)), 1) AS on_hold_days,
         round(avg(coalesce(referred_sales_days, 0)), 1) AS referred_sales_days,
         round(avg(coalesce(initial_outreach_days, 0)), 1) AS initial_outreach_days,
         round(avg(coalesce(blocked_days, 0)), 1) AS blocked_days,
         round(avg(coalesce(sla_violations, 0)), 1) AS sla_violations,
         CAST(max(CASE WHEN dependency_delay THEN 1 ELSE 0 END) AS INTEGER) AS dependency_delay,
         CAST(max(CASE WHEN prev_deployed THEN 1 ELSE 0 END) AS INTEGER) AS prev_deployed,
         CAST(max(CASE WHEN special_handling THEN 1 ELSE 0 END) AS INTEGER) AS special_handling
  FROM b GROUP BY pmc_id)
SELECT g.pmc_id, CAST(row_number() OVER (ORDER BY g.orders DESC, g.pmc_id) AS INTEGER) AS rank,
       a.name AS pmc_name, a.territory, a.business_type, a.csm_model,
       round(coalesce(a.total_properties, 0), 0) AS sites, round(coalesce(a.total_units, 0), 0) AS units,
       g.orders, g.top_product, g.sales_type, g.impl_type, g.product_family, g.on_hold_days,
       g.referred_sales_days, g.initial_outreach_days, g.blocked_days, g.sla_violations, g.dependency_delay,
       g.prev_deployed, g.special_handling
FROM agg g JOIN crm_accounts a ON g.pmc_id = a.id
WHERE a.account_recordtype_name = 'PMC Account' AND a.name IS NOT NULL
ORDER BY rank LIMIT 200
"""

FINANCE_MONTHLY = f"""
WITH rate AS (
  SELECT CASE WHEN den > 0 AND round(num / den, 4) BETWEEN 0.01 AND 0.99 THEN round(num / den, 4) ELSE 0.37 END AS r
  FROM (SELECT count(*) FILTER (WHERE status NOT IN ('Implemented', 'Backlog')) AS num,
               count(*) FILTER (WHERE status <> 'Backlog') AS den
        FROM {LIVE} WHERE created_date >= DATE '2020-01-01')),
m AS (
  SELECT CAST(month(created_date) AS INTEGER) AS month, count(*) AS total,
         count(*) FILTER (WHERE status = 'Backlog' OR mtti_days > 55) AS high,
         avg(mtti_days) FILTER (WHERE status = 'Implemented') AS am,
         round(sum(coalesce(year1_charge, 0)), 0) AS est
  FROM {LIVE} WHERE created_date >= DATE '2025-01-01' AND created_date < DATE '2026-01-01' GROUP BY 1)
SELECT month, monthname(make_date(2000, month, 1)) AS label, total, high, coalesce(round(am, 1), 0) AS avg_mtti,
       CAST(est AS DOUBLE) AS est_value, round_even(CAST(est AS DOUBLE) * high / total, 0) AS high_risk_value,
       round_even(CAST(est AS DOUBLE) * high / total * r, 0) AS leakage_risk
FROM m, rate ORDER BY month
"""

REQUEST_VALIDATION = """
SELECT request_id, missing, len(missing) = 0 AS valid FROM (
SELECT request_id,
       list_filter([
         CASE WHEN sales_type IS NULL OR sales_type = '' THEN 'sales_type' END,
         CASE WHEN implementation_type IS NULL OR implementation_type = '' THEN 'implementation_type' END,
         CASE WHEN product_family IS NULL OR product_family = '' THEN 'product_family' END,
         CASE WHEN business_type IS NULL OR business_type = '' THEN 'business_type' END,
         CASE WHEN territory IS NULL OR territory = '' THEN 'territory' END,
         CASE WHEN num_existing_solutions IS NULL OR num_existing_solutions < 1 THEN 'solutions' END
       ], lambda x: x IS NOT NULL) AS missing
FROM score_requests
)
"""

BOOKING_ACCOUNT_JOIN = f"""
SELECT o.order_id, o.pmc_id, o.created_date, o.status, a.name, a.business_type, a.territory, a.csm_model,
       a.account_recordtype_name, a.total_properties, a.total_units, a.id IS NOT NULL AS matched
FROM {LIVE} o LEFT JOIN crm_accounts a ON o.pmc_id = a.id
"""

FEATURE_PROJECTION = _TRAINING.split("WHERE o.created_date")[0]

COHORT_TOTALS = f"""
SELECT CAST(count(*) AS INTEGER) AS months, coalesce(sum(total), 0) AS total, coalesce(sum(low), 0) AS low,
       coalesce(sum(medium), 0) AS medium, coalesce(sum(high), 0) AS high,
       CAST(coalesce(floor(avg(avg_mtti) + 0.5), 0) AS INTEGER) AS avg_mtti,
       CAST(coalesce(floor(avg(avg_score) + 0.5), 0) AS INTEGER) AS avg_score
FROM ({COHORT_YEAR})
"""

RISK_BREAKDOWN = f"""
WITH t AS ({COHORT_TOTALS}),
r AS (
  SELECT 1 AS o, 'Low' AS tier, low AS bookings, low + medium + high AS scored, total FROM t
  UNION ALL SELECT 2, 'Medium', medium, low + medium + high, total FROM t
  UNION ALL SELECT 3, 'High', high, low + medium + high, total FROM t)
SELECT tier, bookings,
       CASE WHEN scored = 0 THEN 0.0 ELSE round(100.0 * bookings / scored, 1) END AS pct_of_scored,
       CASE WHEN total = 0 THEN 0.0 ELSE round(100.0 * bookings / total, 1) END AS pct_of_total
FROM r ORDER BY o
"""

BACKLOG_REASON_LABELS = f"""
SELECT rank, reason,
       CASE WHEN length(reason) <= 26 THEN reason ELSE left(reason, 24) || '…' END AS label, count
FROM ({REASONS_BACKLOG_TOP10}) WHERE rank <= 8 ORDER BY rank
"""

DURATION_BENCHMARK_SCAN = """
SELECT CAST(row_number() OVER (ORDER BY activation_month DESC, prod_hierarchy, category) AS INTEGER) AS position,
       activation_month, prod_hierarchy, category, avg_mtti, median_mtti, avg_mttr, median_mttr
FROM (SELECT DISTINCT * FROM duration_benchmark)
"""

ENCODER_TABLE = f"""
WITH t AS ({_TRAINING}),
s AS (
  SELECT 'impl_type' AS column_name, impl_type AS value FROM t
  UNION SELECT 'product_family', product_family FROM t
  UNION SELECT 'sales_type', sales_type FROM t
  UNION SELECT 'business_type', business_type FROM t
  UNION SELECT 'territory', territory FROM t
  UNION SELECT 'csm_model', csm_model FROM t)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS idx
FROM s
"""

_CHANGES = """
  SELECT DISTINCT h.change_id, h.order_id, h.changed_at, h.new_status, o.pmc_id
  FROM order_status_history h JOIN (SELECT DISTINCT order_id, pmc_id FROM crm_orders WHERE is_deleted = false) o USING (order_id)
"""

STATUS_FLOW = f"""
WITH periods AS (
  SELECT new_status AS from_status, changed_at,
    lead(new_status) OVER later AS to_status, lead(changed_at) OVER later AS next_at
  FROM ({_CHANGES}) WHERE changed_at < TIMESTAMP '2026-07-01'
  WINDOW later AS (PARTITION BY order_id ORDER BY changed_at, change_id)),
flows AS (
  SELECT from_status, to_status, next_at IS NOT NULL AS ended, count(*) AS periods,
    avg(epoch(coalesce(next_at, TIMESTAMP '2026-07-01') - changed_at) / 86400) AS avg_days,
    median(epoch(coalesce(next_at, TIMESTAMP '2026-07-01') - changed_at) / 86400) AS median_days
  FROM periods GROUP BY ALL)
SELECT from_status, to_status, ended, periods,
  CASE WHEN ended THEN periods / sum(periods) FILTER (WHERE ended) OVER (PARTITION BY from_status) END AS share, avg_days, median_days
FROM flows
"""

ADVICE_FOLLOW_UP = f"""
WITH changes AS ({_CHANGES}),
asked AS (
  SELECT a.answer_id, a.pmc_id, a.tier, c.order_id,
    max((c.changed_at, c.change_id, coalesce(c.new_status, ''))) FILTER (WHERE c.changed_at <= a.answered_at) AS first,
    max((c.changed_at, c.change_id, coalesce(c.new_status, ''))) FILTER (WHERE c.changed_at <= a.answered_at + INTERVAL 720 HOURS) AS later
  FROM advisor_answers a LEFT JOIN changes c ON c.pmc_id = a.pmc_id
  WHERE a.pmc_id IS NOT NULL GROUP BY ALL)
SELECT answer_id, pmc_id, tier,
  count(*) FILTER (WHERE first[3] = 'Backlog') AS open_orders,
  count(*) FILTER (WHERE first[3] = 'Backlog' AND later[3] = 'Implemented') AS went_live,
  count(*) FILTER (WHERE first[3] = 'Backlog' AND later[3] = 'Backlog') AS still_open,
  count(*) FILTER (WHERE first[3] = 'Backlog' AND later[3] NOT IN ('Backlog', 'Implemented')) AS other
FROM asked GROUP BY ALL
"""

GO_LIVE_CHANCES = """
WITH bookings AS (
  SELECT DISTINCT order_id, coalesce(product_family, 'Unknown') AS family, status = 'Backlog' AS open,
    date_diff('day', created_date, DATE '2026-06-30') AS age, CASE WHEN status = 'Backlog' THEN age ELSE mtti_days END AS days
  FROM crm_orders
  WHERE is_deleted = false AND created_date <= DATE '2026-06-30'
    AND (status = 'Backlog' OR (status = 'Implemented' AND mtti_days > 0 AND mtti_days < 1000))),
steps AS (
  SELECT f.family, f.days, 1 - count(DISTINCT f.order_id) / count(DISTINCT r.order_id) AS step
  FROM bookings f JOIN bookings r ON r.family = f.family AND r.days >= f.days WHERE NOT f.open GROUP BY ALL),
ages AS (SELECT DISTINCT family, age FROM bookings WHERE open),
curve AS (
  SELECT a.family, a.age,
    coalesce(product(s.step) FILTER (WHERE s.days <= a.age), 1) AS now,
    coalesce(product(s.step) FILTER (WHERE s.days <= a.age + 30), 1) AS in30,
    coalesce(product(s.step) FILTER (WHERE s.days <= a.age + 90), 1) AS in90
  FROM ages a LEFT JOIN steps s USING (family) GROUP BY ALL)
SELECT order_id, family AS product_family, age AS age_days, 1 - in30 / now AS chance_30, 1 - in90 / now AS chance_90
FROM bookings JOIN curve USING (family, age) WHERE open
"""

FEED_CLIENT_MATCH = r"""
WITH lines AS (
  SELECT regexp_replace(lower(trim(pmc_name, ' ')), ' +', ' ', 'g') AS name, count(DISTINCT line_id) AS lines
  FROM booking_feed WHERE pmc_id IS NULL AND trim(pmc_name, ' ') <> '' GROUP BY 1),
clients AS (
  SELECT id, regexp_replace(lower(trim(name, ' ')), ' +', ' ', 'g') AS known
  FROM crm_accounts WHERE is_deleted = false AND trim(name, ' ') <> ''),
-- The distance function counts bytes, so each character is first mapped to one byte.
codes AS (SELECT string_agg(DISTINCT letter, '') AS others FROM (SELECT unnest(string_split(name, '')) AS letter FROM lines UNION SELECT unnest(string_split(known, '')) FROM clients) WHERE letter > '~'),
pairs AS (
  SELECT name, lines, id, levenshtein(translate(name, others, left('ABCDEFGHIJKLMNOPQRSTUVWXYZ[]{}|~^_', length(others))),
    translate(known, others, left('ABCDEFGHIJKLMNOPQRSTUVWXYZ[]{}|~^_', length(others)))) AS distance
  FROM lines, clients, codes),
best AS (SELECT name, lines, min(distance) AS nearest FROM pairs GROUP BY ALL)
SELECT name AS feed_name, b.lines, CASE WHEN nearest <= 1 THEN nearest END AS distance,
  CASE WHEN nearest <= 1 THEN count(*) ELSE 0 END AS candidates,
  CASE WHEN nearest <= 1 AND count(*) = 1 THEN any_value(id) END AS pmc_id,
  CASE WHEN nearest > 1 THEN 'unmatched' WHEN count(*) = 1 THEN 'matched' ELSE 'ambiguous' END AS state
FROM best b JOIN pairs p USING (name) WHERE p.distance = nearest GROUP BY name, b.lines, nearest
"""

SERVED_SCORE_ACCURACY = """
WITH scores AS (
  SELECT s.*, o.order_id IS NOT NULL AS booked, CASE WHEN o.status = 'Implemented' AND o.mtti_days > 0 AND o.mtti_days < 1000 THEN o.mtti_days END AS days
  FROM (SELECT DISTINCT * FROM served_scores) s
  LEFT JOIN (SELECT DISTINCT order_id, status, mtti_days FROM crm_orders WHERE is_deleted = false) o USING (order_id)),
pairs AS (
  SELECT l.model_version, avg(CASE WHEN l.score > t.score THEN 1 WHEN l.score = t.score THEN 0.5 ELSE 0 END) AS auc
  FROM scores l JOIN scores t ON l.model_version IS NOT DISTINCT FROM t.model_version AND l.days > 21 AND t.days <= 21
  WHERE l.score IS NOT NULL AND t.score IS NOT NULL GROUP BY ALL)
SELECT s.model_version, count(*) AS served, count(*) FILTER (WHERE booked) AS booked, count(days) AS completed, count(*) FILTER (WHERE days > 21) AS late,
  avg(predicted_mtti - days) AS mean_error, avg(abs(predicted_mtti - days)) AS mean_abs_error, any_value(p.auc) AS auc
FROM scores s LEFT JOIN pairs p ON s.model_version IS NOT DISTINCT FROM p.model_version GROUP BY s.model_version
"""

_BACKLOG = f"(SELECT * FROM {LIVE} WHERE status = 'Backlog')"

ALLOCATION_ORDERS = f"""
SELECT pmc_id, order_id, right(order_id, 8) AS order_ref, left(coalesce(product_name, product_family, 'Unknown'), 40) AS product, mtti_days, position
FROM (SELECT b.*, CAST(row_number() OVER (PARTITION BY pmc_id ORDER BY order_id) AS INTEGER) AS position
      FROM {_BACKLOG} b JOIN (SELECT pmc_id FROM ({ALLOCATION_ACCOUNTS}) WHERE rank <= 100) USING (pmc_id))
WHERE position <= 5
"""

ALLOCATION_TERRITORIES = f"""
SELECT territory, CAST(row_number() OVER (ORDER BY territory) AS INTEGER) AS position
FROM (SELECT DISTINCT territory FROM ({ALLOCATION_ACCOUNTS}) WHERE territory <> '')
"""

CLIENT_SEARCH = f"""
SELECT CAST(row_number() OVER (ORDER BY rank) AS INTEGER) AS position, rank, pmc_id, pmc_name
FROM ({ALLOCATION_ACCOUNTS}) WHERE contains(lower(pmc_name), 'ridge') ORDER BY rank LIMIT 8
"""

COHORT_BOOKINGS = f"""
SELECT order_id, right(order_id, 10) AS order_ref, left(coalesce(a.name, 'Unknown PMC'), 50) AS pmc_name,
  left(coalesce(product_name, product_family, 'Unknown'), 40) AS product, coalesce(status, 'Unknown') AS status,
  CAST(row_number() OVER (ORDER BY o.status DESC NULLS LAST, order_id) AS INTEGER) AS position
FROM {LIVE} o LEFT JOIN crm_accounts a ON a.id = o.pmc_id
WHERE created_date >= DATE '2025-01-01' AND created_date < DATE '2025-02-01' ORDER BY position LIMIT 20
"""

BOOKING_FEATURES = f"""
SELECT f.order_id, o.pmc_id, coalesce(a.name, 'Unknown PMC') AS pmc_name, coalesce(o.product_name, o.product_family, 'Unknown') AS product,
  coalesce(o.status, 'Unknown') AS status, f.* EXCLUDE (order_id, mtti)
FROM ({FEATURE_PROJECTION}) f JOIN {LIVE} o USING (order_id) LEFT JOIN crm_accounts a ON a.id = o.pmc_id
"""

ENCODE_CATEGORICALS = f"""
WITH codes AS ({ENCODER_TABLE})
SELECT order_id, {", ".join(
    f"coalesce((SELECT idx FROM codes WHERE column_name = '{c}' AND value = f.{c}), 0) AS {c}_enc"
    for c in ("impl_type", "product_family", "sales_type", "business_type", "territory", "csm_model")
)} FROM ({FEATURE_PROJECTION}) f
"""

TRAINING_SUMMARY = f"""
SELECT count(*) AS training_rows, count(*) FILTER (WHERE mtti > p75) AS high_risk_rows, count(*) FILTER (WHERE mtti > p75) / count(*) AS prevalence
FROM ({TRAINING_SET}), ({MTTI_THRESHOLDS})
"""


def _option_list(name: str, column: str, table: str, order: str = "value", limit: int = 1_000_000, first: str = "") -> str:
    """SQL for one option list; ``first`` is a value that leads it."""
    lead = f"SELECT '{name}' AS option_list, 1 AS position, '{first}' AS value UNION ALL " if first else ""
    return f"""{lead}(SELECT '{name}' AS option_list, CAST(row_number() OVER (ORDER BY {order}) + {int(bool(first))} AS INTEGER) AS position, value
      FROM (SELECT {column} AS value, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY 1) ORDER BY {order} LIMIT {limit})"""


_BY_COUNT = "n DESC, value"
_ACCOUNTS = "(SELECT * FROM crm_accounts WHERE is_deleted = false)"
_WITH_FAMILY = f"(SELECT * FROM {LIVE} WHERE trim(product_family, ' ') <> '')"
_WITH_SALES_TYPE = f"(SELECT * FROM {LIVE} WHERE trim(sales_type, ' ') <> '')"
_LINES = "(SELECT DISTINCT * FROM booking_feed)"

DROPDOWN_OPTIONS = " UNION ALL ".join([
    _option_list("sales_type", "sales_type", _WITH_SALES_TYPE),
    _option_list("implementation_type", "impl_type", LIVE),
    _option_list("business_type", "business_type", _ACCOUNTS, limit=30),
    _option_list("product_family", "product_family", _WITH_FAMILY, _BY_COUNT, 25),
    _option_list("sol_pm_primary", "product_family", _WITH_FAMILY, _BY_COUNT, 60),
])

DASHBOARD_DROPDOWN_OPTIONS = " UNION ALL ".join([
    _option_list("category", "category", _LINES, first="All"),
    _option_list("product_name", "product_name", _LINES, _BY_COUNT, 80, first="All"),
    _option_list("backlog_reason", "backlog_reason", _LINES, first="All"),
    _option_list("cancel_reason", "cancel_reason", _LINES, first="All"),
    _option_list("impl_type", "impl_type", LIVE),
    _option_list("product_family", "product_family", _WITH_FAMILY, _BY_COUNT, 25),
    _option_list("sales_type", "sales_type", _WITH_SALES_TYPE),
    _option_list("impl_status", "status", LIVE),
    _option_list("business_type", "business_type", _ACCOUNTS, _BY_COUNT, 25),
    _option_list("territory", "territory", _ACCOUNTS, _BY_COUNT, 30),
    _option_list("csm_model", "csm_model", _ACCOUNTS),
])

REQUEST_PREFILL = f"""
WITH valid AS ({DASHBOARD_DROPDOWN_OPTIONS}), clients AS ({ALLOCATION_ACCOUNTS})
SELECT r.request_id,
  CASE WHEN c.territory IN (SELECT value FROM valid WHERE option_list = 'territory') THEN c.territory ELSE r.territory END AS territory,
  CASE WHEN c.sites > 0 THEN c.sites ELSE r.total_sites END AS total_sites, CASE WHEN c.units > 0 THEN c.units ELSE r.total_units END AS total_units,
  CASE WHEN c.sales_type <> '' AND c.sales_type IN (SELECT value FROM valid WHERE option_list = 'sales_type') THEN c.sales_type ELSE r.sales_type END AS sales_type,
  c.pmc_id IS NOT NULL AS matched
FROM score_requests r LEFT JOIN clients c USING (pmc_id) WHERE r.pmc_id IS NOT NULL
"""

TABLE_BANDS = f"""
SELECT month, CASE WHEN c.avg_mtti > 42 THEN 'red' WHEN c.avg_mtti > 38 THEN 'amber' WHEN c.avg_mtti IS NOT NULL THEN 'green' END AS cohort_mtti_band,
  CASE WHEN c.avg_score >= 45 THEN 'red' WHEN c.avg_score IS NOT NULL THEN 'amber' END AS score_band,
  CASE WHEN f.avg_mtti > 25 THEN 'red' WHEN f.avg_mtti > 15 THEN 'amber' WHEN f.avg_mtti IS NOT NULL THEN 'green' END AS finance_mtti_band
FROM ({COHORT_YEAR}) c FULL JOIN ({FINANCE_MONTHLY}) f USING (month)
"""

DASHBOARD_KPIS = f"""
WITH c AS (SELECT sum(total) AS total, sum(low) AS low, sum(medium) AS medium, sum(high) AS high, avg(avg_mtti) AS mtti FROM ({COHORT_YEAR})),
f AS (SELECT sum(est_value * high / total) * any_value(used_rate) AS leakage FROM ({FINANCE_MONTHLY}), ({LEAKAGE_RATE}))
SELECT coalesce(total, 0) AS total_bookings, coalesce(high, 0) AS high, coalesce(round(100 * high / nullif(low + medium + high, 0), 1), 0) AS high_pct,
  CAST(floor(coalesce(leakage, 0) / 1000000 + 0.5) AS BIGINT) AS revenue_at_risk_m, CAST(floor(coalesce(mtti, 0) + 0.5) AS INTEGER) AS avg_mtti
FROM c, f
"""

KPI_BANDS = f"""
SELECT CASE WHEN high_pct >= 5 THEN 'above' WHEN high_pct >= 2 THEN 'approaching' ELSE 'within' END AS high_pct_band,
  CASE WHEN revenue_at_risk_m > 0 THEN 'exposed' ELSE 'none' END AS revenue_band,
  CASE WHEN avg_mtti > 30 THEN 'exceeds' WHEN avg_mtti > 20 THEN 'nearing' ELSE 'on_track' END AS mtti_band
FROM ({DASHBOARD_KPIS})
"""

CLIENT_BACKLOG_STREAM = f"""
WITH latest AS (SELECT order_id, max((changed_at, change_id, coalesce(new_status, ''))) AS last FROM order_status_history GROUP BY 1)
SELECT pmc_id, count(*) AS open_orders, sum(coalesce(year1_charge, 0)) AS open_value, min(last[1]) AS oldest_open
FROM latest JOIN {LIVE} USING (order_id) WHERE last[3] = 'Backlog' GROUP BY pmc_id
"""

_RULES = [
    ("Implementation Type", "impl_type = 'New'", "22"),
    ("Previously Deployed Product", "prev_deployed = 0", "18"),
    ("Product Family", "product_family IN ('Screening Plus', 'Data Insights', 'Senior Living Kit', 'Professional Services', 'Data Migration')", "20"),
    ("On Hold Days (historical)", "on_hold_days > 20", "least(28, floor(on_hold_days / 3))"),
    ("Dependency Delay", "dependency_delay = 1", "15"),
    ("Total Blocked Days", "blocked_days > 5", "least(20, floor(blocked_days / 2))"),
    ("SLA Violation Count", "sla_violations > 0", "least(18, floor(5 * sla_violations))"),
    ("Special Handling Required", "special_handling = 1", "10"),
    ("Referred to Sales Days", "referred_sales_days > 15", "least(15, floor(referred_sales_days / 5))"),
    ("PMC Total Units", "pmc_units > 50000", "8"),
]

FACTOR_TRACK_RECORD = f"""
WITH t AS (SELECT *, CASE WHEN mtti > p75 THEN 1 ELSE 0 END AS late FROM ({TRAINING_SET}), ({MTTI_THRESHOLDS}))
SELECT *, late_share / nullif(other_late_share, 0) AS lift FROM (
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS factor, count(*) FILTER (WHERE {fires}) AS fired, avg({points}) FILTER (WHERE {fires}) AS avg_points,
      avg(late) FILTER (WHERE {fires}) AS late_share, avg(mtti) FILTER (WHERE {fires}) AS avg_mtti,
      avg(late) FILTER (WHERE NOT {fires}) AS other_late_share, avg(mtti) FILTER (WHERE NOT {fires}) AS other_avg_mtti FROM t"""
    for name, fires, points in _RULES
) + ")"
