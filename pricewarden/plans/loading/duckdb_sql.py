"""DuckDB reference queries for the loading jobs."""

from pricewarden.plans.duckdb_sql import LATEST_MESSAGES_CTE, finite

STORE_COUNTS = """
SELECT 'dim_fund' AS table_name, count(*) AS row_count,
    count(*) FILTER (base_currency IS NULL OR created_at IS NULL) AS defaulted_rows
FROM dim_fund
UNION ALL
SELECT 'fact_nav_pricing', count(*),
    count(*) FILTER (is_injected_anomaly IS NULL OR created_at IS NULL)
FROM fact_nav_pricing
UNION ALL
SELECT 'fact_anomalies', count(*),
    count(*) FILTER (is_statistical_flag IS NULL OR is_breach IS NULL OR reviewed IS NULL
        OR created_at IS NULL)
FROM fact_anomalies
"""

DROPPED_OBJECTS = """
SELECT 'dim_fund' AS object_name, 'table' AS object_kind, count(*) AS rows_dropped,
    false AS exists_after
FROM dim_fund
UNION ALL SELECT 'fact_nav_pricing', 'table', count(*), false FROM fact_nav_pricing
UNION ALL SELECT 'fact_anomalies', 'table', count(*), false FROM fact_anomalies
UNION ALL
SELECT unnest(['v_anomaly_dashboard', 'v_breach_summary', 'v_monthly_trend', 'v_nav_summary']),
    'view', NULL, false
"""

APPENDED_FUNDS = """
WITH latest AS (
    SELECT * FROM fund_feed
    WHERE length(fund_name) <= 100 AND length(fund_type) <= 50 AND length(asset_class) <= 50
        AND coalesce(length(benchmark), 0) <= 100 AND coalesce(length(base_currency), 0) <= 10
        AND isfinite(breach_threshold) AND isfinite(initial_nav)
    QUALIFY row_number() OVER (PARTITION BY fund_name ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT (SELECT coalesce(max(fund_id), 0) FROM dim_fund) + row_number() OVER (ORDER BY record_id)
        AS fund_id,
    record_id, fund_name, fund_type, asset_class, coalesce(base_currency, 'EUR') AS base_currency,
    benchmark, breach_threshold, initial_nav
FROM latest ANTI JOIN dim_fund USING (fund_name)
"""

APPENDED_PRICES = f"""
WITH {LATEST_MESSAGES_CTE}, unseen AS (
    SELECT * FROM winners ANTI JOIN fact_nav_pricing USING (fund_id, price_date)
)
SELECT (SELECT coalesce(max(nav_id), 0) FROM fact_nav_pricing)
        + row_number() OVER (ORDER BY fund_id, price_date) AS nav_id,
    fund_id, price_date, total_net_assets, shares_outstanding, nav_value, benchmark_return,
    daily_return,
    (SELECT arg_max(market_regime, period_id) FROM regime_periods
        WHERE unseen.price_date BETWEEN first_date AND last_date) AS market_regime,
    false AS is_injected_anomaly
FROM unseen
"""

MERGE_ACTIONS = f"""
WITH {LATEST_MESSAGES_CTE}
SELECT fund_id, price_date, feed_id,
    CASE WHEN nav_id IS NULL THEN 'inserted'
        WHEN winners.nav_value = held.nav_value
            AND winners.daily_return IS NOT DISTINCT FROM {finite("held.daily_return")}
            THEN 'unchanged'
        ELSE 'updated' END AS action,
    nav_id AS stored_nav_id, {finite("held.nav_value")} AS old_nav_value,
    winners.nav_value, winners.daily_return
FROM winners LEFT JOIN fact_nav_pricing held USING (fund_id, price_date)
"""

REJECTED_MESSAGES = f"""
WITH messages AS (
    SELECT feed_id, sender, fund_id, price_date, nav_value, count(*) AS copies
    FROM nav_feed GROUP BY ALL
), tested AS (
    SELECT feed_id, sender, copies, [
        CASE WHEN messages.fund_id IS NULL THEN 'no_fund'
            WHEN fund_name IS NULL THEN 'unknown_fund' END,
        CASE WHEN price_date IS NULL THEN 'no_date' END,
        CASE WHEN {finite("nav_value")} IS NULL THEN 'no_nav'
            WHEN nav_value < 0 THEN 'negative_nav' END] AS tests
    FROM messages LEFT JOIN dim_fund USING (fund_id)
)
SELECT feed_id, sender, list_filter(tests, lambda reason: reason IS NOT NULL) AS reasons, copies
FROM tested WHERE list_count(tests) > 0
"""
