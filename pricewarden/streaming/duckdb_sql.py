"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from pricewarden.plans.duckdb_sql import (
    IS_BREACH,
    IS_ESCALATED,
    LATEST_MESSAGES_CTE,
    build_features_cte,
    finite,
)
from pricewarden.plans.rationales.duckdb_sql import RETRIED_RATIONALES

CURRENT_PRICES = f"""
WITH {LATEST_MESSAGES_CTE}
SELECT fund_id, price_date, feed_id, received_at, nav_value, daily_return FROM winners
"""

CURRENT_FEATURES = f"""
WITH {LATEST_MESSAGES_CTE}, {build_features_cte("winners")}
SELECT fund_id, price_date, rolling_volatility, tracking_error, drawdown, return_7d_avg
FROM featured
"""

BREACH_ALERTS = f"""
SELECT DISTINCT feed_id, fund_id, price_date, received_at,
    abs(daily_return) - breach_threshold AS breach_magnitude
FROM nav_feed JOIN dim_fund USING (fund_id) WHERE {IS_BREACH}
"""

Z_ALERTS = """
WITH baselines AS (
    SELECT fund_id, avg(daily_return) AS mean, stddev_samp(daily_return) AS deviation
    FROM fact_nav_pricing WHERE isfinite(daily_return)
    GROUP BY fund_id HAVING min(daily_return) < max(daily_return)
)
SELECT DISTINCT feed_id, fund_id, price_date, (daily_return - mean) / deviation AS z_score
FROM nav_feed JOIN baselines USING (fund_id) WHERE isfinite(daily_return) AND abs(z_score) > 3
"""

HOURLY_BREACHES = f"""
SELECT asset_class, date_trunc('hour', received_at) AS hour_start,
    count(DISTINCT feed_id) AS messages, count(DISTINCT feed_id) FILTER ({IS_BREACH}) AS breaches,
    max(abs({finite("daily_return")})) AS max_abs_return
FROM nav_feed JOIN dim_fund USING (fund_id) GROUP BY ALL
"""

ACCEPTED_RATIONALES = f"""
SELECT * EXCLUDE (attempts) FROM ({RETRIED_RATIONALES}) WHERE reply_id IS NOT NULL
"""

UNANSWERED_ESCALATIONS = f"""
SELECT anomaly_id, risk_score, created_at + INTERVAL 24 HOUR AS deadline
FROM fact_anomalies finding
WHERE llm_rationale IS NULL AND {IS_ESCALATED} AND created_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM model_replies reply
    WHERE reply.anomaly_id = finding.anomaly_id AND reply_text IS NOT NULL
        AND received_at BETWEEN created_at AND created_at + INTERVAL 24 HOUR)
"""
