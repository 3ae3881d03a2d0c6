"""DuckDB SQL equivalents of the report jobs."""

from pricewarden.plans.duckdb_sql import IS_ESCALATED, finite

FINDING_DETAILS = f"""
SELECT anomaly_id, fund_name, fund_type, price_date, daily_return, z_score, isolation_score,
    lof_score, risk_score, is_breach, market_regime, llm_rationale, llm_confidence,
    CASE WHEN reviewed THEN 'reviewed' WHEN llm_rationale IS NOT NULL THEN 'explained'
        WHEN {IS_ESCALATED} THEN 'waiting' ELSE 'monitored' END AS handling
FROM fact_anomalies JOIN dim_fund USING (fund_id)
"""

BREACHES_BY_FUND_TYPE = f"""
SELECT fund_type, count(*) AS breaches, count(DISTINCT fund_id) AS funds,
    avg({finite("breach_magnitude")}) AS mean_magnitude,
    max({finite("breach_magnitude")}) AS max_magnitude,
    count(*) FILTER ({IS_ESCALATED}) AS escalated
FROM fact_anomalies JOIN dim_fund USING (fund_id) WHERE is_breach GROUP BY fund_type
"""

FINDINGS_BY_MONTH = f"""
SELECT date_trunc('month', price_date)::DATE AS month_start, count(*) AS findings,
    count(*) FILTER (is_breach) AS breaches,
    count(*) FILTER (is_statistical_flag) AS statistical_flags,
    avg({finite("risk_score")}) AS mean_risk_score
FROM fact_anomalies GROUP BY month_start
"""

PRICE_HISTORIES = """
SELECT fund_id, fund_name, count(nav_value) AS price_rows, min(price_date) AS first_date,
    max(price_date) AS last_date, arg_min(nav_value, price_date) AS first_nav,
    arg_max(nav_value, price_date) AS last_nav, min(nav_value) AS min_nav,
    max(nav_value) AS max_nav, last_nav / nullif(first_nav, 0) - 1 AS total_return
FROM dim_fund LEFT JOIN (SELECT * FROM fact_nav_pricing WHERE isfinite(nav_value)) USING (fund_id)
GROUP BY fund_id, fund_name
"""

KPI_SUMMARY = f"""
SELECT (SELECT count(*) FROM dim_fund) AS funds, (SELECT count(*) FROM fact_nav_pricing) AS prices,
    count(*) AS findings, count(*) FILTER (is_breach) AS breaches,
    count(*) FILTER ({IS_ESCALATED}) AS escalated,
    avg(risk_score) FILTER ({IS_ESCALATED}) AS mean_escalated_risk,
    count(llm_rationale) FILTER ({IS_ESCALATED}) AS explained
FROM fact_anomalies
"""

FINDING_RATES = """
WITH funds AS (
    SELECT asset_class, fund_id,
        (SELECT count(*) FROM fact_nav_pricing WHERE fund_id = fund.fund_id) AS prices,
        (SELECT count(*) FROM fact_anomalies WHERE fund_id = fund.fund_id) AS findings,
        (SELECT count(*) FROM fact_anomalies WHERE fund_id = fund.fund_id AND is_breach) AS breaches
    FROM dim_fund fund
), levels AS (
    SELECT 'fund' AS scope, * FROM funds
    UNION ALL
    SELECT 'asset_class', asset_class, NULL, sum(prices), sum(findings), sum(breaches)
    FROM funds GROUP BY asset_class
    UNION ALL SELECT 'total', NULL, NULL, sum(prices), sum(findings), sum(breaches) FROM funds
)
SELECT scope, asset_class, fund_id, coalesce(prices, 0)::BIGINT AS prices,
    coalesce(findings, 0)::BIGINT AS findings, coalesce(breaches, 0)::BIGINT AS breaches,
    findings / nullif(prices, 0) AS finding_rate
FROM levels
"""

RISKIEST_OPEN_FINDINGS = """
SELECT fund_id,
    (row_number() OVER (PARTITION BY fund_id ORDER BY risk_score DESC, anomaly_id))::INTEGER
        AS risk_rank,
    anomaly_id, fund_name, price_date, risk_score
FROM fact_anomalies JOIN dim_fund USING (fund_id)
WHERE isfinite(risk_score) AND reviewed IS NOT TRUE QUALIFY risk_rank <= 10
"""
