"""DuckDB reference queries for the data quality jobs."""

from pricewarden.plans.duckdb_sql import IS_BREACH, build_features_cte, finite

HEALTH_CHECKS = f"""
WITH {build_features_cte("fact_nav_pricing")}, checks (check_name, observed, passed) AS (
    SELECT 'funds', count(*), count(*) = 10 FROM dim_fund
    UNION ALL SELECT 'prices', count(*), count(*) >= 7000 FROM fact_nav_pricing
    UNION ALL SELECT 'negative_navs', count(*), count(*) = 0
        FROM fact_nav_pricing WHERE nav_value < 0
    UNION ALL SELECT 'injected', count(*), count(*) > 0
        FROM fact_nav_pricing WHERE is_injected_anomaly
    UNION ALL SELECT 'features', count(*), count(*) >= 6000
        FROM featured WHERE rolling_volatility IS NOT NULL
    UNION ALL SELECT 'findings', count(*), count(*) > 0 FROM fact_anomalies
    UNION ALL SELECT 'breaches', count(*), count(*) > 0 FROM fact_anomalies WHERE is_breach
    UNION ALL SELECT 'rationales', count(*), count(*) > 0
        FROM fact_anomalies WHERE llm_rationale IS NOT NULL
)
SELECT * FROM checks
UNION ALL SELECT 'verdict', count(*) FILTER (passed), bool_and(passed) FROM checks
"""

KEY_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_columns,
        ((SELECT count(*) FROM {table}) - coalesce(sum(size), 0))::BIGINT AS null_key_rows,
        count(*) AS distinct_keys, count(*) FILTER (size > 1) AS repeated_keys,
        coalesce(max(size), 0) AS largest_group
    FROM (SELECT count(*) AS size FROM {table}
        WHERE {key.replace(",", " IS NOT NULL AND ")} IS NOT NULL GROUP BY {key})
    """
    for table, key in [
        ("dim_fund", "fund_id"),
        ("dim_fund", "fund_name"),
        ("fact_nav_pricing", "nav_id"),
        ("fact_nav_pricing", "fund_id,price_date"),
        ("fact_anomalies", "anomaly_id"),
        ("fact_anomalies", "nav_id"),
        ("nav_feed", "feed_id"),
        ("nav_feed", "fund_id,price_date"),
        ("fund_feed", "fund_name"),
    ]
)

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({value_expr}) AS missing, count(*) FILTER ({too_long_expr}) AS too_long,
        too_long = 0 AND (missing = 0 OR {nullable}) AS passed
    FROM {table}
    """
    for table, column, value_expr, too_long_expr, nullable in [
        ("fund_feed", "fund_name", "fund_name", "length(fund_name) > 100", False),
        ("fund_feed", "fund_type", "fund_type", "length(fund_type) > 50", False),
        ("fund_feed", "asset_class", "asset_class", "length(asset_class) > 50", False),
        (
            "fund_feed",
            "base_currency",
            "base_currency",
            "length(base_currency) > 10",
            True,
        ),
        ("fund_feed", "benchmark", "benchmark", "length(benchmark) > 100", True),
        ("fund_feed", "breach_threshold", finite("breach_threshold"), False, False),
        ("fund_feed", "initial_nav", finite("initial_nav"), False, False),
        ("nav_feed", "fund_id", "fund_id", False, False),
        ("nav_feed", "price_date", "price_date", False, False),
        ("nav_feed", "nav_value", finite("nav_value"), False, False),
    ]
)

PRICE_BREAKS = f"""
WITH figures AS (
    SELECT *, {finite("nav_value")} AS nav,
        {finite("total_net_assets")} / nullif({finite("shares_outstanding")}, 0) AS per_share,
        lag({finite("nav_value")}) OVER (PARTITION BY fund_id ORDER BY price_date) AS previous
    FROM fact_nav_pricing JOIN dim_fund USING (fund_id)
)
SELECT nav_id, fund_id, price_date, nav / nullif(per_share, 0) - 1 AS asset_gap,
    nav / nullif(previous, 0) - 1 - {finite("daily_return")} AS return_gap,
    coalesce(abs(asset_gap) > {finite("breach_threshold")}, false) AS asset_break,
    coalesce(abs(return_gap) > {finite("breach_threshold")}, false) AS return_break
FROM figures WHERE asset_break OR return_break
"""

THRESHOLD_COMPARISON = f"""
WITH funds AS (
    SELECT fund_id, breach_threshold, CASE lower(trim(fund_type, ' '))
        WHEN 'mmf' THEN 0.002e0 WHEN 'money market' THEN 0.002e0
        WHEN 'bond' THEN 0.005e0 WHEN 'mixed' THEN 0.005e0
        WHEN 'equity' THEN 0.01e0 END AS required_threshold
    FROM dim_fund
)
SELECT fund_id, required_threshold,
    coalesce(breach_threshold = required_threshold, false) AS threshold_ok,
    count(*) FILTER ({IS_BREACH}) AS stored_breaches,
    count(*) FILTER (abs({finite("daily_return")}) > required_threshold) AS required_breaches
FROM funds LEFT JOIN fact_nav_pricing USING (fund_id) GROUP BY ALL
"""

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
        count(*) AS orphans
    FROM {table} ANTI JOIN {parent_table} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}
    """
    for table, column, parent_table in [
        ("fact_nav_pricing", "fund_id", "dim_fund"),
        ("fact_anomalies", "fund_id", "dim_fund"),
        ("nav_feed", "fund_id", "dim_fund"),
        ("fact_anomalies", "nav_id", "fact_nav_pricing"),
        ("model_replies", "anomaly_id", "fact_anomalies"),
    ]
)
