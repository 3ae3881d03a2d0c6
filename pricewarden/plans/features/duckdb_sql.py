"""DuckDB reference queries for the feature jobs."""

from pricewarden.plans.duckdb_sql import (
    POINTS_CTE,
    LATEST_MESSAGES_CTE,
    build_features_cte,
    finite,
)

TRAILING_FEATURES = f"""
WITH {build_features_cte("fact_nav_pricing")}
SELECT nav_id, fund_id, price_date, rolling_volatility, tracking_error, drawdown, return_7d_avg
FROM featured
"""

REFRESHED_FEATURES = f"""
WITH {LATEST_MESSAGES_CTE}, merged AS (
    SELECT fund_id, price_date, nav_value, daily_return, benchmark_return, true AS from_feed
    FROM winners
    UNION ALL
    SELECT fund_id, price_date, nav_value, daily_return, benchmark_return, false
    FROM fact_nav_pricing ANTI JOIN winners USING (fund_id, price_date)
), {build_features_cte("merged")}
SELECT fund_id, price_date, from_feed, rolling_volatility, tracking_error, drawdown, return_7d_avg
FROM featured
QUALIFY bool_or(from_feed) OVER (PARTITION BY fund_id ORDER BY price_date ROWS 59 PRECEDING)
"""

STANDARDIZED_FEATURES = f"WITH {POINTS_CTE} SELECT * FROM points"

MONTHLY_RISK_PROFILE = f"""
WITH {build_features_cte("fact_nav_pricing")}
SELECT fund_id, date_trunc('month', price_date)::DATE AS month_start, count(*) AS scored_days,
    avg(rolling_volatility) AS mean_volatility,
    arg_max(rolling_volatility, price_date) AS closing_volatility,
    avg(tracking_error) AS mean_tracking_error, min(drawdown) AS worst_drawdown
FROM featured WHERE rolling_volatility IS NOT NULL GROUP BY ALL
"""

WEEKDAY_PANEL = """
WITH days AS (
    SELECT fund_id,
        unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE
            AS panel_date
    FROM fact_nav_pricing SEMI JOIN dim_fund USING (fund_id) GROUP BY fund_id
)
SELECT days.fund_id, panel_date, price_date AS source_date, nav_value,
    price_date <> panel_date AS is_missing
FROM days ASOF JOIN fact_nav_pricing price
    ON days.fund_id = price.fund_id AND panel_date >= price_date
WHERE isodow(panel_date) <= 5
"""

REBUILT_NAV_PATH = f"""
WITH compounded AS (
    SELECT *, {finite("initial_nav")} * product(1 + coalesce({finite("daily_return")}, 0))
        OVER (PARTITION BY fund_id ORDER BY price_date) AS nav
    FROM fact_nav_pricing JOIN dim_fund USING (fund_id)
)
SELECT nav_id, fund_id, price_date, round(nav, 6) AS rebuilt_nav,
    round(nav * {finite("shares_outstanding")}, 2) AS rebuilt_assets
FROM compounded
"""
