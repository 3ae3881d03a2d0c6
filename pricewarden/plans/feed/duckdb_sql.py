"""DuckDB reference queries for the raw feed jobs."""

from pricewarden.plans.duckdb_sql import VALID_MESSAGES_CTE, finite

_REPORTED_RETURNS_CTE = """quotes AS (
    SELECT DISTINCT feed_id, fund_id, received_at, daily_return, abs(daily_return) AS move
    FROM nav_feed WHERE fund_id IS NOT NULL AND isfinite(daily_return)
)"""

TAIL_MESSAGES = f"""
WITH {_REPORTED_RETURNS_CTE}, funds AS (
    SELECT fund_id, list(move ORDER BY move) AS moves, 0.97 * (count(*) - 1) AS place
    FROM quotes GROUP BY fund_id
), tails AS (
    SELECT fund_id, moves[1] AS low, moves[-1] AS high, moves[floor(place)::BIGINT + 1] AS below,
        below + (moves[ceil(place)::BIGINT + 1] - below) * (place % 1)::DOUBLE AS cutoff
    FROM funds
)
SELECT feed_id, fund_id, move, cutoff, (move - low) / (high - low + 1e-9) AS scaled_move
FROM quotes JOIN tails USING (fund_id) WHERE move > cutoff
"""

MESSAGE_JUMPS = f"""
WITH {_REPORTED_RETURNS_CTE}, compared AS (
    SELECT feed_id, fund_id, daily_return, count(*) OVER earlier AS prior_messages,
        avg(daily_return) OVER earlier AS prior_mean,
        stddev_samp(daily_return) OVER earlier AS prior_std
    FROM quotes
    WINDOW earlier AS (PARTITION BY fund_id ORDER BY received_at, feed_id
        ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT feed_id, fund_id, prior_mean, prior_std, (daily_return - prior_mean) / prior_std AS jump_z
FROM compared WHERE prior_messages = 20 AND prior_std >= 1e-9 AND abs(jump_z) > 3
"""

MONTHLY_INTAKE = """
SELECT coalesce(nullif(lower(trim(sender, ' ')), ''), 'unknown') AS sender_key,
    date_trunc('month', received_at)::DATE AS month_start,
    count(DISTINCT feed_id) AS messages, count(*) - count(DISTINCT feed_id) AS repeated_rows,
    count(DISTINCT feed_id) FILTER (received_at::DATE - price_date > 1) AS late_messages,
    max(received_at::DATE - price_date)::INTEGER AS max_delay_days
FROM nav_feed GROUP BY ALL
"""

MATERIAL_RESTATEMENTS = f"""
WITH {VALID_MESSAGES_CTE}, reported AS (
    SELECT fund_id, price_date, nav_value, 1 AS turn, received_at, feed_id FROM valid
    UNION ALL
    SELECT fund_id, price_date, nav_value, 0, NULL, NULL
    FROM fact_nav_pricing WHERE isfinite(nav_value)
), days AS (
    SELECT fund_id, price_date, count(*) AS versions,
        first(nav_value ORDER BY turn, received_at, feed_id) AS first_nav,
        last(nav_value ORDER BY turn, received_at, feed_id) AS final_nav
    FROM reported GROUP BY fund_id, price_date
)
SELECT days.*, abs(first_nav - final_nav) / final_nav AS error_size
FROM days JOIN dim_fund USING (fund_id)
WHERE final_nav > 0 AND error_size > {finite("breach_threshold")}
"""
