"""DuckDB SQL equivalents of the drill planning jobs."""

TRADING_CALENDAR = """
WITH dates AS (
    SELECT price_date, row_number() OVER (ORDER BY price_date) - 1 AS day_index,
        count(DISTINCT fund_id) AS funds_priced
    FROM fact_nav_pricing GROUP BY price_date
)
SELECT *, day_index >= 30 AND day_index < count(*) OVER () - 30 AS is_eligible FROM dates
"""

UNMATCHED_ENTRIES = """
WITH spans AS (
    SELECT fund_id, min(price_date) AS first_date, max(price_date) AS last_date
    FROM fact_nav_pricing GROUP BY fund_id
), unmatched AS (
    SELECT * FROM error_plan ANTI JOIN fact_nav_pricing USING (fund_id, price_date)
)
SELECT plan_idx, fund_id, price_date, kind,
    CASE WHEN first_date IS NULL THEN 'fund_without_prices'
        WHEN price_date NOT IN (SELECT price_date FROM fact_nav_pricing) THEN 'not_a_pricing_date'
        WHEN price_date NOT BETWEEN first_date AND last_date THEN 'outside_history'
        ELSE 'missing_day' END AS reason
FROM unmatched LEFT JOIN spans USING (fund_id)
"""
