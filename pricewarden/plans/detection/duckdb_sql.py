"""DuckDB SQL equivalents of the detection jobs. Nearest neighbours use a brute-force self-join."""

from pricewarden.plans.duckdb_sql import (
    IS_BREACH,
    IS_ESCALATED,
    POINTS_CTE,
    finite,
    z_score,
)

BREACH_TESTS = f"""
WITH moves AS (
    SELECT nav_id, fund_id, price_date, abs({finite("daily_return")}) AS abs_return,
        {finite("breach_threshold")} AS breach_threshold, {IS_BREACH} AS is_breach
    FROM fact_nav_pricing JOIN dim_fund USING (fund_id)
)
SELECT *, CASE WHEN is_breach THEN abs_return - breach_threshold
    WHEN abs_return <= breach_threshold THEN 0.0 END AS breach_magnitude
FROM moves
"""

BREACH_EPISODES = f"""
WITH tested AS (
    SELECT fund_id, price_date, daily_return, {IS_BREACH} AS is_breach,
        row_number() OVER (PARTITION BY fund_id ORDER BY price_date) AS place
    FROM fact_nav_pricing JOIN dim_fund USING (fund_id)
), breaches AS (
    SELECT *, place - row_number() OVER (PARTITION BY fund_id ORDER BY price_date) AS episode
    FROM tested WHERE is_breach
)
SELECT fund_id, min(price_date) AS first_date, max(price_date) AS last_date,
    count(*) AS breach_days,
    first(daily_return ORDER BY abs(daily_return) DESC, price_date) AS worst_return,
    first(price_date ORDER BY abs(daily_return) DESC, price_date) AS worst_date
FROM breaches GROUP BY fund_id, episode
"""

STALE_RUNS = """
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY fund_id ORDER BY price_date)
        - row_number() OVER (PARTITION BY fund_id, nav_value ORDER BY price_date) AS run
    FROM fact_nav_pricing
)
SELECT fund_id, min(price_date) AS first_date, max(price_date) AS last_date, count(*) AS price_rows,
    nav_value, count(*) FILTER (anomaly_type = 'stale_price') AS labelled_rows
FROM runs WHERE isfinite(nav_value) GROUP BY fund_id, nav_value, run HAVING count(*) >= 5
"""

RETURN_Z_SCORES = f"""
WITH scored AS (
    SELECT nav_id, fund_id, {z_score(finite("daily_return"), "(PARTITION BY fund_id)")} AS z_score
    FROM fact_nav_pricing
)
SELECT *, coalesce(abs(z_score) > 3, false) AS z_flag FROM scored
"""

CLIPPED_OUTLIERS = f"""
WITH RECURSIVE passes AS (
    SELECT nav_id, fund_id, daily_return, 1 AS round_no,
        {z_score("daily_return", "(PARTITION BY fund_id)")} AS z_score
    FROM fact_nav_pricing WHERE isfinite(daily_return)
    UNION ALL
    SELECT nav_id, fund_id, daily_return, round_no + 1,
        {z_score("daily_return", "(PARTITION BY fund_id)")}
    FROM (SELECT * FROM passes QUALIFY max(abs(z_score)) OVER (PARTITION BY fund_id) > 3)
    WHERE abs(z_score) <= 3
)
SELECT nav_id, fund_id, round_no, z_score FROM passes WHERE abs(z_score) > 3
"""

PEER_Z_SCORES = f"""
WITH scored AS (
    SELECT nav_id, fund_id, price_date, benchmark, count(*) OVER peers AS peer_count,
        avg(daily_return) OVER peers AS peer_mean, {z_score("daily_return", "peers")} AS peer_z
    FROM fact_nav_pricing JOIN dim_fund USING (fund_id)
    WHERE isfinite(daily_return) AND benchmark IS NOT NULL
    WINDOW peers AS (PARTITION BY benchmark, price_date)
)
SELECT *, coalesce(abs(peer_z) > 3, false) AS peer_flag FROM scored
"""

_NEIGHBOURS_CTE = f"""{POINTS_CTE}, pairs AS (
    SELECT point.nav_id, other.nav_id AS neighbour, sqrt(
        (point.return_scaled - other.return_scaled) ** 2
        + (point.volatility_scaled - other.volatility_scaled) ** 2
        + (point.tracking_scaled - other.tracking_scaled) ** 2
        + (point.drawdown_scaled - other.drawdown_scaled) ** 2) AS distance
    FROM points point JOIN points other
        ON point.fund_id = other.fund_id AND point.nav_id <> other.nav_id
), neighbours AS (
    SELECT *,
        row_number() OVER (PARTITION BY nav_id ORDER BY round(distance, 9), neighbour) AS place
    FROM pairs QUALIFY place <= 20
)"""

NEAREST_DAYS = f"""
WITH {_NEIGHBOURS_CTE}
SELECT nav_id, fund_id,
    coalesce(list(neighbour ORDER BY place) FILTER (neighbour IS NOT NULL), []) AS neighbour_ids,
    arg_max(distance, place) AS k_distance, avg(distance) AS mean_distance
FROM points LEFT JOIN neighbours USING (nav_id) GROUP BY nav_id, fund_id
"""

LOCAL_OUTLIER_FACTORS = f"""
WITH {_NEIGHBOURS_CTE}, reaches AS (
    SELECT nav_id AS neighbour, max(distance) AS k_distance FROM neighbours GROUP BY nav_id
), densities AS (
    SELECT nav_id, 1 / (avg(greatest(distance, k_distance)) + 1e-10) AS density
    FROM neighbours JOIN reaches USING (neighbour) GROUP BY nav_id
), surroundings AS (
    SELECT neighbours.nav_id, avg(density) AS around
    FROM neighbours JOIN densities ON densities.nav_id = neighbour GROUP BY neighbours.nav_id
), factors AS (
    SELECT nav_id, fund_id, coalesce(around / density, 1) AS lof
    FROM points LEFT JOIN densities USING (nav_id) LEFT JOIN surroundings USING (nav_id)
)
SELECT *,
    (lof - min(lof) OVER fund) / (max(lof) OVER fund - min(lof) OVER fund + 1e-9) AS lof_score,
    lof - quantile_cont(lof, 0.97) OVER fund > 1e-9 AS lof_flag
FROM factors WINDOW fund AS (PARTITION BY fund_id)
"""

APPENDED_BREACHES = f"""
SELECT nav_id,
    (SELECT coalesce(max(anomaly_id), 0) FROM fact_anomalies) + row_number() OVER (ORDER BY nav_id)
        AS anomaly_id,
    fund_id, price_date, daily_return, breach_threshold,
    abs(daily_return) - breach_threshold AS breach_magnitude, true AS is_breach, false AS reviewed
FROM (SELECT * FROM fact_nav_pricing ANTI JOIN fact_anomalies USING (nav_id))
    JOIN dim_fund USING (fund_id)
WHERE {IS_BREACH}
"""

DEDUPLICATED_FINDINGS = f"""
SELECT first(anomaly_id ORDER BY reviewed IS NOT TRUE, llm_rationale IS NULL, anomaly_id)
        AS anomaly_id,
    nav_id, count(*) AS copies, max({finite("risk_score")}) AS max_risk_score
FROM fact_anomalies WHERE nav_id IS NOT NULL GROUP BY nav_id
UNION ALL
SELECT anomaly_id, nav_id, 1, {finite("risk_score")} FROM fact_anomalies WHERE nav_id IS NULL
"""

RESCORED_FINDINGS = f"""
WITH rescored AS (
    SELECT *, CASE WHEN isfinite(isolation_score) AND isfinite(lof_score) AND isfinite(z_score)
            AND isfinite(daily_return) AND isfinite(breach_threshold) AND breach_threshold <> 0
        THEN round_even(100 * (30 * isolation_score + 20 * lof_score
            + 25 * least(abs(z_score) / 3, 1)
            + 25 * least(abs(daily_return) / (5 * breach_threshold), 1)), 0) / 100
        END AS new_risk_score
    FROM fact_anomalies
)
SELECT anomaly_id, new_risk_score, {IS_ESCALATED} AS was_escalated,
    coalesce(is_breach AND new_risk_score >= 60, false) AS is_escalated
FROM rescored
"""
