"""DuckDB reference queries for the calibration jobs."""

from pricewarden.plans.duckdb_sql import IS_BREACH, finite, z_score

Z_LIMIT_SWEEP = f"""
WITH scored AS (
    SELECT asset_class, is_injected_anomaly AS is_error,
        abs({z_score("daily_return", "(PARTITION BY fund_id)")}) AS size
    FROM fact_nav_pricing JOIN dim_fund USING (fund_id) WHERE isfinite(daily_return)
), swept AS (
    SELECT *, unnest([2, 2.5, 3, 3.5, 4, 5]::DOUBLE[]) AS z_limit FROM scored
)
SELECT asset_class, z_limit, count(*) FILTER (size > z_limit) AS alerts,
    count(*) FILTER (size > z_limit AND is_error) AS true_alerts,
    true_alerts / nullif(alerts, 0) AS alert_precision,
    true_alerts / nullif(count(*) FILTER (is_error), 0) AS error_recall
FROM swept GROUP BY asset_class, z_limit
"""

RANKING_AUC = f"""
WITH scored AS (
    SELECT asset_class, is_injected_anomaly IS TRUE AS is_error,
        abs(daily_return) / breach_threshold AS score
    FROM fact_nav_pricing JOIN dim_fund USING (fund_id)
    WHERE isfinite(daily_return) AND {finite("breach_threshold")} > 0
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY asset_class ORDER BY score)
        + (count(*) OVER (PARTITION BY asset_class, score) - 1) / 2 AS middle_rank
    FROM scored
)
SELECT asset_class, count(*) FILTER (is_error) AS errors, count(*) FILTER (NOT is_error) AS normals,
    (sum(middle_rank) FILTER (is_error) - errors * (errors + 1) / 2) / nullif(errors * normals, 0)
        AS auc
FROM ranked GROUP BY asset_class
"""

REALISED_AND_ASSUMED = f"""
WITH classes (asset_class, usual_drift, usual_volatility) AS (
    VALUES ('Equity', 0.07e0, 0.18e0), ('Bond', 0.03, 0.05), ('Mixed', 0.05, 0.10),
        ('MMF', 0.035, 0.001)
), regimes (market_regime, drift_factor, volatility_factor) AS (
    VALUES ('bull', 2e0, 0.8e0), ('neutral', 1, 1), ('bear', -1.5, 1.5), ('stress', -2, 3)
), realised AS (
    SELECT asset_class, coalesce(market_regime, 'unknown') AS market_regime, count(*) AS prices,
        avg(daily_return) * 252 AS drift, stddev_samp(daily_return) * sqrt(252) AS volatility,
        {finite(f"corr(daily_return, {finite('benchmark_return')})")} AS correlation,
        count(*) FILTER ({IS_BREACH}) / count(*) AS breach_rate
    FROM fact_nav_pricing JOIN dim_fund USING (fund_id)
    WHERE isfinite(daily_return) AND is_injected_anomaly IS NOT TRUE GROUP BY 1, 2
)
SELECT realised.*, usual_drift * drift_factor AS assumed_drift,
    usual_volatility * volatility_factor AS assumed_volatility
FROM realised LEFT JOIN classes USING (asset_class) LEFT JOIN regimes USING (market_regime)
"""
