"""CTEs and SQL expressions shared by the DuckDB queries in the ``plans`` subpackages."""


def finite(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values of ``expr`` with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def z_score(expr: str, window: str) -> str:
    """Return SQL for the z-score over a window: null for a single value, 0 if all are equal."""
    return f"""CASE
        WHEN {expr} IS NULL OR count({expr}) OVER {window} < 2 THEN NULL
        WHEN min({expr}) OVER {window} = max({expr}) OVER {window} THEN 0.0
        ELSE ({expr} - avg({expr}) OVER {window}) / stddev_samp({expr}) OVER {window} END"""


IS_BREACH = (
    f"coalesce(abs({finite('daily_return')}) > {finite('breach_threshold')}, false)"
)
IS_ESCALATED = (
    "coalesce(is_breach AND isfinite(risk_score) AND risk_score >= 60, false)"
)

VALID_MESSAGES_CTE = """valid AS (
    SELECT DISTINCT * FROM nav_feed
    WHERE fund_id IN (SELECT fund_id FROM dim_fund) AND price_date IS NOT NULL
        AND isfinite(nav_value) AND nav_value >= 0
)"""

LATEST_MESSAGES_CTE = f"""{VALID_MESSAGES_CTE}, winners AS (
    SELECT fund_id, price_date, feed_id, received_at, nav_value,
        {finite("total_net_assets")} AS total_net_assets,
        {finite("shares_outstanding")} AS shares_outstanding,
        {finite("benchmark_return")} AS benchmark_return,
        {finite("daily_return")} AS daily_return
    FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY fund_id, price_date ORDER BY received_at DESC, feed_id DESC) = 1
)"""

WORKLIST_CTE = f"""worklist AS (
    SELECT finding.*, fund_name, fund_type,
        row_number() OVER (ORDER BY risk_score DESC, anomaly_id) AS queue_position
    FROM fact_anomalies finding JOIN dim_fund USING (fund_id)
    WHERE llm_rationale IS NULL AND {IS_ESCALATED}
)"""


def build_features_cte(prices_table: str) -> str:
    """Return SQL for the ``featured`` CTE: the given prices with their four rolling features."""
    return f"""cleaned AS (
        SELECT *, {finite("nav_value")} AS nav,
            CASE WHEN known THEN {finite("daily_return")} END AS own,
            own - {finite("benchmark_return")} AS active
        FROM {prices_table} LEFT JOIN (SELECT fund_id, true AS known FROM dim_fund) USING (fund_id)
    ), windowed AS (
        SELECT *,
            CASE WHEN count(own) OVER last_20 = 20
                THEN stddev_samp(own) OVER last_20 END AS rolling_volatility,
            CASE WHEN count(active) OVER last_20 = 20
                THEN stddev_samp(active) OVER last_20 END AS tracking_error,
            max(nav) OVER (history ROWS 59 PRECEDING) AS peak,
            avg(own) OVER (history ROWS 6 PRECEDING) AS short_average
        FROM cleaned
        WINDOW history AS (PARTITION BY fund_id ORDER BY price_date),
            last_20 AS (history ROWS 19 PRECEDING)
    ), featured AS (
        SELECT *,
            CASE WHEN rolling_volatility IS NOT NULL
                THEN (nav - peak) / nullif(peak, 0) END AS drawdown,
            CASE WHEN rolling_volatility IS NOT NULL THEN short_average END AS return_7d_avg
        FROM windowed
    )"""


def _scaled_feature_sql(feature: str) -> str:
    expr = f"coalesce({feature}, 0)"
    over_fund = "OVER (PARTITION BY fund_id)"
    return f"""CASE WHEN stddev_pop({expr}) {over_fund} < 1e-12 THEN 0.0
        ELSE ({expr} - avg({expr}) {over_fund}) / stddev_pop({expr}) {over_fund} END"""


POINTS_CTE = f"""{build_features_cte("fact_nav_pricing")}, points AS (
    SELECT nav_id, fund_id,
        {_scaled_feature_sql("own")} AS return_scaled,
        {_scaled_feature_sql("rolling_volatility")} AS volatility_scaled,
        {_scaled_feature_sql("tracking_error")} AS tracking_scaled,
        {_scaled_feature_sql("drawdown")} AS drawdown_scaled
    FROM featured WHERE rolling_volatility IS NOT NULL
)"""
