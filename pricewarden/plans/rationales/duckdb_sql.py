"""DuckDB reference queries for the rationale jobs."""

from pricewarden.plans.duckdb_sql import WORKLIST_CTE, finite

QUEUED_FINDINGS = f"""
WITH {WORKLIST_CTE}
SELECT anomaly_id, queue_position, fund_id, fund_name, fund_type, price_date, risk_score
FROM worklist
"""

DAILY_BUDGET = f"""
WITH {WORKLIST_CTE}
SELECT (queue_position - 1) // 1000 + 1 AS run_day, count(*) AS requests,
    300 * count(*) AS est_tokens, round_even(count(*) * 25 / 60, 0) / 10 AS est_minutes,
    max(risk_score) AS max_risk_score, min(risk_score) AS min_risk_score
FROM worklist GROUP BY run_day
"""

_CONTEXTS_CTE = f"""recent AS (
    SELECT anomaly_id, price.nav_id, {finite("price.daily_return")} AS own,
        {finite("benchmark_return")} AS benchmark
    FROM fact_anomalies finding LEFT JOIN fact_nav_pricing price
        ON price.fund_id = finding.fund_id AND price.price_date <= finding.price_date
    QUALIFY row_number() OVER (PARTITION BY anomaly_id ORDER BY price.price_date DESC) <= 7
), contexts AS (
    SELECT anomaly_id, count(nav_id)::INTEGER AS context_rows,
        CASE WHEN context_rows = 0 THEN 0.0 ELSE avg(own) END AS avg_return,
        CASE WHEN context_rows = 0 THEN 0.0 ELSE avg(benchmark) END AS avg_benchmark,
        coalesce(stddev_samp(own), 0.0) AS std_return
    FROM recent GROUP BY anomaly_id
)"""

FINDING_CONTEXTS = f"WITH {_CONTEXTS_CTE} SELECT * FROM contexts"


def _format_number_sql(expr: str, decimals: int) -> str:
    return f"coalesce(printf('%.{decimals}f', {finite(expr)}), 'nan')"


PROMPTS = f"""
WITH {WORKLIST_CTE}, {_CONTEXTS_CTE}
SELECT anomaly_id, concat_ws(chr(10),
    'Fund: ' || fund_name || ' (' || fund_type || ')',
    'Date: ' || price_date,
    'NAV: ' || {_format_number_sql("nav_value", 4)} || ' EUR',
    'Daily Return: ' || {_format_number_sql("daily_return * 100", 4)} || '%',
    'Z-Score: ' || {_format_number_sql("z_score", 2)},
    'Risk Score: ' || {_format_number_sql("risk_score", 1)} || '/100',
    'Market Regime: ' || coalesce(market_regime, 'None'),
    'Threshold: ' || {_format_number_sql("breach_threshold * 100", 2)} || '%',
    'Breach by: ' || {_format_number_sql("breach_magnitude * 100", 4)} || '%',
    '7d Avg Return: ' || {_format_number_sql("avg_return * 100", 4)} || '%',
    '7d Benchmark: ' || {_format_number_sql("avg_benchmark * 100", 4)} || '%',
    '', 'JSON only:') AS prompt
FROM worklist JOIN contexts USING (anomaly_id)
"""


def _extract_field_sql(key: str, if_null: str, if_missing: str) -> str:
    key_index = f"list_position(list_reverse(names), '{key}')"
    return f"""CASE WHEN {key_index} IS NULL THEN {if_missing}
        ELSE coalesce(list_reverse(contents)[{key_index}], {if_null}) END"""


# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so a regex checks for them
# outside string literals.
PARSED_REPLIES_CTE = rf"""cleaned AS (
    SELECT DISTINCT reply_id, anomaly_id, received_at, regexp_replace(
        replace(replace(reply_text, '```json', ''), '```', ''),
        '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS body
    FROM model_replies
), classified AS (
    SELECT *, CASE WHEN body IS NULL THEN 'failed'
        WHEN NOT json_valid(body) OR regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}}]|(?i)nan|inf')
            THEN 'malformed'
        WHEN body LIKE '{{%' THEN 'ok' ELSE 'not_object' END AS status
    FROM cleaned
), opened AS (
    SELECT *, json_keys(CASE WHEN status = 'ok' THEN body END) AS names,
        json_extract_string(CASE WHEN status = 'ok' THEN body END, '$.*') AS contents
    FROM classified
), parsed AS (
    SELECT reply_id, anomaly_id, received_at, status,
        CASE status
            WHEN 'ok' THEN 'OBSERVATION: ' || {_extract_field_sql("observation", "'None'", "''")}
                || ' CAUSE: ' || {_extract_field_sql("likely_cause", "'None'", "''")}
                || ' ACTION: ' || {_extract_field_sql("recommended_action", "'None'", "''")}
            WHEN 'malformed' THEN regexp_replace(left(body, 1000), '[^\x00-\x7F]', '?', 'g')
        END AS rationale,
        CASE status WHEN 'ok' THEN {_extract_field_sql("confidence", "NULL", "'High'")}
            WHEN 'malformed' THEN 'Low' END AS confidence,
        row_number() OVER (PARTITION BY anomaly_id ORDER BY received_at, reply_id) AS turn
    FROM opened
)"""

PARSED_REPLIES = f"""
WITH {PARSED_REPLIES_CTE} SELECT reply_id, anomaly_id, status, rationale, confidence FROM parsed
"""

DAILY_REPLY_STATUSES = f"""
WITH {PARSED_REPLIES_CTE}
SELECT received_at::DATE AS reply_date, count(*) AS replies, count(DISTINCT anomaly_id) AS findings,
    count(*) FILTER (status = 'ok') AS ok_replies,
    count(*) FILTER (status = 'malformed') AS malformed_replies,
    count(*) FILTER (status = 'not_object') AS not_object_replies,
    count(*) FILTER (status = 'failed') AS failed_replies, ok_replies / replies AS success_rate
FROM parsed GROUP BY reply_date
"""

FIRST_REPLY_RATIONALES = f"""
WITH {WORKLIST_CTE}, {PARSED_REPLIES_CTE}
SELECT anomaly_id, reply_id, coalesce(status, 'failed') AS status, rationale AS llm_rationale,
    CASE WHEN rationale IS NULL THEN worklist.llm_confidence ELSE confidence END AS llm_confidence
FROM worklist LEFT JOIN (SELECT * FROM parsed WHERE turn = 1) USING (anomaly_id)
"""

RETRIED_RATIONALES = f"""
WITH {WORKLIST_CTE}, {PARSED_REPLIES_CTE}, accepted AS (
    SELECT * FROM parsed WHERE status IN ('ok', 'malformed')
    QUALIFY turn = min(turn) OVER (PARTITION BY anomaly_id)
), offered AS (
    SELECT anomaly_id, count(*) AS replies FROM parsed GROUP BY anomaly_id
)
SELECT anomaly_id, coalesce(turn, replies, 0) AS attempts, reply_id, rationale AS llm_rationale,
    CASE WHEN rationale IS NULL THEN worklist.llm_confidence ELSE confidence END AS llm_confidence
FROM worklist LEFT JOIN accepted USING (anomaly_id) LEFT JOIN offered USING (anomaly_id)
"""


def _backlog_after_run_sql(run_number: int, max_requests: int) -> str:
    """Build the CTE for the backlog after a run processes up to ``max_requests`` pending findings."""
    return f"""run_{run_number} AS (
        SELECT backlog.anomaly_id, queue_position, attempts + asked::INT AS attempts,
            if(asked, {run_number}, last_run) AS last_run,
            coalesce(backlog.reply_id, parsed.reply_id) AS reply_id
        FROM (
            SELECT *, reply_id IS NULL AND {_PENDING_QUEUE_POSITION} <= {max_requests} AS asked
            FROM run_{run_number - 1}
        ) backlog
        LEFT JOIN parsed ON parsed.anomaly_id = backlog.anomaly_id AND rationale IS NOT NULL
            AND turn = if(asked, attempts + 1, 0)
    )"""


_PENDING_QUEUE_POSITION = (
    "count(*) FILTER (reply_id IS NULL) OVER (ORDER BY queue_position)"
)

BACKLOG_AFTER_FOUR_RUNS = f"""
WITH {WORKLIST_CTE}, {PARSED_REPLIES_CTE}, run_0 AS (
    SELECT anomaly_id, queue_position, 0::BIGINT AS attempts, NULL::INT AS last_run,
        NULL::BIGINT AS reply_id
    FROM worklist
), {_backlog_after_run_sql(1, 100)}, {_backlog_after_run_sql(2, 66)}, {_backlog_after_run_sql(3, 1000)}, {_backlog_after_run_sql(4, 1000)}
SELECT anomaly_id, attempts, last_run, reply_id, rationale AS llm_rationale,
    if(reply_id IS NULL, llm_confidence, confidence) AS llm_confidence,
    CASE WHEN reply_id IS NULL THEN {_PENDING_QUEUE_POSITION} END AS waiting_position
FROM run_4 JOIN worklist USING (anomaly_id, queue_position)
    LEFT JOIN parsed USING (anomaly_id, reply_id)
"""

CAUSE_MATRIX = """
WITH words (word, kind) AS (
    VALUES ('fat-finger', 'fat_finger'), ('stale', 'stale_price'), ('fx', 'fx_shock'),
        ('liquidity', 'liquidity_event'), ('corporate action', 'corporate_action')
), causes AS (
    SELECT anomaly_id, coalesce(anomaly_type, 'none') AS true_kind,
        nullif(strpos(llm_rationale, 'CAUSE: '), 0) AS marker,
        translate(split_part(substr(llm_rationale, marker + 7), ' ACTION: ', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS cause
    FROM fact_anomalies JOIN fact_nav_pricing USING (nav_id) WHERE llm_rationale IS NOT NULL
), named AS (
    SELECT true_kind, coalesce(arg_min(kind, strpos(cause, word)), 'unnamed') AS named_kind
    FROM causes LEFT JOIN words ON contains(cause, word) GROUP BY anomaly_id, true_kind
)
SELECT true_kind, named_kind, count(*) AS findings,
    count(*) / sum(count(*)) OVER (PARTITION BY true_kind) AS kind_share
FROM named GROUP BY true_kind, named_kind
"""
