"""Process the rationale backlog within the LLM's daily request and token quotas."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from pricewarden.functions.numeric import null_to_zero
from pricewarden.operators.keyed import last_per_key, top_n_per_key, union_all
from pricewarden.plans.rationales.prompts import get_queued_findings, write_prompts
from pricewarden.plans.rationales.replies import REPLY_ORDER
from pricewarden.plans.rationales.text_model import TextModel
from pricewarden.plans.rationales.worklist import (
    REQUESTS_PER_DAY,
    TOKENS_PER_DAY,
    TOKENS_PER_REQUEST,
    get_open_findings,
    with_queue_position,
)
from pricewarden.plans.rationales.writing import (
    ReplySource,
    recorded_replies,
    store_first_replies,
)
from pricewarden.sources.schemas import (
    FINDINGS,
    MODEL_REQUESTS,
    QUOTA_RUNS,
    TABLE_SPECS,
    WAITING_FINDINGS,
)
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source, create_literal_df

log = logging.getLogger(__name__)

# (day offset, daily token limit) per run: two runs with reduced limits, then two full-quota days.
SIMULATED_RUNS = ((0, 30_000), (0, 50_000), (1, TOKENS_PER_DAY), (2, TOKENS_PER_DAY))


def recorded_attempts(store: Store, requests: DataFrame) -> DataFrame:
    """Replay a finding's k-th distinct reply in ``model_replies``, if any, for its k-th attempt."""
    max_attempt = requests.agg(F.max("attempt")).first()[0] or 0
    replies = recorded_replies(store, requests).dropDuplicates(["reply_id"])
    ranked_replies = top_n_per_key(
        replies, ["anomaly_id"], REPLY_ORDER, max_attempt, "attempt"
    )
    return ranked_replies.join(requests, ["anomaly_id", "attempt"], "left_semi").drop(
        "attempt"
    )


def explain_within_quota(
    spark: SparkSession,
    source: Source,
    model: TextModel | ReplySource = recorded_attempts,
    day: date | str | None = None,
    requests_per_day: int = REQUESTS_PER_DAY,
    tokens_per_day: int = TOKENS_PER_DAY,
    tokens_per_request: int = TOKENS_PER_REQUEST,
    requests_per_save: int = 100,
) -> DataFrame:
    """Send one request per pending finding, highest risk first, within the daily quotas.

    All runs on a ``day`` (default: today in UTC) share its quotas, and unused quota does not carry
    over. Requests are recorded in ``model_requests`` before they are sent, in batches of
    ``requests_per_save``, and count against the quotas whether or not they succeed. An interrupted
    run can therefore waste up to one batch but never exceeds a quota.

    Appends a row to ``quota_runs`` with the day's usage and the ``limit_reached``, if one ended the
    run, and overwrites ``waiting_findings`` with the remaining backlog. Returns the run's worklist
    with each finding's attempt count, stored reply ID, rationale and confidence, and its
    ``waiting_position`` if it is still pending.
    """
    store = Store.of(spark, source)
    day = date.fromisoformat(str(day or datetime.now(UTC).date()))
    run_number, used_requests, used_tokens = _get_quota_usage(store, day)
    remaining_requests = {
        "requests": max(requests_per_day - used_requests, 0),
        "tokens": max(tokens_per_day - used_tokens, 0) // tokens_per_request,
    }
    queue = get_queued_findings(store)
    backlog_size = queue.count()
    limiting_quota = min(remaining_requests, key=remaining_requests.get)
    num_requests = min(backlog_size, remaining_requests[limiting_quota])

    fetch_replies = (
        replace(model, repeat_calls=False).replies
        if isinstance(model, TextModel)
        else model
    )
    quota_columns = {
        "run": lit(run_number),
        "quota_day": lit(day),
        "tokens": lit(tokens_per_request),
    }
    results = [create_literal_df(spark, [], "anomaly_id bigint, reply_id bigint")]
    if num_requests:
        scheduled = queue.where(col("queue_position") <= num_requests)
        requests = _with_attempts(write_prompts(store, scheduled), store)
        requests = requests.withColumns(
            {**quota_columns, "attempt": col("attempts") + 1}
        )
        for offset in range(0, num_requests, requests_per_save):
            in_batch = col("queue_position").between(
                offset + 1, offset + requests_per_save
            )
            store.append(MODEL_REQUESTS, batch := requests.where(in_batch))
            result = store_first_replies(
                store, scheduled.where(in_batch), fetch_replies(store, batch)
            )
            results.append(
                result.dropna(subset="llm_rationale").select("anomaly_id", "reply_id")
            )

    pending = _write_pending_findings(store)
    daily_usage = (
        used_requests + num_requests,
        used_tokens + num_requests * tokens_per_request,
    )
    run_summary = (
        run_number,
        day,
        num_requests,
        *daily_usage,
        pending.count(),
        limiting_quota if num_requests < backlog_size else None,
    )
    store.append(
        QUOTA_RUNS,
        create_literal_df(spark, [run_summary], TABLE_SPECS[QUOTA_RUNS].schema.toDDL()),
    )
    log.info(
        "%d requests made, %d findings wait; limit reached: %s",
        num_requests,
        *run_summary[-2:],
    )
    return (
        _with_attempts(queue.select("anomaly_id"), store)
        .join(union_all(results), "anomaly_id", "left")
        .join(
            store[FINDINGS].select("anomaly_id", "llm_rationale", "llm_confidence"),
            "anomaly_id",
        )
        .join(pending.drop("attempts"), "anomaly_id", "left")
    )


def simulate_quota_runs(
    spark: SparkSession,
    source: Source,
    runs: Sequence[tuple[int, int]] = SIMULATED_RUNS,
) -> DataFrame:
    """Simulate quota-limited ``runs`` on a copy of the findings, using the recorded replies.

    Returns each finding on the initial worklist with its state after the last run that included it.
    """
    scratch_root = Store.scratch(spark, source).root
    start_date = datetime.now(UTC).date()
    results = []
    for day_offset, token_limit in runs:
        result = explain_within_quota(
            spark,
            Store(spark, scratch_root, source),
            day=start_date + timedelta(day_offset),
            tokens_per_day=token_limit,
            requests_per_save=REQUESTS_PER_DAY,
        )
        results.append(result.withColumn("run", lit(len(results))))
    return last_per_key(union_all(results), ["anomaly_id"], ["run"]).drop("run")


def _get_quota_usage(store: Store, day: date) -> tuple[int, int, int]:
    """Return the next run number and the requests and tokens already used on ``day``."""
    for table in (MODEL_REQUESTS, QUOTA_RUNS):
        store.create(table)
    tokens_on_day = when(col("quota_day") == day, col("tokens"))
    run_history = union_all([store[MODEL_REQUESTS], store[QUOTA_RUNS].select("run")])
    return run_history.agg(
        null_to_zero(F.max("run")) + 1,
        count(tokens_on_day),
        null_to_zero(F.sum(tokens_on_day)),
    ).first()


def _with_attempts(findings: DataFrame, store: Store) -> DataFrame:
    agg_exprs = count("*").alias("attempts"), F.max("run").alias("last_run")
    attempt_stats = store[MODEL_REQUESTS].groupBy("anomaly_id").agg(*agg_exprs)
    return findings.join(attempt_stats, "anomaly_id", "left").fillna({"attempts": 0})


def _write_pending_findings(store: Store) -> DataFrame:
    worklist = get_open_findings(store.spark, store).select("anomaly_id", "risk_score")
    position = col("queue_position").alias("waiting_position")
    queue = with_queue_position(worklist).select("anomaly_id", position)
    return store.replace(
        WAITING_FINDINGS, _with_attempts(queue, store).drop("last_run")
    )
