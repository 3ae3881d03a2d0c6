import json
import random
from itertools import pairwise
from pathlib import Path
from unittest.mock import ANY

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from pricewarden import Store, jobs
from pricewarden.plans.rationales import duckdb_sql
from pricewarden.plans.rationales.text_model import TextModel
from pricewarden.sources.schemas import (
    AUDIT_PROMPTS,
    FINDINGS,
    FUNDS,
    REQUESTED_REPLIES,
    WAITING_FINDINGS,
)
from tests.awkward_tables import REPLY_TEXTS
from tests.one_fund import make_single_fund_tables, make_reply
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)

NO_DELAY_OPTIONS = {"pause_seconds": 0, "error_pause_seconds": 0}


def apply_stored_rationales(input_dir, result_rows):
    """Return the input findings updated with the rationales and confidences in the job result."""
    findings = index_by_key(read_table_rows(input_dir, FINDINGS), "anomaly_id")
    for row in result_rows:
        if row["llm_rationale"] is not None:
            updates = {name: row[name] for name in ("llm_rationale", "llm_confidence")}
            findings[row["anomaly_id"]] |= updates
    return findings.values()


def reference_parse_reply(text):
    """Return a reply's expected status and rationale, with ANY for the rationale if a field is nested."""

    def reject_constant(constant):
        raise ValueError(constant)

    cleaned = text.replace("```json", "").replace("```", "").strip()
    try:
        value = json.loads(
            cleaned, parse_constant=reject_constant, parse_float=str, parse_int=str
        )
    except ValueError:
        return "malformed", cleaned[:1000].encode("ascii", "replace").decode()
    if not isinstance(value, dict):
        return "not_object", None
    fields = [
        value.get(key, "")
        for key in ("observation", "likely_cause", "recommended_action")
    ]
    fields = [
        json.dumps(field) if isinstance(field, bool) else field for field in fields
    ]
    if any(isinstance(field, list | dict) for field in fields):
        return "ok", ANY
    rationale = "OBSERVATION: {} CAUSE: {} ACTION: {}".format(*fields)
    return "ok", rationale.encode(errors="replace").decode()


@pytest.mark.parametrize(
    "opening, count",
    [("{", 20_000), (f'{{"n": {"7" * 1200},', 3000)],
    ids=["plain", "long number"],
)
def test_parse_replies_matches_strict_parser_on_fuzzed_input(
    spark, tmp_path, opening, count
):
    # Randomly mutate synthetic replies to exercise edge cases in the JSON grammar.
    rng = random.Random(1)
    tokens = [*"{}[],:\"\\ \n\t0.-+eE/'", "", "null", "\\u12", "\x00", "\ufeff"]
    texts = []
    for text in rng.choices([text[:300] for text in REPLY_TEXTS if text], k=20_000):
        offset = rng.randrange(len(text) + 1)
        mutated = text[:offset] + rng.choice(tokens) + text[offset + rng.randrange(3) :]
        texts.append(mutated.replace("{", opening, 1))
    replies = [
        {"reply_id": n, "anomaly_id": n, "reply_text": text}
        for n, text in enumerate(texts)
    ]

    parsed_df = jobs.parse_replies(spark, write_tables(tmp_path, model_replies=replies))
    actual = {row.reply_id: (row.status, row.rationale) for row in parsed_df.collect()}
    assert [
        text for n, text in enumerate(texts) if actual[n] != reference_parse_reply(text)
    ] == []


def test_parse_replies_preserves_number_formatting(spark, tmp_path):
    # The reply is synthetic.
    text = r"""{"observation": 12345678.9, "likely_cause": [1e999, {"a1": -0.50}, "2 \" 3"],
        "recommended_action": "call 1e3", "confidence": 0.0001}"""
    parsed_df = jobs.parse_replies(
        spark, write_tables(tmp_path, model_replies=[make_reply(1, text)])
    )
    assert parsed_df.select("rationale", "confidence").first() == (
        r'OBSERVATION: 12345678.9 CAUSE: [1e999,{"a1":-0.50},"2 \" 3"] ACTION: call 1e3',
        "0.0001",
    )


def test_parse_replies_handles_deep_nesting_and_long_tokens(spark, tmp_path):
    # The replies are synthetic.
    long_number = "9" * 1200
    nested = '[{"a":' * 1500 + r'"é \" [x"' + "}]" * 1500
    marker_text = "﷐﷑12﷐﷑ <#3#>"
    expected = {
        long_number: ("not_object", None, None),
        nested: ("not_object", None, None),
        f'{{"observation": -{long_number}.5, "likely_cause": null, "confidence": true}}': (
            "ok",
            f"OBSERVATION: -{long_number}.5 CAUSE: None ACTION: ",
            "true",
        ),
        f'{{"{"k" * 60_000}": 1, "likely_cause": {nested.replace(":", " : ")}}}': (
            "ok",
            f"OBSERVATION:  CAUSE: {nested} ACTION: ",
            "High",
        ),
        f'{{"observation": "{marker_text}"}}': (
            "ok",
            f"OBSERVATION: {marker_text} CAUSE:  ACTION: ",
            "High",
        ),
    }
    for malformed in (
        f"0{long_number}",
        nested[:-1],
        f"{nested},1",
        f'{nested},"b":1',
        f"{nested}]",
    ):
        expected[malformed] = "malformed", malformed[:1000], "Low"
    replies = [make_reply(n, text) for n, text in enumerate(expected)]
    parsed_df = jobs.parse_replies(spark, write_tables(tmp_path, model_replies=replies))
    actual = (
        parsed_df.orderBy("anomaly_id")
        .select("status", "rationale", "confidence")
        .collect()
    )
    assert actual == list(expected.values())


@pytest.mark.parametrize("job", [jobs.write_rationales, jobs.retry_rationales])
def test_newly_detected_findings_are_matched_to_replies(spark, tmp_path, job):
    # The replies are synthetic.
    replies = [make_reply(n, '{"observation": "A jump."}') for n in range(1, 40)]
    inputs = write_tables(tmp_path, model_replies=replies, **make_single_fund_tables())
    store = Store(spark, tmp_path / "store", inputs)
    jobs.detect_anomalies(spark, store)
    assert [row.llm_confidence for row in job(spark, store).collect()] == [
        "High",
        "High",
    ]
    assert jobs.escalation_worklist(spark, store).isEmpty()


def test_worklist_budget_splits_queue_into_daily_batches(spark, awkward):
    risk_scores = [
        row["risk_score"] for row in run_sql(awkward, duckdb_sql.QUEUED_FINDINGS)
    ]
    risk_scores.sort(reverse=True)
    days = collect_rows(
        jobs.worklist_budget(spark, awkward, requests_per_day=6).orderBy("run_day")
    )
    assert sum(day["requests"] for day in days) == len(risk_scores)
    assert [day["max_risk_score"] for day in days] == risk_scores[::6]
    full_days = {
        (day["requests"], day["est_tokens"], day["est_minutes"]) for day in days[:-1]
    }
    assert full_days == {(6, 1800, 0.2)}


def test_write_rationales_updates_only_findings_with_usable_reply(
    spark, awkward, store
):
    result_rows = collect_rows(jobs.write_rationales(spark, store))
    assert {row["status"] for row in result_rows} == {
        "ok",
        "malformed",
        "not_object",
        "failed",
    }
    assert_same_rows(
        store[FINDINGS], apply_stored_rationales(awkward, result_rows), tolerance=0
    )

    queued_prompts_sql = f"""
        SELECT anomaly_id, queue_position, prompt
        FROM ({duckdb_sql.PROMPTS}) JOIN ({duckdb_sql.QUEUED_FINDINGS}) USING (anomaly_id)"""
    assert_same_rows(store[AUDIT_PROMPTS], run_sql(awkward, queued_prompts_sql))

    pending_rows = [row for row in result_rows if row["llm_rationale"] is None]
    assert_same_rows(jobs.write_rationales(spark, store), pending_rows)


def test_empty_worklist_writes_nothing(spark, awkward, tmp_path):
    findings = [
        row | {"llm_rationale": ""} for row in read_table_rows(awkward, FINDINGS)
    ]
    inputs = write_tables(
        tmp_path, dim_fund=read_table_rows(awkward, FUNDS), fact_anomalies=findings
    )
    store = Store(spark, str(tmp_path / "store"), inputs)
    result_df = jobs.write_rationales(spark, store)
    assert (
        result_df.isEmpty()
        and result_df.dtypes == jobs.write_rationales(spark, awkward).dtypes
    )
    assert not Path(store.root).exists()


def test_retry_rationales_stores_rationales_and_reports_pending_findings(
    spark, awkward, store
):
    result_rows = collect_rows(jobs.retry_rationales(spark, store))
    assert max(row["attempts"] for row in result_rows) > 1
    jobs.retry_rationales(spark, store)
    assert_same_rows(
        store[FINDINGS], apply_stored_rationales(awkward, result_rows), tolerance=0
    )
    pending_ids = {row["anomaly_id"] for row in result_rows if row["reply_id"] is None}
    assert set(index_by_key(store[WAITING_FINDINGS], "anomaly_id")) == pending_ids


def test_all_prompts_are_sent_in_queue_order_within_rate_limit(spark, awkward, store):
    def echo(**request):
        return json.dumps(request)

    model = TextModel(echo, pause_seconds=0.02, lanes=1, calls_per_save=40)
    jobs.request_model_replies(spark, store, model)
    replies = collect_rows(store[REQUESTED_REPLIES].orderBy("received_at"))

    queue = run_sql(
        awkward, f"FROM ({duckdb_sql.QUEUED_FINDINGS}) ORDER BY queue_position"
    )
    assert [row["anomaly_id"] for row in replies] == [
        row["anomaly_id"] for row in queue
    ]
    intervals = [b["received_at"] - a["received_at"] for a, b in pairwise(replies)]
    assert min(intervals).total_seconds() >= 0.02
    prompts = index_by_key(run_sql(awkward, duckdb_sql.PROMPTS), "anomaly_id")
    for reply in replies:
        request = json.loads(reply["reply_text"])
        assert request["prompt"] == prompts[reply["anomaly_id"]]["prompt"]
        assert (request["temperature"], request["max_tokens"]) == (0.1, 200)
        assert "likely_cause" in request["instructions"]


def test_failed_calls_are_recorded_and_only_failures_are_retried(spark, store):
    # Both models are stubs.
    def flaky(*, prompt, **_):
        if "Market Regime: bull" in prompt:
            raise ConnectionError("no answer")
        return '{"observation": "first"}'

    def reliable(**_):
        return '{"observation": "second"}'

    first_run = jobs.request_model_replies(
        spark, store, TextModel(flaky, lanes=3, **NO_DELAY_OPTIONS)
    )
    first_run = index_by_key(first_run, "anomaly_id")
    failed_ids = {
        anomaly_id for anomaly_id, row in first_run.items() if row["reply_text"] is None
    }
    assert 0 < len(failed_ids) < len(first_run)

    result_df = jobs.write_rationales(
        spark, store, TextModel(reliable, **NO_DELAY_OPTIONS).replies
    )
    retried_df = result_df.where(col("llm_rationale").contains("second"))
    assert set(index_by_key(retried_df, "anomaly_id")) == failed_ids
    assert len(index_by_key(store[REQUESTED_REPLIES], "reply_id")) == len(
        first_run
    ) + len(failed_ids)
    assert jobs.escalation_worklist(spark, store).isEmpty()


def test_parallelism_is_derived_from_rate_limit_and_changed_prompts_are_resent(
    spark, store
):
    # Stub model that replies with the partition ID of the calling task.
    def echo_partition_id(**_):
        return f"task {TaskContext.get().partitionId()}"

    model = TextModel(echo_partition_id, pause_seconds=0.01, call_seconds=0.025)
    first_run = collect_rows(jobs.request_model_replies(spark, store, model))
    assert {row["reply_text"] for row in first_run} == {"task 0", "task 1", "task 2"}
    timestamps = [row.received_at for row in store[REQUESTED_REPLIES].collect()]
    assert (max(timestamps) - min(timestamps)).total_seconds() >= 0.01 * (
        len(first_run) - 3
    )

    store.replace(FUNDS, store[FUNDS].withColumn("fund_name", lit("Renamed")))
    jobs.request_model_replies(spark, store, model)
    assert store[REQUESTED_REPLIES].count() == 2 * len(first_run)
