"""Tests for quota-limited model requests. All models are stubs and all replies are synthetic."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark import TaskContext

from pricewarden import Store, jobs
from pricewarden.plans.rationales.duckdb_sql import BACKLOG_AFTER_FOUR_RUNS
from pricewarden.plans.rationales.text_model import TextModel
from pricewarden.sources.schemas import FINDINGS, QUOTA_RUNS, WAITING_FINDINGS
from tests.one_fund import day, make_single_fund_tables
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
    write_tables,
)


@pytest.fixture
def backlog(spark, tmp_path) -> Store:
    """Return a store with findings 1-6 queued in ID order; 7 is riskiest but already has a rationale."""
    findings = [
        {
            "anomaly_id": n,
            "fund_id": 1,
            "price_date": day(n),
            "risk_score": 99.0 - n % 7,
        }
        | {"is_breach": True, "llm_rationale": "" if n == 7 else None}
        for n in range(1, 8)
    ]
    inputs = write_tables(
        tmp_path, fact_anomalies=findings, **make_single_fund_tables()
    )
    return Store(spark, tmp_path / "store", inputs)


def make_recording_model(call_log: Path) -> TextModel:
    """Return a stub model that logs the last digit of each prompt's date and fails for finding 1."""

    def complete(*, prompt: str, **_) -> str:
        with call_log.open("a") as file:
            file.write(prompt.splitlines()[1][-1])
        if "Date: 2024-01-02" in prompt:
            raise ConnectionError("no answer")
        return '{"observation": "Odd."}'

    return TextModel(complete, pause_seconds=0, error_pause_seconds=0, lanes=1)


def test_runs_share_daily_quota_and_resume_in_risk_order(spark, backlog, tmp_path):
    def run_job(**options) -> dict:
        reopened_store = Store(spark, backlog.root, backlog.inputs)
        model = make_recording_model(tmp_path / "calls")
        return index_by_key(
            jobs.explain_within_quota(spark, reopened_store, model, **options),
            "anomaly_id",
        )

    first_run = run_job(day="2025-03-03", tokens_per_day=1199)
    assert [first_run[n]["waiting_position"] for n in range(1, 7)] == [
        1,
        None,
        None,
        2,
        3,
        4,
    ]
    assert [first_run[n]["attempts"] for n in range(1, 7)] == [1, 1, 1, 0, 0, 0]
    run_job(day="2025-03-03", requests_per_day=2)
    last_run = run_job(day="2025-03-04")
    assert (tmp_path / "calls").read_text() == "234" + "2567"
    assert (
        last_run[1]["attempts"],
        last_run[1]["last_run"],
        last_run[1]["reply_id"],
    ) == (2, 3, None)

    reports = sorted(
        tuple(row.values())
        for row in collect_rows(backlog[QUOTA_RUNS].drop("quota_day"))
    )
    assert reports == [
        (1, 3, 3, 900, 4, "tokens"),
        (2, 0, 3, 900, 4, "requests"),
        (3, 4, 4, 1200, 1, None),
    ]
    assert list(index_by_key(backlog[WAITING_FINDINGS], "anomaly_id")) == [1]
    assert index_by_key(backlog[FINDINGS], "anomaly_id")[7]["llm_rationale"] == ""


def test_requests_from_interrupted_run_count_against_quota(spark, backlog, tmp_path):
    model = make_recording_model(tmp_path / "calls")
    batches = []

    def fail_on_second_batch(store, requests):
        batches.append(model.replies(store, requests))
        if len(batches) == 2:
            raise RuntimeError("stopped")
        return batches[-1]

    options = {"day": "2025-03-03", "requests_per_day": 5, "requests_per_save": 2}
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.explain_within_quota(spark, backlog, fail_on_second_batch, **options)
    jobs.explain_within_quota(spark, backlog, model, **options)
    assert (tmp_path / "calls").read_text() == "2345" + "2"


def test_retried_task_calls_model_only_if_repeat_calls_is_enabled(
    monkeypatch, tmp_path
):
    context = object.__new__(TaskContext)
    context._partitionId, context._attemptNumber = 0, 1
    monkeypatch.setattr(TaskContext, "_taskContext", context)
    request_pdf = pd.DataFrame(
        [{"reply_id": 1, "anomaly_id": 1, "prompt": "?", "prompt_hash": 0}]
    )
    for repeat_calls, expected_text in ((True, "Again."), (False, None)):
        model = TextModel(
            lambda **_: "Again.", pause_seconds=0, repeat_calls=repeat_calls
        )
        assert next(model._lane(1)([request_pdf])).iat[0, 2] == expected_text


def test_four_runs_on_sample_data_match_reference_sql(spark, sample_tables):
    expected = run_sql(sample_tables, BACKLOG_AFTER_FOUR_RUNS)
    assert max(row["attempts"] for row in expected) == 4
    assert_same_rows(jobs.simulate_quota_runs(spark, sample_tables), expected)


def test_empty_backlog_returns_no_rows(spark, empty_tables):
    assert jobs.explain_within_quota(spark, empty_tables).collect() == []
