"""Streaming jobs must reach the same final state regardless of batching, replays or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from pricewarden import Store, jobs
from pricewarden.plans.loading.duckdb_sql import REJECTED_MESSAGES as REJECTED_SQL
from pricewarden.sources.schemas import (
    ACCEPTED_REPLIES,
    COUNTED_MESSAGES,
    FINDINGS,
    FUNDS,
    HOURLY_BREACHES,
    INPUT_SCHEMAS,
    MODEL_REPLIES,
    PRICE_FEED,
    REJECTED_MESSAGES,
    UNANSWERED_ESCALATIONS,
)
from pricewarden.streaming import duckdb_sql
from pricewarden.streaming.batches import Pace
from tests.one_fund import day, make_message, make_single_fund_tables, make_reply
from tests.support import (
    assert_same_rows,
    index_by_key,
    run_sql,
    read_table_rows,
    write_rows,
    write_tables,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
NUM_FILES = 3

# Maps each job to the SQL for its expected result and its streaming source tables.
STREAMING_JOBS = {
    jobs.stream_load_prices: (duckdb_sql.CURRENT_PRICES, [PRICE_FEED]),
    jobs.stream_features: (duckdb_sql.CURRENT_FEATURES, [PRICE_FEED]),
    jobs.stream_breach_alerts: (duckdb_sql.BREACH_ALERTS, [PRICE_FEED]),
    jobs.stream_z_alerts: (duckdb_sql.Z_ALERTS, [PRICE_FEED]),
    jobs.stream_hourly_breaches: (duckdb_sql.HOURLY_BREACHES, [PRICE_FEED]),
    jobs.stream_rationales: (duckdb_sql.ACCEPTED_RATIONALES, [MODEL_REPLIES]),
    jobs.stream_unanswered_escalations: (
        duckdb_sql.UNANSWERED_ESCALATIONS,
        [FINDINGS, MODEL_REPLIES],
    ),
}


class CrashingStore(Store):
    """Store that simulates a crash after a write but before its micro-batch is committed."""

    writes_left = 1

    def write_files(self, df: DataFrame, folder: str) -> None:
        super().write_files(df, folder)
        self.writes_left -= 1
        if self.writes_left == 0:
            raise RuntimeError("crash")


def deliver_input_file(source_dir, input_dir, streaming_tables, file_index):
    """Write one round-robin split of each streaming table to the input directory.

    Static tables are written in full with the first split.
    """
    for table_name in INPUT_SCHEMAS:
        rows = read_table_rows(source_dir, table_name)
        if table_name in streaming_tables:
            write_rows(
                input_dir / f"{table_name}.parquet" / f"{file_index}.parquet",
                table_name,
                rows[file_index::NUM_FILES],
            )
        elif file_index == 0:
            write_rows(input_dir / f"{table_name}.parquet", table_name, rows)


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_batches_crashes_and_restarts_do_not_change_the_result(
    spark, awkward, tmp_path, job
):
    expected_sql, streaming_tables = STREAMING_JOBS[job]
    input_dir = tmp_path / "inbox"
    store_root = str(tmp_path / "store")

    deliver_input_file(awkward, input_dir, streaming_tables, 0)
    job(spark, Store(spark, store_root, str(input_dir)), ONE_FILE_PER_BATCH)
    for file_index in range(1, NUM_FILES):
        deliver_input_file(awkward, input_dir, streaming_tables, file_index)
    with pytest.raises(StreamingQueryException, match="crash"):
        job(spark, CrashingStore(spark, store_root, str(input_dir)), ONE_FILE_PER_BATCH)

    store = Store(spark, store_root, str(input_dir), compact_after=3)
    expected = run_sql(awkward, expected_sql)
    assert_same_rows(job(spark, store, ONE_FILE_PER_BATCH), expected)
    assert_same_rows(job(spark, store, ONE_FILE_PER_BATCH), expected)


def test_invalid_messages_are_quarantined_once_across_batches(spark, awkward, tmp_path):
    for file_index in range(NUM_FILES):
        deliver_input_file(awkward, tmp_path, [PRICE_FEED], file_index)
    store = Store(spark, str(tmp_path / "store"), str(tmp_path))
    jobs.stream_load_prices(spark, store, ONE_FILE_PER_BATCH)
    assert_same_rows(
        store[REJECTED_MESSAGES].select("feed_id", "reasons"),
        run_sql(awkward, f"SELECT feed_id, reasons FROM ({REJECTED_SQL})"),
    )


def test_stream_rationales_updates_only_answered_findings(spark, awkward, store):
    rationales_by_id = index_by_key(
        jobs.stream_rationales(spark, store).drop("reply_id"), "anomaly_id"
    )
    expected = [
        row | rationales_by_id.get(row["anomaly_id"], {})
        for row in read_table_rows(awkward, FINDINGS)
    ]
    assert_same_rows(store[FINDINGS], expected, tolerance=0)


def test_interval_trigger_processes_new_files_until_stopped(spark, awkward, tmp_path):
    input_dir = tmp_path / "inbox"
    staging_dir = tmp_path / "later"
    for file_index in range(NUM_FILES):
        deliver_input_file(
            awkward, staging_dir if file_index else input_dir, [PRICE_FEED], file_index
        )

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_breach_alerts, spark, input_dir, Pace(interval="1 second")
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            for path in staging_dir.glob("*/*.parquet"):
                (input_dir / path.relative_to(staging_dir)).hardlink_to(path)
            query.processAllAvailable()
        finally:
            query.stop()
        assert_same_rows(future.result(), run_sql(awkward, duckdb_sql.BREACH_ALERTS))


def test_hourly_breaches_rewrites_only_affected_days_and_hours(spark, tmp_path):
    def run_batch(file_name: str, *messages: dict):
        write_rows(
            tmp_path / f"{PRICE_FEED}.parquet" / file_name, PRICE_FEED, list(messages)
        )
        return jobs.stream_hourly_breaches(spark, store)

    write_rows(tmp_path / f"{FUNDS}.parquet", FUNDS, make_single_fund_tables()[FUNDS])
    store = Store(spark, tmp_path / "store", tmp_path, compact_after=2)
    run_batch("start", *(make_message(n, n % 3, 0.0, hour=n) for n in range(12)))
    partition_snapshots = []
    for n in range(5):
        hourly_df = run_batch(f"later{n}", make_message(100 + n, 2, 0.5, hour=5))
        partition_snapshots.append(store.periods(COUNTED_MESSAGES))
    rewritten_days = [
        day
        for day, folder in partition_snapshots[-1].items()
        if folder != partition_snapshots[1][day]
    ]
    assert rewritten_days == ["2024-01-03"]
    last_write_path = max(tmp_path.glob(f"store/{HOURLY_BREACHES}/*"))
    assert spark.read.parquet(str(last_write_path)).select(
        "messages", "breaches"
    ).collect() == [(6, 5)]
    assert sorted(row.messages for row in hourly_df.collect()) == [1] * 11 + [6]


def test_late_reply_rewrites_only_the_month_partition_of_its_finding(spark, tmp_path):
    def run_batch(file_name: str, *replies: dict) -> dict[int, str]:
        write_rows(
            tmp_path / f"{MODEL_REPLIES}.parquet" / file_name,
            MODEL_REPLIES,
            list(replies),
        )
        rationale_rows = jobs.stream_rationales(spark, store).collect()
        store.compact(ACCEPTED_REPLIES)
        return {row.anomaly_id: row.llm_rationale for row in rationale_rows}

    escalated_fields = {"fund_id": 1, "risk_score": 99.0, "is_breach": True}
    findings = [
        escalated_fields | {"anomaly_id": n, "price_date": day(20 * n)} for n in (1, 2)
    ]
    write_rows(tmp_path / f"{FINDINGS}.parquet", FINDINGS, findings)
    write_rows(tmp_path / f"{FUNDS}.parquet", FUNDS, make_single_fund_tables()[FUNDS])
    store = Store(spark, tmp_path / "store", tmp_path)
    # The replies are synthetic test data.
    run_batch("start", make_reply(1, "first"), make_reply(2, "second"))
    partitions_before = store.periods(ACCEPTED_REPLIES)
    assert run_batch("late", make_reply(2, "earlier") | {"reply_id": 0}) == {
        1: "first",
        2: "earlier",
    }
    partitions_after = store.periods(ACCEPTED_REPLIES)
    assert {
        month: partitions_after[month] == partitions_before[month]
        for month in partitions_after
    } == {
        "2024-01": True,
        "2024-02": False,
    }


def test_feature_lookback_covers_sparse_history(spark, tmp_path):
    daily_messages = [make_message(n, n, 0.01 * (n % 7)) for n in range(300)]
    weekly_messages = [
        row | {"fund_id": 2, "feed_id": 1000 + row["feed_id"]}
        for row in daily_messages[::7]
    ]
    funds = [{"fund_id": 1}, {"fund_id": 2}]
    input_dir = tmp_path / "inbox"
    messages = sorted(
        daily_messages + weekly_messages, key=lambda row: row["price_date"]
    )
    write_rows(input_dir / f"{FUNDS}.parquet", FUNDS, funds)
    store = Store(spark, tmp_path / "store", input_dir)
    for file_name, batch in (("early", messages[:-10]), ("late", messages[-10:])):
        write_rows(input_dir / f"{PRICE_FEED}.parquet" / file_name, PRICE_FEED, batch)
        features_df = jobs.stream_features(spark, store)
    full_input_dir = write_tables(tmp_path / "whole", dim_fund=funds, nav_feed=messages)
    assert_same_rows(features_df, run_sql(full_input_dir, duckdb_sql.CURRENT_FEATURES))


def test_unanswered_escalations_are_written_while_query_is_running(
    spark, awkward, store
):
    with ThreadPoolExecutor() as pool:
        trigger = Pace(interval="1 second")
        future = pool.submit(jobs.stream_unanswered_escalations, spark, store, trigger)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            expected = run_sql(awkward, duckdb_sql.UNANSWERED_ESCALATIONS)
            assert_same_rows(store[UNANSWERED_ESCALATIONS], expected)
        finally:
            query.stop()
