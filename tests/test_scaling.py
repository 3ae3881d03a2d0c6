"""Tests for physical query plans: scans, shuffle counts and skew handling."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from pricewarden import jobs
from pricewarden.kernels.arrays import FeatureSpace
from pricewarden.operators import sizing
from pricewarden.operators.groups import Groups
from pricewarden.operators.isolation_forest import FOREST
from pricewarden.operators.messages import (
    get_rejected_messages,
    get_latest_valid_messages,
)
from pricewarden.operators.ordering import with_global_row_number
from pricewarden.operators.outliers import with_outlier_scores
from pricewarden.plans.detection.duckdb_sql import DEDUPLICATED_FINDINGS
from pricewarden.plans.detection.scoring import score_prices
from pricewarden.plans.feed.duckdb_sql import TAIL_MESSAGES
from pricewarden.sources.schemas import FUNDS, PRICE_FEED, PRICES
from pricewarden.sources.scratch import materialize
from pricewarden.sources.tables import read_tables
from tests.support import assert_same_rows, run_sql, settings, write_tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Spark's default skew handling, scaled down to tables of a few thousand rows.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Return multi-partition tables in which one (fund, date) key holds a third of the rows."""
    rows = [
        {
            "nav_id": n,
            "feed_id": n,
            "fund_id": n % 200 if n % 3 else 0,
            "price_date": date(2025, 1, 1) + timedelta(n // 200 if n % 3 else 0),
            "nav_value": 100.0 - n % 101.5,
            "daily_return": n * 1e-6,
            "received_at": datetime(2025, 1, 1),
        }
        for n in range(12_000)
    ]
    fund = {"asset_class": "Bond", "benchmark": "Index", "breach_threshold": 0.005}
    funds = [fund | {"fund_id": n} for n in range(190)]
    input_dir = tmp_path_factory.mktemp("skewed")
    write_tables(input_dir, dim_fund=funds, fact_nav_pricing=rows, nav_feed=rows)
    table_names = [FUNDS, PRICES, PRICE_FEED]
    tables = zip(
        table_names, read_tables(spark, str(input_dir), *table_names), strict=True
    )
    return {name: materialize(df.repartition(6)) for name, df in tables}


def quarantine(spark, tables):
    return get_rejected_messages(tables[PRICE_FEED], tables[FUNDS])


@pytest.mark.parametrize(
    "broadcast", [{}, NO_BROADCAST_CONF], ids=["small master", "large master"]
)
def test_features_and_all_detectors_share_one_shuffle_of_prices(
    spark, sample_tables, plan_of, broadcast
):
    with settings(spark, broadcast):
        plan = plan_of(score_prices(*read_tables(spark, sample_tables, PRICES, FUNDS)))
    assert plan.count("Exchange hashpartitioning") == (2 if broadcast else 1)
    assert plan.count("FlatMapGroupsInArrow") == 1
    assert plan.count("FileScan") == 2


def test_latest_messages_are_filtered_before_shuffle_and_remark_column_is_pruned(
    spark, sample_tables, plan_of
):
    latest_df = get_latest_valid_messages(
        *read_tables(spark, sample_tables, PRICE_FEED, FUNDS)
    )
    plan = plan_of(latest_df, "formatted")
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "GreaterThanOrEqual(nav_value,0.0)" in plan
    assert "remark" not in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.breach_check,
        jobs.peer_outliers,
        jobs.return_z_scores,
        jobs.threshold_audit,
        jobs.z_threshold_sweep,
        quarantine,
    ],
)
def test_skewed_join_key_is_split_when_broadcast_is_disabled(
    spark, skewed, plan_of, monkeypatch, job
):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 0)
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        result_df = job(spark, skewed)
        result_df.collect()
        assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize(
    "job",
    [
        jobs.feed_message_jumps,
        jobs.feed_tail_flags,
        jobs.finding_context,
        jobs.worklist_budget,
    ],
)
def test_order_dependent_jobs_avoid_single_partition_and_cross_joins(
    spark, awkward, hot_groups, plan_of, job
):
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian", plan_of(job(spark, awkward))
    )


def test_window_over_skewed_group_is_bounded_by_task_row_limit(spark, hot_groups):
    df = spark.range(1000).withColumn("key", lit(1))

    def count_window_rows(window):
        return {"seen": count("*").over(window.rowsBetween(-1000, 1000))}

    counts_df = (
        Groups.split(df, "key").with_trailing(["id"], 5, count_window_rows).rows()
    )
    assert counts_df.agg(count("*"), F.max("seen")).first() == (1000, 60 + 5)


def test_rows_are_numbered_across_partitions(spark, hot_groups):
    numbered_df = with_global_row_number(
        spark.range(5000), [desc("id")], "number", first=-10
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert {row.id + row.number for row in numbered_df.collect()} == {4989}


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.collapse_repeated_findings, DEDUPLICATED_FINDINGS),
        (jobs.feed_tail_flags, TAIL_MESSAGES),
    ],
    ids=["repeats", "tails"],
)
def test_results_do_not_depend_on_adaptive_execution(
    spark, awkward, hot_groups, job, statement
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_rows(job(spark, awkward), run_sql(awkward, statement))


def test_lookup_is_broadcast_only_within_row_limit(spark, plan_of, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 10)
    with settings(spark, NO_BROADCAST_CONF):
        small_plan, large_plan = (
            plan_of(
                spark.range(99).join(
                    sizing.materialize_lookup_or_none(spark.range(size)), "id"
                )
            )
            for size in (10, 11)
        )
    assert "Broadcast" in small_plan and "Broadcast" not in large_plan
    assert sizing.materialize_lookup_or_none(spark.range(0)) is None


def test_forest_for_large_fund_does_not_depend_on_partitioning(spark):
    feature_cols = [(xxhash64("id", lit(axis)) / 2.0**63).alias(axis) for axis in "xy"]
    points_df = spark.range(40_000, numPartitions=3).select(
        "id", lit(1).alias("fund"), *feature_cols
    )
    feature_space = FeatureSpace("id", ["x", "y"])
    results = []
    for row_limit in ("100000", "5000"):
        with settings(spark, {sizing.TASK_ROWS_SETTING: row_limit}):
            fund_groups = Groups.split(points_df, "fund")
            scores = with_outlier_scores(fund_groups, feature_space, [FOREST])
            scores = sorted(
                scores.select("id", "raw_score", FOREST.is_flagged()).collect()
            )
            results.append(
                (
                    scores,
                    FOREST.fit(fund_groups, feature_space)
                    .select("forest", "cutoff")
                    .collect(),
                )
            )
    assert results[0] == results[1]


def test_group_split_preserves_rows_with_null_keys(spark, hot_groups):
    df = spark.range(100).withColumn("key", when(col("id") >= 10, 1))
    assert Groups.split(df, "key").rows().count() == 100
