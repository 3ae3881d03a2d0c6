"""Tests on small tables with hand-computed results, independent of each job's reference SQL."""

import math
from datetime import date, datetime

import pytest

from pricewarden import jobs
from tests.one_fund import day
from tests.support import assert_same_rows, write_tables

NAN = math.nan


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def assert_result_equals(result_df, *expected_rows: tuple) -> None:
    assert_same_rows(result_df, table(" ".join(result_df.columns), *expected_rows))


def make_timestamp(day_offset: int, hour: int) -> datetime:
    return datetime(2024, 1, 1 + day_offset, hour)


@pytest.fixture(scope="module")
def week(tmp_path_factory) -> str:
    """Write about a week of sample data.

    Day 0 is a Monday. Fund 2 has no prices, and fund 9 is missing from dim_fund.
    """
    return write_tables(
        tmp_path_factory.mktemp("week"),
        dim_fund=table(
            "fund_id fund_name fund_type asset_class breach_threshold initial_nav",
            (1, "A", " bond ", "Bond", 0.1, 100.0),
            (2, "A", "Equity", "Equity", 0.01, 10.0),
        ),
        fact_nav_pricing=table(
            "nav_id fund_id price_date nav_value daily_return total_net_assets shares_outstanding",
            (1, 1, day(0), 110.0, 0.1, 220.0, 2.0),
            (2, 1, day(1), 55.0, -0.5, 110.0, 2.0),
            (3, 1, day(3), 82.5, 0.5, 110.0, 2.0),
            (4, 1, day(5), 80.0, NAN, 1.0, 0.0),
            (5, 1, day(8), 160.0, 0.2, None, None),
            (6, 9, day(0), 1.0, 0.9, None, None),
        ),
        fact_anomalies=table(
            "anomaly_id nav_id fund_id price_date risk_score is_breach breach_magnitude "
            "is_statistical_flag llm_rationale reviewed",
            (1, 2, 1, day(1), 60.0, True, 0.4, True, None, None),
            (2, 2, 1, day(1), 90.0, True, 0.2, None, "", False),
            (3, 77, 1, day(40), NAN, True, NAN, False, None, False),
            (4, None, 1, day(2), 30.0, False, 0.0, True, "Seen.", True),
            (5, 6, 9, day(0), 20.0, True, 0.8, False, None, None),
        ),
        nav_feed=table(
            "feed_id fund_id price_date nav_value sender received_at",
            (1, 1, day(0), 90.0, " Acme", make_timestamp(1, 23)),
            (1, 1, day(0), 90.0, " Acme", make_timestamp(1, 23)),
            (3, 1, day(0), 50.0, "ACME ", make_timestamp(2, 0)),
            (2, 1, day(0), 70.0, "acme", make_timestamp(2, 0)),
            (4, 1, day(0), -1.0, "acme", make_timestamp(9, 0)),
            (5, 1, day(1), 56.0, "  ", make_timestamp(1, 0)),
            (6, 8, None, NAN, None, make_timestamp(1, 0)),
        ),
        fund_feed=table(
            "record_id fund_name", (1, "é" * 100), (2, "é" * 101), (3, None)
        ),
        model_replies=table("reply_id anomaly_id", (1, 1), (2, 50), (2, 50)),
    )


@pytest.fixture(scope="module")
def outliers(tmp_path_factory) -> str:
    """Write 16 zero returns and two outliers, 0.017 and 1.719.

    Only the smaller outlier is labeled as an injected anomaly.
    """
    returns = [0.0] * 16 + [0.017, 1.719]
    prices = [
        (
            n,
            1,
            day(n),
            1.0 if n < 5 else 2.0 if n < 9 else float(n),
            daily_return,
            n == 16,
            anomaly_type,
        )
        for n, (daily_return, anomaly_type) in enumerate(
            zip(returns, ["stale_price"] * 2 + [None] * 16, strict=True)
        )
    ]
    return write_tables(
        tmp_path_factory.mktemp("outliers"),
        dim_fund=table("fund_id asset_class breach_threshold", (1, "Bond", 0.01)),
        fact_nav_pricing=table(
            "nav_id fund_id price_date nav_value daily_return is_injected_anomaly anomaly_type",
            *prices,
        ),
    )


@pytest.fixture(scope="module")
def peers(tmp_path_factory) -> str:
    """Write three peer funds returning 1%, 2% and 3% on day 0, plus two more days for fund 1."""
    return write_tables(
        tmp_path_factory.mktemp("peers"),
        dim_fund=table(
            "fund_id asset_class benchmark breach_threshold",
            *((n, "Equity", "Index", 0.02) for n in (1, 2, 3)),
        ),
        fact_nav_pricing=table(
            "nav_id fund_id price_date daily_return benchmark_return market_regime",
            *((n, n, day(0), n / 100, -n / 50, "bear") for n in (1, 2, 3)),
            (4, 1, day(1), 0.03, None, None),
            (5, 1, day(2), math.inf, None, None),
        ),
    )


def test_breach_check_and_episodes(spark, week):
    assert_result_equals(
        jobs.breach_check(spark, week).select(
            "nav_id", "is_breach", "breach_magnitude"
        ),
        *[
            (1, False, 0.0),
            (2, True, 0.4),
            (3, True, 0.4),
            (4, False, None),
            (5, True, 0.1),
        ],
    )
    assert_result_equals(
        jobs.breach_episodes(spark, week),
        (1, day(1), day(3), 2, -0.5, day(1)),
        (1, day(8), day(8), 1, 0.2, day(8)),
    )


def test_historical_and_peer_z_scores(spark, peers):
    assert_result_equals(
        jobs.return_z_scores(spark, peers).select("nav_id", "z_score"),
        *[(1, -(0.5**0.5)), (2, None), (3, None), (4, 0.5**0.5), (5, None)],
    )
    assert_result_equals(
        jobs.peer_outliers(spark, peers).select(
            "nav_id", "peer_count", "peer_mean", "peer_z"
        ),
        *[(1, 3, 0.02, -1.0), (2, 3, 0.02, 0.0), (3, 3, 0.02, 1.0), (4, 1, 0.03, None)],
    )


def test_sigma_clipping_detects_masked_outlier_in_second_round(spark, outliers):
    clipped_df = jobs.clipped_z_outliers(spark, outliers)
    assert_result_equals(clipped_df.select("nav_id", "round_no"), (17, 1), (16, 2))
    # If all but one of n values are equal, the outlier's z-score is (n - 1) / sqrt(n).
    assert_result_equals(
        clipped_df.where("nav_id = 16").select("z_score"), (16 / 17**0.5,)
    )


def test_stale_price_run_requires_five_equal_prices(spark, outliers):
    assert_result_equals(
        jobs.stale_price_runs(spark, outliers), (1, day(0), day(4), 5, 1.0, 2)
    )


def test_z_threshold_sweep_and_ranking_quality(spark, outliers):
    # The largest return has a z-score just over 4; the injected anomaly outranks 16 of 17 others.
    false_positive_rows = [
        ("Bond", threshold, 1, 0, 0.0, 0.0) for threshold in (2.0, 2.5, 3.0, 3.5, 4.0)
    ]
    assert_result_equals(
        jobs.z_threshold_sweep(spark, outliers),
        *false_positive_rows,
        ("Bond", 5.0, 0, 0, None, 0.0),
    )
    assert_result_equals(
        jobs.score_ranking_quality(spark, outliers), ("Bond", 1, 17, 16 / 17)
    )


def test_regime_calibration_reports_realised_and_assumed_statistics(spark, peers):
    assert_result_equals(
        jobs.regime_calibration(spark, peers),
        ("Equity", "bear", 3, 5.04, 0.01 * 252**0.5, -1.0, 1 / 3, -0.105, 0.27),
        ("Equity", "unknown", 1, 7.56, None, None, 1.0, None, None),
    )


def test_weekday_panel_forward_fills_prices_including_from_weekends(spark, week):
    source_days = {0: 0, 1: 1, 2: 1, 3: 3, 4: 3, 7: 5, 8: 8}
    nav_by_day = {0: 110.0, 1: 55.0, 3: 82.5, 5: 80.0, 8: 160.0}
    expected = [
        (1, day(n), day(source_day), nav_by_day[source_day], n != source_day)
        for n, source_day in source_days.items()
    ]
    assert_result_equals(jobs.weekday_panel(spark, week), *expected)


def test_rebuild_nav_path_compounds_returns(spark, week):
    assert_result_equals(
        jobs.rebuild_nav_path(spark, week).select(
            "nav_id", "rebuilt_nav", "rebuilt_assets"
        ),
        *[
            (1, 110.0, 220.0),
            (2, 55.0, 110.0),
            (3, 82.5, 165.0),
            (4, 82.5, 0.0),
            (5, 99.0, None),
        ],
    )


def test_feed_intake_report_and_material_restatements(spark, week):
    january = date(2024, 1, 1)
    assert_result_equals(
        jobs.feed_intake_report(spark, week),
        ("acme", january, 4, 1, 3, 9),
        ("unknown", january, 2, 0, 0, 0),
    )
    assert_result_equals(
        jobs.material_restatements(spark, week), (1, day(0), 4, 110.0, 50.0, 1.2)
    )


def test_key_uniqueness_column_constraints_and_referential_integrity(spark, week):
    assert_result_equals(
        jobs.key_uniqueness_report(spark, week),
        ("dim_fund", "fund_id", 0, 2, 0, 1),
        ("dim_fund", "fund_name", 0, 1, 1, 2),
        ("fact_nav_pricing", "nav_id", 0, 6, 0, 1),
        ("fact_nav_pricing", "fund_id,price_date", 0, 6, 0, 1),
        ("fact_anomalies", "anomaly_id", 0, 5, 0, 1),
        ("fact_anomalies", "nav_id", 1, 3, 1, 2),
        ("nav_feed", "feed_id", 0, 6, 1, 2),
        ("nav_feed", "fund_id,price_date", 1, 2, 1, 5),
        ("fund_feed", "fund_name", 1, 2, 0, 1),
    )
    column_filter = "column_name IN ('fund_name', 'benchmark', 'fund_id', 'nav_value')"
    assert_result_equals(
        jobs.column_constraint_report(spark, week).where(column_filter),
        ("fund_feed", "fund_name", 3, 1, 1, False),
        ("fund_feed", "benchmark", 3, 3, 0, True),
        ("nav_feed", "fund_id", 7, 0, 0, True),
        ("nav_feed", "nav_value", 7, 1, 0, False),
    )
    assert_result_equals(
        jobs.orphan_rows(spark, week),
        ("fact_nav_pricing", "fund_id", 9, 1),
        ("fact_anomalies", "fund_id", 9, 1),
        ("fact_anomalies", "nav_id", 77, 1),
        ("nav_feed", "fund_id", 8, 1),
        ("model_replies", "anomaly_id", 50, 2),
    )


def test_price_reconciliation_and_threshold_audit(spark, week):
    assert_result_equals(
        jobs.price_reconciliation(spark, week),
        (3, 1, day(3), 0.5, 0.0, True, False),
        (5, 1, day(8), None, 0.8, False, True),
    )
    assert_result_equals(
        jobs.threshold_audit(spark, week),
        (1, 0.005, False, 3, 4),
        (2, 0.01, True, 0, 0),
    )


def test_dashboard_reports(spark, week):
    assert_result_equals(
        jobs.anomaly_dashboard(spark, week).select("anomaly_id", "handling"),
        *[(1, "waiting"), (2, "explained"), (3, "monitored"), (4, "reviewed")],
    )
    assert_result_equals(
        jobs.breach_summary(spark, week), (" bond ", 3, 1, 0.3, 0.4, 2)
    )
    assert_result_equals(
        jobs.monthly_trend(spark, week),
        (date(2024, 1, 1), 4, 3, 2, 50.0),
        (date(2024, 2, 1), 1, 1, 0, None),
    )
    assert_result_equals(
        jobs.nav_summary(spark, week),
        (1, "A", 5, day(0), day(8), 110.0, 160.0, 55.0, 160.0, 5 / 11),
        (2, "A", 0, *[None] * 7),
    )
