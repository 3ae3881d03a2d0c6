from datetime import date

import pytest

from pricewarden import jobs
from pricewarden.plans.detection.duckdb_sql import APPENDED_BREACHES
from pricewarden.plans.duckdb_sql import IS_BREACH
from pricewarden.plans.reports import duckdb_sql
from tests.support import (
    assert_same_rows,
    index_by_key,
    group_by_key,
    run_sql,
    write_tables,
)

BREACHES_SQL = f"""
SELECT asset_class, date_trunc('month', price_date)::DATE AS month_start, fund_id
FROM fact_nav_pricing JOIN dim_fund USING (fund_id) WHERE {IS_BREACH} ORDER BY month_start
"""


@pytest.fixture
def many_funds(tmp_path):
    """Write tables with more distinct funds than a cardinality sketch can count exactly."""
    bond_fund = {"asset_class": "Bond", "breach_threshold": 0.005}
    funds = [bond_fund | {"fund_id": n} for n in range(60_000)]
    prices = [
        {
            "fund_id": n * 7 % 60_000,
            "price_date": date(2025, 1 + n % 7, 3),
            "daily_return": 0.01,
        }
        for n in range(90_000)
    ]
    return write_tables(tmp_path, dim_fund=funds, fact_nav_pricing=prices)


@pytest.mark.parametrize("tables", ["awkward", "sample_tables", "many_funds"])
def test_approx_breach_reach_is_close_to_exact_distinct_count(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    estimates = index_by_key(
        jobs.approx_breach_reach(spark, input_dir), "asset_class", "month_start"
    )
    for asset_class, history in group_by_key(
        run_sql(input_dir, BREACHES_SQL), "asset_class"
    ).items():
        cumulative_fund_ids = set()
        for month, breaches in group_by_key(history, "month_start").items():
            row = estimates.pop((asset_class, month))
            fund_ids = {b["fund_id"] for b in breaches}
            cumulative_fund_ids |= fund_ids
            assert row["breaches"] == len(breaches)
            assert row["funds_in_month"] == pytest.approx(
                len(fund_ids), rel=0.05, abs=2
            )
            assert row["funds_to_date"] == pytest.approx(
                len(cumulative_fund_ids), rel=0.05, abs=2
            )
    assert not estimates


@pytest.mark.parametrize(
    "job",
    [jobs.anomaly_dashboard, jobs.breach_summary, jobs.monthly_trend, jobs.nav_summary],
)
def test_dashboard_job_replaces_its_view(spark, empty_tables, awkward, job):
    job(spark, empty_tables)
    result_df = job(spark, awkward)
    assert_same_rows(spark.sql(f"SELECT * FROM v_{job.__name__}"), result_df)


def test_second_dashboard_version_includes_appended_breaches(spark, awkward):
    versions = index_by_key(
        jobs.simulate_dashboard_versions(spark, awkward), "edition", "page"
    )
    appended_count = len(run_sql(awkward, APPENDED_BREACHES))
    view_checks = {
        "v_anomaly_dashboard": (
            duckdb_sql.FINDING_DETAILS,
            "is_breach",
            appended_count,
        ),
        "v_breach_summary": (
            duckdb_sql.BREACHES_BY_FUND_TYPE,
            "breaches",
            appended_count,
        ),
        "v_monthly_trend": (duckdb_sql.FINDINGS_BY_MONTH, "findings", appended_count),
        "v_nav_summary": (duckdb_sql.PRICE_HISTORIES, "price_rows", 0),
    }
    for view, (query, column, delta) in view_checks.items():
        rows = run_sql(awkward, query)
        total = sum(row[column] or 0 for row in rows)
        assert versions[1, view]["row_count"] == len(rows)
        assert [versions[n, view]["control_total"] for n in (1, 2)] == [
            total,
            total + delta,
        ]
