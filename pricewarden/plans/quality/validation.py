"""Health checks executed at the end of a surveillance run."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from pricewarden import policy
from pricewarden.functions.numeric import finite_or_null
from pricewarden.operators.features import (
    PRICE_ORDER,
    group_prices_by_fund,
    has_features,
)
from pricewarden.operators.keyed import combine_single_row_frames
from pricewarden.operators.ordering import trailing_window
from pricewarden.sources.schemas import FINDINGS, FUNDS, PRICES, VALIDATION_REPORT
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source

log = logging.getLogger(__name__)


def validation_report(
    spark: SparkSession,
    source: Source,
    expected_funds: int = 10,
    min_prices: int = 7000,
    min_features: int = 6000,
    min_injected: int = 1,
    min_findings: int = 1,
    min_breaches: int = 1,
    min_rationales: int = 1,
    max_negative_navs: int = 0,
    stored_features: bool = False,
) -> DataFrame:
    """Run eight checks on the core tables, add an overall verdict and write the report.

    Failed checks are reported and do not raise. With ``stored_features``, the feature check counts
    prices with persisted features; otherwise it counts prices with enough history to compute them.
    """
    store = Store.of(spark, source)
    funds, prices = store[FUNDS], store[PRICES]
    feature_rows = (
        prices.where(has_features())
        if stored_features
        else _filter_past_warm_up(prices, funds)
    )
    metrics = combine_single_row_frames(
        funds.select(count("*").alias("funds")),
        prices.select(
            count("*").alias("prices"),
            count_if(col("nav_value") < 0).alias("negative_navs"),
            count_if("is_injected_anomaly").alias("injected"),
        ),
        feature_rows.select(count("*").alias("features")),
        store[FINDINGS].select(
            count("*").alias("findings"),
            count_if("is_breach").alias("breaches"),
            count("llm_rationale").alias("rationales"),
        ),
    )
    checks = {
        "funds": col("funds") == expected_funds,
        "prices": col("prices") >= min_prices,
        "negative_navs": col("negative_navs") <= max_negative_navs,
        "injected": col("injected") >= min_injected,
        "features": col("features") >= min_features,
        "findings": col("findings") >= min_findings,
        "breaches": col("breaches") >= min_breaches,
        "rationales": col("rationales") >= min_rationales,
    }
    passed_count = sum(check.cast("long") for check in checks.values())
    results = [
        _build_check_result(name, col(name), check) for name, check in checks.items()
    ]
    results.append(
        _build_check_result("verdict", passed_count, passed_count == len(checks))
    )

    report = store.replace(VALIDATION_REPORT, metrics.select(inline(array(*results))))
    for row in report.collect():
        log.info(
            "%s %s: %d", "PASS" if row.passed else "FAIL", row.check_name, row.observed
        )
    return report


def _build_check_result(name: str, observed: Column, passed: Column) -> Column:
    check_name = lit(name).alias("check_name")
    return struct(check_name, observed.alias("observed"), passed.alias("passed"))


def _filter_past_warm_up(prices: DataFrame, funds: DataFrame) -> DataFrame:
    window_size = policy.VOLATILITY_WINDOW_ROWS

    def count_finite_returns(window: WindowSpec) -> dict[str, Column]:
        return {
            "usable": count(finite_or_null("daily_return")).over(
                trailing_window(window, window_size)
            )
        }

    prices_by_fund = group_prices_by_fund(
        prices.select("fund_id", *PRICE_ORDER, "daily_return"), funds
    )
    with_counts = prices_by_fund.with_trailing(
        PRICE_ORDER, window_size - 1, count_finite_returns
    )
    return with_counts.rows().where(col("usable") == window_size)
