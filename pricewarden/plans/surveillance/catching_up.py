"""Incrementally update features and findings after other jobs change the stored prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricewarden.functions.numeric import finite_or_null
from pricewarden.operators.keyed import union_all
from pricewarden.plans.detection.findings import detect_in_changed_funds
from pricewarden.plans.drills.injection import inject_errors
from pricewarden.plans.features.trailing import update_features
from pricewarden.plans.loading.lifecycle import create_store
from pricewarden.plans.loading.prices import load_prices, merge_price_corrections
from pricewarden.sources.lookups import matching, without
from pricewarden.sources.schemas import (
    FEATURE_COLUMNS,
    FINDINGS,
    FUND_DAY_KEY,
    FUNDS,
    PRICES,
)
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source


def catch_up_store(spark: SparkSession, source: Source) -> DataFrame:
    """Update features and detect findings for all writes since the last run.

    The store tracks which writes the feature and detection steps have processed, so this job needs
    no input or change list. It rewrites only affected features and refits only changed funds, and
    is safe to rerun after an interruption. Returns the new findings.
    """
    store = Store.of(spark, source)
    update_features(store)
    first_new_id = store.next_id(FINDINGS)
    detect_in_changed_funds(store)
    return store[FINDINGS].where(col("anomaly_id") >= first_new_id)


def simulate_catch_up(spark: SparkSession, source: Source) -> DataFrame:
    """Show on a copy of the funds and prices that one catch-up handles four kinds of write.

    A load, a compaction by month, corrections and error injection run between two catch-ups.
    Returns every price with its features and, in ``found_in``, the catch-up that flagged it.
    """
    store = Store.scratch(spark, source)
    create_store(spark, store, tables=[FUNDS, PRICES])
    findings_by_run = [catch_up_store(spark, Store(spark, store.root, inputs={}))]
    load_prices(spark, store)
    for table in (PRICES, FINDINGS):
        store.compact(table)
    merge_price_corrections(spark, store)
    inject_errors(spark, store)
    findings_by_run.append(catch_up_store(spark, Store(spark, store.root, inputs={})))

    findings = union_all(
        df.select("nav_id", lit(n).alias("found_in"))
        for n, df in enumerate(findings_by_run, start=1)
    )
    value_columns = (
        finite_or_null(name).alias(name) for name in ("nav_value", "daily_return")
    )
    flagged = matching(store[PRICES], findings, ["nav_id"]).join(findings, "nav_id")
    prices = union_all([flagged, without(store[PRICES], findings, ["nav_id"])])
    return prices.select(
        "nav_id", *FUND_DAY_KEY, *value_columns, *FEATURE_COLUMNS, "found_in"
    )
