"""Jobs that create, deduplicate and rescore anomaly findings."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from pricewarden.functions.numeric import finite_or_null, null_to_false
from pricewarden.functions.risk import (
    breach_magnitude,
    is_breach,
    is_escalated,
    risk_score,
)
from pricewarden.operators.defaults import with_defaults
from pricewarden.operators.features import filter_known_funds
from pricewarden.operators.keyed import join_aggregates
from pricewarden.operators.ordering import with_global_row_number
from pricewarden.plans.detection.scoring import score_prices
from pricewarden.session import run_concurrently
from pricewarden.sources.followers import Follower
from pricewarden.sources.lookups import matching
from pricewarden.sources.schemas import (
    DETECTION_REPORT,
    DROPPED_FINDINGS,
    FINDINGS,
    FLAGGED_PRICES,
    FUND_DAY_KEY,
    FUNDS,
    PRICES,
    TABLE_SPECS,
    conform_to_schema,
)
from pricewarden.sources.scratch import materialize
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source, read_table

log = logging.getLogger(__name__)

_INHERITED_PRICE_COLUMNS = ["price_date", "nav_value", "market_regime"]


def detect_anomalies(
    spark: SparkSession, source: Source, stored_features: bool = False
) -> DataFrame:
    """Score all prices and create a finding for each breach or statistical flag without one.

    If ``source`` is a store, findings are appended to the existing table; otherwise a new table is
    created. Per-fund and total counts are written to ``detection_report``. Returns every flagged
    price, new or not. These are persisted in ``flagged_prices``, so a run that fails after scoring
    can resume without refitting the models.
    """
    store = Store.of(spark, source)
    if store is not source:
        store.create(FINDINGS)
    detection_tracker = _create_change_tracker(store)
    tracker_name = "scoring_stored" if stored_features else "scoring"
    scoring_tracker = Follower(store, tracker_name, [FUNDS, PRICES, FLAGGED_PRICES])
    if detection_tracker.is_current or not scoring_tracker.is_current:
        store.replace(FLAGGED_PRICES, _compute_flagged_prices(store, stored_features))
        scoring_tracker.caught_up(FLAGGED_PRICES)
    flagged = store[FLAGGED_PRICES]
    _publish_results(store, flagged)
    detection_tracker.caught_up()
    return flagged.select(
        "nav_id",
        *FUND_DAY_KEY,
        "daily_return",
        "z_score",
        "isolation_score",
        "lof_score",
        "risk_score",
        "is_statistical_flag",
        "is_breach",
        "breach_magnitude",
    )


def detect_in_changed_funds(store: Store) -> None:
    """Run the ``detect_anomalies`` logic incrementally, using stored features.

    Only funds whose prices or master record were written since they were last scored are processed.
    """
    tracker = _create_change_tracker(store)
    if tracker.is_current:
        return
    fund_changes = tracker.changes(FUNDS)
    price_changes = tracker.changes(PRICES)
    if fund_changes is None or price_changes is None:
        _run_detection(store)
    else:
        changed_funds = materialize(
            fund_changes.select("fund_id")
            .union(price_changes.select("fund_id"))
            .distinct()
        )
        if fund_count := changed_funds.count():
            log.info("refitting %d funds", fund_count)
            _run_detection(store, among=changed_funds)
    tracker.caught_up()


def append_new_breaches(spark: SparkSession, source: Source) -> DataFrame:
    """Append an unscored finding for each breach without one, and return the new findings."""
    store = Store.of(spark, source)
    prices = store[PRICES].select(
        "nav_id", "fund_id", "daily_return", *_INHERITED_PRICE_COLUMNS
    )
    breaches = (
        filter_known_funds(prices, store[FUNDS], "breach_threshold")
        .where(is_breach())
        .withColumns({"is_breach": lit(True), "breach_magnitude": breach_magnitude()})
    )
    return _append_new_findings(store, breaches).select(
        "nav_id",
        "anomaly_id",
        *FUND_DAY_KEY,
        "daily_return",
        "breach_threshold",
        "breach_magnitude",
        "is_breach",
        "reviewed",
    )


def collapse_repeated_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate findings by price, preferring reviewed, then with a rationale, then oldest.

    Each removed id is mapped to its surviving id in ``dropped_findings``. Returns the surviving
    findings with the row count and maximum risk score of their group.
    """
    store = Store.of(spark, source)
    findings = store[FINDINGS]
    sort_key = struct(
        ~null_to_false("reviewed"), col("llm_rationale").isNull(), "anomaly_id"
    )
    fallback_key = when(col("nav_id").isNull(), col("anomaly_id"))
    groups = materialize(
        findings.groupBy("nav_id", fallback_key)
        .agg(
            min_by("anomaly_id", sort_key).alias("kept_id"),
            count("*").alias("copies"),
            F.max(finite_or_null("risk_score")).alias("max_risk_score"),
        )
        .select("kept_id", "nav_id", "copies", "max_risk_score")
    )
    duplicates = join_aggregates(findings, groups.where(col("copies") > 1), ["nav_id"])
    duplicates = duplicates.where(col("anomaly_id") != col("kept_id"))
    dropped = store.upsert(DROPPED_FINDINGS, duplicates.select("anomaly_id", "kept_id"))
    store.replace(FINDINGS, findings.join(dropped, "anomaly_id", "left_anti"))
    return groups.withColumnRenamed("kept_id", "anomaly_id")


def rescore_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute risk scores with the current weights and return old and new escalation status."""
    findings = read_table(spark, source, FINDINGS).withColumn(
        "new_risk_score", risk_score()
    )
    return findings.select(
        "anomaly_id",
        "new_risk_score",
        null_to_false(is_escalated()).alias("was_escalated"),
        null_to_false(is_escalated("new_risk_score")).alias("is_escalated"),
    )


def _create_change_tracker(store: Store) -> Follower:
    return Follower(store, "detection", [FUNDS, PRICES])


def _run_detection(store: Store, among: DataFrame | None = None) -> None:
    _publish_results(
        store,
        materialize(_compute_flagged_prices(store, stored_features=True, among=among)),
        among,
    )


def _compute_flagged_prices(
    store: Store, stored_features: bool, among: DataFrame | None = None
) -> DataFrame:
    prices = (
        store[PRICES] if among is None else matching(store[PRICES], among, ["fund_id"])
    )
    scored = score_prices(
        prices, store[FUNDS], _INHERITED_PRICE_COLUMNS, stored_features
    )
    flagged = scored.where(col("is_statistical_flag") | col("is_breach"))
    return conform_to_schema(
        with_defaults(flagged, FINDINGS), TABLE_SPECS[FLAGGED_PRICES].schema
    )


def _publish_results(
    store: Store, flagged: DataFrame, among: DataFrame | None = None
) -> None:
    writes = partial(_append_new_findings, store, flagged), partial(
        _write_detection_report, store, flagged, among
    )
    run_concurrently(store.spark, *writes)


def _write_detection_report(
    store: Store, flagged: DataFrame, among: DataFrame | None
) -> None:
    """Write per-fund and total flagged counts, preserving those of funds that were not rescored."""
    partial_counts = flagged.select("fund_id", lit(1).cast("long").alias("flagged"))
    if among is not None:
        previous_counts = store[DETECTION_REPORT].dropna(subset="fund_id")
        partial_counts = partial_counts.union(
            previous_counts.join(among, "fund_id", "left_anti")
        )
    counts = partial_counts.rollup("fund_id").agg(F.sum("flagged").alias("flagged"))
    total_row = (
        store.replace(DETECTION_REPORT, counts).where(col("fund_id").isNull()).first()
    )
    log.info("%d prices flagged", total_row.flagged if total_row else 0)


def _append_new_findings(store: Store, candidates: DataFrame) -> DataFrame:
    existing_nav_ids = store[FINDINGS].select("nav_id").dropna().distinct()
    new_findings = candidates.join(existing_nav_ids, "nav_id", "left_anti")
    # Never reuse the id of a dropped finding: replies and audit notes may still reference it.
    id_tables = (
        [FINDINGS, DROPPED_FINDINGS] if store.exists(DROPPED_FINDINGS) else [FINDINGS]
    )
    numbered = with_global_row_number(
        new_findings, ["nav_id"], "anomaly_id", max(map(store.next_id, id_tables))
    )
    return store.append(FINDINGS, with_defaults(numbered, FINDINGS))
