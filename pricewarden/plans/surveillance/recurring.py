"""Daily jobs: ingest a price delivery, and generate audit rationales from prices."""

from pyspark.sql import DataFrame, SparkSession

from pricewarden.plans.detection.findings import detect_anomalies
from pricewarden.plans.features.trailing import compute_features, merge_delivery
from pricewarden.plans.loading.lifecycle import create_store
from pricewarden.plans.quality.validation import validation_report
from pricewarden.plans.rationales.text_model import TextModel
from pricewarden.plans.rationales.writing import write_rationales
from pricewarden.plans.surveillance.catching_up import catch_up_store
from pricewarden.sources.schemas import CORE_TABLES, FINDINGS, FUND_DAY_KEY, FUNDS
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source


def surveillance_update(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the ``nav_feed`` delivery into the store and return the new findings.

    Only corrections, new dates and the features they affect are written. The changed funds are
    then rescored, and a finding is created for each flagged price that lacks one. An existing
    store needs only the delivery as input, even if other jobs have written to it since the last
    run. The job is idempotent, so an interrupted run can be rerun.
    """
    store = Store.of(spark, source)
    if not all(map(store.exists, CORE_TABLES)):
        create_store(spark, store, skip_dropped=True)
    merge_delivery(store)
    return catch_up_store(spark, store)


def explain_new_findings(
    spark: SparkSession, source: Source, model: TextModel
) -> DataFrame:
    """Detect anomalies, generate rationales for escalated findings with ``model``, and validate.

    Requires funds and prices, but no findings. A failed call leaves its finding pending, and a
    rerun retries only those findings. Returns the stored breaches with their rationales.
    """
    store = Store.of(spark, source)
    if not store.exists(FUNDS):
        store.replace(FUNDS, store[FUNDS])
    store.create(FINDINGS)
    compute_features(spark, store)
    detect_anomalies(spark, store, stored_features=True)
    write_rationales(spark, store, model.replies)
    validation_report(spark, store, stored_features=True)
    breaches = store[FINDINGS].where("is_breach")
    score_columns = ["daily_return", "z_score", "breach_magnitude", "risk_score"]
    return breaches.select(
        "nav_id", *FUND_DAY_KEY, *score_columns, "llm_rationale", "llm_confidence"
    )
