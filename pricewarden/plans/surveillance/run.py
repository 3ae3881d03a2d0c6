"""Run the surveillance pipeline steps in order against one store, resuming after a failure."""

import logging
import re
import time
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from pricewarden.functions.numeric import finite_or_null
from pricewarden.plans.detection.findings import detect_anomalies
from pricewarden.plans.drills.injection import inject_errors
from pricewarden.plans.features.trailing import compute_features
from pricewarden.plans.loading.funds import load_funds
from pricewarden.plans.loading.lifecycle import create_store
from pricewarden.plans.loading.prices import load_prices
from pricewarden.plans.quality.validation import validation_report
from pricewarden.plans.rationales.writing import (
    ReplySource,
    recorded_replies,
    write_rationales,
)
from pricewarden.plans.reports.editions import publish_dashboard
from pricewarden.sources.schemas import (
    FINDINGS,
    FINDINGS_AT_START,
    FINISHED_STEPS,
    FUNDS,
    PRICES,
)
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source

log = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """Raised when a pipeline step fails. Restarting the run resumes from that step."""

    def __init__(self, step: str):
        super().__init__(f"step {step} failed")
        self.step = step


def surveillance_run(
    spark: SparkSession,
    source: Source,
    run_id: str = "initial",
    with_error_injection: bool = True,
    reply_source: ReplySource | None = None,
    expected_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Run the full surveillance pipeline and return per-fund counts.

    The pipeline loads the inputs, injects errors, computes features, detects anomalies, writes
    rationales, validates the results and publishes the dashboard.

    Completed steps are recorded in the store under ``run_id``. Reusing an id resumes an interrupted
    run; a new id, such as the current date, starts a new run. ``expected_counts`` is passed to
    ``validation_report``, whose failed checks do not fail the run.

    If ``reply_source`` is omitted, recorded replies are used, but only for findings that existed
    when the run started. Findings created by this run have not been sent to the model yet, even if
    a recorded reply happens to have a matching id.
    """
    if not re.fullmatch(r"[\w-]+", run_id):
        raise ValueError(
            f"a run id has only letters, digits, '_' and '-', unlike {run_id!r}"
        )
    store = Store.of(spark, source)

    def initialize_run(spark: SparkSession, store: Store) -> None:
        create_store(spark, store, skip_dropped=True)
        _get_first_new_finding_id(store, run_id)

    def write_run_rationales(spark: SparkSession, store: Store) -> None:
        default_source = partial(
            recorded_replies, below_id=_get_first_new_finding_id(store, run_id)
        )
        write_rationales(spark, store, reply_source or default_source)

    steps = {
        "create_store": initialize_run,
        "load_funds": load_funds,
        "load_prices": load_prices,
        "inject_errors": inject_errors,
        "compute_features": compute_features,
        "detect_anomalies": partial(detect_anomalies, stored_features=True),
        "write_rationales": write_run_rationales,
        "validation_report": partial(
            validation_report, stored_features=True, **(expected_counts or {})
        ),
        "publish_dashboard": publish_dashboard,
    }
    if not with_error_injection:
        del steps["inject_errors"]

    finished_labels = store.labels(FINISHED_STEPS)
    for name, step in steps.items():
        label = f"{run_id}.{name}"
        if label in finished_labels:
            log.info("%s: finished earlier, skipped", name)
            continue
        log.info("%s: started", name)
        start_time = time.monotonic()
        try:
            step(spark, store)
            store.mark(FINISHED_STEPS, label)
        except Exception as error:
            log.error("%s: failed: %s", name, error)
            raise StepFailed(name) from error
        log.info("%s: finished in %.1f s", name, time.monotonic() - start_time)
    return compute_fund_totals(store).drop("nav_sum")


def compute_fund_totals(store: Store) -> DataFrame:
    """Return price and finding totals for each fund in the fund master."""
    prices_by_fund = store[PRICES].groupBy("fund_id")
    findings_by_fund = store[FINDINGS].groupBy("fund_id")
    price_totals = prices_by_fund.agg(
        count("*").alias("price_rows"),
        F.sum(finite_or_null("nav_value")).alias("nav_sum"),
        count_if("is_injected_anomaly").alias("injected_rows"),
        count("rolling_volatility").alias("feature_rows"),
    )
    finding_totals = findings_by_fund.agg(
        count_if("is_breach").alias("breach_findings"),
        count("llm_rationale").alias("rationales"),
        count("*").alias("findings"),
    )
    funds = store[FUNDS].select("fund_id")
    totals = funds.join(price_totals, "fund_id", "left").join(
        finding_totals, "fund_id", "left"
    )
    return totals.fillna(0, [name for name in totals.columns if name != "nav_sum"])


def _get_first_new_finding_id(store: Store, run_id: str) -> int:
    """Return the lowest finding id the run can assign, saved on first use to survive restarts."""
    first_id_by_run = dict(
        label.split(".") for label in store.labels(FINDINGS_AT_START)
    )
    if run_id not in first_id_by_run:
        first_id_by_run[run_id] = store.next_id(FINDINGS)
        store.mark(FINDINGS_AT_START, f"{run_id}.{first_id_by_run[run_id]}")
    return int(first_id_by_run[run_id])
