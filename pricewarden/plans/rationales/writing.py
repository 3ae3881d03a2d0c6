"""Merge model replies into the findings table."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from pricewarden.operators.groups import Groups
from pricewarden.operators.keyed import first_per_key, composite_group_key
from pricewarden.plans.rationales.prompts import get_queued_findings, write_prompts
from pricewarden.plans.rationales.replies import (
    OK,
    REPLY_ORDER,
    has_usable_rationale,
    with_parsed_reply,
)
from pricewarden.plans.rationales.worklist import get_open_findings
from pricewarden.sources.schemas import FINDINGS, MODEL_REPLIES, WAITING_FINDINGS
from pricewarden.sources.scratch import materialize
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source, create_literal_df

log = logging.getLogger(__name__)

# Maps the written prompts to rows with the ``model_replies`` schema; see ``TextModel.replies``.
ReplySource = Callable[[Store, DataFrame], DataFrame]

_OUTCOME_SCHEMA = "anomaly_id bigint, reply_id bigint, status string, llm_rationale string, llm_confidence string"


def recorded_replies(
    store: Store, prompts: DataFrame, below_id: int | None = None
) -> DataFrame:
    """Return the prompts' ``model_replies``, optionally only where ``anomaly_id < below_id``."""
    replies = store[MODEL_REPLIES]
    if below_id is not None:
        replies = replies.where(col("anomaly_id") < below_id)
    return replies.join(prompts.select("anomaly_id"), "anomaly_id", "left_semi")


def rationale_columns() -> list[Column]:
    """Return the parsed rationale and confidence, aliased to match the findings schema."""
    return [
        col("rationale").alias("llm_rationale"),
        col("confidence").alias("llm_confidence"),
    ]


def write_rationales(
    spark: SparkSession, source: Source, replies: ReplySource = recorded_replies
) -> DataFrame:
    """Write the worklist's prompts and store the rationale from each finding's first reply.

    Returns every worklist finding with its reply ``status`` and its stored rationale and
    confidence. A finding without a usable reply stays on the worklist for the next run.
    """
    store = Store.of(spark, source)
    queue = get_queued_findings(store)
    if queue.isEmpty():
        log.info("no finding awaits a rationale")
        return create_literal_df(spark, [], _OUTCOME_SCHEMA)

    outcome = store_first_replies(
        store, queue, replies(store, write_prompts(store, queue))
    )
    total, succeeded = outcome.select(count("*"), count_if(col("status") == OK)).first()
    log.info("rationales: %d succeeded, %d failed", succeeded, total - succeeded)
    return outcome


def store_first_replies(
    store: Store, findings: DataFrame, replies: DataFrame
) -> DataFrame:
    """Parse the first reply for each finding, store its rationale and return the outcome."""
    first_replies = first_per_key(
        replies, [composite_group_key("anomaly_id")], REPLY_ORDER
    )
    parsed = with_parsed_reply(
        findings.select(_pending_finding_columns()).join(
            first_replies, "anomaly_id", "left"
        )
    )
    outcome = parsed.select(
        "anomaly_id", "reply_id", "status", *rationale_columns(), "old_confidence"
    )
    return _write_rationales(store, outcome)


def retry_rationales(spark: SparkSession, source: Source) -> DataFrame:
    """Try each worklist finding's recorded replies in order until one yields a rationale.

    Repeated retries would stop at each finding's first usable reply, so one pass is equivalent.
    Returns the worklist with the number of ``attempts`` per finding. Findings that still have no
    rationale are written to ``waiting_findings``.
    """
    store = Store.of(spark, source)
    worklist = get_open_findings(spark, store).select(_pending_finding_columns())
    replies = Groups.split(
        recorded_replies(store, worklist), "anomaly_id", store[MODEL_REPLIES]
    )
    sort_key = struct(*REPLY_ORDER)
    first_usable = col("first_usable")
    accepted = when(has_usable_rationale(), struct("reply_id", *rationale_columns()))
    attempts = (
        replies.without_copies("reply_id")
        .map(with_parsed_reply)
        .with_totals(first_usable=F.min(when(has_usable_rationale(), sort_key)))
        .where(first_usable.isNull() | (sort_key <= first_usable))
        .rows()
        .groupBy("anomaly_id")
        .agg(count("*").alias("attempts"), F.max(accepted).alias("accepted"))
    )
    outcome = worklist.join(attempts, "anomaly_id", "left").fillna({"attempts": 0})
    outcome = outcome.select("anomaly_id", "attempts", "accepted.*", "old_confidence")
    outcome = _write_rationales(store, outcome)

    pending = outcome.where(col("reply_id").isNull()).select("anomaly_id", "attempts")
    log.info("%d findings still wait", store.replace(WAITING_FINDINGS, pending).count())
    return outcome


def _pending_finding_columns() -> list[Column]:
    return [col("anomaly_id"), col("llm_confidence").alias("old_confidence")]


def _write_rationales(store: Store, outcome: DataFrame) -> DataFrame:
    """Update the findings with the new rationales and return the outcome with the stored values."""
    has_rationale = col("llm_rationale").isNotNull()
    confidence = when(has_rationale, col("llm_confidence")).otherwise(
        col("old_confidence")
    )
    outcome = materialize(
        outcome.withColumn("llm_confidence", confidence).drop("old_confidence")
    )
    updates = outcome.where(has_rationale).select(
        "anomaly_id", "llm_rationale", "llm_confidence"
    )
    store.update(FINDINGS, updates)
    return outcome
