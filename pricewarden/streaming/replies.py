"""Streaming jobs that process the LLM's replies."""

from operator import lt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_dt_interval

from pricewarden.functions.risk import needs_rationale
from pricewarden.operators.keyed import (
    first_per_key,
    composite_group_key,
    union_all,
    apply_updates,
)
from pricewarden.plans.rationales.replies import (
    REPLY_ORDER,
    has_usable_rationale,
    with_parsed_reply,
)
from pricewarden.plans.rationales.worklist import get_open_findings
from pricewarden.plans.rationales.writing import rationale_columns
from pricewarden.sources.lookups import read_covering_time_ranges, matching
from pricewarden.sources.schemas import (
    ACCEPTED_REPLIES,
    AWAITED_FINDINGS,
    FINDINGS,
    MODEL_REPLIES,
    OPEN_ESCALATIONS,
    REPLY_ARRIVALS,
    UNANSWERED_ESCALATIONS,
)
from pricewarden.sources.scratch import materialize
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source
from pricewarden.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    append_deduplicated,
    filter_new_or_superseding,
)

_ESCALATION_COLUMNS = ["anomaly_id", "risk_score", "created_at", "deadline"]
_ARRIVAL_COLUMNS = ["anomaly_id", *REPLY_ORDER]


def stream_rationales(
    spark: SparkSession, source: Source, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Update each worklist finding with its earliest usable reply, even if replies are out of order.

    The worklist is saved on the first run. Returns the findings answered so far.
    """
    store = Store.of(spark, source)
    if not store.exists(AWAITED_FINDINGS):
        store.replace(AWAITED_FINDINGS, get_open_findings(spark, store))

    def process_batch(batch_df: DataFrame) -> None:
        parsed_df = with_parsed_reply(
            batch_df.join(store[AWAITED_FINDINGS], "anomaly_id")
        )
        earliest_df = first_per_key(
            parsed_df,
            [composite_group_key("anomaly_id")],
            [has_usable_rationale().desc(), *REPLY_ORDER],
        )
        earliest_df = materialize(earliest_df.where(has_usable_rationale()))
        if store.exists(ACCEPTED_REPLIES):
            accepted_df = read_covering_time_ranges(
                store, ACCEPTED_REPLIES, earliest_df, "price_date"
            )
            earliest_df = materialize(
                filter_new_or_superseding(
                    earliest_df, accepted_df, ["anomaly_id"], REPLY_ORDER, lt
                )
            )
        findings_df = matching(
            read_covering_time_ranges(store, FINDINGS, earliest_df, "price_date"),
            earliest_df,
            ["anomaly_id"],
        )
        rationales_df = earliest_df.select("anomaly_id", *rationale_columns())
        # Upsert findings first: if the job stops between the writes, a replay still applies the batch.
        store.upsert(FINDINGS, apply_updates(findings_df, rationales_df, "anomaly_id"))
        store.upsert(ACCEPTED_REPLIES, earliest_df)

    pace.run(store, "rationales", pace.follow(store, MODEL_REPLIES), process_batch)
    store.create(ACCEPTED_REPLIES)
    answered_df = store[ACCEPTED_REPLIES].join(store[FINDINGS], "anomaly_id")
    return answered_df.select(
        "anomaly_id", "reply_id", "llm_rationale", "llm_confidence"
    )


def stream_unanswered_escalations(
    spark: SparkSession, source: Source, pace: Pace = AVAILABLE_NOW, hours: int = 24
) -> DataFrame:
    """Match the findings and replies streams to list escalations not answered by their deadline.

    The result is written to ``unanswered_escalations`` once both streams are fully processed, and
    after every batch of a long-running job. A reply counts regardless of processing time, so a
    finding may later be removed. State holds only open escalations, so answered ones add no cost.
    """
    store = Store.of(spark, source)
    store.create(OPEN_ESCALATIONS)
    escalations_df = (
        pace.follow(store, FINDINGS)
        .where(needs_rationale() & col("created_at").isNotNull())
        .withColumn("deadline", col("created_at") + make_dt_interval(hours=lit(hours)))
    )
    replies_df = pace.follow(store, MODEL_REPLIES).where(col("reply_text").isNotNull())

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        arrivals_df = batch_df.where(col("reply_id").isNotNull()).select(
            _ARRIVAL_COLUMNS
        )
        append_deduplicated(store, REPLY_ARRIVALS, arrivals_df)
        new_escalations_df = (
            batch_df.where(col("reply_id").isNull())
            .select(_ESCALATION_COLUMNS)
            .distinct()
        )
        new_escalations_df = _filter_unanswered(
            new_escalations_df,
            read_covering_time_ranges(
                store, REPLY_ARRIVALS, new_escalations_df, "created_at", "deadline"
            ),
        )
        still_open_df = _filter_unanswered(store[OPEN_ESCALATIONS], arrivals_df)
        store.replace(
            OPEN_ESCALATIONS, still_open_df.union(new_escalations_df).distinct()
        )
        if pace.interval:
            _refresh_unanswered_escalations(store)

    events_df = union_all(
        [
            escalations_df.select(_ESCALATION_COLUMNS),
            replies_df.select(_ARRIVAL_COLUMNS),
        ]
    )
    pace.run(store, UNANSWERED_ESCALATIONS, events_df, process_batch)
    return _refresh_unanswered_escalations(store)


def _refresh_unanswered_escalations(store: Store) -> DataFrame:
    return store.replace(
        UNANSWERED_ESCALATIONS, store[OPEN_ESCALATIONS].drop("created_at")
    )


def _filter_unanswered(escalations_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
    answered_keys_df = (
        arrivals_df.join(escalations_df, "anomaly_id")
        .where(col("received_at").between(col("created_at"), col("deadline")))
        .select(composite_group_key("anomaly_id"))
        .distinct()
    )
    return escalations_df.join(
        answered_keys_df.select("key.anomaly_id"), "anomaly_id", "left_anti"
    )
