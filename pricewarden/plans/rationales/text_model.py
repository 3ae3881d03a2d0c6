"""Rate-limited calls to a pluggable text model, with replies persisted to avoid paying twice."""

import logging
import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Protocol

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, xxhash64

from pricewarden.operators.keyed import last_per_key
from pricewarden.operators.ordering import with_global_row_number
from pricewarden.plans.rationales.prompts import get_queued_findings, write_prompts
from pricewarden.plans.rationales.replies import has_usable_rationale, with_parsed_reply
from pricewarden.plans.rationales.worklist import SECONDS_PER_REQUEST
from pricewarden.sources.schemas import REQUESTED_REPLIES, TABLE_SPECS
from pricewarden.sources.scratch import new_scratch_path, materialize
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source

log = logging.getLogger(__name__)

SYSTEM_PROMPT = """\
You document suspect fund prices for a compliance audit. Answer with one JSON object and nothing
else, not even markdown. It has four string fields:
- "observation": what happened, giving the date and the exact return in percent.
- "likely_cause": which of these fits best, and why: a fat-finger entry, a stale price, a wrong FX
  rate, a liquidity event or a mishandled corporate action.
- "recommended_action": what must be done, quoting the fund's materiality threshold in percent.
- "confidence": High, Medium or Low.
Each of the first three is a single sentence of fewer than 35 words."""

_REQUEST_KEY = ["anomaly_id", "prompt_hash"]


class Completion(Protocol):
    """A single text model call. It runs on the executors, so it must be picklable."""

    def __call__(
        self, *, instructions: str, prompt: str, temperature: float, max_tokens: int
    ) -> str: ...


@dataclass(frozen=True)
class TextModel:
    """A text model client with its rate limit, concurrency and retry settings.

    Across all tasks, requests start at least ``pause_seconds`` apart on average. ``lanes`` is the
    number of concurrent partitions; by default it is derived from that rate and the call latency,
    capped at one per core. Replies are persisted after each batch of ``calls_per_save`` calls per
    partition, so an interruption or a lost executor repeats at most that many. With
    ``repeat_calls`` disabled, a retried Spark task skips its calls and reports them as failed,
    which gives at-most-once delivery.
    """

    complete: Completion
    temperature: float = 0.1
    max_tokens: int = 200
    pause_seconds: float = SECONDS_PER_REQUEST
    error_pause_seconds: float = 10.0
    call_seconds: float = 20.0
    lanes: int | None = None
    calls_per_save: int = 200
    repeat_calls: bool = True

    def replies(self, store: Store, prompts: DataFrame) -> DataFrame:
        """Send prompts with no usable reply, in queue order; return the latest reply per prompt.

        Every call is appended to ``requested_replies``, with a null text if it failed. A stored
        reply is reused only if its prompt hash matches.
        """
        store.create(REQUESTED_REPLIES)
        prompts = prompts.withColumn("prompt_hash", xxhash64("prompt"))
        answered = with_parsed_reply(store[REQUESTED_REPLIES]).where(
            has_usable_rationale()
        )
        first_id = store.next_id(REQUESTED_REPLIES)
        pending = prompts.join(answered, _REQUEST_KEY, "left_anti")
        requests = with_global_row_number(
            pending, ["queue_position"], "reply_id", first_id
        )

        num_partitions = self.lanes or self._lanes_needed(
            store.spark.sparkContext.defaultParallelism
        )
        for batch in _iter_batches(
            requests, first_id, num_partitions * self.calls_per_save
        ):
            partition_id = ((col("reply_id") - first_id) % num_partitions).cast("int")
            partitioned = batch.repartitionById(
                num_partitions, partition_id
            ).sortWithinPartitions("reply_id")
            if not self.repeat_calls:
                # Cut the lineage: lost shuffle output would resubmit the stage and reset the
                # task attempt numbers.
                partitioned = materialize(partitioned)
            responses = partitioned.mapInPandas(
                self._lane(num_partitions), TABLE_SPECS[REQUESTED_REPLIES].schema
            )
            store.append(REQUESTED_REPLIES, responses)

        stored = store[REQUESTED_REPLIES].join(prompts, _REQUEST_KEY, "left_semi")
        latest = last_per_key(stored, ["anomaly_id"], ["reply_id"])
        return latest.select("reply_id", "anomaly_id", "reply_text", "received_at")

    def _lanes_needed(self, num_cores: int) -> int:
        if self.pause_seconds * num_cores <= self.call_seconds:
            return num_cores
        return max(1, math.ceil(self.call_seconds / self.pause_seconds))

    def _lane(
        self, num_partitions: int
    ) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        interval = self.pause_seconds
        error_pause = self.error_pause_seconds
        allow_retries = self.repeat_calls
        complete = partial(
            self.complete,
            instructions=SYSTEM_PROMPT,
            temperature=self.temperature,
            max_tokens=self.max_tokens,
        )

        def call_model(anomaly_id: int, prompt: str) -> str | None:
            try:
                return complete(prompt=prompt).encode(errors="replace").decode()
            except Exception as error:
                log.warning("the call for finding %d failed: %r", anomaly_id, error)
                return None

        def process_partition(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            # Stagger the partition start times so that their calls interleave.
            delay = interval * (TaskContext.get().partitionId() + 1)
            should_call = allow_retries or TaskContext.get().attemptNumber() == 0
            for batch in batches:
                replies = []
                for row in batch.itertuples():
                    time.sleep(delay if should_call else 0)
                    text = (
                        call_model(row.anomaly_id, row.prompt) if should_call else None
                    )
                    delay = max(
                        interval * num_partitions, error_pause if text is None else 0
                    )
                    now = datetime.now(UTC).replace(tzinfo=None)
                    replies.append(
                        (row.reply_id, row.anomaly_id, text, now, row.prompt_hash)
                    )
                yield pd.DataFrame(replies)

        return process_partition


def request_model_replies(
    spark: SparkSession, source: Source, model: TextModel
) -> DataFrame:
    """Send the prompt of every finding on the worklist to the model and store its raw replies."""
    store = Store.of(spark, source)
    return model.replies(store, write_prompts(store, get_queued_findings(store))).drop(
        "received_at"
    )


def _iter_batches(
    requests: DataFrame, first_id: int, batch_size: int
) -> Iterator[DataFrame]:
    """Yield the requests in batches of ``batch_size``.

    Multiple batches are staged as one Parquet partition each to avoid rescanning the input.
    """
    spark = requests.sparkSession
    num_batches = math.ceil(requests.count() / batch_size)
    if num_batches == 1:
        yield requests
    elif num_batches:
        path = new_scratch_path(spark, "calls")
        batch_col = floor((col("reply_id") - first_id) / batch_size)
        requests.withColumn("wave", batch_col).write.partitionBy("wave").parquet(path)
        for batch_id in range(num_batches):
            yield spark.read.schema(requests.schema).parquet(f"{path}/wave={batch_id}")
