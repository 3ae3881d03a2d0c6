"""Helpers for running streams in micro-batches and merging each batch into a store table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from pricewarden.sources.lookups import read_covering_time_ranges, matching
from pricewarden.sources.schemas import TABLE_SPECS
from pricewarden.sources.scratch import materialize
from pricewarden.sources.store import Store
from pricewarden.sources.tables import read_stream


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    Without an ``interval``, the job processes all available data and returns; the next call on the
    same store resumes from the checkpoint. With one, such as "1 minute", it runs until stopped.
    """

    files_per_batch: int | None = 1000
    interval: str | None = None

    def follow(self, store: Store, table: str) -> DataFrame:
        """Read one of the store's input tables as a stream."""
        return read_stream(store.spark, store.inputs, table, self.files_per_batch)

    def run(
        self,
        store: Store,
        job: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], object],
    ) -> None:
        """Call ``process_batch`` on each micro-batch, checkpointing under the store's root."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: process_batch(batch_df)
            )
            .option("checkpointLocation", store.progress_folder(job))
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW = Pace()


def append_deduplicated(store: Store, table: str, df: DataFrame) -> None:
    """Append rows deduplicated by key. Duplicates share ``received_at``, which bounds the lookup."""
    key = TABLE_SPECS[table].key
    df = df.dropDuplicates(key)
    if store.exists(table):
        df = materialize(df)
        existing_df = matching(
            read_covering_time_ranges(store, table, df, "received_at"), df, key
        )
        df = df.join(existing_df, key, "left_anti")
    store.append(table, df.sortWithinPartitions("received_at"))


def filter_new_or_superseding(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    supersedes: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return incoming rows whose key is new or whose ``order_by`` values supersede the stored row's."""
    sort_key = struct(*order_by)
    existing_df = matching(stored_df, incoming_df, key).select(
        *key, sort_key.alias("held")
    )
    joined_df = incoming_df.join(existing_df, list(key), "left")
    return joined_df.where(
        col("held").isNull() | supersedes(sort_key, col("held"))
    ).drop("held")
