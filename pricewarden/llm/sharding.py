"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is
needed. Growing from n to m shards moves a fraction (m - n) / m of the rows, all to the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from pricewarden.llm.tables import write_table
from pricewarden.sources.tables import Folder

# The multiplier of the paper's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
# Approximate row count of each hash range within a shard. Slots are numbered range by range.
ROWS_PER_RANGE = 256


def jump_hash(hashed_key: Column, num_shards: int) -> Column:
    """Map a 64-bit hash to a shard from 0 to ``num_shards - 1``."""
    if not 0 < num_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit integer")

    @arrow_udf("int")
    def assign_shards(keys: pa.Array) -> pa.Array:
        state = keys.to_numpy().view(np.uint64)
        shard = np.zeros(len(state), np.int32)
        active_idx = np.arange(len(state))
        while len(active_idx):
            state = state * np.uint64(_LCG_MULTIPLIER) + np.uint64(1)
            next_shard = (shard[active_idx] + 1.0) * (2.0**31 / ((state >> 33) + 1))
            in_range = next_shard < num_shards
            active_idx = active_idx[in_range]
            state = state[in_range]
            shard[active_idx] = next_shard[in_range]
        return pa.array(shard)

    return assign_shards(hashed_key)


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return a key's shard. Keys are hashed as strings, so widening their type moves no rows."""
    return jump_hash(xxhash64(col(key).cast("string")), num_shards)


def with_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    id_column: str = "doc_id",
    stretch_rows: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based position within its shard.

    Slots are ordered by a hash of ``id_column``, giving each shard a deterministic pseudo-random
    order. To avoid sorting a whole shard or hot key in one task, the hash space is split into
    ranges (the ``stretch`` column), whose starting slots are derived from their row counts.

    Equal keys share a shard, and null counts as a single key. Rows with duplicate or null ids are
    all kept and get adjacent slots in arbitrary order. Empty input returns an empty DataFrame.
    """
    sort_hash = shiftrightunsigned(
        xxhash64(col(id_column).cast("string"), lit("slot")), 1
    )
    range_bits = (df.count() // (num_shards * stretch_rows)).bit_length()
    sharded_df = df.select(
        struct("*").alias("row"),
        shard_for_key(key, num_shards).alias("shard"),
        sort_hash.alias("place"),
    ).withColumn("stretch", shiftright("place", 63 - range_bits))
    range_window = Window.partitionBy("shard", "stretch").orderBy(
        "place", col("row")[id_column]
    )
    slot = col("first_slot") + row_number().over(range_window) - 1
    return (
        sharded_df.join(
            _compute_range_offsets(sharded_df, range_bits), ["shard", "stretch"]
        )
        .withColumn("slot", slot)
        .withColumn("row", col("row").withField("shard", col("shard")))
        .withColumn("row", col("row").withField("slot", col("slot")))
        .select("row.*")
    )


def write_shards(
    df: DataFrame, folder: Folder, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Shard the rows, write them to a new folder partitioned by ``shard``, and read them back."""
    return write_table(with_shards(df, num_shards, key), folder, partition_by=["shard"])


def get_moved_rows(
    sharded_df: DataFrame, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``num_shards``, with their ``new_shard``."""
    return sharded_df.withColumn("new_shard", shard_for_key(key, num_shards)).where(
        "new_shard != shard"
    )


def _compute_range_offsets(sharded_df: DataFrame, range_bits: int) -> DataFrame:
    """Compute each range's offset in its shard, with a two-level prefix sum for small windows."""
    range_counts = sharded_df.groupBy("shard", "stretch").count()
    range_counts = range_counts.withColumn(
        "block", shiftright("stretch", range_bits // 2)
    )
    block_counts = range_counts.groupBy("shard", "block").agg(
        F.sum("count").alias("count")
    )

    def count_preceding(order_by: str, *partition_by: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - col("count")

    block_offsets = block_counts.select(
        "shard", "block", count_preceding("block", "shard").alias("start")
    )
    first_slot = col("start") + count_preceding("stretch", "shard", "block")
    return range_counts.join(block_offsets, ["shard", "block"]).select(
        "shard", "stretch", first_slot.alias("first_slot")
    )
