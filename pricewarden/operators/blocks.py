"""A salted cogroup that handles arbitrarily skewed keys on the left side."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from pricewarden.operators.sizing import materialize_lookup_or_none, spread, task_rows


def cogroup_in_blocks(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    num_waves: int = 1,
) -> DataFrame:
    """Run ``func(block, right)`` on bounded blocks of each key's left rows and all its right rows.

    The caller must bound ``right_df`` per key. Keys missing from either side produce no output.
    ``left_df`` should be materialized. With a few large keys, raise ``num_waves`` so that they land
    in separate tasks.
    """
    max_block_rows = task_rows(left_df.sparkSession)
    row_count = left_df.count()
    key_counts = left_df.groupBy(*keys).count()
    hot_keys = materialize_lookup_or_none(
        key_counts.where(col("count") > max_block_rows).select(
            *keys, ceil(col("count") / max_block_rows).alias("_n")
        )
    )
    if hot_keys is not None:
        num_blocks = coalesce("_n", lit(1))
        block_id = pmod(xxhash64(id_column), num_blocks)
        all_block_ids = explode(sequence(lit(0), num_blocks - 1))
        left_df = (
            left_df.join(hot_keys, list(keys), "left")
            .withColumn("_block", block_id)
            .drop("_n")
        )
        right_df = (
            right_df.join(hot_keys, list(keys), "left")
            .withColumn("_block", all_block_ids)
            .drop("_n")
        )
        keys = [*keys, "_block"]

    def process_block(block: pa.Table, right_table: pa.Table) -> pa.Table:
        if block.num_rows == 0 or right_table.num_rows == 0:
            return pa.table({})
        return func(
            block.select([c for c in block.column_names if c != "_block"]), right_table
        )

    # Re-alias the columns to avoid ambiguity when both sides derive from the same DataFrame.
    right_df = right_df.toDF(*right_df.columns)
    left_df, right_df = (
        spread(df, list(keys), row_count, num_waves).groupBy(*keys)
        for df in (left_df, right_df)
    )
    return left_df.cogroup(right_df).applyInArrow(process_block, schema)
