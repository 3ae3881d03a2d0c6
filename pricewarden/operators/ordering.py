"""Row numbers, running totals and trailing windows over data too large to sort in one task.

Rows are range-partitioned and sorted across the cluster. Each partition is summarised in one row
per key, and only those summaries are accumulated sequentially.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add, mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    from_json,
    greatest,
    lit,
    monotonically_increasing_id,
    product,
    sequence,
    spark_partition_id,
)

from pricewarden.functions.numeric import null_to_zero
from pricewarden.operators.keyed import detached
from pricewarden.operators.sizing import task_rows
from pricewarden.sources.scratch import materialize

Order = Sequence[Column | str]
WindowColumns = Callable[[WindowSpec], dict[str, Column]]


class Accumulator(NamedTuple):
    """An aggregate whose partial results over consecutive range partitions can be combined."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    neutral: int | None


SUM = Accumulator(F.sum, add, 0)
PRODUCT = Accumulator(product, mul, 1)
MAXIMUM = Accumulator(F.max, greatest, None)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return the frame from the start of an ordered window partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return the frame of up to ``num_rows`` rows that ends at the current row."""
    return window.rowsBetween(1 - num_rows, Window.currentRow)


def with_global_row_number(
    df: DataFrame, order: Order, name: str, first: int = 1
) -> DataFrame:
    """Number all rows consecutively in the given order, starting at ``first``."""
    sorted_df = _sort_into_ranges(df, order)
    # There is only one summary per shuffle partition, so the offsets can be inlined as a literal.
    summaries = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.min("_row")).collect()
    )
    offsets = [0] * (summaries[-1]["_range"] + 1 if summaries else 0)
    for partition_id, row_count, first_row_id in summaries:
        offsets[partition_id] = first - first_row_id
        first += row_count
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_range")]
    return sorted_df.withColumn(name, col("_row") + offset).drop("_range", "_row")


@dataclass(frozen=True)
class RangePartitionedWindow:
    """Window operations by ``key`` and ``order`` that avoid a single window partition per key.

    ``hint`` is applied to the partition summaries before they are joined back.
    """

    key: str
    order: Order
    hint: Callable[[DataFrame], DataFrame] = detached

    def positions(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's zero-based position within its key."""
        sorted_df = _sort_into_ranges(df, [self.key, *self.order])
        range_key = [self.key, "_range"]
        summaries = sorted_df.groupBy(range_key).agg(
            count("*").alias("size"), F.min("_row").alias("first_row")
        )
        offset = null_to_zero(F.sum("size").over(self._earlier_ranges())) - col(
            "first_row"
        )
        return (
            sorted_df.join(
                self.hint(summaries.select(*range_key, offset.alias("_shift"))),
                range_key,
            )
            .withColumn(name, col("_row") + col("_shift"))
            .drop("_range", "_row", "_shift")
        )

    def running(self, df: DataFrame, name: str, accumulator: Accumulator) -> DataFrame:
        """Replace the column ``name`` with its cumulative aggregate within each key."""
        aggregate, combine, identity = accumulator
        sorted_df = _sort_into_ranges(df, [self.key, *self.order])
        range_key = [self.key, "_range"]
        summaries = sorted_df.groupBy(range_key).agg(aggregate(name).alias("total"))
        prefix_total = coalesce(
            aggregate("total").over(self._earlier_ranges()), lit(identity)
        )
        local_total = aggregate(name).over(
            cumulative_window(Window.partitionBy(*range_key).orderBy("_row"))
        )
        return (
            sorted_df.join(
                self.hint(summaries.select(*range_key, prefix_total.alias("_earlier"))),
                range_key,
            )
            .withColumn(name, combine(col("_earlier"), local_total))
            .drop("_range", "_row", "_earlier")
        )

    def trailing(
        self, df: DataFrame, lookback: int, columns: WindowColumns
    ) -> DataFrame:
        """Add window columns that look back at most ``lookback`` rows.

        Each key's rows are split into overlapping chunks, each prefixed with a copy of the last
        ``lookback`` rows of the previous chunk.
        """
        chunk_size = max(task_rows(df.sparkSession), lookback)
        primary_chunk = floor(col("_position") / chunk_size)
        last_chunk = floor((col("_position") + lookback) / chunk_size)
        return (
            self.positions(df, "_position")
            .withColumn("_chunk", explode(sequence(primary_chunk, last_chunk)))
            .withColumns(
                columns(Window.partitionBy(self.key, "_chunk").orderBy("_position"))
            )
            .where(col("_chunk") == primary_chunk)
            .drop("_position", "_chunk")
        )

    def _earlier_ranges(self) -> WindowSpec:
        window = Window.partitionBy(self.key).orderBy("_range")
        return window.rowsBetween(Window.unboundedPreceding, -1)


def _sort_into_ranges(df: DataFrame, order: Order) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep repeated reads consistent.
    id_columns = {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    return materialize(df.orderBy(*order).withColumns(id_columns))
