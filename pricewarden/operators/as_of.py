"""An as-of join that aggregates a trailing window of history rows without a range join."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, last, lit, struct, when, xxhash64

from pricewarden.operators.groups import Groups
from pricewarden.operators.keyed import union_all
from pricewarden.operators.ordering import MAXIMUM, trailing_window, cumulative_window

SUMMARY_COLUMN = "summary"


def aggregate_trailing_as_of(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    window_size: int,
    agg_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add ``summary``, aggregating the key's last ``window_size`` history rows as of each row.

    The first ``order_by`` column is the time on both sides; the rest break ties in the history.
    Both sides are unioned and sorted, and each row is forward-filled with the trailing aggregate of
    the latest history row at or before its time, or null if there is none. No row pairs are
    generated, and small groups are shuffled only once.
    """
    time_col, *tiebreakers = order_by
    is_history = ~col("_asks")
    merged_order = [time_col, "_asks", *tiebreakers]
    query_df = df.where(col(key).isNotNull()).select(
        key, time_col, struct("*").alias("_asker"), lit(True).alias("_asks")
    )
    groups = Groups.split(
        union_all([history_df.withColumn("_asks", lit(False)), query_df]), key
    )

    def join_small_groups(timeline_df: DataFrame) -> DataFrame:
        history_window = trailing_window(
            Window.partitionBy(key, "_asks").orderBy(*order_by), window_size
        )
        fill_window = cumulative_window(Window.partitionBy(key).orderBy(*merged_order))
        aggregated_df = timeline_df.withColumn(
            SUMMARY_COLUMN, when(is_history, agg_fn(history_window))
        )
        return aggregated_df.withColumn(
            SUMMARY_COLUMN, last(SUMMARY_COLUMN, ignorenulls=True).over(fill_window)
        )

    def build_sortable_summary(window: WindowSpec) -> dict[str, Column]:
        return {
            SUMMARY_COLUMN: struct(
                *order_by,
                agg_fn(trailing_window(window, window_size)).alias(SUMMARY_COLUMN)
            )
        }

    def join_hot_groups(timeline_df: DataFrame) -> DataFrame:
        aggregated_df = groups.across_tasks(order_by).trailing(
            timeline_df.where(is_history), window_size - 1, build_sortable_summary
        )
        merged_df = union_all([aggregated_df, timeline_df.where(~is_history)])
        # Use a hash as a tiebreaker so many query rows with the same time can span several ranges.
        distributed_window = groups.across_tasks([*merged_order, xxhash64("_asker")])
        filled_df = distributed_window.running(merged_df, SUMMARY_COLUMN, MAXIMUM)
        return filled_df.withColumn(SUMMARY_COLUMN, col(SUMMARY_COLUMN)[SUMMARY_COLUMN])

    joined_df = (
        groups.spread()
        .map(join_small_groups, join_hot_groups)
        .rows()
        .where(~is_history)
    )
    return union_all(
        [joined_df.select("_asker.*", SUMMARY_COLUMN), df.where(col(key).isNull())]
    )
