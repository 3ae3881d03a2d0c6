"""Skew-aware window functions and aggregates that avoid processing a hot key in a single task.

Nearly all funds have few rows, so one shuffle serves every window over them. A fund that is quoted
all day may account for a third of the table. ``Groups`` counts the rows per key first and uses
separate, equivalent plans for small and hot groups. Without a hot key, only the simple plan runs.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, col, row_number

from pricewarden.operators.keyed import detached
from pricewarden.operators.ordering import (
    SUM,
    Accumulator,
    RangePartitionedWindow,
    Order,
    WindowColumns,
    cumulative_window,
)
from pricewarden.operators.sizing import BROADCAST_ROWS, spread, task_rows
from pricewarden.sources.scratch import materialize

# Up to this many hot keys go into an IN filter, which is pushed down to the scan; more use a join.
MAX_COLLECTED_KEYS = 1_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Groups:
    """Rows split by ``key`` into small groups, which fit in one task, and hot groups.

    Null keys are treated as small. ``hot_keys`` is the number of hot groups, and ``size`` is the
    total row count, or 0 if all rows fit in one task.
    """

    key: str
    small: DataFrame
    hot: DataFrame | None = None
    hot_keys: int = 0
    size: int = 0

    @classmethod
    def split(
        cls,
        df: DataFrame,
        key: str,
        sized_by: DataFrame | None = None,
        limit: int | None = None,
    ) -> "Groups":
        """Separate the keys with more than ``limit`` rows (by default, the per-task row limit).

        ``sized_by`` is a cheaper table with a similar key distribution to count instead of ``df``.
        """
        limit = limit or task_rows(df.sparkSession)
        non_null_df = (df if sized_by is None else sized_by).where(col(key).isNotNull())
        hot_counts_df = non_null_df.rollup(key).count().where(col("count") > limit)
        # The rollup's grand total has a null key, which sorts first.
        counts_by_key = dict(hot_counts_df.orderBy(key).take(MAX_COLLECTED_KEYS + 2))
        size = counts_by_key.pop(None, 0)
        if not counts_by_key:
            return cls(key, df, size=size)
        if len(counts_by_key) <= MAX_COLLECTED_KEYS:
            is_hot = col(key).isNotNull() & col(key).isin(*counts_by_key)
            return cls(
                key, df.where(~is_hot), df.where(is_hot), len(counts_by_key), size
            )
        hot_keys_df = materialize(hot_counts_df.select(key))
        small_df, hot_df = (
            df.join(hot_keys_df, key, how) for how in ("left_anti", "left_semi")
        )
        return cls(key, small_df, hot_df, hot_keys_df.count(), size)

    def rows(self) -> DataFrame:
        """Union the small and hot groups into one DataFrame."""
        return self.small if self.hot is None else self.small.unionByName(self.hot)

    def map(
        self, transform: Transform, hot_transform: Transform | None = None
    ) -> "Groups":
        """Apply ``transform`` to all groups, using ``hot_transform`` for hot groups if given."""
        hot_df = None if self.hot is None else (hot_transform or transform)(self.hot)
        return replace(self, small=transform(self.small), hot=hot_df)

    def select(self, *columns: Column | str) -> "Groups":
        return self.map(lambda df: df.select(*columns))

    def where(self, condition: Column) -> "Groups":
        return self.map(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> "Groups":
        return self.map(lambda df: df.withColumns(columns))

    def drop(self, *names: str) -> "Groups":
        return self.map(lambda df: df.drop(*names))

    def spread(self) -> "Groups":
        """Repartition small groups by key so later joins, windows and models reuse the shuffle."""
        return replace(self, small=spread(self.small, [self.key], self.size))

    def without_copies(self, id_column: str) -> "Groups":
        """Deduplicate by id. Small groups reuse the shuffle that their windows already need."""
        return self.spread().map(
            lambda df: df.dropDuplicates([self.key, id_column]),
            lambda df: df.dropDuplicates([id_column]),
        )

    def hint(self, hot_key_df: DataFrame) -> DataFrame:
        """Add a join hint to a table of about one row per hot key: broadcast or rebalance."""
        can_broadcast = self.hot_keys <= BROADCAST_ROWS
        return broadcast(hot_key_df) if can_broadcast else detached(hot_key_df)

    def with_totals(self, **aggregates: Column) -> "Groups":
        """Add aggregates over the whole group to each of its rows."""
        window = Window.partitionBy(self.key)

        def aggregate_and_join(df: DataFrame) -> DataFrame:
            df = materialize(df)
            totals_df = df.groupBy(self.key).agg(
                *(agg.alias(name) for name, agg in aggregates.items())
            )
            return df.join(self.hint(totals_df), self.key)

        window_columns = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        return self.map(lambda df: df.withColumns(window_columns), aggregate_and_join)

    def with_position(self, order: Order, name: str) -> "Groups":
        """Add each row's zero-based position within its group."""
        position = row_number().over(self._series(order)).cast("long") - 1
        return self.map(
            lambda df: df.withColumn(name, position),
            lambda df: self.across_tasks(order).positions(df, name),
        )

    def with_running(
        self, order: Order, name: str, value: Column, accumulator: Accumulator = SUM
    ) -> "Groups":
        """Add the cumulative sum or product of a non-null value within each group."""
        cumulative = accumulator.aggregate(name).over(
            cumulative_window(self._series(order))
        )
        return self.with_columns(**{name: value}).map(
            lambda df: df.withColumn(name, cumulative),
            lambda df: self.across_tasks(order).running(df, name, accumulator),
        )

    def with_trailing(
        self, order: Order, lookback: int, columns: WindowColumns
    ) -> "Groups":
        """Add window columns that look back at most ``lookback`` rows."""
        return self.map(
            lambda df: df.withColumns(columns(self._series(order))),
            lambda df: self.across_tasks(order).trailing(df, lookback, columns),
        )

    def across_tasks(self, order: Order) -> RangePartitionedWindow:
        """Return a range-partitioned window for the hot groups, in the given order."""
        return RangePartitionedWindow(self.key, order, self.hint)

    def _series(self, order: Order) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(*order)
