"""Look up the stored rows affected by a set of changes, pruning unrelated partitions."""

import heapq
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, last_day, lit, unix_date, when

from pricewarden.functions.dates import month_start
from pricewarden.functions.numeric import to_column, null_to_zero
from pricewarden.operators.key_sets import bitmap_join_condition, build_key_bitmaps
from pricewarden.operators.ordering import cumulative_window
from pricewarden.operators.sizing import materialize_lookup_or_none
from pricewarden.sources.followers import Follower
from pricewarden.sources.schemas import FUND_MONTH_KEY, MONTHLY_COUNT_TABLES
from pricewarden.sources.scratch import materialize
from pricewarden.sources.store import Store

# Limits on the distinct days collected to the driver and on the gaps skipped between time ranges.
_MAX_COLLECTED_DAYS = 4000
_MAX_SKIPPED_GAPS = 32


def read_covering_time_ranges(
    store: Store,
    table: str,
    rows: DataFrame,
    start_col: Column | str,
    end_col: Column | str | None = None,
) -> DataFrame:
    """Read the stored rows covering each ``start_col`` to ``end_col`` interval in ``rows``.

    Intervals are aggregated by day and merged into a few ranges, so the scan skips the partitions
    and files in the largest gaps. The result may include rows from the smaller gaps. Falls back to
    a full table scan if there are too many distinct days to collect.
    """
    bound_exprs = F.min(start_col).cast("string"), F.max(
        start_col if end_col is None else end_col
    ).cast("string")
    daily_bounds = (
        rows.groupBy(unix_date(to_column(start_col).cast("date")).alias("day"))
        .agg(*bound_exprs)
        .dropna()
    )
    days = sorted(daily_bounds.limit(_MAX_COLLECTED_DAYS + 1).collect())
    if len(days) > _MAX_COLLECTED_DAYS:
        return store[table]
    split_indices = heapq.nlargest(
        _MAX_SKIPPED_GAPS,
        range(1, len(days)),
        key=lambda i: days[i].day - days[i - 1].day,
    )
    day_groups = (
        days[start:stop]
        for start, stop in pairwise([0, *sorted(split_indices), len(days)])
    )
    time_ranges = (
        (group[0][1], max(end for _, _, end in group)) for group in day_groups if group
    )
    return store.between(table, *time_ranges)


def matching(stored: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Semi-join ``stored`` to ``rows``. A small or dense key set avoids shuffling ``stored``."""
    return _join_on_keys(stored, rows, key, "left_semi")


def without(stored: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Anti-join ``stored`` to ``rows``, returning the complement of ``matching``."""
    return _join_on_keys(stored, rows, key, "left_anti")


def get_fund_months(prices: DataFrame) -> DataFrame:
    """Return the distinct fund-months in ``prices``, materialized."""
    return materialize(with_month(prices).select(FUND_MONTH_KEY).distinct())


def with_month(prices: DataFrame) -> DataFrame:
    return prices.withColumn("month", month_start("price_date"))


def read_fund_months(store: Store, table: str, fund_months: DataFrame) -> DataFrame:
    """Read a price table's rows for ``fund_months``, which should already be materialized."""
    stored = with_month(
        read_covering_time_ranges(store, table, fund_months, "month", last_day("month"))
    )
    return matching(stored, fund_months, FUND_MONTH_KEY).drop("month")


def read_neighboring_prices(
    store: Store, table: str, changed_df: DataFrame, num_rows: int
) -> DataFrame:
    """Read at least ``num_rows`` of the fund's prices before and after each changed fund-day.

    The store's monthly price counts identify the months that contain those rows, even for
    infrequently priced funds. A late correction only widens the scan for the affected fund.
    """
    changed_months = get_fund_months(changed_df).withColumn("changed", lit(True))
    monthly_counts = matching(
        _get_monthly_counts(store, table), changed_months, ["fund_id"]
    )
    months = monthly_counts.join(changed_months, FUND_MONTH_KEY, "full")
    price_count = null_to_zero("prices")
    for direction, sort_order in {
        "after": asc("month"),
        "before": desc("month"),
    }.items():
        window = cumulative_window(Window.partitionBy("fund_id").orderBy(sort_order))
        total_at_change = F.max(when(col("changed"), col("total"))).over(window)
        months = months.withColumn("total", F.sum(price_count).over(window))
        months = months.withColumn(
            direction, col("total") - price_count - total_at_change < num_rows
        )
    months_to_read = months.where("changed OR after OR before").select(FUND_MONTH_KEY)
    return read_fund_months(store, table, materialize(months_to_read))


def _join_on_keys(
    stored: DataFrame, rows: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    keys_df = rows.select(*key)
    if bigint_col := next(
        (name for name, dtype in keys_df.dtypes if dtype == "bigint"), None
    ):
        other_cols = [name for name in key if name != bigint_col]
        keys_df, condition = build_key_bitmaps(
            keys_df, bigint_col, other_cols
        ), bitmap_join_condition(bigint_col, other_cols)
    else:
        keys_df, condition = keys_df.distinct(), list(key)
    if (keys_df := materialize_lookup_or_none(keys_df)) is None:
        return stored.limit(0) if how == "left_semi" else stored
    return stored.join(keys_df, condition, how)


def _get_monthly_counts(store: Store, table: str) -> DataFrame:
    def count_by_fund_month(prices: DataFrame) -> DataFrame:
        return (
            with_month(prices).groupBy(FUND_MONTH_KEY).agg(count("*").alias("prices"))
        )

    counts_table = MONTHLY_COUNT_TABLES[table]
    follower = Follower(store, counts_table, [table])
    if not follower.is_current:
        if (changed_df := follower.changes(table)) is None:
            store.replace(counts_table, count_by_fund_month(store[table]))
        else:
            store.upsert(
                counts_table,
                count_by_fund_month(
                    read_fund_months(store, table, get_fund_months(changed_df))
                ),
            )
        follower.caught_up()
    return store[counts_table]
