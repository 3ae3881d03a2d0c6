"""Per-key operations that stay distributed when the key distribution is skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

Columns = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, key: Columns, order: Columns, n: int, rank_column: str
) -> DataFrame:
    """Keep the first ``n`` rows per key and number them from 1 in ``rank_column``.

    Spark also applies the window group limit before the shuffle, so each map task shuffles only
    ``n`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= n)


def first_per_key(df: DataFrame, key: Columns, order: Columns) -> DataFrame:
    return top_n_per_key(df, key, order, 1, "_rank").drop("_rank")


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    return first_per_key(df, key, [desc(name) for name in order])


def join_aggregates(
    df: DataFrame, per_key: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join aggregates just computed by ``key`` back onto ``df``, where the key may be skewed."""
    return df.join(detached(per_key), list(key), how)


def detached(per_key: DataFrame) -> DataFrame:
    """Prevent the next join from reusing an aggregate's partitioning.

    Adaptive execution only splits a skewed key if both sides come from the join's own shuffle.
    """
    return per_key.hint("rebalance")


def composite_group_key(*columns: str) -> Column:
    """Pack the columns into a struct named ``key``, for grouping right after a join on one of them.

    Grouping by the plain columns would reuse the join's partitioning, and adaptive execution does
    not split a skewed key in a join whose partitioning is reused.
    """
    return struct(*columns).alias("key")


def apply_updates(df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Overwrite rows matching on ``key`` with the values in ``updates_df``, including nulls."""
    update_columns = [name for name in updates_df.columns if name != key]
    packed_df = updates_df.select(key, struct(*update_columns).alias("_change"))
    has_update = col("_change").isNotNull()
    values = {
        c: when(has_update, col("_change")[c]).otherwise(col(c)) for c in update_columns
    }
    return df.join(packed_df, key, "left").withColumns(values).drop("_change")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Combine several single-row DataFrames into one row without a cross join."""
    union_df = union_all(dfs)
    return union_df.select(*(F.max(name).alias(name) for name in union_df.columns))
