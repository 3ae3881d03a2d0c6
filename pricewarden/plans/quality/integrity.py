"""Integrity checks for unique keys, required columns, length limits and foreign keys."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from pricewarden.functions.constraints import is_missing, is_too_long
from pricewarden.functions.numeric import null_to_zero
from pricewarden.operators.keyed import union_all
from pricewarden.sources.schemas import (
    COLUMN_CONSTRAINTS,
    FINDINGS,
    FUND_DAY_KEY,
    FUND_FEED,
    FUNDS,
    MODEL_REPLIES,
    PRICE_FEED,
    PRICES,
)
from pricewarden.sources.tables import Source, read_table

# Each table's primary key and natural key.
UNIQUE_KEYS = {
    FUNDS: [["fund_id"], ["fund_name"]],
    PRICES: [["nav_id"], FUND_DAY_KEY],
    FINDINGS: [["anomaly_id"], ["nav_id"]],
    PRICE_FEED: [["feed_id"], FUND_DAY_KEY],
    FUND_FEED: [["fund_name"]],
}


class ForeignKey(NamedTuple):
    table: str
    column: str
    target: str


FOREIGN_KEYS = [
    ForeignKey(PRICES, "fund_id", FUNDS),
    ForeignKey(FINDINGS, "fund_id", FUNDS),
    ForeignKey(PRICE_FEED, "fund_id", FUNDS),
    ForeignKey(FINDINGS, "nav_id", PRICES),
    ForeignKey(MODEL_REPLIES, "anomaly_id", FINDINGS),
]


def key_uniqueness_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report null-key rows, distinct values, duplicated values and maximum group size per key."""
    return union_all(
        _profile_key(read_table(spark, source, table), table, key_columns)
        for table, keys in UNIQUE_KEYS.items()
        for key_columns in keys
    )


def column_constraint_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the feed values that are missing or exceed the target length limit, per column."""
    reports = []
    for table, constraints in COLUMN_CONSTRAINTS.items():
        column_profiles = array(
            *(_profile_column(table, column) for column in constraints)
        )
        table_profile = read_table(spark, source, table).select(
            column_profiles.alias("lines")
        )
        reports.append(table_profile.select(inline("lines")))
    return union_all(reports)


def orphan_rows(spark: SparkSession, source: Source) -> DataFrame:
    """List the foreign key values missing from their parent table, with a row count for each."""
    return union_all(
        read_table(spark, source, table)
        .where(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("orphans"))
        .join(read_table(spark, source, parent_table), column, "left_anti")
        .select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("missing_id"),
            "orphans",
        )
        for table, column, parent_table in FOREIGN_KEYS
    )


def _profile_key(df: DataFrame, table: str, key_columns: list[str]) -> DataFrame:
    has_null = array_contains(array(*(isnull(column) for column in key_columns)), True)
    group_size = when(~has_null, col("count"))
    key_counts = df.groupBy(key_columns).count()
    return key_counts.select(
        lit(table).alias("table_name"),
        lit(",".join(key_columns)).alias("key_columns"),
        null_to_zero(F.sum(when(has_null, col("count")))).alias("null_key_rows"),
        count(group_size).alias("distinct_keys"),
        count_if(group_size > 1).alias("repeated_keys"),
        null_to_zero(F.max(group_size)).alias("largest_group"),
    )


def _profile_column(table: str, column: str) -> Column:
    missing_count = count_if(is_missing(table, column))
    too_long_count = count_if(is_too_long(table, column))
    violation_count = (
        too_long_count + missing_count
        if COLUMN_CONSTRAINTS[table][column].required
        else too_long_count
    )
    return struct(
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        count("*").alias("row_count"),
        missing_count.alias("missing"),
        too_long_count.alias("too_long"),
        (violation_count == 0).alias("passed"),
    )
