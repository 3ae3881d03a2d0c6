"""Partition prices and findings by month, or bucket prices by fund, and maintain that layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, pmod

from pricewarden.functions.dates import month_start
from pricewarden.operators.keyed import union_all
from pricewarden.plans.loading.prices import load_prices
from pricewarden.sources.files import FileSystem
from pricewarden.sources.schemas import FINDINGS, PRICES
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source, create_literal_df

_TABLES = (PRICES, FINDINGS)
_MONTH_KEY = ["table_name", "month_start"]


def organize_store(spark: SparkSession, source: Source) -> DataFrame:
    """Partition prices and findings by month, load the feed and compact partitions with new rows.

    Within a file, prices are sorted by fund and date, and findings with the highest-risk breaches
    first. Later writes preserve the layout, and ``store.between`` prunes partitions by month.
    Returns one row per table and month with its row count, fund count, number of added rows and
    whether its files changed.
    """
    store = Store.of(spark, source)
    for table in _TABLES:
        store.compact(table)
    files_before = _list_data_files(store)
    added_counts = _group_by_month(load_prices(spark, store), PRICES).agg(
        count("*").alias("added_rows")
    )
    store.compact(PRICES)

    change_rows = [
        (*partition, files != files_before.get(partition))
        for partition, files in _list_data_files(store).items()
    ]
    changes = create_literal_df(
        spark, change_rows, "table_name string, period string, files_changed boolean"
    )
    changes = changes.withColumn("month_start", col("period").try_cast("date"))
    agg_exprs = count("*").alias("row_count"), count_distinct("fund_id").alias("funds")
    return (
        union_all(
            _group_by_month(store[table], table).agg(*agg_exprs) for table in _TABLES
        )
        .join(added_counts, _MONTH_KEY, "left")
        .join(changes.drop("period"), _MONTH_KEY, "left")
        .fillna({"added_rows": 0})
    )


def cluster_prices(
    spark: SparkSession, source: Source, buckets: int | None = None
) -> DataFrame:
    """Bucket the price table by fund and sort each fund's prices by date.

    Feature and detection jobs can then read prices without a shuffle, with one task per bucket.
    ``buckets`` defaults to the session's number of shuffle partitions. Later writes preserve the
    bucketing, within each monthly partition if the store is partitioned. Returns the fund and price
    counts per bucket.
    """
    store = Store.of(spark, source)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store.cluster(PRICES, buckets)
    bucket_id = pmod(F.hash("fund_id"), lit(buckets)).alias("bucket")
    price_counts = store[PRICES].groupBy("fund_id").count()
    return price_counts.groupBy(bucket_id).agg(
        count("*").alias("funds"), F.sum("count").alias("prices")
    )


def _group_by_month(df: DataFrame, table: str):
    return df.groupBy(
        lit(table).alias("table_name"), month_start("price_date").alias("month_start")
    )


def _list_data_files(store: Store) -> dict[tuple[str, str], set[str]]:
    fs = FileSystem(store.spark, store.root)
    return {
        (table, period): set(fs.glob(f"{partition_dir}/*.parquet"))
        for table in _TABLES
        for period, partition_dir in store.periods(table).items()
    }
