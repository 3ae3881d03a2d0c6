import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from pricewarden import Store, jobs
from pricewarden.plans.loading.duckdb_sql import APPENDED_PRICES
from pricewarden.sources.schemas import (
    DROPPED_FINDINGS,
    FINDINGS,
    PRICES,
)
from tests.one_fund import day
from tests.support import assert_same_rows, index_by_key, run_sql, read_table_rows

# A table with one key column and one value column.
TABLE = DROPPED_FINDINGS


def pairs(spark, values: dict):
    entries = ", ".join(f"({key}, {value})" for key, value in values.items())
    return spark.sql(f"VALUES {entries} AS pairs (anomaly_id, kept_id)")


def read_kept_ids(store: Store) -> dict:
    return {
        key: row["kept_id"]
        for key, row in index_by_key(store[TABLE], "anomaly_id").items()
    }


def list_data_files(store: Store, table: str) -> list[Path]:
    return list(Path(store.root, table).rglob("*.parquet"))


def test_last_write_wins_and_reads_are_snapshot_isolated(spark, store):
    store.upsert(TABLE, pairs(spark, {1: 10, 2: 20}))
    snapshot_df = store[TABLE]
    store.upsert(TABLE, pairs(spark, {2: 21, 3: 30}))
    store.append_new(TABLE, pairs(spark, {3: 99, 4: 40}))
    store.upsert(TABLE, pairs(spark, {2: 22, 4: 41}))
    store.update(TABLE, pairs(spark, {1: 11, 5: 99}))
    assert read_kept_ids(store) == {1: 11, 2: 22, 3: 30, 4: 41}
    assert dict(snapshot_df.collect()) == {1: 10, 2: 20}

    store.replace(TABLE, store[TABLE].where("anomaly_id = 1"))
    assert read_kept_ids(Store(spark, store.root, store.inputs)) == {1: 11}


def test_failed_write_leaves_table_unchanged(spark, store):
    store.replace(TABLE, pairs(spark, {1: 10}))
    failing_df = spark.range(4, numPartitions=4).select(
        col("id").alias("anomaly_id"),
        when(col("id") < 3, 0).otherwise(raise_error("lost")).alias("kept_id"),
    )
    with pytest.raises(PySparkException, match="lost"):
        store.replace(TABLE, failing_df, "never")
    assert (read_kept_ids(store), store.labels(TABLE)) == ({1: 10}, set())
    store.append(TABLE, pairs(spark, {2: 20}))
    assert read_kept_ids(store) == {1: 10, 2: 20}


def test_compaction_limits_directory_count_and_preserves_rows_and_labels(spark, store):
    store.compact_after = 3
    store.replace(TABLE, pairs(spark, {0: 0}), "first")
    for n in range(1, 12):
        store.upsert(TABLE, pairs(spark, {0: n, n: n}))
    assert read_kept_ids(store) == {n: n for n in range(12)} | {0: 11}
    assert store.labels(TABLE) == {"first"}
    assert len(list(Path(store.root, TABLE).iterdir())) <= 7


def test_unknown_table_raises_key_error(store):
    with pytest.raises(KeyError, match="no table nothing"):
        store["nothing"]


def test_organize_store_sorts_monthly_partitions_and_rewrites_only_loaded_months(
    spark, awkward, store
):
    report = index_by_key(
        jobs.organize_store(spark, store), "table_name", "month_start"
    )

    def count_by_month(table: str, rows: list[dict]) -> Counter:
        return Counter((table, row["price_date"].replace(day=1)) for row in rows)

    added_counts = count_by_month(PRICES, run_sql(awkward, APPENDED_PRICES))
    input_counts = [
        count_by_month(table, read_table_rows(awkward, table))
        for table in (PRICES, FINDINGS)
    ]
    assert {partition: row["row_count"] for partition, row in report.items()} == sum(
        input_counts, added_counts
    )
    for partition, row in report.items():
        assert (row["added_rows"], row["files_changed"]) == (
            added_counts[partition],
            added_counts[partition] > 0,
        )
    assert_same_rows(store[FINDINGS], read_table_rows(awkward, FINDINGS), tolerance=0)

    for file in Path(store.root).glob("*/*/period=*/*.parquet"):
        rows = pq.ParquetFile(file).read().to_pylist()
        sort_keys = [(row["fund_id"], row["price_date"]) for row in rows]
        if FINDINGS in file.parts:
            scored_rows = (
                r for r in rows if r["risk_score"] and not math.isnan(r["risk_score"])
            )
            sort_keys = [
                (not row["is_breach"], -row["risk_score"]) for row in scored_rows
            ]
        assert sort_keys == sorted(sort_keys)


def test_empty_tables_can_be_organized_and_published(spark, empty_tables, tmp_path):
    store = Store(spark, tmp_path, empty_tables)
    assert jobs.organize_store(spark, store).collect() == []
    assert {row[1:] for row in jobs.publish_dashboard(spark, store).collect()} == {
        (0, 0)
    }
