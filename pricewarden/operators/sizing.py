"""Partition sizing and broadcast thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from pricewarden.sources.buckets import BUCKETS
from pricewarden.sources.scratch import materialize

TASK_ROWS_SETTING = "spark.pricewarden.maxGroupRows"
DEFAULT_TASK_ROWS = 100_000
# Lookup tables here have a handful of numeric columns, so this many rows take about 50 MB.
BROADCAST_ROWS = 500_000
# Below this many rows, a task is not worth its scheduling overhead.
_MIN_TASK_ROWS = 25_000


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group to process in a single task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def spread(rows: DataFrame, key: list[str], size: int, waves: int = 1) -> DataFrame:
    """Repartition about ``size`` rows by key for compute-intensive work.

    Adaptive execution would coalesce such small partitions and leave cores idle. The target is at
    least one partition per core, capped at the larger of the session's shuffle partition count and
    ``waves`` tasks per core. Input bucketed by the key keeps its bucket count, so Spark skips the
    shuffle.
    """
    if len(key) == 1 and (num_buckets := rows.schema[key[0]].metadata.get(BUCKETS)):
        return rows.repartition(num_buckets, *key)
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), waves * cores
    )
    return rows.repartition(
        min(max_partitions, max(cores, size // _MIN_TASK_ROWS)), *key
    )


def materialize_lookup_or_none(rows: DataFrame) -> DataFrame | None:
    """Materialize a narrow lookup table, with a broadcast hint if small. Return None if empty."""
    lookup_df, row_count = _materialize_and_count(rows)
    return lookup_df if row_count else None


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Like ``materialize_lookup_or_none``, but return the table even when it is empty."""
    return _materialize_and_count(rows)[0]


def _materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    lookup_df = materialize(rows)
    row_count = lookup_df.count()
    return broadcast(lookup_df) if row_count <= BROADCAST_ROWS else lookup_df, row_count
