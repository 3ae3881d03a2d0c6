"""Helpers for reading corpus tables and persisting results for downstream steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from pricewarden.operators.sizing import task_rows
from pricewarden.sources.scratch import new_scratch_path, materialize
from pricewarden.sources.tables import Folder

# Small row groups and frequent size checks keep memory low when single values take megabytes.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 4,
}


def read_corpus_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    """Read ``<name>.parquet``: documents, labels, benchmark, pages or conversations."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def write_table(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. The folder must not already exist."""
    df.write.options(**_PARQUET_OPTIONS).parquet(
        str(folder), partitionBy=list(partition_by)
    )
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))


def write_scratch_table(df: DataFrame, label: str) -> DataFrame:
    """Persist wide rows to shared scratch storage: smaller than a checkpoint, and columnar."""
    return write_table(df, new_scratch_path(df.sparkSession, label))


def checkpoint_and_coalesce(
    df: DataFrame, estimated_rows: int | None = None
) -> DataFrame:
    """Checkpoint a narrow DataFrame and coalesce it to a partition count that fits its row count.

    The session's partitioning is tuned for full texts, while late loop iterations hold only a few
    ids. If ``estimated_rows`` gives the approximate input size, coalesce before checkpointing so
    that the write also uses fewer tasks.
    """
    spark = df.sparkSession

    def get_num_partitions(row_count: int) -> int:
        return max(
            spark.sparkContext.defaultParallelism, row_count // task_rows(spark), 2
        )

    if estimated_rows is not None:
        return materialize(df.coalesce(get_num_partitions(estimated_rows)))
    checkpointed_df = materialize(df)
    return checkpointed_df.coalesce(get_num_partitions(checkpointed_df.count()))


def sample_ids_by_hash(ids_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``doc_id`` hash.

    Pre-filtering with a generous cutoff keeps the sort small.
    """
    normalized_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    cutoff = (2 * sample_size + 100) / max(ids_df.count(), 1)
    return (
        ids_df.where(normalized_hash < cutoff)
        .orderBy(normalized_hash, "doc_id")
        .limit(sample_size)
    )
