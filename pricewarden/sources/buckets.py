"""Read and write bucketed Parquet directories without a permanent catalog entry.

Spark only gets bucketing metadata from its catalog, so a temporary external table is registered
over the directories for the duration of the write, or while the scan is planned.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Column metadata key for the number of buckets that the column is hashed into.
BUCKETS = "buckets"


def write_buckets(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    sort_columns: Sequence[str],
    num_buckets: int,
) -> None:
    """Write Parquet files sorted by ``sort_columns`` and bucketed by the first of those columns."""
    with _temporary_table(spark) as table:
        writer.bucketBy(num_buckets, sort_columns[0]).sortBy(*sort_columns).saveAsTable(
            table, "parquet", path=path
        )


def read_buckets(
    spark: SparkSession,
    base_path: str,
    subdirs: Sequence[str],
    schema: StructType,
    sort_columns: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read bucketed ``subdirs`` of ``base_path`` in a single scan, with one task per bucket."""
    pattern = base_path + "/{" + ",".join(subdirs) + "}"
    location = pattern.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet CLUSTERED BY ({sort_columns[0]})"
            f" SORTED BY ({', '.join(sort_columns)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table).withMetadata(sort_columns[0], {BUCKETS: num_buckets})


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. It is external, so its files remain."""
    table = f"pricewarden_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
