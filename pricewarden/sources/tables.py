"""Batch and streaming readers for input tables with declared schemas."""

from collections.abc import Iterable
from pathlib import PurePath
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewarden.sources.files import FileSystem
from pricewarden.sources.schemas import INPUT_SCHEMAS


class TableProvider(Protocol):
    """Any object that returns DataFrames by table name, such as a dict or a ``Store``."""

    def __getitem__(self, name: str) -> DataFrame: ...


# A folder source stores each table as a file or subfolder named ``<name>.parquet``.
Folder = str | PurePath
Source = Folder | TableProvider


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read one table from the source."""
    if isinstance(source, Folder):
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{source}/{name}.parquet"
        )
    return source[name]


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several tables from the source, in the given order."""
    return [read_table(spark, source, name) for name in names]


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it triggers no Spark job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_stream(
    spark: SparkSession, source: Source, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one table as a stream. A mapping source must hold a streaming DataFrame for ``name``."""
    if not isinstance(source, Folder):
        return source[name]
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{source}/{name}.parquet"
    if not FileSystem(spark, path).is_folder(path):
        # The streaming file source accepts a single file only as a glob pattern.
        path = f"{source}/{{{name}}}.parquet"
    return reader.parquet(path)
