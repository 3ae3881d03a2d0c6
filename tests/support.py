"""Test helpers for building input folders and comparing results."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pricewarden.sources.schemas import INPUT_SCHEMAS

Rows = list[dict]


def write_rows(path: Path, table: str, rows: Rows) -> None:
    """Write one Parquet file with the table's schema; columns that a row omits are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table])), path
    )


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write every input table to a folder; unspecified tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_table_rows(folder: str, name: str) -> Rows:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_rows(result: DataFrame | Iterable[dict]) -> Rows:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def index_by_key(result: DataFrame | Iterable[dict], *key: str) -> dict:
    """Index rows by a key, which must be unique."""
    rows = collect_rows(result)
    indexed = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }
    assert len(indexed) == len(rows), f"{key} is not unique"
    return indexed


def group_by_key(result: DataFrame | Iterable[dict], key: str) -> dict[object, Rows]:
    groups = defaultdict(list)
    for row in collect_rows(result):
        groups[row[key]].append(row)
    return groups


def run_sql(folder: str, statement: str) -> Rows:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(str(path)).create(path.stem)
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert rows match in any order: finite doubles within a tolerance, other values exactly."""
    actual, expected = (
        sorted(collect_rows(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert [_exact_match_key(row) for row in actual] == [
        _exact_match_key(row) for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for name, value in expected_row.items():
            if _is_finite_double(value):
                is_close = math.isclose(
                    actual_row[name], value, rel_tol=tolerance, abs_tol=tolerance
                )
                assert is_close, (actual_row, expected_row)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _is_finite_double(value: object) -> bool:
    return isinstance(value, float) and math.isfinite(value)


def _exact_match_key(row: dict) -> str:
    return repr(
        {
            name: "a double" if _is_finite_double(value) else value
            for name, value in row.items()
        }
    )


def _row_sort_key(row: dict) -> tuple:
    return _exact_match_key(row), [
        value for value in row.values() if _is_finite_double(value)
    ]
