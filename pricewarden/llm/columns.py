"""Column expressions shared by the text operators."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pricewarden.functions.numeric import ColumnOrName, to_column, bind_once

# Arrays are scanned in blocks of this size, because each scan step copies the accumulator.
_SCAN_BLOCK_SIZE = 64
# Maximum number of values from an Arrow batch converted to Python objects at a time.
_UDF_BATCH_SIZE = 256


def null_to_empty(text: ColumnOrName = "text") -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix sum or prefix maximum of an int array, starting from 0."""
    zero = lit(0)

    def scan(items: Column, initial: Column) -> Column:
        def step(acc: Column, item: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), item)))

        return F.slice(aggregate(items, array(initial), step), 1, size(items))

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(blocks, lambda block: aggregate(block, zero, combine))
        return flatten(zip_with(blocks, scan(block_totals, zero), scan))

    return bind_once(bind_once(values, split_into_blocks), scan_blocks)


def join_with_commas(values: ColumnOrName) -> Column:
    """Join the elements of an array into a comma-separated string."""
    return array_join(to_column(values).cast("array<string>"), ",")


def document_udf(
    kernel_factory: Callable[[], Callable[[Any], Any]], return_type: str
) -> Callable:
    """Create an Arrow UDF for a kernel that processes one whole text or payload per call.

    ``kernel_factory`` runs once per task and returns the function to apply.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for start in range(0, len(batch), _UDF_BATCH_SIZE):
                values = batch.slice(start, _UDF_BATCH_SIZE).to_pylist()
                yield pa.array([kernel(value) for value in values], arrow_type)

    return apply
