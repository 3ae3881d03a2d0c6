"""Arithmetic on doubles that may be null, NaN or infinite."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    covar_samp,
    lit,
    rint,
    signum,
    stddev_samp,
    transform,
    try_divide,
    when,
)

ColumnOrName = Column | str

# Avoids division by zero in min-max scaling when all values are equal.
SCALE_EPSILON = 1e-9


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return true for a finite value. Spark orders NaN above infinity, so one check covers both."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), to_column(value))


def null_to_false(condition: ColumnOrName) -> Column:
    """Replace null with false."""
    return coalesce(condition, lit(False))


def null_to_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def clip_upper(value: Column, limit: float) -> Column:
    """Clip the value to an upper bound. Unlike ``least``, this preserves nulls."""
    return when(value > limit, limit).otherwise(value)


def clip_lower(value: Column, limit: float) -> Column:
    """Clip the value to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return when(value < limit, limit).otherwise(value)


def round_like_numpy(value: ColumnOrName, decimals: int) -> Column:
    """Round as NumPy does: scale in floating point, round half to even, then scale back."""
    scale = 10.0**decimals
    return rint(to_column(value) * scale) / scale


def round_to_scaled_units(value: Column, decimals: Column | int) -> Column:
    """Round ``value * 10**decimals`` to a whole number, based on the exact binary value.

    The multiplication itself rounds and can produce a tie that the exact product does not have.
    Dekker splitting recovers the rounding error, whose sign breaks the tie. Exact for up to 11
    decimal places and results below 2^53.
    """
    scale = 10.0**decimals
    product = value * scale
    split_product = value * (2.0**27 + 1)
    high = split_product - (split_product - value)
    error = (high * scale - product) + (value - high) * scale
    is_false_tie = (F.abs(product - rint(product)) == 0.5) & (error != 0)
    return when(is_false_tie, product + signum(error) / 2).otherwise(rint(product))


def round_like_python(value: Column, decimals: int) -> Column:
    """Round as Python's ``round`` does. Values too large for that precision are unchanged."""
    is_roundable = F.abs(value) < 2**53 / 10**decimals
    return when(
        is_roundable, round_to_scaled_units(value, decimals) / 10.0**decimals
    ).otherwise(value)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it, even in array lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def min_max_scale(value: ColumnOrName, low: ColumnOrName, high: ColumnOrName) -> Column:
    """Scale values from the range ``[low, high]`` to ``[0, 1)``."""
    return (to_column(value) - to_column(low)) / (
        to_column(high) - to_column(low) + SCALE_EPSILON
    )


def zero_stddev_if_constant(
    stddev: Column, min_value: Column, max_value: Column
) -> Column:
    """Return 0 for constant values, where merging partial aggregates can leave rounding error."""
    return when(stddev.isNotNull() & (min_value == max_value), 0.0).otherwise(stddev)


def stable_stddev_samp(value: ColumnOrName) -> Column:
    """Aggregate function: like ``stddev_samp``, but exactly 0 for constant values."""
    return zero_stddev_if_constant(stddev_samp(value), F.min(value), F.max(value))


def safe_corr(left: Column, right: Column) -> Column:
    """Aggregate function: Pearson correlation of non-null pairs; null where ``corr`` would fail."""
    left, right = when(right.isNotNull(), left), when(left.isNotNull(), right)
    stddev_product = stable_stddev_samp(left) * stable_stddev_samp(right)
    return try_divide(covar_samp(left, right), stddev_product)
