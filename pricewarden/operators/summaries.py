"""Mergeable summaries for computing exact moments and an exact upper quantile.

A summary holds the count, mean, sum of squared deviations, minimum, maximum and the ``largest``
absolute values in descending order. That list may be truncated, in which case its last entry is an
upper bound on the omitted values. To retract a value, its summary is recomputed and merged again.
Nothing is ever subtracted, so even retracting a huge value leaves no residual rounding error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    ceil,
    col,
    collect_list,
    flatten,
    floor,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from pricewarden.functions.numeric import null_to_false, zero_stddev_if_constant

# Truncated lists together retain this multiple of the number of values that the quantile needs.
_RESERVE_FACTOR = 3


def summary(value: Column) -> list[Column]:
    """Return the aggregates that summarise the non-null values of a group of bounded size."""
    return [
        F.count(value).alias("points"),
        avg(value).alias("mean"),
        (var_pop(value) * F.count(value)).alias("squares"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        sort_array(collect_list(F.abs(value)), asc=False).alias("largest"),
    ]


def merge_summaries(
    summaries: DataFrame,
    key: Sequence[str],
    quantile: float,
    **extra_aggregates: Column
) -> DataFrame:
    """Merge summaries by key. The number of summaries per key must be bounded.

    Returns ``points``, ``mean_value``, the sample and population standard deviations, and
    ``tail_cutoff``, the interpolated quantile of the absolute values. The cutoff is exact unless
    ``unsure`` is true. In that case, recompute the summaries matching ``may_omit_candidates``
    without truncation, and the next merge will be exact. Any ``extra_aggregates`` are computed in
    the same pass.
    """
    moments = when(col("points") > 0, struct("points", "mean", "squares"))
    merged_df = summaries.groupBy(*key).agg(
        _merge_moments(sort_array(collect_list(moments))).alias("moments"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        sort_array(flatten(collect_list("largest")), asc=False).alias("known"),
        F.max(_omitted_upper_bound()).alias("hidden"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )
    count = col("moments.points")

    def compute_stddev(divisor: Column) -> Column:
        stddev = sqrt(try_divide("moments.squares", divisor))
        return zero_stddev_if_constant(stddev, col("least"), col("greatest"))

    def get_nth_largest(index: Column) -> Column:
        return get("known", index.cast("int"))

    position = quantile * (count - 1)
    lower_index = count - 1 - floor(position)
    lower = get_nth_largest(lower_index)
    upper = get_nth_largest(count - 1 - ceil(position))
    return merged_df.select(
        *key,
        count,
        when(count > 0, col("moments.mean")).alias("mean_value"),
        compute_stddev(count - 1).alias("sample_std"),
        compute_stddev(count).alias("population_std"),
        (lower + (upper - lower) * (position % 1)).alias("tail_cutoff"),
        lower.alias("bracket"),
        get_nth_largest(_RESERVE_FACTOR * (lower_index + 1)).alias("kept_above"),
        _exceeds(col("hidden"), lower).alias("unsure"),
        *extra_aggregates,
    )


def may_omit_candidates() -> Column:
    """Return true if a summary may omit a value above ``bracket``, the lower interpolation point.

    The summary must be joined to its ``merge_summaries`` row.
    """
    return _exceeds(_omitted_upper_bound(), col("bracket"))


def truncate_largest_values(largest: Column) -> Column:
    """Truncate a summary's ``largest`` list to the values above ``kept_above``, plus the next two.

    ``kept_above`` comes from the summary's ``merge_summaries`` row.
    """
    above_threshold = F.filter(
        largest, lambda value: _exceeds(value, col("kept_above"))
    )
    return F.slice(largest, 1, size(above_threshold) + 2)


def _omitted_upper_bound() -> Column:
    return when(size("largest") < col("points"), array_min("largest"))


def _exceeds(value: Column, limit: Column) -> Column:
    """Return true if ``value`` exceeds ``limit``. Any non-null value exceeds a null limit."""
    return value.isNotNull() & ~null_to_false(value <= limit)


def _merge_moments(partial_moments: Column) -> Column:
    """Merge moments using the parallel variance algorithm of Chan, Golub and LeVeque (1979)."""

    def build_moments(count: Column, mean: Column, m2: Column) -> Column:
        return struct(count.alias("points"), mean.alias("mean"), m2.alias("squares"))

    def combine(a: Column, b: Column) -> Column:
        delta = b.mean - a.mean
        weight = b.points / (a.points + b.points)
        correction = a.points * weight * delta * delta
        return build_moments(
            a.points + b.points,
            a.mean + delta * weight,
            a.squares + b.squares + correction,
        )

    return F.aggregate(
        partial_moments, build_moments(lit(0).cast("long"), lit(0.0), lit(0.0)), combine
    )
