"""Per-group statistics added to each row: z-scores, standard scaling and exact quantiles."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    percentile,
    stddev_pop,
    when,
)

from pricewarden.functions.numeric import finite_or_null, stable_stddev_samp
from pricewarden.operators.groups import Groups
from pricewarden.operators.keyed import join_aggregates

# A feature with a per-group standard deviation below this is constant up to rounding error.
STDDEV_EPSILON = 1e-12


def z_score(value: Column, mean: str = "mean", stddev: str = "deviation") -> Column:
    """Return the z-score: 0 if ``stddev`` is 0, and null if ``value`` or ``stddev`` is null."""
    stddev_col = col(stddev)
    score = when(stddev_col == 0, 0.0).otherwise((value - col(mean)) / stddev_col)
    return when(value.isNotNull(), score)


def compute_return_baselines(prices: DataFrame, *key: str) -> DataFrame:
    """Compute the count, mean and sample standard deviation of finite daily returns per key."""
    daily_return = finite_or_null("daily_return")
    return prices.groupBy(*key).agg(
        count(daily_return).alias("returns"),
        avg(daily_return).alias("mean"),
        stable_stddev_samp(daily_return).alias("deviation"),
    )


def with_return_z_score(prices: DataFrame, *key: str) -> DataFrame:
    """Add each daily return's ``z_score`` within its key, along with the baseline statistics."""
    joined_df = join_aggregates(prices, compute_return_baselines(prices, *key), key)
    return joined_df.withColumn("z_score", z_score(finite_or_null("daily_return")))


def scaling_aggregates(
    features: Iterable[str], fit_condition: Column | None = None
) -> dict[str, Column]:
    """Return aggregates for each feature's mean and population standard deviation.

    If ``fit_condition`` is given, only the matching rows are included.
    """
    return {
        f"{feature}_{name}": aggregate(
            feature if fit_condition is None else when(fit_condition, col(feature))
        )
        for feature in features
        for name, aggregate in (("mean", avg), ("deviation", stddev_pop))
    }


def scaled_feature_columns(features: Mapping[str, str]) -> dict[str, Column]:
    """Return standardized features keyed by output name. Constant features become 0."""
    columns = {}
    for feature, output_name in features.items():
        stddev = col(f"{feature}_deviation")
        centred = col(feature) - col(f"{feature}_mean")
        scaled = when(stddev >= STDDEV_EPSILON, centred / stddev)
        columns[output_name] = coalesce(finite_or_null(scaled), lit(0.0))
    return columns


class TailColumns(NamedTuple):
    """Output column names for a value's per-group minimum, maximum and quantile."""

    low: str
    high: str
    cutoff: str


def tail_columns(column: str) -> TailColumns:
    return TailColumns(*(f"{column}_{suffix}" for suffix in TailColumns._fields))


def with_tail_stats(groups: Groups, column: str, quantile: float) -> Groups:
    """Add a column's per-group minimum, maximum and exact, linearly interpolated quantile."""
    low, high, cutoff = tail_columns(column)
    aggregates = {
        low: F.min(column),
        high: F.max(column),
        cutoff: percentile(column, quantile),
    }
    return groups.map(
        lambda df: Groups(groups.key, df).with_totals(**aggregates).rows(),
        lambda df: df.join(
            compute_hot_key_tail_stats(groups, df, column, quantile), groups.key
        ),
    )


def compute_hot_key_tail_stats(
    groups: Groups, df: DataFrame, column: str, quantile: float
) -> DataFrame:
    """Compute one row of ``tail_columns`` per hot group using a distributed sort."""
    key = groups.key
    low, high, cutoff = tail_columns(column)
    ranked_df = groups.across_tasks([column]).positions(df.select(key, column), "rank")
    bounds_df = ranked_df.groupBy(key).agg(
        F.min(column).alias(low),
        F.max(column).alias(high),
        (quantile * F.max("rank")).alias("target"),
    )
    lower = F.min(column)
    upper = F.max(column)
    fraction = col("target") % 1
    # Interpolate from the nearer end, as NumPy does, to match small-group results bit for bit.
    from_lower = lower + (upper - lower) * fraction
    from_upper = upper - (upper - lower) * (1 - fraction)
    tail_stats_df = (
        ranked_df.join(groups.hint(bounds_df), key)
        .where(col("rank").between(floor("target"), ceil("target")))
        .groupBy(key, low, high, "target")
        .agg(when(fraction < 0.5, from_lower).otherwise(from_upper).alias(cutoff))
    )
    return groups.hint(tail_stats_df.drop("target"))
