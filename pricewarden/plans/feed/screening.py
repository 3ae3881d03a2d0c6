"""Outlier detection on all feed messages, including intraday quotes."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import (
    avg,
    col,
    count,
    percentile_approx,
    stddev_samp,
    try_divide,
)

from pricewarden import policy
from pricewarden.functions.numeric import finite_or_null, min_max_scale, null_to_zero
from pricewarden.functions.risk import exceeds_z_limit, abs_daily_return
from pricewarden.kernels.arrays import FeatureSpace
from pricewarden.operators.groups import Groups
from pricewarden.operators.isolation_forest import FOREST
from pricewarden.operators.local_outlier_factor import LOF
from pricewarden.operators.messages import ARRIVAL_ORDER, group_returns_by_fund
from pricewarden.operators.outliers import with_outlier_scores
from pricewarden.operators.statistics import (
    scaled_feature_columns,
    scaling_aggregates,
    tail_columns,
    with_tail_stats,
)
from pricewarden.sources.schemas import PRICE_FEED
from pricewarden.sources.tables import Source, read_table

# Below this standard deviation the prior returns are near-constant, so any change would be flagged.
MIN_STDDEV = 1e-9

_MESSAGE_FEATURES = {"daily_return": "return_scaled", "active_return": "active_scaled"}


def feed_tail_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the messages whose absolute return exceeds their fund's exact 97th percentile."""
    abs_returns = group_returns_by_fund(
        read_table(spark, source, PRICE_FEED), abs_daily_return().alias("move")
    )
    min_col, max_col, cutoff_col = tail_columns("move")
    return (
        with_tail_stats(abs_returns, "move", policy.FLAG_QUANTILE)
        .rows()
        .where(col("move") > col(cutoff_col))
        .select(
            "feed_id",
            "fund_id",
            "move",
            col(cutoff_col).alias("cutoff"),
            min_max_scale("move", min_col, max_col).alias("scaled_move"),
        )
    )


def approx_tail_cutoffs(
    spark: SparkSession, source: Source, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each fund's median absolute return and tail cutoff.

    Uses a mergeable quantile sketch instead of a sort. Each estimate is an observed value, with a
    rank error of about the fund's message count divided by ``accuracy``.
    """
    abs_returns = group_returns_by_fund(
        read_table(spark, source, PRICE_FEED), abs_daily_return().alias("move")
    )
    quantiles = percentile_approx("move", [0.5, policy.FLAG_QUANTILE], accuracy)
    return abs_returns.map(
        lambda df: df.groupBy("fund_id").agg(
            count("*").alias("messages"),
            quantiles[0].alias("median_move"),
            quantiles[1].alias("tail_cutoff"),
        )
    ).rows()


def feed_message_jumps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the messages with an absolute z-score above 3 against their fund's previous 20."""
    lookback = policy.VOLATILITY_WINDOW_ROWS

    def build_prior_stats(window: WindowSpec) -> dict[str, Column]:
        prior_window = window.rowsBetween(-lookback, -1)
        return {
            "prior_messages": count("*").over(prior_window),
            "prior_mean": avg("daily_return").over(prior_window),
            "prior_std": stddev_samp("daily_return").over(prior_window),
        }

    messages = group_returns_by_fund(
        read_table(spark, source, PRICE_FEED), "received_at", "daily_return"
    )
    jump_z = try_divide(col("daily_return") - col("prior_mean"), "prior_std")
    return (
        messages.with_trailing(ARRIVAL_ORDER, lookback, build_prior_stats)
        .rows()
        .where((col("prior_messages") == lookback) & (col("prior_std") >= MIN_STDDEV))
        .select("feed_id", "fund_id", "prior_mean", "prior_std", jump_z.alias("jump_z"))
        .where(exceeds_z_limit("jump_z"))
    )


def feed_isolation_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each message's daily and active return with a per-fund isolation forest."""
    feature_space = FeatureSpace("feed_id", list(_MESSAGE_FEATURES))
    scored = with_outlier_scores(
        _load_message_points(spark, source), feature_space, [FOREST]
    )
    return scored.select(
        "feed_id", "fund_id", "raw_score", FOREST.is_flagged().alias("iso_flag")
    )


def feed_lof_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact local outlier factor on daily and active return, scaled per fund."""
    feature_space = FeatureSpace("feed_id", list(_MESSAGE_FEATURES.values()))
    scaled_features = (
        _load_message_points(spark, source)
        .with_totals(**scaling_aggregates(_MESSAGE_FEATURES))
        .with_columns(**scaled_feature_columns(_MESSAGE_FEATURES))
        .select("feed_id", "fund_id", *feature_space.features)
    )
    scored = with_outlier_scores(scaled_features, feature_space, [LOF])
    return scored.select(
        "feed_id", "fund_id", "lof", LOF.is_flagged().alias("lof_flag")
    )


def _load_message_points(spark: SparkSession, source: Source) -> Groups:
    active_return = null_to_zero(
        finite_or_null(col("daily_return") - col("benchmark_return"))
    )
    feed = read_table(spark, source, PRICE_FEED)
    return group_returns_by_fund(
        feed, "daily_return", active_return.alias("active_return")
    )
