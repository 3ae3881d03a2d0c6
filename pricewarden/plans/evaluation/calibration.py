"""Calibration of detection thresholds and market assumptions against the stored prices."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from pricewarden import policy
from pricewarden.functions.assumptions import assumed_drift, assumed_volatility
from pricewarden.functions.numeric import (
    safe_corr,
    finite_or_null,
    null_to_false,
    is_finite,
    stable_stddev_samp,
)
from pricewarden.functions.risk import is_breach, abs_daily_return
from pricewarden.operators.features import filter_known_funds
from pricewarden.operators.keyed import join_aggregates
from pricewarden.operators.ordering import SUM, RangePartitionedWindow
from pricewarden.operators.statistics import compute_return_baselines, z_score
from pricewarden.sources.schemas import FUNDS, PRICES
from pricewarden.sources.tables import Source, read_tables

Z_THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0, 5.0)


def z_threshold_sweep(
    spark: SparkSession, source: Source, limits: Sequence[float] = Z_THRESHOLDS
) -> DataFrame:
    """Compute alert count, precision and recall per asset class at each z-score threshold."""
    prices, funds = read_tables(spark, source, PRICES, FUNDS)
    returns = prices.where(is_finite("daily_return"))
    baselines = filter_known_funds(
        compute_return_baselines(returns, "fund_id"), funds, "asset_class"
    )

    def count_alerts(threshold: float) -> Column:
        is_alert = F.abs("z_score") > threshold
        return struct(
            lit(float(threshold)).alias("z_limit"),
            count_if(is_alert).alias("alerts"),
            count_if(is_alert & col("is_injected_anomaly")).alias("true_alerts"),
        )

    return (
        join_aggregates(returns, baselines, ["fund_id"])
        .withColumn("z_score", z_score(col("daily_return")))
        .groupBy("asset_class")
        .agg(
            count_if("is_injected_anomaly").alias("errors"),
            array(*map(count_alerts, limits)).alias("sweep"),
        )
        .select("asset_class", "errors", inline("sweep"))
        .withColumn("alert_precision", try_divide("true_alerts", "alerts"))
        .withColumn("error_recall", try_divide("true_alerts", "errors"))
        .drop("errors")
    )


def score_ranking_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact ROC AUC for detecting injected errors, per asset class.

    The score is the absolute return divided by the breach threshold. A cumulative count over the
    distinct scores avoids a pairwise join.
    """
    prices, funds = read_tables(spark, source, PRICES, FUNDS)
    scorable_prices = filter_known_funds(
        prices.where(is_finite("daily_return")),
        funds.where(finite_or_null("breach_threshold") > 0),
        "asset_class",
        "breach_threshold",
    )
    is_error = null_to_false("is_injected_anomaly")
    score_counts = scorable_prices.groupBy(
        "asset_class", (abs_daily_return() / col("breach_threshold")).alias("score")
    ).agg(count_if(is_error).alias("errors"), count_if(~is_error).alias("normals"))
    # asset_class has low cardinality, so assume each window partition is too large for one task.
    score_counts = score_counts.withColumn("normals_so_far", col("normals"))
    cumulative_counts = RangePartitionedWindow("asset_class", ["score"]).running(
        score_counts, "normals_so_far", SUM
    )

    u_statistic = F.sum(col("errors") * (col("normals_so_far") - col("normals") / 2))
    pair_count = F.sum("errors").cast("double") * F.sum("normals")
    return cumulative_counts.groupBy("asset_class").agg(
        F.sum("errors").alias("errors"),
        F.sum("normals").alias("normals"),
        try_divide(u_statistic, pair_count).alias("auc"),
    )


def regime_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Report realised drift, volatility, correlation and breach rate with the assumed values."""
    prices, funds = read_tables(spark, source, PRICES, FUNDS)
    clean_prices = prices.where(
        is_finite("daily_return") & ~null_to_false("is_injected_anomaly")
    )
    days_per_year = policy.TRADING_DAYS_PER_YEAR
    return (
        filter_known_funds(clean_prices, funds, "asset_class", "breach_threshold")
        .fillna({"market_regime": "unknown"})
        .groupBy("asset_class", "market_regime")
        .agg(
            count("*").alias("prices"),
            (avg("daily_return") * days_per_year).alias("drift"),
            (stable_stddev_samp("daily_return") * math.sqrt(days_per_year)).alias(
                "volatility"
            ),
            safe_corr(col("daily_return"), finite_or_null("benchmark_return")).alias(
                "correlation"
            ),
            (count_if(is_breach()) / count("*")).alias("breach_rate"),
        )
        .withColumns(
            {
                "assumed_drift": assumed_drift(),
                "assumed_volatility": assumed_volatility(),
            }
        )
    )
