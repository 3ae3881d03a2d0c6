"""Rule-based detectors: materiality breaches, z-scores and runs of stale prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct

from pricewarden import policy
from pricewarden.functions.numeric import finite_or_null, null_to_false, is_finite
from pricewarden.functions.risk import (
    exceeds_z_limit,
    breach_magnitude,
    is_breach,
    abs_daily_return,
)
from pricewarden.operators.clipping import find_clipped_outliers
from pricewarden.operators.features import (
    PRICE_ORDER,
    group_prices_by_fund,
    filter_known_funds,
)
from pricewarden.operators.groups import Groups
from pricewarden.operators.statistics import with_return_z_score
from pricewarden.sources.schemas import FUND_DAY_KEY, FUNDS, PRICES
from pricewarden.sources.tables import Source, read_table, read_tables


def breach_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check every daily return against its fund's materiality threshold."""
    prices, funds = read_tables(spark, source, PRICES, FUNDS)
    return filter_known_funds(prices, funds, "breach_threshold").select(
        "nav_id",
        *FUND_DAY_KEY,
        abs_daily_return().alias("abs_return"),
        finite_or_null("breach_threshold").alias("breach_threshold"),
        is_breach().alias("is_breach"),
        breach_magnitude().alias("breach_magnitude"),
    )


def breach_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Group each fund's consecutive breaches into episodes, so each event is reviewed once."""
    prices_by_fund = group_prices_by_fund(
        *read_tables(spark, source, PRICES, FUNDS), "breach_threshold"
    )
    breach_flags = prices_by_fund.select(
        "nav_id", *FUND_DAY_KEY, "daily_return", is_breach().alias("is_breach")
    )
    # Gaps and islands: the running count of non-breach days is constant within an episode.
    with_episode_ids = breach_flags.with_running(
        PRICE_ORDER, "episode", (~col("is_breach")).cast("long")
    )
    severity_key = struct(-F.abs("daily_return"), *PRICE_ORDER, "daily_return")
    return (
        with_episode_ids.rows()
        .where("is_breach")
        .groupBy("fund_id", "episode")
        .agg(
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            count("*").alias("breach_days"),
            F.min(severity_key)["daily_return"].alias("worst_return"),
            F.min(severity_key)["price_date"].alias("worst_date"),
        )
        .drop("episode")
    )


def stale_price_runs(
    spark: SparkSession, source: Source, min_rows: int = 5
) -> DataFrame:
    """Find runs of at least ``min_rows`` unchanged NAVs, which return-based detectors miss."""
    prices = read_table(spark, source, PRICES).select(
        "nav_id",
        *FUND_DAY_KEY,
        finite_or_null("nav_value").alias("nav_value"),
        (col("anomaly_type") == policy.STALE_KIND).alias("labelled"),
    )
    nav_changed = ~null_to_false(col("nav_value") == col("previous"))
    return (
        Groups.split(prices, "fund_id")
        .with_trailing(
            PRICE_ORDER, 1, lambda window: {"previous": lag("nav_value").over(window)}
        )
        .with_running(PRICE_ORDER, "run", nav_changed.cast("long"))
        .rows()
        .groupBy("fund_id", "run")
        .agg(
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            count("nav_value").alias("price_rows"),
            F.max("nav_value").alias("nav_value"),
            count_if("labelled").alias("labelled_rows"),
        )
        .where(col("price_rows") >= min_rows)
        .drop("run")
    )


def return_z_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each daily return's z-score within its fund and flag absolute values above 3."""
    scored = with_return_z_score(read_table(spark, source, PRICES), "fund_id")
    return scored.select(
        "nav_id", "fund_id", "z_score", exceeds_z_limit().alias("z_flag")
    )


def clipped_z_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find outliers by iterative sigma clipping, so an extreme return cannot mask smaller ones."""
    returns = read_table(spark, source, PRICES).where(is_finite("daily_return"))
    returns_by_fund = Groups.split(returns, "fund_id")
    outliers = find_clipped_outliers(
        returns_by_fund, "nav_id", "daily_return", policy.Z_THRESHOLD
    )
    return outliers.select("nav_id", "fund_id", "round_no", "z_score")


def peer_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute return z-scores per benchmark and date to distinguish errors from market moves."""
    prices, funds = read_tables(spark, source, PRICES, FUNDS)
    returns = filter_known_funds(
        prices.where(is_finite("daily_return")), funds, "benchmark"
    )
    return with_return_z_score(returns, "benchmark", "price_date").select(
        "nav_id",
        *FUND_DAY_KEY,
        "benchmark",
        col("returns").alias("peer_count"),
        col("mean").alias("peer_mean"),
        col("z_score").alias("peer_z"),
        exceeds_z_limit().alias("peer_flag"),
    )
