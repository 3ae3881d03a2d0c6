"""Resampled and reconstructed price series for each fund."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_sub, desc, explode, lag

from pricewarden.functions.dates import date_range, is_weekday
from pricewarden.functions.numeric import finite_or_null, null_to_zero, round_like_numpy
from pricewarden.operators.features import PRICE_ORDER, group_prices_by_fund
from pricewarden.operators.ordering import PRODUCT
from pricewarden.policy import ASSET_DECIMALS, NAV_DECIMALS
from pricewarden.sources.schemas import FUND_DAY_KEY, FUNDS, PRICES
from pricewarden.sources.tables import Source, read_tables


def weekday_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per weekday of each fund's history, forward-filling missing prices."""
    descending_order = [desc(name) for name in PRICE_ORDER]
    prices_by_fund = group_prices_by_fund(*read_tables(spark, source, PRICES, FUNDS))
    intervals = prices_by_fund.select(
        "nav_id", *FUND_DAY_KEY, "nav_value"
    ).with_trailing(
        descending_order,
        1,
        lambda window: {"next_date": lag("price_date").over(window)},
    )
    end_date = coalesce(date_sub("next_date", 1), "price_date")
    return (
        intervals.rows()
        .select(
            "fund_id",
            explode(date_range("price_date", end_date)).alias("panel_date"),
            col("price_date").alias("source_date"),
            "nav_value",
        )
        .where(is_weekday("panel_date"))
        .withColumn("is_missing", col("source_date") != col("panel_date"))
    )


def rebuild_nav_path(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild NAV and net assets by compounding the reported returns from the initial NAV."""
    prices_by_fund = group_prices_by_fund(
        *read_tables(spark, source, PRICES, FUNDS), "initial_nav"
    )
    prices_by_fund = prices_by_fund.select(
        "nav_id", *FUND_DAY_KEY, "daily_return", "shares_outstanding", "initial_nav"
    )
    growth_factor = 1 + null_to_zero(finite_or_null("daily_return"))
    nav = finite_or_null("initial_nav") * col("growth")
    return (
        prices_by_fund.with_running(PRICE_ORDER, "growth", growth_factor, PRODUCT)
        .rows()
        .select(
            "nav_id",
            *FUND_DAY_KEY,
            round_like_numpy(nav, NAV_DECIMALS).alias("rebuilt_nav"),
            round_like_numpy(
                nav * finite_or_null("shares_outstanding"), ASSET_DECIMALS
            ).alias("rebuilt_assets"),
        )
    )
