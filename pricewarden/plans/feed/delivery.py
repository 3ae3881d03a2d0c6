"""Price feed quality reports: duplicates, late arrivals and restatements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    lower,
    max_by,
    min_by,
    nullif,
    struct,
    trim,
    try_divide,
)

from pricewarden.functions.dates import month_start
from pricewarden.functions.numeric import finite_or_null, is_finite
from pricewarden.operators.features import filter_known_funds
from pricewarden.operators.keyed import union_all
from pricewarden.operators.messages import ARRIVAL_ORDER, is_well_formed
from pricewarden.sources.schemas import FUND_DAY_KEY, FUNDS, PRICE_FEED, PRICES
from pricewarden.sources.tables import Source, read_table, read_tables


def feed_intake_report(
    spark: SparkSession, source: Source, allowed_days: int = 1
) -> DataFrame:
    """Count messages, duplicate rows and late arrivals per administrator and month."""
    normalized_sender = nullif(lower(trim("sender")), lit(""))
    delay_days = datediff(col("received_at").cast("date"), "price_date")
    messages = (
        read_table(spark, source, PRICE_FEED)
        .groupBy(
            "feed_id",
            coalesce(normalized_sender, lit("unknown")).alias("sender_key"),
            month_start("received_at").alias("month_start"),
            delay_days.alias("delay"),
        )
        .agg(count("*").alias("copies"))
    )
    return messages.groupBy("sender_key", "month_start").agg(
        count("*").alias("messages"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        count_if(col("delay") > allowed_days).alias("late_messages"),
        F.max("delay").alias("max_delay_days"),
    )


def material_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Find the fund-days whose first reported NAV differs materially from the final one."""
    feed, prices, funds = read_tables(spark, source, PRICE_FEED, PRICES, FUNDS)
    messages = feed.where(is_well_formed()).select(
        *FUND_DAY_KEY, *ARRIVAL_ORDER, "nav_value"
    )
    # A stored price has no arrival time and nulls sort first, so it is the day's first version.
    stored_prices = prices.where(is_finite("nav_value")).select(
        *FUND_DAY_KEY, "nav_value"
    )
    fund_days = (
        union_all([messages.distinct(), stored_prices])
        .groupBy(FUND_DAY_KEY)
        .agg(
            count("*").alias("versions"),
            min_by("nav_value", struct(*ARRIVAL_ORDER)).alias("first_nav"),
            max_by("nav_value", struct(*ARRIVAL_ORDER)).alias("final_nav"),
        )
    )
    relative_error = try_divide(F.abs(col("first_nav") - col("final_nav")), "final_nav")
    return (
        filter_known_funds(
            fund_days.where(col("final_nav") > 0), funds, "breach_threshold"
        )
        .withColumn("error_size", relative_error)
        .where(col("error_size") > finite_or_null("breach_threshold"))
        .drop("breach_threshold")
    )
