"""Validation of raw price messages and selection of the latest valid one per fund-day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, lit

from pricewarden.functions.numeric import finite_or_null, is_finite
from pricewarden.functions.text import true_condition_names
from pricewarden.operators.features import filter_known_funds
from pricewarden.operators.groups import Groups
from pricewarden.operators.keyed import last_per_key, composite_group_key
from pricewarden.operators.sizing import materialize_lookup_or_none
from pricewarden.sources.schemas import FUND_DAY_KEY, PRICE_MEASURES

ARRIVAL_ORDER = ["received_at", "feed_id"]


def is_well_formed() -> Column:
    """Return true for a message with a fund id, a date and a finite, non-negative NAV."""
    has_key = col("fund_id").isNotNull() & col("price_date").isNotNull()
    return has_key & (col("nav_value") >= 0) & is_finite("nav_value")


def get_latest_valid_messages(messages: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the latest valid message per fund-day, with non-finite measures set to null."""
    well_formed_df = messages.where(is_well_formed()).select(
        *FUND_DAY_KEY,
        *ARRIVAL_ORDER,
        *(finite_or_null(name).alias(name) for name in PRICE_MEASURES)
    )
    return filter_known_funds(
        last_per_key(well_formed_df, FUND_DAY_KEY, ARRIVAL_ORDER), funds
    )


def get_rejected_messages(messages: DataFrame, funds: DataFrame) -> DataFrame:
    """Return distinct invalid messages with all their columns, ``reasons`` and ``copies`` count.

    Messages are joined to the unknown fund ids rather than to the fund master. Those are usually
    few enough to broadcast, which avoids shuffling the valid messages and their long remarks.
    """
    fund_ids_df = messages.select("fund_id").dropna().distinct()
    unknown_funds_df = fund_ids_df.join(funds.select("fund_id"), "fund_id", "left_anti")
    unknown_funds_df = materialize_lookup_or_none(
        unknown_funds_df.withColumn("is_unknown", lit(True))
    )
    if unknown_funds_df is None:
        flagged_df = messages.withColumn("is_unknown", lit(False))
    else:
        flagged_df = messages.join(unknown_funds_df, "fund_id", "left")
    reasons = {
        "no_fund": col("fund_id").isNull(),
        "unknown_fund": col("is_unknown"),
        "no_date": col("price_date").isNull(),
        "no_nav": finite_or_null("nav_value").isNull(),
        "negative_nav": finite_or_null("nav_value") < 0,
    }
    return (
        flagged_df.where(greatest(*reasons.values()))
        .groupBy(composite_group_key(*flagged_df.columns))
        .agg(count("*").alias("copies"))
        .select("key.*", "copies")
        .withColumn("reasons", true_condition_names(reasons))
        .drop("is_unknown")
    )


def group_returns_by_fund(messages: DataFrame, *columns: str | Column) -> Groups:
    """Group messages that have a fund id and a finite return by fund, deduplicated by feed id."""
    returns_df = messages.where(col("fund_id").isNotNull() & is_finite("daily_return"))
    returns_df = returns_df.select("feed_id", "fund_id", *columns)
    return Groups.split(returns_df, "fund_id", sized_by=messages).without_copies(
        "feed_id"
    )
