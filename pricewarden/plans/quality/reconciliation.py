"""Reconcile stored values against each other and against regulatory thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, trim

from pricewarden import policy
from pricewarden.functions.numeric import finite_or_null, null_to_false
from pricewarden.functions.prices import nav_deviation, return_deviation
from pricewarden.functions.risk import is_breach
from pricewarden.functions.text import ascii_lower, map_lookup
from pricewarden.operators.features import PRICE_ORDER, group_prices_by_fund
from pricewarden.operators.keyed import composite_group_key
from pricewarden.sources.schemas import FUND_DAY_KEY, FUNDS, PRICES
from pricewarden.sources.tables import Source, read_tables


def price_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """List the prices that fail to reconcile with their net assets or their reported return.

    A deviation counts as a break when its absolute value exceeds the fund's breach threshold.
    """
    prices_by_fund = group_prices_by_fund(
        *read_tables(spark, source, PRICES, FUNDS), "breach_threshold"
    )
    deviations = prices_by_fund.select(
        "nav_id",
        *FUND_DAY_KEY,
        "nav_value",
        "daily_return",
        "breach_threshold",
        nav_deviation().alias("asset_gap"),
    ).with_trailing(
        PRICE_ORDER, 1, lambda window: {"return_gap": return_deviation(window)}
    )
    threshold = finite_or_null("breach_threshold")
    with_break_flags = deviations.select(
        "nav_id",
        *FUND_DAY_KEY,
        "asset_gap",
        "return_gap",
        null_to_false(F.abs("asset_gap") > threshold).alias("asset_break"),
        null_to_false(F.abs("return_gap") > threshold).alias("return_break"),
    )
    return with_break_flags.rows().where(col("asset_break") | col("return_break"))


def threshold_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each fund's threshold with the one its type requires; count breaches under both."""
    prices, funds = read_tables(spark, source, PRICES, FUNDS)
    required_threshold = map_lookup(
        ascii_lower(trim("fund_type")), policy.REQUIRED_THRESHOLDS
    )
    thresholds = funds.select(
        "fund_id", "breach_threshold", required_threshold.alias("required_threshold")
    )
    breach_counts = (
        prices.join(thresholds, "fund_id")
        .groupBy(composite_group_key("fund_id"))
        .agg(
            count_if(is_breach()).alias("stored_breaches"),
            count_if(is_breach("required_threshold")).alias("required_breaches"),
        )
        .select("key.fund_id", "stored_breaches", "required_breaches")
    )
    is_compliant = null_to_false(col("breach_threshold") == col("required_threshold"))
    return (
        thresholds.select(
            "fund_id", "required_threshold", is_compliant.alias("threshold_ok")
        )
        .join(breach_counts, "fund_id", "left")
        .fillna(0, ["stored_breaches", "required_breaches"])
    )
