"""Generate and validate an error plan before it is applied."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)

from pricewarden import policy
from pricewarden.functions.draws import permute_index, uniform
from pricewarden.functions.numeric import round_like_numpy
from pricewarden.operators.calendar import EDGE_DATES, index_dates, get_pricing_dates
from pricewarden.operators.groups import Groups
from pricewarden.operators.keyed import join_aggregates
from pricewarden.operators.ordering import with_global_row_number
from pricewarden.operators.sizing import broadcast_if_small
from pricewarden.sources.schemas import ERROR_PLAN, FUND_DAY_KEY, FUNDS, PRICES
from pricewarden.sources.scratch import materialize
from pricewarden.sources.tables import Source, read_table, read_tables

log = logging.getLogger(__name__)

SAMPLING_SEED = 99

# Error types to sample from: (kind, min relative change, max relative change, description).
ERROR_CATALOGUE = [
    ("fat_finger", 0.10, 0.60, "mistyped digit"),
    ("fat_finger", -0.90, -0.90, "decimal point one place too far left"),
    (policy.STALE_KIND, 0.0, 0.0, "price not refreshed"),
    ("fx_shock", -0.15, -0.08, "exchange rate too low"),
    ("fx_shock", 0.08, 0.15, "exchange rate too high"),
    ("liquidity_event", -0.08, -0.05, "holdings sold at a discount"),
    ("corporate_action", 0.03, 0.07, "distribution still in the price"),
    ("corporate_action", -0.07, -0.03, "new shares counted before their cash"),
]


def trading_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Index the pricing dates and flag those far enough from both ends for error injection."""
    prices = read_table(spark, source, PRICES)
    dates = prices.groupBy("price_date").agg(
        count_distinct("fund_id").alias("funds_priced")
    )
    return index_dates(dates).select(
        "price_date", "day_index", "funds_priced", "is_eligible"
    )


def with_sampled_dates(plan: DataFrame, prices: DataFrame, seed: int) -> DataFrame:
    """Add a ``drawn_date`` sampled from the eligible dates, without replacement within each fund.

    If a fund has more entries than eligible dates, those with the highest ``plan_idx`` get null.
    """
    eligible_dates = get_pricing_dates(prices).where("is_eligible")
    slot = (col("day_index") - EDGE_DATES).alias("slot")
    eligible_dates = broadcast_if_small(
        eligible_dates.select(slot, col("price_date").alias("drawn_date"))
    )
    num_slots = eligible_dates.count()

    position = col("turn")
    sampled_slot = when(
        position < num_slots,
        permute_index(position, max(num_slots, 1), seed, "fund_id"),
    )
    entries = Groups.split(plan, "fund_id").with_position(["plan_idx"], "turn").rows()
    dated_entries = entries.withColumn("slot", sampled_slot).join(
        eligible_dates, "slot", "left"
    )
    return dated_entries.drop("turn", "slot")


def sample_error_dates(
    spark: SparkSession, source: Source, seed: int = SAMPLING_SEED
) -> DataFrame:
    """Sample a reproducible random target date for every entry in the error plan."""
    plan, prices = read_tables(spark, source, ERROR_PLAN, PRICES)
    dated_entries = with_sampled_dates(plan.select("plan_idx", "fund_id"), prices, seed)
    return dated_entries.select("plan_idx", "fund_id", "drawn_date")


def draft_error_plan(
    spark: SparkSession,
    source: Source,
    errors_per_fund: int = 2,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Generate an ``error_plan`` with errors of random kind, magnitude and date for every fund.

    If a fund has more entries than eligible dates, the extra entries are kept with a null date and
    a warning is logged. These entries will not match any price.
    """
    funds, prices = read_tables(spark, source, FUNDS, PRICES)
    catalogue = array(*(struct(*map(lit, spec)) for spec in ERROR_CATALOGUE)).cast(
        "array<struct<kind: string, least: double, greatest: double, description: string>>"
    )
    error = catalogue[floor(uniform(seed, "kind", "plan_idx") * len(ERROR_CATALOGUE))]
    magnitude = error.least + uniform(seed, "size", "plan_idx") * (
        error.greatest - error.least
    )

    error_number = explode(sequence(lit(1), lit(errors_per_fund))).alias("wave")
    entries = with_global_row_number(
        funds.select("fund_id", error_number), ["wave", "fund_id"], "plan_idx", first=0
    )
    dated_entries = materialize(with_sampled_dates(entries, prices, seed))
    if undated_count := dated_entries.where(col("drawn_date").isNull()).count():
        log.warning("%d entries have no date, as too few are eligible", undated_count)
    return dated_entries.select(
        "plan_idx",
        "fund_id",
        col("drawn_date").alias("price_date"),
        error.kind.alias("kind"),
        round_like_numpy(magnitude, 4).alias("magnitude"),
        error.description.alias("description"),
    )


def unmatched_plan_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the error plan entries that have no matching price, each with a ``reason``."""
    plan, prices = read_tables(spark, source, ERROR_PLAN, PRICES)
    date_ranges = prices.groupBy("fund_id").agg(
        F.min("price_date").alias("first_date"), F.max("price_date").alias("last_date")
    )
    pricing_dates = prices.select("price_date", lit(True).alias("is_priced")).distinct()
    in_date_range = col("price_date").between(col("first_date"), col("last_date"))
    reason = (
        when(col("first_date").isNull(), "fund_without_prices")
        .when(col("is_priced").isNull(), "not_a_pricing_date")
        .when(~in_date_range, "outside_history")
        .otherwise("missing_day")
    )
    unmatched = plan.join(prices, FUND_DAY_KEY, "left_anti")
    return (
        join_aggregates(unmatched, date_ranges, ["fund_id"], "left")
        .join(pricing_dates, "price_date", "left")
        .select("plan_idx", *FUND_DAY_KEY, "kind", reason.alias("reason"))
    )
