"""Streaming alerts and hourly counts for price messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval

from pricewarden.functions.dates import hour_start
from pricewarden.functions.numeric import finite_or_null
from pricewarden.functions.risk import (
    exceeds_z_limit,
    breach_magnitude,
    is_breach,
    abs_daily_return,
)
from pricewarden.operators.features import filter_known_funds
from pricewarden.operators.statistics import compute_return_baselines, z_score
from pricewarden.sources.schemas import (
    BREACH_ALERTS,
    COUNTED_MESSAGES,
    FUND_DAY_KEY,
    FUNDS,
    HOURLY_BREACHES,
    PRICE_FEED,
    PRICES,
    RETURN_BASELINES,
    Z_ALERTS,
)
from pricewarden.sources.scratch import materialize
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source
from pricewarden.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    append_deduplicated,
    read_covering_time_ranges,
    matching,
)

_MESSAGE_COLUMNS = ["feed_id", *FUND_DAY_KEY, "received_at"]


def stream_breach_alerts(
    spark: SparkSession, source: Source, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append one alert to ``breach_alerts`` for each message that exceeds its fund's threshold."""
    store = Store.of(spark, source)

    def process_batch(batch_df: DataFrame) -> None:
        breaches_df = filter_known_funds(
            batch_df, store[FUNDS], "breach_threshold"
        ).where(is_breach())
        alerts_df = breaches_df.select(
            *_MESSAGE_COLUMNS, breach_magnitude().alias("breach_magnitude")
        )
        append_deduplicated(store, BREACH_ALERTS, alerts_df)

    pace.run(store, BREACH_ALERTS, _read_returns_stream(store, pace), process_batch)
    store.create(BREACH_ALERTS)
    return store[BREACH_ALERTS]


def stream_z_alerts(
    spark: SparkSession, source: Source, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append one alert to ``z_alerts`` for each return that is a z-score outlier for its fund.

    Baselines are computed from stored prices and saved on the first run, so restarts reuse them.
    """
    store = Store.of(spark, source)
    if not store.exists(RETURN_BASELINES):
        store.replace(
            RETURN_BASELINES, compute_return_baselines(store[PRICES], "fund_id")
        )
    baselines_df = store[RETURN_BASELINES]

    def process_batch(batch_df: DataFrame) -> None:
        z_score_col = z_score(finite_or_null("daily_return")).alias("z_score")
        scored_df = batch_df.join(baselines_df, "fund_id").select(
            *_MESSAGE_COLUMNS, z_score_col
        )
        append_deduplicated(store, Z_ALERTS, scored_df.where(exceeds_z_limit()))

    pace.run(store, Z_ALERTS, _read_returns_stream(store, pace), process_batch)
    store.create(Z_ALERTS)
    return store[Z_ALERTS].drop("received_at")


def stream_hourly_breaches(
    spark: SparkSession, source: Source, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain hourly message and breach counts per asset class to monitor market stress."""
    store = Store.of(spark, source)

    def process_batch(batch_df: DataFrame) -> None:
        flagged_df = filter_known_funds(
            batch_df, store[FUNDS], "asset_class", "breach_threshold"
        ).select(
            "feed_id",
            "received_at",
            "asset_class",
            abs_daily_return().alias("abs_return"),
            is_breach().alias("is_breach"),
        )
        append_deduplicated(store, COUNTED_MESSAGES, flagged_df)
        # Recompute the affected hours instead of incrementing them, to avoid double counting.
        hour_col = hour_start("received_at").alias("hour_start")
        affected_hours_df = materialize(batch_df.select(hour_col).distinct())
        hour_end = col("hour_start") + make_dt_interval(hours=lit(1))
        messages_df = read_covering_time_ranges(
            store, COUNTED_MESSAGES, affected_hours_df, "hour_start", hour_end
        )
        hourly_counts_df = (
            matching(
                messages_df.select("*", hour_col), affected_hours_df, ["hour_start"]
            )
            .groupBy("asset_class", "hour_start")
            .agg(
                count("*").alias("messages"),
                count_if("is_breach").alias("breaches"),
                F.max("abs_return").alias("max_abs_return"),
            )
        )
        store.upsert(HOURLY_BREACHES, hourly_counts_df)

    pace.run(store, HOURLY_BREACHES, _read_returns_stream(store, pace), process_batch)
    store.create(HOURLY_BREACHES)
    return store[HOURLY_BREACHES]


def _read_returns_stream(store: Store, pace: Pace) -> DataFrame:
    return pace.follow(store, PRICE_FEED).select(*_MESSAGE_COLUMNS, "daily_return")
