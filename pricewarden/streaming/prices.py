"""Streaming jobs that maintain current prices and their features from the price feed."""

from operator import gt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricewarden.operators.features import with_features
from pricewarden.operators.groups import Groups
from pricewarden.operators.messages import (
    ARRIVAL_ORDER,
    get_rejected_messages,
    get_latest_valid_messages,
)
from pricewarden.policy import PEAK_WINDOW_ROWS
from pricewarden.session import run_concurrently
from pricewarden.sources.lookups import (
    read_covering_time_ranges,
    read_neighboring_prices,
)
from pricewarden.sources.schemas import (
    FEATURE_COLUMNS,
    FUND_DAY_KEY,
    FUNDS,
    LIVE_FEATURE_INPUTS,
    LIVE_FEATURES,
    LIVE_PRICES,
    PRICE_FEED,
    REJECTED_MESSAGES,
)
from pricewarden.sources.scratch import materialize
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source
from pricewarden.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    append_deduplicated,
    filter_new_or_superseding,
)


def stream_load_prices(
    spark: SparkSession, source: Source, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert each fund-day's latest valid message into ``live_prices``; quarantine invalid ones."""
    store = Store.of(spark, source)

    def process_batch(batch_df: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: append_deduplicated(
                store, REJECTED_MESSAGES, get_rejected_messages(batch_df, store[FUNDS])
            ),
            lambda: _upsert_prices(
                store, LIVE_PRICES, get_latest_valid_messages(batch_df, store[FUNDS])
            ),
        )

    pace.run(store, "load_prices", pace.follow(store, PRICE_FEED), process_batch)
    store.create(LIVE_PRICES)
    return store[LIVE_PRICES].select(
        *FUND_DAY_KEY, "feed_id", "received_at", "nav_value", "daily_return"
    )


def stream_features(
    spark: SparkSession, source: Source, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain ``live_features``, recomputing the days that a late or corrected price affects."""
    store = Store.of(spark, source)

    def process_batch(batch_df: DataFrame) -> None:
        latest_df = materialize(get_latest_valid_messages(batch_df, store[FUNDS]))
        _upsert_prices(store, LIVE_FEATURE_INPUTS, latest_df)
        # Flag every fund-day in the batch as changed, so a replayed batch still recomputes them.
        changed_keys_df = latest_df.select(*FUND_DAY_KEY, lit(True).alias("delivered"))
        prices_df = read_neighboring_prices(
            store, LIVE_FEATURE_INPUTS, latest_df, PEAK_WINDOW_ROWS - 1
        )
        prices_df = prices_df.withColumnRenamed("feed_id", "nav_id")
        # The table has one row per fund and date, so no fund can become a hot key.
        fund_groups = Groups(
            "fund_id", prices_df.join(changed_keys_df, FUND_DAY_KEY, "left")
        )
        store.upsert(
            LIVE_FEATURES, with_features(fund_groups, changed="delivered").rows()
        )

    pace.run(
        store,
        "features",
        pace.follow(store, PRICE_FEED).drop("sender", "remark"),
        process_batch,
    )
    store.create(LIVE_FEATURES)
    return store[LIVE_FEATURES].select(*FUND_DAY_KEY, *FEATURE_COLUMNS)


def _upsert_prices(store: Store, table: str, latest_df: DataFrame) -> None:
    if store.exists(table):
        latest_df = materialize(latest_df)
        stored_df = read_covering_time_ranges(store, table, latest_df, "price_date")
        latest_df = filter_new_or_superseding(
            latest_df, stored_df, FUND_DAY_KEY, ARRIVAL_ORDER, gt
        )
    store.upsert(table, latest_df.sortWithinPartitions("price_date"))
