"""Inject the errors defined in an error plan into the price table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pricewarden import policy
from pricewarden.functions.numeric import round_like_python, bind_once
from pricewarden.kernels.replay import FINAL_PRICES_SCHEMA, replay
from pricewarden.operators.calendar import get_pricing_dates
from pricewarden.operators.groups import Groups
from pricewarden.operators.keyed import union_all, apply_updates
from pricewarden.operators.ordering import cumulative_window
from pricewarden.operators.sizing import broadcast_if_small
from pricewarden.plans.drills.planning import unmatched_plan_entries
from pricewarden.session import run_concurrently
from pricewarden.sources.lookups import matching
from pricewarden.sources.schemas import (
    APPLIED_ENTRIES,
    ERROR_PLAN,
    FUND_DAY_KEY,
    PLANTED_ERRORS,
    PRICES,
    UNMATCHED_ENTRIES,
)
from pricewarden.sources.scratch import materialize
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source, create_literal_df

log = logging.getLogger(__name__)

# Duration of a stale price, in pricing dates, for entries with an even or odd plan_idx.
STALE_DATES_EVEN = 5
STALE_DATES_ODD = 7

_SEGMENT_KEY = ["fund_id", "stretch"]


def compute_planned_changes(plan: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the final NAV, return, label and ``plan_idx`` of every price the plan affects.

    A stale entry forward-fills its date's NAV over the following pricing dates and sets their
    returns to zero; any other entry scales a single NAV by ``1 + magnitude``. Entries compound and
    are rounded at each step, so they must be applied in order. They only interact within a segment
    (the ``stretch`` column): a run of one fund's dates linked by stale entries. Each segment is
    reduced with a column expression. Segments whose entries might not fit in one array, which only
    occur in skewed funds, are streamed through ``mapInArrow`` instead.
    """
    steps = Groups.split(_build_injection_steps(plan, prices), "fund_id", sized_by=plan)
    daily_return = when(col("kind") == policy.STALE_KIND, 0.0).otherwise(
        col("magnitude")
    )
    labels = plan.select(
        "plan_idx",
        daily_return.alias("daily_return"),
        col("kind").alias("anomaly_type"),
    )
    return (
        steps.map(_apply_steps_by_aggregation, _apply_steps)
        .rows()
        .join(labels, "plan_idx")
    )


def apply_planned_changes(prices: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all prices, with the planned changes applied and labelled as injected."""
    return apply_updates(prices, _label_as_injected(changes), "nav_id")


def inject_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Atomically apply new plan entries to the price table and return the affected prices.

    Entries with no matching price are written to ``unmatched_plan_entries``. Every entry is
    recorded in ``applied_entries`` with a commit label, and counts as applied once a price update
    with that label is committed. The job is idempotent: no entry is applied twice, even after an
    interrupted run or when the plan is extended.
    """
    store = Store.of(spark, source)
    plan = _get_unapplied_entries(store)
    entry_count, fingerprint = plan.select(
        count("*"), F.hex(bit_xor("entry_hash"))
    ).first()
    if not entry_count and store.exists(APPLIED_ENTRIES):
        log.info("every entry of the error plan has already been applied")
        updated_prices = store[PRICES]
        changes = create_literal_df(spark, [], "nav_id long, plan_idx long")
    else:
        commit_label = f"plan_{fingerprint or 0}"
        tables = {ERROR_PLAN: plan, PRICES: store[PRICES]}
        changes, *_ = run_concurrently(
            spark,
            lambda: store.replace(
                PLANTED_ERRORS, compute_planned_changes(plan, tables[PRICES])
            ),
            lambda: store.replace(
                UNMATCHED_ENTRIES, unmatched_plan_entries(spark, tables)
            ),
            lambda: store.append(
                APPLIED_ENTRIES, plan.withColumn("label", lit(commit_label))
            ),
        )
        updated_prices = store.update(PRICES, _label_as_injected(changes), commit_label)
    return updated_prices.join(changes.select("nav_id", "plan_idx"), "nav_id").select(
        "nav_id",
        *FUND_DAY_KEY,
        "nav_value",
        "daily_return",
        "total_net_assets",
        "anomaly_type",
        "plan_idx",
    )


def _label_as_injected(changes: DataFrame) -> DataFrame:
    return changes.drop("plan_idx").withColumn("is_injected_anomaly", lit(True))


def _get_unapplied_entries(store: Store) -> DataFrame:
    entry_hash = xxhash64("plan_idx", *FUND_DAY_KEY, "kind", "magnitude")
    plan = store[ERROR_PLAN].withColumn("entry_hash", entry_hash)
    if not store.exists(APPLIED_ENTRIES):
        return plan
    applied = store[APPLIED_ENTRIES].where(col("label").isin(*store.labels(PRICES)))
    return materialize(plan.join(applied, ["plan_idx", "entry_hash"], "left_anti"))


def _build_injection_steps(plan: DataFrame, prices: DataFrame) -> DataFrame:
    """Union the affected prices and matched plan entries, each with its ``day`` and ``stretch``."""
    calendar = get_pricing_dates(prices).select(
        "price_date", col("day_index").alias("day")
    )
    indexed_prices = prices.join(broadcast_if_small(calendar), "price_date")
    duration = (
        when(col("kind") != policy.STALE_KIND, 1)
        .when(col("plan_idx") % 2 == 0, STALE_DATES_EVEN)
        .otherwise(STALE_DATES_ODD)
    )
    entries = materialize(
        plan.join(
            matching(indexed_prices, plan, FUND_DAY_KEY).select(*FUND_DAY_KEY, "day"),
            FUND_DAY_KEY,
        )
        .withColumns({"length": duration, "factor": 1 + col("magnitude")})
        .select("plan_idx", "fund_id", "day", "length", "factor")
    )

    # The aggregation below leaves at most one row per fund and date, however skewed the plan is.
    join_keys = ["fund_id", "day"]
    covered_days = sequence("day", col("day") + col("length") - 1)
    days = entries.select("fund_id", posexplode(covered_days).alias("offset", "day"))
    indexed_prices = matching(indexed_prices, days, join_keys)
    days = days.groupBy(join_keys).agg((F.max("offset") == 0).alias("starts_stretch"))
    window = cumulative_window(Window.partitionBy("fund_id").orderBy("day"))
    segments = days.select(
        *join_keys, count_if("starts_stretch").over(window).alias("stretch")
    )
    targets = materialize(
        indexed_prices.select(*join_keys, "nav_id", "nav_value").join(
            segments, join_keys
        )
    )
    return union_all(
        [targets, entries.join(targets.select(*join_keys, "stretch"), join_keys)]
    )


def _apply_steps_by_aggregation(steps: DataFrame) -> DataFrame:
    def apply_entry(prices: Column, entry: Column) -> Column:
        def update_prices(nav: Column) -> Column:
            def update_price(price: Column) -> Column:
                is_covered = price.day.between(entry.day, entry.day + entry.length - 1)
                updated = price.withField("nav_value", nav).withField(
                    "plan_idx", entry.plan_idx
                )
                return when(is_covered, updated).otherwise(price)

            return transform(prices, update_price)

        def compute_new_nav(nav: Column) -> Column:
            scaled_nav = round_like_python(nav * entry.factor, policy.NAV_DECIMALS)
            return when(entry.length == 1, scaled_nav).otherwise(nav)

        start_nav = F.filter(prices, lambda price: price.day == entry.day)[0].nav_value
        return bind_once(bind_once(start_nav, compute_new_nav), update_prices)

    is_price = col("plan_idx").isNull()
    prices = collect_list(when(is_price, struct("day", *FINAL_PRICES_SCHEMA.names)))
    entries = collect_list(
        when(~is_price, struct("plan_idx", "day", "length", "factor"))
    )
    final_prices = aggregate(sort_array(entries), prices, apply_entry).alias("final")
    return (
        steps.groupBy(_SEGMENT_KEY)
        .agg(final_prices)
        .select(inline("final"))
        .drop("day")
    )


def _apply_steps(steps: DataFrame) -> DataFrame:
    keyed_steps = materialize(
        steps.withColumn("stretch", concat_ws(":", *_SEGMENT_KEY))
    )
    return (
        Groups.split(keyed_steps, "stretch")
        .map(_apply_steps_by_aggregation, _apply_steps_by_streaming)
        .rows()
    )


def _apply_steps_by_streaming(steps: DataFrame) -> DataFrame:
    sorted_steps = steps.repartition(*_SEGMENT_KEY).sortWithinPartitions(
        "fund_id", "plan_idx"
    )
    return sorted_steps.mapInArrow(replay, from_arrow_schema(FINAL_PRICES_SCHEMA))
