"""Exact, incrementally maintained feature means, standard deviations and tail cutoffs per fund.

``baseline_months`` holds a summary per fund, month and feature. When prices change, only the
affected months' summaries are recomputed, and the affected funds' baselines are merged from
summaries alone. The prices of an unchanged month are rescanned only if the cutoff drops below the
values retained in its summary.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    struct,
    transform,
    when,
)

from pricewarden.operators.features import has_features, model_feature_columns
from pricewarden.operators.keyed import union_all
from pricewarden.operators.summaries import (
    may_omit_candidates,
    merge_summaries,
    truncate_largest_values,
    summary,
)
from pricewarden.plans.features.trailing import merge_delivery, update_features
from pricewarden.policy import FLAG_QUANTILE
from pricewarden.session import run_concurrently
from pricewarden.sources.followers import Follower
from pricewarden.sources.lookups import (
    get_fund_months,
    read_fund_months,
    matching,
    with_month,
    without,
)
from pricewarden.sources.schemas import (
    BASELINE_MONTHS,
    FUND_BASELINES,
    FUND_MONTH_KEY,
    PRICES,
)
from pricewarden.sources.scratch import materialize
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source

_SERIES_KEY = ["fund_id", "feature"]


def maintain_fund_baselines(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the ``nav_feed`` batch into the prices, then run ``catch_up_baselines``."""
    store = Store.of(spark, source)
    merge_delivery(store)
    return catch_up_baselines(spark, store)


def catch_up_baselines(spark: SparkSession, source: Source) -> DataFrame:
    """Sync ``fund_baselines`` with the stored prices, whichever jobs changed them, and return it.

    Each row describes one of the four unscaled detector features over a fund's prices after the
    warm-up period: count, mean, sample and population standard deviation, and the exact 97th
    percentile of the absolute values. The result matches a full recomputation, even after an
    interrupted run or a replayed batch.
    """
    store = Store.of(spark, source)
    update_features(store)
    follower = Follower(store, FUND_BASELINES, [PRICES])
    if not follower.is_current:
        if (changed_prices := follower.changes(PRICES)) is None:
            write, baselines = store.replace, _aggregate_baselines(
                _build_monthly_summaries(store[PRICES])
            )
        else:
            write, baselines = store.upsert, _recompute_baselines(
                store, get_fund_months(changed_prices)
            )
        monthly_summaries = baselines.select(*_SERIES_KEY, inline("fresh"))
        run_concurrently(
            spark,
            lambda: write(BASELINE_MONTHS, monthly_summaries),
            lambda: write(FUND_BASELINES, baselines),
        )
        follower.caught_up()
    return store[FUND_BASELINES].where(col("points") > 0)


def _recompute_baselines(store: Store, changed_months: DataFrame) -> DataFrame:
    """Return the ``_aggregate_baselines`` result for the funds in ``changed_months``."""

    def read_stored_summaries(
        funds: DataFrame, excluded_months: DataFrame
    ) -> DataFrame:
        def filter_summaries(df: DataFrame) -> DataFrame:
            df = without(
                matching(df, funds, ["fund_id"]), excluded_months, FUND_MONTH_KEY
            )
            return df.repartition("fund_id")

        return store.gathered(BASELINE_MONTHS, filter_summaries)

    def recompute_for_months(months: DataFrame) -> DataFrame:
        new_summaries = _build_monthly_summaries(
            read_fund_months(store, PRICES, months)
        )
        return _aggregate_baselines(
            union_all([new_summaries, read_stored_summaries(months, months)])
        )

    baselines = recompute_for_months(changed_months)
    unresolved_series = baselines.where("unsure").select(*_SERIES_KEY, "bracket")
    if unresolved_series.isEmpty():
        return baselines
    incomplete_summaries = (
        read_stored_summaries(unresolved_series, changed_months)
        .join(unresolved_series, _SERIES_KEY)
        .where(may_omit_candidates())
    )
    rescan_months = incomplete_summaries.select(FUND_MONTH_KEY).unionByName(
        matching(changed_months, unresolved_series, ["fund_id"])
    )
    exact_baselines = without(baselines, unresolved_series, ["fund_id"])
    return exact_baselines.unionByName(
        recompute_for_months(materialize(rescan_months.distinct()))
    )


def _aggregate_baselines(summaries: DataFrame) -> DataFrame:
    """Merge summaries into a baseline per series, with new ones truncated for storage in ``fresh``."""
    summary_struct = struct(
        *(name for name in summaries.columns if name not in {*_SERIES_KEY, "is_fresh"})
    )
    new_summaries = collect_list(when(col("is_fresh"), summary_struct))
    truncated_summaries = transform(
        "fresh", lambda x: x.withField("largest", truncate_largest_values(x["largest"]))
    )
    baselines = merge_summaries(
        summaries, _SERIES_KEY, FLAG_QUANTILE, fresh=new_summaries
    )
    return materialize(baselines.withColumn("fresh", truncated_summaries))


def _build_monthly_summaries(prices: DataFrame) -> DataFrame:
    """Summarise each feature per fund and month.

    A fund has one price per date, so the monthly arrays are small. A month may have no feature
    values at all. Repartitioning by fund lets the summary merge reuse the same shuffle.
    """
    feature_columns = {
        name: when(has_features(), value)
        for name, value in model_feature_columns().items()
    }
    features = (
        with_month(prices)
        .withColumns(feature_columns)
        .select(*FUND_MONTH_KEY, *feature_columns)
    )
    summary_structs = (
        struct(lit(name).alias("feature"), *summary(col(name)))
        for name in feature_columns
    )
    monthly = features.repartition("fund_id").groupBy(FUND_MONTH_KEY)
    monthly = monthly.agg(array(*summary_structs).alias("features"))
    return monthly.select(
        *FUND_MONTH_KEY, inline("features"), lit(True).alias("is_fresh")
    )
