"""Standalone jobs for the outlier models and the nearest-neighbour search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, lit, size, try_divide, try_element_at

from pricewarden import policy
from pricewarden.operators.features import (
    PRICE_SPACE,
    group_prices_by_fund,
    build_model_points,
    standardize_features,
    with_features,
)
from pricewarden.operators.groups import Groups
from pricewarden.operators.isolation_forest import FOREST
from pricewarden.operators.local_outlier_factor import LOF
from pricewarden.operators.neighbours import nearest_neighbours, neighbours_across_tasks
from pricewarden.operators.outliers import with_outlier_scores
from pricewarden.sources.schemas import FUNDS, PRICES
from pricewarden.sources.scratch import materialize
from pricewarden.sources.tables import Source, read_tables


def isolation_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every price with its fund's isolation forest and flag the fund's top 3%."""
    return with_outlier_scores(
        _load_model_points(spark, source), PRICE_SPACE, [FOREST]
    ).select(
        "nav_id",
        "fund_id",
        "raw_score",
        FOREST.scaled_score().alias("isolation_score"),
        FOREST.is_flagged().alias("iso_flag"),
    )


def lof_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every price by its local outlier factor within its fund and flag the fund's top 3%."""
    return with_outlier_scores(
        _load_model_points(spark, source), PRICE_SPACE, [LOF]
    ).select(
        "nav_id",
        "fund_id",
        "lof",
        LOF.scaled_score().alias("lof_score"),
        LOF.is_flagged().alias("lof_flag"),
    )


def nearest_fund_days(
    spark: SparkSession, source: Source, k: int = policy.NUM_NEIGHBOURS
) -> DataFrame:
    """Return each price's ``k`` nearest neighbours within its fund, ordered by distance."""
    total_distance = aggregate(
        "distances", lit(0.0), lambda acc, distance: acc + distance
    )
    return nearest_neighbours(_load_model_points(spark, source), PRICE_SPACE, k).select(
        "nav_id",
        "fund_id",
        "neighbour_ids",
        try_element_at("distances", lit(-1)).alias("k_distance"),
        try_divide(total_distance, size("distances")).alias("mean_distance"),
    )


def similar_days_in_asset_class(
    spark: SparkSession,
    source: Source,
    k: int = policy.NUM_NEIGHBOURS,
    reach: float = 0.6,
) -> DataFrame:
    """Return each price's approximate ``k`` nearest neighbours across all funds in its asset class.

    Regardless of size, each asset class is partitioned into cells that are searched in parallel. A
    point also probes other cells within ``reach`` times the distance to its farthest neighbour in
    its own cell. The default gives over 95% recall, and ``reach=1`` makes the search exact.
    """
    points = _load_model_points(spark, source, "asset_class").drop("fund_id").rows()
    points = materialize(points.withColumn("fitted", lit(True)))
    return neighbours_across_tasks(points, "asset_class", PRICE_SPACE, k, reach).select(
        "nav_id",
        "asset_class",
        "neighbour_ids",
        try_element_at("distances", lit(-1)).alias("k_distance"),
    )


def _load_model_points(
    spark: SparkSession, source: Source, *fund_columns: str
) -> Groups:
    prices_by_fund = group_prices_by_fund(
        *read_tables(spark, source, PRICES, FUNDS), *fund_columns
    )
    points = standardize_features(build_model_points(with_features(prices_by_fund)))
    return points.select("nav_id", "fund_id", *fund_columns, *PRICE_SPACE.features)
