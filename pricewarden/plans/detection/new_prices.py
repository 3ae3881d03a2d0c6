"""Score new feed prices with models fitted only on each fund's stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_date

from pricewarden.operators.features import (
    MODEL_FEATURES,
    PRICE_SPACE,
    group_prices_by_fund,
    build_model_points,
    standardize_features,
    with_features,
)
from pricewarden.operators.groups import Groups
from pricewarden.operators.isolation_forest import FOREST
from pricewarden.operators.local_outlier_factor import LOF
from pricewarden.operators.messages import get_latest_valid_messages
from pricewarden.operators.outliers import with_outlier_scores
from pricewarden.operators.statistics import scaled_feature_columns, scaling_aggregates
from pricewarden.sources.schemas import (
    FEATURE_INPUTS,
    FUND_DAY_KEY,
    FUND_FORESTS,
    FUNDS,
    PRICE_FEED,
    PRICES,
)
from pricewarden.sources.scratch import materialize
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source, read_tables


def fit_fund_forests(spark: SparkSession, source: Source) -> DataFrame:
    """Fit an isolation forest per fund and save it to ``fund_forests`` with scaling and cutoff."""
    store = Store.of(spark, source)
    unscaled_points = build_model_points(
        with_features(group_prices_by_fund(store[PRICES], store[FUNDS]))
    )
    points = standardize_features(unscaled_points, days=count("*")).where(
        col("days") >= 2
    )
    forests = FOREST.fit(
        points, PRICE_SPACE, ["days", *scaling_aggregates(MODEL_FEATURES)]
    )
    return store.replace(FUND_FORESTS, forests).select("fund_id", "days", "cutoff")


def score_new_prices_forest(spark: SparkSession, source: Source) -> DataFrame:
    """Score new feed prices with the saved isolation forests, fitting them first if none exist."""
    store = Store.of(spark, source)
    if not store.exists(FUND_FORESTS):
        fit_fund_forests(spark, store)
    forests = store[FUND_FORESTS]
    new_points = (
        _load_stored_and_new_points(spark, store)
        .rows()
        .where("is_new")
        .join(forests.drop("forest"), "fund_id")
        .withColumns(scaled_feature_columns(MODEL_FEATURES))
        .select("nav_id", *FUND_DAY_KEY, "cutoff", *PRICE_SPACE.features)
    )
    return FOREST.apply(
        forests, materialize(new_points), "fund_id", PRICE_SPACE
    ).select(
        *FUND_DAY_KEY,
        "raw_score",
        "cutoff",
        (col("raw_score") > col("cutoff")).alias("iso_flag")
    )


def score_new_prices_lof(spark: SparkSession, source: Source) -> DataFrame:
    """Score new feed prices by their local outlier factor relative to the fund's stored prices."""
    is_stored = ~col("is_new")
    points = (
        standardize_features(
            _load_stored_and_new_points(spark, source),
            is_stored,
            stored=count_if(is_stored),
        )
        .where(col("stored") > LOF.neighbours)
        .select("nav_id", *FUND_DAY_KEY, "is_new", *PRICE_SPACE.features)
    )
    scored = with_outlier_scores(points, PRICE_SPACE, [LOF], fitted=is_stored)
    return scored.where("is_new").select(
        *FUND_DAY_KEY, "lof", LOF.is_flagged().alias("lof_flag")
    )


def _load_stored_and_new_points(spark: SparkSession, source: Source) -> Groups:
    """Compute features over the stored prices plus later feed prices, marked ``is_new``."""
    prices, funds, feed = read_tables(spark, source, PRICES, FUNDS, PRICE_FEED)
    last_dates = prices.groupBy("fund_id").agg(F.max("price_date").alias("last_date"))
    # New prices have no id yet, so use the date, which is unique among a fund's new prices.
    placeholder_id = unix_date("price_date").cast("long").alias("nav_id")
    new_prices = materialize(
        get_latest_valid_messages(feed, funds)
        .join(last_dates, "fund_id")
        .where(col("price_date") > col("last_date"))
        .select(
            placeholder_id, *FUND_DAY_KEY, *FEATURE_INPUTS, lit(True).alias("is_new")
        )
    )
    stored_prices = prices.select(
        "nav_id", *FUND_DAY_KEY, *FEATURE_INPUTS, lit(False).alias("is_new")
    )
    prices_by_fund = Groups.split(
        stored_prices.unionByName(new_prices), "fund_id"
    ).spread()
    return build_model_points(with_features(prices_by_fund))
