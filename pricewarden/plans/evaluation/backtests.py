"""Backtests of the anomaly detectors, individually and in combination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from pricewarden.functions.prices import error_kind
from pricewarden.operators.keyed import union_all
from pricewarden.plans.detection.scoring import score_prices
from pricewarden.plans.drills.injection import (
    compute_planned_changes,
    apply_planned_changes,
)
from pricewarden.sources.schemas import (
    ERROR_PLAN,
    FEATURE_INPUTS,
    FUND_DAY_KEY,
    FUNDS,
    PRICES,
)
from pricewarden.sources.scratch import materialize
from pricewarden.sources.tables import Source, read_tables


def injection_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Inject the planned errors into a copy of the prices and count detector hits by error type.

    Hits with ``error_kind`` 'none' are false positives.
    """
    plan, prices, funds = read_tables(spark, source, ERROR_PLAN, PRICES, FUNDS)
    injected = apply_planned_changes(prices, compute_planned_changes(plan, prices))
    injected = injected.withColumn("error_kind", error_kind())
    injected = materialize(
        injected.select("nav_id", *FUND_DAY_KEY, *FEATURE_INPUTS, "error_kind")
    )
    scored = score_prices(injected, funds, ["error_kind"])
    flags = scored.select("error_kind", "z_flag", "lof_flag", "is_breach", "iso_flag")

    non_forest_flag = col("z_flag") | col("lof_flag") | col("is_breach")
    return (
        union_all([injected.select("error_kind", "nav_id"), flags])
        .groupBy("error_kind")
        .agg(
            count("nav_id").alias("prices"),
            count("z_flag").alias("scored"),
            count_if("z_flag").alias("z_hits"),
            count_if("lof_flag").alias("lof_hits"),
            count_if("is_breach").alias("breach_hits"),
            count_if(non_forest_flag).alias("other_hits"),
            count_if("iso_flag").alias("forest_hits"),
            count_if(non_forest_flag | col("iso_flag")).alias("all_hits"),
        )
    )


def detector_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Count the scored prices for each combination of detector flags."""
    scored = score_prices(
        *read_tables(spark, source, PRICES, FUNDS), ["is_injected_anomaly"]
    )
    return scored.groupBy("z_flag", "lof_flag", "is_breach").agg(
        count("*").alias("prices"),
        count_if("is_injected_anomaly").alias("labelled"),
        count_if("iso_flag").alias("forest_flagged"),
    )
