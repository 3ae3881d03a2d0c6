"""Run all four detectors and combine their outputs into one risk score per price."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, stddev_samp

from pricewarden.functions.numeric import zero_stddev_if_constant
from pricewarden.functions.risk import (
    exceeds_z_limit,
    breach_magnitude,
    is_breach,
    risk_score,
)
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
from pricewarden.operators.outliers import with_outlier_scores
from pricewarden.operators.statistics import z_score


def build_detector_input(
    prices: DataFrame,
    funds: DataFrame,
    passthrough_columns: Sequence[str] = (),
    stored_features: bool = False,
) -> Groups:
    """Return prices after the warm-up with their return, threshold, z-score and scaled features.

    ``passthrough_columns`` are included in the output but not used by the models. If
    ``stored_features`` is true, features are read from ``prices`` instead of being recomputed.
    """
    prices_by_fund = group_prices_by_fund(prices, funds, "breach_threshold")
    points = standardize_features(
        build_model_points(
            prices_by_fund if stored_features else with_features(prices_by_fund)
        ),
        deviation=stddev_samp("daily_return"),
        least=F.min("daily_return"),
        greatest=F.max("daily_return"),
    )
    stddev = zero_stddev_if_constant(col("deviation"), col("least"), col("greatest"))
    return points.with_columns(deviation=stddev).select(
        "nav_id",
        "fund_id",
        "daily_return",
        "breach_threshold",
        z_score(col("daily_return"), mean="daily_return_mean").alias("z_score"),
        *PRICE_SPACE.features,
        *passthrough_columns,
    )


def score_prices(
    prices: DataFrame,
    funds: DataFrame,
    passthrough_columns: Sequence[str] = (),
    stored_features: bool = False,
) -> DataFrame:
    """Return prices after the warm-up with each detector's score and flag, plus ``risk_score``.

    Feature computation, scaling and both models share a single shuffle by fund.
    """
    points = build_detector_input(prices, funds, passthrough_columns, stored_features)
    detector_columns = {
        "isolation_score": FOREST.scaled_score(),
        "lof_score": LOF.scaled_score(),
        "iso_flag": FOREST.is_flagged(),
        "lof_flag": LOF.is_flagged(),
        "z_flag": exceeds_z_limit(),
        "is_breach": is_breach(),
        "breach_magnitude": breach_magnitude(),
    }
    ensemble_columns = {
        "is_statistical_flag": col("z_flag") | col("iso_flag") | col("lof_flag"),
        "risk_score": risk_score(),
    }
    scored = with_outlier_scores(points, PRICE_SPACE, [FOREST, LOF])
    return scored.withColumns(detector_columns).withColumns(ensemble_columns)
