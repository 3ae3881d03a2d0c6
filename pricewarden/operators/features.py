"""Rolling features over each fund's price history, and the model inputs derived from them."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, try_divide, when

from pricewarden import policy
from pricewarden.functions.numeric import finite_or_null, null_to_zero
from pricewarden.kernels.arrays import FeatureSpace
from pricewarden.operators.groups import Groups
from pricewarden.operators.ordering import trailing_window
from pricewarden.operators.statistics import scaled_feature_columns, scaling_aggregates

# A fund has one price per date. If a date is duplicated, the id is a deterministic tiebreaker.
PRICE_ORDER = ["price_date", "nav_id"]

# Maps the four model features to their column names after per-fund standardization.
MODEL_FEATURES = {
    "daily_return": "return_scaled",
    "rolling_volatility": "volatility_scaled",
    "tracking_error": "tracking_scaled",
    "drawdown": "drawdown_scaled",
}
PRICE_SPACE = FeatureSpace("nav_id", list(MODEL_FEATURES.values()))


def filter_known_funds(
    df: DataFrame, funds: DataFrame, *fund_columns: str
) -> DataFrame:
    """Keep the rows whose fund is in the fund master, adding ``fund_columns`` from it.

    The master grows with the data, so there is no broadcast hint: Spark broadcasts it while its
    measured size allows and otherwise shuffles, with adaptive execution splitting skewed funds.
    """
    return df.join(funds.select("fund_id", *fund_columns), "fund_id")


def group_prices_by_fund(
    prices: DataFrame, funds: DataFrame, *fund_columns: str
) -> Groups:
    """Group prices by fund, keeping only the funds in the fund master."""
    histories = Groups.split(prices, "fund_id").spread()
    return histories.map(lambda df: filter_known_funds(df, funds, *fund_columns))


def with_features(histories: Groups, changed: str | None = None) -> Groups:
    """Add ``rolling_volatility``, ``tracking_error``, ``drawdown`` and ``return_7d_avg``.

    Windows are row-based and end at the current row. The standard deviations and the average need
    a full window of finite values, and all features are null where the volatility is null. If
    ``changed`` names a boolean column, only rows whose windows include a changed row are kept.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        def aggregate_full_window(aggregate, column: str, window_size: int) -> Column:
            frame = trailing_window(window, window_size)
            return when(
                count(column).over(frame) == window_size, aggregate(column).over(frame)
            )

        longest_window = trailing_window(window, policy.PEAK_WINDOW_ROWS)
        columns = {
            "rolling_volatility": aggregate_full_window(
                stddev_samp, "_return", policy.VOLATILITY_WINDOW_ROWS
            ),
            "tracking_error": aggregate_full_window(
                stddev_samp, "_active", policy.VOLATILITY_WINDOW_ROWS
            ),
            "return_7d_avg": aggregate_full_window(
                avg, "_return", policy.SHORT_AVERAGE_WINDOW_ROWS
            ),
            "_peak": F.max("_nav").over(longest_window),
        }
        return columns | (
            {"_affected": F.max(changed).over(longest_window)} if changed else {}
        )

    feature_groups = histories.with_columns(
        _nav=finite_or_null("nav_value"),
        _return=finite_or_null("daily_return"),
        _active=finite_or_null("daily_return") - finite_or_null("benchmark_return"),
    ).with_trailing(PRICE_ORDER, policy.PEAK_WINDOW_ROWS - 1, build_window_columns)
    if changed:
        feature_groups = feature_groups.where(col("_affected"))
    return feature_groups.with_columns(
        drawdown=when(has_features(), try_divide(col("_nav") - col("_peak"), "_peak")),
        return_7d_avg=when(has_features(), col("return_7d_avg")),
    ).drop("_nav", "_return", "_active", "_peak", "_affected")


def has_features() -> Column:
    return col("rolling_volatility").isNotNull()


def model_feature_columns() -> dict[str, Column]:
    """Return the unscaled model features, replacing null and non-finite values with 0."""
    return {name: null_to_zero(finite_or_null(name)) for name in MODEL_FEATURES}


def build_model_points(feature_groups: Groups) -> Groups:
    """Return the rows to score: those past the warm-up period, with ``model_feature_columns``."""
    return feature_groups.where(has_features()).with_columns(**model_feature_columns())


def standardize_features(
    points: Groups, fit_condition: Column | None = None, **extra_aggregates: Column
) -> Groups:
    """Add the features standardized by each fund's mean and standard deviation.

    The statistics come from the rows matching ``fit_condition`` (all rows by default). They are
    kept as columns, along with any per-fund ``extra_aggregates`` computed in the same pass.
    """
    points_with_stats = points.with_totals(
        **scaling_aggregates(MODEL_FEATURES, fit_condition), **extra_aggregates
    )
    return points_with_stats.with_columns(**scaled_feature_columns(MODEL_FEATURES))
