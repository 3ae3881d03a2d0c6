"""Classification of pricing errors by type, trained on previously injected errors."""

import logging
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, when

from pricewarden import policy
from pricewarden.functions.numeric import finite_or_null, null_to_false, null_to_zero
from pricewarden.functions.prices import nav_deviation, error_kind, return_deviation
from pricewarden.functions.risk import abs_daily_return
from pricewarden.functions.text import map_lookup
from pricewarden.operators.features import PRICE_ORDER
from pricewarden.operators.groups import Groups
from pricewarden.sources.schemas import FUND_DAY_KEY, PRICES
from pricewarden.sources.scratch import materialize
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source

log = logging.getLogger(__name__)

FIRST_PREDICTED_DATE = date(2025, 5, 1)

# Absolute returns use 1% bins up to 20% and coarser bins above; deviations use log-scale bins.
_MOVE_BIN_EDGES = [0.003, *(percent / 100 for percent in range(1, 21)), 0.3, 0.5]
_GAP_BIN_EDGES = [1e-6, 1e-4, 1e-2]

_FEATURE_COLUMNS = [
    "move",
    "signed_move",
    "asset_gap",
    "unbacked",
    "return_gap",
    "frozen",
]
# Maximum number of classes for the decision tree.
MAX_KINDS = 1000


def error_kind_classifier(
    spark: SparkSession, source: Source, first_date: date = FIRST_PREDICTED_DATE
) -> DataFrame:
    """Train on the prices before ``first_date``, save the model and classify the rest."""
    store = Store.of(spark, source)
    features = materialize(build_classifier_features(store[PRICES]))
    inference_df = features.where(col("price_date") >= first_date).drop("error_kind")
    model = fit_classifier(features.where(col("price_date") < first_date))
    if model is None:
        predictions = inference_df.withColumn(
            "predicted_kind", lit(policy.NO_ERROR_KIND)
        )
    else:
        model_path = f"{store.root}/error_kind_models/{first_date}-{uuid.uuid4().hex}"
        model.save(model_path)
        log.info("saved the classifier to %s", model_path)
        predictions = PipelineModel.load(model_path).transform(inference_df)
    return predictions.select("nav_id", *FUND_DAY_KEY, "predicted_kind")


def build_classifier_features(prices: DataFrame) -> DataFrame:
    """Build binned features for each price, without lookahead past its date.

    The magnitude and sign of the return distinguish the error types. Errors differ from real market
    moves in that the NAV is inconsistent with the net assets, and with the previous price and the
    reported return.
    """
    lookback = policy.VOLATILITY_WINDOW_ROWS

    def build_trailing_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "return_gap": return_deviation(window),
            "recent_move": F.max(abs_daily_return()).over(
                window.rowsBetween(-lookback, -1)
            ),
        }

    windowed = (
        Groups.split(prices, "fund_id")
        .with_trailing(PRICE_ORDER, lookback, build_trailing_columns)
        .rows()
    )
    raw_features = windowed.withColumns(
        {"move": abs_daily_return(), "asset_gap": nav_deviation()}
    )
    move_bin = _bucketize(col("move"), _MOVE_BIN_EDGES)
    # Most of the return is not reflected in the net assets.
    is_asset_mismatch = (
        F.abs(col("asset_gap") - finite_or_null("daily_return")) < col("move") / 2
    )
    # A zero return suggests a stale price only if the fund had recent non-zero returns.
    is_stale = null_to_false((col("move") == 0) & (col("recent_move") > 0))
    return raw_features.select(
        "nav_id",
        *FUND_DAY_KEY,
        error_kind().alias("error_kind"),
        move_bin.alias("move"),
        (move_bin * null_to_zero(signum(finite_or_null("daily_return"))))
        .cast("int")
        .alias("signed_move"),
        _bucketize(col("asset_gap"), _GAP_BIN_EDGES).alias("asset_gap"),
        when(is_asset_mismatch, 1)
        .when(~is_asset_mismatch, -1)
        .otherwise(0)
        .alias("unbacked"),
        _bucketize(col("return_gap"), _GAP_BIN_EDGES).alias("return_gap"),
        is_stale.cast("int").alias("frozen"),
    )


def fit_classifier(features: DataFrame) -> PipelineModel | None:
    """Fit a decision tree that predicts ``error_kind``, or return None if the input is empty.

    Identical rows are aggregated into counts first. Binning bounds the number of combinations, so
    the tree trains on a small weighted table regardless of input size or row order.
    """
    feature_counts = materialize(
        features.groupBy("error_kind", *_FEATURE_COLUMNS).count()
    )
    class_counts = dict(
        sorted(feature_counts.groupBy("error_kind").sum("count").take(MAX_KINDS + 1))
    )
    if len(class_counts) > MAX_KINDS:
        raise ValueError(
            f"the prices are labelled with more than {MAX_KINDS} kinds of error"
        )
    if not class_counts:
        return None
    # Upweight rare classes by only the square root of the imbalance, to limit false positives.
    # Integer weights sum exactly in any order, which keeps training deterministic.
    class_weights = {
        kind: round((max(class_counts.values()) / count) ** 0.5)
        for kind, count in class_counts.items()
    }
    label = map_lookup(
        "error_kind", {kind: float(index) for index, kind in enumerate(class_counts)}
    )
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(2, len(class_counts))}
    }
    training_df = feature_counts.select(
        *_FEATURE_COLUMNS,
        label.alias("label", metadata=label_metadata),
        (col("count") * map_lookup("error_kind", class_weights)).alias("weight"),
    )

    assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
    tree = DecisionTreeClassifier(weightCol="weight", maxDepth=8, maxBins=64, seed=0)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_kind", labels=list(class_counts)
    )
    return PipelineModel(
        [assembler, tree.fit(assembler.transform(training_df)), label_decoder]
    )


def _bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Return the number of bin edges that the absolute value exceeds, or -1 if it is null."""
    return coalesce(sum((F.abs(value) > edge).cast("int") for edge in edges), lit(-1))
