"""Fitting the risk score weights, using injected errors as labels."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from pricewarden.functions.numeric import finite_or_null, null_to_false, null_to_zero
from pricewarden.functions.risk import risk_score_components
from pricewarden.operators.features import PRICE_SPACE
from pricewarden.operators.local_outlier_factor import LOF
from pricewarden.operators.outliers import with_outlier_scores
from pricewarden.plans.detection.scoring import build_detector_input
from pricewarden.sources.schemas import FUNDS, PRICES
from pricewarden.sources.scratch import materialize
from pricewarden.sources.tables import Source, create_literal_df, read_tables

# The isolation forest component is excluded because it depends on the random seed.
TERMS = ["lof", "z", "breach"]

_SCHEMA = "term string, weight double, training_rows bigint"


def fit_risk_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a logistic regression of ``is_injected_anomaly`` on the deterministic risk components.

    The objective is the summed log loss plus an L2 penalty of half the sum of the squared weights.
    Returns an empty DataFrame unless the training data has both errors and normal prices.
    """
    detector_input = build_detector_input(
        *read_tables(spark, source, PRICES, FUNDS), ["is_injected_anomaly"]
    )
    scored = with_outlier_scores(detector_input, PRICE_SPACE, [LOF])
    components = risk_score_components()
    training_df = materialize(
        scored.withColumn("lof_score", LOF.scaled_score()).select(
            null_to_false("is_injected_anomaly").cast("double").alias("label"),
            *(
                null_to_zero(finite_or_null(components[name])).alias(name)
                for name in TERMS
            ),
        )
    )
    row_count, error_count = training_df.select(
        count("*"), count_if(col("label") == 1)
    ).first()
    if error_count in (0, row_count):
        return create_literal_df(spark, [], _SCHEMA)

    # Spark averages the loss over the rows, so divide the penalty by the row count too.
    regression = LogisticRegression(
        regParam=1 / row_count, standardization=False, tol=1e-9, maxIter=500
    )
    assembler = VectorAssembler(inputCols=TERMS, outputCol="features")
    model = regression.fit(assembler.transform(training_df))
    weights = zip(
        ["intercept", *TERMS], [model.intercept, *model.coefficients], strict=True
    )
    return create_literal_df(
        spark, [(term, float(weight), row_count) for term, weight in weights], _SCHEMA
    )
