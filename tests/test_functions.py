import math
import random
import sys

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from pricewarden.functions.numeric import (
    safe_corr,
    round_like_python,
    round_like_numpy,
    stable_stddev_samp,
)
from pricewarden.functions.text import format_fixed, strip


def evaluate_expression(spark, values, expression):
    df = spark.createDataFrame(pa.table({"x": values})).select(
        expression.alias("result")
    )
    return df.toArrow()["result"].to_pylist()


@pytest.mark.parametrize("places", [1, 2, 3, 4])
def test_format_fixed_matches_printf(spark, places):
    rng = random.Random(places)
    values = [0.0, -0.0, -1e-9, 0.125, 0.25, 2.675, 999.99995, 1e10 + 0.5]
    values += [sign * 5 / 10**power for sign in (1, -1) for power in range(1, 8)]
    samples = (rng.uniform(-1, 1) * 10 ** rng.randint(-4, 9) for _ in range(9999))
    values += [round(value, places + 1) for value in samples]
    values += [
        12345678901234.567,
        1e15 + 0.25,
        1e18,
        2.0**63,
        1e23,
        5e-324,
        sys.float_info.max,
    ]
    values += [
        rng.uniform(-1, 1) * 10.0**power
        for power in [*range(9, 25)] * 20 + [*range(309)]
    ]
    assert evaluate_expression(spark, values, format_fixed("x", places)) == [
        f"{x:.{places}f}" for x in values
    ]


def test_format_fixed_returns_nan_for_null_and_non_finite_values(spark):
    assert (
        evaluate_expression(
            spark, [None, math.nan, math.inf, -math.inf], format_fixed("x", 2)
        )
        == ["nan"] * 4
    )


def test_round_like_numpy_scales_in_binary_and_rounds_half_to_even(spark):
    midpoints = [0.125, 0.375, 2.345, 2.675]
    assert evaluate_expression(spark, midpoints, round_like_numpy("x", 2)) == [
        0.12,
        0.38,
        2.35,
        2.68,
    ]


def test_round_like_python_matches_builtin_round(spark):
    rng = random.Random(0)
    samples = (rng.uniform(-1, 1) * 10 ** rng.randint(-5, 12) for _ in range(20_000))
    values = [round(value, 6) * 1.5 for value in samples]
    values += [0.0, 2.0**-7, 1e300, math.inf]
    assert evaluate_expression(spark, values, round_like_python(col("x"), 6)) == [
        round(x, 6) for x in values
    ]


def test_strip_handles_unicode_and_long_inner_whitespace(spark):
    long_text = "a" + " " * 500_000 + "b"
    texts = ["\u2003\xa0\n x y\u3000\r\n", "\u200bx", " \t ", f" {long_text} "]
    assert evaluate_expression(spark, texts, strip("x")) == [
        "x y",
        "\u200bx",
        "",
        long_text,
    ]


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    df = spark.range(1000, numPartitions=7).withColumn("x", lit(0.1))
    stats_df = df.select(stable_stddev_samp("x"), safe_corr(col("x"), col("id")))
    assert stats_df.first() == (0.0, None)
