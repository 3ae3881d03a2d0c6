"""Compute trailing return statistics for each finding and render its LLM prompt."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    format_string,
    lit,
    stddev_samp,
    struct,
    transform,
    when,
)

from pricewarden.functions.numeric import finite_or_null, bind_once, null_to_zero
from pricewarden.functions.text import format_fixed
from pricewarden.operators.as_of import SUMMARY_COLUMN, aggregate_trailing_as_of
from pricewarden.operators.features import PRICE_ORDER
from pricewarden.plans.rationales.worklist import get_open_findings, with_queue_position
from pricewarden.policy import CONTEXT_WINDOW_ROWS
from pricewarden.sources.lookups import matching
from pricewarden.sources.schemas import AUDIT_PROMPTS, FINDINGS, FUND_DAY_KEY, PRICES
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source, read_tables

# The prompt template, as a printf-style format string.
PROMPT_TEMPLATE = """\
Fund: %s (%s)
Date: %s
NAV: %s EUR
Daily Return: %s%%
Z-Score: %s
Risk Score: %s/100
Market Regime: %s
Threshold: %s%%
Breach by: %s%%
7d Avg Return: %s%%
7d Benchmark: %s%%

JSON only:"""
# Numeric columns in template order, each mapped to its multiplier and decimal places.
_NUMBER_FORMATS = {
    "nav_value": (1, 4),
    "daily_return": (100, 4),
    "z_score": (1, 2),
    "risk_score": (1, 1),
    "breach_threshold": (100, 2),
    "breach_magnitude": (100, 4),
    "avg_return": (100, 4),
    "avg_benchmark": (100, 4),
}


def with_context(findings: DataFrame, prices: DataFrame) -> DataFrame:
    """Add return statistics over the fund's last seven prices as of each finding's date."""

    def aggregate_returns(window: WindowSpec) -> Column:
        return struct(
            count("*").over(window).cast("int").alias("context_rows"),
            avg("own").over(window).alias("avg_return"),
            avg("benchmark").over(window).alias("avg_benchmark"),
            null_to_zero(stddev_samp("own").over(window)).alias("std_return"),
        )

    returns = prices.select(
        "nav_id",
        *FUND_DAY_KEY,
        finite_or_null("daily_return").alias("own"),
        finite_or_null("benchmark_return").alias("benchmark"),
    )
    joined = aggregate_trailing_as_of(
        findings,
        returns,
        "fund_id",
        PRICE_ORDER,
        CONTEXT_WINDOW_ROWS,
        aggregate_returns,
    )
    context = col(SUMMARY_COLUMN)
    context_columns = {
        name: when(context.isNull(), 0).otherwise(context[name])
        for name in joined.schema[SUMMARY_COLUMN].dataType.names
    }
    return joined.withColumns(context_columns).drop(SUMMARY_COLUMN)


def finding_context(spark: SparkSession, source: Source) -> DataFrame:
    """Return statistics over each finding's last seven fund prices, or zeros if there are none."""
    findings, prices = read_tables(spark, source, FINDINGS, PRICES)
    return with_context(findings.select("anomaly_id", *FUND_DAY_KEY), prices).select(
        "anomaly_id", "context_rows", "avg_return", "avg_benchmark", "std_return"
    )


def audit_prompts(spark: SparkSession, source: Source) -> DataFrame:
    """Write the LLM prompt and queue position of every finding on the worklist."""
    store = Store.of(spark, source)
    return write_prompts(store, get_queued_findings(store)).select(
        "anomaly_id", "prompt"
    )


def get_queued_findings(store: Store) -> DataFrame:
    """Materialize the current worklist with queue positions and the fund columns used in prompts."""
    return with_queue_position(
        get_open_findings(store.spark, store, "fund_name", "fund_type")
    )


def write_prompts(store: Store, queue: DataFrame) -> DataFrame:
    """Overwrite the ``audit_prompts`` table. Prices are filtered to queued funds before windowing."""
    prices = matching(store[PRICES], queue, ["fund_id"])
    prompts = with_context(queue, prices).select(
        "anomaly_id", "queue_position", _build_prompt()
    )
    return store.replace(AUDIT_PROMPTS, prompts)


def _build_prompt() -> Column:
    def render_template(formatted_numbers: Column) -> Column:
        values = [formatted_numbers[i] for i in range(len(_NUMBER_FORMATS))]
        header_columns = "fund_name", "fund_type", col("price_date").cast("string")
        regime = coalesce("market_regime", lit("None"))
        return format_string(
            PROMPT_TEMPLATE, *header_columns, *values[:4], regime, *values[4:]
        )

    numbers = (
        struct((col(name) * multiplier).alias("value"), lit(decimals).alias("places"))
        for name, (multiplier, decimals) in _NUMBER_FORMATS.items()
    )
    formatted_numbers = transform(
        array(*numbers), lambda number: format_fixed(number.value, number.places)
    )
    return bind_once(formatted_numbers, render_template).alias("prompt")
