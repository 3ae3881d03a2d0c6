"""KPIs and rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    when,
)

from pricewarden.functions.dates import month_start
from pricewarden.functions.numeric import null_to_false, is_finite, null_to_zero
from pricewarden.functions.risk import is_breach, is_escalated
from pricewarden.operators.features import filter_known_funds
from pricewarden.operators.keyed import (
    combine_single_row_frames,
    top_n_per_key,
    union_all,
)
from pricewarden.operators.ordering import cumulative_window
from pricewarden.sources.schemas import FINDINGS, FUNDS, PRICES
from pricewarden.sources.tables import Source, read_tables

# A HyperLogLog sketch of 2^14 buckets has a standard error below 1%.
HLL_LG_CONFIG_K = 14


def kpi_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of fund, price, finding, breach and escalation KPIs."""
    funds, prices, findings = read_tables(spark, source, FUNDS, PRICES, FINDINGS)
    return combine_single_row_frames(
        funds.select(F.count("*").alias("funds")),
        prices.select(F.count("*").alias("prices")),
        findings.select(
            F.count("*").alias("findings"),
            count_if("is_breach").alias("breaches"),
            count_if(is_escalated()).alias("escalated"),
            avg(when(is_escalated(), col("risk_score"))).alias("mean_escalated_risk"),
            count_if(is_escalated() & col("llm_rationale").isNotNull()).alias(
                "explained"
            ),
        ),
    )


def findings_per_fund(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up finding counts and findings per price by fund, asset class and grand total."""
    funds, prices, findings = read_tables(spark, source, FUNDS, PRICES, FINDINGS)
    price_counts = prices.groupBy("fund_id").agg(F.count("*").alias("prices"))
    finding_counts = findings.groupBy("fund_id").agg(
        F.count("*").alias("findings"), count_if("is_breach").alias("breaches")
    )
    per_fund = (
        funds.select("fund_id", "asset_class")
        .join(price_counts, "fund_id", "left")
        .join(finding_counts, "fund_id", "left")
    )
    # A rollup of empty input has no grand total, so add an all-null row and filter it out of the
    # lower levels.
    placeholder = spark.range(1).drop("id")
    scope = array(lit("fund"), lit("asset_class"), lit("total"))[
        grouping("asset_class") + grouping("fund_id")
    ]
    count_columns = ["prices", "findings", "breaches"]
    return (
        union_all([per_fund, placeholder])
        .rollup("asset_class", "fund_id")
        .agg(
            scope.alias("scope"),
            *(null_to_zero(F.sum(name)).alias(name) for name in count_columns)
        )
        .where((col("scope") == "total") | col("asset_class").isNotNull())
        .select("scope", "asset_class", "fund_id", *count_columns)
        .withColumn("finding_rate", try_divide("findings", "prices"))
    )


def top_findings_per_fund(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return each fund's top ``count`` unreviewed findings by risk score."""
    findings, funds = read_tables(spark, source, FINDINGS, FUNDS)
    unreviewed = findings.where(is_finite("risk_score") & ~null_to_false("reviewed"))
    order_by = [desc("risk_score"), "anomaly_id"]
    top_findings = top_n_per_key(unreviewed, ["fund_id"], order_by, count, "risk_rank")
    return filter_known_funds(top_findings, funds, "fund_name").select(
        "fund_id", "risk_rank", "anomaly_id", "fund_name", "price_date", "risk_score"
    )


def approx_breach_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of funds with a breach, per month and cumulatively.

    Only one HLL sketch per asset class and month is shuffled; the cumulative count merges them.
    """
    prices, funds = read_tables(spark, source, PRICES, FUNDS)
    sketch = hll_sketch_agg("fund_id", HLL_LG_CONFIG_K)
    monthly_sketches = (
        filter_known_funds(prices, funds, "asset_class", "breach_threshold")
        .where(is_breach())
        .groupBy("asset_class", month_start("price_date").alias("month_start"))
        .agg(F.count("*").alias("breaches"), sketch.alias("funds"))
    )
    window = cumulative_window(Window.partitionBy("asset_class").orderBy("month_start"))
    return monthly_sketches.select(
        "asset_class",
        "month_start",
        "breaches",
        hll_sketch_estimate("funds").alias("funds_in_month"),
        hll_sketch_estimate(hll_union_agg("funds").over(window)).alias("funds_to_date"),
    )
