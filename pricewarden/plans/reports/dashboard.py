"""The four dashboard pages.

Each job returns its page and registers it as a temp view; ``editions`` persists all four.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    max_by,
    min_by,
    try_divide,
    when,
)

from pricewarden.functions.dates import month_start
from pricewarden.functions.numeric import finite_or_null, is_finite
from pricewarden.functions.risk import is_escalated
from pricewarden.operators.features import filter_known_funds
from pricewarden.sources.schemas import CORE_TABLES, FINDINGS, FUNDS, PRICES
from pricewarden.sources.tables import Source, read_table, read_tables

DETAIL_VIEW = "v_anomaly_dashboard"
BREACH_VIEW = "v_breach_summary"
TREND_VIEW = "v_monthly_trend"
NAV_VIEW = "v_nav_summary"
VIEWS = (DETAIL_VIEW, BREACH_VIEW, TREND_VIEW, NAV_VIEW)


def anomaly_dashboard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each finding with its fund, scores, rationale and ``handling`` status."""
    findings, funds = read_tables(spark, source, FINDINGS, FUNDS)
    handling_status = (
        when(col("reviewed"), "reviewed")
        .when(col("llm_rationale").isNotNull(), "explained")
        .when(is_escalated(), "waiting")
        .otherwise("monitored")
    )
    page = filter_known_funds(findings, funds, "fund_name", "fund_type").select(
        "anomaly_id",
        "fund_name",
        "fund_type",
        "price_date",
        "daily_return",
        "z_score",
        "isolation_score",
        "lof_score",
        "risk_score",
        "is_breach",
        "market_regime",
        "llm_rationale",
        "llm_confidence",
        handling_status.alias("handling"),
    )
    return _published(page, DETAIL_VIEW)


def breach_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate stored breaches by fund type: count, affected funds, magnitude and escalations."""
    findings, funds = read_tables(spark, source, FINDINGS, FUNDS)
    magnitude = finite_or_null("breach_magnitude")
    per_fund = (
        findings.where("is_breach")
        .groupBy("fund_id")
        .agg(
            count("*").alias("breaches"),
            count(magnitude).alias("measured"),
            F.sum(magnitude).alias("total"),
            F.max(magnitude).alias("largest"),
            count_if(is_escalated()).alias("escalated"),
        )
    )
    page = (
        filter_known_funds(per_fund, funds, "fund_type")
        .groupBy("fund_type")
        .agg(
            F.sum("breaches").alias("breaches"),
            count("*").alias("funds"),
            try_divide(F.sum("total"), F.sum("measured")).alias("mean_magnitude"),
            F.max("largest").alias("max_magnitude"),
            F.sum("escalated").alias("escalated"),
        )
    )
    return _published(page, BREACH_VIEW)


def monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate findings, breaches, statistical flags and mean risk score by month."""
    page = (
        read_table(spark, source, FINDINGS)
        .groupBy(month_start("price_date").alias("month_start"))
        .agg(
            count("*").alias("findings"),
            count_if("is_breach").alias("breaches"),
            count_if("is_statistical_flag").alias("statistical_flags"),
            avg(finite_or_null("risk_score")).alias("mean_risk_score"),
        )
    )
    return _published(page, TREND_VIEW)


def nav_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each fund's prices: date range, first, last, min and max NAV, and total return."""
    prices, funds = read_tables(spark, source, PRICES, FUNDS)
    price_stats = (
        prices.where(is_finite("nav_value"))
        .groupBy("fund_id")
        .agg(
            count("*").alias("price_rows"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            min_by("nav_value", "price_date").alias("first_nav"),
            max_by("nav_value", "price_date").alias("last_nav"),
            F.min("nav_value").alias("min_nav"),
            F.max("nav_value").alias("max_nav"),
        )
    )
    page = (
        funds.select("fund_id", "fund_name")
        .join(price_stats, "fund_id", "left")
        .fillna({"price_rows": 0})
        .withColumn("total_return", try_divide("last_nav", "first_nav") - 1)
    )
    return _published(page, NAV_VIEW)


def publish_views(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Register all four views on the current table snapshot and return the pages by view name."""
    tables = dict(
        zip(CORE_TABLES, read_tables(spark, source, *CORE_TABLES), strict=True)
    )
    builders = (anomaly_dashboard, breach_summary, monthly_trend, nav_summary)
    return {
        view: build(spark, tables) for view, build in zip(VIEWS, builders, strict=True)
    }


def _published(df: DataFrame, view_name: str) -> DataFrame:
    df.createOrReplaceTempView(view_name)
    return df
