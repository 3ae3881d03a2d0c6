"""Worklist of escalated findings that still need an audit rationale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc

from pricewarden.functions.numeric import round_like_numpy
from pricewarden.functions.risk import needs_rationale
from pricewarden.operators.features import filter_known_funds
from pricewarden.operators.ordering import with_global_row_number
from pricewarden.sources.schemas import FINDINGS, FUNDS
from pricewarden.sources.tables import Source, read_tables

# Daily quotas of the text model and estimated cost per request.
REQUESTS_PER_DAY = 1000
TOKENS_PER_DAY = 500_000
TOKENS_PER_REQUEST = 300
SECONDS_PER_REQUEST = 2.5


def get_open_findings(
    spark: SparkSession, source: Source, *fund_columns: str
) -> DataFrame:
    """Return the worklist: high-risk breaches of known funds that have no rationale."""
    findings, funds = read_tables(spark, source, FINDINGS, FUNDS)
    return filter_known_funds(findings.where(needs_rationale()), funds, *fund_columns)


def with_queue_position(worklist: DataFrame) -> DataFrame:
    return with_global_row_number(
        worklist, [desc("risk_score"), "anomaly_id"], "queue_position"
    )


def escalation_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """List the breaches that still need a rationale, ranked by descending risk score."""
    detail_columns = ["fund_id", "fund_name", "fund_type", "price_date", "risk_score"]
    worklist = get_open_findings(spark, source, "fund_name", "fund_type").select(
        "anomaly_id", *detail_columns
    )
    return with_queue_position(worklist).select(
        "anomaly_id", "queue_position", *detail_columns
    )


def worklist_budget(
    spark: SparkSession, source: Source, requests_per_day: int = REQUESTS_PER_DAY
) -> DataFrame:
    """Split the worklist into daily batches and estimate the token usage and runtime of each."""
    queue = with_queue_position(
        get_open_findings(spark, source).select("anomaly_id", "risk_score")
    )
    request_count = count("*")
    return queue.groupBy(
        ceil(col("queue_position") / requests_per_day).alias("run_day")
    ).agg(
        request_count.alias("requests"),
        (request_count * TOKENS_PER_REQUEST).alias("est_tokens"),
        round_like_numpy(request_count * SECONDS_PER_REQUEST / 60, 1).alias(
            "est_minutes"
        ),
        F.max("risk_score").alias("max_risk_score"),
        F.min("risk_score").alias("min_risk_score"),
    )
