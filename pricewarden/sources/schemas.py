"""Schemas, keys, partitioning and column constraints for the input and store tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
DOUBLES = ArrayType(DOUBLE)
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# Core tables, which are provided as inputs and also persisted in the store.
FUNDS = "dim_fund"
PRICES = "fact_nav_pricing"
FINDINGS = "fact_anomalies"
CORE_TABLES = (FUNDS, PRICES, FINDINGS)

# Input-only tables.
PRICE_FEED = "nav_feed"
FUND_FEED = "fund_feed"
REGIME_PERIODS = "regime_periods"
ERROR_PLAN = "error_plan"
MODEL_REPLIES = "model_replies"

# Store-only tables derived from the core tables. A reset drops them along with the core tables.
DERIVED_TABLES = (
    FINISHED_STEPS := "finished_steps",
    COVERED_WRITES := "covered_writes",
    PRICE_MONTHS := "price_months",
    REJECTED_FUNDS := "rejected_funds",
    REJECTED_MESSAGES := "rejected_messages",
    APPLIED_ENTRIES := "applied_entries",
    PLANTED_ERRORS := "planted_errors",
    UNMATCHED_ENTRIES := "unmatched_plan_entries",
    FUND_FORESTS := "fund_forests",
    FUND_BASELINES := "fund_baselines",
    BASELINE_MONTHS := "baseline_months",
    FUND_NEIGHBOURS := "fund_neighbours",
    FLAGGED_PRICES := "flagged_prices",
    DETECTION_REPORT := "detection_report",
    DROPPED_FINDINGS := "dropped_findings",
    FINDINGS_AT_START := "findings_at_start",
    AUDIT_PROMPTS := "audit_prompts",
    REQUESTED_REPLIES := "requested_replies",
    MODEL_REQUESTS := "model_requests",
    QUOTA_RUNS := "quota_runs",
    WAITING_FINDINGS := "waiting_findings",
    VALIDATION_REPORT := "validation_report",
    DASHBOARD := "dashboard",
    LIVE_PRICES := "live_prices",
    LIVE_FEATURES := "live_features",
    LIVE_FEATURE_INPUTS := "live_feature_inputs",
    LIVE_FEATURE_MONTHS := "live_feature_months",
    BREACH_ALERTS := "breach_alerts",
    RETURN_BASELINES := "return_baselines",
    Z_ALERTS := "z_alerts",
    COUNTED_MESSAGES := "counted_messages",
    HOURLY_BREACHES := "hourly_breaches",
    AWAITED_FINDINGS := "awaited_findings",
    ACCEPTED_REPLIES := "accepted_replies",
    REPLY_ARRIVALS := "reply_arrivals",
    OPEN_ESCALATIONS := "open_escalations",
    UNANSWERED_ESCALATIONS := "unanswered_escalations",
)

# Maps each price table to the table that holds its row counts by fund and month.
MONTHLY_COUNT_TABLES = {PRICES: PRICE_MONTHS, LIVE_FEATURE_INPUTS: LIVE_FEATURE_MONTHS}

FUND_DAY_KEY = ["fund_id", "price_date"]
FUND_MONTH_KEY = ["fund_id", "month"]
FEATURE_INPUTS = ["nav_value", "daily_return", "benchmark_return"]
FEATURE_COLUMNS = ["rolling_volatility", "tracking_error", "drawdown", "return_7d_avg"]
PRICE_MEASURES = [
    "total_net_assets",
    "shares_outstanding",
    "nav_value",
    "benchmark_return",
    "daily_return",
]


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FUND_DAY_FIELDS = {"fund_id": LONG, "price_date": DATE}
_FUND_MONTH_FIELDS = {"fund_id": LONG, "month": DATE}
_ARRIVAL_FIELDS = {"feed_id": LONG, "received_at": TIMESTAMP}
_MEASURE_FIELDS = dict.fromkeys(PRICE_MEASURES, DOUBLE)
_FEATURE_FIELDS = dict.fromkeys(FEATURE_COLUMNS, DOUBLE)
_PRICE_LABEL_FIELDS = {
    "market_regime": STRING,
    "is_injected_anomaly": BOOLEAN,
    "anomaly_type": STRING,
}
_FUND_ATTRIBUTE_FIELDS = {
    "fund_name": STRING,
    "fund_type": STRING,
    "asset_class": STRING,
    "base_currency": STRING,
    "benchmark": STRING,
    "breach_threshold": DOUBLE,
    "initial_nav": DOUBLE,
}
_FUND_RECORD_FIELDS = {
    "record_id": LONG,
    **_FUND_ATTRIBUTE_FIELDS,
    "received_at": TIMESTAMP,
}
_MESSAGE_FIELDS = {
    "feed_id": LONG,
    **_FUND_DAY_FIELDS,
    **_MEASURE_FIELDS,
    "sender": STRING,
    "remark": STRING,
    "received_at": TIMESTAMP,
}
_REPLY_FIELDS = {
    "reply_id": LONG,
    "anomaly_id": LONG,
    "reply_text": STRING,
    "received_at": TIMESTAMP,
}
_REJECTION_FIELDS = {"reasons": ArrayType(STRING), "copies": LONG}

FUND_ATTRIBUTES = list(_FUND_ATTRIBUTE_FIELDS)

INPUT_SCHEMAS = {
    FUNDS: _struct(fund_id=LONG, **_FUND_ATTRIBUTE_FIELDS, created_at=TIMESTAMP),
    PRICES: _struct(
        nav_id=LONG,
        **_FUND_DAY_FIELDS,
        **_MEASURE_FIELDS,
        **_PRICE_LABEL_FIELDS,
        created_at=TIMESTAMP,
    ),
    FINDINGS: _struct(
        anomaly_id=LONG,
        nav_id=LONG,
        **_FUND_DAY_FIELDS,
        nav_value=DOUBLE,
        daily_return=DOUBLE,
        z_score=DOUBLE,
        isolation_score=DOUBLE,
        lof_score=DOUBLE,
        risk_score=DOUBLE,
        is_statistical_flag=BOOLEAN,
        is_breach=BOOLEAN,
        breach_threshold=DOUBLE,
        breach_magnitude=DOUBLE,
        market_regime=STRING,
        anomaly_cause=STRING,
        llm_rationale=STRING,
        llm_confidence=STRING,
        reviewed=BOOLEAN,
        created_at=TIMESTAMP,
    ),
    PRICE_FEED: _struct(**_MESSAGE_FIELDS),
    FUND_FEED: _struct(**_FUND_RECORD_FIELDS),
    REGIME_PERIODS: _struct(
        period_id=LONG, market_regime=STRING, first_date=DATE, last_date=DATE
    ),
    ERROR_PLAN: _struct(
        plan_idx=LONG,
        **_FUND_DAY_FIELDS,
        kind=STRING,
        magnitude=DOUBLE,
        description=STRING,
    ),
    MODEL_REPLIES: _struct(**_REPLY_FIELDS),
}


class TableSpec(NamedTuple):
    """Primary key and schema of a store table that is appended to or upserted."""

    key: list[str]
    schema: StructType


TABLE_SPECS = {
    FUNDS: TableSpec(["fund_id"], INPUT_SCHEMAS[FUNDS]),
    PRICES: TableSpec(
        ["nav_id"],
        _struct(
            nav_id=LONG,
            **_FUND_DAY_FIELDS,
            **_MEASURE_FIELDS,
            **_FEATURE_FIELDS,
            **_PRICE_LABEL_FIELDS,
            created_at=TIMESTAMP,
        ),
    ),
    FINDINGS: TableSpec(["anomaly_id"], INPUT_SCHEMAS[FINDINGS]),
    FLAGGED_PRICES: TableSpec(["nav_id"], INPUT_SCHEMAS[FINDINGS][1:]),
    REJECTED_FUNDS: TableSpec(
        ["record_id"], _struct(**_FUND_RECORD_FIELDS, **_REJECTION_FIELDS)
    ),
    REJECTED_MESSAGES: TableSpec(
        ["feed_id"], _struct(**_MESSAGE_FIELDS, **_REJECTION_FIELDS)
    ),
    DROPPED_FINDINGS: TableSpec(["anomaly_id"], _struct(anomaly_id=LONG, kept_id=LONG)),
    APPLIED_ENTRIES: TableSpec(
        ["plan_idx", "label"], _struct(plan_idx=LONG, entry_hash=LONG, label=STRING)
    ),
    REQUESTED_REPLIES: TableSpec(
        ["reply_id"], _struct(**_REPLY_FIELDS, prompt_hash=LONG)
    ),
    MODEL_REQUESTS: TableSpec(
        ["run", "anomaly_id"],
        _struct(run=INT, quota_day=DATE, anomaly_id=LONG, attempt=LONG, tokens=LONG),
    ),
    QUOTA_RUNS: TableSpec(
        ["run"],
        _struct(
            run=INT,
            quota_day=DATE,
            **dict.fromkeys(
                ["requests", "day_requests", "day_tokens", "waiting"], LONG
            ),
            limit_reached=STRING,
        ),
    ),
    **dict.fromkeys(
        MONTHLY_COUNT_TABLES.values(),
        TableSpec(FUND_MONTH_KEY, _struct(**_FUND_MONTH_FIELDS, prices=LONG)),
    ),
    BASELINE_MONTHS: TableSpec(
        [*FUND_MONTH_KEY, "feature"],
        _struct(
            **_FUND_MONTH_FIELDS,
            feature=STRING,
            points=LONG,
            **dict.fromkeys(["mean", "squares", "least", "greatest"], DOUBLE),
            largest=DOUBLES,
        ),
    ),
    FUND_BASELINES: TableSpec(
        ["fund_id", "feature"],
        _struct(
            fund_id=LONG,
            feature=STRING,
            points=LONG,
            **dict.fromkeys(
                ["mean_value", "sample_std", "population_std", "tail_cutoff"], DOUBLE
            ),
        ),
    ),
    FUND_NEIGHBOURS: TableSpec(
        FUND_DAY_KEY,
        _struct(
            **_FUND_DAY_FIELDS,
            **dict.fromkeys(["centres", "spreads", "features"], DOUBLES),
            neighbour_dates=ArrayType(DATE),
            k_distance=DOUBLE,
            density=DOUBLE,
            lof=DOUBLE,
        ),
    ),
    LIVE_PRICES: TableSpec(
        FUND_DAY_KEY, _struct(**_FUND_DAY_FIELDS, **_ARRIVAL_FIELDS, **_MEASURE_FIELDS)
    ),
    LIVE_FEATURE_INPUTS: TableSpec(
        FUND_DAY_KEY,
        _struct(
            **_FUND_DAY_FIELDS,
            **_ARRIVAL_FIELDS,
            **dict.fromkeys(FEATURE_INPUTS, DOUBLE),
        ),
    ),
    LIVE_FEATURES: TableSpec(
        FUND_DAY_KEY, _struct(**_FUND_DAY_FIELDS, **_FEATURE_FIELDS)
    ),
    BREACH_ALERTS: TableSpec(
        ["feed_id"],
        _struct(
            feed_id=LONG,
            **_FUND_DAY_FIELDS,
            received_at=TIMESTAMP,
            breach_magnitude=DOUBLE,
        ),
    ),
    Z_ALERTS: TableSpec(
        ["feed_id"],
        _struct(
            feed_id=LONG, **_FUND_DAY_FIELDS, received_at=TIMESTAMP, z_score=DOUBLE
        ),
    ),
    COUNTED_MESSAGES: TableSpec(
        ["feed_id"],
        _struct(
            feed_id=LONG,
            received_at=TIMESTAMP,
            asset_class=STRING,
            abs_return=DOUBLE,
            is_breach=BOOLEAN,
        ),
    ),
    HOURLY_BREACHES: TableSpec(
        ["asset_class", "hour_start"],
        _struct(
            asset_class=STRING,
            hour_start=TIMESTAMP,
            messages=LONG,
            breaches=LONG,
            max_abs_return=DOUBLE,
        ),
    ),
    AWAITED_FINDINGS: TableSpec(
        ["anomaly_id"], _struct(anomaly_id=LONG, price_date=DATE)
    ),
    ACCEPTED_REPLIES: TableSpec(
        ["anomaly_id"],
        _struct(anomaly_id=LONG, price_date=DATE, reply_id=LONG, received_at=TIMESTAMP),
    ),
    REPLY_ARRIVALS: TableSpec(
        ["reply_id"], _struct(reply_id=LONG, anomaly_id=LONG, received_at=TIMESTAMP)
    ),
    OPEN_ESCALATIONS: TableSpec(
        ["anomaly_id"],
        _struct(
            anomaly_id=LONG, risk_score=DOUBLE, created_at=TIMESTAMP, deadline=TIMESTAMP
        ),
    ),
}


# Partition granularities, expressed as the length of the matching ISO date prefix.
MONTH, DAY = len("2025-01"), len("2025-01-31")


class PartitionLayout(NamedTuple):
    """Partitioning and sort order of a table.

    The table is partitioned by month or day (``period``) of the ``moment`` column, whose value must
    not change for a given key. Files are sorted by ``order``.
    """

    moment: str
    period: int
    order: list[str]


_ARRIVAL_LAYOUT = PartitionLayout("received_at", DAY, ["received_at"])
_PRICE_DATE_LAYOUT = PartitionLayout("price_date", DAY, ["fund_id"])

PARTITION_LAYOUTS = {
    PRICES: PartitionLayout("price_date", MONTH, FUND_DAY_KEY),
    FINDINGS: PartitionLayout(
        "price_date", MONTH, ["is_breach IS NOT TRUE", "-risk_score"]
    ),
    BASELINE_MONTHS: PartitionLayout("month", MONTH, ["fund_id"]),
    FUND_NEIGHBOURS: PartitionLayout("price_date", MONTH, FUND_DAY_KEY),
    MODEL_REQUESTS: PartitionLayout("quota_day", MONTH, ["quota_day"]),
    HOURLY_BREACHES: PartitionLayout("hour_start", MONTH, ["hour_start"]),
    ACCEPTED_REPLIES: PartitionLayout("price_date", MONTH, ["anomaly_id"]),
    REQUESTED_REPLIES: _ARRIVAL_LAYOUT,
    **dict.fromkeys(
        [LIVE_PRICES, LIVE_FEATURE_INPUTS, LIVE_FEATURES], _PRICE_DATE_LAYOUT
    ),
    **dict.fromkeys(
        [REJECTED_MESSAGES, BREACH_ALERTS, Z_ALERTS, COUNTED_MESSAGES, REPLY_ARRIVALS],
        _ARRIVAL_LAYOUT,
    ),
}

# Sort columns of the tables that support bucketing. The first is the bucket column, and their
# values must not change for a given key.
BUCKET_SORT_COLUMNS = {PRICES: FUND_DAY_KEY}


class ColumnConstraint(NamedTuple):
    """Not-null and length constraints that the target table places on an input column."""

    required: bool
    max_length: int | None = None


# Not-null constraints and maximum lengths (in code points) for the fund master and the price table.
COLUMN_CONSTRAINTS = {
    FUND_FEED: {
        "fund_name": ColumnConstraint(required=True, max_length=100),
        "fund_type": ColumnConstraint(required=True, max_length=50),
        "asset_class": ColumnConstraint(required=True, max_length=50),
        "base_currency": ColumnConstraint(required=False, max_length=10),
        "benchmark": ColumnConstraint(required=False, max_length=100),
        "breach_threshold": ColumnConstraint(required=True),
        "initial_nav": ColumnConstraint(required=True),
    },
    PRICE_FEED: {
        "fund_id": ColumnConstraint(required=True),
        "price_date": ColumnConstraint(required=True),
        "nav_value": ColumnConstraint(required=True),
    },
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )
