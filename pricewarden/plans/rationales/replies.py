"""Parse raw LLM replies and evaluate their predicted causes against the injected errors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    json_object_keys,
    lit,
    regexp_extract,
    replace,
    substring,
    when,
)

from pricewarden.functions.prices import error_kind
from pricewarden.functions.strict_json import normalize_json, extract_text_fields
from pricewarden.functions.text import ascii_lower, map_lookup, strip, to_ascii
from pricewarden.sources.schemas import FINDINGS, MODEL_REPLIES, PRICES
from pricewarden.sources.tables import Source, read_table, read_tables

OK, MALFORMED, NOT_OBJECT, FAILED = STATUSES = (
    "ok",
    "malformed",
    "not_object",
    "failed",
)
REPLY_ORDER = ["received_at", "reply_id"]

# Maps each JSON key of a reply to its label in the stored rationale.
RATIONALE_FIELD_LABELS = {
    "observation": "OBSERVATION",
    "likely_cause": "CAUSE",
    "recommended_action": "ACTION",
}
DEFAULT_CONFIDENCE = "High"
# A reply that is not valid JSON is stored as plain text with this maximum length and confidence.
FALLBACK_LENGTH = 1000
FALLBACK_CONFIDENCE = "Low"

# Maps keywords in a rationale's CAUSE section to error types.
CAUSE_KEYWORDS = {
    "fat-finger": "fat_finger",
    "stale": "stale_price",
    "fx": "fx_shock",
    "liquidity": "liquidity_event",
    "corporate action": "corporate_action",
}


def with_parsed_reply(replies: DataFrame) -> DataFrame:
    """Parse ``reply_text`` and replace it with ``status``, ``rationale`` and ``confidence``.

    A JSON object is 'ok' and invalid JSON is 'malformed'; both produce a rationale. Other JSON
    values ('not_object') and null text ('failed') produce none, which leaves the finding open.
    """
    without_code_fences = replace(replace("reply_text", lit("```json")), lit("```"))
    text_col = col("_text")
    json_col = col("_json")
    status = (
        when(text_col.isNull(), FAILED)
        .when(json_col.isNull(), MALFORMED)
        .when(text_col.startswith("{"), OK)
        .otherwise(NOT_OBJECT)
    )
    is_ok = col("status") == OK
    is_malformed = col("status") == MALFORMED
    fields = when(
        is_ok, extract_text_fields(json_col, [*RATIONALE_FIELD_LABELS, "confidence"])
    )

    def get_field(key: str, if_null: str | None, if_missing: str) -> Column:
        has_key = array_contains(json_object_keys(json_col), key)
        return coalesce(
            col("_fields")[key], when(has_key, if_null).otherwise(if_missing)
        )

    sections = (
        concat(lit(f"{label}: "), get_field(key, "None", ""))
        for key, label in RATIONALE_FIELD_LABELS.items()
    )
    fallback_text = to_ascii(substring(text_col, 1, FALLBACK_LENGTH))
    confidence = get_field("confidence", None, DEFAULT_CONFIDENCE)
    output_columns = {
        "rationale": when(is_ok, concat_ws(" ", *sections)).when(
            is_malformed, fallback_text
        ),
        "confidence": when(is_ok, confidence).when(is_malformed, FALLBACK_CONFIDENCE),
    }
    return (
        replies.withColumn("_text", strip(without_code_fences))
        .withColumn("_json", normalize_json(text_col))
        .withColumn("status", status)
        .withColumn("_fields", fields)
        .withColumns(output_columns)
        .drop("reply_text", "_text", "_json", "_fields")
    )


def has_usable_rationale() -> Column:
    """Return a predicate that is true for parsed replies with a rationale."""
    return col("status").isin(OK, MALFORMED)


def parse_replies(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each distinct raw reply into a status, a rationale and a confidence."""
    parsed = _load_distinct_parsed_replies(spark, source)
    return parsed.select("reply_id", "anomaly_id", "status", "rationale", "confidence")


def reply_status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count replies by status and compute the success rate for each day."""
    return (
        _load_distinct_parsed_replies(spark, source)
        .groupBy(col("received_at").cast("date").alias("reply_date"))
        .agg(
            count("*").alias("replies"),
            count_distinct("anomaly_id").alias("findings"),
            *(
                count_if(col("status") == status).alias(f"{status}_replies")
                for status in STATUSES
            ),
        )
        .withColumn("success_rate", col("ok_replies") / col("replies"))
    )


def rationale_cause_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Build a confusion matrix of injected error types against those predicted in rationales."""
    findings, prices = read_tables(spark, source, FINDINGS, PRICES)
    cause = regexp_extract("llm_rationale", r"(?s)CAUSE: (.*?)(?: ACTION: |\z)", 1)
    first_keyword = ascii_lower(
        regexp_extract(cause, "(?i)" + "|".join(CAUSE_KEYWORDS), 0)
    )
    predicted_type = coalesce(map_lookup(first_keyword, CAUSE_KEYWORDS), lit("unnamed"))
    findings_with_rationale = findings.where(col("llm_rationale").isNotNull())
    total_per_true_type = F.sum("findings").over(Window.partitionBy("true_kind"))
    return (
        findings_with_rationale.select("nav_id", predicted_type.alias("named_kind"))
        .join(prices.select("nav_id", error_kind().alias("true_kind")), "nav_id")
        .groupBy("true_kind", "named_kind")
        .agg(count("*").alias("findings"))
        .withColumn("kind_share", col("findings") / total_per_true_type)
    )


def _load_distinct_parsed_replies(spark: SparkSession, source: Source) -> DataFrame:
    return with_parsed_reply(read_table(spark, source, MODEL_REPLIES).distinct())
