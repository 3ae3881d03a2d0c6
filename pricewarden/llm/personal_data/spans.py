"""Detect and redact PII spans using the rules and the fitted classifier, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from pricewarden.functions.numeric import bind_once
from pricewarden.llm.columns import null_to_empty, exclusive_scan
from pricewarden.llm.personal_data.kinds import RULE_BASED_KINDS, ENTITY_KINDS
from pricewarden.llm.personal_data.labelers import select_by_kind, candidates
from pricewarden.llm.personal_data.model import SpanModel, probability

DEFAULT_THRESHOLD = 0.5


def with_personal_spans(
    docs: DataFrame, model: SpanModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add a ``spans`` column: an array of ``kind``, ``start``, ``end`` and ``probability`` structs.

    Offsets are in code points, with an exclusive end. Spans are sorted by kind, in ``ENTITY_KINDS``
    order, and then by start. Rule-based spans have probability 1 and are always kept, even if they
    overlap. Model-based spans must score strictly above the threshold and must not be contained in
    other spans. Null and empty texts have no spans.
    """

    def select_fields(spans: Column, *names: str) -> Column:
        return transform(spans, lambda span: struct(*(span[n].alias(n) for n in names)))

    accepted_spans = _get_accepted_spans(null_to_empty(), model, threshold)
    sorted_spans = sort_array(
        select_fields(accepted_spans, "rank", "start", "kind", "end", "probability")
    )
    return docs.withColumn(
        "spans", select_fields(sorted_spans, "kind", "start", "end", "probability")
    )


def redact(
    docs: DataFrame, model: SpanModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Nested spans get no placeholder of their own. Null text stays null.
    """

    def replace_spans(spans: Column, text_bytes: Column) -> Column:
        def render_segment(span: Column) -> Column:
            gap = substring(
                text_bytes, span.covered + 1, span.byte_start - span.covered
            )
            return concat(gap.cast("string"), lit("["), upper(span.kind), lit("]"))

        outer_spans = F.filter(spans, lambda span: span.byte_end > span.covered)
        suffix = substr(text_bytes, array_max(spans.byte_end) + 1).cast("string")
        return concat(array_join(transform(outer_spans, render_segment), ""), suffix)

    def redact_text(spans: Column) -> Column:
        # Slice as binary: byte offsets resolve in constant time, while string offsets need a scan.
        redacted = bind_once(
            col("text").cast("binary"),
            lambda text_bytes: replace_spans(spans, text_bytes),
        )
        return when(size(spans) > 0, redacted).otherwise(col("text"))

    return docs.withColumn(
        "text",
        bind_once(_get_accepted_spans(null_to_empty(), model, threshold), redact_text),
    )


def _get_accepted_spans(text: Column, model: SpanModel, threshold: float) -> Column:
    """Return accepted spans in text order. ``covered`` is the maximum ``byte_end`` of earlier spans."""

    def score_candidate(candidate: Column) -> Column:
        rule_result = select_by_kind(
            candidate,
            {kind.name: kind.rule(candidate.value) for kind in RULE_BASED_KINDS},
        )
        return struct(
            candidate.start.alias("start"),
            (-candidate.end).alias("longest_first"),
            array_position(
                lit([kind.name for kind in ENTITY_KINDS]), candidate.kind
            ).alias("rank"),
            coalesce(rule_result.cast("double"), probability(candidate, model)).alias(
                "probability"
            ),
            *(
                candidate[name].alias(name)
                for name in ("kind", "end", "byte_start", "byte_end")
            ),
        )

    def is_rule_based(span: Column) -> Column:
        return span.rank <= len(RULE_BASED_KINDS)

    def exceeds_threshold(span: Column) -> Column:
        return span.probability > when(is_rule_based(span), 0.0).otherwise(threshold)

    def drop_nested_spans(spans: Column) -> Column:
        covered_offsets = exclusive_scan(
            spans.byte_end, lambda acc, x: greatest(acc, x)
        )
        annotated_spans = zip_with(
            spans,
            covered_offsets,
            lambda span, offset: span.withField("covered", offset),
        )
        return F.filter(
            annotated_spans,
            lambda span: is_rule_based(span) | (span.byte_end > span.covered),
        )

    passing_spans = F.filter(
        transform(candidates(text, ENTITY_KINDS), score_candidate), exceeds_threshold
    )
    return bind_once(sort_array(passing_spans), drop_nested_spans)
