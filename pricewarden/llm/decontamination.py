"""Detect benchmark questions and answers in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A window
is 13 consecutive words of a benchmark text, or the whole text if shorter. All texts are compiled
into one Aho-Corasick automaton, which scans each document once; documents are never shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, explode, length, lit, struct

from pricewarden.llm.columns import null_to_empty, document_udf
from pricewarden.llm.kernels.automaton import WindowMatcher, build_window_matcher
from pricewarden.llm.tables import write_scratch_table

_SPANS_SCHEMA = "array<struct<start: int, end: int, first_word: int, end_word: int>>"
_HITS_SCHEMA = (
    f"struct<n_words: bigint, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"
)


class ContaminationRule(NamedTuple):
    """A document is contaminated if at least ``1 / one_in`` of its words are in benchmark windows.

    ``fields`` names the benchmark's text columns, such as a question and an answer. An automaton
    uses about 25 bytes of memory per byte of benchmark text, so each is limited to ``max_bytes``
    (or a single longer text). A larger benchmark is matched in several passes with the same result.
    """

    window: int = 13
    one_in: int = 20
    fields: Sequence[str] = ("text",)
    max_bytes: int = 12 << 20


DEFAULT_RULE = ContaminationRule()


def with_benchmark_hits(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.

    ``item_ids`` are the distinct ``item_id`` values, as sorted strings, with a window in the text.
    ``spans`` are the matched ranges: ``start`` and ``end`` in code points of the original text,
    ``first_word`` and ``end_word`` in words, with exclusive ends.

    Null text has no words, in both documents and benchmark. An item with a null id still matches
    but is not listed. Duplicate items count once, and an empty benchmark matches nothing.
    """
    row = col("row")
    for name, value in _contamination_columns(rule).items():
        row = row.withField(name, value)
    return (
        _scan_documents(docs_df, benchmark_df, rule)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Return the uncontaminated rows, unchanged."""
    return (
        _scan_documents(docs_df, benchmark_df, rule)
        .where(~_contamination_columns(rule)["contaminated"])
        .select("row.*")
    )


def _contamination_columns(rule: ContaminationRule) -> dict[str, Column]:
    num_matched_words = aggregate(
        "hits.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return {
        "n_words": col("hits.n_words"),
        "n_hit": num_matched_words,
        "item_ids": col("hits.item_ids"),
        "spans": col("hits.spans"),
        "contaminated": (num_matched_words > 0)
        & (rule.one_in * num_matched_words >= col("hits.n_words")),
    }


def _scan_documents(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark ``hits``."""

    def accumulate_hits(matcher: WindowMatcher, record: dict) -> dict:
        previous_hits = record["hits"] or {"spans": [], "item_ids": []}
        ranges = [
            (span["first_word"], span["end_word"]) for span in previous_hits["spans"]
        ]
        hits = matcher.scan(record["text"], ranges)
        return hits | {
            "item_ids": sorted({*hits["item_ids"], *previous_hits["item_ids"]})
        }

    def match_block(df: DataFrame, items: list[tuple]) -> DataFrame:
        # Broadcast a plain tuple so that executors without this package can unpickle it.
        broadcast_matcher = docs_df.sparkSession.sparkContext.broadcast(
            tuple(build_window_matcher(items, rule.window))
        )
        hits_udf = document_udf(
            lambda: partial(accumulate_hits, WindowMatcher(*broadcast_matcher.value)),
            _HITS_SCHEMA,
        )
        return df.withColumn(
            "hits", hits_udf(struct(null_to_empty("row.text").alias("text"), "hits"))
        )

    blocks = _iter_benchmark_blocks(benchmark_df, rule)
    hits_df = docs_df.select(
        struct("*").alias("row"), lit(None).cast(_HITS_SCHEMA).alias("hits")
    )
    hits_df = match_block(hits_df, next(blocks))
    for items in blocks:
        hits_df = match_block(write_scratch_table(hits_df, "benchmark-hits"), items)
    return hits_df


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, rule: ContaminationRule
) -> Iterator[list[tuple]]:
    """Yield the benchmark texts in blocks of bounded size; always yields at least one block."""
    texts_df = benchmark_df.select(
        col("item_id").cast("string"), explode(array(*rule.fields)).alias("text")
    )
    block, block_bytes = [], 0
    for item_id, text in texts_df.where(length("text") > 0).toLocalIterator():
        if block and block_bytes + len(text.encode()) > rule.max_bytes:
            yield block
            block, block_bytes = [], 0
        block.append((item_id, text))
        block_bytes += len(text.encode())
    yield block
