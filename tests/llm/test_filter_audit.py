"""Tests for the filter audit. The texts are synthetic and intentionally corrupted."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit

from pricewarden.llm import duckdb_sql
from pricewarden.llm.filter_audit import (
    Filter,
    audit_filters,
    standard_filters,
    write_failing_ids,
    get_passing_ids,
)
from pricewarden.llm.queries import filter_interactions
from pricewarden.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
    settings,
)

SCHEMA = "doc_id bigint, text string, source string"


def make_edge_case_documents() -> list[tuple]:
    rng, texts = random.Random(3), [*EDGE_CASE_TEXTS, prose(0, 100_000)]
    for n in range(150):
        text = prose(n % 90, rng.choice([20, 49, 50, 80]))
        for corrupt in (str.upper, lambda t: f"{t} {t}", lambda t: t + "|"):
            text = corrupt(text) if rng.random() < 0.3 else text
        texts += [text] * rng.choice([1, 1, 2])
    # Boundary cases: exactly 65% distinct words, and exactly 5% uppercase characters.
    texts += [" ".join(f"w{min(n, 64)}" for n in range(100)), "A" + "b" * 19]
    rows = [
        (n, text, rng.choice(["web", "news", "", None])) for n, text in enumerate(texts)
    ]
    return [
        *rows,
        *rows[20:25],
        (None, texts[30], "web"),
        (None, "x", "web"),
        (40, "Y", "rare"),
    ]


def get_failed_filters(doc_id: int | None, text: str, rows: list[tuple]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id
        for other_id, body, _ in rows
        if (body or "") == text and other_id is not None
    ]
    filter_results = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {name for name, failed in filter_results.items() if failed}


def reference_audit(rows: list[tuple], tracked_ids: set[int]) -> list[dict]:
    evaluated = [
        (n, source or "", get_failed_filters(n, text or "", rows))
        for n, text, source in rows
    ]
    report, shapley_totals = [], Counter()
    for part in {source for _, source, _ in evaluated}:
        part_docs = [
            (n, failures) for n, source, failures in evaluated if source == part
        ]
        for order in permutations("ABCDE"):
            remaining, already_removed = part_docs, []
            for step, name in enumerate(order, 1):
                removed = [doc for doc in remaining if name in doc[1]]
                remaining = [doc for doc in remaining if name not in doc[1]]
                report.append(
                    {
                        "part": part,
                        "filter_order": "".join(order),
                        "step": step,
                        "kept": len(remaining),
                        "removed": len(removed),
                        "redundant": sum(
                            name in failures for _, failures in already_removed
                        ),
                        "unique_fails": sum(
                            failures == {name} for _, failures in part_docs
                        ),
                        "lost": sum(n in tracked_ids for n, _ in removed),
                        "shapley": None,
                        "filter": name,
                    }
                )
                already_removed += removed
                shapley_totals[part, name] += len(removed)
    return [
        row | {"shapley": shapley_totals[row["part"], row["filter"]]} for row in report
    ]


@pytest.fixture(scope="module")
def ids(spark, tmp_path_factory):
    conflicting_columns = (
        "part filter prefix bit measure measure_0 text_hash count first".split()
    )
    docs_df = create_literal_df(spark, make_edge_case_documents(), SCHEMA).repartition(
        3
    )
    docs_df = docs_df.withColumns(dict.fromkeys(conflicting_columns, lit("mine")))
    return write_failing_ids(
        docs_df, standard_filters(), tmp_path_factory.mktemp("audit")
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_audit_matches_reference_for_every_filter_order(spark, ids, broadcast_bytes):
    tracked_df = create_literal_df(
        spark, [(n,) for n in [None, *range(0, 300, 3), 21, 21]], "doc_id long"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        report = collect_rows(audit_filters(ids, {"lost": tracked_df}))
    assert_same_rows(
        report, reference_audit(make_edge_case_documents(), set(range(0, 300, 3)))
    )


def test_partitions_failures_by_filter_and_returns_passing_ids(ids):
    partition_dirs = {path.rsplit("/", 2)[1] for path in ids.failing.inputFiles()}
    assert partition_dirs == {f"filter={name}" for name in "ABCDE"}
    rows = make_edge_case_documents()
    passing_ids = [
        n
        for n, text, _ in rows
        if not get_failed_filters(n, text or "", rows) & {"B", "E"}
    ]
    assert Counter(
        row["doc_id"] for row in collect_rows(get_passing_ids(ids, "BE"))
    ) == Counter(passing_ids)


def test_custom_filters_on_heavily_duplicated_corpus(spark, tmp_path):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'same', string(id)) AS text", "id % 2 AS shelf"
    )
    is_low_id = col("doc_id") < 12
    filters = {"copy": Filter.later_copies(col("text")), "low": Filter.where(is_low_id)}
    report_df = audit_filters(
        write_failing_ids(docs_df, filters, tmp_path, part="shelf")
    )
    last_step = index_by_key(report_df, "part", "filter_order", "step")[
        "0", "low,copy", 2
    ]
    assert (last_step["kept"], last_step["removed"], last_step["redundant"]) == (
        2996,
        1498,
        1,
    )
    assert last_step["shapley"] == 1498 + 1499


def test_handles_empty_input_and_no_failures(spark, tmp_path):
    docs_df = create_literal_df(spark, [(1, prose(1, 60), "web")], SCHEMA)
    report = collect_rows(
        audit_filters(write_failing_ids(docs_df, standard_filters(), tmp_path / "one"))
    )
    assert len(report) == 600 and {(row["kept"], row["shapley"]) for row in report} == {
        (1, 0)
    }
    empty_ids = write_failing_ids(
        docs_df.limit(0), standard_filters(), tmp_path / "none"
    )
    assert collect_rows(audit_filters(empty_ids)) == []


def test_filter_interactions_match_duckdb_on_sample_data(spark, sample_tables):
    expected = run_sql(sample_tables, duckdb_sql.FILTER_INTERACTIONS_SQL)
    assert_same_rows(filter_interactions(spark, sample_tables), expected)
