import hashlib
import pickle
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewarden.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    with_benchmark_hits,
)
from pricewarden.llm.kernels.automaton import build_window_matcher
from pricewarden.llm.queries import benchmark_contamination
from pricewarden.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, preserves_other_columns, prose
from tests.support import index_by_key, collect_rows, read_table_rows

ITEMS_SCHEMA = "item_id bigint, text string"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_MAP),
        )
    )


def build_ngram_index(items: list[tuple]) -> dict[tuple, set]:
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    return ngram_index


def brute_force_matches(
    text: str | None, ngram_index: dict[tuple, set]
) -> tuple[int, list[str], list[str]]:
    """Return the word count, the matched words and the IDs of the matched benchmark items."""
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for width in set(map(len, ngram_index)):
        for start in range(len(words) - width + 1):
            if matched_ids := ngram_index.get(words[start : start + width]):
                hit_positions.update(range(start, start + width))
                item_ids |= matched_ids
    return (
        len(words),
        [words[n] for n in sorted(hit_positions)],
        sorted(map(str, item_ids - {None})),
    )


@pytest.mark.parametrize("max_bytes", [1 << 20, 400])
def test_hits_match_brute_force_search(spark, max_bytes):
    long_text, other_text = prose(1, 40), prose(2, 30)
    items = [
        (9, long_text),
        (10, long_text),
        (9, other_text),
        (3, "Éa b"),
        (4, "b c"),
        (None, "no id"),
    ]
    items += [(5, None), (6, "?"), (7, "ha " * 20), (3, "Éa b")]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "🙂 " + long_text.upper(),
        "ÉA, B_c! éa b ab c",
        "x no id",
        "ha " * 5000,
    ]
    texts += [" ".join(other_text.split()[5 : 5 + n]) for n in (12, 13)]
    texts.append(f"{prose(3, 100_000)} 🙂 {other_text.replace(' ', ' -\n')}")
    docs_df = documents(
        spark, [*enumerate(texts), (None, long_text), (None, long_text)]
    )
    docs_df = docs_df.withColumns({"n_words": docs_df.text, "spans": docs_df.text})
    benchmark_df = create_literal_df(spark, items, ITEMS_SCHEMA)

    rows = collect_rows(
        with_benchmark_hits(
            docs_df, benchmark_df, ContaminationRule(max_bytes=max_bytes)
        )
    )
    assert len(rows) == len(texts) + 2 and preserves_other_columns(rows)
    for row in rows:
        n_words, hit_words, item_ids = brute_force_matches(
            row["text"], build_ngram_index(items)
        )
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_words),
            item_ids,
        )
        passages = [row["text"][span["start"] : span["end"]] for span in row["spans"]]
        assert [
            word for passage in passages for word in tokenize_words(passage)
        ] == hit_words
        assert all(
            tokenize_words(passage[0]) and tokenize_words(passage[-1])
            for passage in passages
        )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.text("abé", max_size=14), max_size=4),
    st.text("abéx"),
    st.integers(1, 6),
)
def test_matcher_finds_all_ngrams_for_any_window_size(items, text, window):
    hit_positions, item_ids = set(), set()
    for item_id, item in enumerate(items):
        width = min(window, len(item))
        for start in range(len(text) - width + 1):
            if item and text[start : start + width] in item:
                hit_positions.update(range(start, start + width))
                item_ids.add(str(item_id))
    matcher = build_window_matcher(
        [(str(n), " ".join(item)) for n, item in enumerate(items)], window
    )
    result = matcher.scan(" ".join(text))
    assert {
        n for *_, first, end in result["spans"] for n in range(first, end)
    } == hit_positions
    assert result["item_ids"] == sorted(item_ids)


def test_serialized_automaton_stays_small_for_large_vocabulary():
    words = [f"word{n}" for n in range(100_000)]
    items = [(str(n), " ".join(words[n : n + 50])) for n in range(0, len(words), 50)]
    serialized = pickle.dumps(build_window_matcher(items, 13))
    assert len(serialized) < 25 * sum(len(text) for _, text in items)
    matcher = pickle.loads(serialized)
    for start in range(0, len(words) - 13, 97):
        expected_ids = [str(start - start % 50)] if start % 50 + 13 <= 50 else []
        assert (
            matcher.scan(" ".join(words[start : start + 13]))["item_ids"]
            == expected_ids
        )
        assert matcher.scan(" ".join(words[start : start + 12]))["spans"] == []


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    schema = "item_id string, question string, answer string"
    benchmark_df = create_literal_df(
        spark, [("q1", "Which river?", "The Loire")], schema
    )
    texts = [
        "the loire " + "x " * 38,
        "the loire " + "x " * 39,
        "WHICH RIVER",
        "river the",
        None,
    ]
    rule = ContaminationRule(fields=("question", "answer"))
    clean_rows = collect_rows(
        drop_contaminated(documents(spark, enumerate(texts)), benchmark_df, rule)
    )
    assert sorted(row["doc_id"] for row in clean_rows) == [
        1,
        3,
        4,
    ] and preserves_other_columns(clean_rows)


def test_empty_tables(spark):
    empty_benchmark_df = create_literal_df(spark, [], ITEMS_SCHEMA)
    assert (
        with_benchmark_hits(documents(spark, [(1, "a b")]), empty_benchmark_df)
        .first()
        .n_hit
        == 0
    )
    assert with_benchmark_hits(documents(spark, []), empty_benchmark_df).collect() == []


def test_contamination_matches_brute_force_on_sample_data(spark, small_tables):
    ngram_index = build_ngram_index(
        [tuple(row.values()) for row in read_table_rows(small_tables, "benchmark")]
    )
    actual = index_by_key(benchmark_contamination(spark, small_tables), "doc_id")
    for doc in read_table_rows(small_tables, "documents"):
        n_words, hit_words, item_ids = brute_force_matches(doc["text"], ngram_index)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected = [
            n_words,
            len(hit_words),
            len(item_ids),
            digest,
            20 * len(hit_words) >= max(n_words, 1),
        ]
        assert list(actual[doc["doc_id"]].values())[1:6] == expected
