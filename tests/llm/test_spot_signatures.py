import itertools
import re
import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, sequence, size

from pricewarden.llm.linking import with_both
from pricewarden.llm.spot_signatures import (
    ANCHORS,
    ChainConfig,
    length_partition,
    pruned_jaccard,
    cluster_by_signatures,
    spot_signatures,
    with_similarity,
    with_signatures,
)
from pricewarden.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    apply_random_edits,
    preserves_other_columns,
    prose,
)
from tests.support import index_by_key, collect_rows


def reference_spot_signatures(
    text: str | None, length: int = 2, distance: int = 1
) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    stopwords = set(ANCHORS)
    signatures = {("", *words[: length + 1])} if words else set()
    for i, word in enumerate(words):
        if word in stopwords or zlib.crc32(word.encode()) % 8 == 0:
            content = (
                words[n] for n in range(i + 1, len(words)) if words[n] not in stopwords
            )
            if chain := tuple(
                itertools.islice(content, distance - 1, distance * length, distance)
            ):
                signatures.add((word, *chain))
    return signatures


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a or b else 1.0


@pytest.mark.parametrize("length, distance", [(2, 1), (3, 2)])
def test_signature_similarity_matches_reference_jaccard(spark, length, distance):
    texts = [
        *EDGE_CASE_TEXTS,
        "x y z w",
        "x y z v",
        "The rally, to kick off",
        "the RALLY to kick a ball",
    ]
    texts += [apply_random_edits(prose(1, 200), seed, 4 * seed) for seed in range(4)]
    pairs_df = create_literal_df(
        spark, itertools.product(texts, texts), "a string, b string"
    )
    a, b = (
        spot_signatures(name, ChainConfig(length=length, distance=distance))
        for name in "ab"
    )
    for row in pairs_df.select("*", size(a), pruned_jaccard(a, b)).collect():
        left, right = (
            reference_spot_signatures(text, length, distance) for text in row[:2]
        )
        assert row[2:] == (len(left), pytest.approx(jaccard(left, right)))


def compute_pair_similarity(spark, pairs: list[tuple]) -> list[tuple[float, bool]]:
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    df = create_literal_df(spark, rows, "n int, text string, other string")
    return (
        with_similarity(df, ["other"])
        .orderBy("n")["near_other", "matches_other"]
        .collect()
    )


def test_appending_a_word_keeps_similarity_high_for_any_stopword_count(spark):
    def make_text(count: int) -> str:
        return " ".join(
            "the" if n % 10 == 0 < count - n / 10 else f"w{n}" for n in range(1000)
        )

    texts = [make_text(stopword_count) for stopword_count in (0, 1, 19, 20, 21, 100)]
    pairs = [(text, f"{text} {word}") for text in texts for word in ("the", "more")]
    assert all(
        score > 0.9 and matches
        for score, matches in compute_pair_similarity(spark, pairs)
    )


def test_texts_sharing_only_a_trailing_stopword_do_not_match(spark):
    pairs = [
        (
            "Revenue grew across every region we operate in",
            "Wipe muddy boots before coming in",
        ),
        ("the", "and"),
        ("the", None),
        (None, "?!"),
    ]
    assert compute_pair_similarity(spark, pairs) == [(0, False)] * 3 + [(1, True)]


def test_length_filter_prunes_sets_of_dissimilar_size(spark):
    ten, eight, seven = (sequence(lit(1), lit(n)) for n in (10, 8, 7))
    df = spark.range(1).select(
        pruned_jaccard(ten, eight, 0.8), pruned_jaccard(ten, seven, 0.8)
    )
    assert tuple(df.first()) == (0.8, None)
    partition_gap = length_partition(floor(col("id") * 1.25)) - length_partition(
        col("id")
    )
    assert spark.range(1, 100_000).agg(F.max(partition_gap)).first()[0] == 1


def test_signatures_cover_full_text_without_python_udfs(spark):
    long_text = prose(1, 100_000)
    texts = [(1, long_text), (2, long_text + " the very end"), (None, None)]
    signatures_df = with_signatures(
        documents(spark, texts).withColumn("signatures", lit("old"))
    )
    rows = index_by_key(signatures_df, "doc_id")
    assert len(rows[1]["signatures"]) == len(reference_spot_signatures(long_text))
    assert rows[1]["signatures"] != rows[2]["signatures"]
    assert rows[None]["signatures"] == []
    assert preserves_other_columns(list(rows.values()))
    assert "Python" not in signatures_df._jdf.queryExecution().executedPlan().toString()


def test_clusters_match_all_pairs_comparison(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(9, 200)} {prose(seed, 8 * seed)}" for seed in range(20, 30)),
    ]
    texts += [apply_random_edits(prose(n % 3, 150), n, n % 13) for n in range(60)]
    texts += [
        " ".join(prose(7, 400).split()[:num_words]) for num_words in range(200, 401, 40)
    ]
    sets = [reference_spot_signatures(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in itertools.combinations(ids, 2)
        if jaccard(sets[a], sets[b]) >= 0.8
    ]
    expected = find_connected_components(ids, edges)
    rows = [*enumerate(texts), (20, texts[20]), (None, "without any id")]
    actual = [
        tuple(row.values())
        for row in collect_rows(cluster_by_signatures(documents(spark, rows)))
    ]
    assert sorted(actual, key=str) == sorted(
        ((n, expected.get(n)) for n, _ in rows), key=str
    )


def test_fetches_signatures_only_for_candidates(spark, monkeypatch):
    fetched_ids = []

    def with_both_spy(pairs, items, column):
        fetched_ids.extend(row.id for row in items.select("id").collect())
        return with_both(pairs, items, column)

    monkeypatch.setattr("pricewarden.llm.spot_signatures.with_both", with_both_spy)
    texts = [prose(0, 200) + " the very end", *(prose(seed, 200) for seed in range(20))]
    clusters = dict(
        cluster_by_signatures(documents(spark, list(enumerate(texts)))).collect()
    )
    assert clusters == {n: n for n in range(21)} | {1: 0}
    assert set(fetched_ids) == {0, 1}


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_signatures(documents(spark, [])).count() == 0
