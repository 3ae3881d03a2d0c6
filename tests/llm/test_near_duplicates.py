import itertools
import random
import re
from collections import Counter

import numpy as np

from pricewarden.llm.component_tiles import touching_components
from pricewarden.llm.kernels.alignment import banded_edit_distance
from pricewarden.llm.kernels.order_minhash import (
    OrderMinHash,
    hash_with_occurrence,
    pack_words,
)
from pricewarden.llm.kernels.words import WordHasher, word_hashes
from pricewarden.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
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
from tests.support import collect_rows


def levenshtein(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower()) or [text or ""]


def are_near_duplicates(a: list, b: list) -> bool:
    """Check whether the word-level edit distance is at most 20% of the longer text's length.

    Each unmatched word costs an edit, so this lower bound skips the full DP table for most pairs.
    """
    max_len = max(len(a), len(b))
    return (
        5 * (Counter(a) - Counter(b)).total() <= max_len
        and 5 * levenshtein(a, b) <= max_len
    )


def compute_sketch_keys(text: str) -> set:
    minhash = OrderMinHash(samples=3, sketches=32)
    return set(minhash.keys(pack_words(word_hashes(WordHasher().letters(text)))))


def test_banded_edit_distance_is_exact_within_limit():
    rng = np.random.default_rng(0)
    for _ in range(3000):
        size = rng.choice([12, 40])
        a, b = (rng.integers(3, size=rng.integers(size)) for _ in range(2))
        limit = int(rng.integers(size + 2))
        distance = levenshtein(a, b)
        assert banded_edit_distance(a, b, limit) == (
            distance if distance <= limit else None
        )


def test_repeated_shingles_are_hashed_by_occurrence():
    first, second = (
        hash_with_occurrence(np.array(ids, np.uint64))
        for ids in ([7, 8, 7, 7], [7, 7, 9])
    )
    assert len(set(first)) == 4
    assert list(first[[0, 2]]) == list(second[:2])


def test_sketches_are_sensitive_to_passage_order():
    passages = [prose(seed, 300) for seed in range(12)]
    text = " ".join(passages)
    assert (
        len(
            compute_sketch_keys(text)
            & compute_sketch_keys(apply_random_edits(text, 1, 10))
        )
        > 20
    )
    assert (
        len(
            compute_sketch_keys(text)
            & compute_sketch_keys(" ".join(reversed(passages)))
        )
        < 3
    )


def test_clusters_match_brute_force_alignment(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE!",
        "la " * 50,
        "la " * 55,
        "la " * 200,
    ]
    for base_seed in range(4):
        texts += [
            apply_random_edits(prose(base_seed, 100), seed, seed) for seed in range(14)
        ]
        texts += [
            apply_random_edits(prose(base_seed, 100), seed, 40)
            for seed in range(14, 16)
        ]
    edited_text = prose(50, 100)
    texts += [
        edited_text := apply_random_edits(edited_text, seed, 12) for seed in range(10)
    ]
    texts += [f"{prose(60, 70)} {prose(100 + seed, 15 + seed)}" for seed in range(25)]
    texts += [f"{prose(70, 60)} {prose(71, 60)}", f"{prose(71, 60)} {prose(70, 60)}"]
    random.Random(0).shuffle(texts)

    tokens = [tokenize_words(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in itertools.combinations(ids, 2)
        if are_near_duplicates(tokens[a], tokens[b])
    ]
    actual = cluster_near_duplicates(documents(spark, enumerate(texts))).collect()
    assert sorted(map(tuple, actual)) == sorted(
        find_connected_components(ids, edges).items()
    )


def test_tiled_component_linking_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    roots = [0] * 40 + [1] * 9 + [2] * 3 + list(range(3, 20))
    texts = [
        np.where(rng.random(30) < 0.2, rng.integers(9, size=30), range(30))
        for _ in roots
    ]
    texts = [text[rng.integers(4) :].astype("<u4") for text in texts]
    rows = [(root, n, texts[n].tobytes()) for n, root in enumerate(roots)]
    members_df = create_literal_df(spark, rows, "root long, id long, words binary")
    pairs = list(itertools.combinations(range(20), 2))
    expected = {
        (x, y)
        for (x, a), (y, b) in itertools.combinations(zip(roots, map(list, texts)), 2)
        if x != y and are_near_duplicates(a, b)
    }
    candidates_df = create_literal_df(spark, pairs, "a long, b long")
    actual = touching_components(
        candidates_df, members_df, 0.8, tile_bytes=500
    ).collect()
    assert 0 < len(expected) < len(pairs) and sorted(map(tuple, actual)) == sorted(
        expected
    )


def test_detects_near_duplicates_only_within_threshold(spark):
    originals = [prose(n, 60 + n % 100) for n in range(300)]
    copies = [
        apply_random_edits(text, n, len(text.split()) * n // 1200)
        for n, text in enumerate(originals)
    ]
    docs_df = documents(spark, enumerate(originals + copies))
    clusters = dict(cluster_near_duplicates(docs_df).collect())
    detected = {n for n in range(300) if clusters[300 + n] == n}
    similar = {
        n
        for n in range(300)
        if are_near_duplicates(tokenize_words(originals[n]), tokenize_words(copies[n]))
    }
    assert set(range(130)) <= detected <= similar < set(range(300))
    assert len(detected) >= 0.97 * len(similar)


def test_keeps_one_document_per_cluster(spark):
    long_text = prose(1, 150_000)
    short_text = prose(2, 200)
    rows = [
        (1, long_text),
        (2, apply_random_edits(long_text, 1, 200)),
        (3, long_text[: len(long_text) // 2]),
        (4, None),
        (5, ""),
    ]
    rows += [(10 + n, apply_random_edits(short_text, n, n % 2)) for n in range(1200)]
    rows += [(6, "twice"), (6, "twice"), (None, "twice")]
    deduplicated = collect_rows(drop_near_duplicates(documents(spark, rows)))
    assert sorted(row["doc_id"] or 0 for row in deduplicated) == [0, 1, 3, 4, 6, 10]
    assert preserves_other_columns(deduplicated)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
