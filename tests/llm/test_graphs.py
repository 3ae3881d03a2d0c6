import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from pricewarden.llm.columns import exclusive_scan
from pricewarden.llm.components import connected_components, find_roots
from pricewarden.llm.hot_keys import salted_join
from pricewarden.llm.kernels.union_find import find_component_roots
from pricewarden.llm.linking import build_component_index, link_buckets
from pricewarden.llm.quick_components import quick_components
from pricewarden.operators.sizing import TASK_ROWS_SETTING
from pricewarden.sources.tables import create_literal_df
from tests.llm.corpus import find_connected_components
from tests.support import group_by_key, settings


def test_connected_components_on_chain_and_star_with_max_id_hub(spark):
    nodes = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(nodes[:14], nodes[1:15]),
        *((99, node) for node in nodes[20:]),
        (7, 7),
    ]
    actual = dict(
        connected_components(
            create_literal_df(spark, edges, "a long, b long")
        ).collect()
    )
    assert actual == {
        n: c
        for n, c in find_connected_components([*nodes, 99], edges).items()
        if n != c
    }


def make_random_edges(seed: int, n_nodes: int) -> tuple[list[tuple], dict]:
    rng = random.Random(seed)
    edges = [
        (rng.randrange(n_nodes), rng.randrange(n_nodes))
        for _ in range(n_nodes * 3 // 4)
    ]
    return edges, {
        n: c
        for n, c in find_connected_components(range(n_nodes), edges).items()
        if n != c
    }


def test_union_find_matches_reference_on_random_graphs():
    for seed in range(300):
        edges, expected = make_random_edges(seed, 1 + seed % 60)
        assert find_component_roots(edges) == expected


@pytest.mark.parametrize("task_rows", [30, 1000])
def test_components_are_independent_of_task_row_limit(spark, task_rows):
    edges, expected = make_random_edges(0, 80)
    with settings(spark, {TASK_ROWS_SETTING: str(task_rows)}):
        actual = quick_components(
            create_literal_df(spark, edges, "a long, b long")
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_find_roots_returns_root_and_depth(spark):
    chain_df = create_literal_df(
        spark, [(n, n - 1) for n in range(1, 12)], "node long, parent long"
    )
    assert sorted(map(tuple, find_roots(chain_df).collect())) == [
        (n, 0, n) for n in range(1, 12)
    ]


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    join_key = when(col("id") % 2 == 0, -1).when(col("id") > 1, col("id"))
    skewed_df = spark.range(20_000).withColumn("key", join_key)
    lookup_df = spark.range(-1, 10_000).select(
        col("id").alias("key"), lit(1).alias("found")
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left")
        result = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in result) == list(range(20_000))
    assert all(
        (row.found == 1) == (row.key is not None and row.key < 10_000) for row in result
    )
    assert max(Counter(row.task for row in result if row.key == -1).values()) < 6_000


def test_large_bucket_is_linked_without_all_pairs_comparison(spark):
    bucket_size, pair_counts = 3000, []
    index_df = spark.range(bucket_size).select(
        "id", *(lit(1).alias(n) for n in ("bucket", "size", "room"))
    )

    def verify(pairs_df):
        """Accept every pair, except that 0 matches nothing and 1 matches only 1234."""
        pair_counts.append(pairs_df.count())
        return pairs_df.where("a > 1 OR (a = 1 AND b = 1234)")

    assert dict(link_buckets(index_df, 0.8, verify).collect()) == dict.fromkeys(
        range(2, bucket_size), 1
    )
    assert sum(pair_counts) < 40 * bucket_size


def test_exclusive_scan_computes_prefix_sums_across_blocks(spark):
    rows = [([],), ([5],), (list(range(64)),), (list(range(200)),)]
    df = create_literal_df(spark, rows, "values array<int>")
    result_df = df.select(
        "values", exclusive_scan(col("values"), lambda acc, x: acc + x)
    )
    for values, prefix_sums in result_df.collect():
        assert prefix_sums == [sum(values[:n]) for n in range(len(values))]


def test_no_pair_is_verified_twice(spark):
    rows = [(n, bucket, 1, 1) for n in range(40) for bucket in (1, 2 + n % 2)]
    index_df = create_literal_df(spark, rows, "id long, bucket int, size int, room int")
    compared_pairs = []

    def verify(pairs_df):
        compared_pairs.extend(map(tuple, pairs_df.select("a", "b").collect()))
        return pairs_df.limit(0)

    link_buckets(
        index_df,
        0.8,
        verify,
        compared=[create_literal_df(spark, [(0, 1)], "a long, b long")],
    )
    assert sorted(compared_pairs) == list(combinations(range(40), 2))[1:]


def test_index_pairs_similar_sets_and_ignores_boilerplate_only_overlap(spark):
    rng = random.Random(0)
    token_sets = [
        rng.sample(range(low, low + 30), rng.randint(20, 28))
        for low in [0, 20, 40] * 20
    ]
    token_sets += [[*range(10), *range(100 * n, 100 * n + 10)] for n in range(60, 70)]
    rows = [(n, n, len(tokens), tokens) for n, tokens in enumerate(token_sets)]
    df = create_literal_df(
        spark, rows, "id long, root long, size int, tokens array<bigint>"
    )
    candidate_pairs = {
        tuple(sorted((x["id"], y["id"])))
        for bucket in group_by_key(build_component_index(df, 0.8), "bucket").values()
        for x, y in combinations(bucket, 2)
        if min(x["room"], y["room"]) >= 0.8 * max(x["size"], y["size"]) - 1e-9
    }
    all_pairs = combinations(enumerate(map(set, token_sets)), 2)
    similar_pairs = {
        (m, n)
        for (m, a), (n, b) in all_pairs
        if 5 * len(a & b) >= 4 * max(len(a), len(b))
    }
    assert (
        similar_pairs
        and similar_pairs <= candidate_pairs
        and max(map(max, candidate_pairs)) < 60
    )


def test_large_component_is_indexed_once_and_matches_via_any_member(spark):
    rows = [(0, 21, [*range(20), 100 + n]) for n in range(2000)]
    rows += [
        (0, 10, [*range(50, 60)]),
        (1, 21, [*range(20), 99]),
        (2, 10, [*range(52, 62)]),
    ]
    df = create_literal_df(spark, rows, "root long, size int, tokens array<bigint>")
    buckets = group_by_key(build_component_index(df, 0.8), "bucket").values()
    assert {tuple(sorted(row["id"] for row in bucket)) for bucket in buckets} >= {
        (0, 1),
        (0, 2),
    }
    assert sum(map(len, buckets)) < 40


def test_shared_passage_produces_single_bucket(spark):
    rows = [(n, 101, [*range(100), 1000 + n]) for n in range(50)]
    df = create_literal_df(spark, rows, "root long, size int, tokens array<bigint>")
    [bucket] = group_by_key(build_component_index(df, 0.8), "bucket").values()
    assert sorted(row["id"] for row in bucket) == list(range(50))
