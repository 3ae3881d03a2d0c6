import zlib
from collections import Counter

from pyspark.sql.functions import col, xxhash64

from pricewarden.llm.queries import document_shards
from pricewarden.llm.sharding import (
    jump_hash,
    get_moved_rows,
    with_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, preserves_other_columns
from tests.support import index_by_key, group_by_key, collect_rows, read_table_rows


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def has_contiguous_slots(rows: list[dict]) -> bool:
    shards = group_by_key(rows, "shard").values()
    return all(
        sorted(row["slot"] for row in shard) == list(range(len(shard)))
        for shard in shards
    )


def test_jump_hash_matches_published_algorithm(spark):
    shard_counts = (1, 8, 1000, 2**31 - 1)
    keys_df = spark.range(500).select(xxhash64("id").alias("key"))
    for key, *shards in keys_df.select(
        "key", *(jump_hash(col("key"), n) for n in shard_counts)
    ).collect():
        assert shards == [reference_jump_hash(key, n) for n in shard_counts]


def test_resharding_moves_only_proportional_share_to_new_shards(spark):
    sharded_df = with_shards(spark.range(20_000).toDF("doc_id"), 8, stretch_rows=16)
    rows = collect_rows(sharded_df)
    assert has_contiguous_slots(rows)
    assert all(
        2300 < size < 2700 for size in Counter(row["shard"] for row in rows).values()
    )
    moved_counts = Counter(
        row["new_shard"] for row in collect_rows(get_moved_rows(sharded_df, 10))
    )
    assert set(moved_counts) == {8, 9} and 3800 < moved_counts.total() < 4200
    assert index_by_key(
        with_shards(sharded_df.repartition(3), 8), "doc_id"
    ) == index_by_key(rows, "doc_id")


def test_hot_key_stays_in_one_shard(spark):
    skewed_df = spark.range(3000).select(
        col("id").alias("doc_id"), (col("id") % 3).alias("source")
    )
    sharded_rows = collect_rows(
        with_shards(skewed_df, 4, key="source", stretch_rows=16)
    )
    assert len({(row["source"], row["shard"]) for row in sharded_rows}) == 3
    assert has_contiguous_slots(sharded_rows)


def test_writes_all_edge_case_rows(spark, tmp_path):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (1, ""),
        (99, "long " * 500_000),
    ]
    rows = collect_rows(
        write_shards(documents(spark, input_rows), tmp_path / "shards", 3)
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(input_rows)
    assert has_contiguous_slots(rows) and preserves_other_columns(rows)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), tmp_path / "shards", 3).count() == 0


def test_shard_metadata_on_sample_documents(spark, small_tables):
    rows_by_id = index_by_key(document_shards(spark, small_tables), "doc_id")
    for doc in read_table_rows(small_tables, "documents"):
        row = rows_by_id[doc["doc_id"]]
        text_bytes = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert row["grown_shard"] in (row["shard"], 8)
