"""Near-duplicate detection using Order MinHash, verified by banded alignment.

Each text is treated as a sequence of words, ignoring case and punctuation. Sketches of its five-word
shingles generate candidate pairs, and two texts are linked if their word-level edit similarity,
``1 - distance / longer length``, reaches the threshold. One changed word thus costs one edit, and
unlike the Jaccard similarity of shingle sets, this distinguishes duplicates from reordered text.
"""

import hashlib
import logging
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    length,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from pricewarden.llm.columns import null_to_empty, document_udf
from pricewarden.llm.component_tiles import touching_components
from pricewarden.llm.components import merge_components, relabel_with_roots, find_roots
from pricewarden.llm.hot_keys import salted_join
from pricewarden.llm.kernels.edit_links import TOLERANCE, are_similar
from pricewarden.llm.kernels.order_minhash import (
    OrderMinHash,
    hash_with_occurrence,
    pack_words,
)
from pricewarden.llm.kernels.words import WordHasher, word_hashes
from pricewarden.llm.linking import build_component_index, link_buckets, with_both
from pricewarden.llm.quick_components import quick_components
from pricewarden.llm.tables import checkpoint_and_coalesce, write_scratch_table
from pricewarden.operators.keyed import first_per_key
from pricewarden.operators.sizing import spread

log = logging.getLogger(__name__)

DEFAULT_THRESHOLD = 0.8
DEFAULT_SKETCH = OrderMinHash()
# If a bucket exceeds this size and its texts are not all similar, its sketch key sampled boilerplate.
LARGE_BUCKET_SIZE = 16
# Bloom filter size in 64-bit words. The filter stops saving work beyond roughly ten million ids.
_BLOOM_FILTER_WORDS = 1 << 19


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    minhash: OrderMinHash = DEFAULT_SKETCH,
    large_bucket_size: int = LARGE_BUCKET_SIZE,
) -> DataFrame:
    """Return ``(doc_id, class_id)`` per row, where ``class_id`` is the smallest id in its component.

    1. Texts with identical word sequences are deduplicated, so copies add no further cost.
    2. Each text is aligned with the leader (smallest id) of each of its sketch buckets: the best
       candidate first, and the others only if they are still not connected.
    3. If a bucket still contains multiple clusters, they are aligned with each other in tiles.
       Clusters in large buckets (see ``large_bucket_size``) are first prefix-filtered on their
       rarest shingles, which finds every pair that shares a ``threshold`` fraction of its shingles
       or has that fraction of its words in one common passage.

    A similar pair is missed only if it shares no sketch key, or if it shares only large buckets and
    has less overlap than that.

    Null text is treated as empty, and a text without words matches only exact duplicates. Rows with
    the same id are one document, linked through any of its texts. A row with a null id gets the
    cluster of a duplicate that has an id, or null if there is none. Other columns are ignored, and
    empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select(col("doc_id").alias("id"), null_to_empty().alias("text"))
    sketched = texts.select("id", _compute_sketch("text", minhash).alias("sketch"))
    sketches = write_scratch_table(sketched.select("id", "sketch.*"), "sketches")
    unique_sketches = (
        sketches.groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            first("keys").alias("keys"),
            count("*").alias("count"),
        )
        .where(col("id").isNotNull())
    )
    components = _build_components(
        texts,
        _find_shared_buckets(unique_sketches),
        threshold,
        minhash,
        large_bucket_size,
    )
    clusters = relabel_with_roots(
        unique_sketches.select("digest", col("id").alias("root")), components, "root"
    )
    members = salted_join(
        sketches.drop("keys"), clusters, "digest", "id", "left", unique_sketches
    )
    return members.select(col("id").alias("doc_id"), col("root").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    minhash: OrderMinHash = DEFAULT_SKETCH,
    large_bucket_size: int = LARGE_BUCKET_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns.

    If several rows share that id, the first in text order is kept. Rows with a null id are all kept.
    """
    duplicate_ids = checkpoint_and_coalesce(
        cluster_near_duplicates(docs, threshold, minhash, large_bucket_size)
        .groupBy("doc_id")
        .agg(
            F.max(col("doc_id") == col("class_id")).alias("stays"),
            count("*").alias("rows"),
        )
        .where(~col("stays") | (col("rows") > 1))
    )
    possible_duplicates, unique_docs = _split_by_bloom_filter(
        docs.select("doc_id", struct("*").alias("row")), duplicate_ids
    )
    retained_docs = possible_duplicates.join(
        duplicate_ids.where(~col("stays")), "doc_id", "left_anti"
    )
    return unique_docs.union(
        first_per_key(retained_docs, ["doc_id"], ["row.text"])
    ).select("row.*")


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key definitely is not.

    The keys are broadcast as a fixed-size Bloom filter, so most texts avoid a shuffle.
    """
    word_index = pmod(xxhash64(key), lit(_BLOOM_FILTER_WORDS))
    bit_mask = expr(f"shiftleft(1L, hash({key}))")
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    is_bit_set = (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    might_contain = col(key).isNotNull() & is_bit_set
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def _find_shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, id, leader)`` for buckets with multiple texts; the leader is the smallest id."""
    entries = unique_sketches.select("id", explode("keys").alias("bucket"))
    buckets = checkpoint_and_coalesce(
        entries.groupBy("bucket")
        .agg(F.min("id").alias("leader"), count("*").alias("count"))
        .where(col("count") > 1)
    )
    return checkpoint_and_coalesce(
        salted_join(entries, buckets.drop("count"), "bucket", "id", counts=buckets)
    )


def _build_components(
    texts: DataFrame,
    shared_buckets: DataFrame,
    threshold: float,
    minhash: OrderMinHash,
    large_bucket_size: int,
) -> DataFrame:
    """Compute the connected components of the texts that share a bucket."""
    candidates = _split_by_bloom_filter(texts, shared_buckets, "id")[0].join(
        shared_buckets.select("id"), "id", "left_semi"
    )
    words = write_scratch_table(
        candidates.select("id", _pack_text("text").alias("words")), "words"
    )
    lengths = checkpoint_and_coalesce(
        words.select("id", (length("words") / 4).alias("size"))
    )

    followers = shared_buckets.where(col("id") != col("leader"))
    num_rows = shared_buckets.count()
    candidate_pairs = (
        followers.groupBy("leader", "id").count().toDF("a", "b", "buckets")
    )
    pairs = _filter_by_length(
        checkpoint_and_coalesce(candidate_pairs, num_rows), lengths, threshold
    )
    components = _link_to_leaders(pairs, words, threshold, num_rows)

    unresolved = _get_unresolved_followers(followers, components, num_rows)
    is_large_bucket = col("count") >= large_bucket_size
    if unresolved.isEmpty():
        return components
    unresolved_ids = unresolved.groupBy("id", "root").agg(
        bool_or(is_large_bucket).alias("crowded")
    )
    members = write_scratch_table(words.join(unresolved_ids, "id"), "unsettled-words")
    small_bucket_index = (
        unresolved.where(~is_large_bucket)
        .join(lengths, "id")
        .groupBy("bucket", col("root").alias("id"))
        .agg(F.min("size").alias("size"), F.max("size").alias("room"))
    )
    index = _build_shingle_index(
        members.where("crowded"), threshold, minhash
    ).unionByName(small_bucket_index)
    verify = partial(touching_components, members=members, threshold=threshold)
    return link_buckets(index, threshold, verify, components, connect=quick_components)


def _link_to_leaders(
    pairs: DataFrame, words: DataFrame, threshold: float, num_rows: int
) -> DataFrame:
    """Compute connected components from the similar pairs of a leader ``a`` and a follower ``b``.

    A follower's best candidate is the leader that shares the most ``buckets`` with it. Those edges
    form a forest, and the remaining pairs need aligning only if they span two of its trees.
    """
    rank_window = Window.partitionBy("b").orderBy(desc("buckets"), "a")
    is_best_candidate = (row_number().over(rank_window) == 1).alias("likeliest")
    pairs = checkpoint_and_coalesce(
        spread(pairs, ["b"], num_rows).select("a", "b", is_best_candidate), num_rows
    )
    forest_edges = _filter_by_edit_similarity(
        pairs.where("likeliest").select("b", "a"), words, threshold
    )
    trees = find_roots(forest_edges.distinct().toDF("node", "parent"), num_rows).drop(
        "depth"
    )

    remaining_pairs = pairs.where(~col("likeliest")).withColumns(
        {"x": col("a"), "y": col("b")}
    )
    remaining_pairs = relabel_with_roots(remaining_pairs, trees, "x", "y").where(
        col("x") != col("y")
    )
    remaining_pairs = checkpoint_and_coalesce(
        spread(remaining_pairs, ["b"], num_rows), num_rows
    )
    if not (num_pairs := remaining_pairs.count()):
        return trees
    log.info("%d pairs of a leader and a follower lie between trees", num_pairs)
    edges = (
        _filter_by_edit_similarity(remaining_pairs, words, threshold)
        .select("x", "y")
        .distinct()
        .toDF("a", "b")
    )
    return merge_components(
        trees, quick_components(checkpoint_and_coalesce(edges, num_pairs))
    )


def _filter_by_length(
    pairs: DataFrame, lengths: DataFrame, threshold: float
) -> DataFrame:
    """Drop pairs whose lengths differ too much to match, before their text is shuffled."""
    min_length = threshold * greatest("size_a", "size_b") - TOLERANCE
    pairs_with_lengths = with_both(pairs, lengths, "size", hot="a")
    return pairs_with_lengths.where(least("size_a", "size_b") >= min_length).select(
        pairs.columns
    )


def _get_unresolved_followers(
    followers: DataFrame, components: DataFrame, num_rows: int
) -> DataFrame:
    """Return ``(bucket, id, root, count)`` for buckets whose ``count`` followers are not all connected."""
    labeled = followers.select("bucket", "id", col("id").alias("root"))
    labeled = checkpoint_and_coalesce(
        relabel_with_roots(labeled, components, "root"), num_rows
    )
    unresolved_buckets = checkpoint_and_coalesce(
        labeled.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("mixed"), count("*").alias("count"))
        .where("mixed"),
        num_rows,
    )
    unresolved = salted_join(
        labeled, unresolved_buckets, "bucket", "id", counts=unresolved_buckets
    )
    return checkpoint_and_coalesce(
        unresolved.select("bucket", "id", "root", "count"), num_rows
    )


def _build_shingle_index(
    words: DataFrame, threshold: float, minhash: OrderMinHash
) -> DataFrame:
    # Adjust the size because a shared passage has slightly fewer shingles than words.
    adjusted_size = length("words") / 4 - (minhash.shingle_words - 1) / threshold
    shingle_sets = words.select(
        "root",
        adjusted_size.alias("size"),
        _hash_shingles("words", minhash).alias("tokens"),
    )
    return build_component_index(shingle_sets, threshold)


def _filter_by_edit_similarity(
    pairs: DataFrame, words: DataFrame, threshold: float
) -> DataFrame:
    def is_similar(pair: dict[str, bytes]) -> bool:
        return are_similar(*pair.values(), threshold)

    is_similar_udf = document_udf(lambda: is_similar, "boolean")
    pair_ids = pairs.select(explode(array("a", "b")).alias("id"))
    pairs_with_words = with_both(
        pairs, _split_by_bloom_filter(words, pair_ids, "id")[0], "words", hot="a"
    )
    return pairs_with_words.where(is_similar_udf(struct("words_a", "words_b"))).select(
        pairs.columns
    )


def _compute_sketch(text_col: str, minhash: OrderMinHash) -> Column:
    def compute_digest_and_keys(
        hasher: WordHasher, text: str
    ) -> tuple[bytes, np.ndarray]:
        hashes = word_hashes(hasher.letters(text))
        content = b"words" + hashes.tobytes() if len(hashes) else text.encode()
        return hashlib.blake2b(content, digest_size=16).digest(), minhash.keys(
            pack_words(hashes)
        )

    return_type = "struct<digest: binary, keys: array<bigint>>"
    return document_udf(
        lambda: partial(compute_digest_and_keys, WordHasher()), return_type
    )(text_col)


def _pack_text(text_col: str) -> Column:
    def pack(hasher: WordHasher, text: str) -> bytes:
        return pack_words(word_hashes(hasher.letters(text)))

    return document_udf(lambda: partial(pack, WordHasher()), "binary")(text_col)


def _hash_shingles(words_col: str, minhash: OrderMinHash) -> Column:
    def compute_hashes(packed_words: bytes) -> np.ndarray:
        return hash_with_occurrence(minhash.shingles(packed_words)).view(np.int64)

    return document_udf(lambda: compute_hashes, "array<bigint>")(words_col)
