"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), using only built-in functions.

Stopwords are frequent in prose and rare in menus and adverts, so they serve as anchors. A signature
is an anchor plus the chain of content words after it, and a text's fingerprint is its set of
signatures. A hash-based sample of content words also serves as anchors, so the same rule covers
lists and unsupported languages. An edit changes only the nearby signatures.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    concat,
    count,
    crc32,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    sort_array,
    transform,
    when,
    xxhash64,
)

from pricewarden.functions.numeric import null_to_false, bind_once
from pricewarden.llm.columns import join_with_commas, null_to_empty
from pricewarden.llm.components import relabel_with_roots
from pricewarden.llm.hot_keys import salted_join
from pricewarden.llm.linking import (
    TOLERANCE,
    link_buckets,
    build_prefix_index,
    with_both,
)
from pricewarden.llm.tables import write_scratch_table
from pricewarden.sources.lookups import matching, without

DEFAULT_THRESHOLD = 0.8

# Stopwords: articles, auxiliaries and common particles in English, German, French and Spanish.
ANCHORS = tuple("""
    a an and are as at be been by for from had has have in is it of on that the this to was
    were with
    als auf das dem den der des die ein eine für ist mit nicht sich sind und von war zu
    au aux dans de du en est et la le les par pour que qui sont sur un une
    con del el es las lo los no para por se son una y
    """.split())
_WORD_PATTERN = r"[\p{L}\p{N}]+"


class ChainConfig(NamedTuple):
    """Chain settings: take every ``distance``-th content word after an anchor, up to ``length``.

    Besides the stopwords in ``anchors``, one in ``drawn_every`` other words also starts a chain.
    """

    anchors: Sequence[str] = ANCHORS
    length: int = 2
    distance: int = 1
    drawn_every: int = 8


DEFAULT_CHAIN_CONFIG = ChainConfig()


def spot_signatures(
    text: Column | str, config: ChainConfig = DEFAULT_CHAIN_CONFIG
) -> Column:
    """Return the full text's sorted, distinct 64-bit signatures; empty if null or without words.

    Case and punctuation are ignored. Chains are truncated at the end of the text, and those with
    no content word are dropped. The first words of the text always form a signature.
    """
    offsets = [config.distance * (i + 1) - 1 for i in range(config.length)]

    def is_stopword(word: Column) -> Column:
        return word.isin(*config.anchors)

    def is_sampled(word: Column) -> Column:
        return crc32(word.cast("binary")) % config.drawn_every == 0

    def build_signatures(words: Column, content_words: Column) -> Column:
        def hash_chain(anchor: Column, start: Column) -> Column:
            chain = [get(content_words, start + offset) for offset in offsets]
            return when(chain[0].isNotNull(), xxhash64(anchor, *chain))

        stopword_positions = array_compact(
            transform(words, lambda word, i: when(is_stopword(word), i))
        )
        prefix_signature = xxhash64(lit("^"), F.slice(words, 1, config.length + 1))
        return concat(
            array(when(F.size(words) > 0, prefix_signature)),
            # The n-th stopword, at index pos, is preceded by pos - n content words.
            transform(
                stopword_positions, lambda pos, n: hash_chain(words[pos], pos - n)
            ),
            transform(
                content_words,
                lambda word, i: when(is_sampled(word), hash_chain(word, i + 1)),
            ),
        )

    def extract_signatures(words: Column) -> Column:
        content_words = F.filter(words, lambda word: ~is_stopword(word))
        return bind_once(
            content_words, lambda bound_words: build_signatures(words, bound_words)
        )

    words = regexp_extract_all(lower(null_to_empty(text)), lit(_WORD_PATTERN), 0)
    return sort_array(
        array_distinct(array_compact(bind_once(words, extract_signatures)))
    )


def fingerprint(signatures: Column | str) -> Column:
    """Format a signature set as a comma-separated string of hex values."""
    return array_join(transform(signatures, lambda value: F.hex(value)), ",")


def length_partition(size: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Partition by size so sets that can reach the threshold get equal or adjacent partitions."""
    return floor(log(greatest(size, lit(1))) / (1e-6 - math.log(threshold)))


def pruned_jaccard(a: Column | str, b: Column | str, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    If the set sizes alone rule out reaching the threshold, skip the intersection and return null.
    """
    min_size = least(F.size(a), F.size(b))
    max_size = greatest(F.size(a), F.size(b))
    jaccard = bind_once(
        F.size(array_intersect(a, b)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return when(max_size == 0, 1.0).when(
        min_size >= threshold * max_size - TOLERANCE, jaccard
    )


def is_match(
    a: Column | str, b: Column | str, threshold: float = DEFAULT_THRESHOLD
) -> Column:
    """Check if two sets reach the threshold, comparing only equal or adjacent length partitions."""
    partition_a, partition_b = (
        length_partition(F.size(col), threshold) for col in (a, b)
    )
    is_similar = null_to_false(pruned_jaccard(a, b, threshold) >= threshold - TOLERANCE)
    return (F.abs(partition_a - partition_b) <= 1) & is_similar


def with_signatures(
    docs: DataFrame, config: ChainConfig = DEFAULT_CHAIN_CONFIG
) -> DataFrame:
    """Add or replace the ``signatures`` column. Does not shuffle."""
    return docs.withColumn("signatures", spot_signatures("text", config))


def with_similarity(
    docs: DataFrame,
    other_columns: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    config: ChainConfig = DEFAULT_CHAIN_CONFIG,
) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``other_columns``, such as revisions.

    Adds ``signatures`` and ``fingerprint``, and for each other column X: ``X_signatures``,
    ``X_fingerprint``, the Jaccard similarity ``near_X``, and ``matches_X`` (true at or above the
    threshold). Null text is treated as empty, and two texts without words match. Does not shuffle.
    """
    signature_cols = {
        f"{name}_signatures": spot_signatures(name, config) for name in other_columns
    }
    result_cols = {"fingerprint": fingerprint("signatures")}
    for name, signature_col in zip(other_columns, signature_cols, strict=True):
        result_cols[f"{name}_fingerprint"] = fingerprint(signature_col)
        result_cols[f"near_{name}"] = pruned_jaccard("signatures", signature_col)
        result_cols[f"matches_{name}"] = is_match(
            "signatures", signature_col, threshold
        )
    return (
        with_signatures(docs, config)
        .withColumns(signature_cols)
        .withColumns(result_cols)
    )


def cluster_by_signatures(
    docs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    config: ChainConfig = DEFAULT_CHAIN_CONFIG,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, class_id)`` for each row.

    ``class_id`` is the smallest id in the document's connected component. Matching is exact:
    identical signature sets are deduplicated, and candidate pairs are blocked by adjacent length
    partitions and rarest signatures (prefix filtering), then verified by Jaccard similarity.

    Null texts and texts without words form one cluster. A row with a null id joins the cluster of a
    row that has an id and identical signatures, or gets null. Each id must map to one text, though
    duplicate rows are allowed. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    signatures_df = with_signatures(docs, config).select(
        F.col("doc_id").alias("id"), "signatures"
    )
    signatures_df = write_scratch_table(
        signatures_df.withColumn("digest", md5(join_with_commas("signatures"))),
        "signatures",
    )
    representatives = signatures_df.groupBy("digest").agg(
        F.min("id").alias("id"), count("*").alias("count")
    )
    distinct_sets = _deduplicate_by_id(
        matching(signatures_df.drop("digest"), representatives, ["id"])
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        candidate_ids = pairs.select(explode(array("a", "b")).alias("id"))
        joined_df = with_both(
            pairs, matching(distinct_sets, candidate_ids, ["id"]), "signatures"
        )
        return joined_df.where(
            is_match("signatures_a", "signatures_b", threshold)
        ).select(pairs.columns)

    size = F.size("signatures").alias("size")
    token = explode("signatures").alias("token")
    partition = length_partition(F.col("size"), threshold)
    prefix_index = (
        build_prefix_index(distinct_sets.select("id", size, token), threshold)
        .withColumn("partition", explode(array(partition, partition + 1)))
        .select(xxhash64("partition", "bucket").alias("bucket"), "id", "size", "room")
    )
    components = link_buckets(prefix_index, threshold, verify_pairs)
    clusters = relabel_with_roots(
        representatives.select("digest", F.col("id").alias("root")), components, "root"
    )
    members = salted_join(
        signatures_df.drop("signatures"),
        clusters,
        "digest",
        "id",
        "left",
        representatives,
    )
    return members.select(F.col("id").alias("doc_id"), F.col("root").alias("class_id"))


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep one row per id, shuffling full rows only for duplicate ids."""
    duplicate_ids = df.groupBy("id").count().where(F.col("count") > 1)
    if duplicate_ids.isEmpty():
        return df
    deduplicated_df = matching(df, duplicate_ids, ["id"]).dropDuplicates(["id"])
    return without(df, duplicate_ids, ["id"]).unionByName(
        write_scratch_table(deduplicated_df, "signature-sets")
    )
