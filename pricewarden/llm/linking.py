"""Exact clustering of similar token sets, without enumerating all pairs within a cluster.

``build_prefix_index`` assigns any two sets with enough overlap to a common bucket. ``link_buckets``
then resolves every pair in a bucket, either by comparing it or by finding it already connected.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from pricewarden.llm.components import (
    connected_components,
    merge_components,
    relabel_with_roots,
)
from pricewarden.llm.hot_keys import ROWS_PER_SALT, salted_join
from pricewarden.llm.kernels.edit_links import TOLERANCE
from pricewarden.llm.tables import checkpoint_and_coalesce, write_scratch_table
from pricewarden.operators.keyed import union_all
from pricewarden.operators.sizing import broadcast_if_small

log = logging.getLogger(__name__)

# Filters candidate pairs (a, b) to the similar ones, preserving all columns.
Verifier = Callable[[DataFrame], DataFrame]

# A bucket's first round generates about this many pairs per member; each later round grows by this factor.
_ROUND_GROWTH_FACTOR = 16
# One edit changes several shingles, so components with this fraction of the required overlap are compared too.
_NEAR_MISS_RATIO = 0.85


def build_prefix_index(tokens: DataFrame, threshold: float) -> DataFrame:
    """Build a prefix-filter index of sets, given as ``(id, size, token)``, on their rarest tokens.

    Two sets whose overlap is at least ``threshold`` of the larger one share a token among the rarest
    ``1 - threshold`` of each. Boilerplate tokens are frequent, so they are indexed only for sets that
    contain little else. Return ``(bucket, id, size, room)``, where ``room`` counts the set's tokens
    from the indexed token onward: an upper bound on its overlap with any set first matched there.
    """
    shared_tokens = checkpoint_and_coalesce(
        tokens.groupBy("token").count().where(col("count") > 1)
    )
    return _select_prefix_tokens(
        tokens, shared_tokens.withColumn("weight", lit(1)), threshold
    )


def _collapse_cooccurring_tokens(tokens: DataFrame) -> DataFrame:
    """Collapse tokens that occur in the same ``count`` sets into one, with their number as ``weight``.

    Otherwise, every token of a shared passage would generate the same candidate pairs.
    """
    signature_aggs = [
        count("*").alias("count"),
        F.min("id").alias("first"),
        bit_xor(xxhash64("id")).alias("checksum"),
    ]
    return checkpoint_and_coalesce(
        tokens.groupBy("token")
        .agg(*signature_aggs)
        .where(col("count") > 1)
        .groupBy("count", "first", "checksum")
        .agg(F.min("token").alias("token"), count("*").alias("weight"))
        .select("token", "count", "weight")
    )


def _select_prefix_tokens(
    tokens: DataFrame, shared_tokens: DataFrame, threshold: float
) -> DataFrame:
    frequency_window = Window.partitionBy("id").orderBy(desc("count"), "token")
    return (
        salted_join(tokens, shared_tokens, "token", "id", counts=shared_tokens)
        .withColumn("room", F.sum("weight").over(frequency_window))
        .where(col("room") >= threshold * col("size") - TOLERANCE)
        .select(col("token").alias("bucket"), "id", "size", "room")
    )


def build_component_index(token_sets: DataFrame, threshold: float) -> DataFrame:
    """Index the components of sets ``(root, size, tokens)`` by root, as ``build_prefix_index`` does.

    Each component is treated as one set, with the union of its members' tokens and the size of its
    smallest member, so two components share a bucket if any of their members overlap enough. A large
    cluster of near-duplicates is thus indexed once, and a shared passage produces one bucket.
    Aggregations first prune the components that share only boilerplate with the others.
    """
    component_tokens = token_sets.select(
        "root", explode("tokens").alias("token")
    ).distinct()
    component_tokens = write_scratch_table(component_tokens, "component-tokens")
    token_counts = component_tokens.groupBy("token").agg(
        F.min("root").alias("root"), count("*").alias("count")
    )
    unshared = token_counts.where(col("count") == 1).select(
        "root", lit(-1).alias("shared")
    )
    agg_inputs = [
        component_tokens.select("root", lit(1).alias("shared")),
        unshared,
        token_sets.select("root", "size"),
    ]
    eligible_components = (
        union_all(agg_inputs)
        .groupBy("root")
        .agg(F.sum("shared").alias("room"), F.min("size").alias("size"))
        .where(col("room") >= threshold * col("size") - TOLERANCE)
    )
    tokens = component_tokens.join(
        broadcast_if_small(eligible_components.drop("room")), "root"
    )
    tokens = checkpoint_and_coalesce(tokens.withColumnRenamed("root", "id"))
    index = _select_prefix_tokens(
        tokens, _collapse_cooccurring_tokens(tokens), _NEAR_MISS_RATIO * threshold
    )
    return index.withColumn("room", col("room") / _NEAR_MISS_RATIO)


def with_both(
    pairs: DataFrame, lookup: DataFrame, column: str, hot: str = "ab"
) -> DataFrame:
    """Join a ``lookup`` column by ``id`` to both sides of each pair, as ``<column>_a`` and ``<column>_b``.

    ``hot`` lists the sides that may be skewed, where one id can appear in any number of pairs.
    """
    result = pairs
    for side, other_side in ("ab", "ba"):
        values = lookup.select(
            col("id").alias(side), col(column).alias(f"{column}_{side}")
        )
        if side in hot:
            result = salted_join(
                result, values, side, other_side, counts=pairs.groupBy(side).count()
            )
        else:
            result = result.join(values, side)
    return result


def link_buckets(
    index: DataFrame,
    threshold: float,
    verify: Verifier,
    components: DataFrame | None = None,
    compared: Sequence[DataFrame] = (),
    connect: Callable[[DataFrame], DataFrame] = connected_components,
) -> DataFrame:
    """Extend the existing ``components`` ``(node, root)`` with all similar pairs within each bucket.

    Members outside their bucket's largest component are outliers (counted in the ``strays`` column),
    and every unresolved pair includes one. Members are compared with the outliers in rounds of
    increasing size, and components are merged between rounds. A large cluster of near-duplicates is
    thus connected in the first round, and only sets that match nothing in their bucket are compared
    with every member.

    No pair is verified twice, and pairs ``a < b`` already in ``compared`` are skipped.
    """
    if components is None:
        components = index.select(
            col("id").alias("node"), col("id").alias("root")
        ).limit(0)
    members = _get_unresolved_members(
        relabel_with_roots(index.withColumn("root", col("id")), components, "root")
    )
    num_members, last_round = members.agg(
        count("*"), coalesce(F.max("turn"), lit(-1))
    ).first()
    for round_index in range(last_round + 1):
        pairs = _generate_round_pairs(members, round_index, threshold)
        if compared:
            pairs = pairs.join(
                union_all(compared).select("a", "b"), ["a", "b"], "left_anti"
            )
        pairs = checkpoint_and_coalesce(pairs)
        if not (num_pairs := pairs.count()):
            continue
        log.info(
            "turn %d of %d compares %d pairs",
            round_index + 1,
            last_round + 1,
            num_pairs,
        )
        edges = checkpoint_and_coalesce(
            verify(pairs).select("roots.*").distinct(), num_pairs
        )
        compared = [*compared, pairs]
        if edges.count():
            new_components = connect(edges)
            components = merge_components(components, new_components)
            if round_index < last_round:
                members = checkpoint_and_coalesce(
                    relabel_with_roots(members, new_components, "root", "anchor"),
                    num_members,
                )
    return components


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, each with its round in ``turn``."""
    members = checkpoint_and_coalesce(members)
    num_members = members.count()
    buckets = checkpoint_and_coalesce(
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "root"))["root"].alias("anchor"),
            F.sum("count").alias("count"),
            (F.sum("count") - F.max("count")).alias("strays"),
        )
        .where(col("strays") > 0),
        num_members,
    )
    # Hash only the id, so that all buckets of a cluster generate the same candidate pairs.
    uniform_hash = shiftrightunsigned(xxhash64("id"), 11) / 2.0**53
    round_index = floor(
        F.log(
            float(_ROUND_GROWTH_FACTOR),
            greatest(uniform_hash * col("strays"), lit(1.0)),
        )
    )
    unresolved = salted_join(members, buckets, "bucket", "id", counts=buckets)
    return checkpoint_and_coalesce(
        unresolved.withColumn("turn", round_index), num_members
    )


def _generate_round_pairs(
    members: DataFrame, round_index: int, threshold: float
) -> DataFrame:
    """Pair outliers with this round's members, splitting large buckets into a grid of tiles."""
    round_fraction = least(
        float(_ROUND_GROWTH_FACTOR ** (round_index + 1)) / col("strays"), lit(1.0)
    )
    grid_rows = ceil(col("strays") / ROWS_PER_SALT)
    grid_cols = ceil(col("count") * round_fraction / ROWS_PER_SALT)

    def assign_tile(num_tiles: Column) -> Column:
        return pmod(F.hash("id"), num_tiles)

    def explode_tiles(num_tiles: Column) -> Column:
        return explode(sequence(lit(0), num_tiles - 1))

    is_outlier = col("root") != col("anchor")
    member = struct("id", "root", "size", "room", "turn", is_outlier.alias("stray"))
    outliers = members.where(is_outlier).select(
        "bucket",
        assign_tile(grid_rows).alias("row"),
        explode_tiles(grid_cols).alias("column"),
        member.alias("x"),
    )
    round_members = members.where(col("turn") == round_index).select(
        "bucket",
        explode_tiles(grid_rows).alias("row"),
        assign_tile(grid_cols).alias("column"),
        member.alias("y"),
    )
    min_overlap = threshold * greatest("x.size", "y.size") - TOLERANCE
    root_pair = least("x.root", "y.root").alias("a"), greatest(
        "x.root", "y.root"
    ).alias("b")
    # Pair two outliers only once, in the earlier of their rounds.
    is_new_pair = ~col("y.stray") | (
        struct("y.turn", "y.id") < struct("x.turn", "x.id")
    )
    return (
        outliers.join(round_members, ["bucket", "row", "column"])
        .where(is_new_pair)
        .where(
            (col("x.root") != col("y.root"))
            & (least("x.room", "y.room") >= min_overlap)
        )
        .select(
            least("x.id", "y.id").alias("a"),
            greatest("x.id", "y.id").alias("b"),
            struct(*root_pair).alias("roots"),
        )
        .distinct()
    )
