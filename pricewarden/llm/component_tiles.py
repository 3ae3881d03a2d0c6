"""Tiled similarity matching between components, without materializing all pairs of their texts."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pricewarden.llm.kernels.edit_links import find_matching_groups
from pricewarden.llm.tables import checkpoint_and_coalesce
from pricewarden.operators.keyed import join_aggregates
from pricewarden.operators.sizing import BROADCAST_ROWS, spread

# Approximate bytes of packed words on each side of a tile; a single long text may exceed it.
TILE_BYTES = 1 << 18


def touching_components(
    pairs: DataFrame, members: DataFrame, threshold: float, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Filter root pairs ``a < b`` to those whose components have at least one similar text pair.

    ``members`` holds the texts as ``(root, id, words)``. The larger component of a pair is its
    ``host``. The texts of a host and of all its candidate components are partitioned into a grid
    of tiles, so a text is shuffled once per tile rather than once per candidate, and no task
    receives an entire large component.
    """
    output_schema = pairs.select("a", "b").schema
    num_pairs = pairs.count()
    is_host = col("root") == col("host")

    def explode_tile_indices(axis: str, is_partitioned: Column) -> Column:
        hash_bucket = array(pmod(xxhash64("id"), axis))
        return explode(
            when(is_partitioned, hash_bucket).otherwise(sequence(lit(0), col(axis) - 1))
        )

    def match_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        host = key[0].as_py()
        texts = [*zip(tile["root"].to_pylist(), tile["words"].to_pylist())]
        host_texts = [words for root, words in texts if root == host]
        matched_roots = find_matching_groups(
            host_texts, (text for text in texts if text[0] != host), threshold
        )
        endpoints = (
            [pick(host, root) for root in matched_roots] for pick in (min, max)
        )
        return pa.table(
            [pa.array(roots, key[0].type) for roots in endpoints], ["a", "b"]
        )

    tiled_df = (
        members.join(_assign_grids(pairs, num_pairs, members, tile_bytes), "root")
        .withColumn("row", explode_tile_indices("rows", is_host))
        .withColumn("column", explode_tile_indices("columns", ~is_host))
    )
    tile_keys = ["host", "row", "column"]
    matches_df = (
        spread(tiled_df, tile_keys, num_pairs + members.count())
        .groupBy(*tile_keys)
        .applyInArrow(match_tile, output_schema)
    )
    return pairs.join(matches_df, ["a", "b"], "left_semi")


def _assign_grids(
    pairs: DataFrame, num_pairs: int, members: DataFrame, tile_bytes: int
) -> DataFrame:
    """Return ``(host, root, rows, columns)``: each grid's components, with the grid dimensions."""
    sized_root = struct("bytes", "root")
    component_sizes_df = members.groupBy("root").agg(
        F.sum(length("words")).alias("bytes")
    )
    sized_pairs_df = checkpoint_and_coalesce(
        join_aggregates(
            pairs.withColumn("root", explode(array("a", "b"))),
            component_sizes_df,
            ["root"],
        )
        .groupBy("a", "b")
        .agg(F.max(sized_root).alias("larger"), F.min(sized_root).alias("smaller"))
        .withColumn("host", col("larger.root")),
        num_pairs,
    )
    grids_df = sized_pairs_df.groupBy("host").agg(
        ceil(F.max("larger.bytes") / tile_bytes).alias("rows"),
        ceil(F.sum("smaller.bytes") / tile_bytes).alias("columns"),
    )
    candidates_df = join_aggregates(
        sized_pairs_df.select("host", "smaller.root"), grids_df, ["host"]
    )
    assignments_df = candidates_df.unionByName(grids_df.withColumn("root", col("host")))
    return (
        broadcast(assignments_df) if 2 * num_pairs <= BROADCAST_ROWS else assignments_df
    )
