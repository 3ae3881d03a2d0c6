"""Forest root finding and connected components in a logarithmic number of joins.

Each join reads two dedicated shuffles and no downstream step relies on its output partitioning, so
adaptive query execution can split the skewed partition of a hot root. Each step is checkpointed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct

from pricewarden.functions.numeric import null_to_false, null_to_zero
from pricewarden.llm.tables import checkpoint_and_coalesce
from pricewarden.operators.keyed import union_all


def find_roots(parents_df: DataFrame, num_rows: int | None = None) -> DataFrame:
    """Resolve each node of a forest ``(node, parent)`` to its root by pointer jumping.

    Return ``(node, root, depth)`` for every node that has a parent. Resolved nodes drop out of
    later iterations, so a few deep trees do not add work for all the others.
    ``num_rows`` is the size hint passed to ``checkpoint_and_coalesce``.
    """
    initial_columns = {
        "root": col("parent"),
        "depth": lit(1).cast("long"),
        "open": lit(True),
    }
    paths_df = checkpoint_and_coalesce(
        parents_df.withColumns(initial_columns).select("node", *initial_columns),
        num_rows,
    )
    resolved_dfs = []
    num_rows = paths_df.count() if num_rows is None else num_rows
    while not (unresolved_df := paths_df.where("open")).isEmpty():
        ancestors_df = union_all([paths_df, *resolved_dfs]).select(
            col("node").alias("root"), struct("root", "depth", "open").alias("above")
        )
        resolved_dfs.append(paths_df.where(~col("open")))
        paths_df = checkpoint_and_coalesce(
            unresolved_df.join(ancestors_df, "root", "left").select(
                "node",
                coalesce("above.root", "root").alias("root"),
                (col("depth") + null_to_zero("above.depth")).alias("depth"),
                null_to_false("above.open").alias("open"),
            ),
            num_rows,
        )
    return union_all([paths_df, *resolved_dfs]).drop("open")


def relabel_with_roots(
    df: DataFrame, components_df: DataFrame, *columns: str
) -> DataFrame:
    """Replace the nodes in ``columns`` with their roots in ``components_df``, if present."""
    for name in columns:
        lookup_df = components_df.select(
            col("node").alias(name), col("root").alias("_root")
        )
        joined_df = df.join(lookup_df, name, "left")
        df = joined_df.withColumn(name, coalesce("_root", name)).select(df.columns)
    return df


def merge_components(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Merge component mappings; ``later_df`` may link only earlier roots and isolated nodes."""
    num_rows = earlier_df.count() + later_df.count()
    return checkpoint_and_coalesce(
        relabel_with_roots(earlier_df, later_df, "root").unionByName(later_df), num_rows
    )


def contract_edges(links: DataFrame, num_edges: int) -> tuple[DataFrame, DataFrame]:
    """Contract ``num_edges`` edges ``(a, b)`` by attaching each node to its smallest neighbour.

    Return the resulting trees as ``(node, root)``, and the remaining edges between their roots.
    """
    directed_df = links.where(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    parents_df = directed_df.groupBy("node").agg(F.min("parent").alias("parent"))
    trees_df = find_roots(parents_df, num_edges).drop("depth")
    remaining_edges_df = relabel_with_roots(
        links.select("a", "b"), trees_df, "a", "b"
    ).where(col("a") != col("b"))
    return trees_df, checkpoint_and_coalesce(remaining_edges_df, num_edges)


def connected_components(links: DataFrame) -> DataFrame:
    """Map the nodes of edges ``(a, b)`` to the smallest node in their component: ``(node, root)``.

    Roots themselves are omitted. Edges are contracted recursively until none remain.
    """
    trees_df, remaining_edges_df = contract_edges(links, links.count())
    return (
        trees_df
        if remaining_edges_df.isEmpty()
        else merge_components(trees_df, connected_components(remaining_edges_df))
    )
