"""Audit how a set of document filters interact across every order in which they could be applied.

The texts are read once, to write a table of failing ids per filter. Everything else is anti and
semi joins on ids. The documents that pass a prefix of an ordering do not depend on the order within
that prefix, so five filters require evaluating 32 prefixes instead of 600. A prefix is encoded as a
bitmask of its filters, and is attached to the ids only after they are shuffled.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import permutations
from math import factorial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_count,
    col,
    collect_list,
    create_map,
    explode,
    from_json,
    inline,
    length,
    lit,
    map_from_entries,
    regexp_count,
    sha2,
    shiftleft,
    size,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from pricewarden.functions.numeric import null_to_zero
from pricewarden.llm.columns import null_to_empty
from pricewarden.llm.hot_keys import salted_join
from pricewarden.llm.tables import checkpoint_and_coalesce, write_table
from pricewarden.operators.keyed import union_all
from pricewarden.sources.tables import Folder

# The report has one row per step of each ordering: 35,280 rows per part at this limit.
MAX_FILTERS = 7

# The hash distinguishes rows that have the same id (or a null id) but different text.
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]


class Filter(NamedTuple):
    """A per-document ``measure`` expression and a function that selects the failing rows from it.

    ``failing`` receives one row per document, with the ``doc_id`` and ``measure`` columns.
    """

    measure: Column
    failing: Callable[[DataFrame], DataFrame]

    @classmethod
    def where(cls, condition: Column) -> "Filter":
        """Create a filter that fails documents where ``condition`` is true; null passes."""
        return cls(condition, lambda df: df.where("measure"))

    @classmethod
    def later_copies(cls, text: Column) -> "Filter":
        """Create a filter that fails exact duplicates of a document with a smaller id."""

        def find_duplicates(df: DataFrame) -> DataFrame:
            first_id = F.min("doc_id").alias("first")
            count = F.count("*").alias("count")
            duplicate_groups_df = checkpoint_and_coalesce(
                df.groupBy("measure").agg(first_id, count).where("count > 1")
            )
            duplicates_df = salted_join(
                df, duplicate_groups_df, "measure", "doc_id", counts=duplicate_groups_df
            )
            return duplicates_df.where(col("doc_id") > col("first"))

        return cls(unhex(sha2(text, 256)), find_duplicates)


class FailingIds(NamedTuple):
    """The ids of all ``documents`` with their ``part``, and the ids ``failing`` each ``filter``."""

    names: Sequence[str]
    documents: DataFrame
    failing: DataFrame


def standard_filters() -> dict[str, Filter]:
    """Return five common filters. Words are split on ASCII whitespace and are case-sensitive.

    A: under 50 words. B: under 65% distinct words. C: over 5% of the characters in A to Z.
    D: contains any of ``#$%&*|``. E: an exact duplicate of a document with a smaller id.
    """
    text = null_to_empty()
    words = array_remove(split(text, r"[\x20\x09-\x0D]+"), "")
    num_words, num_distinct = (
        size(items).cast("long") for items in (words, array_distinct(words))
    )
    num_uppercase = regexp_count(text, lit("[A-Z]")).cast("long")
    return {
        "A": Filter.where(num_words < 50),
        "B": Filter.where(100 * num_distinct < 65 * num_words),
        "C": Filter.where(100 * num_uppercase > 5 * length(text).cast("long")),
        "D": Filter.where(text.rlike("[#$%&*|]")),
        "E": Filter.later_copies(text),
    }


def write_failing_ids(
    docs_df: DataFrame,
    filters: Mapping[str, Filter],
    output_dir: Folder,
    part: str = "source",
) -> FailingIds:
    """Write all document ids to a new directory, and those failing X to ``failing/filter=X``.

    Every filter is evaluated on all documents, unmodified. Null text and a null ``part`` are
    treated as empty. Each row counts as a document, even if it is repeated or has a null id; such
    rows are not flagged as duplicates of each other. Columns that no filter references are ignored.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes from 1 to {MAX_FILTERS} filters")
    measures = (
        doc_filter.measure.alias(f"measure_{n}")
        for n, doc_filter in enumerate(filters.values())
    )
    part_col = null_to_empty(col(part).cast("string")).alias("part")
    measures_df = docs_df.select(
        "doc_id", xxhash64(null_to_empty()).alias("text_hash"), part_col, *measures
    )
    measures_df = write_table(measures_df, f"{output_dir}/documents")

    def get_failing_rows(index: int, name: str) -> DataFrame:
        df = measures_df.select(
            *_ROW_KEY_COLUMNS, col(f"measure_{index}").alias("measure")
        )
        return (
            filters[name]
            .failing(df)
            .select(*_ROW_KEY_COLUMNS, lit(name).alias("filter"))
        )

    failing_df = union_all(
        get_failing_rows(*indexed_name) for indexed_name in enumerate(filters)
    ).distinct()
    failing_df = write_table(failing_df, f"{output_dir}/failing", ["filter"])
    return FailingIds(
        list(filters), measures_df.select(*_ROW_KEY_COLUMNS, "part"), failing_df
    )


def get_passing_ids(ids: FailingIds, filter_names: Sequence[str]) -> DataFrame:
    """Return the ``doc_id`` and ``part`` of the documents that pass all of the named filters."""
    failing_df = ids.failing.where(col("filter").isin(*filter_names))
    return ids.documents.join(*_prepare_failing_join(failing_df), "left_anti").select(
        "doc_id", "part"
    )


def audit_filters(
    ids: FailingIds, tracked_sets: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Count documents per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``kept`` counts the documents remaining after the step and ``removed`` those it drops.
    ``redundant`` counts those that fail its ``filter`` but were dropped earlier, and
    ``unique_fails`` those that fail only that filter. ``shapley`` is the number that filter
    removes, summed over all orderings. Each ``doc_id`` table in ``tracked_sets`` adds a column of
    the same name, counting its documents removed at the step. Empty input gives empty output.
    """
    tracked_sets, all_prefixes = tracked_sets or {}, range(1 << len(ids.names))
    filter_bits = create_map(
        *(lit(x) for n, name in enumerate(ids.names) for x in (name, 1 << n))
    )
    failing_df = ids.failing.withColumn("bit", filter_bits[col("filter")])
    docs_df = ids.documents.repartition(_row_key())

    def fails_any_in(mask_col: str) -> tuple[DataFrame, Column]:
        right_df, same_document = _prepare_failing_join(failing_df, "bit")
        return right_df, same_document & (
            col(mask_col).bitwiseAND(col("failed.bit")) != 0
        )

    def explode_values(df: DataFrame, name: str, values: Sequence[int]) -> DataFrame:
        return df.withColumn(name, explode(lit(list(values))))

    failures_df = explode_values(
        docs_df, "bit", [1 << n for n in range(len(ids.names))]
    )
    failures_df = failures_df.join(*fails_any_in("bit"), "left_semi")
    candidates_df = explode_values(failures_df, "prefix", all_prefixes).where(
        "prefix & bit = 0"
    )
    removed_df = candidates_df.join(*fails_any_in("prefix"), "left_anti")
    doc_prefixes_df = explode_values(docs_df, "prefix", all_prefixes).withColumn(
        "bit", lit(0)
    )
    relations = {
        "kept": doc_prefixes_df.join(*fails_any_in("prefix"), "left_anti"),
        "removed": removed_df,
        "redundant": candidates_df.join(*fails_any_in("prefix"), "left_semi"),
        **{
            name: removed_df.join(tracked_df.select("doc_id"), "doc_id", "left_semi")
            for name, tracked_df in tracked_sets.items()
        },
    }
    counts_df = union_all(
        df.groupBy("part", "prefix", "bit").count().withColumn("relation", lit(name))
        for name, df in relations.items()
    )
    return _expand_filter_orders(counts_df, ids.names, list(tracked_sets))


def _row_key() -> Column:
    """Return the row key as a struct, which makes equality on the id null-safe."""
    return struct(*_ROW_KEY_COLUMNS)


def _prepare_failing_join(
    failing_df: DataFrame, *columns: str
) -> tuple[DataFrame, Column]:
    """Return the failing ids as the right side of a join, and the join condition on the row key."""
    right_df = failing_df.select(
        struct(_row_key().alias("identity"), *columns).alias("failed")
    )
    return right_df, _row_key() == col("failed.identity")


def _expand_filter_orders(
    counts_df: DataFrame, names: Sequence[str], tracked_names: Sequence[str]
) -> DataFrame:
    """Expand each part's fixed-size set of counts into one row per filter ordering and step."""
    num_filters = len(names)
    separator = "" if all(len(name) == 1 for name in names) else ","
    full_mask = (1 << num_filters) - 1
    steps = [
        {
            "filter_order": separator.join(names[n] for n in order),
            "step": position + 1,
            "filter": names[filter_index],
            "prefix": sum(1 << n for n in order[:position]),
            "bit": 1 << filter_index,
        }
        for order in permutations(range(num_filters))
        for position, filter_index in enumerate(order)
    ]
    steps_schema = "array<struct<filter_order: string, step: int, filter: string, prefix: int, bit: int>>"
    prefix, bit = col("prefix"), col("bit")

    def encode_key(prefix: Column, bit: Column) -> Column:
        return shiftleft(bit, num_filters) + prefix

    def collect_count_map(relation: str) -> Column:
        entry = when(
            col("relation") == relation, struct(encode_key(prefix, bit), "count")
        )
        return map_from_entries(collect_list(entry)).alias(relation)

    def get_count(relation: str, prefix: Column = prefix, bit: Column = bit) -> Column:
        return null_to_zero(col("counts")[relation][encode_key(prefix, bit)])

    # Number of orderings that start with a given prefix and next filter, indexed by prefix length.
    shapley_weights = lit(
        [factorial(n) * factorial(num_filters - 1 - n) for n in range(num_filters)]
    )
    contribution = when(
        col("relation") == "removed", col("count") * shapley_weights[bit_count(prefix)]
    )
    shapley_values = array(
        *(
            null_to_zero(F.sum(when(bit == 1 << n, contribution)))
            for n in range(num_filters)
        )
    )
    count_maps = struct(
        *map(collect_count_map, ["kept", "removed", "redundant", *tracked_names])
    )
    parts_df = counts_df.groupBy("part").agg(
        count_maps.alias("counts"), shapley_values.alias("credits")
    )
    return parts_df.select(
        "*", inline(from_json(lit(json.dumps(steps)), steps_schema))
    ).select(
        "part",
        "filter_order",
        "step",
        get_count("kept", prefix + bit, lit(0)).alias("kept"),
        get_count("removed").alias("removed"),
        get_count("redundant").alias("redundant"),
        get_count("removed", full_mask - bit).alias("unique_fails"),
        *(get_count(name).alias(name) for name in tracked_names),
        col("credits")[bit_count(bit - 1)].alias("shapley"),
        "filter",
    )
