"""Reconstruct chat conversations from email and forum messages by matching quoted text.

Messages are rows of ``(conv_id, turn, role, text)``. ``conv_id`` is the scope within which quotes
are matched, such as a thread or a whole mailing list, and ``turn`` is the send order. Reply links
are not part of the input: they are inferred from lines that begin with ``>``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    desc,
    first,
    floor,
    format_string,
    inline,
    lag,
    lit,
    md5,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from pricewarden.functions.numeric import null_to_zero
from pricewarden.llm.columns import null_to_empty, document_udf
from pricewarden.llm.components import find_roots
from pricewarden.llm.kernels.quotes import parse_message
from pricewarden.llm.tables import checkpoint_and_coalesce, write_scratch_table
from pricewarden.operators.groups import Groups
from pricewarden.operators.keyed import union_all
from pricewarden.operators.ordering import MAXIMUM
from pricewarden.operators.sizing import broadcast_if_small, materialize_lookup_or_none

TURNS_PER_PART = 256
# The ChatML template for one turn, and the special tokens that are escaped to prevent injection.
_CHATML_TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
_CHATML_TOKEN_PATTERN = r"<\|(im_start|im_end)\|>"


def link_messages(messages: DataFrame) -> DataFrame:
    """Strip the quotes from each message and add its position in the reply tree.

    The output has ``conv_id, turn, role, text``, plus ``message_id, parent_id, parent_turn, root_id,
    depth``, the ``position`` within the tree, and the number of ``unmatched_quotes``.

    A quote is matched to the latest earlier message in the same ``conv_id`` whose entire unquoted
    text equals it, preferring one that also quotes the next nesting level. Otherwise its sentences
    are matched individually in the same way, and the message with the most quoted text is chosen,
    with ties going to the later one. The parent is the match at the shallowest quote level. A
    message with no matched quotes may still get a parent from the nested quotes of a reply to it.
    Fenced code and interpreter prompts are not treated as quotes, and text without words is matched
    on its symbols.

    Null text is treated as empty, and a null ``conv_id`` forms its own group. A message with a null
    turn is never linked. Duplicate rows count once. Other columns are ignored, and empty input
    gives empty output.
    """
    return _attach_reply_links(messages).rows().drop("place")


def build_conversations(
    messages: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Aggregate each reply tree from ``link_messages`` into a conversation, parents before replies.

    Return ``conv_id, root_id, part``, the arrays ``turns`` and ``parent_turns``, the maximum
    ``depth``, the number of dropped ``unmatched_quotes``, and the ``chat`` in ChatML. Trees are split
    into parts of at most ``part_turns`` messages. A null role is rendered as "unknown".

    Reply links are resolved on ids only. Texts are shuffled once, or twice for a skewed ``conv_id``.
    """
    role = regexp_replace(coalesce("role", lit("unknown")), r"\s+", " ")
    chatml_turn = format_string(
        _CHATML_TURN_TEMPLATE,
        _escape_chatml_tokens(role),
        _escape_chatml_tokens(col("text")),
    ).alias("said")
    sorted_turns = sort_array(
        collect_list(struct("position", "turn", "parent_turn", chatml_turn))
    )

    def aggregate_turns(linked_messages: DataFrame) -> DataFrame:
        part = floor(col("position") / part_turns).alias("part")
        return linked_messages.groupBy("place", "conv_id", "root_id", part).agg(
            sorted_turns["turn"].alias("turns"),
            sorted_turns["parent_turn"].alias("parent_turns"),
            F.max("depth").alias("depth"),
            F.sum("unmatched_quotes").alias("unmatched_quotes"),
            array_join(sorted_turns["said"], "").alias("chat"),
        )

    return _attach_reply_links(messages).map(aggregate_turns).rows().drop("place")


def _escape_chatml_tokens(text: Column) -> Column:
    return regexp_replace(text, _CHATML_TOKEN_PATTERN, "< |$1| >")


def _attach_reply_links(messages: DataFrame) -> Groups:
    """Join texts to their reply links in a shuffle on ``place``, reused to aggregate conversations."""
    parsed = _parse_messages(messages)
    join_keys = ["place", "message_id"]
    links = _build_reply_links(parsed)
    message_struct = struct(
        "conv_id", "turn", "role", col("own_text").alias("text")
    ).alias("said")
    link_struct = struct(*links.drop(*join_keys, "turn").columns).alias("link")
    unioned = union_all(
        [
            parsed.select(*join_keys, message_struct),
            links.select(*join_keys, link_struct),
        ]
    )

    def merge_rows(df: DataFrame) -> DataFrame:
        aggregates = (
            first(name, ignorenulls=True).alias(name) for name in ("said", "link")
        )
        return (
            df.groupBy(join_keys)
            .agg(*aggregates)
            .select("said.*", *join_keys, "link.*")
        )

    return Groups.split(unioned, "place", sized_by=parsed).spread().map(merge_rows)


def _parse_messages(messages: DataFrame) -> DataFrame:
    passages_type = "array<struct<level: int, digest: binary, weight: int>>"
    return_schema = (
        f"own_text string, quotes int, wholes {passages_type}, passages {passages_type}"
    )
    input_df = messages.select("conv_id", "turn", "role", null_to_empty().alias("text"))
    parsed = input_df.select(
        *input_df.drop("text").columns,
        xxhash64("conv_id").alias("place"),
        md5(to_json(struct("*"))).alias("message_id"),
        document_udf(lambda: parse_message, return_schema)("text").alias("parsed"),
    )
    return write_scratch_table(
        parsed.select("*", "parsed.*").drop("parsed"), "messages"
    )


def _build_reply_links(parsed: DataFrame) -> DataFrame:
    """Return the parent, root and position of each distinct message, without its text."""
    quote_matches = checkpoint_and_coalesce(
        _find_quoted_messages(parsed.where(col("turn").isNotNull()))
    )
    parents = checkpoint_and_coalesce(_resolve_parents(quote_matches))
    roots = find_roots(parents.select(col("message_id").alias("node"), "parent"))
    links = checkpoint_and_coalesce(
        parsed.select("place", "message_id", "turn", "quotes")
        .dropDuplicates(["message_id"])
        .join(parents, "message_id", "left")
        .join(roots.withColumnRenamed("node", "message_id"), "message_id", "left")
        .join(quote_matches.groupBy("message_id").count(), "message_id", "left")
        .select(
            "place",
            "message_id",
            "turn",
            col("parent").alias("parent_id"),
            "parent_turn",
            coalesce("root", "message_id").alias("root_id"),
            null_to_zero("depth").alias("depth"),
            (col("quotes") - null_to_zero("count")).alias("unmatched_quotes"),
        )
    )
    return (
        Groups.split(links, "root_id")
        .with_position(["turn", "message_id"], "position")
        .rows()
    )


def _find_quoted_messages(messages: DataFrame) -> DataFrame:
    """Return the ``origin`` (turn and id of the quoted message) for each message and quote level.

    Email clients quote whole messages, which takes few rows to match. Sentences are shuffled only
    for the ``conv_id`` groups in which a quote was trimmed or has no known original.
    """
    passage_origins = _with_passage_origin(_explode_passages(messages, "wholes"))
    quotes = checkpoint_and_coalesce(
        passage_origins.groupBy("place", "message_id", "level").agg(
            _top_weighted_origin()
        )
    )
    full_matches = quotes.where(col("origin").isNotNull()).drop("place")
    unmatched_quotes = quotes.where(col("origin").isNull())
    fallback_keys = materialize_lookup_or_none(
        unmatched_quotes.select("place").distinct()
    )
    if fallback_keys is None:
        return full_matches
    return full_matches.unionByName(
        _match_by_sentences(
            unmatched_quotes, messages.join(fallback_keys, "place", "left_semi")
        )
    )


def _match_by_sentences(unmatched_quotes: DataFrame, messages: DataFrame) -> DataFrame:
    """Match each quote, sentence by sentence, to the message that accounts for most of its text."""
    levels = unmatched_quotes.groupBy("message_id").agg(
        collect_set("level").alias("levels")
    )
    quoting_messages = messages.join(
        broadcast_if_small(levels), "message_id"
    ).dropDuplicates(["message_id"])
    quoted_passages = F.filter(
        "passages", lambda passage: array_contains("levels", passage.level)
    )
    original_passages = _explode_passages(messages, "passages").where(col("level") == 0)
    return (
        _with_passage_origin(
            _explode_passages(quoting_messages, quoted_passages).union(
                original_passages
            )
        )
        .where(col("origin").isNotNull())
        .groupBy("message_id", "level", "origin")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("message_id", "level")
        .agg(_top_weighted_origin())
    )


def _top_weighted_origin() -> Column:
    weighted_origin = when(col("origin").isNotNull(), struct("weight", "origin"))
    return F.max(weighted_origin)["origin"].alias("origin")


def _explode_passages(messages: DataFrame, passages_col: Column | str) -> DataFrame:
    """Return one row per passage, with a match key scoped to its ``conv_id``."""
    passage_key = unhex(
        md5(concat_ws(":", F.hex("digest"), col("conv_id").cast("string")))
    )
    exploded = messages.select(
        "conv_id", "place", "turn", "message_id", inline(passages_col)
    )
    return exploded.withColumn("passage", passage_key).drop("conv_id", "digest")


def _with_passage_origin(passages: DataFrame) -> DataFrame:
    """Add each quoted passage's ``origin``: the latest earlier message containing it unquoted, if any."""
    is_original = col("level") == 0
    order_by = ["turn", desc("level")]
    source_message = when(is_original, struct("turn", "message_id"))

    def resolve_origins(passage_groups: Groups) -> DataFrame:
        return (
            passage_groups.with_running(order_by, "origin", source_message, MAXIMUM)
            .rows()
            .where(~is_original)
        )

    # A hot passage key can only occur under a hot ``place`` key, which is much cheaper to count.
    conv_groups = Groups.split(passages, "place")
    return conv_groups.map(
        lambda df: resolve_origins(Groups("passage", df)),
        lambda df: resolve_origins(Groups.split(df, "passage")),
    ).rows()


def _resolve_parents(quote_matches: DataFrame) -> DataFrame:
    """Choose each message's parent, preferring its own quotes over the nested quotes in its replies."""
    level_window = Window.partitionBy("message_id").orderBy("level")
    outer_origin = col("outer")
    parent_candidates = (
        quote_matches.withColumn("outer", lag("origin").over(level_window))
        .where(outer_origin.isNull() | (col("origin.turn") < outer_origin.turn))
        .select(
            coalesce(outer_origin.message_id, "message_id").alias("message_id"),
            struct(outer_origin.isNull().alias("first_hand"), "origin").alias("claim"),
        )
    )
    return (
        parent_candidates.groupBy("message_id")
        .agg(F.max("claim")["origin"].alias("origin"))
        .select(
            "message_id",
            col("origin.message_id").alias("parent"),
            col("origin.turn").alias("parent_turn"),
        )
    )
