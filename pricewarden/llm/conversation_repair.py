"""Repair conversations into an optional system prompt followed by user and assistant turn pairs.

A turn is *blank* if it contains only ASCII whitespace, otherwise a *duplicate* if its role and text
occur earlier in the conversation, otherwise *truncated* if it does not end in '.', '!' or '?'.
Blank and duplicate turns are deleted. The rest are kept, relabelled with the expected role or
deleted, and empty turns are inserted, so as to minimize the total edit cost. The ``audit`` column
records each edit by its initial.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    first,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    right,
    rpad,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema

from pricewarden.functions.numeric import null_to_false, bind_once, null_to_zero
from pricewarden.llm.columns import null_to_empty, document_udf
from pricewarden.llm.kernels import repairs
from pricewarden.llm.kernels.repairs import (
    END,
    START,
    EditCosts,
    Transition,
    ConversationRepairer,
    collapse_steps,
    decode_best_path,
)
from pricewarden.llm.tables import checkpoint_and_coalesce, write_scratch_table
from pricewarden.operators.groups import Groups

DEFAULT_COSTS = EditCosts()
TURNS_PER_PART = 256
DEFECT_TYPES = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = ".!?"
_VALID_ROLE_PAIRS = "su", "ua", "au"
_CONVERSATION_KEY = "conversation"
_PART_KEYS = [_CONVERSATION_KEY, "part"]
_DEFAULT_BOUNDARY_STATES = {"entry": START, "exit": END}
_TRANSITIONS_SCHEMA = (
    "array<struct<entry: int, exit: int, cost: bigint, digits: string>>"
)


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = DEFAULT_COSTS,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair ``(conv_id, turn, role, text)`` rows and return one row per conversation ``part``.

    Each output row has the repaired ``messages`` (turn, role, text), the ``audit`` and the
    ``COUNT_COLUMNS``: missing turn numbers, defects, illegal role transitions and edit cost. A
    conversation of up to ``part_turns`` rows is a single ``whole`` part and is shuffled once. A
    longer one is split across tasks, with exactly the same result as if it were not split.

    Null roles and texts are treated as empty. Rows are ordered by turn (nulls first), role and
    text, so a repeated row is a duplicate. Rows with a null ``conv_id`` form one conversation. A
    role is identified by its first letter. Texts may have any length, other columns are ignored,
    and empty input gives empty output.
    """
    if part_turns < 2 or min(costs) < 0 or not costs.insert:
        raise ValueError(
            "a part needs two turns, insertions a price, and no cost may be negative"
        )
    key = concat_ws("", concat(lit("#"), col("conv_id").cast("string")))
    message = struct(
        "turn", *(null_to_empty(name).alias(name) for name in ("role", "text"))
    )
    messages_df = turns_df.select(
        key.alias(_CONVERSATION_KEY), "conv_id", message.alias("message")
    )
    conversations = Groups.split(messages_df, _CONVERSATION_KEY, limit=part_turns)

    def repair_short(df: DataFrame) -> DataFrame:
        boundary_states = {
            name: lit(state) for name, state in _DEFAULT_BOUNDARY_STATES.items()
        }
        return _apply_repairs(
            _with_diagnostics(_collect_single_part(df)).withColumns(boundary_states),
            costs,
            whole=True,
        )

    def repair_long(df: DataFrame) -> DataFrame:
        # The ``copy`` tiebreaker lets the sort distribute identical rows across several tasks.
        series = conversations.across_tasks(["message", "copy"])
        indexed_df = series.positions(
            df.withColumn("copy", spark_partition_id()), "position"
        )
        parts_df = write_scratch_table(
            _with_diagnostics(_split_into_parts(indexed_df, part_turns)),
            "conversation-parts",
        )
        summary_udf = document_udf(
            lambda: ConversationRepairer(costs).summary, _TRANSITIONS_SCHEMA
        )
        steps_df = parts_df.select(*_PART_KEYS, summary_udf("signature").alias("moves"))
        return _apply_repairs(
            parts_df.join(_resolve_boundary_states(steps_df, part_turns), _PART_KEYS),
            costs,
            whole=False,
        )

    return conversations.map(repair_short, repair_long).rows()


def build_repair_report(parts_df: DataFrame) -> DataFrame:
    """Return the ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256`` of each conversation.

    The digest covers the ``role:text`` lines. Partial digests cannot be merged, so the parts of a
    long conversation are streamed through the hash in order; only the audit is held in memory.
    """
    lines = transform("messages", lambda m: concat(m.role, lit(":"), m.text))
    rendered_df = parts_df.withColumn("lines", array_join(lines, "\n"))
    single_part_df = rendered_df.where("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    schema = to_arrow_schema(single_part_df.schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            counts, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                sha256(),
                b"",
            )
            for part in parts:
                counts = {name: total + part[name] for name, total in counts.items()}
                audits.append(part["audit"])
                if part["lines"]:
                    digest.update(separator + part["lines"].encode())
                    separator = b"\n"
            text_fields = {
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **counts, **text_fields}], schema
            )

    multi_part_df = rendered_df.where(~col("whole")).select(
        "conv_id", "part", *COUNT_COLUMNS, "audit", "lines"
    )
    sorted_df = multi_part_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return single_part_df.union(
        sorted_df.mapInArrow(merge_parts, single_part_df.schema)
    )


def _collect_single_part(df: DataFrame) -> DataFrame:
    def first_occurrence_indices(contents: Column) -> Column:
        return transform(
            contents, lambda content: array_position(contents, content) - 1
        )

    contents = transform("turns", lambda turn: turn.dropFields("turn"))
    grouped_df = df.groupBy("conv_id").agg(
        sort_array(collect_list("message")).alias("turns")
    )
    return grouped_df.withColumns(
        {
            "part": lit(0).cast("long"),
            "first_places": bind_once(contents, first_occurrence_indices),
            "before": lit(None).cast(df.schema["message"].dataType),
            "is_last": lit(True),
        }
    )


def _split_into_parts(indexed_df: DataFrame, part_turns: int) -> DataFrame:
    """Split conversations into parts, each with the context it needs from the other parts."""
    part = floor(col("position") / part_turns).alias("part")
    offset = col("position") % part_turns
    first_occurrences_df = (
        indexed_df.groupBy(_CONVERSATION_KEY, "message.role", sha2("message.text", 256))
        .agg(F.min("position").alias("position"))
        .groupBy(_CONVERSATION_KEY, part)
        .agg(collect_list(offset).alias("first_places"))
    )
    previous_turn = col("message").withField("text", lit("")).alias("before")
    previous_turns_df = indexed_df.where(offset == part_turns - 1).select(
        _CONVERSATION_KEY, (part + 1).alias("part"), previous_turn
    )
    last_parts_df = indexed_df.groupBy(_CONVERSATION_KEY).agg(
        F.max(part).alias("part"), lit(True).alias("is_last")
    )
    return (
        indexed_df.groupBy(_CONVERSATION_KEY, part)
        .agg(
            first("conv_id").alias("conv_id"),
            sort_array(collect_list("message")).alias("turns"),
        )
        .join(first_occurrences_df, _PART_KEYS, "left")
        .join(previous_turns_df, _PART_KEYS, "left")
        .join(last_parts_df, _PART_KEYS, "left")
    )


def _with_diagnostics(parts_df: DataFrame) -> DataFrame:
    """Add each part's ``signature`` and counts of gaps, defects and illegal role transitions."""

    def classify_defect(turn: Column, index: Column) -> Column:
        last_char = right(rtrim(turn.text, lit(_WHITESPACE)), lit(1))
        return (
            when(last_char == "", BLANK)
            .when(~null_to_false(array_contains("first_places", index)), DUPLICATE)
            .when(~last_char.isin(*_SENTENCE_TERMINATORS), TRUNCATED)
        )

    def role_initial(turn: Column) -> Column:
        return rpad(turn.role, 1, " ")

    def encode_turn(turn: Column, defect: Column) -> Column:
        status = when(defect.isNull(), repairs.SOUND).when(
            defect == TRUNCATED, repairs.TRUNCATED
        )
        return concat(role_initial(turn), status.otherwise(repairs.WORTHLESS))

    def sum_over_adjacent_turns(metric: Callable[[Column, Column], Column]) -> Column:
        previous_turns = F.slice(concat(array("before"), "turns"), 1, size("turns"))
        values = zip_with(
            previous_turns,
            "turns",
            lambda a, b: null_to_zero(metric(a, b).cast("long")),
        )
        return aggregate(
            values, lit(0).cast("long"), lambda total, value: total + value
        )

    def count_defects(name: str) -> Column:
        return size(F.filter("faults", lambda defect: defect == name)).cast("long")

    end_marker = when(col("is_last"), repairs.CLOSING)
    diagnostics = {
        "gaps": sum_over_adjacent_turns(
            lambda a, b: greatest(b.turn - a.turn - 1, lit(0))
        ),
        **{name: count_defects(name) for name in DEFECT_TYPES},
        "illegal": sum_over_adjacent_turns(
            lambda a, b: ~concat(role_initial(a), role_initial(b)).isin(
                *_VALID_ROLE_PAIRS
            )
        ),
        "signature": concat_ws(
            "", zip_with("turns", "faults", encode_turn), end_marker
        ),
    }
    annotated_df = parts_df.withColumn(
        "faults", transform("turns", classify_defect)
    ).withColumns(diagnostics)
    return annotated_df.drop("first_places", "before", "is_last", "faults")


def _resolve_boundary_states(steps_df: DataFrame, fan_in: int) -> DataFrame:
    """Return each part's ``entry`` and ``exit`` state on its conversation's minimum-cost path.

    Runs of consecutive parts are recursively collapsed into single steps until each conversation
    is one run. The boundary states of a run then determine the path through its parts.
    """

    def parse_steps(run: list[list[dict]]) -> list[list[Transition]]:
        return [[Transition(**transition) for transition in step] for step in run]

    def decode_run(run: dict) -> list[Transition]:
        return decode_best_path(parse_steps(run["steps"]), run["entry"], run["exit"])

    sorted_steps = sort_array(collect_list(struct("part", "moves")))["moves"].alias(
        "steps"
    )
    runs_df = steps_df.groupBy(
        _CONVERSATION_KEY, floor(col("part") / fan_in).alias("run")
    ).agg(sorted_steps)
    runs_df = checkpoint_and_coalesce(runs_df.withColumnRenamed("run", "part"))
    if runs_df.where(col("part") > 0).isEmpty():
        runs_df = runs_df.withColumns(
            {name: lit(state) for name, state in _DEFAULT_BOUNDARY_STATES.items()}
        )
    else:
        collapse_udf = document_udf(
            lambda: lambda run: collapse_steps(parse_steps(run)), _TRANSITIONS_SCHEMA
        )
        collapsed_df = runs_df.select(*_PART_KEYS, collapse_udf("steps").alias("moves"))
        runs_df = runs_df.join(
            _resolve_boundary_states(collapsed_df, fan_in), _PART_KEYS
        )
    best_path = document_udf(lambda: decode_run, _TRANSITIONS_SCHEMA)(
        struct("steps", *_DEFAULT_BOUNDARY_STATES)
    )
    transitions_df = runs_df.withColumn("way", best_path).select(
        *_PART_KEYS, posexplode("way").alias("place", "move")
    )
    part = col("part") * fan_in + col("place")
    return checkpoint_and_coalesce(
        transitions_df.select(
            _CONVERSATION_KEY, part.alias("part"), "move.entry", "move.exit"
        )
    )


def _apply_repairs(parts_df: DataFrame, costs: EditCosts, whole: bool) -> DataFrame:
    """Repair each part. The UDF receives signatures, not texts, and caches them as most recur."""

    def make_repair_fn() -> Callable[[dict], repairs.Repair]:
        cached_repair = lru_cache(1 << 14)(ConversationRepairer(costs).repair)
        return lambda kwargs: cached_repair(**kwargs)

    def build_message(source_index: Column, role: Column) -> Column:
        original = get("turns", source_index)
        return struct(
            original.turn.alias("turn"),
            coalesce(role, original.role).alias("role"),
            null_to_empty(original.text).alias("text"),
        )

    return_type = (
        "struct<cost: bigint, audit: string, sources: array<int>, roles: array<string>>"
    )
    repair = document_udf(make_repair_fn, return_type)(
        struct("signature", *_DEFAULT_BOUNDARY_STATES)
    )
    return parts_df.select("*", repair.alias("repair")).select(
        "conv_id",
        "part",
        lit(whole).alias("whole"),
        zip_with("repair.sources", "repair.roles", build_message).alias("messages"),
        "repair.audit",
        *COUNT_COLUMNS[:-1],
        "repair.cost",
    )
