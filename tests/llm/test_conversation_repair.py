"""Tests for conversation repair. All conversations are synthetic."""

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest

from pricewarden.llm.conversation_repair import (
    EditCosts,
    repair_conversations,
    build_repair_report,
)
from pricewarden.llm.kernels.repairs import CLOSING, ConversationRepairer
from pricewarden.sources.scratch import materialize
from pricewarden.sources.tables import create_literal_df
from tests.support import index_by_key, group_by_key, collect_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "", None]
TEXTS = ["Yes.", "Why? \n", "and then", "So be it!", "", " \t", None, "\xa0", "漢字。"]


def enumerate_edit_scripts(turns: tuple[tuple[str, str], ...], costs: EditCosts):
    """Yield (cost, audit) for every edit script that makes the (role code, status) turns valid."""

    def extend(pos: int, roles: str, cost: int, audit: str):
        if not VALID_PREFIX_PATTERN.fullmatch(roles):
            return
        if not audit.endswith("III"):
            for role in "ua":
                yield from extend(pos, roles + role, cost + costs.insert, audit + "I")
        if pos == len(turns):
            if VALID_ROLE_PATTERN.fullmatch(roles):
                yield cost, audit
            return
        role_code, status = turns[pos]
        yield from extend(pos + 1, roles, cost + costs.delete, audit + "D")
        if status != "-":
            cost += costs.truncated * (status == "~")
            yield from extend(pos + 1, roles + role_code, cost, audit + "K")
            for role in "ua":
                yield from extend(
                    pos + 1, roles + role, cost + costs.rerole, audit + "R"
                )

    return extend(0, "", 0, "")


def reference_report(rows: list[dict]) -> dict:
    """Compute one conversation's expected report by memoized recursion over (cost, audit, lines)."""
    turns = [
        (r["turn"] is not None, r["turn"], r["role"] or "", r["text"] or "")
        for r in rows
    ]
    turn_ids, turns = {turn for has_turn, turn, *_ in turns if has_turn}, [
        row[2:] for row in sorted(turns)
    ]

    def detect_defect(pos: int) -> str | None:
        if not (stripped := turns[pos][1].strip(" \t\n\x0b\x0c\r")):
            return "blank"
        return (
            "duplicate"
            if turns[pos] in turns[:pos]
            else None if stripped[-1] in ".!?" else "truncated"
        )

    @cache
    def best_repair(pos: int, prev_role: str, n_inserted: int) -> tuple:
        next_role = "assistant" if prev_role == "u" else "user"
        candidates = []
        if n_inserted < 3:
            candidates.append(
                (
                    3,
                    "I",
                    (f"{next_role}:",),
                    best_repair(pos, next_role[0], n_inserted + 1),
                )
            )
        if pos == len(turns):
            candidates.append(
                (0 if prev_role in ("", "a") else 10**9, "", (), (0, "", ()))
            )
        else:
            (role, text), penalty = turns[pos], 3 * (defects[pos] == "truncated")
            candidates.append((4, "D", (), best_repair(pos + 1, prev_role, 0)))
            if defects[pos] in (None, "truncated"):
                candidates.append(
                    (
                        penalty + 3,
                        "R",
                        (f"{next_role}:{text}",),
                        best_repair(pos + 1, next_role[0], 0),
                    )
                )
                if role[:1] == next_role[0] or (role[:1], prev_role) == ("s", ""):
                    candidates.append(
                        (
                            penalty,
                            "K",
                            (f"{role}:{text}",),
                            best_repair(pos + 1, role[0], 0),
                        )
                    )
        return min(
            tuple(a + b for a, b in zip(edit, rest, strict=True))
            for *edit, rest in candidates
        )

    defects = [detect_defect(pos) for pos in range(len(turns))]
    cost, audit, lines = best_repair(0, "", 0)
    return {
        "conv_id": rows[0]["conv_id"],
        "gaps": max(turn_ids) - min(turn_ids) + 1 - len(turn_ids) if turn_ids else 0,
        **{name: defects.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def make_random_turns(seed: int, lengths: list[int]) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conv_id, length in enumerate(lengths):
        for _ in range(length):
            turn = None if rng.random() < 0.05 else rng.randrange(-2, 2 * length)
            text = rng.choice(
                TEXTS + [f"Point {rng.random()}{end}" for end in ".........,"]
            )
            rows.append((conv_id or None, turn, rng.choice(ROLES), text))
    return rows + rows[::9]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 1), EditCosts(5, 0, 2, 0)]
)
def test_repair_minimizes_cost_and_breaks_ties_lexicographically(costs):
    turn_types = [*product("suax", "+~"), ("u", "-")]
    repairer = ConversationRepairer(costs)
    rng = random.Random(1)
    longer_cases = [
        tuple(rng.choices(turn_types, k=length)) for length in [3] * 25 + [4] * 5
    ]
    for turns in [
        (),
        *product(turn_types),
        *product(turn_types, turn_types),
        *longer_cases,
    ]:
        repair = repairer.repair("".join(map("".join, turns)) + CLOSING)
        assert (repair.cost, repair.audit) == min(
            enumerate_edit_scripts(turns, costs)
        ), turns


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello to you."),
        (1, 5, "user", "And now"),
        (1, 6, "assistant", " "),
    ]
    (part,) = collect_rows(repair_conversations(create_literal_df(spark, rows, SCHEMA)))
    assert [tuple(message.values()) for message in part.pop("messages")] == [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (2, "assistant", "Hello to you."),
    ]
    counts = {
        "gaps": 2,
        "blank": 1,
        "duplicate": 1,
        "truncated": 1,
        "illegal": 3,
        "cost": 15,
    }
    assert part == {"conv_id": 1, "part": 0, "whole": True, "audit": "KKDRDD"} | counts


@pytest.mark.parametrize("part_turns", [256, 4])
def test_repair_matches_reference_regardless_of_part_size(spark, part_turns):
    lengths = [30, 1, 2, 4, 8, 16, 17, 70, *range(1, 13), *[3, 5, 6] * 20]
    turns_df = create_literal_df(
        spark, make_random_turns(part_turns, lengths), SCHEMA
    ).repartition(3)
    parts_df = repair_conversations(turns_df, part_turns=part_turns)
    expected = {
        key: reference_report(rows)
        for key, rows in group_by_key(turns_df, "conv_id").items()
    }
    assert index_by_key(build_repair_report(parts_df), "conv_id") == expected


def test_skewed_conversation_is_split_into_parts_and_repaired(spark):
    turns_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 6) AS conv_id",
        "id AS turn",
        "IF(pmod(hash(id), 5) < 3, 'user', 'assistant') AS role",
        "IF(id % 7 = 0, 'Again.', concat('Line ', id, '.')) AS text",
    )
    parts = collect_rows(
        repair_conversations(turns_df).where("conv_id = -1").orderBy("part")
    )
    assert [part["part"] for part in parts] == list(range(40))
    assert VALID_ROLE_PATTERN.fullmatch(
        "".join(m["role"][0] for part in parts for m in part["messages"])
    )
    assert sum(part["duplicate"] for part in parts) == len(range(0, 30_000, 21)) - 2


def test_short_conversations_are_shuffled_once(spark):
    turns_df = materialize(
        create_literal_df(spark, make_random_turns(0, [3, 4]), SCHEMA)
    )
    plan = (
        build_repair_report(repair_conversations(turns_df))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("Exchange") == 1


def test_handles_long_texts_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, 0, "user", "Why " * 500_000 + "?" + " " * 500_000),
        (1, 1, "assistant", "So."),
    ]
    turns_df = create_literal_df(spark, rows, SCHEMA)
    conflicting_columns = (
        "conversation part message position audit cost whole turns".split()
    )
    turns_df = turns_df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in conflicting_columns)
    )
    (part,) = collect_rows(repair_conversations(turns_df))
    assert (part["audit"], part["cost"], part["messages"][0]["text"]) == (
        "KK",
        0,
        rows[0][3],
    )
    assert (
        collect_rows(build_repair_report(repair_conversations(turns_df.limit(0)))) == []
    )


def test_rejects_zero_insert_cost(spark):
    with pytest.raises(ValueError):
        repair_conversations(create_literal_df(spark, [], SCHEMA), EditCosts(insert=0))
