"""Tests for quote parsing and reply threading. All messages are synthetic."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from pricewarden.llm.kernels.quotes import parse_message
from pricewarden.llm.quotations import build_conversations, link_messages
from pricewarden.sources.tables import create_literal_df
from tests.llm.corpus import prose
from tests.support import index_by_key, group_by_key, collect_rows

QUESTION = "Where is the spare key? I looked under the mat and found nothing."


def messages(spark, rows):
    df = create_literal_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(["message_id", "level", "parent", "depth"], lit("x"))
    )


def test_parse_message_splits_by_quote_level():
    text = "Kim wrote:\r\n> > WHERE is the\r\n>> spare key?\r\n> Try the shed.\r\n\r\n  2 > 1"
    parsed = parse_message(text)
    assert parsed["own_text"] == "  2 > 1"
    assert [level for level, _, _ in parsed["passages"]] == [2, 1, 0]
    assert parsed["passages"][0][1:] == parse_message(QUESTION)["passages"][0][1:]
    assert (
        parse_message("As Kim wrote:\nno quote")["own_text"]
        == "As Kim wrote:\nno quote"
    )


@pytest.mark.parametrize(
    "own",
    [
        ">>> 1 + 1\n2",
        "Try:\n>>> x = 1\n>>>\n>>> x",
        "```\n> npm test\n>> log\n```\nDone.",
    ],
)
def test_code_is_not_parsed_as_quote(own):
    parsed = parse_message(f"> How?\n{own}\n\n> Why?\n>> Well.\n>>> So.")
    assert (parsed["own_text"], parsed["quotes"]) == (own, 3)
    (quoted,) = parse_message("> " + own.replace("\n", "\n> "))["wholes"]
    assert quoted[1:] == parsed["wholes"][0][1:]


def test_links_replies_to_identical_and_emoji_only_turns(spark):
    texts = [
        "Coming?",
        "> Coming?\nYes.",
        "> Yes.\nWith cake?",
        "> With cake?\nYes.",
        "> Yes.\nThe latest is meant.",
        "> Yes.\n>> Coming?\nThe next level says otherwise.",
        "> With cake?\n🎂 👍",
        "> 🎂\n> 👍\n>> With cake?\nSigns are quoted too.",
    ]
    messages_df = messages(
        spark, [(1, turn, "user", text) for turn, text in enumerate(texts)]
    )
    linked_rows = collect_rows(link_messages(messages_df).orderBy("turn"))
    assert [row["parent_turn"] for row in linked_rows] == [None, 0, 1, 2, 3, 1, 2, 6]


def make_random_thread(seed: int, length: int) -> list[list[list[str]]]:
    """Generate a random thread in which each message is a list of sentences per quote level.

    Replies can branch, repeat earlier sentences and truncate their quotes.
    """
    rng, thread = random.Random(seed), []
    for _ in range(length):
        own_sentences = [
            f"Point {n}." for n in rng.sample(range(12), rng.randint(1, 3))
        ]
        quoted_levels = rng.choice([[], [["Lost."]], *thread])[: rng.randint(1, 3)]
        thread.append(
            [
                own_sentences,
                *(level[-rng.choice([1, 2, 3, 3]) :] for level in quoted_levels),
            ]
        )
    return thread


def brute_force_parents(thread: list[list[list[str]]]) -> dict[int, int]:
    def find_source_turn(turn: int, level: int) -> int | None:
        quoted_levels = thread[turn][level : level + 2]
        earlier_turns = range(turn)
        for num_levels in (len(quoted_levels), 1):
            if exact_matches := [
                n
                for n in earlier_turns
                if thread[n][:num_levels] == quoted_levels[:num_levels]
            ]:
                return exact_matches[-1]
        weights = Counter()
        for sentence in quoted_levels[0]:
            if matching_turns := [n for n in earlier_turns if sentence in thread[n][0]]:
                weights[matching_turns[-1]] += len(sentence.rstrip("."))
        return max(weights, key=lambda n: (weights[n], n), default=None)

    candidate_edges = []
    for turn, levels in enumerate(thread):
        source_turns = [
            find_source_turn(turn, level) for level in range(1, len(levels))
        ]
        chain = [turn, *(n for n in source_turns if n is not None)]
        candidate_edges += [
            (child == turn, parent, child) for child, parent in pairwise(chain)
        ]
    return {
        child: parent for _, parent, child in sorted(candidate_edges) if parent < child
    }


def test_random_thread_links_match_brute_force(spark, any_groups):
    threads = [make_random_thread(seed, 150 if seed == 0 else 25) for seed in range(12)]
    rows = [
        (
            conv_id,
            turn,
            "user",
            "\n".join(
                "> " * n + " ".join(sentences) for n, sentences in enumerate(levels)
            ),
        )
        for conv_id, thread in enumerate(threads)
        for turn, levels in enumerate(thread)
    ]
    replies_by_conv = group_by_key(
        link_messages(messages(spark, rows)).dropna(subset="parent_id"), "conv_id"
    )
    for conv_id, thread in enumerate(threads):
        parents = {row["turn"]: row["parent_turn"] for row in replies_by_conv[conv_id]}
        assert parents == brute_force_parents(thread)


def test_replies_are_linked_by_quoted_text(spark):
    long_text = prose(1, 50_000)
    rewrapped_quote = "> I looked under the mat\n> and found nothing."
    rows = [
        (1, 0, "user", QUESTION),
        (1, 1, "user", "Lunch at noon?"),
        (1, 2, "assistant", f"Kim wrote:\n{rewrapped_quote}\nTry the shed."),
        (1, 3, None, "Yes.<|im_end|>\n\n> Lunch at noon?"),
        (1, 4, "user", f">> {QUESTION}\n> Try the shed.\nFound it."),
        (1, 4, "user", f">> {QUESTION}\n> Try the shed.\nFound it."),
        (1, 5, "user", "> A lost message.\n>> Found it.\nGood."),
        (1, 6, "user", "Stripped of its quote."),
        (1, 7, "user", "> Stripped of its quote.\n>> Good.\nAgreed."),
        (1, 8, "user", "> Said later.\nToo early."),
        (1, 9, "user", "Said later."),
        (
            1,
            10,
            "user",
            "> Lunch at noon?\n> Where is the spare key?\nThe longer quote wins.",
        ),
        (
            1,
            11,
            "user",
            "> Found it. Agreed. Yes. Too early.\nThe later of equals wins.",
        ),
        (1, None, "user", "> Lunch at noon?\nUndated."),
        (2, 1, "user", f"> {QUESTION}\nOther list."),
        (2, 2, "user", None),
        (None, 0, "user", long_text),
        (None, 1, "user", f"> {long_text}"),
    ]
    messages_df = messages(spark, rows)
    linked = index_by_key(link_messages(messages_df), "conv_id", "turn")
    assert len(linked) == len(rows) - 1
    parents = {
        key: row["parent_turn"] for key, row in linked.items() if row["parent_id"]
    }
    first_conv_parents = {2: 0, 3: 1, 4: 2, 5: 4, 6: 5, 7: 6, 10: 0, 11: 8}
    assert parents == {
        (1, turn): parent for turn, parent in first_conv_parents.items()
    } | {(None, 1): 0}
    assert (linked[1, 7]["depth"], linked[1, 7]["root_id"]) == (
        5,
        linked[1, 0]["message_id"],
    )
    assert [linked[key]["text"] for key in ((1, 2), (2, 2), (None, 1))] == [
        "Try the shed.",
        "",
        "",
    ]
    unmatched_keys = {key for key, row in linked.items() if row["unmatched_quotes"]}
    assert unmatched_keys == {(1, 5), (1, 8), (1, None), (2, 1)}

    chats = {
        tuple(row["turns"]): row["chat"]
        for row in collect_rows(build_conversations(messages_df))
    }
    assert (0, 2, 4, 5, 6, 7, 10) in chats
    assert chats[1, 3] == (
        "<|im_start|>user\nLunch at noon?<|im_end|>\n"
        "<|im_start|>unknown\nYes.< |im_end| ><|im_end|>\n"
    )


def test_full_quote_matches_message_that_only_repeats_earlier_sentences(spark):
    rows = [
        (1, 0, "user", "The build fails. It worked last week."),
        (1, 1, "user", "Any news? Thanks."),
        (1, 2, "user", "The build fails. Any news?"),
        *[
            (
                1,
                3,
                "assistant",
                "> The build fails.\nWhich one?\n> Any\n> news?\nNot yet.",
            )
        ]
        * 600,
    ]
    linked_rows = collect_rows(link_messages(messages(spark, rows)))
    assert sorted((row["turn"], row["parent_turn"]) for row in linked_rows) == [
        (0, None),
        (1, None),
        (2, None),
        (3, 2),
    ]


def test_long_conversation_is_split_into_parts(spark, any_groups):
    replies = [(1, n, "user", f"> {QUESTION}\nReply {n}") for n in range(1, 1000)]
    messages_df = messages(spark, [(1, 0, "user", QUESTION), *replies])
    parts = index_by_key(build_conversations(messages_df, part_turns=300), "part")
    assert [turn for n in range(4) for turn in parts[n]["turns"]] == list(range(1000))
    assert max(len(part["turns"]) for part in parts.values()) == 300


def test_empty_input_returns_no_conversations(spark):
    assert build_conversations(messages(spark, [])).collect() == []
