"""Synthetic texts and document tables, including edge cases that every operator must handle."""

import os
import random
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricewarden.sources.tables import create_literal_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zä ño".split()
_STOP_WORDS = "the of and to in is was that".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "one",
    "the",
    "  Two  spaces,\r\nTABS\tand a NUL \x00 ",
    "İstanbul ΟΔΟΣ straße ǅ 漢字かな 🙂🙂 é ▁ � <s>",
]
needs_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name the tokenizer's folder",
)
# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "id row words hits count bucket root place stretch pool _salt a piece size".split()
)


def prose(seed: int, words: int) -> str:
    """Generate sentences of random pseudo-words mixed with about 25% English stop words."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(
        random_word() + ("." if rng.random() < 0.1 else "") for _ in range(words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for edit_idx in range(n_edits):
        pos = rng.randrange(len(words))
        new_word = f"new{seed}x{edit_idx}"
        words[pos : pos + 1] = rng.choice([[new_word], [], [new_word, words[pos]]])
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with each of ``CONFLICTING_COLUMNS`` set to "mine"."""
    df = create_literal_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def preserves_other_columns(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    roots = {node: node for node in ids}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
