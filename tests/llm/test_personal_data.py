"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from pricewarden.llm.personal_data import (
    fit_span_model,
    gazetteers,
    redact,
    with_personal_spans,
)
from pricewarden.llm.personal_data.model import estimate_reliabilities
from pricewarden.llm.queries import personal_data_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, preserves_other_columns, prose
from tests.support import index_by_key, collect_rows, read_table_rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTIONS = {
    "🙂 a.b@mail.example.org, é 10.0.0.255!": "🙂 [EMAIL], é [IP]!",
    "pay 4111 1111 1111 1111 or +1 (212) 555-0147": "pay [CARD] or [PHONE]",
    "root@10.0.0.1 logs in": "[EMAIL] logs in",
    "my card is 4111111111111112 now": "my card is [ACCOUNT] now",
    "send it to DE89 3704 0044 0532 0130 00 today": "send it to [IBAN] today",
    "call (212) 555-0147 tonight": "call [LOCAL_PHONE] tonight",
    "SSN: 219-09-9999.": "SSN: [NATIONAL_ID].",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[SECRET]"',
    "she lives at 12 Maple Street, upstairs": "she lives at [ADDRESS], upstairs",
    "write to jo [at] example [dot] com": "write to [SPELLED_EMAIL]",
    "Dear Maria Quillfeather, ask Dr. Zorbo Plinth": "Dear [NAME], ask Dr. [NAME]",
    "Priya Raman lives here, so ask Wei Zhang today": "[NAME] lives here, so ask [NAME] today",
}
CLEAN_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 fixed it",
    "ISBN 9780000000002 sold 1700000000000 times",
    "Blue Mountains rise in 1999 over 256.1.1.1",
    "order 000-12-3456 went to George Washington University",
    "Mark Mark Mark Mark",
    "Call Of Duty",
    prose(1, 2000),
]


def reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(
            sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in PII_PATTERNS.items()
        for m in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        documents(spark, enumerate([*REDACTIONS, *CLEAN_TEXTS, *EDGE_CASE_TEXTS] * 20))
    )


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random(50_000) < 0.3, 1, -1)[:, None]
    votes = np.where(
        rng.random((50_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    votes[rng.random(votes.shape) < 0.3] = 0
    reliabilities, _ = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)


def test_labeler_conflict_resolution_depends_on_training_corpus(spark):
    mistyped_card_texts = ["my card 4111111111111112", "serial 0000000000000"] * 200
    valid_card_texts = ["my card 4222222222222", "serial 9111111111111111"] * 200
    conflicts_df = documents(
        spark, [(1, "see 9111111111111111"), (2, "see 0000000000000")]
    )
    for texts, expected_id in ((mistyped_card_texts, 1), (valid_card_texts, 2)):
        fitted_model = fit_span_model(documents(spark, enumerate(texts)))
        rows = collect_rows(with_personal_spans(conflicts_df, fitted_model))
        assert [row["doc_id"] for row in rows if row["spans"]] == [expected_id]


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        *"@@..--++ ()_aZ é🙂\n1",
        "25",
        "0256",
        "007.",
        "4111111111111111",
        "a@b.c",
        "+49 30",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *REDACTIONS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(1500)),
    ]
    docs_df = documents(spark, enumerate(texts))
    result_df = with_personal_spans(docs_df.withColumn("spans", docs_df.text), model)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    for row in collect_rows(result_df):
        spans = [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["kind"] in PII_PATTERNS
        ]
        assert spans == reference_pii_spans(row["text"])


def test_redaction_changes_only_pii(spark, model):
    repetitive_texts = ["1" * 300_000, "1 " * 150_000, "a" * 300_000, "a." * 150_000]
    expected = REDACTIONS | {
        text: text for text in (*CLEAN_TEXTS, *EDGE_CASE_TEXTS, *repetitive_texts)
    }
    expected["é a@b.c " * 20_000] = "é [EMAIL] " * 20_000
    expected["x@" + "a." * 100_000 + "b"] = "[EMAIL]"
    docs_df = documents(spark, [(None, text) for text in (*expected, *REDACTIONS)])
    rows = collect_rows(redact(docs_df.withColumn("before", docs_df.text), model))
    assert len(rows) == len(expected) + len(REDACTIONS) and preserves_other_columns(
        rows
    )
    assert [
        row["text"][:99] for row in rows if row["text"] != expected[row["before"]]
    ] == []


def make_text_with_span(seed: int) -> tuple[str, str | None, int, int]:
    """Generate a text with one span and return (text, kind, start, end).

    The kind is None for hard negatives that only resemble PII. No template contains a cue word
    for names, and two thirds of the names are not in the gazetteer.
    """
    rng = random.Random(seed)

    def random_word() -> str:
        return "".join(
            rng.choices(["ba", "de", "fi", "go", "ka", "le", "mu", "ri"], k=3)
        ).title()

    def random_number(num_digits: int) -> int:
        return rng.randrange(2 * 10 ** (num_digits - 1), 6 * 10 ** (num_digits - 1))

    given_name = rng.choice(
        [random_word(), random_word(), rng.choice(gazetteers.GIVEN_NAMES).title()]
    )
    hex_key = f"{rng.getrandbits(128):032x}"
    kind, value, templates = rng.choice(
        [
            (
                "name",
                f"{given_name} {random_word()}",
                ["nurse {} smiled", "then {} nodded", "tenant {} pays"],
            ),
            (
                None,
                f"{random_word()} {random_word()}",
                ["the {} stands", "a {} costs more", "near {} lies"],
            ),
            ("secret", hex_key, ["the token {} expires", 'password = "{}"']),
            (None, hex_key, ["commit {} fixed it", "file {} was copied"]),
            (
                "local_phone",
                f"({random_number(3)}) 555-{random_number(4)}",
                ["call {} now", "try {} later"],
            ),
            (
                "national_id",
                f"{random_number(3)}-{random_number(2)}-{random_number(4)}",
                ["SSN {}", "mine is {}"],
            ),
            (
                None,
                f"000-{random_number(2)}-{random_number(4)}",
                ["order {} left", "part {} fits"],
            ),
            (
                "address",
                f"{random_number(2)} {random_word()} Road",
                ["ship to {}, please", "moved to {} once"],
            ),
            (
                None,
                f"{random_number(2)} {random_word()} {random_word()}",
                ["all {} stand there"],
            ),
        ]
    )
    prefix, suffix = rng.choice(templates).split("{}")
    return prefix + value + suffix, kind, len(prefix), len(prefix + value)


@pytest.fixture(scope="module")
def planted_model(spark):
    return fit_span_model(
        documents(spark, [(n, make_text_with_span(n)[0]) for n in range(6000)]), 500
    )


def test_precision_and_recall_on_held_out_synthetic_spans(spark, planted_model):
    cases = {n: make_text_with_span(n) for n in range(10_000, 12_000)}
    docs_df = documents(spark, [(n, text) for n, (text, *_) in cases.items()])
    rows = collect_rows(with_personal_spans(docs_df, planted_model))
    predicted = {
        (s["kind"], s["start"], s["end"], row["doc_id"])
        for row in rows
        for s in row["spans"]
    }
    expected = {(*span, n) for n, (_, *span) in cases.items() if span[0]}
    true_positives, predicted_counts, expected_counts = (
        Counter(s[0] for s in spans)
        for spans in (predicted & expected, predicted, expected)
    )
    assert set(predicted_counts) == set(expected_counts)
    for kind in expected_counts:
        print(
            f"{kind}: {true_positives[kind]} right of {predicted_counts[kind]} found and {expected_counts[kind]} planted"
        )
        assert true_positives[kind] >= 0.95 * max(
            predicted_counts[kind], expected_counts[kind]
        ), kind


def test_span_probability_matches_manual_weight_lookup(spark, planted_model):
    def reference_probability(
        votes: list[int], before: str, value: str, after: str
    ) -> float:
        name_model = planted_model["name"]
        hashed_features = (before, after, value.split()[0].lower(), "Aa Aa")
        indices = [len(value) // 6, 6 + 2, 9 + 2]
        indices += [
            12 + 1024 * n + zlib.crc32(feature.encode()) % 1024
            for n, feature in enumerate(hashed_features)
        ]
        margin = (
            np.dot(votes, name_model.vote_weights) if any(votes) else name_model.silence
        )
        return 1 / (
            1 + math.exp(-margin - sum(name_model.trait_weights[i] for i in indices))
        )

    cases = [
        ([0, 0, gazetteer_vote, cue_before, cue_after], before, value, after)
        for before, cue_before in {"nurse": 0, "dear": 1, "version": -1}.items()
        for value, gazetteer_vote in {
            "Zorbo Plinth": 0,
            "Anna Quill": 1,
            "Plinth Museum": -1,
        }.items()
        for after, cue_after in {"nodded": 0, "said": 1, "miles": -1}.items()
    ]
    docs_df = documents(
        spark, [(n, " ".join(case[1:])) for n, case in enumerate(cases)]
    )
    for row in collect_rows(with_personal_spans(docs_df, planted_model, threshold=0.0)):
        (span,) = row["spans"]
        assert span["probability"] == pytest.approx(
            reference_probability(*cases[row["doc_id"]])
        )


def test_empty_training_set_falls_back_to_majority_vote(spark):
    fitted_model = fit_span_model(documents(spark, []))
    assert all(
        len(set(kind_model.vote_weights)) == 1 for kind_model in fitted_model.values()
    )
    assert redact(documents(spark, []), fitted_model).collect() == []
    tied_df = documents(spark, [(1, "Dear Plinth Museum")])
    assert (
        with_personal_spans(tied_df, fitted_model, 0.49).first().spans[0].probability
        == 0.5
    )
    assert with_personal_spans(tied_df, fitted_model).first().spans == []


def test_spans_match_reference_on_sample_documents(spark, small_tables):
    rows_by_id = index_by_key(personal_data_spans(spark, small_tables), "doc_id")
    for doc in read_table_rows(small_tables, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], reference_pii_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["spans"].startswith(serialized_spans)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PII_PATTERNS
        )
