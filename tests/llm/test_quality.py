"""Tests for quality scoring. All texts are synthetic, and some are deliberately corrupted."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pricewarden.llm.cyclic_boosting import Boosting, fit_additive_model
from pricewarden.llm.kernels.lookup_tables import AdditiveModel
from pricewarden.llm.kernels.text_signals import SignalExtractor, TextSignals
from pricewarden.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    export_model_tables,
    with_quality,
)
from pricewarden.llm.queries import quality_scores
from pricewarden.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, preserves_other_columns, prose
from tests.support import index_by_key, collect_rows, read_table_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:4] * 30),
]


def make_labeled_texts(start_id: int, count: int) -> list[tuple[int, str, int]]:
    rows = []
    for n in range(start_id, start_id + count):
        text = prose(n, random.Random(n).randint(30, 300))
        rows.append((n, text, 1) if n % 4 else (n, TEXT_CORRUPTIONS[n % 3](text), 0))
    return rows


def fit_model(spark, rows, **options) -> AdditiveModel:
    labels_df = create_literal_df(
        spark, [(n, label) for n, _, label in rows], LABELS_SCHEMA
    )
    return fit_quality_model(
        documents(spark, [row[:2] for row in rows]), labels_df, **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, make_labeled_texts(0, 400))


def test_signals_match_hand_computed_example():
    signals = SignalExtractor().signals("Go on, GO on.\n#1\n#1\n")
    assert signals.words == math.log1p(6) and signals.words_per_line == 2
    assert (signals.capitals, signals.digits, signals.symbols) == (
        3 / 20,
        2 / 20,
        2 / 20,
    )
    assert (signals.distinct_words, signals.commonest_word) == (4 / 6, 2 / 6)
    assert (signals.finished_lines, signals.repeated_lines) == (1 / 3, 1 / 3)
    assert set(SignalExtractor().signals("")) == {0.0}


def test_additive_model_recovers_known_shape_function():
    rng = np.random.default_rng(1)
    features = rng.uniform(-3, 3, (20_000, 3))
    true_logits = 2 * np.sin(2 * features[:, 0]) + np.where(features[:, 1] > 1, -2, 1)
    model = fit_additive_model(
        features, rng.random(len(true_logits)) < 1 / (1 + np.exp(-true_logits))
    )
    contributions = model.contributions(features)
    assert np.abs(contributions[:, 0] - 2 * np.sin(2 * features[:, 0])).mean() < 0.25
    assert np.abs(contributions[:, 2]).mean() < 0.1


def test_learning_an_interaction_requires_pairwise_term():
    features = np.random.default_rng(2).normal(size=(6000, 5))
    labels = (features[:, 1] > 0) != (features[:, 3] > 0)

    def accuracy(model: AdditiveModel) -> float:
        return ((model.probabilities(features[4000:]) >= 0.5) == labels[4000:]).mean()

    pairwise_model = fit_additive_model(
        features[:4000], labels[:4000], Boosting(pairs=1)
    )
    assert (
        pairwise_model.terms[-1].features == (1, 3) and accuracy(pairwise_model) > 0.95
    )
    assert (
        accuracy(fit_additive_model(features[:4000], labels[:4000], Boosting(pairs=0)))
        < 0.6
    )


def test_drops_only_low_quality_held_out_documents(spark, model):
    held_out_rows = make_labeled_texts(1000, 120)
    filtered_rows = collect_rows(
        drop_low_quality(documents(spark, [row[:2] for row in held_out_rows]), model)
    )
    assert {row["doc_id"] for row in filtered_rows} == {
        n for n, _, label in held_out_rows if label
    }
    assert preserves_other_columns(filtered_rows)


def test_score_matches_sum_of_exported_log_odds(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 200_000),
        *(text for _, text, _ in make_labeled_texts(2000, 12)),
    ]
    docs_df = documents(spark, enumerate(texts)).withColumn("score", lit("mine"))
    scored = index_by_key(with_quality(docs_df, model), "doc_id")
    entries = collect_rows(export_model_tables(spark, model))
    extractor = SignalExtractor()

    def matches_bin(entry: dict, signals: dict[str, float]) -> bool:
        bounds = zip(
            entry["term"].split(" & "), entry["lows"], entry["highs"], strict=False
        )
        return all(low < signals[name] <= high for name, low, high in bounds)

    for n, text in enumerate(texts):
        signals = extractor.signals(text or "")._asdict()
        contributions = {
            entry["term"]: entry["log_odds"]
            for entry in entries
            if matches_bin(entry, signals)
        }
        assert scored[n]["score"] == pytest.approx(
            1 / (1 + math.exp(-sum(contributions.values())))
        )
        assert scored[n]["predicted"] == (scored[n]["score"] >= 0.3)
        del contributions["intercept"]
        assert contributions.get(scored[n]["weakness"], 0) == min(
            0, *contributions.values()
        )
    assert preserves_other_columns(list(scored.values()))


def test_model_is_invariant_to_duplicates_nulls_and_partitioning(spark, model):
    rows = make_labeled_texts(0, 400)
    noise_rows = [(None, "NO ID", 1), (900, "NO LABEL", None), *rows[:50]]
    refitted_model = fit_model(spark, noise_rows + rows[::-1])
    assert collect_rows(export_model_tables(spark, refitted_model)) == collect_rows(
        export_model_tables(spark, model)
    )


def test_training_sample_is_capped_at_max_examples(spark):
    assert fit_model(spark, [(n, "Fine.", 1) for n in range(50)], max_examples=9) == (
        math.log(10),
        (),
    )


def test_label_and_threshold_ties_resolve_to_positive_class(spark):
    assert fit_model(spark, [(1, "So so.", 0), (1, "So so.", 1)]).intercept == math.log(
        2
    )
    empty_model = fit_model(spark, [])
    (row,) = collect_rows(
        with_quality(documents(spark, [(None, None)]), empty_model, threshold=0.5)
    )
    assert (row["score"], row["predicted"], row["weakness"]) == (0.5, 1, None)
    assert collect_rows(with_quality(documents(spark, []), empty_model)) == []


@pytest.mark.parametrize("size", [2, 7])
def test_fits_small_sample_with_constant_features(size):
    features = np.zeros((size, len(TextSignals._fields)))
    assert (
        0
        < fit_additive_model(features, np.arange(size) % 2 == 0).probabilities(
            features
        )[0]
        < 1
    )


def test_held_out_accuracy_on_sample_documents(spark, large_tables):
    scored = index_by_key(quality_scores(spark, large_tables), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scored.items()
    )
    labels = read_table_rows(large_tables, "labels")
    held_out_rows = [row for row in labels if scored[row["doc_id"]]["held_out"]]
    for label in (0, 1):
        predictions = [
            scored[row["doc_id"]]["predicted"]
            for row in held_out_rows
            if row["quality"] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions)
