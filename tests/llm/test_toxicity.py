import math
import random
import re
import zlib
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col

from pricewarden.llm.kernels.subwords import SubwordHasher
from pricewarden.llm.positive_unlabelled import (
    SparseExamples,
    fit_linear,
    risk_gradients,
    sigmoid,
)
from pricewarden.llm.queries import (
    fit_toxicity_on_train_split,
    held_out,
    toxicity_scores,
)
from pricewarden.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_from_labels,
    fit_toxicity,
    with_toxicity,
)
from pricewarden.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, preserves_other_columns, prose
from tests.support import index_by_key, collect_rows, read_table_rows

# Synthetic insults used only in these tests.
INSULTS = ["blorgface", "snarkwit", "grubnose", "fizzlebrain"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def rude(seed: int, length: int) -> str:
    rng = random.Random(seed)
    words = prose(seed, length).split()
    for _ in range(2 + length // 60):
        words.insert(rng.randrange(length), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a synthetic corpus in which every fifth document is toxic."""
    return documents(
        spark, [(n, (prose if n % 5 else rude)(n, 20 + n % 200)) for n in range(1000)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(
        corpus, corpus.where("doc_id % 15 = 0"), prior=0.2, max_examples=600
    )


@pytest.mark.parametrize("shift", [0, 9])
def test_corrected_risk_gradients_match_finite_differences(shift):
    positive = np.arange(30) < 10
    margins = np.random.default_rng(0).normal(size=30) + np.where(
        positive, shift, -shift
    )

    def negative_risk(values):
        return (
            sigmoid(values[~positive]).mean() - 0.3 * sigmoid(values[positive]).mean()
        )

    def risk(values):
        return 0.3 * np.logaddexp(0, -values[positive]).mean() + abs(
            negative_risk(values)
        )

    assert (negative_risk(margins) < 0) == bool(shift)
    expected = [
        (risk(margins + step) - risk(margins - step)) / 2e-5
        for step in np.eye(30) * 1e-5
    ]
    assert risk_gradients(margins, positive, 0.3) == pytest.approx(expected, abs=1e-9)


def test_training_reaches_grid_search_minimum_risk():
    rng = np.random.default_rng(0)
    positive = np.arange(400) < 100
    values = rng.poisson(np.where(np.arange(400) < 190, 2.0, 0.3)).astype(float)

    def risk(weight: float, bias: float) -> float:
        scores = sigmoid(weight * values + bias)
        negative_risk = scores[~positive].mean() - 0.3 * scores[positive].mean()
        return -0.3 * np.log(scores[positive]).mean() + abs(negative_risk)

    examples = SparseExamples(np.arange(400), np.zeros(400, int), values, positive)
    (weight,), bias = fit_linear(examples, 1, 0.3)
    grid_min = min(
        risk(w, b) for w in np.linspace(0, 6, 61) for b in np.linspace(-6, 2, 81)
    )
    assert risk(weight, bias) <= grid_min + 1e-3


def test_scores_match_per_word_reference(spark, model):
    weights = dict(zip(model.vocabulary, model.weights, strict=True))
    hasher = SubwordHasher()
    docs = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, *(rude(n, 300) for n in range(5))])
    )
    for row in collect_rows(with_toxicity(docs.withColumn("score", docs.text), model)):
        words = re.findall(r"[^\W_]+", (row["text"] or "").lower())
        total = sum(
            weights.get(feature, 0)
            for word in words
            for feature in hasher.occurrences(word)[0]
        )
        margin = model.bias + total * math.sqrt(225 / (len(words) + 5))
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-margin)), rel=1e-5)


def test_score_at_threshold_is_toxic(spark):
    docs = documents(spark, [(1, "a")])
    empty_model = ToxicityModel(np.zeros(0, int), np.zeros(0), 0.0)
    assert with_toxicity(docs, empty_model)["score", "predicted"].first() == (0.5, 1)
    assert drop_toxic(docs, empty_model).isEmpty()


def test_logs_when_max_features_truncates_vocabulary(corpus, model, caplog):
    fit = partial(fit_toxicity, corpus, corpus.where("doc_id % 15 = 0"), 0.2, 600)
    assert np.array_equal(fit(max_features=None).vocabulary, model.vocabulary)
    assert "max_features" not in caplog.text
    assert len(fit(max_features=5).vocabulary) == 5 and "max_features" in caplog.text


def test_detects_unlabelled_and_unseen_toxic_texts(spark, corpus, model):
    unseen = documents(
        spark, [(n, (prose if n % 5 else rude)(n, 90)) for n in range(2000, 2200)]
    )
    rows = collect_rows(with_toxicity(corpus.union(unseen), model))
    assert all(row["predicted"] == (row["doc_id"] % 5 == 0) for row in rows)


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (50, prose(1, 100_000)),
    ]
    docs = documents(
        spark, [*clean, (51, f"{prose(1, 100_000)} {' '.join(INSULTS * 200)}")]
    )
    assert all(
        0 <= row["score"] <= 1 for row in collect_rows(with_toxicity(docs, model))
    )
    filtered = collect_rows(drop_toxic(docs, model))
    assert sorted(((r["doc_id"], r["text"]) for r in filtered), key=str) == sorted(
        clean, key=str
    )
    assert preserves_other_columns(filtered)


def test_model_is_invariant_to_held_out_labels_partitioning_and_duplicates(corpus):
    is_toxic = col("doc_id") % 5 == 0
    labels = corpus.select("doc_id", is_toxic.cast("int").alias("toxic"))
    flipped_labels = corpus.select(
        "doc_id", (is_toxic != held_out()).cast("int").alias("toxic")
    )
    baseline = fit_toxicity_on_train_split(corpus, labels)
    refitted = fit_toxicity_on_train_split(
        corpus.union(corpus).repartition(5), flipped_labels
    )
    assert len(baseline.weights) and all(map(np.array_equal, baseline, refitted))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "a"), (None, "b")]])
def test_scores_fall_back_to_prior_without_usable_training_data(spark, rows):
    label_rows = [(1, 1), (1, 0), (2, 0), (3, 0), *[(4, 0)] * 5, (5, None)]
    labels = create_literal_df(spark, label_rows, LABELS_SCHEMA)
    docs = documents(spark, rows)
    scores = [
        row.score
        for row in with_toxicity(docs, fit_from_labels(docs, labels)).collect()
    ]
    assert scores == pytest.approx([0.25] * len(rows))


def test_held_out_accuracy_on_sample_documents(spark, large_tables):
    scores = index_by_key(toxicity_scores(spark, large_tables), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scores.items()
    )
    labels = [
        row
        for row in read_table_rows(large_tables, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    for label, min_recall in ((0, 0.99), (1, 0.8)):
        correct = [
            scores[r["doc_id"]]["predicted"] == label
            for r in labels
            if r["toxic"] == label
        ]
        assert np.mean(correct) >= min_recall
