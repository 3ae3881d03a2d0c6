"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators confirm toxic texts but rarely label clean ones, so no text is ever used as a known
negative. See ``positive_unlabelled`` for the risk function that is minimised.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    lit,
    when,
)

from pricewarden.llm.columns import null_to_empty, document_udf
from pricewarden.llm.kernels.subwords import HASH_BITS, SubwordHasher, SubwordVectorizer
from pricewarden.llm.positive_unlabelled import SparseExamples, fit_linear
from pricewarden.llm.tables import sample_ids_by_hash, write_scratch_table
from pricewarden.operators.keyed import first_per_key
from pricewarden.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_EXAMPLES = 20_000
MAX_FEATURES = 2048
# Feature selection minimums: positive document count, likelihood-ratio statistic for being more
# frequent in positives (p of about 0.0001), and estimated toxic fraction of texts with the feature.
_LEAST_POSITIVES = 3
_LEAST_EVIDENCE = 15.0
_LEAST_PURITY = 0.5
_MIN_PRIOR = 1e-4


class ToxicityModel(NamedTuple):
    """A linear classifier: feature ids, their weights and the bias."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_examples: int = MAX_EXAMPLES,
    max_features: int | None = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a model with the ``doc_id`` values in ``confirmed`` as positives, ``docs`` as unlabelled.

    ``prior`` is the fraction of toxic texts in ``docs``. Up to ``max_examples`` positives and as
    many unlabelled documents are sampled by id hash and read in full. Feature counting and
    selection run in Spark; only sparse vectors of the selected features are collected. If more than
    ``max_features`` qualify, the strongest are kept and a warning is logged; None keeps them all.

    Null text is treated as empty. Null ids are not sampled, and duplicate ids count once. With
    nothing to train on, such as no rows or no positives, the model scores every text as ``prior``.
    """
    prior = min(max(prior, _MIN_PRIOR), 1 - _MIN_PRIOR)
    sample_df = _build_training_sample(docs, confirmed, max_examples)
    class_counts = sample_df.agg(count_if("positive"), count_if("unlabelled")).first()
    vocabulary = (
        _select_features(sample_df, *class_counts, prior, max_features)
        if all(class_counts)
        else []
    )
    vocabulary = np.array(vocabulary, np.int32)
    if not len(vocabulary):
        return ToxicityModel(vocabulary, np.zeros(0), math.log(prior / (1 - prior)))
    weights, bias = fit_linear(
        _build_training_matrix(sample_df, vocabulary), len(vocabulary), prior
    )
    return ToxicityModel(vocabulary, weights, bias)


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int | None = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a model from ``(doc_id, toxic)`` labels for a random sample of documents.

    The toxic documents are the positives and their fraction is the prior. Null labels are ignored.
    A duplicate id counts once, and is toxic if any of its rows is labelled toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    prior = doc_labels.agg(avg("toxic")).first()[0] or 0.0
    confirmed = labels.where(col("toxic").cast("int") == 1)
    return fit_toxicity(docs, confirmed, prior, max_examples, max_features)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score the full text from 0 to 1. Null and empty texts are scored from the bias alone."""
    vocabulary, weights, bias = model

    def compute_margin(vectorizer: SubwordVectorizer, document: str) -> float:
        indices, counts = vectorizer.vector(document)
        return float(weights[indices] @ counts) + bias

    margin_udf = document_udf(
        lambda: partial(compute_margin, SubwordVectorizer(vocabulary)), "double"
    )
    return 1 / (1 + exp(-margin_udf(null_to_empty(text))))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 at or above the threshold. Does not shuffle."""
    scored_df = docs.withColumn("score", toxicity_score("text", model))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below the threshold, unchanged."""
    return docs.where(toxicity_score("text", model) < threshold)


def _build_training_sample(
    docs: DataFrame, confirmed: DataFrame, sample_size: int
) -> DataFrame:
    """Sample ``(doc_id, text, positive, unlabelled)`` rows. A document may be in both sets."""
    doc_ids = docs.select("doc_id").dropna().distinct()
    positive_ids = sample_ids_by_hash(
        doc_ids.join(confirmed.select("doc_id"), "doc_id", "left_semi"), sample_size
    )
    sampled_ids = positive_ids.withColumn("positive", lit(True)).join(
        sample_ids_by_hash(doc_ids, sample_size).withColumn("unlabelled", lit(True)),
        "doc_id",
        "full",
    )
    # There are at most 2 * sample_size ids, so broadcast them to look up texts without a shuffle.
    broadcast_ids = broadcast(materialize(sampled_ids.fillna(False)))
    texts_df = docs.select("doc_id", null_to_empty().alias("text")).join(
        broadcast_ids, "doc_id"
    )
    return write_scratch_table(
        first_per_key(texts_df, ["doc_id"], ["text"]), "toxicity-sample"
    )


def _select_features(
    sample_df: DataFrame,
    num_positives: int,
    num_unlabelled: int,
    prior: float,
    max_features: int | None,
) -> list[int]:
    """Select the features most significantly overrepresented in positives versus other texts."""

    def count_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = SubwordHasher()
        counts = np.zeros(1 << HASH_BITS, np.int32)
        for batch in batches:
            for text in batch["text"]:
                # NumPy increments a repeated index only once, so this counts document frequency.
                counts[hasher.occurrences(text.as_py())[0]] += 1
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch({"feature": feature_ids, "texts": counts[feature_ids]})

    def compute_doc_frequencies(df: DataFrame, output_col: str) -> DataFrame:
        partial_counts = df.select("text").mapInArrow(
            count_in_partition, "feature long, texts int"
        )
        return partial_counts.groupBy("feature").agg(F.sum("texts").alias(output_col))

    def log_likelihood(successes: Column, trials: int) -> Column:
        terms = (
            when(n > 0, n * F.log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )
        return sum(terms)

    background_df = sample_df.where(~col("positive"))
    num_background = background_df.count()
    positive_freq = col("hits")
    background_freq = coalesce("stray", lit(0))
    g_statistic = 2 * (
        log_likelihood(positive_freq, num_positives)
        + log_likelihood(background_freq, num_background)
        - log_likelihood(
            positive_freq + background_freq, num_positives + num_background
        )
    )
    # Some unlabelled texts are also sampled positives, so count those at the positives' rate.
    overall_rate = (
        background_freq
        + positive_freq * (num_unlabelled - num_background) / num_positives
    ) / num_unlabelled
    meets_min_purity = (
        prior * positive_freq / num_positives >= _LEAST_PURITY * overall_rate
    )
    selected_df = (
        compute_doc_frequencies(sample_df.where("positive"), "hits")
        .where(positive_freq >= _LEAST_POSITIVES)
        .join(compute_doc_frequencies(background_df, "stray"), "feature", "left")
        .where((g_statistic > _LEAST_EVIDENCE) & meets_min_purity)
        .orderBy(desc(g_statistic), "feature")
        .select("feature")
    )
    # Feature hashing bounds the number of features, so collecting all of them is safe.
    ranked_features = (
        selected_df.collect()
        if max_features is None
        else selected_df.take(max_features + 1)
    )
    if max_features is not None and len(ranked_features) > max_features:
        log.warning(
            "more than %d features tell toxic texts apart; raise max_features",
            max_features,
        )
    return sorted(row["feature"] for row in ranked_features[:max_features])


def _build_training_matrix(
    sample_df: DataFrame, vocabulary: np.ndarray
) -> SparseExamples:
    """Collect the sample as a sparse matrix, with one row for each set a document belongs to."""
    return_type = "struct<places: array<int>, counts: array<float>>"
    vectorize_udf = document_udf(
        lambda: SubwordVectorizer(vocabulary).vector, return_type
    )
    labels = array(when(col("positive"), True), when(col("unlabelled"), False))
    table = (
        sample_df.withColumn("vector", vectorize_udf("text"))
        .select("doc_id", "vector.*", explode(array_compact(labels)).alias("positive"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("positive", "ascending")])
    )
    feature_indices = table["places"].combine_chunks()
    return SparseExamples(
        rows=pc.list_parent_indices(feature_indices).to_numpy(),
        columns=pc.list_flatten(feature_indices).to_numpy(),
        values=pc.list_flatten(table["counts"]).to_numpy(),
        positive=table["positive"].to_numpy(),
    )
