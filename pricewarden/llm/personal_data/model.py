"""Weakly supervised PII classifier, trained from the agreement between labelers.

Votes have low cardinality, so one aggregation reduces any corpus to at most kinds x 3^5 counts, from
which labeler reliabilities are estimated. The classifier then trains on each example twice, with and
without its votes, so that it can score spans on which every labeler abstains.
"""

import json
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    concat,
    count,
    exists,
    exp,
    explode,
    from_json,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pricewarden.functions.numeric import bind_once
from pricewarden.llm.columns import null_to_empty
from pricewarden.llm.personal_data.kinds import MODEL_BASED_KINDS
from pricewarden.llm.personal_data.labelers import (
    LABELERS,
    FEATURE_CARDINALITIES,
    select_by_kind,
    candidates,
    extract_features,
    votes,
)
from pricewarden.llm.tables import checkpoint_and_coalesce

MAX_EXAMPLES = 10_000

# Prior accuracy of a labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20.0
# Labelers are assumed to be better than chance, which prevents label switching.
_RELIABILITY_RANGE = 0.55, 0.99
_MAX_STEPS, _CONVERGED = 500, 1e-9
# Labelers are assumed to cover at least 10% of true spans, so a span on which all abstain is a
# negative example with sample weight 0.1. The second value is the prior log-odds of such a span.
_SILENCE_WEIGHT, _PRIOR_SILENCE = 0.1, -2.0
_WEIGHT_DECIMALS = 3
_FEATURE_OFFSETS = np.cumsum([0, *FEATURE_CARDINALITIES[:-1]]).tolist()


class KindModel(NamedTuple):
    """Estimated labeler ``reliabilities`` and logistic regression weights for one entity kind.

    The logit sums a weight per vote, the ``silence`` weight if all labelers abstain, and a weight
    per categorical feature. A vote's weight is at least the log-odds of its labeler's reliability.
    """

    candidates: int
    reliabilities: dict[str, float]
    vote_weights: list[float]
    silence: float
    trait_weights: list[float]


SpanModel = Mapping[str, KindModel]


def probability(candidate: Column, model: SpanModel) -> Column:
    """Return the probability that the candidate is PII."""

    def predict(vote_array: Column, weights: Column) -> Column:
        vote_features = array_append(vote_array, (~_has_votes(vote_array)).cast("int"))
        vote_terms = transform(vote_features, lambda vote, i: vote * weights[i])
        offsets = lit([len(LABELERS) + 1 + offset for offset in _FEATURE_OFFSETS])
        feature_terms = zip_with(
            extract_features(candidate),
            offsets,
            lambda category, offset: weights[offset + category],
        )
        margin = aggregate(
            concat(vote_terms, feature_terms), lit(0.0), lambda acc, x: acc + x
        )
        return 1 / (1 + exp(-margin))

    def weights_to_literal(kind_model: KindModel) -> Column:
        weights = [
            *kind_model.vote_weights,
            kind_model.silence,
            *kind_model.trait_weights,
        ]
        return from_json(lit(json.dumps(weights)), "array<double>")

    weights_by_kind = {
        name: weights_to_literal(kind_model) for name, kind_model in model.items()
    }
    return bind_once(
        votes(candidate),
        lambda vote_array: predict(
            vote_array, select_by_kind(candidate, weights_by_kind)
        ),
    )


def fit_span_model(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> SpanModel:
    """Fit a model for each entity kind in a single pass over the full texts.

    Reliabilities are estimated from all candidates, including duplicate rows. The classifier trains
    on deduplicated examples, hash-sampled to at most about ``max_examples`` with votes and as many
    without. Null text is treated as empty. A kind with no candidates, as in an empty table, falls
    back to a majority vote.
    """
    candidate = col("found")
    group_cols = (
        candidate.kind.alias("kind"),
        votes(candidate).alias("votes"),
        extract_features(candidate).alias("traits"),
    )
    candidates_df = docs.select(
        explode(candidates(null_to_empty(), MODEL_BASED_KINDS)).alias("found")
    )
    examples = checkpoint_and_coalesce(candidates_df.groupBy(*group_cols).count())
    aggregates = F.sum("count").alias("candidates"), count("*").alias("examples")
    vote_patterns = sorted(examples.groupBy("kind", "votes").agg(*aggregates).collect())
    sample = sorted(_drawn(examples, vote_patterns, max_examples).collect())

    def fit_kind(name: str) -> KindModel:
        kind_rows = (
            [row for row in rows if row.kind == name]
            for rows in (vote_patterns, sample)
        )
        return _fit_kind_model(*kind_rows)

    return {kind.name: fit_kind(kind.name) for kind in MODEL_BASED_KINDS}


def estimate_reliabilities(
    vote_matrix: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation over vote patterns, following Dawid and Skene (1979).

    Assumes a uniform class prior and conditionally independent labelers. Return each labeler's
    accuracy when it does not abstain, and the posterior probability of PII for each pattern.
    """
    reliabilities = np.full(vote_matrix.shape[1], _PRIOR_RELIABILITY)
    # Patterns with a single vote carry no information about agreement.
    counts = counts * (abs(vote_matrix).sum(axis=1) > 1)
    for _ in range(_MAX_STEPS):
        posteriors = _sigmoid(vote_matrix @ _logit(reliabilities))
        previous = reliabilities
        expected_correct = (counts * posteriors) @ (vote_matrix > 0) + (
            counts * (1 - posteriors)
        ) @ (vote_matrix < 0)
        estimate = (expected_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts @ abs(vote_matrix) + _PRIOR_VOTES
        )
        reliabilities = estimate.clip(*_RELIABILITY_RANGE)
        if abs(reliabilities - previous).max() < _CONVERGED:
            break
    return reliabilities, posteriors


def _has_votes(vote_array: Column | str) -> Column:
    return exists(vote_array, lambda vote: vote != 0)


def _drawn(
    examples: DataFrame, vote_patterns: list[Row], sample_size: int
) -> DataFrame:
    """Hash-sample up to about ``sample_size`` examples per stratum (kind, with or without votes)."""
    totals = Counter()
    for row in vote_patterns:
        totals[row.kind, any(row.votes)] += row.examples
    stratum_sizes = {
        name: when(_has_votes("votes"), totals[name, True]).otherwise(
            totals[name, False]
        )
        for name, *_ in MODEL_BASED_KINDS
    }
    bucket = pmod(
        xxhash64("votes", "traits"), select_by_kind(struct("kind"), stratum_sizes)
    )
    return examples.where(bucket < sample_size).drop("count")


def _fit_kind_model(vote_patterns: list[Row], sample: list[Row]) -> KindModel:
    def to_matrix(rows: list[Row], name: str, width: int) -> np.ndarray:
        return np.array([row[name] for row in rows], int).reshape(-1, width)

    def get_sampling_rate(with_votes: bool) -> float:
        total = sum(
            row.examples for row in vote_patterns if any(row.votes) == with_votes
        )
        return (1 + np.count_nonzero(has_votes == with_votes)) / (1 + total)

    labeled_patterns = [row for row in vote_patterns if any(row.votes)]
    counts = np.array([row.candidates for row in labeled_patterns], float)
    reliabilities, posteriors = estimate_reliabilities(
        to_matrix(labeled_patterns, "votes", len(LABELERS)), counts
    )
    soft_labels = dict(
        zip((tuple(row.votes) for row in labeled_patterns), posteriors, strict=True)
    )

    vote_matrix = to_matrix(sample, "votes", len(LABELERS))
    features = to_matrix(sample, "traits", len(FEATURE_CARDINALITIES))
    labels = np.array([soft_labels.get(tuple(row.votes), 0.0) for row in sample])
    has_votes = vote_matrix.any(axis=1)
    sample_weights = np.where(
        has_votes,
        1.0,
        _SILENCE_WEIGHT * get_sampling_rate(True) / get_sampling_rate(False),
    )
    augmented_indices = np.concatenate(
        [np.arange(len(sample)), np.flatnonzero(has_votes)]
    )
    vote_matrix = np.vstack([vote_matrix, np.zeros_like(vote_matrix[has_votes])])
    dense_weights, feature_weights = _fit_logistic(
        np.column_stack([vote_matrix, ~vote_matrix.any(axis=1)]),
        features[augmented_indices] + _FEATURE_OFFSETS,
        labels[augmented_indices],
        sample_weights[augmented_indices],
        start=np.append(_logit(reliabilities), _PRIOR_SILENCE),
    )
    return KindModel(
        candidates=sum(row.candidates for row in vote_patterns),
        reliabilities=dict(zip(LABELERS, reliabilities.tolist(), strict=True)),
        vote_weights=np.maximum(dense_weights[:-1], _logit(reliabilities)).tolist(),
        silence=dense_weights[-1],
        trait_weights=feature_weights,
    )


def _fit_logistic(
    dense_features: np.ndarray,
    one_hot_indices: np.ndarray,
    soft_labels: np.ndarray,
    sample_weights: np.ndarray,
    start: np.ndarray,
) -> tuple[list[float], list[float]]:
    """Fit a logistic regression and return the weights of the dense and the one-hot features.

    These have unit Gaussian priors centred on ``start`` and 0, respectively. An example has one active
    index per categorical column, so all weights of a column are updated in one damped Newton step.
    """
    prior = np.append(start, np.zeros(sum(FEATURE_CARDINALITIES)))
    weights = prior.copy()
    margins = dense_features @ start
    columns = [
        (np.full(len(dense_features), i), values)
        for i, values in enumerate(dense_features.T)
    ]
    columns += [
        (len(start) + indices, np.ones(len(dense_features)))
        for indices in one_hot_indices.T
    ]
    for _ in range(_MAX_STEPS):
        previous = weights.copy()
        for indices, values in columns:
            scores = _sigmoid(margins)
            weighted_values = sample_weights * values
            gradient = (
                np.bincount(
                    indices, weighted_values * (scores - soft_labels), len(prior)
                )
                + weights
                - prior
            )
            hessian_diag = (
                np.bincount(
                    indices,
                    weighted_values * values * scores * (1 - scores),
                    len(prior),
                )
                + 1
            )
            step = (gradient / hessian_diag).clip(-1, 1)[indices]
            weights[indices] -= step
            margins -= values * step
        if abs(weights - previous).max() < 10.0**-_WEIGHT_DECIMALS:
            break
    rounded = weights.round(_WEIGHT_DECIMALS).tolist()
    return rounded[: len(start)], rounded[len(start) :]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def _logit(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
