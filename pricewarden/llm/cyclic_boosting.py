"""Fit an additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Boosting cycles through the features round-robin. Each step fits a shallow tree on one feature's
bins and adds its leaf values, scaled by a small learning rate, to that feature's lookup table, so
feature order has little effect. The feature pairs that best explain the residuals are then fitted
as interaction terms in the same way.
"""

from bisect import insort
from collections.abc import Callable, Sequence
from itertools import combinations, pairwise, product
from typing import NamedTuple

import numpy as np

from pricewarden.llm.kernels.lookup_tables import AdditiveModel, Term, sigmoid

# One in this many rows is held out as the validation set for early stopping.
_CONVERGENCE_CHECK_INTERVAL = 6
# Minimum decrease in mean validation loss for a round to count as an improvement.
_MIN_IMPROVEMENT = 1e-5

# Fits a tree to a gradient/Hessian histogram; returns its gain and the update for each cell.
WeakLearner = Callable[[np.ndarray, "Boosting"], tuple[float, np.ndarray]]


class Boosting(NamedTuple):
    """Hyperparameters for binning, tree size and the learning schedule.

    ``ridge`` is the L2 penalty that shrinks leaves with few samples. ``least_gain`` is the minimum
    gain for a tree to be applied, which noise rarely reaches.
    """

    bins: int = 64
    leaves: int = 3
    pairs: int = 8
    pair_bins: int = 32
    rate: float = 0.1
    ridge: float = 2.0
    least_gain: float = 10.0
    rounds: int = 300
    patience: int = 10


DEFAULT_BOOSTING = Boosting()


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, boosting: Boosting = DEFAULT_BOOSTING
) -> AdditiveModel:
    """Fit a binary classifier to 0/1 labels. The feature matrix rows must be in random order.

    Unless both classes are present, return an intercept-only model with the smoothed log-odds.
    """
    num_positives = int(labels.sum())
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept)
    features = range(values.shape[1])
    margins = np.full(len(labels), intercept)
    main_effects = [
        _init_term([n], [_compute_bin_edges(values[:, n], boosting.bins)])
        for n in features
    ]
    main_effects, margins = _boost(
        main_effects, _fit_tree, values, labels, margins, boosting
    )

    def interaction_gain(term: Term) -> float:
        return _fit_interaction(
            _build_histogram(term, term.cells(values), grad_hess), boosting
        )[0]

    grad_hess = _gradients_and_hessians(labels, margins)
    coarse_edges = [
        _compute_bin_edges(values[:, n], boosting.pair_bins) for n in features
    ]
    interactions = [
        _init_term([a, b], [coarse_edges[a], coarse_edges[b]])
        for a, b in combinations(features, 2)
    ]
    interactions = sorted(interactions, key=interaction_gain, reverse=True)[
        : boosting.pairs
    ]
    interactions, _ = _boost(
        interactions, _fit_interaction, values, labels, margins, boosting
    )
    return _center_terms(intercept, main_effects + interactions, values)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values, at quantiles and in the widest gaps."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 4]
    lower_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_term(features: Sequence[int], edges: Sequence[np.ndarray]) -> Term:
    return Term(
        tuple(features),
        tuple(edges),
        np.zeros([len(axis_edges) + 1 for axis_edges in edges]),
    )


def _boost(
    terms: list[Term],
    weak_learner: WeakLearner,
    values: np.ndarray,
    labels: np.ndarray,
    margins: np.ndarray,
    boosting: Boosting,
) -> tuple[list[Term], np.ndarray]:
    """Run cyclic boosting with early stopping; return the terms and margins of the best round."""
    num_validation = len(labels) // _CONVERGENCE_CHECK_INTERVAL
    train = slice(num_validation, None)
    validation = slice(num_validation or None)

    def validation_loss(margins: np.ndarray) -> float:
        return np.logaddexp(
            0, np.where(labels[validation], -1, 1) * margins[validation]
        ).mean()

    cells_by_term = [term.cells(values) for term in terms]
    best = (terms, margins)
    best_loss = validation_loss(margins)
    rounds_since_best = 0
    for _ in range(boosting.rounds):
        updated_terms = []
        for term, cells in zip(terms, cells_by_term, strict=True):
            sums = _build_histogram(
                term,
                cells[train],
                _gradients_and_hessians(labels[train], margins[train]),
            )
            gain, step = weak_learner(sums, boosting)
            step *= boosting.rate if gain >= boosting.least_gain else 0
            updated_terms.append(term._replace(table=term.table + step))
            margins = margins + step.take(cells)
        terms, rounds_since_best = updated_terms, rounds_since_best + 1
        if (loss := validation_loss(margins)) < best_loss - _MIN_IMPROVEMENT:
            best = (terms, margins)
            best_loss = loss
            rounds_since_best = 0
        elif rounds_since_best >= boosting.patience:
            break
    return best


def _gradients_and_hessians(
    labels: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row negative gradient and Hessian of the log loss."""
    probabilities = sigmoid(margins)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histogram(
    term: Term, cells: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Sum the gradients and Hessians per cell of the term's table, stacked along the last axis."""
    sums = [np.bincount(cells, weights, term.table.size) for weights in grad_hess]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _leaf_gain(sums: np.ndarray, ridge: float) -> np.ndarray:
    """Return twice the log-likelihood gain of a leaf with these gradient and Hessian sums."""
    return np.square(sums[..., 0]) / (sums[..., 1] + ridge)


def _fit_tree(sums: np.ndarray, boosting: Boosting) -> tuple[float, np.ndarray]:
    """Greedily split one feature's bins into contiguous leaves, highest gain first."""

    def find_best_split(start: int, stop: int) -> tuple[float, int]:
        left_sums = sums[start:stop].cumsum(axis=0)
        scores = _leaf_gain(left_sums, boosting.ridge) + _leaf_gain(
            left_sums[-1] - left_sums, boosting.ridge
        )
        return scores.max() - scores[-1], start + int(scores.argmax()) + 1

    boundaries, total_gain = [0, len(sums)], 0.0
    for _ in range(boosting.leaves - 1):
        gain, split = max(find_best_split(*span) for span in pairwise(boundaries))
        if gain > 0:
            insort(boundaries, split)
            total_gain += gain
    return total_gain, _newton_steps(sums, [boundaries], boosting.ridge)


def _fit_interaction(sums: np.ndarray, boosting: Boosting) -> tuple[float, np.ndarray]:
    """Split two features once each, jointly, since either split alone may have no gain."""
    low_low = sums.cumsum(axis=0).cumsum(axis=1)
    high_low = low_low[-1:] - low_low
    low_high = low_low[:, -1:] - low_low
    high_high = low_low[-1, -1] - low_low - high_low - low_high
    scores = sum(
        _leaf_gain(leaf, boosting.ridge)
        for leaf in (low_low, high_low, low_high, high_high)
    )
    gain = scores.max() - scores[-1, -1]
    splits = np.unravel_index(scores.argmax(), scores.shape)
    boundaries = [
        [0, split + 1, size] for split, size in zip(splits, scores.shape, strict=True)
    ]
    return gain, _newton_steps(sums, boundaries, boosting.ridge)


def _newton_steps(
    sums: np.ndarray, boundaries: list[list[int]], ridge: float
) -> np.ndarray:
    """Return the Newton step of each cell's leaf, given the leaf boundaries along each axis."""
    steps = np.empty(sums.shape[:-1])
    for spans in product(*map(pairwise, boundaries)):
        leaf = tuple(slice(*span) for span in spans)
        gradient, hessian = sums[leaf].reshape(-1, 2).sum(axis=0)
        steps[leaf] = gradient / (hessian + ridge)
    return steps


def _center_terms(
    intercept: float, terms: list[Term], values: np.ndarray
) -> AdditiveModel:
    """Move each term's mean into the intercept, so table entries are relative to the average."""
    model = AdditiveModel(intercept, tuple(term for term in terms if term.table.any()))
    means = model.contributions(values).mean(axis=0)
    centered_terms = (
        t._replace(table=t.table - mean)
        for t, mean in zip(model.terms, means, strict=True)
    )
    return AdditiveModel(intercept + float(means.sum()), tuple(centered_terms))
