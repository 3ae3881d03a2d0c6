"""A generalized additive model: a sum of lookup tables over one or two binned features each."""

from typing import NamedTuple

import numpy as np


class Term(NamedTuple):
    """A lookup table with one axis per feature; a value equal to a bin edge falls in the lower bin."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of the feature matrix."""
        axes = zip(self.features, self.edges, strict=True)
        bins = [
            np.searchsorted(edges, feature_matrix[:, feature])
            for feature, edges in axes
        ]
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    """Models the log-odds as the ``intercept`` plus one entry from each term's lookup table."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def contributions(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log-odds, with shape ``(n_samples, n_terms)``."""
        term_scores = np.empty((len(feature_matrix), len(self.terms)))
        for column, term in enumerate(self.terms):
            term_scores[:, column] = term.table.take(term.cells(feature_matrix))
        return term_scores

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + self.contributions(feature_matrix).sum(axis=1))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
