"""Non-negative positive-unlabelled learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Unlabelled text is a mixture of both classes. The negative risk is estimated by treating it all as
negative and subtracting the positives' contribution, weighted by the class ``prior``. A flexible
model can push that estimate below zero by overfitting the positives; its gradient is then reversed.
"""

from typing import NamedTuple

import numpy as np

_STEPS, _STEP_SIZE, _DECAY = 400, 0.05, 1e-5
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999


class SparseExamples(NamedTuple):
    """A sparse matrix in COO format. ``positive`` flags each row as positive or unlabelled."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    positive: np.ndarray


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of ``prior * positive risk + |negative risk|`` with respect to the margins.

    The positive risk uses the logistic loss, whose gradient does not vanish on false negatives. The
    negative risk uses the bounded sigmoid loss, so that no single example can push it below zero.
    """
    scores = sigmoid(margins)
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    sign = 1 if negative_weights @ scores >= 0 else -1
    return positive_weights * (scores - 1) + sign * negative_weights * scores * (
        1 - scores
    )


def fit_linear(
    examples: SparseExamples, num_features: int, prior: float
) -> tuple[np.ndarray, float]:
    """Fit a linear classifier with full-batch Adam and return its weights and bias.

    Weights are constrained to be non-negative, so no word can offset the evidence from others.
    """
    rows, columns, values, is_positive = examples
    parameters = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    weights = parameters[:num_features]
    first_moment = np.zeros(num_features + 1)
    second_moment = np.zeros(num_features + 1)
    for step in range(1, _STEPS + 1):
        margins = (
            np.bincount(rows, values * weights[columns], len(is_positive))
            + parameters[-1]
        )
        margin_gradients = risk_gradients(margins, is_positive, prior)
        weight_gradients = (
            np.bincount(columns, values * margin_gradients[rows], num_features)
            + _DECAY * weights
        )
        gradient = np.append(weight_gradients, margin_gradients.sum())
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_MOMENTUM) * (gradient**2 - second_moment)
        gradient_rms = np.sqrt(second_moment / (1 - _SQUARE_MOMENTUM**step)) + 1e-8
        learning_rate = _STEP_SIZE * (1 - step / (_STEPS + 1))
        parameters -= (
            learning_rate * first_moment / (1 - _MOMENTUM**step) / gradient_rms
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])
