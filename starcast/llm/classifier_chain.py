"""A classifier chain of logistic regressions over sparse binary features (Read et al., 2011).

Each link predicts one label from the features and the probabilities predicted by earlier links.
Training uses out-of-fold probabilities to avoid label leakage, so the weight a link gives to its
predecessors reflects their performance on unseen rows.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

from starcast.llm.arrays import sums

FEATURE_BITS = 22

NUM_FOLDS = 5

# Feature selection threshold on the likelihood-ratio statistic between a feature and the label.
# It is high enough that unrelated features rarely reach it by chance.
MIN_ASSOCIATION = 14.0

# Each weight is shrunk towards this fraction of its log ratio, less strongly for larger ratios.
NAIVE_BAYES_WEIGHT = 0.4
RIDGE = 4.0

# The intercept and the weights of earlier links are only weakly regularised.
WEAK_RIDGE = 0.1

# The fit has converged when every coordinate-wise update is smaller than this.
TOLERANCE = 1e-7

# Conjugate gradient stops once the residual of a Newton step falls to this fraction of its start.
CG_RELATIVE_TOLERANCE = 0.01


class SparseRows(NamedTuple):
    """Sparse binary rows, stored as the concatenated distinct feature indices of each row."""

    features: np.ndarray
    lengths: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        return SparseRows(self.features[mask.repeat(self.lengths)], self.lengths[mask])


class ChainLink(NamedTuple):
    """`weights` has one entry per feature, then one per earlier link, then the intercept."""

    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, rows: SparseRows, prev_probs: np.ndarray) -> np.ndarray:
        selected = np.isin(rows.features, self.features, kind="table")
        feature_weights = self.weights[
            np.searchsorted(self.features, rows.features[selected])
        ]
        chain_logits = prev_probs @ self.weights[len(self.features) : -1]
        return _sigmoid(
            sums(feature_weights, sums(selected, rows.lengths))
            + chain_logits
            + self.weights[-1]
        )


class _DesignMatrix(NamedTuple):
    """A design matrix of `width` sparse binary columns followed by dense columns."""

    ones: SparseRows
    width: int
    dense: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        sparse_product = sums(weights[self.ones.features], self.ones.lengths)
        return sparse_product + self.dense @ weights[self.width :]

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return each column's sum of entries raised to `power`, weighted by `row_weights`."""
        sparse_sums = np.bincount(
            self.ones.features, row_weights.repeat(self.ones.lengths), self.width
        )
        return np.append(sparse_sums, row_weights @ self.dense**power)


def fit_chain(
    rows: SparseRows, labels: np.ndarray, folds: np.ndarray
) -> list[ChainLink]:
    """Fit one link per column of `labels`, which holds 0, 1, or NaN for a missing label."""
    links = []
    prev_probs = np.empty((len(labels), 0))
    for target in labels.T:
        labelled = ~np.isnan(target)
        links.append(
            _fit_link(rows.where(labelled), prev_probs[labelled], target[labelled])
        )
        if len(links) < labels.shape[1]:
            prev_probs = np.column_stack(
                [prev_probs, predict_out_of_fold(rows, prev_probs, target, folds)]
            )
    return links


def predict_chain(links: list[ChainLink], rows: SparseRows) -> np.ndarray:
    """Return the predicted probability of each label, with one column per link."""
    probs = np.empty((len(rows.lengths), 0))
    for link in links:
        probs = np.column_stack([probs, link.probabilities(rows, probs)])
    return probs


def predict_out_of_fold(
    rows: SparseRows, prev_probs: np.ndarray, target: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a link trained on the other folds."""
    probs = np.empty(len(target))
    for fold in np.unique(folds):
        held_out = folds == fold
        train = (folds != fold) & ~np.isnan(target)
        link = _fit_link(rows.where(train), prev_probs[train], target[train])
        probs[held_out] = link.probabilities(rows.where(held_out), prev_probs[held_out])
    return probs


def _fit_link(
    rows: SparseRows, prev_probs: np.ndarray, target: np.ndarray
) -> ChainLink:
    """Fit a logistic regression by Newton's method, shrunk towards naive Bayes weights.

    The prior (Wang and Manning, 2012) gives weight to all informative words, even if a few would
    separate the training set. Feature weights are non-negative because a label marks content that
    is present in a text, so padding the text with benign words cannot suppress a detection.
    """
    features, log_ratios = _select_features(rows, target > 0)
    selected = np.isin(rows.features, features, kind="table")
    sparse_rows = SparseRows(
        np.searchsorted(features, rows.features[selected]), sums(selected, rows.lengths)
    )
    design = _DesignMatrix(
        sparse_rows, len(features), np.column_stack([prev_probs, np.ones(len(target))])
    )

    num_dense = design.dense.shape[1]
    prior = np.append(NAIVE_BAYES_WEIGHT * log_ratios, np.zeros(num_dense))
    ridge = np.append(RIDGE / log_ratios**2, np.full(num_dense, WEAK_RIDGE))
    lower_bounds = np.append(np.zeros(len(features)), np.full(num_dense, -np.inf))
    return ChainLink(
        features, _minimize_log_loss(design, target, prior, ridge, lower_bounds)
    )


def _minimize_log_loss(
    design: _DesignMatrix,
    target: np.ndarray,
    prior: np.ndarray,
    ridge: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Minimise the penalised log loss subject to `lower_bounds` on the weights.

    Uses the projected Newton method (Bertsekas, 1982). The Hessian is never formed, so memory and
    the cost of a Hessian-vector product are linear in the size of the design matrix.
    """

    def loss(weights: np.ndarray) -> float:
        row_losses = np.logaddexp(0, (1 - 2 * target) * design.times(weights))
        return row_losses.sum() + ridge @ (weights - prior) ** 2 / 2

    def apply_hessian(vector: np.ndarray) -> np.ndarray:
        return design.column_sums(variance * design.times(vector)) + ridge * vector

    weights = np.zeros(len(prior))
    while True:
        probs = _sigmoid(design.times(weights))
        variance = probs * (1 - probs)
        neg_gradient = design.column_sums(target - probs) - ridge * (weights - prior)
        hessian_diag = design.column_sums(variance, power=2) + ridge
        diag_step = neg_gradient / hessian_diag
        if np.abs(np.maximum(diag_step, lower_bounds - weights)).max() < TOLERANCE:
            return weights

        free = weights + diag_step > lower_bounds
        step = np.where(
            free,
            _conjugate_gradient(apply_hessian, neg_gradient, free / hessian_diag),
            diag_step,
        )
        trials = (
            np.maximum(weights + step / 2**halvings, lower_bounds)
            for halvings in range(53)
        )
        current_loss = loss(weights)
        new_weights = next(
            (trial for trial in trials if loss(trial) < current_loss), None
        )
        if new_weights is None:
            return weights
        weights = new_weights


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve `matvec(x) = rhs` by conjugate gradient with a diagonal preconditioner.

    Variables whose `preconditioner` entry is 0 stay fixed at 0.
    """
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = preconditioner * rhs
    norm_sq = residual @ direction
    threshold = CG_RELATIVE_TOLERANCE**2 * norm_sq
    while norm_sq > threshold:
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        norm_sq, prev_norm_sq = residual @ (preconditioner * residual), norm_sq
        direction = preconditioner * residual + norm_sq / prev_norm_sq * direction
    return solution


def _select_features(
    rows: SparseRows, is_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features positively associated with the label, and their log ratios."""
    pos_mask = is_positive.repeat(rows.lengths)
    features, pos_counts = np.unique(rows.features[pos_mask], return_counts=True)
    neg_counts = np.bincount(rows.features[~pos_mask], minlength=2**FEATURE_BITS)[
        features
    ]
    pos_rate = (pos_mask.sum() + 0.5) / (len(pos_mask) + 1)

    def g_test_term(count: np.ndarray, expected_rate: float) -> np.ndarray:
        return count * np.log(
            np.maximum(count, 1) / ((pos_counts + neg_counts) * expected_rate)
        )

    log_ratios = np.log(
        (pos_counts + pos_rate)
        / (neg_counts + 1 - pos_rate)
        * (1 - pos_rate)
        / pos_rate
    )
    association = (
        2
        * (g_test_term(pos_counts, pos_rate) + g_test_term(neg_counts, 1 - pos_rate))
        * (log_ratios > 0)
    )
    selected = association >= MIN_ASSOCIATION
    return features[selected], log_ratios[selected]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
