"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

Features are binned, and each model term is a lookup table over the bins of one or two features. The tables
are trained by cyclic boosting: each in turn is updated with a shallow tree fitted to the histogram of current
gradients and Hessians, scaled by the learning rate. Scoring sums one entry from each table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

MAIN_BINS = 96
PAIR_BINS = 12
LEARNING_RATE = 0.08
LEAF_PENALTY = 2.0

# Prior probability of label 1, weighted as one example. A model with no training data predicts this value.
PRIOR = 0.9


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds with one axis per feature, binned by `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, values[:, i])
            for i, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(values)]
        return _sigmoid(log_odds)


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, n_cycles: int = 80, n_pairs: int = 6
) -> AdditiveModel:
    """Fit main effects to 0/1 labels, then fit the pairwise interactions that best explain the residuals."""
    positive_rate = (labels.sum() + PRIOR) / (len(labels) + 1)
    intercept = float(np.log(positive_rate / (1 - positive_rate)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, ())

    log_odds = np.full(len(labels), intercept)
    features = range(values.shape[1])
    main_edges, pair_edges = (
        [_compute_bin_edges(values[:, i], n_bins) for i in features]
        for n_bins in (MAIN_BINS, PAIR_BINS)
    )
    main_terms = [_init_term((i,), main_edges) for i in features]
    _boost(main_terms, _fit_interval_tree, values, labels, log_odds, n_cycles)

    grad_hess = _gradients_and_hessians(labels, log_odds)
    pair_terms = [_init_term(pair, pair_edges) for pair in combinations(features, 2)]
    pair_terms.sort(
        key=lambda term: -_quadrant_gains(
            _histogram(term, term.cells(values), grad_hess)
        ).max()
    )
    _boost(pair_terms[:n_pairs], _fit_quadrant_tree, values, labels, log_odds, n_cycles)
    return AdditiveModel(intercept, (*main_terms, *pair_terms[:n_pairs]))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Combine quantile edges for dense regions with equal-width edges for the gaps between clusters."""
    quantiles = np.quantile(values, np.linspace(0, 1, n_bins + 1)[1:-1])
    return np.unique(
        np.concatenate(
            [quantiles, np.linspace(values.min(), values.max(), n_bins // 2 + 1)[1:-1]]
        )
    )


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    return Term(
        features,
        tuple(edges[i] for i in features),
        np.zeros([len(edges[i]) + 1 for i in features]),
    )


def _boost(
    terms: list[Term],
    fit_tree: Callable[[np.ndarray], np.ndarray],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_cycles: int,
) -> None:
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(n_cycles):
        for term, cells in zip(terms, cells_by_term, strict=True):
            update = LEARNING_RATE * fit_tree(
                _histogram(term, cells, _gradients_and_hessians(labels, log_odds))
            )
            term.table[...] += update
            log_odds += update.ravel()[cells]


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of the log loss for each example."""
    predicted = _sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _histogram(
    term: Term, cells: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in grad_hess
        ]
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + LEAF_PENALTY)


def _fit_leaf(histogram: np.ndarray) -> np.ndarray:
    return np.full(
        histogram.shape[1:], histogram[0].sum() / (histogram[1].sum() + LEAF_PENALTY)
    )


def _fit_interval_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    if depth == 0 or histogram.shape[1] == 1:
        return _fit_leaf(histogram)
    left_sums = np.cumsum(histogram, axis=1)
    gains = _gain(left_sums[:, :-1]) + _gain(left_sums[:, -1:] - left_sums[:, :-1])
    # Splits within a run of empty bins have equal gain. Choose the middle one to maximize the margin.
    best_splits = np.flatnonzero(gains == gains.max())
    split = best_splits[len(best_splits) // 2] + 1
    return np.concatenate(
        [
            _fit_interval_tree(child, depth - 1)
            for child in np.split(histogram, [split], axis=1)
        ]
    )


def _quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the total gain of the four quadrants for every combination of one split per axis."""
    sums = histogram.cumsum(axis=1).cumsum(axis=2)
    top_left = sums[:, :-1, :-1]
    top = sums[:, :-1, -1:]
    left = sums[:, -1:, :-1]
    total = sums[:, -1:, -1:]
    return sum(
        map(
            _gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )


def _fit_quadrant_tree(histogram: np.ndarray) -> np.ndarray:
    gains = _quadrant_gains(histogram)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    halves = np.split(histogram, [row + 1], axis=1)
    return np.block(
        [
            [_fit_leaf(quadrant) for quadrant in np.split(half, [column + 1], axis=2)]
            for half in halves
        ]
    )
