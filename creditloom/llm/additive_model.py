"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

Lou et al., "Accurate Intelligible Models with Pairwise Interactions", KDD 2013.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from creditloom.llm.arrays import sigmoid


@dataclass(frozen=True)
class AdditiveParams:
    """Hyperparameters for feature binning, boosting cycles and tree fitting."""

    bins: int = 64
    cycles: int = 60
    pairs: int = 6
    pair_cycles: int = 30
    depth: int = 2
    learning_rate: float = 0.15
    l2: float = 1.0


class Term(NamedTuple):
    """A lookup table of log-odds, indexed by the bins of one feature or a feature pair."""

    features: tuple[int, ...]
    table: np.ndarray

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return each sample's flat table index, given bin indices with one row per feature."""
        return np.ravel_multi_index(bins[list(self.features)], self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are the intercept plus one table lookup per term."""

    edges: list[np.ndarray]
    intercept: float
    terms: list[Term]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for a matrix of shape ``(n_features, n_samples)``."""
        bins = _bin_features(features, self.edges)
        margins = np.full(bins.shape[1], self.intercept)
        for term in self.terms:
            margins += term.table.ravel()[term.cells(bins)]
        return sigmoid(margins)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: AdditiveParams = AdditiveParams()
) -> AdditiveModel:
    """Fit a main effect per row of ``features``, then the pairs that best explain the residuals.

    With no samples the model predicts 0.5. With a single class it predicts the smoothed base rate.
    """
    edges = [_edges(values, params.bins) for values in features]
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(edges, intercept, [])
    bins = _bin_features(features, edges)
    margins = np.full(len(labels), intercept)

    def init_term(*feature_indices: int) -> Term:
        return Term(
            feature_indices,
            np.zeros([len(edges[feature]) + 1 for feature in feature_indices]),
        )

    main_effects = [init_term(feature) for feature in range(len(features))]
    _boost_terms(main_effects, bins, labels, margins, params.cycles, params)

    derivatives = _loss_derivatives(labels, margins)
    pairs = [init_term(*pair) for pair in combinations(range(len(features)), 2)]
    pairs.sort(
        key=lambda pair: -_interaction_gains(
            _build_histogram(pair, pair.cells(bins), derivatives), params.l2
        ).max()
    )
    pairs = pairs[: params.pairs]
    _boost_terms(pairs, bins, labels, margins, params.pair_cycles, params)
    return AdditiveModel(edges, intercept, main_effects + pairs)


def _boost_terms(
    terms: list[Term],
    bins: np.ndarray,
    labels: np.ndarray,
    margins: np.ndarray,
    cycles: int,
    params: AdditiveParams,
) -> None:
    """Fit a shallow tree per term, round-robin, updating its table and ``margins`` in place."""
    cells_by_term = [term.cells(bins) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term):
            histogram = _build_histogram(
                term, cells, _loss_derivatives(labels, margins)
            )
            step = params.learning_rate * _fit_tree_update(
                histogram, params.depth, params.l2
            )
            term.table[...] += step
            margins += step.ravel()[cells]


def _fit_tree_update(histogram: np.ndarray, depth: int, l2: float) -> np.ndarray:
    """Fit a greedy tree to the histogram and return the Newton step for each cell."""
    axes = range(1, histogram.ndim)
    total = histogram.sum(axis=tuple(axes))
    best_gain, best_split = _gain(total, l2), None
    for axis in axes if depth else ():
        left = histogram.sum(
            axis=tuple(other for other in axes if other != axis)
        ).cumsum(axis=1)[:, :-1]
        gains = _gain(left, l2) + _gain(total[:, None] - left, l2)
        if len(axes) == 2 and depth > 1:
            # A pure interaction has no gain on either feature alone, so the first split looks ahead.
            gains = _interaction_gains(histogram, l2).max(axis=2 - axis)[:-1]
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = (axis, int(gains.argmax()) + 1)
    if best_split is None:
        return np.full(histogram.shape[1:], total[0] / (total[1] + l2))
    axis, split_index = best_split
    child_updates = [
        _fit_tree_update(child, depth - 1, l2)
        for child in np.split(histogram, [split_index], axis)
    ]
    return np.concatenate(child_updates, axis - 1)


def _interaction_gains(histogram: np.ndarray, l2: float) -> np.ndarray:
    """Return, for each cell, the gain from splitting both features after that cell."""
    cumulative = histogram.cumsum(axis=1).cumsum(axis=2)
    upper = cumulative[:, :, -1:]
    left = cumulative[:, -1:, :]
    total = cumulative[:, -1:, -1:]
    quadrants = (
        cumulative,
        upper - cumulative,
        left - cumulative,
        total - upper - left + cumulative,
    )
    return sum(_gain(quadrant, l2) for quadrant in quadrants)


def _gain(sums: np.ndarray, l2: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + l2)


def _loss_derivatives(
    labels: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient (residual) and Hessian of the logistic loss for each sample."""
    probabilities = sigmoid(margins)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histogram(
    term: Term, cells: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    sums = [
        np.bincount(cells, derivative, term.table.size) for derivative in derivatives
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute bin edges between distinct values: half at quantiles, half at the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_ranks = np.linspace(0, len(values), max_bins // 2, endpoint=False)[1:]
    split_indices = np.searchsorted(counts.cumsum(), quantile_ranks)
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: max_bins // 2]
    split_indices = np.union1d(
        split_indices[split_indices < len(distinct) - 1], gap_indices
    )
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(edges, features)
        ]
    )
