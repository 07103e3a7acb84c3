"""A generalised additive model with pairwise interactions, stored as lookup tables over binned features.

Shallow single-feature trees are fitted by cyclic boosting and summed into each feature's table. The feature
pairs that best explain the residuals get two-dimensional tables in the same way (Lou, Caruana, Gehrke and
Hooker, "Accurate intelligible models with pairwise interactions", 2013). A score is a sum of table lookups.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BinRegion = tuple[slice, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for table and tree size, boosting cycles, learning rate and regularisation."""

    n_bins: int = 64
    n_pair_bins: int = 16
    n_pairs: int = 6
    n_cycles: int = 120
    n_pair_cycles: int = 40
    tree_depth: int = 2
    learning_rate: float = 0.03
    ridge: float = 5.0


@dataclass
class Term:
    """A lookup table of per-bin log-odds contributions for one feature or feature pair."""

    features: tuple[int, ...]
    cuts: list[np.ndarray]
    table: np.ndarray

    @classmethod
    def flat(cls, values: np.ndarray, features: tuple[int, ...], n_bins: int) -> "Term":
        bin_edges = [
            _compute_bin_edges(values[:, feature], n_bins) for feature in features
        ]
        return cls(
            features, bin_edges, np.zeros([len(edges) + 1 for edges in bin_edges])
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def totals(self, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(cells, weights, self.table.size).reshape(self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        return sum(
            (term.table.take(term.cells(values)) for term in self.terms),
            np.full(len(values), self.intercept),
        )

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        return _logistic(self.log_odds(values))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return quantile bin edges, each shifted halfway to the next distinct value."""
    distinct = np.unique(values)
    lower_idx = np.unique(
        np.searchsorted(
            distinct, np.quantile(values, np.arange(n_bins) / n_bins, method="lower")
        )
    )
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _find_best_split(
    residuals: np.ndarray, curvatures: np.ndarray, ridge: float
) -> tuple[BinRegion, BinRegion] | None:
    """Return the two regions of the histogram split that most reduces the loss, or None if no split does."""
    best_gain = residuals.sum() ** 2 / (curvatures.sum() + ridge)
    best_split = None
    for axis in (axis for axis, size in enumerate(residuals.shape) if size > 1):
        other_axes = tuple(other for other in range(residuals.ndim) if other != axis)
        cum_resid = residuals.sum(other_axes).cumsum()
        cum_curv = curvatures.sum(other_axes).cumsum()
        gains = cum_resid**2 / (cum_curv + ridge) + (
            cum_resid[-1] - cum_resid
        ) ** 2 / (cum_curv[-1] - cum_curv + ridge)
        split_idx = gains[:-1].argmax()
        if gains[split_idx] > best_gain:
            prefix = (slice(None),) * axis
            best_gain = gains[split_idx]
            best_split = (
                (*prefix, slice(split_idx + 1)),
                (*prefix, slice(split_idx + 1, None)),
            )
    return best_split


def _fit_tree(
    residuals: np.ndarray, curvatures: np.ndarray, depth: int, ridge: float
) -> np.ndarray:
    """Fit a greedy tree to the histograms and return its Newton step as a table of the same shape."""
    step = np.full(residuals.shape, residuals.sum() / (curvatures.sum() + ridge))
    for region in (depth and _find_best_split(residuals, curvatures, ridge)) or ():
        step[region] = _fit_tree(
            residuals[region], curvatures[region], depth - 1, ridge
        )
    return step


def _compute_quadrant_gains(
    residuals: np.ndarray, curvatures: np.ndarray, ridge: float
) -> np.ndarray:
    """Return the gain from splitting into four quadrants after each (row, column) position."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(0).cumsum(1)
        top, left = top_left[:, -1:], top_left[-1:]
        return np.stack(
            [
                top_left,
                top - top_left,
                left - top_left,
                top_left[-1, -1] - top - left + top_left,
            ]
        )

    return (sum_quadrants(residuals) ** 2 / (sum_quadrants(curvatures) + ridge)).sum(
        axis=0
    )


def _fit_interaction_tree(
    residuals: np.ndarray, curvatures: np.ndarray, depth: int, ridge: float
) -> np.ndarray:
    """Fit a tree whose root split looks ahead to the other feature, as a pure interaction has no single-split gain."""
    split_idx = (
        _compute_quadrant_gains(residuals, curvatures, ridge).max(axis=1).argmax() + 1
    )
    regions = (slice(split_idx), slice(split_idx, None))
    return np.concatenate(
        [
            _fit_tree(residuals[region], curvatures[region], depth - 1, ridge)
            for region in regions
        ]
    )


def _compute_loss_derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    predicted = _logistic(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _boost(
    terms: list[Term],
    n_cycles: int,
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
) -> None:
    """Run cyclic boosting over ``terms``, updating their tables and the per-row ``log_odds`` in place."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(n_cycles):
        for term, cells in zip(terms, cells_by_term):
            histograms = [
                term.totals(cells, derivative)
                for derivative in _compute_loss_derivatives(labels, log_odds)
            ]
            fit_fn = _fit_interaction_tree if len(term.features) == 2 else _fit_tree
            step = config.learning_rate * fit_fn(
                *histograms, config.tree_depth, config.ridge
            )
            term.table += step
            log_odds += step.take(cells)


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to 0/1 ``labels`` from a matrix of finite ``values``. With no rows, the model always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(labels) == 0:
        return AdditiveModel(intercept, [])
    features = range(values.shape[1])
    log_odds = np.full(len(labels), intercept)
    main_effects = [
        Term.flat(values, (feature,), config.n_bins) for feature in features
    ]
    _boost(main_effects, config.n_cycles, values, labels, log_odds, config)

    derivatives = _compute_loss_derivatives(labels, log_odds)

    def score_interaction(pair: Term) -> float:
        cells = pair.cells(values)
        return _compute_quadrant_gains(
            *(pair.totals(cells, derivative) for derivative in derivatives),
            config.ridge
        ).max()

    candidates = (
        Term.flat(values, pair, config.n_pair_bins)
        for pair in combinations(features, 2)
    )
    interactions = sorted(candidates, key=score_interaction, reverse=True)[
        : config.n_pairs
    ]
    _boost(interactions, config.n_pair_cycles, values, labels, log_odds, config)
    return AdditiveModel(intercept, main_effects + interactions)
