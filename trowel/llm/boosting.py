"""Histogram-based gradient boosting for binary classification, with the trees flattened into arrays.

Every tree is complete, so node i has the children 2i + 1 and 2i + 2 and needs no pointers. A node that does not split
has an infinite threshold and sends every row left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BATCH_ROWS = 4096


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 120
    depth: int = 4
    learning_rate: float = 0.08
    bins: int = 64
    min_leaf_rows: int = 3
    ridge: float = 2.0
    # Fraction of features sampled per tree, so that no single feature dominates a group of correlated ones.
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with one row per tree: split ``features`` and ``thresholds``, and log odds in ``leaves``."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row. Traversal is vectorised over rows and trees per level."""
        tree_ids = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        margins = np.full(len(feature_matrix), self.prior)
        for start in range(0, len(feature_matrix), _BATCH_ROWS):
            batch = feature_matrix[start : start + _BATCH_ROWS]
            nodes = np.zeros((len(batch), len(tree_ids)), np.intp)
            for _ in range(n_internal.bit_length()):
                values = np.take_along_axis(
                    batch, self.features[tree_ids, nodes], axis=1
                )
                nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
            margins[start : start + _BATCH_ROWS] += self.leaves[
                tree_ids, nodes - n_internal
            ].sum(axis=1)
        return _logistic(margins)


def fit_forest(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a forest to ``labels`` in [0, 1] by Newton steps on the log loss. With no training rows it predicts 0.5."""
    n_rows, n_features = feature_matrix.shape
    edges = np.array([_bin_edges(column, params.bins) for column in feature_matrix.T])
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, feature_matrix.T)],
        np.min_scalar_type(params.bins),
    )
    prior = float(np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1)))
    n_internal = 2**params.depth - 1
    shape = (params.trees, n_internal)
    forest = Forest(
        prior,
        np.zeros(shape, np.intp),
        np.zeros(shape),
        np.zeros((params.trees, n_internal + 1)),
    )

    rng = np.random.default_rng(params.seed)
    margins = np.full(n_rows, prior)
    row_ids = np.arange(n_rows)
    for tree in range(params.trees):
        predicted = _logistic(margins)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        sampled_features = rng.permutation(n_features)[
            : max(round(n_features * params.feature_share), 1)
        ]
        nodes = np.zeros(n_rows, np.intp)
        for n_nodes in (2**level for level in range(params.depth)):
            gains = [
                _split_gains(binned[i], nodes, n_nodes, residuals, hessians, params)
                for i in sampled_features
            ]
            best_indexes, split_bins = np.divmod(
                np.hstack(gains).argmax(axis=1), params.bins
            )
            split_features = sampled_features[best_indexes]
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = split_features
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                split_features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[split_features[nodes], row_ids] > split_bins[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, weights, n_internal + 1)
            for weights in (residuals, hessians)
        )
        forest.leaves[tree] = (
            params.learning_rate * residual_sums / (hessian_sums + params.ridge)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges of approximate quantile bins, midway between observed values. Unused edges are infinite."""
    distinct, counts = np.unique(values.astype(np.float64), return_counts=True)
    cut_indexes = np.unique(
        np.searchsorted(counts.cumsum(), np.arange(1, n_bins) * len(values) / n_bins)
    )
    cut_indexes = cut_indexes[cut_indexes < len(distinct) - 1]
    return np.pad(
        (distinct[cut_indexes] + distinct[cut_indexes + 1]) / 2,
        (0, n_bins - len(cut_indexes)),
        constant_values=np.inf,
    )


def _split_gains(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> np.ndarray:
    """Return the gain from splitting after each bin of a feature, per node in a level. The last bin means no split."""
    histogram_indexes = nodes * params.bins + binned
    row_counts, residual_sums, hessian_sums = (
        np.bincount(histogram_indexes, weights, n_nodes * params.bins)
        .reshape(n_nodes, -1)
        .cumsum(axis=1)
        for weights in (None, residuals, hessians)
    )
    left_scores = residual_sums**2 / (hessian_sums + params.ridge)
    right_scores = (residual_sums[:, -1:] - residual_sums) ** 2 / (
        hessian_sums[:, -1:] - hessian_sums + params.ridge
    )
    gains = np.where(
        np.minimum(row_counts, row_counts[:, -1:] - row_counts) >= params.min_leaf_rows,
        left_scores + right_scores - left_scores[:, -1:],
        -1,
    )
    gains[:, -1] = 0
    return gains
