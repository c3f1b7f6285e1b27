"""Histogram-based gradient-boosted decision trees for binary classification, stored as flat arrays.

Each feature is discretized once into at most 256 bins. The best split for a node is then computed from
the per-bin sums of the log loss gradients and Hessians (Friedman, 2001; Ke et al., 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `ridge` is added to each leaf's Hessian sum; a split's gain must exceed `min_gain`."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    min_leaf_rows: int = 3
    min_gain: float = 0.5
    ridge: float = 1.0

    def __post_init__(self):
        if not 2 <= self.bins <= 256 or self.ridge <= 0:
            raise ValueError("There must be 2 to 256 bins, and a positive ridge.")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per array row, where node i has children 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the node's threshold. Unsplit nodes have an infinite
    threshold, so every sample descends to the same depth and traversal can be vectorized.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of feature values."""
        batches = np.split(values, range(_BATCH_SIZE, len(values), _BATCH_SIZE))
        return _sigmoid(
            self.prior
            + np.concatenate([self._sum_of_leaves(batch) for batch in batches])
        )

    def _sum_of_leaves(self, values: np.ndarray) -> np.ndarray:
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(values), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            feature_values = np.take_along_axis(
                values, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - n_internal].sum(axis=1)


def compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return the upper edges of `bins` quantile bins, at midpoints between values. Unused edges are infinite."""
    distinct, counts = np.unique(values, return_counts=True)
    cuts = np.arange(len(distinct))
    if len(distinct) > bins:
        cuts = np.unique(
            np.searchsorted(np.cumsum(counts), np.arange(1, bins) * len(values) / bins)
        )
    cuts = cuts[cuts < len(distinct) - 1]
    return np.r_[
        (distinct[cuts].astype(float) + distinct[cuts + 1]) / 2,
        np.full(bins - len(cuts), np.inf),
    ]


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad: np.ndarray,
    hess: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left bin for each node in a level. All bins go left if the gain is too low."""
    size = n_nodes * params.bins
    offsets = nodes * params.bins
    indices = (offsets + column for column in binned)
    histograms = np.array(
        [
            [np.bincount(idx, weights, size) for weights in (grad, hess, None)]
            for idx in indices
        ]
    )
    left = (
        histograms.reshape(len(binned), 3, n_nodes, params.bins)
        .transpose(1, 2, 0, 3)
        .cumsum(axis=3)
    )
    total = left[..., -1:]
    right = total - left

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.ridge) / 2

    is_valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(
        is_valid, leaf_score(left) + leaf_score(right) - leaf_score(total), -np.inf
    ).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(
        gains.max(axis=1) > params.min_gain, split_bin, params.bins - 1
    )


def fit_forest(
    values: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Train an ensemble on finite feature `values` and 0/1 `labels`. With no training rows, it always predicts 0.5."""
    edges = np.array([compute_bin_edges(column, params.bins) for column in values.T])
    binned = np.array(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(edges, values.T)
        ],
        np.uint8,
    )
    n_internal = 2**params.depth - 1
    rows = np.arange(len(labels))
    features = np.zeros((params.trees, n_internal), np.intp)
    thresholds = np.zeros((params.trees, n_internal))
    leaves = np.zeros((params.trees, n_internal + 1))
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(labels), prior)
    for tree in range(params.trees):
        probs = _sigmoid(logits)
        grad = probs - labels
        hess = probs * (1 - probs)
        nodes = np.zeros(len(labels), np.intp)
        for n_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                binned, nodes, n_nodes, grad, hess, params
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[tree, level], thresholds[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            nodes = 2 * nodes + (binned[feature[nodes], rows] > split_bin[nodes])
        steps = np.bincount(nodes, grad, n_internal + 1) / (
            np.bincount(nodes, hess, n_internal + 1) + params.ridge
        )
        leaves[tree] = -params.learning_rate * steps
        logits += leaves[tree, nodes]
    return TreeEnsemble(features, thresholds, leaves, prior)
