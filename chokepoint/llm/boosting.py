"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. `penalty` is the L2 penalty on leaf values, and `min_leaf` is the minimum rows per leaf."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    penalty: float = 1.0
    min_leaf: int = 4


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row in heap order: node i has children 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the threshold. Nodes that do not split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Traversal is level by level, vectorized over samples and trees."""
        trees = np.arange(len(self.features))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit trees by minimizing log loss with Newton steps on quantile bins. With no samples, the model predicts 0.5."""
    n_internal = 2**params.depth - 1
    model = BoostedTrees(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, n_internal), np.intp),
        thresholds=np.full((params.trees, n_internal), np.inf),
        leaves=np.zeros((params.trees, n_internal + 1)),
    )
    if not len(samples):
        return model
    edges = np.array([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(upper_edges, column)
            for upper_edges, column in zip(edges, samples.T)
        ]
    )
    margins = np.full(len(samples), model.bias)
    sample_indices = np.arange(len(samples))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        predicted = _sigmoid(margins)
        gradients, hessians = labels - predicted, predicted * (1 - predicted)
        nodes = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                binned, nodes, n_nodes, gradients, hessians, params
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[level], thresholds[level] = feature, edges[feature, split_bin]
            nodes = 2 * nodes + (
                binned[feature[nodes], sample_indices] > split_bin[nodes]
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, weights, n_internal + 1)
            for weights in (gradients, hessians)
        )
        leaves[:] = (
            params.learning_rate * gradient_sums / (hessian_sums + params.penalty)
        )
        margins += leaves[nodes]
    return model


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each bin's upper edge, midway between a quantile and the next larger value. The last edge is infinite."""
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    distinct = np.append(np.unique(values), np.inf)
    return (
        quantiles + distinct[np.searchsorted(distinct, quantiles, side="right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and last left-side bin per node in a level. With no gain, all samples go left."""
    n_bins = params.bins
    flat_bins = nodes * n_bins + binned
    hist_weights = gradients, hessians, None
    histograms = [
        [np.bincount(bins, weights, n_nodes * n_bins) for bins in flat_bins]
        for weights in hist_weights
    ]
    left = np.reshape(histograms, (3, len(binned), n_nodes, n_bins)).cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        sums[0] ** 2 / (sums[1] + params.penalty) for sums in (left, right, parent)
    )
    gains = np.where(
        np.minimum(left[2], right[2]) >= params.min_leaf,
        left_score + right_score - parent_score,
        0,
    )
    gains = gains.transpose(1, 0, 2).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), n_bins)
    return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, n_bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
