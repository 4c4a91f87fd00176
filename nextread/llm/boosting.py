"""Gradient-boosted trees for binary classification.

Trees are stored as plain arrays, so the task that parses a page can also score its nodes. MLlib would
require exploding the nodes into rows and regrouping them by page for decoding.
"""

from dataclasses import dataclass

import numpy as np

BINS = 32
LEARNING_RATE = 0.3
# Added to each leaf's Hessian sum to shrink leaves with few rows towards 0.
L2_REGULARISATION = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order. A row goes right when its feature value exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each row."""
        n_internal = self.features.shape[1]
        flat_values = matrix.ravel()
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        total = np.zeros(len(matrix))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.zeros(len(matrix), np.intp)
            for _ in range(n_internal.bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (flat_values[row_offsets + features[nodes]] > thresholds[nodes])
                )
            total += leaves[nodes - n_internal]
        return total


def fit_boosted_trees(
    matrix: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int = 0
) -> BoostedTrees:
    """Fit trees on quantile bins by Newton boosting with logistic loss, sampling half of the features per tree."""
    bin_edges = np.array(
        [
            np.quantile(column, np.arange(1, BINS + 1) / BINS, method="lower")
            for column in matrix.T
        ]
    )
    bins = np.array(
        [
            np.searchsorted(edges, column).astype(np.uint8)
            for edges, column in zip(bin_edges, matrix.T)
        ]
    )
    n_internal = 2**depth - 1
    rng = np.random.default_rng(seed)
    splits = np.zeros((trees, n_internal), np.intp), np.zeros(
        (trees, n_internal), matrix.dtype
    )
    model = BoostedTrees(*splits, np.zeros((trees, n_internal + 1)))
    log_odds = np.zeros(len(matrix))
    rows = np.arange(len(matrix))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probabilities = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        sampled_features = rng.permutation(len(bins))[: (len(bins) + 1) // 2]
        nodes = np.zeros(len(matrix), np.intp)
        for n_nodes in (2**level for level in range(depth)):
            gains = [
                _compute_split_gains(
                    nodes * BINS + bins[feature], n_nodes, residuals, hessians
                )
                for feature in sampled_features
            ]
            best_indices, split_bins = np.divmod(np.hstack(gains).argmax(axis=1), BINS)
            level, split_features = (
                slice(n_nodes - 1, 2 * n_nodes - 1),
                sampled_features[best_indices],
            )
            features[level], thresholds[level] = (
                split_features,
                bin_edges[split_features, split_bins],
            )
            nodes = 2 * nodes + (bins[split_features[nodes], rows] > split_bins[nodes])
        residual_sums, hessian_sums = (
            np.bincount(nodes, values, len(leaves)) for values in (residuals, hessians)
        )
        leaves[:] = LEARNING_RATE * residual_sums / (hessian_sums + L2_REGULARISATION)
        log_odds += leaves[nodes]
    return model


def _compute_split_gains(
    node_bins: np.ndarray, n_nodes: int, residuals: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Compute the gain from splitting each node after each bin of one feature."""
    left_residual, left_hessian = (
        np.bincount(node_bins, values, n_nodes * BINS)
        .reshape(n_nodes, BINS)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    right_residual = left_residual[:, -1:] - left_residual
    right_hessian = left_hessian[:, -1:] - left_hessian
    return left_residual**2 / (
        left_hessian + L2_REGULARISATION
    ) + right_residual**2 / (right_hessian + L2_REGULARISATION)
