"""Gradient-boosted trees for binary classification on a small dense matrix, with isotonic calibration."""

from dataclasses import dataclass

import numpy as np

from faregauge.llm.arrays import sigmoid

N_TREES = 60
DEPTH = 3
N_BINS = 256
LEARNING_RATE = 0.2
L2_PENALTY = 1.0
# Fraction of features sampled per tree, so that the model does not rely on just one of several correlated features.
FEATURE_FRACTION = 0.6


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array. Values above node `n`'s threshold go to child `2n + 2`."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Predict each row's log-odds as the base score plus its leaf value from every tree."""
        trees = np.arange(len(self.leaves))[:, None]
        rows = np.arange(len(matrix))
        nodes = np.zeros((len(trees), len(rows)), np.int64)
        for _ in range(DEPTH):
            nodes = (
                2 * nodes
                + 1
                + (
                    matrix[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return self.base + self.leaves[trees, nodes - self.features.shape[1]].sum(
            axis=0
        )


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing map from model scores to probabilities: linear between knots and constant outside them."""

    outputs: np.ndarray
    probabilities: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.outputs, self.probabilities)


def fit_boosted_trees(
    matrix: np.ndarray, labels: np.ndarray, seed: int = 0
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, growing them level-wise from binned feature histograms."""
    rng = np.random.default_rng(seed)
    bin_edges = np.stack([_cut_points(column) for column in matrix.T])
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, matrix.T)]
    )
    base_score = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), base_score)
    trees = []
    for _ in range(N_TREES):
        probabilities = sigmoid(log_odds)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        feature_subset = rng.permutation(len(bins))[
            : max(1, round(FEATURE_FRACTION * len(bins)))
        ]
        nodes, features, thresholds = np.zeros(len(labels), np.int64), [], []
        for level in range(DEPTH):
            split_features, split_bins = _best_splits(
                bins[feature_subset], nodes, 2**level, residuals, hessians
            )
            features.extend(feature_subset[split_features])
            thresholds.extend(bin_edges[feature_subset[split_features], split_bins])
            nodes = 2 * nodes + (
                bins[feature_subset[split_features][nodes], np.arange(len(nodes))]
                > split_bins[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, weights, 2**DEPTH) for weights in (residuals, hessians)
        )
        leaf_values = LEARNING_RATE * residual_sums / (hessian_sums + L2_PENALTY)
        log_odds += leaf_values[nodes]
        trees.append((features, thresholds, leaf_values))
    return BoostedTrees(base_score, *map(np.array, zip(*trees)))


def _cut_points(column: np.ndarray) -> np.ndarray:
    """Return `N_BINS` ascending bin edges: midpoints between observed values, padded with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    midpoints = midpoints[:: len(midpoints) // (N_BINS - 1) + 1]
    return np.append(midpoints, np.full(N_BINS - len(midpoints), np.inf))


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain split as a feature index and the last bin of the left child."""

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(nodes * N_BINS + feature_bins, weights, n_nodes * N_BINS)
            for feature_bins in bins
        ]
        return np.stack(
            [histogram.reshape(n_nodes, N_BINS) for histogram in histograms], axis=1
        ).cumsum(axis=2)

    left_residual = cumulative_histograms(residuals)
    left_hessian = cumulative_histograms(hessians)
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gains = left_residual**2 / (left_hessian + L2_PENALTY) + right_residual**2 / (
        right_hessian + L2_PENALTY
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), N_BINS)


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic regression with the pool adjacent violators algorithm. With no labels, it always predicts 0.5."""
    if not len(labels):
        return Calibration(np.zeros(1), np.full(1, 0.5))
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools = []
    for score, n_rows, n_positive in zip(
        unique_scores, counts, np.bincount(inverse, labels)
    ):
        min_score = score
        while pools and pools[-1][3] * n_rows >= n_positive * pools[-1][2]:
            min_score, _, prev_n_rows, prev_n_positive = pools.pop()
            n_rows = n_rows + prev_n_rows
            n_positive = n_positive + prev_n_positive
        pools.append((min_score, score, n_rows, n_positive))
    pool_stats = np.array(pools)
    return Calibration(
        pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 3] / pool_stats[:, 2], 2)
    )
