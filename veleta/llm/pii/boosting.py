"""Gradient-boosted trees for binary classification (Friedman, 2001), with probability calibration."""

from dataclasses import dataclass

import numpy as np

_N_BINS = 32
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0
_NEWTON_STEPS = 25


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees stored in heap order: node ``i`` has children ``2i`` and ``2i + 1``."""

    depth: int
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each feature row."""
        trees = np.arange(len(self.leaves))
        nodes = np.ones((len(rows), len(trees)), np.int64)
        for _ in range(self.depth):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.cuts[trees, nodes])
        return self.leaves[trees, nodes - 2**self.depth].sum(axis=1)


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 5
) -> BoostedTrees:
    """Fit trees level by level using gradient and Hessian histograms of the logistic loss."""
    edges = np.quantile(rows, np.linspace(0, 1, _N_BINS), axis=0, method="lower").T
    bins = np.array(
        [np.searchsorted(edge, column) for edge, column in zip(edges, rows.T)]
    )
    features = np.zeros((n_trees, 2**depth), np.int64)
    thresholds, leaves = np.zeros((2, n_trees, 2**depth))
    margins = np.zeros(len(rows))
    row_indices = np.arange(len(rows))
    for tree in range(n_trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(rows), np.int64)
        for width in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, width, residuals, hessians
            )
            features[tree, width : 2 * width] = feature
            thresholds[tree, width : 2 * width] = edges[feature, split_bin]
            nodes = 2 * nodes + (bins[feature[nodes], row_indices] > split_bin[nodes])
        residual_sums, hessian_sums = (
            np.bincount(nodes, weights, 2**depth) for weights in (residuals, hessians)
        )
        leaves[tree] = _LEARNING_RATE * residual_sums / (hessian_sums + _L2_PENALTY)
        margins += leaves[tree, nodes]
    return BoostedTrees(depth, features, thresholds, leaves)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-child bin of the highest-gain split for each node in a level."""
    node_bins = bins + nodes * _N_BINS

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(row, weights, n_nodes * _N_BINS).reshape(-1, _N_BINS)
            for row in node_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    cum_residuals = cumulative_histogram(residuals)
    cum_hessians = cumulative_histogram(hessians)
    gain = cum_residuals**2 / (cum_hessians + _L2_PENALTY)
    gain += (cum_residuals[..., -1:] - cum_residuals) ** 2 / (
        cum_hessians[..., -1:] - cum_hessians + _L2_PENALTY
    )
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), _N_BINS)


def fit_platt(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the scale and shift that map held-out margins to calibrated log-odds (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(weights[0]), float(weights[1])


def find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold, at least 0.5, that achieves ``precision`` on held-out data."""
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        selected_labels = labels[probabilities > threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            break
    return float(threshold)
