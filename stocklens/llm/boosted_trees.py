"""A small gradient-boosted classifier with calibrated probabilities, for samples of bounded size.

Trees take Newton steps on the logistic loss and use histogram-based split finding (Friedman,
"Greedy Function Approximation", 2001). Probabilities are calibrated with Platt scaling on held-out
data (Platt, "Probabilistic Outputs for Support Vector Machines", 1999).
"""

from dataclasses import dataclass, replace

import numpy as np

from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_BINS = 32
L2_PENALTY = 1.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Tree:
    """A perfect binary tree, storing each node's split feature and threshold level by level.

    Samples above the threshold go to the right child.
    """

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        node = np.zeros(len(samples), np.int64)
        for features, thresholds in self.levels:
            node = 2 * node + (
                samples[np.arange(len(samples)), features[node]] > thresholds[node]
            )
        return self.leaves[node]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts ``sigmoid(slope * sum of tree outputs + shift)``."""

    trees: list[Tree]
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, samples: np.ndarray) -> np.ndarray:
        return sum(tree.predict(samples) for tree in self.trees)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(samples) + self.shift)

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated with Platt scaling on held-out samples."""
        n_positive = labels.sum()
        n_negative = (~labels).sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design_matrix = np.column_stack([self.margins(samples), np.ones(len(samples))])
        coefs = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(design_matrix @ coefs)
            hessian = (
                design_matrix.T * probs * (1 - probs)
            ) @ design_matrix + 1e-6 * np.eye(2)
            coefs += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
        return replace(self, slope=float(coefs[0]), shift=float(coefs[1]))


def _grow_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    n_samples, n_features = bins.shape
    node, levels = np.zeros(n_samples, np.int64), []
    for level in range(depth):
        shape = (2**level, n_features, NUM_BINS)
        hist_idx = (
            (node[:, None] * n_features + np.arange(n_features)) * NUM_BINS + bins
        ).ravel()
        residual_sum, hessian_sum = (
            np.bincount(hist_idx, values.repeat(n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for values in (residuals, hessians)
        )
        right_residual = residual_sum[..., -1:] - residual_sum
        right_hessian = hessian_sum[..., -1:] - hessian_sum
        gain = residual_sum**2 / (hessian_sum + L2_PENALTY) + right_residual**2 / (
            right_hessian + L2_PENALTY
        )
        features, split_bins = np.divmod(
            gain.reshape(2**level, -1).argmax(axis=1), NUM_BINS
        )
        levels.append((features, bin_edges[features, split_bins]))
        node = 2 * node + (
            bins[np.arange(n_samples), features[node]] > split_bins[node]
        )
    residual_sum, hessian_sum = (
        np.bincount(node, values, 2**depth) for values in (residuals, hessians)
    )
    return Tree(levels, residual_sum / (hessian_sum + L2_PENALTY))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges: midpoints between distinct values, ending in infinity."""
    values = np.unique(column)
    candidate_edges = np.append((values[1:] + values[:-1]) / 2, np.inf)
    return candidate_edges[
        np.linspace(0, len(candidate_edges) - 1, NUM_BINS).round().astype(int)
    ]


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.25,
) -> BoostedTrees:
    """Fit the ensemble to a feature matrix with one boolean label per row."""
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins, trees = np.zeros(len(samples)), []
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        tree = _grow_tree(bins, bin_edges, labels - probs, probs * (1 - probs), depth)
        trees.append(replace(tree, leaves=learning_rate * tree.leaves))
        margins += trees[-1].predict(samples)
    return BoostedTrees(trees)
