"""Histogram-based gradient-boosted decision trees for binary classification.

The trees are oblivious: all nodes at a level share the same split. Scoring a batch therefore takes
a few vectorised comparisons and one table lookup per tree.
"""

from typing import NamedTuple, Self

import numpy as np

_BINS = 32
# Samples with residuals this small are excluded from split finding but still affect leaf values.
_CONVERGENCE_TOLERANCE = 0.01


class BoostedTrees(NamedTuple):
    """A tree ensemble, stored as a split feature and threshold per level and a value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        columns: np.ndarray,
        labels: np.ndarray,
        trees: int = 80,
        depth: int = 6,
        learning_rate: float = 0.4,
        l2_penalty: float = 1.0,
    ) -> Self:
        """Minimise the logistic loss by Newton steps. `columns` has shape (features, samples)."""
        quantiles = np.arange(_BINS - 1) / (_BINS - 1)
        bin_edges = np.quantile(columns, quantiles, axis=1, method="lower").T
        binned = np.array(list(map(np.searchsorted, bin_edges, columns)), np.uint8)
        model = cls(
            np.zeros((trees, depth), int),
            np.zeros((trees, depth), columns.dtype),
            np.zeros((trees, 1 << depth)),
        )
        logits = np.zeros(len(labels))
        for tree in range(trees):
            probs = 0.5 + 0.5 * np.tanh(logits / 2)
            grad_stats = labels - probs, probs * (1 - probs)
            leaf_ids = np.zeros(len(labels), np.int64)
            active_ids = np.flatnonzero(abs(labels - probs) > _CONVERGENCE_TOLERANCE)
            active_bins, active_stats = binned.take(active_ids, axis=1), np.take(
                grad_stats, active_ids, axis=1
            )
            for level in range(depth):
                leaf_offsets = leaf_ids[active_ids] * _BINS
                gains = np.array(
                    [
                        _compute_split_gains(
                            leaf_offsets + bins, 1 << level, active_stats, l2_penalty
                        )
                        for bins in active_bins
                    ]
                )
                feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
                model.features[tree, level] = feature
                model.thresholds[tree, level] = bin_edges[feature, split_bin]
                leaf_ids = 2 * leaf_ids + (binned[feature] > split_bin)
            residual_sums, hessian_sums = (
                np.bincount(leaf_ids, stat, 1 << depth) for stat in grad_stats
            )
            model.leaves[tree] = (
                learning_rate * residual_sums / (hessian_sums + l2_penalty)
            )
            logits += model.leaves[tree, leaf_ids]
        return model

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each sample."""
        logits = np.zeros(columns.shape[1])
        for features, thresholds, leaf_values in zip(*self, strict=True):
            leaf_ids = np.zeros(len(logits), np.uint16)
            for feature, threshold in zip(features, thresholds, strict=True):
                leaf_ids = 2 * leaf_ids + (columns[feature] > threshold)
            logits += leaf_values.take(leaf_ids)
        return logits


def _compute_split_gains(
    histogram_indices: np.ndarray,
    leaf_count: int,
    grad_stats: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Return the gain from splitting all leaves at each bin boundary of one feature."""
    residual_sums, hessian_sums = (
        np.bincount(histogram_indices, stat, leaf_count * _BINS)
        .reshape(leaf_count, _BINS)
        .cumsum(axis=1)
        for stat in grad_stats
    )
    right_gains = (residual_sums[:, -1:] - residual_sums) ** 2 / (
        hessian_sums[:, -1:] - hessian_sums + l2_penalty
    )
    return (residual_sums**2 / (hessian_sums + l2_penalty) + right_gains).sum(axis=0)[
        :-1
    ]
