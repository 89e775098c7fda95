"""Gradient-boosted trees for binary classification with monotonic constraints, stored in flat arrays.

Trees are trained on a bounded sample using histogram-based splits and second-order gains (Chen and Guestrin, 2016).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BINS = 64
LEARNING_RATE = 0.3
L2_PENALTY = 1.0
MIN_GAIN = 0.01


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as one array per node attribute.

    A row moves to child `left`, or to `left + 1` if its `feature` value exceeds `threshold`. Leaves have an
    infinite threshold and point `left` at themselves, so traversal can be vectorized as `depth` steps for all rows.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of label 1 for each row of a feature matrix. All values must be finite."""
        flat_features = np.ascontiguousarray(features, np.float32).ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        scores = np.full(len(features), self.prior)
        for root in self.roots:
            node = np.full(len(features), root)
            for _ in range(self.depth):
                node = self.left[node] + (
                    flat_features[row_offsets + self.feature[node]]
                    > self.threshold[node]
                )
            scores += self.value[node]
        return scores


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    n_trees: int = 40,
    depth: int = 4,
) -> BoostedTrees:
    """Fit an ensemble to 0/1 labels. A feature's constraint is 1 (non-decreasing), -1 (non-increasing) or 0 (none).

    With no training rows, the model predicts a probability of 0.5.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(
        features.astype(np.float32), np.array(monotone_constraints), prior
    )
    roots = [builder.add_tree(labels, depth) for _ in range(n_trees)]
    return BoostedTrees(
        prior, depth, np.array(roots), *map(np.array, zip(*builder.nodes, strict=True))
    )


def _thresholds(values: np.ndarray) -> np.ndarray:
    """Return fewer than `BINS` split candidates: midpoints of adjacent values, at quantiles and in the widest gaps."""
    unique_values, counts = np.unique(values.astype(np.float64), return_counts=True)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(midpoints) < BINS:
        return midpoints
    quantile_indices = np.cumsum(counts[:-1]).searchsorted(
        np.linspace(0, counts[:-1].sum(), BINS - 9)
    )
    return midpoints[
        np.union1d(
            quantile_indices, np.argsort(np.diff(unique_values), kind="stable")[-8:]
        )
    ]


class _TreeBuilder:
    """Appends trees to `nodes` as (feature, threshold, left, value) tuples and updates each training row's log-odds."""

    def __init__(
        self, features: np.ndarray, monotone_constraints: np.ndarray, prior: float
    ):
        self.nodes: list[tuple | None] = []
        self._directions = monotone_constraints
        self._thresholds = [_thresholds(column) for column in features.T]
        bins = [
            edges.searchsorted(column)
            for edges, column in zip(self._thresholds, features.T, strict=True)
        ]
        self._bins = np.array(bins, np.uint8)
        self._log_odds = np.full(len(features), prior)
        self._derivatives = np.zeros((2, len(features)))

    def add_tree(self, labels: np.ndarray, depth: int) -> int:
        probabilities = sigmoid(self._log_odds)
        self._derivatives = np.array(
            [probabilities - labels, probabilities * (1 - probabilities)]
        )
        root = len(self.nodes)
        rows = np.arange(len(labels))
        self.nodes.append(None)
        self._grow(root, rows, self._histogram(rows), depth, (-np.inf, np.inf))
        return root

    def _histogram(self, rows: np.ndarray) -> np.ndarray:
        """Sum the gradients and Hessians of the loss per feature and bin."""
        bins = self._bins[:, rows]
        return np.array(
            [
                [np.bincount(ids, weights, BINS) for ids in bins]
                for weights in self._derivatives[:, rows]
            ]
        )

    def _grow(
        self,
        node: int,
        rows: np.ndarray,
        histogram: np.ndarray,
        depth: int,
        bounds: tuple,
    ) -> None:
        left_sums = histogram.cumsum(axis=2)
        total_sums = left_sums[:, :, -1:]
        (value, loss), (left_value, left_loss), (right_value, right_loss) = (
            _optimal_leaf_value(sums, bounds)
            for sums in (total_sums, left_sums, total_sums - left_sums)
        )
        satisfies_constraint = (
            self._directions[:, None] * (right_value - left_value) >= 0
        )
        gains = np.where(satisfies_constraint, loss - left_loss - right_loss, 0)
        best_split = feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        if not depth or gains[best_split] < MIN_GAIN:
            self.nodes[node] = (0, np.inf, node, LEARNING_RATE * value[0, 0])
            self._log_odds[rows] += LEARNING_RATE * value[0, 0]
            return

        left = len(self.nodes)
        self.nodes += [None, None]
        self.nodes[node] = (feature, self._thresholds[feature][split_bin], left, 0.0)
        # On a constrained split, bound the leaf values of both subtrees at the midpoint to preserve monotonicity.
        midpoint = (left_value[best_split] + right_value[best_split]) / 2
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        child_bounds = {1: (lower, upper), 0: (bounds, bounds), -1: (upper, lower)}[
            self._directions[feature]
        ]
        left_mask = self._bins[feature, rows] <= split_bin
        left_histogram = self._histogram(rows[left_mask])
        self._grow(left, rows[left_mask], left_histogram, depth - 1, child_bounds[0])
        self._grow(
            left + 1,
            rows[~left_mask],
            histogram - left_histogram,
            depth - 1,
            child_bounds[1],
        )


def _optimal_leaf_value(
    sums: np.ndarray, bounds: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf value within `bounds` that minimizes the loss, and the resulting change in loss."""
    gradient, hessian = sums[0], sums[1] + L2_PENALTY
    value = np.clip(-gradient / hessian, *bounds)
    return value, gradient * value + 0.5 * hessian * value**2
