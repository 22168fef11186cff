"""Sparse logistic regression with a penalty on paired differences, fitted by coordinate descent."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TOLERANCE = 1e-3
_MAX_STEP_SIZE = 1.0
_RIDGE = 0.01

# Pseudocounts (0.5 positives in 2 featureless examples) keep the intercept finite.
_PRIOR_POSITIVE, _PRIOR_EXAMPLES = 0.5, 2.0

# Pseudocount of negative examples added when estimating a feature's marginal odds.
_SIGNIFICANCE_FACTOR = 3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int

    @classmethod
    def of(cls, feature_lists: pa.ChunkedArray, vocabulary: pa.Array) -> SparseMatrix:
        """Build a multi-hot matrix with one row per list and one column per vocabulary entry."""
        feature_lists = feature_lists.combine_chunks()
        columns = pc.index_in(feature_lists.flatten(), vocabulary).to_numpy()
        return cls(
            pc.list_parent_indices(feature_lists).to_numpy(),
            columns,
            np.ones(len(columns)),
            len(vocabulary),
        )

    def minus(self, other: SparseMatrix) -> SparseMatrix:
        """Subtract ``other`` from this matrix. Their non-zero entries must not overlap."""
        array_pairs = zip(
            (self.rows, self.columns, self.values),
            (other.rows, other.columns, -other.values),
        )
        return SparseMatrix(*map(np.concatenate, array_pairs), self.n_columns)

    def by_column(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values for each column."""
        order = np.argsort(self.columns, kind="stable")
        split_indices = np.cumsum(np.bincount(self.columns, minlength=self.n_columns))[
            :-1
        ]
        return list(
            zip(
                np.split(self.rows[order], split_indices),
                np.split(self.values[order], split_indices),
            )
        )


def fit_paired_logistic(
    examples: SparseMatrix,
    labels: np.ndarray,
    differences: SparseMatrix,
    pair_weights: np.ndarray,
    l1_strength: float,
) -> tuple[float, list[float]]:
    """Fit the intercept and weights w that minimize log loss + sum of pair_weight * (difference . w)^2 + L1.

    ``examples`` must be binary. A feature's L1 penalty grows with the square root of its example count,
    as does the gradient from label noise. The penalty is reduced for features with high marginal log-odds
    or a large weight in the previous fit (adaptive lasso), to select words without over-shrinking their weights.
    """
    solver = _CoordinateDescent(examples, labels, differences, pair_weights)
    n_examples = np.bincount(examples.columns, minlength=examples.n_columns)
    n_positive = np.bincount(
        examples.columns, labels[examples.rows], examples.n_columns
    )
    marginal_log_odds = np.log(
        np.maximum(n_positive / (n_examples - n_positive + _SIGNIFICANCE_FACTOR), 1)
    )
    for _ in range(3):
        importance = np.maximum(marginal_log_odds, np.abs(solver.weights))
        solver.settle(
            l1_strength * (1 + np.sqrt(n_examples)) / (1 + 3 * importance) ** 2
        )
    return float(solver.intercept), solver.weights.tolist()


class _CoordinateDescent:
    """Solver that tracks the current weights, per-example log-odds and per-pair log-odds differences."""

    def __init__(
        self,
        examples: SparseMatrix,
        labels: np.ndarray,
        differences: SparseMatrix,
        pair_weights: np.ndarray,
    ):
        self.labels = labels
        self.pair_weights = pair_weights
        self.in_examples = examples.by_column()
        self.in_pairs = differences.by_column()
        self.intercept = 0.0
        self.weights = np.zeros(examples.n_columns)
        self.log_odds = np.zeros(len(labels))
        self.changes = np.zeros(len(pair_weights))

    def settle(self, penalties: np.ndarray) -> None:
        """Iterate to convergence, updating only the active set (non-zero weights) between full sweeps."""
        while self._sweep(range(len(self.weights)), penalties) > _TOLERANCE:
            while self._sweep(np.flatnonzero(self.weights), penalties) > _TOLERANCE:
                pass

    def _sweep(self, columns, penalties: np.ndarray) -> float:
        steps = [
            self._move_intercept(),
            *(self._move(column, penalties[column]) for column in columns),
        ]
        return max(map(abs, steps))

    def _move_intercept(self) -> float:
        probs = _sigmoid(self.log_odds)
        base_prob = _sigmoid(self.intercept)
        gradient = (
            (probs - self.labels).sum() + _PRIOR_EXAMPLES * base_prob - _PRIOR_POSITIVE
        )
        step = _clip_step(
            -gradient
            / (probs @ (1 - probs) + _PRIOR_EXAMPLES * base_prob * (1 - base_prob))
        )
        self.intercept += step
        self.log_odds += step
        return step

    def _move(self, column: int, penalty: float) -> float:
        """Apply a proximal Newton step to one weight and return the step."""
        (rows, _), (pairs, signs), weight = (
            self.in_examples[column],
            self.in_pairs[column],
            self.weights[column],
        )
        probs = _sigmoid(self.log_odds[rows])
        pair_hessians = 2 * self.pair_weights[pairs]
        gradient = (
            (probs - self.labels[rows]).sum()
            + pair_hessians @ (signs * self.changes[pairs])
            + _RIDGE * weight
        )
        hessian = probs @ (1 - probs) + pair_hessians.sum() + _RIDGE
        scaled_weight = hessian * weight - gradient
        step = _clip_step(
            np.sign(scaled_weight) * max(abs(scaled_weight) - penalty, 0) / hessian
            - weight
        )
        self.weights[column] += step
        self.log_odds[rows] += step
        self.changes[pairs] += step * signs
        return step


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _clip_step(step: float) -> float:
    """Clip a Newton step so that it always reduces the logistic loss, which ensures convergence."""
    return max(-_MAX_STEP_SIZE, min(step, _MAX_STEP_SIZE))
