"""Logistic regression on a bounded sample of sparse rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-8


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def from_lists(
        cls, columns: pa.ChunkedArray, values: pa.ChunkedArray | None, num_columns: int
    ) -> SparseRows:
        """Build a matrix from per-row lists of column indices and values (all 1 if ``None``)."""
        lengths = pc.list_value_length(columns).to_numpy()
        column_indices = pc.list_flatten(columns).to_numpy().astype(np.intp)
        entries = (
            np.ones(len(column_indices))
            if values is None
            else pc.list_flatten(values).to_numpy()
        )
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        return cls(row_indices, column_indices, entries, (len(lengths), num_columns))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``X.T @ vector``."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0.0, -logits))


def log_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed cross-entropy for targets in [0, 1] and its gradient w.r.t. the logits."""
    return (
        float(np.sum(np.logaddexp(0.0, logits) - targets * logits)),
        sigmoid(logits) - targets,
    )


def minimise(objective: Objective, lower_bounds: np.ndarray) -> np.ndarray:
    """Minimise a smooth convex function subject to ``lower_bounds``.

    Uses projected L-BFGS starting from zero, and returns the minimiser.
    """
    x = np.zeros(len(lower_bounds))
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    while True:
        free_mask = (x > lower_bounds) | (gradient < 0)
        step = np.zeros(len(x))
        step[free_mask] = -_newton_step(
            gradient[free_mask], [(s[free_mask], y[free_mask]) for s, y in history]
        )
        while True:
            trial_x = np.maximum(x + step, lower_bounds)
            trial_loss, trial_gradient = objective(trial_x)
            if trial_loss <= loss + 1e-4 * min(gradient @ (trial_x - x), 0.0):
                break
            step /= 2
        stalled = loss - trial_loss <= TOLERANCE * max(abs(loss), 1.0)
        if stalled and not history:
            return trial_x
        history.append((trial_x - x, trial_gradient - gradient))
        if stalled:
            history.clear()
        x = trial_x
        loss = trial_loss
        gradient = trial_gradient


def _newton_step(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the approximate inverse Hessian to ``gradient`` using the L-BFGS two-loop recursion.

    ``history`` holds recent ``(s, y)`` pairs of parameter and gradient differences.
    """
    history = [(s, y) for s, y in history if s @ y > 1e-12]
    if not history:
        return gradient / max(np.abs(gradient).max(initial=0.0), 1.0)
    step, alphas = gradient.copy(), []
    for s, y in reversed(history):
        alphas.append(s @ step / (s @ y))
        step -= alphas[-1] * y
    s, y = history[-1]
    step *= s @ y / (y @ y)
    for s, y in history:
        step += (alphas.pop() - y @ step / (s @ y)) * s
    return step
