"""Cumulative-link (proportional odds) regression on sparse features: P(grade <= k) = sigmoid(threshold k - w.x)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rosterflow.llm.arrays import sigmoid

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 8
_MIN_PROBABILITY = 1e-12


class SparseRows(NamedTuple):
    """A sparse matrix with `count` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, weights.take(self.columns) * self.values, self.count
        )

    def scaled(self, factors: np.ndarray) -> SparseRows:
        """Scale each column by its factor, dropping columns whose factor is 0 and reindexing the rest."""
        mask = factors[self.columns] != 0
        new_indices = np.cumsum(factors != 0) - 1
        columns = self.columns[mask]
        return SparseRows(
            self.count,
            self.rows[mask],
            new_indices[columns],
            self.values[mask] * factors[columns],
        )

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, row_weights.take(self.rows) * self.values, n_columns
        )


@dataclass(frozen=True)
class OrdinalModel:
    """A weight vector shared by all grades, with increasing thresholds between adjacent grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, features: SparseRows) -> np.ndarray:
        """Return the predicted probabilities as an array of shape (rows, grades)."""
        cumulative_probs = sigmoid(
            self.thresholds - features.times(self.weights)[:, None]
        )
        return np.diff(cumulative_probs, axis=1, prepend=0, append=1)


def fit_ordinal(
    features: SparseRows,
    n_features: int,
    ratings: np.ndarray,
    sample_weight: np.ndarray,
    penalty: float,
) -> OrdinalModel:
    """Maximise the likelihood of the ratings, weighted by `sample_weight`, with an L2 `penalty` on the model weights.

    Thresholds are parameterised as the first threshold and the logs of the gaps, which keeps them increasing.
    """
    grades, grade_ids = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(n_features), np.zeros(0))

    def unpack_thresholds(parameters: np.ndarray) -> np.ndarray:
        return np.cumsum(
            [parameters[n_features], *np.exp(parameters[n_features + 1 :])]
        )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:n_features]
        bounds = np.array([-np.inf, *unpack_thresholds(parameters), np.inf])
        scores = features.times(weights)
        lower = sigmoid(bounds[grade_ids] - scores)
        upper = sigmoid(bounds[grade_ids + 1] - scores)
        probs = np.maximum(upper - lower, _MIN_PROBABILITY)
        d_lower = sample_weight * lower * (1 - lower) / probs
        d_upper = -sample_weight * upper * (1 - upper) / probs
        d_bounds = np.bincount(grade_ids, d_lower, len(bounds)) + np.bincount(
            grade_ids + 1, d_upper, len(bounds)
        )
        d_gaps = np.cumsum(d_bounds[-2:0:-1])[::-1] * [
            1,
            *np.exp(parameters[n_features + 1 :]),
        ]
        d_weights = penalty * weights - features.transposed_times(
            d_lower + d_upper, n_features
        )
        return penalty / 2 * weights @ weights - sample_weight @ np.log(
            probs
        ), np.concatenate([d_weights, d_gaps])

    cumulative_priors = (
        np.cumsum(np.bincount(grade_ids, sample_weight))[:-1] / sample_weight.sum()
    )
    logits = np.log(cumulative_priors / (1 - cumulative_priors))
    solution = _minimize(
        loss_and_gradient,
        np.concatenate([np.zeros(n_features), logits[:1], np.log(np.diff(logits))]),
    )
    return OrdinalModel(grades, solution[:n_features], unpack_thresholds(solution))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], parameters: np.ndarray
) -> np.ndarray:
    """Minimise `objective` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(parameters)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(parameters + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
        improvement = loss - trial[0]
        gradient_delta = trial[1] - gradient
        parameters, (loss, gradient) = parameters + step, trial
        if improvement <= _TOLERANCE * loss:
            break
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
    return parameters


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1.0)
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    vector = vector * (step @ gradient_delta / (gradient_delta @ gradient_delta))
    for step, gradient_delta in history:
        vector = (
            vector
            + (alphas.pop() - gradient_delta @ vector / (step @ gradient_delta)) * step
        )
    return vector
