"""Shared training utilities: bounded sampling, an optimiser and two activation functions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame

from skyledger.operators.ordered import row_hash
from skyledger.workspace import materialize


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample the `limit` rows with the lowest hashes. The result is independent of partitioning."""
    df = materialize(df)
    fraction = min(1.0, 2 * (limit + 100) / max(df.count(), 1))
    # Filter first so that each task does not send `limit` rows to the final task.
    return (
        df.filter(_uniform_hash(df) <= fraction).orderBy(_uniform_hash(df)).limit(limit)
    )


def distinct_sample(df: DataFrame, limit: int, expected_rows: int) -> DataFrame:
    """Return a `bounded_sample` of the distinct rows, shuffling only rows under a hash threshold.

    `expected_rows` never affects the result, but a large overestimate of the distinct row count
    causes the input to be rescanned.
    """
    fraction = 4 * (limit + 100) / max(expected_rows, 1)
    while True:
        candidates = materialize(df.filter(_uniform_hash(df) <= fraction).distinct())
        if fraction >= 1 or candidates.count() >= limit:
            return bounded_sample(candidates, limit)
        fraction *= 16


def _uniform_hash(df: DataFrame) -> Column:
    return row_hash(df) / 2.0**64 + 0.5


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to zero over `steps`."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._step = 0

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        """Run one optimisation step, updating the parameters in place."""
        step_size = self._rate * (1 - self._step / self._steps)
        self._step += 1
        step_size *= (1 - 0.999**self._step) ** 0.5 / (1 - 0.9**self._step)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-10)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
