"""Leading spatial patterns (empirical orthogonal functions) of daily station temperatures.

These are the leading left singular vectors of the station-by-day matrix, computed by restarted
block Lanczos iteration. The matrix stays partitioned by station. Only a thin basis with one row
per calendar day is transferred between the driver and the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    max_by,
    signum,
    struct,
    unix_date,
)

from skyledger.operators.readings import daily_means
from skyledger.preset import CODE
from skyledger.workspace import materialize

_BLOCK_WIDTH = 16
_RETAINED_BLOCKS = 6
_MAX_CELLS_PER_CHUNK = 2**22
_RESIDUAL_TOLERANCE = 1e-12
_NEGLIGIBLE_SHARE = 1e-6
_NUMERICAL_ZERO = 1e-9


def compute_temperature_patterns(
    observations: DataFrame, num_patterns: int = 3
) -> DataFrame:
    """Return each station's `loading` per pattern, signed so the largest in magnitude is positive.

    Each matrix entry is a daily mean minus the station's overall mean, or 0 if missing.
    """
    anomaly = col("daily_mean") - avg("daily_mean").over(Window.partitionBy(CODE))
    day = unix_date("obs_day").alias("day")
    entries = materialize(
        daily_means(observations).select(CODE, day, anomaly.alias("entry"))
    )
    by_day = entries.groupBy("day").agg(F.sum(F.pow("entry", 2)).alias("squares"))
    daily_squares = by_day.toArrow().sort_by("day")
    days = daily_squares["day"].to_numpy()
    sum_of_squares = daily_squares["squares"].to_numpy().sum()

    singular_values, vectors = _right_singular_vectors(entries, days, num_patterns)
    day_weights = pa.table(
        {
            "pattern_no": np.repeat(
                np.arange(1, len(singular_values) + 1, dtype=np.int32), len(days)
            ),
            "variance_share": np.repeat(singular_values**2 / sum_of_squares, len(days)),
            "day": np.tile(days, len(singular_values)),
            "weight": (vectors / singular_values).T.ravel(),
        }
    )
    dominant_loading = max_by(
        "loading", struct(F.round(F.abs("loading"), 9), -col(CODE))
    )
    sign = signum(dominant_loading.over(Window.partitionBy("pattern_no")))
    return (
        entries.join(observations.sparkSession.createDataFrame(day_weights), "day")
        .groupBy("pattern_no", CODE, "variance_share")
        .agg(F.sum(col("entry") * col("weight")).alias("loading"))
        .select(
            "pattern_no",
            CODE,
            (col("loading") * sign).alias("loading"),
            "variance_share",
        )
    )


def _right_singular_vectors(
    entries: DataFrame, days: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` non-negligible singular values and their right singular vectors as columns.

    Each iteration extends the basis with the residuals of its leading Ritz vectors, then truncates
    it to the leading blocks.
    """
    if not len(days):
        return np.zeros(0), np.zeros((0, 0))
    width = max(_BLOCK_WIDTH, 2 * k)
    sparse_row = collect_list(struct("day", "entry")).alias("series")
    series = materialize(entries.groupBy(CODE).agg(sparse_row))
    basis = gram_product = np.zeros((len(days), 0))
    residuals = np.random.default_rng(0).standard_normal((len(days), width))
    while True:
        block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        gram_product = np.hstack(
            [gram_product, _multiply_gram_matrix(series, days, block)]
        )
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
        is_full_basis = len(eigenvalues) == len(days)
        eigenvalues = eigenvalues[::-1][:width]
        eigenvectors = eigenvectors[:, ::-1][:, : _RETAINED_BLOCKS * width]
        basis = basis @ eigenvectors
        gram_product = gram_product @ eigenvectors
        residuals = gram_product[:, :width] - basis[:, :width] * eigenvalues
        if (
            is_full_basis
            or np.abs(residuals[:, :k]).max() <= _RESIDUAL_TOLERANCE * eigenvalues[0]
        ):
            singular_values = np.sqrt(eigenvalues[:k].clip(0))
            is_significant = singular_values >= max(
                _NEGLIGIBLE_SHARE * singular_values[0], _NUMERICAL_ZERO
            )
            return singular_values[is_significant], basis[:, :k][:, is_significant]


def _multiply_gram_matrix(
    series: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ block` for the station-by-day matrix `A`, summing over station chunks."""
    chunk_size = max(_MAX_CELLS_PER_CHUNK // len(days), 1)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(block.shape)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch["series"][start : start + chunk_size]
                entry_days, entry_values = chunk.flatten().flatten()
                row_idx = np.repeat(np.arange(len(chunk)), chunk.value_lengths())
                matrix = np.zeros((len(chunk), len(days)))
                matrix[row_idx, np.searchsorted(days, entry_days)] = entry_values
                product += matrix.T @ (matrix @ block)
        yield pa.record_batch(
            {"cell": np.arange(product.size), "value": product.ravel()}
        )

    cell_sums = (
        series.mapInArrow(multiply_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    return cell_sums.toArrow().sort_by("cell").column(1).to_numpy().reshape(block.shape)
