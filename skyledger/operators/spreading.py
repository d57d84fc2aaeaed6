"""Shuffles that scale the partition count with data volume to keep partition sizes bounded.

Spark sizes partitions by compressed bytes. Reports compress so well that each would hold millions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from skyledger.sources.storage import Storage

ROWS_PER_TASK = 400_000
# Approximate size of one report in a Parquet file.
_STORED_ROW_BYTES = 20
_FILE_SAMPLE_SIZE = 32
# Keeps a typical hash bucket at half the skew threshold without creating many buckets.
_CELLS_PER_TASK = 2
# Sorting needs about twice the memory per row, and range partitions are uneven.
_SORTING_TASKS_FACTOR = 3


def estimate_num_partitions(rows: DataFrame) -> int:
    """Size partitions by `ROWS_PER_TASK`, at least one per core. `rows` should be cheap to count."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(rows.count() / ROWS_PER_TASK), parallelism)


def split_skewed_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into non-skewed rows, range-partitioned by `keys`, and unshuffled skewed rows.

    A key is skewed if it has too many rows for one task. Keys are counted in hash buckets, so any
    key in the same bucket is also treated as skewed. `rows` should be cheap to scan repeatedly.
    """
    num_partitions = estimate_num_partitions(rows)
    bucket = pmod(xxhash64(*keys), num_partitions * _CELLS_PER_TASK)
    hot_buckets = (
        rows.groupBy(bucket.alias("cell")).count().filter(col("count") > ROWS_PER_TASK)
    )
    # Safe to collect: there are fewer hot buckets than partitions.
    is_skewed = bucket.isin([row.cell for row in hot_buckets.collect()])
    return rows.filter(~is_skewed).repartitionByRange(
        num_partitions, *keys
    ), rows.filter(is_skewed)


def deduplicate_balanced(rows: DataFrame, order: Sequence[Column] = ()) -> DataFrame:
    """Deduplicate a table that is expected to have few duplicates.

    A map-side combine would save little and would hold an entire input split in memory.

    If `order` is given, range-partition by it so that sorting the result in that order needs no
    further shuffle. Sampling the range boundaries takes an extra scan of `rows`.
    """
    if order:
        num_partitions = max(
            _SORTING_TASKS_FACTOR * _num_partitions_for_files(rows),
            _get_shuffle_partitions(rows),
        )
        return rows.repartitionByRange(num_partitions, *order).distinct()
    return rows.repartition(*_num_partitions_override(rows), *rows.columns).distinct()


def deduplicate_range_partitioned(
    rows: DataFrame, leading_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate rows, range-partitioning them by `leading_cols`.

    The result can be written to a table partitioned by the first of these without another shuffle.
    The remaining columns break ties, so a skewed day spans many partitions. Sampling the range
    boundaries takes an extra scan of `rows`.
    """
    order = [
        *leading_cols,
        *(name for name in rows.columns if name not in leading_cols),
    ]
    return rows.repartitionByRange(*_num_partitions_override(rows), *order).distinct()


def _num_partitions_override(rows: DataFrame) -> list[int]:
    """Return `[num_partitions]` based on input size, or `[]` if the session setting suffices."""
    num_partitions = _num_partitions_for_files(rows)
    return [num_partitions] if num_partitions > _get_shuffle_partitions(rows) else []


def _num_partitions_for_files(rows: DataFrame) -> int:
    spark = rows.sparkSession
    files = sorted(rows.inputFiles())
    if not files:
        return 0
    storage = Storage(spark)
    sample = files[:: math.ceil(len(files) / _FILE_SAMPLE_SIZE)]
    total_bytes = (
        sum(storage.size_of(unquote(uri)) for uri in sample) * len(files) / len(sample)
    )
    return math.ceil(total_bytes / _STORED_ROW_BYTES / ROWS_PER_TASK)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
