"""Split recorded input into consecutive increments for replay through an incremental job."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger.functions.times import epoch_micros, from_epoch_micros
from skyledger.sources.tables import read_observations

DEFAULT_INCREMENT_COUNT = 3


def split_feed_evenly(
    spark: SparkSession, data_dir: str, count: int = DEFAULT_INCREMENT_COUNT
) -> list[DataFrame]:
    """Split the feed into `count` equal-width ranges of arrival time."""
    feed = read_observations(spark, data_dir)
    bounds = _equal_width_boundaries(feed, epoch_micros("received_at"), count)
    return split_feed_at(
        spark, data_dir, [from_epoch_micros(lit(bound)) for bound in bounds]
    )


def split_feed_at(
    spark: SparkSession, data_dir: str, bounds: Sequence[Column]
) -> list[DataFrame]:
    """Split the feed before each given arrival time. Every row is in exactly one increment."""
    return _split_at_boundaries(
        read_observations(spark, data_dir), "received_at", bounds
    )


def split_batches_evenly(
    lines: DataFrame, count: int = DEFAULT_INCREMENT_COUNT
) -> list[DataFrame]:
    """Split CSV lines into equal-width `batch_id` ranges. Every line is in exactly one range."""
    bounds = _equal_width_boundaries(lines, col("batch_id"), count)
    return _split_at_boundaries(lines, "batch_id", [lit(bound) for bound in bounds])


def _equal_width_boundaries(df: DataFrame, split_col: Column, count: int) -> list[int]:
    low, high = (
        value or 0 for value in df.agg(F.min(split_col), F.max(split_col)).first()
    )
    return [low + (high + 1 - low) * i // count for i in range(1, count)]


def _split_at_boundaries(
    df: DataFrame, col_name: str, bounds: Sequence[Column]
) -> list[DataFrame]:
    at_or_after = [lit(True), *(col(col_name) >= bound for bound in bounds), lit(False)]
    return [df.filter(start & ~end) for start, end in pairwise(at_or_after)]
