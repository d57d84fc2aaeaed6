"""Sessionization (gaps and islands): group nearby timestamps or intervals into spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when


def hours_interval(hours: int) -> Column:
    return expr(f"INTERVAL {hours:d} HOURS")


def with_span_start(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    max_gap: Column | int,
    end: str | None = None,
) -> DataFrame:
    """Add `span_start`, which identifies each row's span by its start value.

    Each row is an interval from `start` to `end`, or a single point if `end` is omitted. A row
    opens a new span if it starts more than `max_gap` after all preceding rows for its key end.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    max_prior_end = F.max(end or start).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = max_prior_end.isNull() | (col(start) > max_prior_end + max_gap)
    marked_df = df.withColumn("span_start", when(is_new_span, col(start)))
    return marked_df.withColumn("span_start", F.max("span_start").over(window))
