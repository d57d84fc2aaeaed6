"""Order-dependent operations on groups that may be too large for one task.

A window processes each group in a single task. These operators split each group into *blocks* of
consecutive rows, process the blocks in parallel, and combine them using one summary row per block.
The `block` expression must be non-decreasing in the sort order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lag,
    max_by,
    struct,
    when,
)

from skyledger.functions.columns import sql_name
from skyledger.operators.joins import join_null_safe
from skyledger.workspace import materialize


def sort_balanced(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort globally, breaking ties by row hash to spread skewed sort keys across partitions."""
    return df.orderBy(*order, row_hash(df))


def row_hash(df: DataFrame) -> Column:
    return expr(f"xxhash64({', '.join(map(sql_name, df.columns))})")


def cumulative_counts(
    counts: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block: Column
) -> DataFrame:
    """Add `rows_before` and `group_rows` to a table with a `count` per distinct sort key."""
    counts = materialize(counts.withColumn("_block", block))
    group_window = Window.partitionBy(*keys)
    block_offsets = (
        counts.groupBy(*keys, "_block")
        .agg(F.sum("count").alias("count"))
        .select(
            *keys,
            "_block",
            (F.sum("count").over(group_window.orderBy("_block")) - col("count")).alias(
                "_earlier"
            ),
            F.sum("count").over(group_window).alias("group_rows"),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    offsets = counts.withColumn(
        "rows_before", F.sum("count").over(block_window) - col("count")
    )
    return (
        join_null_safe(offsets, block_offsets, [*keys, "_block"])
        .withColumn("rows_before", col("rows_before") + col("_earlier"))
        .drop("_block", "_earlier")
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate `cumulative_counts` output to the value at a zero-based position in each group."""
    return F.max(when(col("rows_before") <= position, col(value_col)))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `columns` (null for a group's first row)."""
    df = df.withColumn("_block", block)
    values = struct(*columns)
    group_window = Window.partitionBy(*keys).orderBy("_block")
    boundary_values = (
        df.groupBy(*keys, "_block")
        .agg(max_by(values, struct(*order)).alias("_handed_over"))
        .withColumn("_handed_over", lag("_handed_over").over(group_window))
        .filter(isnotnull("_handed_over"))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    lagged_df = df.withColumn("previous", lag(values).over(block_window))
    return (
        join_null_safe(lagged_df, boundary_values, [*keys, "_block"], "left")
        .withColumn("previous", coalesce("previous", "_handed_over"))
        .drop("_block", "_handed_over")
    )
