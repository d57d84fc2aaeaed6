"""Filter on and derive from expensive computed columns without recomputing them.

Predicate pushdown moves a filter below its input projection and inlines a column's expression at
every reference, so row validation would trim and parse each value several times. Whole-stage
codegen also fuses adjacent projections into one method, which the JVM will not JIT-compile beyond
8 kB. Neither happens across a generator, so these helpers explode a single-element array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def with_computed(
    df: DataFrame, name: str, value: Column, where: Column | None = None
) -> DataFrame:
    """Add a column that is evaluated once per row, optionally filtering the rows by `where`."""
    value_array = array(value)
    return df.withColumn(
        name, explode(value_array if where is None else when(where, value_array))
    )


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    return with_computed(df, "_kept", lit(True), condition).drop("_kept")


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, forcing downstream operators into a separate generated method."""
    return where_computed(df, lit(True))
