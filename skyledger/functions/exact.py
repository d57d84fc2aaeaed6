"""Fixed-point arithmetic for results that must not depend on the order of summation.

A mean of doubles at a rounding tie can round up or down depending on partitioning. Sums of
integer millionths are deterministic, and much faster than decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    rint,
    shiftright,
    sort_array,
    when,
)

from skyledger.functions.columns import ColumnOrName, column

MILLION = 1_000_000


def to_millionths(value: ColumnOrName) -> Column:
    """Convert a value to a fixed-point integer with six decimal places."""
    return rint(column(value) * MILLION).cast("long")


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return call_function(
        "div", column(dividend) - pmod(dividend, divisor), lit(divisor)
    )


def mean_hundredths(value: ColumnOrName) -> Column:
    """Aggregate to the mean in integer hundredths, rounding half away from zero; null if empty."""
    return mean_hundredths_from_sum(F.sum(to_millionths(value)), F.count(value))


def mean_hundredths_from_sum(total: Column, count: Column) -> Column:
    """Compute `mean_hundredths` from a `total` in millionths, which is null if `count` is 0."""
    half = count * (MILLION // 200)
    return call_function(
        "div", total + when(total < 0, -half).otherwise(half), half * 2
    )


def rounded_mean(value: ColumnOrName) -> Column:
    """Aggregate to the mean with two decimal places, rounding half away from zero."""
    return mean_hundredths(value) / 100


def twice_median(values: ColumnOrName) -> Column:
    """Return twice the median of a non-empty array, so integer inputs give an integer result."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return sorted_values[shiftright(size - 1, 1)] + sorted_values[shiftright(size, 1)]
