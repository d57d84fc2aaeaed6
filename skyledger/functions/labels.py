"""Map codes and measurements to labels without a join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    expr,
    grouping_id,
    isnull,
    lit,
    try_element_at,
    when,
)

from skyledger import preset
from skyledger.functions.columns import ColumnOrName, column, sql_text


def lookup(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Return the label for an integer code, or null if the code is null or unknown."""
    if not labels:
        return lit(None).cast("string")
    entries = ", ".join(f"{key:d}L, {sql_text(label)}" for key, label in labels.items())
    return try_element_at(expr(f"map({entries})"), code)


def override(
    value: ColumnOrName, key: ColumnOrName, replacements: Mapping[int, str]
) -> Column:
    """Return the replacement for `key`, falling back to `value`."""
    return coalesce(lookup(key, replacements), value)


def bucket_label(value: ColumnOrName, buckets: Mapping[float, str]) -> Column:
    """Label `value` using buckets keyed by inclusive lower bound; null below the lowest bound."""
    value = column(value)
    (top_bound, top_label), *lower_buckets = sorted(buckets.items(), reverse=True)
    label_expr = when(value >= top_bound, top_label)
    for lower_bound, label in lower_buckets:
        label_expr = label_expr.when(value >= lower_bound, label)
    return label_expr


def rollup_level(*names: str) -> Column:
    """Label the level in a rollup aggregation, given `names` from finest grain to grand total."""
    return lookup(bit_count(grouping_id()), dict(enumerate(names)))


def wind_compass(direction: ColumnOrName = "wind_direction") -> Column:
    return lookup(direction, preset.COMPASS_POINTS)


def visibility_description(metres: ColumnOrName = "visibility") -> Column:
    return bucket_label(metres, preset.VISIBILITY_BANDS)


def weather_type(
    code: ColumnOrName = preset.WEATHER_CODE,
    null_label: str | None = preset.NO_WEATHER_TYPE,
) -> Column:
    return when(isnull(code), null_label).otherwise(lookup(code, preset.WEATHER_TYPES))
