"""Data profiling for the raw feed. Redelivered rows are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, percentile_approx, struct

from skyledger.functions.labels import lookup
from skyledger.operators.cleaning import clean
from skyledger.operators.computed import where_computed
from skyledger.operators.validation import (
    Rule,
    is_valid_row,
    nullify_invalid,
    build_rules,
)
from skyledger.preset import CODE, SOURCE_COLUMNS, TEMPERATURE
from skyledger.workspace import materialize

PROFILED_MEASURES = ("wind_speed", "wind_gust", "visibility", TEMPERATURE, "pressure")
_PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def column_profile(observations: DataFrame) -> DataFrame:
    """Compute missing, invalid, valid and distinct counts and valid min/max per source column."""
    profile = (
        _cell_counts(clean(observations))
        .groupBy("column_name")
        .agg(
            expr("sum(if(missing, cells, 0)) AS missing_values"),
            expr("sum(if(missing OR valid, 0, cells)) AS invalid_values"),
            expr("sum(if(valid, cells, 0)) AS valid_values"),
            expr("count_if(valid) AS distinct_valid"),
            expr("min(if(valid, number_value, NULL)) AS min_value"),
            expr("max(if(valid, number_value, NULL)) AS max_value"),
        )
    )
    all_columns = observations.sparkSession.range(
        len(SOURCE_COLUMNS), numPartitions=1
    ).select(lookup("id", dict(enumerate(SOURCE_COLUMNS))).alias("column_name"))
    count_cols = ["missing_values", "invalid_values", "valid_values", "distinct_valid"]
    return all_columns.join(profile, "column_name", "left").fillna(0, count_cols)


def frequent_invalid_values(
    observations: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Return the invalid values that each account for at least `min_percent` of invalid cells.

    Invalid values are rare and low-cardinality, so exact counts cost no more than a sketch would.
    """
    cleaned = clean(observations)
    counts = _cell_counts(where_computed(cleaned, ~is_valid_row(cleaned)))
    invalid_counts = materialize(counts.filter("NOT missing AND NOT valid"))
    is_frequent = (
        col("cells") * 100 >= invalid_counts.agg(F.sum("cells")).scalar() * min_percent
    )
    return invalid_counts.filter(is_frequent).select(
        "column_name",
        "number_value",
        "text_value",
        col("cells").alias("estimated_cells"),
    )


def measure_percentiles(
    observations: DataFrame,
    measures: Sequence[str] = PROFILED_MEASURES,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate p1, p50 and p99 per station and measure, with a rank error of 1/`accuracy`."""
    measure_aggs = (
        struct(
            count(name).alias("value_count"),
            percentile_approx(name, list(_PERCENTILES.values()), accuracy).alias(
                "estimates"
            ),
        ).alias(name)
        for name in measures
    )
    estimates = (
        col("sketch.estimates")[i].alias(name) for i, name in enumerate(_PERCENTILES)
    )
    return (
        nullify_invalid(clean(observations))
        .filter(isnotnull(CODE))
        .groupBy(CODE)
        .agg(*measure_aggs)
        .unpivot(CODE, list(measures), "measure", "sketch")
        .select(CODE, "measure", "sketch.value_count", *estimates)
        .filter("value_count > 0")
    )


def _cell_counts(cleaned: DataFrame) -> DataFrame:
    """Count cells per source column and distinct value, with `missing` and `valid` flags."""

    def build_stack_row(index: int, rule: Rule) -> str:
        value_sql = (
            f"NULL, {rule.value}" if rule.holds_text else f"double({rule.value}), NULL"
        )
        return f"{index}, {rule.missing}, {rule.valid}, {value_sql}"

    rules = build_rules(cleaned)
    stack_args = ", ".join(
        build_stack_row(index, rule) for index, rule in enumerate(rules)
    )
    stack_cols = ["position", "missing", "valid", "number_value", "text_value"]
    return (
        cleaned.selectExpr(
            f"stack({len(rules)}, {stack_args}) AS ({', '.join(stack_cols)})"
        )
        .groupBy(stack_cols)
        .agg(count("*").alias("cells"))
        .withColumn("column_name", lookup("position", dict(enumerate(SOURCE_COLUMNS))))
    )
