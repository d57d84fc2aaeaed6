"""Monthly temperature aggregates by geographic area."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor

from skyledger.functions.exact import floor_div
from skyledger.functions.labels import rollup_level
from skyledger.operators.curation import with_country
from skyledger.operators.ordered import cumulative_counts, value_at
from skyledger.operators.readings import hourly_temperatures
from skyledger.preset import CODE, TEMPERATURE


def temperature_rollup(
    observations: DataFrame, region_countries: DataFrame
) -> DataFrame:
    """Roll up each month by station, region, country and network, weighting hours equally.

    Hours are pre-aggregated to station-months, so only those rows expand to the four grouping sets.
    """
    station_months = (
        hourly_temperatures(observations, "region")
        .groupBy("obs_month", "region", CODE)
        .agg(
            count("*").alias("hours"),
            F.sum(TEMPERATURE).alias("total"),
            F.min(TEMPERATURE).alias("lowest"),
            F.max(TEMPERATURE).alias("highest"),
        )
    )
    area_columns = ["country", "region", CODE]
    grouping_sets = [
        ["obs_month", *area_columns[:depth]] for depth in range(len(area_columns) + 1)
    ]
    metrics = {
        "stations": count_distinct(CODE),
        "hours": F.sum("hours"),
        "mean_temperature": F.sum("total") / F.sum("hours"),
        "min_temperature": F.min("lowest"),
        "max_temperature": F.max("highest"),
    }
    return (
        with_country(station_months, region_countries)
        .groupingSets(grouping_sets, "obs_month", *area_columns)
        .agg(
            rollup_level("station", "region", "country", "all").alias("area_level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("obs_month", "area_level", *area_columns, *metrics)
    )


def temperature_percentiles(
    observations: DataFrame, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles per region and month from value counts."""

    def percentile(percent: int) -> Column:
        position = (col("group_rows") - 1) * percent
        lower = value_at(TEMPERATURE, floor_div(position, 100))
        upper = value_at(TEMPERATURE, floor_div(position, 100) + 1)
        return (lower + (upper - lower) * F.max(position % 100) / 100).alias(
            f"p{percent:02d}"
        )

    group_keys = ["region", "obs_month"]
    counts = (
        hourly_temperatures(observations, "region")
        .groupBy(*group_keys, TEMPERATURE)
        .count()
    )
    ranked = cumulative_counts(
        counts, group_keys, [TEMPERATURE], block=floor(TEMPERATURE)
    )
    return ranked.groupBy(group_keys).agg(
        F.sum("count").alias("hours"), *map(percentile, percents)
    )
