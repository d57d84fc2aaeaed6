"""Checks of each station's temperatures against its neighbours' for the same hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    count,
    covar_pop,
    size,
    sqrt,
    var_pop,
    when,
)

from skyledger.functions.exact import MILLION, to_millionths, twice_median
from skyledger.operators.neighbours import (
    neighbour_pairs,
    temperatures_and_neighbours,
    with_neighbour_values,
)
from skyledger.operators.readings import STATION_HOUR
from skyledger.preset import CODE, TEMPERATURE


def detect_spatial_outliers(
    observations: DataFrame, min_neighbours: int = 3, tolerance: float = 6
) -> DataFrame:
    """Return station-hours that deviate from the neighbour median by over `tolerance` degrees."""
    hourly, neighbours = temperatures_and_neighbours(observations)
    with_neighbours = with_neighbour_values(
        hourly, neighbours, "hour_start", TEMPERATURE
    )
    twice_difference = 2 * to_millionths(TEMPERATURE) - to_millionths("twice_median")
    return (
        with_neighbours.withColumn("present", array_compact("neighbour_values"))
        .filter(size("present") >= min_neighbours)
        .withColumn("twice_median", twice_median("present"))
        .filter(F.abs(twice_difference) > round(2 * tolerance * MILLION))
        .select(
            *STATION_HOUR,
            TEMPERATURE,
            size("present").alias("neighbours"),
            (col("twice_median") / 2).alias("neighbour_median"),
            (twice_difference / (2 * MILLION)).alias("difference"),
        )
    )


def neighbour_agreement(observations: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute the bias, RMS difference and Pearson correlation for each station-neighbour pair."""
    hourly, neighbours = temperatures_and_neighbours(observations)
    pairs = neighbour_pairs(hourly, neighbours, "hour_start", TEMPERATURE)
    temp = col(TEMPERATURE)
    neighbour_temp = col("neighbour_value")
    both_vary = (F.min(temp) < F.max(temp)) & (
        F.min(neighbour_temp) < F.max(neighbour_temp)
    )
    pearson = covar_pop(temp, neighbour_temp) / sqrt(
        var_pop(temp) * var_pop(neighbour_temp)
    )
    pair_stats = pairs.groupBy(CODE, "neighbour_rank").agg(
        count("*").alias("shared_hours"),
        avg(temp - neighbour_temp).alias("mean_difference"),
        sqrt(avg(F.pow(temp - neighbour_temp, 2))).alias("rms_difference"),
        when(both_vary & (count("*") >= min_hours), pearson).alias("correlation"),
    )
    return (
        neighbours.join(pair_stats, [CODE, "neighbour_rank"], "left")
        .drop("neighbour_rank", "distance_m")
        .fillna({"shared_hours": 0})
    )
