"""Mapping of station temperatures to places, counties and a regular grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    ceil,
    col,
    cos,
    count,
    count_distinct,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    radians,
    sequence,
    sin,
    struct,
)

from skyledger.functions.sphere import EARTH_RADIUS_M, distance_m
from skyledger.operators.addresses import place_points, with_nearest_place
from skyledger.operators.proximity import POINT_COLUMNS, nearest_targets
from skyledger.operators.readings import (
    STATION_DAY,
    broadcast_per_station,
    daily_means,
    hourly_temperatures,
    station_positions,
)
from skyledger.preset import CODE, TEMPERATURE
from skyledger.workspace import materialize


def hottest_day_per_place(
    observations: DataFrame, places: DataFrame, radius_m: int = 50_000
) -> DataFrame:
    """Return each place's nearest station with temperature data and that station's hottest day."""
    hottest_days = (
        daily_means(observations)
        .groupBy(CODE)
        .agg(
            min_by("obs_day", struct(-col("hundredths"), "obs_day")).alias(
                "hottest_day"
            ),
            (F.max("hundredths") / 100).alias("mean_temperature"),
        )
    )
    stations = materialize(station_positions(observations).join(hottest_days, CODE))
    targets = stations.withColumnRenamed(CODE, "target_id")
    nearest_stations = (
        nearest_targets(place_points(places), targets, radius_m)
        .withColumnRenamed("target_id", CODE)
        .join(broadcast_per_station(stations.drop(*POINT_COLUMNS)), CODE)
    )
    # Join back on place_id to avoid skew: places without coordinates would share one join key.
    matched_places = place_points(places).join(nearest_stations, list(POINT_COLUMNS))
    return places.join(matched_places, "place_id", "left").select(
        "place_id", CODE, "distance_m", "hottest_day", "mean_temperature"
    )


def county_daily_temperatures(observations: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate daily temperatures by geocoded county. Unmatched hours get a null county."""
    daily_by_point = (
        hourly_temperatures(observations, *POINT_COLUMNS)
        .groupBy(*STATION_DAY, *POINT_COLUMNS)
        .agg(
            count("*").alias("hours"),
            F.sum(TEMPERATURE).alias("total"),
            F.max(TEMPERATURE).alias("highest"),
        )
    )
    return (
        with_nearest_place(materialize(daily_by_point), places)
        .groupBy("state", "county", "obs_day")
        .agg(
            count_distinct(CODE).alias("stations"),
            F.sum("hours").alias("hours"),
            (F.sum("total") / F.sum("hours")).alias("mean_temperature"),
            F.max("highest").alias("max_temperature"),
        )
    )


def gridded_daily_temperatures(
    observations: DataFrame,
    nodes_per_degree: int = 4,
    radius_m: int = 50_000,
    min_distance_m: int = 1_000,
) -> DataFrame:
    """Interpolate daily means onto a grid using inverse squared distance weighting.

    Distances are clamped to at least `min_distance_m`.
    """
    nodes = _nodes_in_range(station_positions(observations), nodes_per_degree, radius_m)
    weight = F.pow(greatest("distance_m", lit(min_distance_m)), -2)
    return (
        daily_means(observations)
        .join(nodes.select(CODE, "grid_lat", "grid_lon", weight.alias("weight")), CODE)
        .groupBy("grid_lat", "grid_lon", "obs_day")
        .agg(
            count("*").alias("stations"),
            (F.sum(col("weight") * col("daily_mean")) / F.sum("weight")).alias(
                "temperature"
            ),
        )
    )


def _nodes_in_range(
    positions: DataFrame, nodes_per_degree: int, radius_m: int
) -> DataFrame:
    """Generate grid nodes within `radius_m` of each station without building the full grid."""
    angular_radius = (radius_m + 1) / EARTH_RADIUS_M
    pole_row = 90 * nodes_per_degree
    num_columns = 360 * nodes_per_degree
    row_radius = math.ceil(math.degrees(angular_radius) * nodes_per_degree) + 1
    station_row = floor(col("latitude") * nodes_per_degree)

    # The spherical law of cosines gives the search circle's longitude extent at each grid row.
    lat = radians("latitude")
    grid_lat = radians("grid_lat")
    cosine = (math.cos(angular_radius) - sin(lat) * sin(grid_lat)) / (
        cos(lat) * cos(grid_lat)
    )
    half_width = degrees(acos(greatest(lit(-1.0), least(lit(1.0), cosine))))
    west = floor((col("longitude") - half_width) * nodes_per_degree)
    east = least(
        ceil((col("longitude") + half_width) * nodes_per_degree), west + num_columns - 1
    )
    wrapped_column = (
        pmod(col("column") + num_columns // 2, num_columns) - num_columns // 2
    )
    return (
        positions.withColumn(
            "row", explode(sequence(station_row - row_radius, station_row + row_radius))
        )
        .filter(F.abs("row") < pole_row)
        .withColumn("grid_lat", col("row") / nodes_per_degree)
        .withColumn("column", explode(sequence(west, east)))
        .withColumn("grid_lon", wrapped_column / nodes_per_degree)
        .withColumn("distance_m", distance_m(*POINT_COLUMNS, "grid_lat", "grid_lon"))
        .filter(col("distance_m") <= radius_m)
    )
