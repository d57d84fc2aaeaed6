"""Spatial queries over the full feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from skyledger.plans.spatial import cross_checks, maps, networks
from skyledger.sources.tables import (
    read_observations,
    read_places,
    read_region_countries,
)


def place_hottest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gazetteer place with its nearest station and that station's hottest day."""
    return maps.hottest_day_per_place(
        read_observations(spark, data_dir), read_places(spark, data_dir)
    )


def county_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily temperatures by geocoded county rather than by reported region."""
    observations = read_observations(spark, data_dir)
    return maps.county_daily_temperatures(observations, read_places(spark, data_dir))


def gridded_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily mean temperatures onto a quarter-degree grid."""
    return maps.gridded_daily_temperatures(read_observations(spark, data_dir))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures more than 6 degrees from the median of nearby stations in the same hour."""
    return cross_checks.detect_spatial_outliers(read_observations(spark, data_dir))


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each station with its neighbours, to help find redundant or faulty stations."""
    return cross_checks.neighbour_agreement(read_observations(spark, data_dir))


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station codes into physical sites by transitively linking positions within 1 km."""
    return networks.group_colocated_stations(read_observations(spark, data_dir))


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect storms as clusters of windy station-hours connected in space and time."""
    return networks.detect_storm_systems(read_observations(spark, data_dir))


def infer_missing_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing station regions and countries by label propagation from neighbours."""
    observations = read_observations(spark, data_dir)
    return networks.infer_regions(observations, read_region_countries(spark, data_dir))
