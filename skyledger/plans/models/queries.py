"""Modelling jobs, run against the full observation feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.models import (
    analogues,
    breaks,
    clusters,
    forecasts,
    homogenisation,
    offsets,
    patterns,
    station_fits,
    weibull,
)
from skyledger.sources.tables import read_observations, read_places
from skyledger.workspace import new_folder

TRAINING_CUTOFF = datetime(2024, 4, 1)
TREND_ORIGIN = datetime(2024, 4, 1)


def forecast_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a six-hour-ahead temperature model and score the data from the cutoff onwards."""
    observations = read_observations(spark, data_dir)
    return forecasts.forecast_temperature(
        observations, TRAINING_CUTOFF, new_folder(spark, "model")
    )


def forecast_fog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a three-hour-ahead fog probability model and score the data from the cutoff onwards."""
    observations = read_observations(spark, data_dir)
    return forecasts.forecast_fog(
        observations, TRAINING_CUTOFF, new_folder(spark, "model")
    )


def impute_weather_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the other measures to impute the group for missing weather codes."""
    observations = read_observations(spark, data_dir)
    return forecasts.impute_weather_group(
        observations, TRAINING_CUTOFF, new_folder(spark, "model")
    )


def wind_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each station's wind speeds, for wind-energy siting."""
    return weibull.fit_weibull(read_observations(spark, data_dir))


def station_trend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model per station that separates the temperature trend from the daily cycle."""
    return station_fits.fit_trend_models(
        read_observations(spark, data_dir), TREND_ORIGIN
    )


def unusual_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each station's hourly multivariate outliers in temperature, wind and pressure."""
    return station_fits.detect_multivariate_outliers(read_observations(spark, data_dir))


def station_temperature_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature offset, so stations with data gaps are comparable."""
    return offsets.fit_temperature_offsets(read_observations(spark, data_dir))


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four climate types by temperature and wind speed."""
    return clusters.fit_climate_clusters(read_observations(spark, data_dir))


def temperature_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three leading spatial patterns of daily temperature variation."""
    return patterns.compute_temperature_patterns(read_observations(spark, data_dir))


def analogue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earlier day with the most similar temperature curve for each station-day."""
    return analogues.find_analogue_days(read_observations(spark, data_dir))


def temperature_break_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the most likely day of a level shift at each station, relative to its neighbours."""
    return breaks.detect_break_points(read_observations(spark, data_dir))


def homogenise_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hourly temperatures, corrected for relocations and instrument changes."""
    return homogenisation.homogenise_temperatures(read_observations(spark, data_dir))
