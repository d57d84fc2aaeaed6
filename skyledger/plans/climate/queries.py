"""Entry points that run the climate reports on the full observation feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.climate import bulletins, daily, hourly, monthly, weather, wind
from skyledger.sources.exports import write_parquet
from skyledger.sources.tables import read_observations, read_region_countries
from skyledger.workspace import new_folder


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily climate table, with one summary per station and day."""
    summaries = daily.station_summaries(read_observations(spark, data_dir))
    return write_parquet(summaries, new_folder(spark, "daily"))


def hottest_days_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hottest site-days per region and month."""
    return daily.hottest_days_by_region(read_observations(spark, data_dir))


def extreme_full_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's hottest, coldest and widest-range days among fully observed days."""
    observations = read_observations(spark, data_dir)
    return daily.extreme_full_days(observations, read_region_countries(spark, data_dir))


def station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day a station broke its own record for heat, cold, gust or low pressure."""
    return daily.station_records(read_observations(spark, data_dir))


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days that were unusually warm for their station."""
    return daily.warm_spells(read_observations(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative heating and growing degree days and frost days per station and year."""
    return daily.degree_days(read_observations(spark, data_dir))


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour and 7-day temperature statistics for each station-hour."""
    return hourly.rolling_temperatures(read_observations(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each temperature with its station's mean for that month and hour of day."""
    return hourly.temperature_anomalies(read_observations(spark, data_dir))


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of up to six hours in each station's temperature series."""
    return hourly.fill_gaps(read_observations(spark, data_dir))


def temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly temperatures by station, region, country and network into one table."""
    observations = read_observations(spark, data_dir)
    return monthly.temperature_rollup(
        observations, read_region_countries(spark, data_dir)
    )


def temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly temperature percentiles for each region."""
    return monthly.temperature_percentiles(read_observations(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's wind frequency by compass point and speed class."""
    return wind.wind_rose(read_observations(spark, data_dir))


def daily_wind_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean wind vector per station and day."""
    return wind.daily_wind_vectors(read_observations(spark, data_dir))


def pressure_fall_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rapid pressure drops and report whether a gale followed."""
    return wind.detect_pressure_drops(read_observations(spark, data_dir))


def weather_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weather type's share of station-hours per country and month."""
    observations = read_observations(spark, data_dir)
    return weather.weather_type_shares(
        observations, read_region_countries(spark, data_dir)
    )


def weather_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly transition probabilities between weather codes per region."""
    return weather.weather_transitions(read_observations(spark, data_dir))


def visibility_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate visibility bands by region and hour of day."""
    return weather.visibility_by_hour(read_observations(spark, data_dir))


def fog_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's fog episodes, with their minimum visibility and clearing time."""
    return weather.fog_episodes(read_observations(spark, data_dir))


def morning_bulletin_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time 09:00 bulletins per station, using only reports received by then."""
    return bulletins.point_in_time_bulletins(read_observations(spark, data_dir))
