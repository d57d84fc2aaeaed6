"""Data quality queries over the full feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.quality import coverage, naming, profiles, sensors
from skyledger.sources.exports import write_parquet
from skyledger.sources.tables import read_observations, read_region_countries
from skyledger.workspace import new_folder


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, invalid and valid counts and the value range of each source column."""
    return profiles.column_profile(read_observations(spark, data_dir))


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's median and tail percentiles, to help tune the valid ranges."""
    return profiles.measure_percentiles(read_observations(spark, data_dir))


def approx_frequent_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent invalid values, which reveal unknown sentinels and wrong units."""
    return profiles.frequent_invalid_values(read_observations(spark, data_dir))


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting completeness per station and month."""
    return coverage.monthly_completeness(read_observations(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's outages: runs of consecutive hours with no report."""
    return coverage.reporting_gaps(read_observations(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure report arrival delays, to help decide when daily aggregates are final."""
    return coverage.arrival_delays(read_observations(spark, data_dir))


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HLL sketches and use them to estimate distinct station-hours per region."""
    sketches = coverage.build_coverage_sketches(read_observations(spark, data_dir))
    return coverage.estimate_network_coverage(
        write_parquet(sketches, new_folder(spark, "sketches"))
    )


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-hours with conflicting reports, which exact deduplication does not remove."""
    return sensors.find_conflicting_reports(read_observations(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature sensors that report the same value for six or more consecutive hours."""
    return sensors.detect_stuck_sensors(read_observations(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect one-hour temperature spikes that are in range but physically implausible."""
    return sensors.temperature_spikes(read_observations(spark, data_dir))


def cross_field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose values are individually in range but mutually inconsistent."""
    return sensors.find_inconsistent_readings(read_observations(spark, data_dir))


def sample_for_spot_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic sample of up to 20 readings per station and month for manual review."""
    return sensors.spot_check_sample(read_observations(spark, data_dir))


def country_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which country values are filled, corrected or lost when derived from the region."""
    observations = read_observations(spark, data_dir)
    return naming.country_corrections(
        observations, read_region_countries(spark, data_dir)
    )


def site_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag site names that are corrupted by stripping the code suffix or shared by stations."""
    return naming.audit_site_names(read_observations(spark, data_dir))
