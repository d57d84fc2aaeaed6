"""Sensor checks for suspect values that pass range validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from skyledger.functions.exact import MILLION, to_millionths
from skyledger.functions.times import plus_hours
from skyledger.operators.readings import (
    ARRIVAL_ORDER,
    STATION_HOUR,
    readings_with_duplicates,
    hourly_temperatures,
    readings,
)
from skyledger.operators.spans import hours_interval, with_span_start
from skyledger.preset import CODE, FOG_BELOW_M, MEASURES, TEMPERATURE
from skyledger.workspace import materialize

# SQL predicates that match physically implausible combinations of values in a reading.
CONSISTENCY_CHECKS = {
    "gust_below_speed": "wind_gust < wind_speed",
    "fog_with_clear_view": f"significant_weather_code = 6 AND visibility >= {FOG_BELOW_M}",
    "snow_when_warm": "significant_weather_code BETWEEN 22 AND 27 AND screen_temperature > 6",
    "frozen_rain": "significant_weather_code BETWEEN 9 AND 15 AND screen_temperature < -5",
    "received_before_observed": "received_at < hour_start",
}


def find_conflicting_reports(observations: DataFrame) -> DataFrame:
    """Return station-hours with at least two distinct sets of measure values."""
    variants = (
        readings(observations, *MEASURES)
        .groupBy(*STATION_HOUR, *MEASURES)
        .agg(
            count("*").alias("readings"), F.max(struct(*ARRIVAL_ORDER)).alias("latest")
        )
    )
    return (
        variants.groupBy(*STATION_HOUR)
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("variants"),
            F.min(TEMPERATURE).alias("min_temperature"),
            F.max(TEMPERATURE).alias("max_temperature"),
            F.max("latest")["report_id"].alias("latest_report_id"),
        )
        .filter("variants > 1")
    )


def detect_stuck_sensors(observations: DataFrame, min_hours: int = 6) -> DataFrame:
    """Return each station's runs of at least `min_hours` consecutive hours at one temperature."""
    run_keys = [CODE, TEMPERATURE]
    return (
        with_span_start(
            hourly_temperatures(observations), run_keys, "hour_start", hours_interval(1)
        )
        .groupBy(*run_keys, col("span_start").alias("run_start"))
        .agg(F.max("hour_start").alias("run_end"), count("*").alias("hours"))
        .filter(col("hours") >= min_hours)
        .select(CODE, "run_start", "run_end", "hours", TEMPERATURE)
    )


def temperature_spikes(observations: DataFrame, threshold: float = 5) -> DataFrame:
    """Return hours more than `threshold` degrees above both adjacent hours, or below both."""
    window = Window.partitionBy(CODE).orderBy("hour_start")
    adjacent_temps = {
        name: when(
            lead("hour_start", offset).over(window) == plus_hours("hour_start", offset),
            lead(TEMPERATURE, offset).over(window),
        )
        for name, offset in (("previous_temperature", -1), ("next_temperature", 1))
    }
    deltas = [
        to_millionths(TEMPERATURE) - to_millionths(name) for name in adjacent_temps
    ]
    limit = round(threshold * MILLION)
    direction = when(least(*deltas) > limit, "up").when(
        greatest(*deltas) < -limit, "down"
    )
    return (
        hourly_temperatures(observations)
        .withColumns(adjacent_temps)
        .select(
            *STATION_HOUR, TEMPERATURE, *adjacent_temps, direction.alias("direction")
        )
        .dropna()
    )


def find_inconsistent_readings(
    observations: DataFrame, checks: Mapping[str, str] = CONSISTENCY_CHECKS
) -> DataFrame:
    """Return one row per reading and failed check, including superseded readings."""
    violations = array(
        [when(expr(condition), name) for name, condition in checks.items()]
    )
    return (
        readings_with_duplicates(observations, *MEASURES)
        .select("report_id", explode(violations).alias("check_name"), *STATION_HOUR)
        .filter(isnotnull("check_name"))
        .distinct()
    )


def spot_check_sample(
    observations: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `size` readings per station and month, with weights summing to the group total.

    Selecting the lowest report ID hashes makes the sample independent of row order and
    redeliveries, and lets Spark keep only `size` rows per group on each side of the shuffle.
    """
    group_keys = [CODE, "obs_month"]
    population = materialize(
        readings(observations, TEMPERATURE).drop("obs_day", "received_at")
    )
    window = Window.partitionBy(group_keys).orderBy(
        xxhash64("report_id", lit(seed)), "report_id"
    )
    sample = population.withColumn("lot", row_number().over(window)).filter(
        col("lot") <= size
    )
    weight = count("*") / least(count("*"), lit(size))
    weights = population.groupBy(group_keys).agg(weight.alias("weight"))
    weighted_sample = sample.join(weights, group_keys)
    return weighted_sample.select(
        "report_id", *group_keys, "hour_start", TEMPERATURE, "weight"
    )
