"""Wind direction and speed statistics, and pressure drop detection for gale warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, avg, col, cos, count, hypot, radians, sin, when

from skyledger.functions import labels
from skyledger.functions.times import epoch_hours
from skyledger.operators.readings import STATION_DAY, STATION_HOUR, station_hours
from skyledger.preset import CODE, GALE_FROM_MPH

# Wind speed classes, keyed by their lower bound in mph.
WIND_SPEED_CLASSES = {
    0: "calm",
    1: "light",
    13: "moderate",
    25: "strong",
    GALE_FROM_MPH: "gale",
}
DEGREES_PER_POINT = 22.5

# A mean vector with a magnitude below this, in mph, has no meaningful bearing.
_CALM_SPEED_EPSILON = 1e-6


def wind_rose(observations: DataFrame) -> DataFrame:
    """Compute each station's hour count and share by compass point and speed class.

    Calm hours have a null compass point.
    """
    compass = when(col("wind_speed") > 0, labels.wind_compass())
    speed_class = labels.bucket_label("wind_speed", WIND_SPEED_CLASSES)
    return (
        _get_hourly_wind(observations)
        .groupBy(CODE, compass.alias("wind_compass"), speed_class.alias("speed_class"))
        .agg(count("*").alias("hours"))
        .withColumn(
            "share", col("hours") / F.sum("hours").over(Window.partitionBy(CODE))
        )
    )


def daily_wind_vectors(observations: DataFrame) -> DataFrame:
    """Compute daily mean wind as a vector, so bearings either side of north average to north."""
    bearing = radians(col("wind_direction") * DEGREES_PER_POINT)
    east = avg(col("wind_speed") * sin(bearing))
    north = avg(col("wind_speed") * cos(bearing))
    degrees = F.round((F.degrees(atan2(east, north)) + 360) % 360, 3) % 360
    return (
        _get_hourly_wind(observations)
        .groupBy(*STATION_DAY)
        .agg(
            count("*").alias("hours"),
            avg("wind_speed").alias("mean_speed"),
            hypot(east, north).alias("vector_speed"),
            when(hypot(east, north) >= _CALM_SPEED_EPSILON, degrees).alias(
                "from_degrees"
            ),
        )
    )


def detect_pressure_drops(observations: DataFrame, min_drop_hpa: int = 4) -> DataFrame:
    """Find hours ending a rapid 3-hour pressure drop, with wind metrics for the next 12 hours."""
    station_window = Window.partitionBy(CODE).orderBy("hour_no")
    next_12h = station_window.rangeBetween(1, 12)
    pressure_drop = F.max("pressure").over(station_window.rangeBetween(-3, -3)) - col(
        "pressure"
    )
    gale_hour = F.min(when(col("wind_speed") >= GALE_FROM_MPH, col("hour_no"))).over(
        next_12h
    )
    return (
        station_hours(observations, "pressure", "wind_speed")
        .withColumn("hour_no", epoch_hours("hour_start"))
        .select(
            *STATION_HOUR,
            "pressure",
            pressure_drop.alias("fall_hpa"),
            F.max("wind_speed").over(next_12h).alias("max_wind_next_12h"),
            (gale_hour - col("hour_no")).cast("int").alias("hours_to_gale"),
        )
        .filter(col("fall_hpa") >= min_drop_hpa)
    )


def _get_hourly_wind(observations: DataFrame) -> DataFrame:
    wind_columns = ["wind_direction", "wind_speed"]
    return station_hours(observations, *wind_columns).dropna(subset=wind_columns)
