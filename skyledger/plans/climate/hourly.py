"""Rolling statistics, anomalies and gap filling for each station's hourly temperatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    hour,
    isnotnull,
    lead,
    lit,
    month,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from skyledger.functions.exact import MILLION, to_millionths
from skyledger.functions.times import epoch_hours, plus_hours
from skyledger.operators.readings import (
    STATION_HOUR,
    hourly_temperatures,
    station_hours,
)
from skyledger.preset import CODE, TEMPERATURE

HOURS_PER_WEEK = 168


def rolling_temperatures(observations: DataFrame) -> DataFrame:
    """Compute trailing 24-hour and 7-day statistics per station-hour over time-based windows."""
    station_window = Window.partitionBy(CODE).orderBy("hour_no")
    window_24h = station_window.rangeBetween(-23, 0)

    def sum_over_week(value: Column) -> Column:
        """Subtract running totals; unlike a sliding sum, the cost is independent of window size."""
        total = F.sum(value)
        prior = total.over(
            station_window.rangeBetween(Window.unboundedPreceding, -HOURS_PER_WEEK)
        )
        return total.over(station_window) - coalesce(prior, lit(0))

    hours_7d = sum_over_week(isnotnull("exact").cast("int"))
    return (
        station_hours(observations, TEMPERATURE)
        .withColumns(
            {"hour_no": epoch_hours("hour_start"), "exact": to_millionths(TEMPERATURE)}
        )
        .select(
            *STATION_HOUR,
            F.count(TEMPERATURE).over(window_24h).alias("hours_24h"),
            avg(TEMPERATURE).over(window_24h).alias("mean_24h"),
            F.min(TEMPERATURE).over(window_24h).alias("min_24h"),
            F.max(TEMPERATURE).over(window_24h).alias("max_24h"),
            try_divide(sum_over_week(col("exact")), hours_7d * MILLION).alias(
                "mean_7d"
            ),
        )
    )


def temperature_anomalies(observations: DataFrame, min_samples: int = 5) -> DataFrame:
    """Compare each temperature with the station's mean for that month of year and hour of day."""
    baseline_window = Window.partitionBy(CODE, month("obs_day"), hour("hour_start"))
    count = F.count("*").over(baseline_window)
    baseline = avg(TEMPERATURE).over(baseline_window)
    anomaly = col(TEMPERATURE) - baseline
    varies = F.min(TEMPERATURE).over(baseline_window) < F.max(TEMPERATURE).over(
        baseline_window
    )
    stddev = stddev_samp(TEMPERATURE).over(baseline_window)
    z_score = when(varies & (count >= min_samples), anomaly / stddev)
    return hourly_temperatures(observations).select(
        *STATION_HOUR,
        TEMPERATURE,
        count.alias("peers"),
        baseline.alias("normal_temperature"),
        anomaly.alias("anomaly"),
        z_score.alias("z_score"),
    )


def fill_gaps(observations: DataFrame, max_missing: int = 6) -> DataFrame:
    """Return measured temperatures, linearly interpolating gaps of up to `max_missing` hours."""
    station_window = Window.partitionBy(CODE).orderBy("hour_start")
    hour_delta = epoch_hours(lead("hour_start").over(station_window)) - epoch_hours(
        "hour_start"
    )
    temp_delta = lead(TEMPERATURE).over(station_window) - col(TEMPERATURE)
    hours_to_fill = when(
        col("to_next") <= max_missing + 1, col("to_next") - 1
    ).otherwise(0)
    is_interpolated = col("step") > 0
    offset = when(
        is_interpolated, col("rise") * col("step") / col("to_next")
    ).otherwise(0)
    return (
        hourly_temperatures(observations)
        .withColumns({"to_next": hour_delta, "rise": temp_delta})
        .withColumn("step", explode(sequence(lit(0), hours_to_fill)))
        .select(
            CODE,
            plus_hours("hour_start", col("step")).alias("hour_start"),
            (col(TEMPERATURE) + offset).alias("temperature"),
            is_interpolated.alias("interpolated"),
        )
    )
