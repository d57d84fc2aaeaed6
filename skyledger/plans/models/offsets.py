"""Per-station temperature offsets, controlling for the weather in the hours each one reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, lit, stddev_pop

from skyledger.operators.readings import (
    STATION_HOUR,
    broadcast_per_station,
    hourly_temperatures,
)
from skyledger.preset import CODE, TEMPERATURE
from skyledger.workspace import materialize

_OFFSET_COLUMN = "temperature_offset"


def fit_temperature_offsets(
    observations: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Fit `temperature = hour effect + station offset` by alternating least squares.

    The data is partitioned and sorted by hour once. Each iteration then computes the hour effects
    within partitions and shuffles only partial aggregates per station.
    """
    temperatures = materialize(
        hourly_temperatures(observations).select(*STATION_HOUR, TEMPERATURE)
    )
    by_hour = temperatures.repartition(
        max(temperatures.rdd.getNumPartitions(), 1), "hour_start"
    )
    hourly = by_hour.sortWithinPartitions("hour_start").persist()
    hour_effect = avg(col(TEMPERATURE) - col(_OFFSET_COLUMN)).over(
        Window.partitionBy("hour_start")
    )

    def update_offsets(with_offsets: DataFrame) -> DataFrame:
        return (
            with_offsets.select(
                CODE, (col(TEMPERATURE) - hour_effect).alias("above_level")
            )
            .groupBy(CODE)
            .agg(
                count("*").alias("hours"),
                avg("above_level").alias(_OFFSET_COLUMN),
                stddev_pop("above_level").alias("rms_residual"),
            )
        )

    try:
        offsets = update_offsets(hourly.withColumn(_OFFSET_COLUMN, lit(0.0)))
        for _ in range(num_iterations - 1):
            offsets = update_offsets(hourly.join(broadcast_per_station(offsets), CODE))
        return materialize(offsets)
    finally:
        hourly.unpersist()
