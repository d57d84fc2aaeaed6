"""Maximum-likelihood Weibull fits of each station's wind speeds."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, size, struct

from skyledger.operators.readings import station_hours
from skyledger.plans.models.station_fits import MIN_HOURS
from skyledger.preset import CODE

# The shape parameter is solved by bisection in log space. This range covers every possible
# solution for integer speeds below 255 mph.
_LOG_SHAPE_RANGE = (-4.0, 28.0)
_BISECTION_ITERATIONS = 56


def fit_weibull(observations: DataFrame) -> DataFrame:
    """Estimate the Weibull shape, scale and 99th percentile per station, excluding calm hours.

    The likelihood depends only on the wind speed histogram, so Spark aggregates each station to
    at most 254 counts, and the solver is vectorized over all stations in an Arrow batch.
    """

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            station_idx = batch["speeds"].value_parent_indices().to_numpy()
            speeds, counts = (
                field.to_numpy() for field in batch["speeds"].flatten().flatten()
            )
            hours = batch["hours"].to_numpy()
            max_speed = batch["top_speed"].to_numpy()
            # Normalize by the station's maximum speed so that exponentiation cannot overflow.
            log_speeds = np.log(speeds / max_speed[station_idx])
            weights = counts / hours[station_idx]
            centered_logs = (
                log_speeds - np.bincount(station_idx, weights * log_speeds)[station_idx]
            )

            low, high = (np.full(len(batch), bound) for bound in _LOG_SHAPE_RANGE)
            for _ in range(_BISECTION_ITERATIONS):
                mid = (low + high) / 2
                shape = np.exp(mid)
                powers = weights * np.exp(shape[station_idx] * log_speeds)
                too_high = (
                    np.bincount(
                        station_idx, powers * (centered_logs - 1 / shape[station_idx])
                    )
                    > 0
                )
                low = np.where(too_high, low, mid)
                high = np.where(too_high, mid, high)

            scale = max_speed * np.bincount(station_idx, powers) ** (1 / shape)
            yield pa.record_batch(
                {
                    CODE: batch[CODE],
                    "hours": hours,
                    "weibull_shape": shape,
                    "weibull_scale": scale,
                }
            )

    p99 = col("weibull_scale") * F.pow(lit(math.log(100)), 1 / col("weibull_shape"))
    return (
        station_hours(observations, "wind_speed")
        .filter("wind_speed > 0")
        .groupBy(CODE, "wind_speed")
        .count()
        .groupBy(CODE)
        .agg(
            F.sum("count").alias("hours"),
            F.max("wind_speed").alias("top_speed"),
            collect_list(struct("wind_speed", "count")).alias("speeds"),
        )
        .filter((col("hours") >= MIN_HOURS) & (size("speeds") > 1))
        .mapInArrow(
            fit_batches,
            f"{CODE} long, hours long, weibull_shape double, weibull_scale double",
        )
        .withColumn("p99_speed", p99)
    )
