"""Per-station models fitted from aggregates, so no task needs a station's full time series."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    covar_samp,
    expr,
    hour,
    sin,
    sqrt,
    try_divide,
)

from skyledger.functions.algebra import adjugate, determinant, dot
from skyledger.functions.times import epoch_hours, timestamp
from skyledger.operators.readings import (
    STATION_HOUR,
    broadcast_per_station,
    hourly_temperatures,
    station_hours,
)
from skyledger.preset import CODE, TEMPERATURE
from skyledger.workspace import materialize

MIN_HOURS = 48


def fit_trend_models(observations: DataFrame, origin: datetime) -> DataFrame:
    """Fit a least-squares temperature model for each station.

    The features are days since `origin` and the sine and cosine of the daily cycle.
    """
    angle = hour("hour_start") * (2 * math.pi / 24)
    features = {
        "days": (epoch_hours("hour_start") - epoch_hours(timestamp(origin))) / 24,
        "sine": sin(angle),
        "cosine": cos(angle),
    }
    coef_names = ["trend_per_day", "daily_sine", "daily_cosine"]
    hourly = materialize(hourly_temperatures(observations)).withColumns(features)

    hours_of_day = bit_count(bit_or(expr("shiftleft(1, hour(hour_start))")))
    moments = _compute_moments(
        hourly, [*features, TEMPERATURE], hours_of_day.alias("hours_of_day")
    )
    covariance = _covariance_matrix(features)
    target_cov = [_covariance_col(name, TEMPERATURE) for name in features]
    coefficients = (
        dot(row, target_cov) / determinant(covariance) for row in adjugate(covariance)
    )
    coef_cols = [col(name) for name in coef_names]
    mean_contribution = dot(coef_cols, [_mean_col(name) for name in features])
    models = (
        moments.filter("hours_of_day = 24")
        .withColumns(dict(zip(coef_names, coefficients)))
        .select(
            CODE,
            "hours",
            (_mean_col(TEMPERATURE) - mean_contribution).alias("intercept"),
            *coef_names,
        )
    )

    prediction = col("intercept") + dot(coef_cols, [col(name) for name in features])
    return (
        hourly.join(broadcast_per_station(models), CODE)
        .groupBy(models.columns)
        .agg(sqrt(avg(F.pow(col(TEMPERATURE) - prediction, 2))).alias("rms_error"))
    )


def detect_multivariate_outliers(
    observations: DataFrame, threshold: float = 16.27
) -> DataFrame:
    """Return hours whose squared Mahalanobis distance from the station mean exceeds `threshold`.

    The default threshold flags 0.1% of hours for normally distributed data. Stations with
    constant or collinear measures are skipped.
    """
    measures = [TEMPERATURE, "wind_speed", "pressure"]
    hourly = materialize(station_hours(observations, *measures).dropna())

    covariance = _covariance_matrix(measures)
    variance_product = covariance[0][0] * covariance[1][1] * covariance[2][2]
    all_vary = expr(" AND ".join(f"min({name}) < max({name})" for name in measures))
    models = _compute_moments(hourly, measures, all_vary.alias("all_vary")).filter(
        col("all_vary") & (determinant(covariance) >= 1e-6 * variance_product)
    )

    centered = [col(name) - _mean_col(name) for name in measures]
    score_numerator = dot(
        centered, [dot(row, centered) for row in adjugate(covariance)]
    )
    return (
        hourly.join(broadcast_per_station(models), CODE)
        .withColumn("score", try_divide(score_numerator, determinant(covariance)))
        .select(*STATION_HOUR, *measures, "score")
        .filter(col("score") > threshold)
    )


def _compute_moments(
    hourly: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute means and sample covariances for each station with at least `MIN_HOURS` hours."""
    means = [avg(name).alias(f"mean_{name}") for name in columns]
    pairs = combinations_with_replacement(sorted(columns), 2)
    covariances = [covar_samp(a, b).alias(f"{a}_with_{b}") for a, b in pairs]
    moments = hourly.groupBy(CODE).agg(
        count("*").alias("hours"), *means, *covariances, *extra_aggs
    )
    return moments.filter(col("hours") >= MIN_HOURS)


def _mean_col(name: str) -> Column:
    return col(f"mean_{name}")


def _covariance_col(*pair: str) -> Column:
    return col("_with_".join(sorted(pair)))


def _covariance_matrix(names: Sequence[str]) -> list[list[Column]]:
    return [[_covariance_col(row, column) for column in names] for row in names]
