"""Supervised models trained on the hours before a cutoff and applied to later hours.

Each model is saved to `model_path` and reloaded from there for scoring.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, count, hour, isnotnull, lit, sin

from skyledger.functions.labels import lookup
from skyledger.functions.times import epoch_hours, timestamp
from skyledger.operators.readings import (
    STATION_HOUR,
    hourly_temperatures,
    station_hours,
)
from skyledger.operators.spreading import estimate_num_partitions
from skyledger.preset import CODE, FOG_BELOW_M, TEMPERATURE, WEATHER_CODE
from skyledger.workspace import materialize

# Weather codes grouped into broad categories.
WEATHER_GROUPS = {
    "clear": (0, 1, 2, 3),
    "murk": (5, 6),
    "cloud": (7, 8),
    "rain": (*range(9, 16), 28, 29, 30),
    "wintry": tuple(range(16, 28)),
}

# Fill value for null tree features. It is below every real value, so nulls get their own branch.
_MISSING_VALUE_SENTINEL = -1000.0

_SAMPLES_PER_TASK = 1_000_000
_MIN_TASKS = 8


def forecast_temperature(
    observations: DataFrame, cutoff: datetime, model_path: str, lead_hours: int = 6
) -> DataFrame:
    """Forecast hourly temperatures from `cutoff` onwards.

    A linear regression predicts the change over `lead_hours`. Its features are the time of day,
    the station's typical change at that time, and the latest temperature's deviation from its
    rolling means.
    """
    if not 0 < lead_hours <= 24:
        raise ValueError("The lead time must be between 1 and 24 hours.")
    origin_temp = col("origin_temperature")
    hour_of_day_window = Window.partitionBy(CODE, hour("hour_start")).orderBy("hour_no")
    history_window = hour_of_day_window.rowsBetween(Window.unboundedPreceding, -1)
    lag_features = {
        "above_day_mean": origin_temp
        - _lagged_aggregate(avg(TEMPERATURE), lead_hours, 24),
        "above_recent_mean": origin_temp
        - _lagged_aggregate(avg(TEMPERATURE), lead_hours, 3),
    }
    diurnal_features = {
        "usual_change": F.sum("label").over(history_window)
        / (count("label").over(history_window) + 1),
        **_daily_cycle_features(),
    }
    samples = (
        _with_hour_no(hourly_temperatures(observations))
        .withColumn(
            "origin_temperature", _lagged_aggregate(F.max(TEMPERATURE), lead_hours)
        )
        .withColumns({"label": col(TEMPERATURE) - origin_temp, **lag_features})
        .filter(origin_temp.isNotNull())
        .withColumns(diurnal_features)
        .fillna(0.0, list(diurnal_features))
    )
    scored = _fit_and_score(
        samples,
        [*lag_features, *diurnal_features],
        _is_in_training_period(cutoff, lead_hours),
        LinearRegression(solver="normal", regParam=1e-3),
        model_path,
    )
    return scored.filter(col("hour_start") >= timestamp(cutoff)).select(
        *STATION_HOUR,
        origin_temp,
        col(TEMPERATURE).alias("actual_temperature"),
        (origin_temp + col("prediction")).alias("predicted_temperature"),
    )


def forecast_fog(
    observations: DataFrame, cutoff: datetime, model_path: str, lead_hours: int = 3
) -> DataFrame:
    """Forecast fog probability `lead_hours` ahead for each hour from `cutoff` onwards.

    A regression tree on the binary label predicts the fraction of foggy samples in each leaf.
    """
    is_foggy = col("visibility") < FOG_BELOW_M
    history_window = _station_hour_window().rangeBetween(
        Window.unboundedPreceding, -lead_hours
    )
    features = {
        "was_foggy": _lagged_aggregate(F.max("label"), lead_hours),
        "last_visibility": _lagged_aggregate(F.max("visibility"), lead_hours),
        "recent_visibility": _lagged_aggregate(avg("visibility"), lead_hours, 3),
        "recent_wind": _lagged_aggregate(avg("wind_speed"), lead_hours, 3),
        "last_pressure": _lagged_aggregate(F.max("pressure"), lead_hours),
        "station_fog_share": avg("label").over(history_window),
        "hour_of_day": hour("hour_start"),
    }
    samples = (
        _with_hour_no(
            station_hours(observations, "visibility", "wind_speed", "pressure")
        )
        .withColumn("label", is_foggy.cast("double"))
        .withColumns(features)
        .dropna(subset=["label", "was_foggy"])
        .fillna(_MISSING_VALUE_SENTINEL, list(features))
    )
    tree = DecisionTreeRegressor(maxDepth=6, minInstancesPerNode=40, seed=0)
    is_training = _is_in_training_period(cutoff, lead_hours)
    scored = _fit_and_score(samples, list(features), is_training, tree, model_path)
    return scored.filter(col("hour_start") >= timestamp(cutoff)).select(
        *STATION_HOUR,
        is_foggy.alias("foggy"),
        col("prediction").alias("fog_probability"),
    )


def impute_weather_group(
    observations: DataFrame,
    cutoff: datetime,
    model_path: str,
    groups: Mapping[str, Sequence[int]] = WEATHER_GROUPS,
) -> DataFrame:
    """Predict the weather group from four measures, for unlabelled hours and from `cutoff` on."""
    code_to_label = {
        code: str(i) for i, codes in enumerate(groups.values()) for code in codes
    }
    features = ["visibility", "pressure", TEMPERATURE, "wind_speed"]
    samples = (
        station_hours(observations, WEATHER_CODE, *features)
        .withColumn("label", lookup(WEATHER_CODE, code_to_label).cast("int"))
        .fillna(_MISSING_VALUE_SENTINEL, features)
    )
    is_training = isnotnull("label") & (col("hour_start") < timestamp(cutoff))
    tree = DecisionTreeClassifier(maxDepth=7, minInstancesPerNode=20, seed=0)
    label_to_group = dict(enumerate(groups))
    return (
        _fit_and_score(samples, features, is_training, tree, model_path)
        .filter(~is_training)
        .select(
            *STATION_HOUR,
            lookup("label", label_to_group).alias("actual_group"),
            lookup(col("prediction").cast("int"), label_to_group).alias(
                "predicted_group"
            ),
        )
    )


def _fit_and_score(
    samples: DataFrame,
    features: list[str],
    is_training: Column,
    estimator: Estimator,
    path: str,
) -> DataFrame:
    """Fit and save a model, then add a `prediction` to every sample (0 if no training data)."""
    samples = materialize(samples)
    training_count = samples.filter(is_training).count()
    if not training_count:
        return samples.withColumn("prediction", lit(0.0))
    # Trees sample per partition. Deriving the partitioning from the training data alone makes the
    # model reproducible on any cluster, regardless of any later hours in the feed.
    num_partitions = max(training_count // _SAMPLES_PER_TASK, _MIN_TASKS)
    training = samples.filter(is_training).repartition(num_partitions, *STATION_HOUR)
    training = training.sortWithinPartitions(*STATION_HOUR)
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    Pipeline(stages=[assembler, estimator]).fit(training).save(path)
    return PipelineModel.load(path).transform(samples)


def _is_in_training_period(cutoff: datetime, lead_hours: int) -> Column:
    """Match hours at least `lead_hours` before `cutoff`, so no future data leaks into a forecast."""
    return col("hour_start") <= timestamp(cutoff - timedelta(hours=lead_hours))


def _with_hour_no(hours: DataFrame) -> DataFrame:
    """Add the epoch hour as `hour_no` and repartition by station to keep window sorts small."""
    hours = materialize(hours.drop("obs_day", "obs_month"))
    by_station = hours.repartition(estimate_num_partitions(hours), CODE)
    return by_station.withColumn("hour_no", epoch_hours("hour_start"))


def _station_hour_window() -> WindowSpec:
    return Window.partitionBy(CODE).orderBy("hour_no")


def _lagged_aggregate(
    aggregate: Column, lag_hours: int, window_hours: int = 1
) -> Column:
    """Apply `aggregate` per station over a window of `window_hours` ending `lag_hours` earlier."""
    return aggregate.over(
        _station_hour_window().rangeBetween(1 - window_hours - lag_hours, -lag_hours)
    )


def _daily_cycle_features() -> dict[str, Column]:
    angle = hour("hour_start") * (2 * math.pi / 24)
    return {
        f"{name}_{harmonic}": trig_fn(angle * harmonic)
        for name, trig_fn in (("sine", sin), ("cosine", cos))
        for harmonic in (1, 2)
    }
