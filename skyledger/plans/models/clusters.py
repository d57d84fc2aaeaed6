"""Cluster stations into climate types by temperature and wind speed."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
)

from skyledger.operators.readings import station_hours
from skyledger.plans.models.station_fits import MIN_HOURS
from skyledger.preset import CODE, TEMPERATURE
from skyledger.workspace import materialize

_FEATURES = ("mean_temperature", "temperature_spread", "mean_wind_speed")
# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_FEATURE_SPREAD = 1e-9


def fit_climate_clusters(
    observations: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster stations with k-means on three standardised features.

    Keeps the lowest-cost fit out of `num_runs` and numbers clusters by their lowest station code.
    """
    stations = materialize(
        station_hours(observations, TEMPERATURE, "wind_speed")
        .dropna()
        .groupBy(CODE)
        .agg(avg(TEMPERATURE), stddev_pop(TEMPERATURE), avg("wind_speed"), count("*"))
        .toDF(CODE, *_FEATURES, "hours")
        .filter(col("hours") >= MIN_HOURS)
        .drop("hours")
        .orderBy(CODE)
    )
    scaled_features = _standardised_features(stations)
    if not scaled_features:
        return stations.withColumn("cluster_id", lit(0))

    points = stations.withColumn("features", array_to_vector(array(scaled_features)))
    k_means = KMeans(k=num_clusters, initSteps=num_clusters, tol=0, maxIter=200)
    models = (k_means.setSeed(seed).fit(points) for seed in range(num_runs))
    predictions = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )

    min_codes = (
        predictions.groupBy("prediction").agg(F.min(CODE).alias("lowest")).collect()
    )
    cluster_order = [
        row.prediction for row in sorted(min_codes, key=lambda row: row.lowest)
    ]
    cluster_id = array_position(lit(cluster_order), col("prediction")).cast("int") - 1
    return predictions.select(CODE, *_FEATURES, cluster_id.alias("cluster_id"))


def _standardised_features(stations: DataFrame) -> list[Column]:
    """Return a z-score column per non-constant feature, or an empty list if there are none."""
    stats = stations.agg(
        *(array(avg(name), stddev_pop(name)) for name in _FEATURES)
    ).first()
    return [
        F.round((col(name) - mean) / stddev, 9)
        for name, (mean, stddev) in zip(_FEATURES, stats)
        if stddev and stddev > _MIN_FEATURE_SPREAD
    ]
