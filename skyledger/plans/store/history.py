"""Slowly changing dimension (SCD Type 2) history of reported station attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lag, lead, struct

from skyledger.operators.readings import station_hours
from skyledger.preset import CODE

_TRACKED_COLUMNS = ("site_name", "latitude", "longitude", "region")


def build_station_history(observations_df: DataFrame) -> DataFrame:
    """Return one row per period in which a station's name, coordinates and region were unchanged.

    Reverting to earlier values creates a new version. `valid_to` is null for the current version.
    """
    hourly_df = station_hours(observations_df, *_TRACKED_COLUMNS).dropna(
        subset=["site_name", "latitude", "longitude"]
    )
    hour_window = Window.partitionBy(CODE).orderBy("hour_start")
    attributes = struct(*_TRACKED_COLUMNS)
    version_window = Window.partitionBy(CODE).orderBy("version_no")
    return (
        hourly_df.withColumn(
            "changed", ~attributes.eqNullSafe(lag(attributes).over(hour_window))
        )
        .withColumn("version_no", count_if("changed").over(hour_window).cast("int"))
        .groupBy(CODE, "version_no", *_TRACKED_COLUMNS)
        .agg(F.min("hour_start").alias("valid_from"), count("*").alias("hours"))
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .select(
            CODE, "version_no", *_TRACKED_COLUMNS, "valid_from", "valid_to", "hours"
        )
    )
