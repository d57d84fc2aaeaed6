"""Geocoding jobs that export station coordinates and their addresses as CSV.

Both exports overwrite any existing output at the same path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import addresses
from skyledger.operators.addresses import ADDRESS_COLUMNS, STATION_POINT
from skyledger.preset import CODE
from skyledger.sources.exports import read_csv, write_csv
from skyledger.workspace import materialize

COORDINATES_SCHEMA = "forecast_site_code bigint, latitude double, longitude double"


def get_station_points(valid_reports: DataFrame) -> DataFrame:
    """Return distinct station codes and coordinates. A relocated station has multiple rows."""
    return valid_reports.select(*STATION_POINT).distinct()


def export_coordinates(valid_reports: DataFrame, path: str) -> DataFrame:
    """Write the station points as CSV, then read them back and return them."""
    write_csv(get_station_points(valid_reports), path, mode="overwrite")
    return read_coordinates(valid_reports.sparkSession, path)


def read_coordinates(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, COORDINATES_SCHEMA)


def geocode_from_replies(points: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each point's address from its latest usable reply, dropping unmatched points."""
    address_parts = points.join(
        addresses.latest_reply_parts(replies), list(STATION_POINT)
    )
    return addresses.to_addresses(address_parts)


def geocode_from_gazetteer(
    points: DataFrame, places: DataFrame, radius_m: int = addresses.PLACE_RADIUS_M
) -> DataFrame:
    """Return each point's address from the nearest place within `radius_m`, or blank if none."""
    address_parts = addresses.with_nearest_place(materialize(points), places, radius_m)
    return addresses.to_addresses(
        address_parts, keep=[*STATION_POINT, "place_id", "distance_m"]
    )


def export_addresses(geocoded: DataFrame, path: str) -> DataFrame:
    """Write the five-column address file and return `geocoded`, materialized for reuse."""
    geocoded = materialize(geocoded)
    write_csv(geocoded.select(CODE, *ADDRESS_COLUMNS), path, mode="overwrite")
    return geocoded
