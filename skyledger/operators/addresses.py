"""Reverse geocode points using raw geocoder responses or a gazetteer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, isnotnull, lit

from skyledger.functions.columns import conform_columns, optional_column
from skyledger.functions.json_text import nested_object
from skyledger.functions.sphere import is_located
from skyledger.operators.computed import where_computed
from skyledger.operators.proximity import POINT_COLUMNS, nearest_targets
from skyledger.operators.readings import latest
from skyledger.preset import CODE
from skyledger.workspace import materialize

STATION_POINT = (CODE, *POINT_COLUMNS)
REPLY_ORDER = ("received_at", "reply_id")

# Address component names used by geocoders and the gazetteer.
ADDRESS_PARTS = (
    "town",
    "city",
    "village",
    "county",
    "state_district",
    "state",
    "postcode",
)
ADDRESS_COLUMNS = ("locality", "region", "country", "postcode")
PLACE_RADIUS_M = 10_000


def with_parsed_address(responses: DataFrame) -> DataFrame:
    """Add `address`, a map of the response's address fields, or null if the response is invalid."""
    return responses.withColumn("address", nested_object("body", "address"))


def filter_usable_replies(responses: DataFrame) -> DataFrame:
    """Keep responses whose body is one JSON object with an address object, regardless of status."""
    return where_computed(with_parsed_address(responses), isnotnull("address"))


def latest_reply_parts(responses: DataFrame) -> DataFrame:
    """Return the address components of the latest usable response for each station and point."""
    components = filter_usable_replies(responses).withColumns(
        {p: col("address")[p] for p in ADDRESS_PARTS}
    )
    return latest(components, STATION_POINT, ADDRESS_PARTS, REPLY_ORDER)


def place_points(places: DataFrame) -> DataFrame:
    """Return `place_id`, `latitude` and `longitude` for places with valid coordinates."""
    valid_places = places.filter(is_located("lat", "lon"))
    return valid_places.select("place_id", "lat", "lon").toDF(
        "place_id", *POINT_COLUMNS
    )


def with_nearest_place(
    points: DataFrame, places: DataFrame, radius_m: int = PLACE_RADIUS_M
) -> DataFrame:
    """Add the nearest place within `radius_m` and its `distance_m`, or nulls if there is none."""
    targets = place_points(places).withColumnRenamed("place_id", "target_id")
    nearest = nearest_targets(points, targets, radius_m)
    matches = materialize(
        nearest.withColumnRenamed("target_id", "place_id").drop("rank")
    )
    return points.join(
        matches.join(places.drop("lat", "lon"), "place_id"), list(POINT_COLUMNS), "left"
    )


def locality(df: DataFrame, separator: str = "") -> Column:
    """Concatenate town, city and village, returning an empty string if all are missing."""
    columns = (optional_column(df, name) for name in ("town", "city", "village"))
    return concat_ws(separator, *columns)


def district(df: DataFrame) -> Column:
    """Return the state district if it is not null (even if empty), otherwise the county."""
    return coalesce(
        optional_column(df, "state_district"), optional_column(df, "county")
    )


def to_addresses(df: DataFrame, keep: Sequence[str] = (CODE,)) -> DataFrame:
    """Return `keep` and the four address columns, derived from optional address components."""
    derived = df.withColumns(
        {"locality": locality(df), "region": coalesce(district(df), lit(""))}
    )
    column_mapping = {name: name for name in (*keep, *ADDRESS_COLUMNS)} | {
        "country": "state"
    }
    return conform_columns(derived, column_mapping)
