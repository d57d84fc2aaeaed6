"""Entry points that run the geocoding jobs on the stations in the observation feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.addresses import STATION_POINT
from skyledger.operators.curation import valid_reports
from skyledger.plans.geocoding import (
    backfill,
    batch_addresses,
    reply_checks,
    station_addresses,
)
from skyledger.sources.archive import restore_inbox
from skyledger.sources.csv_files import read_inbox
from skyledger.sources.exports import write_csv
from skyledger.sources.tables import (
    read_geocode_replies,
    read_observations,
    read_places,
    read_region_countries,
)
from skyledger.workspace import materialize, new_folder


def export_station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the distinct coordinates of valid reports as the CSV input for geocoding."""
    reports = valid_reports(read_observations(spark, data_dir))
    return station_addresses.export_coordinates(
        reports, new_folder(spark, "coordinates")
    )


def addresses_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the address file from the geocoder's raw replies for the exported coordinates."""
    points = export_station_coordinates(spark, data_dir)
    geocoded = station_addresses.geocode_from_replies(
        points, read_geocode_replies(spark, data_dir)
    )
    return station_addresses.export_addresses(geocoded, new_folder(spark, "addresses"))


def addresses_from_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the address file from the gazetteer place nearest to each station point."""
    points = station_addresses.get_station_points(
        valid_reports(read_observations(spark, data_dir))
    )
    geocoded = station_addresses.geocode_from_gazetteer(
        points, read_places(spark, data_dir)
    )
    return station_addresses.export_addresses(geocoded, new_folder(spark, "addresses"))


def verify_station_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each station's supplied and derived country, and its region, against the geocoder."""
    return reply_checks.verify_countries(
        read_observations(spark, data_dir),
        read_geocode_replies(spark, data_dir),
        read_region_countries(spark, data_dir),
    )


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points pending geocoding and write their coordinates for the next run."""
    observations = read_observations(spark, data_dir)
    replies = read_geocode_replies(spark, data_dir)
    pending_points = materialize(reply_checks.get_pending_points(observations, replies))
    write_csv(pending_points.select(*STATION_POINT), new_folder(spark, "coordinates"))
    return pending_points


def reply_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency of each address field in the geocoder's replies."""
    return reply_checks.profile_address_fields(read_geocode_replies(spark, data_dir))


def monthly_files_to_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each batch of files, log its errors, and write its coordinates and addresses."""
    lines = read_inbox(spark, restore_inbox(spark, data_dir))
    output = new_folder(spark, "geocoded")
    return batch_addresses.geocode_batches(
        lines, read_geocode_replies(spark, data_dir), output
    )
