"""Readers for the five input tables, each a file or folder at `<data_dir>/<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.preset import FEED_SCHEMA

TABLE_SCHEMAS = {
    "observations": FEED_SCHEMA,
    "csv_lines": "batch_id bigint, file_name string, line_no bigint, raw_line binary",
    "geocode_replies": """
        reply_id bigint, forecast_site_code bigint, latitude double, longitude double,
        received_at timestamp_ntz, http_status int, body string
    """,
    "places": """
        place_id bigint, lat double, lon double, town string, city string, village string,
        county string, state_district string, state string, postcode string
    """,
    "region_countries": "region string, country string",
}


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of hourly reports, which is typed but not validated or deduplicated."""
    return _scan(spark, data_dir, "observations")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of monthly CSV files, one row per line."""
    return _scan(spark, data_dir, "csv_lines")


def read_geocode_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw reverse-geocoding responses, one row per request."""
    return _scan(spark, data_dir, "geocode_replies")


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gazetteer of place names and coordinates."""
    return _scan(spark, data_dir, "places")


def read_region_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the region-to-country lookup table, one row per region."""
    return _scan(spark, data_dir, "region_countries")


def _scan(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )
