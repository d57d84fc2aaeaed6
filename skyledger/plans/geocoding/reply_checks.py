"""Data quality checks on geocoder replies: station locations, pending points and field coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, max_by, struct

from skyledger.functions.text import empty_as_null, equals_ignore_case
from skyledger.operators import addresses
from skyledger.operators.addresses import REPLY_ORDER, STATION_POINT
from skyledger.operators.curation import correct_names, valid_reports, with_country
from skyledger.operators.readings import latest
from skyledger.preset import CODE
from skyledger.workspace import materialize


def verify_countries(
    observations: DataFrame, replies: DataFrame, region_countries: DataFrame
) -> DataFrame:
    """Compare each station's latest valid report with the geocoded address of its point."""
    reports = correct_names(valid_reports(observations))
    reported_locations = latest(
        reports, [CODE], ["latitude", "longitude", "region", "country"]
    )
    reported_locations = reported_locations.withColumnRenamed(
        "country", "supplied_country"
    )
    stations = with_country(reported_locations, region_countries)
    joined = stations.join(
        addresses.latest_reply_parts(replies), list(STATION_POINT), "left"
    )
    geocoded_region = addresses.district(joined)
    return joined.select(
        CODE,
        "region",
        "supplied_country",
        col("country").alias("derived_country"),
        geocoded_region.alias("geocoded_region"),
        col("state").alias("geocoded_country"),
        equals_ignore_case("supplied_country", "state").alias("supplied_agrees"),
        equals_ignore_case("country", "state").alias("derived_agrees"),
        equals_ignore_case("region", geocoded_region).alias("region_agrees"),
    )


def get_pending_points(observations: DataFrame, replies: DataFrame) -> DataFrame:
    """Return station points with no usable reply, with a summary of their geocoding attempts."""
    report_counts = (
        valid_reports(observations)
        .groupBy(*STATION_POINT)
        .agg(count_distinct("report_id").alias("waiting_reports"))
    )
    attempt_stats = (
        addresses.with_parsed_address(replies)
        .groupBy(*STATION_POINT)
        .agg(
            count("address").alias("answers"),
            count("*").alias("attempts"),
            F.max("received_at").alias("last_attempt_at"),
            max_by("http_status", struct(*REPLY_ORDER)).alias("last_status"),
        )
    )
    return (
        report_counts.join(attempt_stats, list(STATION_POINT), "left")
        .fillna({"answers": 0, "attempts": 0})
        .filter("answers = 0")
        .select(
            *STATION_POINT,
            "attempts",
            "last_attempt_at",
            "last_status",
            "waiting_reports",
        )
    )


def profile_address_fields(replies: DataFrame) -> DataFrame:
    """Compute the frequency and fill rate of each address key in the usable replies."""
    usable = materialize(addresses.filter_usable_replies(replies).select("address"))
    non_empty_value = empty_as_null("value")
    return (
        usable.select(explode("address").alias("field_name", "value"))
        .groupBy("field_name")
        .agg(
            count("*").alias("replies"),
            count(non_empty_value).alias("filled_replies"),
            count_distinct(non_empty_value).alias("distinct_values"),
        )
        .withColumn(
            "filled_share", col("filled_replies") / usable.agg(count("*")).scalar()
        )
    )
