"""Queries that run individual pipeline stages on the full input tables, listed in job order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, when

from skyledger.fields import Kind
from skyledger.functions import columns, labels, text
from skyledger.functions.exact import rounded_mean
from skyledger.functions.times import with_hour
from skyledger.operators import addresses, cleaning, csv_records, curation, validation
from skyledger.operators.csv_records import FILE_KEY, LINE_KEY
from skyledger.operators.ordered import sort_balanced
from skyledger.plans.geocoding import station_addresses as geocoding
from skyledger.plans.ingest import monthly_load
from skyledger.preset import (
    CODE,
    CURATED_COLUMNS,
    SOURCE_FIELDS,
    TEMPERATURE,
    WEATHER_CODE,
)
from skyledger.sources.archive import read_archived_lines, read_archive, restore_inbox
from skyledger.sources.csv_files import read_files, read_inbox
from skyledger.sources.exports import read_csv, write_csv, write_parquet
from skyledger.sources.stored_table import read_table
from skyledger.sources.tables import (
    read_geocode_replies,
    read_observations,
    read_places,
    read_region_countries,
)
from skyledger.workspace import materialize, new_folder

# File ingestion


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's record count and whether it can be decoded."""
    return _audit_archived_files(spark, data_dir).select(
        *FILE_KEY, isnotnull("data_rows").alias("decodable"), "data_rows"
    )


def header_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header column count and any header error for each readable file."""
    header_error = when(col("status").isin(*csv_records.HEADER_ERRORS), col("status"))
    files_df = _audit_archived_files(spark, data_dir).filter("data_rows > 0")
    return files_df.select(
        *FILE_KEY, "header_line", "header_width", header_error.alias("header_fault")
    )


def ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with too few or too many fields."""
    lines = materialize(
        csv_records.split_lines(read_archived_lines(spark, data_dir)).drop("raw_fields")
    )
    readable_files_df = csv_records.audit_files(lines).filter("data_rows > 0")
    records_df = csv_records.record_lines(lines, readable_files_df).select(
        *LINE_KEY, "width"
    )
    return records_df.filter(col("width") != len(SOURCE_FIELDS))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned records, with line numbers, from the well-formed files in an inbox."""
    return _get_well_formed_records(read_inbox(spark, restore_inbox(spark, data_dir)))


def union_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all well-formed monthly files, keeping duplicates."""
    return _get_well_formed_records(
        read_files(spark, [restore_inbox(spark, data_dir)])
    ).drop(*LINE_KEY)


# Cleaning


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the feed's missing-value markers with null."""
    return cleaning.nullify_missing_markers(read_observations(spark, data_dir))


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from the feed's string columns."""
    trimmed_df = cleaning.strip_text(read_observations(spark, data_dir))
    return trimmed_df.select(
        "report_id", "observation_date", "site_name", "region", "country"
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid reports with columns cast to their target types."""
    return _read_valid_reports(spark, data_dir)


# Validation


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing values in the archive's required columns."""
    return _get_check_failures(spark, data_dir, "required", *Kind)


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived values that are not numbers within their column's bounds."""
    return _get_check_failures(
        spark, data_dir, "range", Kind.INTEGER, Kind.WHOLE, Kind.NUMBER
    )


def check_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived values that do not match their column's integer or numeric type."""
    return _get_check_failures(spark, data_dir, "type", Kind.INTEGER, Kind.NUMBER)


def check_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived measures that cannot be converted to a whole number."""
    return _get_check_failures(spark, data_dir, "type", Kind.WHOLE)


def check_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived dates that are not valid, zero-padded datetimes."""
    return _get_check_failures(spark, data_dir, "format", Kind.DATETIME)


def check_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived names that are too long or contain invalid characters."""
    return _get_check_failures(spark, data_dir, "pattern", Kind.TEXT)


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's invalid values per column, as used by the data quality gate."""
    return validation.bad_cells_per_column(
        cleaning.clean(read_observations(spark, data_dir))
    )


# Curation


def compose_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each valid report's date and hour into a timestamp."""
    observed_at = with_hour("observation_date", "observation_time")
    return _read_valid_reports(spark, data_dir).select(
        "report_id", observed_at.alias("observation_date_time")
    )


def drop_code_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the bracketed code suffix from each valid report's site name."""
    site_name = text.drop_code_suffix("site_name", CODE)
    return _read_valid_reports(spark, data_dir).select(
        "report_id", site_name.alias("site_name")
    )


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-case each valid report's full site name, treating each run of letters as a word."""
    site_name = text.title_case("site_name")
    return _read_valid_reports(spark, data_dir).select(
        "report_id", site_name.alias("site_name")
    )


def override_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid report's region, overriding it for stations known to misreport it."""
    return curation.correct_names(_read_valid_reports(spark, data_dir)).select(
        "report_id", CODE, "region"
    )


def lookup_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each valid report's country from its corrected region."""
    return derive_columns(spark, data_dir).select("report_id", "region", "country")


def lookup_compass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid report's wind direction to a compass point."""
    label = labels.wind_compass().alias("wind_compass")
    return _read_valid_reports(spark, data_dir).select(
        "report_id", "wind_direction", label
    )


def lookup_weather_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid report's weather code to its label."""
    label = labels.weather_type().alias("weather_type")
    return _read_valid_reports(spark, data_dir).select("report_id", WEATHER_CODE, label)


def visibility_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid report's visibility to its band label."""
    label = labels.visibility_description().alias("visibility_description")
    return _read_valid_reports(spark, data_dir).select("report_id", "visibility", label)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid reports with all 19 curated columns, before deduplication."""
    corrected_df = curation.correct_names(_read_valid_reports(spark, data_dir))
    enriched_df = curation.enrich(corrected_df, read_region_countries(spark, data_dir))
    return enriched_df.select("report_id", *CURATED_COLUMNS)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid reports and return the 14 columns of the deduplication key."""
    return curation.distinct_rows(_read_valid_reports(spark, data_dir))


def sort_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the curated rows by date, hour, region and site name."""
    return sort_balanced(
        _read_curated_reports(spark, data_dir), curation.publication_order()
    )


# Storage and aggregation


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted curated rows to Parquet in small row groups and read them back."""
    sorted_df = sort_observations(spark, data_dir)
    path = new_folder(spark, "curated")
    return write_parquet(sorted_df, path, monthly_load.ROW_GROUP_ROWS, mode="overwrite")


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a stored table by path and select the four columns used by the hottest-day query."""
    path = new_folder(spark, "curated")
    write_parquet(_read_curated_reports(spark, data_dir), path)
    return read_table(spark, path).select(*curation.SITE_DAY, TEMPERATURE)


def round_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site-day's mean temperature, both unrounded and rounded to two decimal places."""
    return (
        distinct_rows(spark, data_dir)
        .groupBy(*curation.SITE_DAY)
        .agg(
            avg(TEMPERATURE).alias("unrounded"),
            rounded_mean(TEMPERATURE).alias("rounded"),
        )
    )


def daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average temperature per site and day."""
    return curation.daily_averages(distinct_rows(spark, data_dir))


def global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum daily average temperature."""
    max_average = F.max(curation.DAILY_AVERAGE).alias(curation.DAILY_AVERAGE)
    return daily_average(spark, data_dir).agg(max_average)


def filter_by_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all site-days with the maximum average, computed directly from the feed."""
    return curation.hottest_days(daily_average(spark, data_dir))


def first_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single hottest site-day as the headline result."""
    return curation.first_hottest_day(daily_average(spark, data_dir))


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a CSV inbox into the store and return the hottest site-days across accepted batches."""
    lines = read_inbox(spark, restore_inbox(spark, data_dir))
    output_dir = new_folder(spark, "monthly")
    stored_df = monthly_load.load_batches(
        lines, read_region_countries(spark, data_dir), output_dir
    ).stored
    return curation.hottest_days(
        curation.daily_averages(stored_df.drop("batch_id").distinct())
    )


# Geocoding


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the station code and coordinates of each valid report."""
    return _read_valid_reports(spark, data_dir).select(*addresses.STATION_POINT)


def station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct station codes and coordinates. A relocated station has multiple rows."""
    return geocoding.get_station_points(_read_valid_reports(spark, data_dir))


def station_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the coordinates sent to the geocoder and read them back without validation."""
    replies_df = read_geocode_replies(spark, data_dir)
    return geocoding.export_coordinates(replies_df, new_folder(spark, "coordinates"))


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each station point to the raw address components of the nearest gazetteer place."""
    points_df = materialize(station_coordinates(spark, data_dir))
    return addresses.with_nearest_place(points_df, read_places(spark, data_dir)).select(
        *addresses.STATION_POINT, "place_id", "distance_m", *addresses.ADDRESS_PARTS
    )


def optional_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each place's town and suburb, using null for columns missing from the gazetteer."""
    places_df = read_places(spark, data_dir)
    address_columns = (
        columns.optional_column(places_df, name).alias(name)
        for name in ("town", "suburb")
    )
    return places_df.select("place_id", *address_columns)


def address_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each place's town, city and village."""
    return conform_columns(spark, data_dir).select("place_id", "locality")


def address_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's state district, falling back to its county."""
    return conform_columns(spark, data_dir).select("place_id", "region")


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each place to the four-column address schema, keeping `place_id`."""
    return addresses.to_addresses(read_places(spark, data_dir), keep=["place_id"])


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all place addresses to CSV and read them back. Empty strings become null."""
    addresses_df = conform_columns(spark, data_dir)
    path = new_folder(spark, "addresses")
    write_csv(addresses_df, path)
    return read_csv(spark, path, addresses_df.schema, multiline=True)


def station_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export addresses for all points that have a geocoder reply."""
    address_parts_df = addresses.latest_reply_parts(
        read_geocode_replies(spark, data_dir)
    )
    return geocoding.export_addresses(
        addresses.to_addresses(address_parts_df), new_folder(spark, "addresses")
    )


def _read_valid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.valid_reports(read_observations(spark, data_dir))


def _read_curated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.curate(
        _read_valid_reports(spark, data_dir), read_region_countries(spark, data_dir)
    )


def _audit_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_records.audit_files(
        csv_records.split_lines(read_archived_lines(spark, data_dir))
    )


def _get_well_formed_records(lines: DataFrame) -> DataFrame:
    return csv_records.extract_records(
        lines, csv_records.filter_well_formed(csv_records.check_files(lines))
    )


def _get_check_failures(
    spark: SparkSession, data_dir: str, check: str, *kinds: Kind
) -> DataFrame:
    fields = [field for field in SOURCE_FIELDS if field.kind in kinds]
    lines = read_archive(spark, data_dir)
    failures_df = monthly_load.get_failed_checks(
        lines, csv_records.check_files(lines), fields
    )
    return failures_df.filter(col("rule_name") == check).drop("rule_name")
