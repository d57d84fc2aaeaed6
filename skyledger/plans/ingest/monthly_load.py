"""Main ingest job: validate batches of monthly files, store valid ones and find the hottest day.

The output directory contains `curated` and `error_log`. Both are plain Parquet partitioned by
batch, and rerunning a batch overwrites its partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, current_timestamp, lit, struct

from skyledger.errors import FileRejectedError, ValidationError
from skyledger.fields import Field
from skyledger.functions.exact import rounded_mean
from skyledger.operators import csv_records, curation
from skyledger.operators.cleaning import cast_fields
from skyledger.operators.csv_records import FILE_KEY, LINE_KEY
from skyledger.operators.joins import join_lookup
from skyledger.operators.ordered import sort_balanced
from skyledger.operators.validation import bad_cells, require_valid, find_violations
from skyledger.preset import SOURCE_COLUMNS, SOURCE_FIELDS, TEMPERATURE
from skyledger.sources.csv_files import read_files
from skyledger.sources.exports import write_parquet

ROW_GROUP_ROWS = 10_000


class LoadResult(NamedTuple):
    """The `status` of each batch in a run, and the full curated table after the run."""

    batches: DataFrame
    stored: DataFrame


def load_monthly_files(
    spark: SparkSession,
    paths: Sequence[str],
    output: str,
    region_countries: DataFrame | None = None,
    batch_id: int = 1,
) -> DataFrame:
    """Load the files as one batch and return its hottest day.

    Any file or validation error is logged and raised as a `DataError`, and no records are stored.
    """
    if region_countries is None:
        region_countries = curation.default_region_countries(spark)
    batches, stored = load_batches(
        read_files(spark, paths, batch_id), region_countries, output
    )
    batch = batches.first()
    if batch is None:
        raise FileNotFoundError(f"There are no files in {list(paths)}.")
    if batch.status == csv_records.FILE_REJECTED:
        raise FileRejectedError(
            f"A file is not well formed; see {error_log_path(output)}."
        )
    if batch.status == csv_records.VALIDATION_FAILED:
        raise ValidationError(
            f"Some values break their rules; see {error_log_path(output)}."
        )
    return hottest_day_per_batch(batches, stored.filter(col("batch_id") == batch_id))


def import_files(
    spark: SparkSession, paths: Sequence[str], error_log: str | None = None
) -> DataFrame:
    """Read records as cleaned strings. Raises `FileRejectedError` if any file is malformed.

    Every rejected file and invalid cell is first logged to `error_log`, if provided.
    """
    lines = read_files(spark, paths)
    files = csv_records.check_files(lines)
    if error_log:
        write_error_log(lines, files, error_log)
    if rejected := get_rejected_files(files).orderBy("file_name").first():
        raise FileRejectedError(
            f"{rejected.file_name} cannot be imported: {rejected.reason}."
        )
    return csv_records.extract_records(lines, files)


def import_valid_files(
    spark: SparkSession, paths: Sequence[str], error_log: str | None = None
) -> DataFrame:
    """Run `import_files` and cast the columns. Raises `ValidationError` if any cell is invalid."""
    return cast_fields(require_valid(import_files(spark, paths, error_log)))


def load_batches(
    lines: DataFrame, region_countries: DataFrame, output: str
) -> LoadResult:
    """Log all errors and overwrite each accepted batch's partition.

    Batches are independent but processed together, so the number of Spark jobs does not grow with
    the number of batches.
    """
    files = csv_records.check_files(lines)
    write_error_log(lines, files, error_log_path(output))

    curated = curation.curate(
        get_accepted_records(lines, files), region_countries, ["batch_id"]
    )
    ordered = sort_balanced(curated, [col("batch_id"), *curation.publication_order()])
    stored = write_parquet(
        ordered, f"{output}/curated", ROW_GROUP_ROWS, "overwrite", batch_ids=()
    )

    batches = files.select("batch_id", col("batch_status").alias("status")).distinct()
    return LoadResult(batches.replace(csv_records.ACCEPTED, "stored", "status"), stored)


def hottest_day_per_batch(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Add `stored_rows` and the single hottest site-day to each batch stored by this run."""
    summaries = (
        stored.groupBy("batch_id", *curation.SITE_DAY)
        .agg(
            rounded_mean(TEMPERATURE).alias(curation.DAILY_AVERAGE),
            count("*").alias("rows"),
        )
        .groupBy("batch_id")
        .agg(
            F.sum("rows").alias("stored_rows"), curation.first_hottest().alias("winner")
        )
        .select("batch_id", lit("stored").alias("status"), "stored_rows", "winner.*")
    )
    return batches.join(summaries, ["batch_id", "status"], "left").fillna(
        {"stored_rows": 0}
    )


def get_accepted_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the typed records of batches that passed validation.

    A valid record never matches the header, so headers can be filtered out without line numbers.
    """
    batches = csv_records.filter_accepted(files).select("batch_id").distinct()
    records = lines.filter("NOT is_expected").select(*LINE_KEY, *SOURCE_COLUMNS)
    return cast_fields(
        join_lookup(records, batches, "batch_id", struct(*SOURCE_COLUMNS))
    )


def collect_batch_ids(files: DataFrame) -> list[int]:
    return [row.batch_id for row in files.select("batch_id").distinct().collect()]


def write_error_log(lines: DataFrame, files: DataFrame, path: str) -> DataFrame:
    """Overwrite these batches' entries in the error log at `path` and return the full log.

    Each rejected file gets an entry with its status as `rule_name`. Each invalid cell in the
    remaining files gets an entry with its line, column and value.
    """
    rejected = get_rejected_files(files).withColumnRenamed("reason", "rule_name")
    errors = bad_cells(_get_invalid_records(lines, files), LINE_KEY).unionByName(
        rejected, True
    )
    log = errors.withColumn("logged_at", current_timestamp())
    return write_parquet(
        log, path, mode="overwrite", batch_ids=collect_batch_ids(files)
    )


def get_failed_checks(
    lines: DataFrame, files: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS
) -> DataFrame:
    """Return one row per record, column and failed check in the well-formed files."""
    return find_violations(_get_invalid_records(lines, files), LINE_KEY, fields)


def get_rejected_files(files: DataFrame) -> DataFrame:
    rejected = files.filter(col("status") != csv_records.WELL_FORMED)
    return rejected.select(*FILE_KEY, col("status").alias("reason"))


def validation_summary(files: DataFrame) -> DataFrame:
    """Count records and validation errors for each batch whose files are all well formed."""
    return (
        files.groupBy("batch_id")
        .agg(
            bool_and(col("status") == csv_records.WELL_FORMED).alias("well_formed"),
            F.sum("data_rows").alias("records"),
            F.sum("bad_records").alias("bad_records"),
            F.sum("bad_cells").alias("bad_cells"),
        )
        .filter("well_formed")
        .drop("well_formed")
        .withColumn("passed", col("bad_cells") == 0)
    )


def error_log_path(output: str) -> str:
    return f"{output}/error_log"


def _get_invalid_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    return csv_records.extract_records(
        lines.filter("bad_cells > 0"), csv_records.filter_well_formed(files)
    )
