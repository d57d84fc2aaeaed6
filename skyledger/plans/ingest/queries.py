"""Ingestion jobs for the monthly files, run against the archived CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import csv_records
from skyledger.operators.csv_records import FILE_KEY
from skyledger.plans.ingest import monthly_load, reissues
from skyledger.plans.ingest.drifted_files import align_drifted_files
from skyledger.plans.ingest.resumable_load import BatchLoader
from skyledger.sources.archive import read_archived_lines, read_archive, restore_inbox
from skyledger.sources.csv_files import read_inbox
from skyledger.sources.exports import write_parquet
from skyledger.sources.tables import read_region_countries
from skyledger.sources.waves import split_batches_evenly
from skyledger.workspace import materialize, new_folder


def monthly_files_to_hottest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches and return the status and hottest day of each."""
    return monthly_load.hottest_day_per_batch(*_run_batch_load(spark, data_dir))


def monthly_files_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid batch as sorted Parquet and return the rows read back from it."""
    return _run_batch_load(spark, data_dir).stored


def import_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned string records from well-formed files and write a list of rejected files."""
    lines = read_inbox(spark, restore_inbox(spark, data_dir))
    files = csv_records.check_files(lines)
    write_parquet(
        monthly_load.get_rejected_files(files), new_folder(spark, "rejected-files")
    )
    return csv_records.extract_records(
        lines, csv_records.filter_well_formed(files)
    ).drop("line_no")


def audit_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file can be imported, with the reason if it cannot."""
    lines = read_inbox(
        spark, restore_inbox(spark, data_dir), parse=csv_records.split_lines
    )
    files = csv_records.audit_files(lines)
    return files.select(*FILE_KEY, "status", "data_rows", "short_rows", "long_rows")


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid cells per batch. A single invalid cell makes a batch fail `require_valid`."""
    files = csv_records.audit_files(
        csv_records.parse_lines(read_archived_lines(spark, data_dir))
    )
    return monthly_load.validation_summary(files)


def violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every failed check with its file, line, column and value, for the supplier to fix."""
    lines = read_archive(spark, data_dir)
    violations = monthly_load.get_failed_checks(lines, csv_records.check_files(lines))
    return write_parquet(violations, new_folder(spark, "violations"))


def conform_drifted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align files with header drift to the 15-column schema and quarantine over-long records."""
    lines = materialize(csv_records.split_lines(read_archived_lines(spark, data_dir)))
    aligned = align_drifted_files(lines)
    write_parquet(aligned.over_long, new_folder(spark, "over-long-records"))
    return aligned.records


def resume_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches over several runs, one of them interrupted, and count rows added per file."""
    inbox = restore_inbox(spark, data_dir)
    output = new_folder(spark, "store")
    region_countries = read_region_countries(spark, data_dir)

    loader = BatchLoader(inbox, output, region_countries)
    batches_per_run = len(loader.pending()) // 3 + 1
    loader.run(max_batches=batches_per_run)
    # Simulate a second run that fails after writing its rows but before updating the ledger.
    loader.store(loader.pending()[:batches_per_run])

    restarted_loader = BatchLoader(inbox, output, region_countries)
    restarted_loader.run()
    restarted_loader.run()
    return restarted_loader.summary()


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier batches, overwrite station-months reissued later, and return a summary."""
    region_countries = read_region_countries(spark, data_dir)
    store = reissues.ReissuedStore(new_folder(spark, "store"), region_countries)
    for batch_lines in split_batches_evenly(read_archive(spark, data_dir), count=2):
        store.apply(batch_lines)
    return store.summary()


def reissue_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows each reissued month adds or removes relative to its previous delivery."""
    return reissues.diff_reissues(read_archive(spark, data_dir))


def _run_batch_load(spark: SparkSession, data_dir: str) -> monthly_load.LoadResult:
    lines = read_inbox(spark, restore_inbox(spark, data_dir))
    output = new_folder(spark, "monthly")
    return monthly_load.load_batches(
        lines, read_region_countries(spark, data_dir), output
    )
