"""Watch an inbox folder and ingest each CSV file exactly once as it arrives."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    to_date,
    when,
)

from skyledger.operators import csv_records, curation
from skyledger.operators.cleaning import cast_fields
from skyledger.operators.csv_records import FILE_KEY
from skyledger.preset import CODE, TEMPERATURE
from skyledger.sources import csv_files
from skyledger.sources.storage import Storage
from skyledger.sources.stored_table import partition_by_month
from skyledger.streaming.job import UNLIMITED_FILE_AGE, StreamJob
from skyledger.workspace import materialize

_SUMMARY_SCHEMA = """
    batch_id bigint, file_name string, obs_day date, stored_rows bigint, stations bigint,
    mean_temperature double
"""


class FileIngest(StreamJob):
    """Validates each file, loading it into `curated` or logging its name and error in `rejected`.

    An unchunked file must be fully written before it is moved into the inbox. A chunked file is
    validated once its name appears in the inbox.
    """

    def __init__(
        self, spark: SparkSession, output: str, inbox: str, region_countries: DataFrame
    ):
        super().__init__(spark, output)
        self._inbox = inbox
        self._region_countries = region_countries
        self.curated = self.table("curated", partition_by_month("observation_date"))
        self.rejected = self.table("rejected")

    def watch(self, max_files: int = 10_000) -> DataFrame:
        """Read the inbox as a stream of lines, with at most `max_files` files per micro-batch."""
        reader = self.spark.readStream.options(
            **csv_files.TEXT_OPTIONS, maxFileAge=UNLIMITED_FILE_AGE
        )
        lines = reader.option("maxFilesPerTrigger", max_files).text(self._inbox)
        return csv_files.filter_unchunked_lines(lines)

    def apply(self, batch_df: DataFrame, step: int) -> None:
        lines = csv_files.read_arrivals(batch_df, self._arrivals(step))
        rejection_reason = when(
            col("status") != csv_records.WELL_FORMED, col("status")
        ).when(col("bad_cells") > 0, csv_records.VALIDATION_FAILED)
        files = materialize(
            csv_records.audit_files(lines).withColumn("reason", rejection_reason)
        )

        records = cast_fields(
            csv_records.extract_records(lines, files.filter(isnull("reason")))
        )
        self.curated.append(
            curation.curate(records, self._region_countries, FILE_KEY), step
        )

        rejected = files.filter(isnotnull("reason")).select(*FILE_KEY, "reason")
        self.rejected.add_missing(rejected, FILE_KEY)

    def result(self) -> DataFrame:
        """Return row count, station count and mean temperature per file and observation day."""
        if not self.curated.exists():
            return self.spark.createDataFrame([], _SUMMARY_SCHEMA)
        return (
            self.curated.read()
            .groupBy(*FILE_KEY, to_date("observation_date").alias("obs_day"))
            .agg(
                count("*").alias("stored_rows"),
                count_distinct(CODE).alias("stations"),
                avg(TEMPERATURE).alias("mean_temperature"),
            )
        )

    def _arrivals(self, step: int) -> list[str]:
        """Read a micro-batch's file URIs from the checkpoint, since empty files produce no rows."""
        storage = Storage(self.spark)

        def read_log_entries(log_file: str) -> list[dict]:
            (path,) = storage.matches(f"{self.checkpoint}/{log_file}{{,.compact}}")
            return [
                json.loads(line) for line in storage.read_text(path).split("\n")[1:]
            ]

        def get_log_offset(step: int) -> int:
            return (
                read_log_entries(f"offsets/{step}")[-1]["logOffset"]
                if step >= 0
                else -1
            )

        return [
            entry["path"]
            for log_offset in range(
                get_log_offset(step - 1) + 1, get_log_offset(step) + 1
            )
            for entry in read_log_entries(f"sources/0/{log_offset}")
            if entry["batchId"] == log_offset
        ]
