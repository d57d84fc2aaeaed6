"""Incremental batch loading into one curated table, safe to interrupt and rerun."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from skyledger.operators import csv_records, curation
from skyledger.operators.csv_records import FILE_KEY
from skyledger.plans.ingest.monthly_load import get_accepted_records
from skyledger.preset import CURATED_COLUMNS
from skyledger.sources.csv_files import list_batch_ids, read_inbox
from skyledger.sources.stored_table import StoredTable, partition_by_month


class BatchLoader:
    """Loads an inbox into `rows` and records each file's outcome in `ledger`.

    Rows are written before their batch is committed to the ledger. A run that fails between the
    two steps can safely be retried, because rows already in the table are skipped.
    """

    def __init__(self, inbox: str, output: str, region_countries: DataFrame):
        self._spark = region_countries.sparkSession
        self._inbox = inbox
        self._region_countries = region_countries
        self.rows = StoredTable(
            self._spark, f"{output}/curated", partition_by_month("observation_date")
        )
        self.ledger = StoredTable(self._spark, f"{output}/ledger")

    def run(self, max_batches: int | None = None) -> list[int]:
        """Process the oldest `max_batches` pending batches (default: all) and return their ids."""
        batch_ids = self.pending()[:max_batches]
        if batch_ids or not self.ledger.exists():
            self.ledger.append(self.store(batch_ids))
        return batch_ids

    def pending(self) -> list[int]:
        delivered_ids = list_batch_ids(self._spark, self._inbox)
        if not self.ledger.exists():
            return delivered_ids
        batches = pa.table({"batch_id": pa.array(delivered_ids, pa.int64())})
        unprocessed = self._spark.createDataFrame(batches).join(
            self.ledger.read(), "batch_id", "anti"
        )
        return sorted(row.batch_id for row in unprocessed.collect())

    def store(self, batch_ids: Sequence[int]) -> DataFrame:
        """Deduplicate and insert new rows, attributing each to the first file that contains it.

        Returns the outcome of every file, to be appended to the ledger.
        """
        lines = read_inbox(self._spark, self._inbox, batch_ids)
        files = csv_records.check_files(lines)
        deduplicated = (
            curation.correct_names(get_accepted_records(lines, files))
            .groupBy(*curation.IDENTITY_COLUMNS)
            .agg(F.min(struct(*FILE_KEY)).alias("source"))
        )
        enriched = curation.enrich(deduplicated, self._region_countries)
        curated = enriched.select("source.*", *CURATED_COLUMNS)
        self.rows.add_missing(curated, curation.IDENTITY_COLUMNS)

        is_loaded = col("batch_status") == csv_records.ACCEPTED
        outcome = when(is_loaded, "loaded").otherwise("rejected")
        return files.select(*FILE_KEY, outcome.alias("outcome"))

    def summary(self) -> DataFrame:
        """Return each processed file with its outcome and the number of rows it added."""
        row_counts = (
            self.rows.read().groupBy(*FILE_KEY).agg(count("*").alias("added_rows"))
        )
        return (
            self.ledger.read()
            .join(row_counts, list(FILE_KEY), "left")
            .fillna({"added_rows": 0})
        )
