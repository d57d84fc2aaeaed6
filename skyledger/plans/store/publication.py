"""Publish the archive and the feed as a single table for external consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc

from skyledger.operators import csv_records, curation
from skyledger.operators.ordered import sort_balanced
from skyledger.plans.ingest.monthly_load import ROW_GROUP_ROWS, get_accepted_records
from skyledger.preset import CURATED_COLUMNS, PUBLICATION_ORDER, SOURCE_COLUMNS
from skyledger.sources.exports import with_header_names, write_parquet


def publish(
    lines_df: DataFrame,
    observations_df: DataFrame,
    region_countries_df: DataFrame,
    path: str,
) -> DataFrame:
    """Overwrite the published table at `path` and read it back.

    The table contains the curated, deduplicated rows of all accepted batches and valid reports.
    It is written as sorted plain Parquet, with column names matching the CSV headers.
    """
    archive_df = get_accepted_records(
        lines_df, csv_records.check_files(lines_df)
    ).select(*SOURCE_COLUMNS)
    feed_df = curation.valid_reports(observations_df).select(*SOURCE_COLUMNS)
    # Deduplication and sorting share one shuffle. Tiebreakers prevent skew from repeated sort keys.
    tiebreakers = (
        asc(name) for name in curation.IDENTITY_COLUMNS if name not in PUBLICATION_ORDER
    )
    sort_order = [*curation.publication_order(), *tiebreakers]
    curated_df = curation.curate(
        archive_df.union(feed_df), region_countries_df, order=sort_order
    )
    sorted_df = with_header_names(sort_balanced(curated_df, sort_order))
    return write_parquet(sorted_df, path, ROW_GROUP_ROWS, mode="overwrite").toDF(
        *CURATED_COLUMNS
    )
