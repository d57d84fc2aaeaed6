"""Load and diff reissued months. A batch *covers* each station-month it has a record for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    count,
    isnotnull,
    lag,
    lead,
    struct,
    when,
)

from skyledger.functions.times import month_start, with_hour
from skyledger.operators import csv_records, curation
from skyledger.operators.joins import join_lookup
from skyledger.plans.ingest.monthly_load import get_accepted_records
from skyledger.preset import CODE, MEASURES, TEMPERATURE
from skyledger.sources.stored_table import StoredTable
from skyledger.workspace import materialize

_STATION_MONTH = [CODE, "obs_month"]
_STATION_MONTH_BATCH = [*_STATION_MONTH, "batch_id"]


class ReissuedStore:
    """Stores the rows from the latest accepted batch for each station-month."""

    def __init__(self, output: str, region_countries: DataFrame):
        spark = region_countries.sparkSession
        self._region_countries = region_countries
        self.rows = StoredTable(spark, f"{output}/curated", "obs_month")
        self.coverage = StoredTable(spark, f"{output}/coverage", "obs_month")

    def apply(self, lines: DataFrame) -> None:
        """Merge the accepted batches in `lines`, overwriting only the affected month partitions.

        This is idempotent, and batches may be applied in any order.
        """
        records = get_accepted_records(lines, csv_records.check_files(lines))
        curated = curation.curate(records, self._region_countries, ["batch_id"])
        incoming = materialize(_with_month(curated))
        months = self.coverage.add_missing(
            incoming.select(_STATION_MONTH_BATCH).distinct(), _STATION_MONTH_BATCH
        )

        rows = incoming
        if self.rows.exists():
            batch_ids = incoming.select("batch_id").distinct()
            rows = rows.unionByName(
                self.rows.read(months).join(batch_ids, "batch_id", "left_anti")
            )
        latest_batches = materialize(
            rows.groupBy(_STATION_MONTH).agg(F.max("batch_id").alias("batch_id"))
        )
        self.rows.overwrite_partitions(
            rows.join(latest_batches, _STATION_MONTH_BATCH).select(rows.columns)
        )

    def summary(self) -> DataFrame:
        """Summarise the current batch for each station-month and count the batches it replaced."""
        current_batches = (
            self.rows.read()
            .groupBy(_STATION_MONTH_BATCH)
            .agg(
                count("*").alias("stored_rows"),
                avg(TEMPERATURE).alias("mean_temperature"),
            )
        )
        num_replaced = (count("*") - 1).alias("replaced_batches")
        replaced_counts = self.coverage.read().groupBy(_STATION_MONTH).agg(num_replaced)
        return current_batches.join(replaced_counts, _STATION_MONTH).select(
            *_STATION_MONTH_BATCH, "replaced_batches", "stored_rows", "mean_temperature"
        )


def diff_reissues(lines: DataFrame) -> DataFrame:
    """Return the curated rows `added` or `removed` by each reissue of a station-month.

    Each row is emitted twice, for comparison with the previous delivery and with the next. A row
    present on only one side of a comparison is a change, so a single shuffle finds all changes.
    """
    records = get_accepted_records(lines, csv_records.check_files(lines))
    rows = _with_month(curation.correct_names(records))
    delivery_window = Window.partitionBy(_STATION_MONTH).orderBy("batch_id")
    join_key = struct(*_STATION_MONTH_BATCH).alias("covered")
    adjacent_batches = (
        rows.groupBy(_STATION_MONTH_BATCH)
        .agg(count("*").alias("key_rows"))
        .withColumn("earlier", lag("batch_id").over(delivery_window))
        .withColumn("later", lead("batch_id").over(delivery_window))
        .select(join_key, "key_rows", "earlier", "later")
    )
    batch_pair_cols = ["batch_id", "previous_batch_id"]
    stacked = (
        join_lookup(
            rows.select("*", join_key), adjacent_batches, "covered", spread_by="line_no"
        )
        .selectExpr(
            """stack(2, batch_id, earlier, true, later, batch_id, false)
               AS (batch_id, previous_batch_id, in_later)""",
            *curation.IDENTITY_COLUMNS,
        )
        .dropna(subset=batch_pair_cols)
    )
    change_kind = when(bool_and("in_later"), "added").when(
        ~bool_or("in_later"), "removed"
    )
    observed_at = with_hour("observation_date", "observation_time").alias(
        "observation_date_time"
    )
    return (
        stacked.groupBy(*batch_pair_cols, *curation.IDENTITY_COLUMNS)
        .agg(change_kind.alias("change_kind"))
        .filter(isnotnull("change_kind"))
        .select(
            *batch_pair_cols, "change_kind", CODE, observed_at, "site_name", *MEASURES
        )
    )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("obs_month", month_start("observation_date"))
