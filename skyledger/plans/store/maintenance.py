"""Incremental updates for late-arriving reports. Both jobs are safe to interrupt and rerun."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from skyledger.operators import curation
from skyledger.operators.curation import DAILY_AVERAGE, SITE_DAY
from skyledger.operators.joins import join_null_safe
from skyledger.operators.readings import (
    STATION_DAY,
    STATION_HOUR,
    latest,
    with_calendar,
)
from skyledger.preset import MEASURES
from skyledger.sources.stored_table import StoredTable, partition_by_day


class LatestReadingsStore:
    """Merge-on-read store of the most recently received reading per station and hour.

    Increments are appended without rewriting existing rows, so write cost depends only on their
    size. Reads select the latest rows, and compacting a day's partition removes superseded ones.
    """

    def __init__(
        self, spark: SparkSession, path: str, measures: Sequence[str] = MEASURES
    ):
        self.table = StoredTable(
            spark, path, partition_by_day("hour_start"), reduce=self._newest
        )
        self._columns = ("report_id", "received_at", *measures)

    def upsert(self, readings_df: DataFrame) -> list[str]:
        """Upsert readings, replacing entire rows, and return the affected days."""
        return self.table.append(self._newest(readings_df))

    def read(self) -> DataFrame:
        return self._newest(self.table.read())

    def read_station_days(
        self, station_days_df: DataFrame, days: Sequence[str]
    ) -> DataFrame:
        """Read the given station-days, which must fall in `days`, without shuffling other rows."""
        stored_df = with_calendar(self.table.read(days))
        return with_calendar(
            self._newest(stored_df.join(station_days_df, list(STATION_DAY), "semi"))
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest(df, STATION_HOUR, self._columns)


class DailyAveragesStore:
    """Incrementally maintained `table` of daily averages that always matches a full rebuild.

    Deduplicated rows are stored separately so that duplicate reports are not counted twice.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._rows = StoredTable(
            spark, f"{output}/distinct_rows", partition_by_day("observation_date")
        )
        self.table = StoredTable(
            spark, f"{output}/daily_averages", partition_by_day("observation_date")
        )

    def refresh(self, observations_df: DataFrame) -> DataFrame:
        """Recompute the days affected by the reports and return new or updated averages."""
        incoming_df = curation.distinct_rows(
            curation.valid_reports(observations_df), gathered=True
        )
        affected_days = self._rows.add_missing(
            incoming_df, curation.IDENTITY_COLUMNS, gathered=True
        )
        averages_df = curation.daily_averages(self._rows.read(affected_days))
        before_df = (
            self.table.read(affected_days)
            if self.table.exists()
            else averages_df.limit(0)
        )
        self.table.overwrite_partitions(averages_df)
        return _diff_averages(before_df, self.table.read(affected_days))


def _diff_averages(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    old_df = before_df.withColumnRenamed(DAILY_AVERAGE, "old_average").withColumn(
        "existed", lit(True)
    )
    new_df = after_df.withColumnRenamed(DAILY_AVERAGE, "new_average")
    change_kind = when(isnull("existed"), "inserted").otherwise("updated")
    return (
        join_null_safe(new_df, old_df, SITE_DAY, "left")
        .filter("existed IS NULL OR old_average IS DISTINCT FROM new_average")
        .select(
            *SITE_DAY, change_kind.alias("change_kind"), "old_average", "new_average"
        )
    )
