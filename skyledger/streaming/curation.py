"""Streaming jobs that curate the live feed and incrementally maintain each region's hottest days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from skyledger.functions.exact import mean_hundredths_from_sum, to_millionths
from skyledger.operators import curation
from skyledger.operators.curation import DAILY_AVERAGE, IDENTITY_COLUMNS, SITE_DAY
from skyledger.plans.store.feed_load import check_reports
from skyledger.preset import TEMPERATURE
from skyledger.sources.stored_table import partition_by_day, partition_by_month
from skyledger.streaming.job import StreamJob


class CurateFeed(StreamJob):
    """Appends curated rows and quarantines invalid reports, skipping duplicates in both tables."""

    def __init__(self, spark: SparkSession, output: str, region_countries: DataFrame):
        super().__init__(spark, output)
        self._region_countries = region_countries
        self.curated = self.table("curated", partition_by_day("observation_date"))
        self.quarantine = self.table("quarantine", partition_by_month("received_at"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = check_reports(batch_df)
        self.quarantine.add_missing(invalid_df, ["report_id"])
        curated_df = curation.curate(valid_df, self._region_countries, gathered=True)
        self.curated.add_missing(curated_df, IDENTITY_COLUMNS, gathered=True)

    def result(self) -> DataFrame:
        return self.curated.read()


class HottestDays(StreamJob):
    """Publishes each region's hottest site-days.

    Only new rows are added to a site-day's sum and count. The top-ranked site-day's average can drop
    as more hourly observations arrive, so each day's hottest sites are stored for re-ranking.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._rows = self.table("distinct_rows", partition_by_day("observation_date"))
        self._sums = self.table("site_day_sums", partition_by_day("observation_date"))
        self._day_winners = self.table("day_winners", partition_by_month("day"))
        self.leaders = self.table("leaders")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return curation.valid_reports(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = curation.distinct_rows(batch_df, gathered=True)
        new_rows_df = self._rows.missing(
            deduplicated_df, IDENTITY_COLUMNS, gathered=True
        )
        agg_inputs = {
            "total": to_millionths(TEMPERATURE),
            "count": isnotnull(TEMPERATURE).cast("long"),
        }
        updated_days = self._sums.merge(
            _sum_partial_aggregates(new_rows_df.withColumns(agg_inputs)),
            _sum_partial_aggregates,
            batch_id,
        )
        average = mean_hundredths_from_sum(col("total"), col("count")) / 100
        averages_df = self._sums.read(updated_days).select(
            *SITE_DAY, average.alias(DAILY_AVERAGE)
        )
        dated_averages_df = averages_df.withColumn(
            "day", col("observation_date").cast("date")
        )
        self._day_winners.upsert(
            _get_hottest_days(dated_averages_df, "region", "day"), ["day"]
        )
        self.leaders.overwrite(
            _get_hottest_days(self._day_winners.read(), "region").drop("day")
        )
        # Append last so that retrying an interrupted batch identifies the same rows as new.
        self._rows.append(new_rows_df, batch_id, gathered=True)

    def result(self) -> DataFrame:
        return self.leaders.read()


def _sum_partial_aggregates(terms: DataFrame) -> DataFrame:
    return terms.groupBy(*SITE_DAY).agg(
        *(F.sum(name).alias(name) for name in ("total", "count"))
    )


def _get_hottest_days(averages_df: DataFrame, *partition_cols: str) -> DataFrame:
    return curation.rank_hottest_days(averages_df, partition_cols, places=1).drop(
        "heat_rank"
    )
