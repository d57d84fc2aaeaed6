"""Per-station streaming jobs that handle corrections: daily means, current weather, revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, struct, when

from skyledger.functions import labels
from skyledger.functions.exact import floor_div
from skyledger.functions.times import MICROS_PER_SECOND, epoch_micros
from skyledger.operators.ordered import with_previous
from skyledger.operators.readings import (
    ARRIVAL_ORDER,
    STATION_DAY,
    STATION_HOUR,
    readings_with_duplicates,
    with_calendar,
)
from skyledger.plans.store.maintenance import LatestReadingsStore
from skyledger.preset import CODE, TEMPERATURE, WEATHER_CODE
from skyledger.sources.stored_table import partition_by_day, partition_by_month
from skyledger.streaming.job import StreamJob
from skyledger.workspace import materialize


class DailyMeans(StreamJob):
    """Maintains daily temperature statistics. Corrections replace values, so maxima can fall."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._hours = LatestReadingsStore(spark, f"{output}/hours", [TEMPERATURE])
        self.days = self.table("days", "obs_day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return readings_with_duplicates(stream, TEMPERATURE)

    def apply(self, batch_df: DataFrame, step: int) -> None:
        incoming = materialize(batch_df)
        affected_days = materialize(
            with_calendar(incoming).select(*STATION_DAY).distinct()
        )
        hourly_readings = self._hours.read_station_days(
            affected_days, self._hours.upsert(incoming)
        )
        daily_stats = hourly_readings.groupBy(*STATION_DAY).agg(
            count("*").alias("hours"),
            count(TEMPERATURE).alias("temperature_hours"),
            avg(TEMPERATURE).alias("mean_temperature"),
            F.max(TEMPERATURE).alias("max_temperature"),
        )
        self.days.replace(affected_days, daily_stats, STATION_DAY)

    def result(self) -> DataFrame:
        return self.days.read()


class LatestConditions(StreamJob):
    """Tracks the latest reading and most recent wind gust for each station.

    The state store holds one row per station. Its partition count is fixed by
    `spark.sql.shuffle.partitions` when the stream first starts; a few partitions are enough.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.conditions = self.table("conditions")

    def prepare(self, stream: DataFrame) -> DataFrame:
        order_cols = ["hour_start", *ARRIVAL_ORDER]
        value_cols = [TEMPERATURE, "wind_speed", "wind_direction", WEATHER_CODE]
        latest_reading = F.max(struct(*order_cols, *value_cols))
        latest_gust = F.max(
            when(isnotnull("wind_gust"), struct(*order_cols, "wind_gust"))
        )
        return (
            readings_with_duplicates(stream, *value_cols, "wind_gust")
            .groupBy(CODE)
            .agg(latest_reading.alias("newest"), latest_gust.alias("gusty"))
            .select(CODE, "newest.*", "gusty")
            .select(
                CODE,
                "report_id",
                "hour_start",
                TEMPERATURE,
                "wind_speed",
                labels.wind_compass().alias("wind_compass"),
                labels.weather_type().alias("weather_type"),
                col("gusty.wind_gust").alias("last_gust"),
                col("gusty.hour_start").alias("last_gust_at"),
            )
        )

    def apply(self, batch_df: DataFrame, step: int) -> None:
        self.conditions.upsert(batch_df, [CODE])

    def result(self) -> DataFrame:
        return self.conditions.read()


class RevisionFeed(StreamJob):
    """Appends a row whenever a reading changes the temperature of an hour already reported.

    If an out-of-order reading invalidates a published revision, that revision's monthly partition
    is rewritten without it.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._readings = self.table("readings", partition_by_day("hour_start"))
        self.revisions = self.table("revisions", partition_by_month("hour_start"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return readings_with_duplicates(stream, TEMPERATURE)

    def apply(self, batch_df: DataFrame, step: int) -> None:
        incoming = materialize(batch_df.distinct())
        days = self._readings.add_missing(incoming, ["report_id"])
        join_keys = list(STATION_HOUR)
        affected_hours = materialize(incoming.select(join_keys).distinct())
        expected = materialize(
            _find_revisions(
                self._readings.read(days).join(affected_hours, join_keys, "left_semi")
            )
        )
        if not self.revisions.exists():
            self.revisions.append(expected)
            return

        stored = self.revisions.read(self.revisions.partitions_of(affected_hours))
        published = materialize(
            stored.join(affected_hours, join_keys, "left_semi").select(expected.columns)
        )
        self.revisions.replace(
            published.subtract(expected), expected.subtract(published), ["report_id"]
        )

    def result(self) -> DataFrame:
        return self.revisions.read()


def arrival_bucket() -> Column:
    """Bucket reports by arrival second, to spread a skewed station-hour over many tasks."""
    return floor_div(epoch_micros("received_at"), MICROS_PER_SECOND)


def _find_revisions(readings: DataFrame) -> DataFrame:
    lagged = with_previous(
        readings,
        STATION_HOUR,
        ARRIVAL_ORDER,
        arrival_bucket(),
        ["report_id", TEMPERATURE],
    )
    old_temp = col("previous")[TEMPERATURE]
    return lagged.filter(
        isnotnull("previous") & ~old_temp.eqNullSafe(col(TEMPERATURE))
    ).select(
        "report_id",
        col("previous.report_id").alias("previous_report_id"),
        *STATION_HOUR,
        old_temp.alias("old_temperature"),
        col(TEMPERATURE).alias("new_temperature"),
    )
