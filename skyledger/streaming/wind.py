"""Streaming wind jobs: gale episodes per station and sliding-window metrics per region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide, window

from skyledger.functions.times import plus_hours
from skyledger.operators.readings import STATION_HOUR, readings_with_duplicates
from skyledger.operators.spans import hours_interval, with_span_start
from skyledger.preset import CODE, GALE_FROM_MPH
from skyledger.sources.stored_table import partition_by_day, partition_by_month
from skyledger.streaming.job import StreamJob
from skyledger.workspace import materialize

GALE_GUST_MPH = 50
GALE_MAX_GAP_HOURS = 3
LATE_AFTER_HOURS = 3


class GaleEpisodes(StreamJob):
    """Sessionizes each station's gale hours into episodes; late data may merge two episodes.

    Only month partitions with an episode within the maximum gap of a new hour are rewritten.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._counted = self.table("counted_hours", partition_by_month("hour_start"))
        self.episodes = self.table("episodes", partition_by_month("last_hour"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_gale = (col("wind_speed") >= GALE_FROM_MPH) | (
            col("wind_gust") >= GALE_GUST_MPH
        )
        return readings_with_duplicates(stream, "wind_speed", "wind_gust").filter(
            is_gale
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        peak_aggs = [
            F.max("wind_speed").alias("peak_speed"),
            F.max("wind_gust").alias("peak_gust"),
        ]
        gale_hours = materialize(batch_df.groupBy(*STATION_HOUR).agg(*peak_aggs))
        keys = gale_hours.select(*STATION_HOUR)
        months = self._counted.partitions_of(keys)
        new_keys = (
            keys.subtract(self._counted.read(months))
            if self._counted.exists()
            else keys
        )

        counts = new_keys.withColumn("gale_hours", lit(1))
        new_spans = (
            gale_hours.join(counts, list(STATION_HOUR), "left")
            .withColumnRenamed("hour_start", "first_hour")
            .withColumn("last_hour", col("first_hour"))
        )
        affected_episodes = new_spans.limit(0)
        if self.episodes.exists() and months:
            candidate_episodes = self.episodes.read(
                self.episodes.partitions_since(months[0])
            )
            affected_episodes = materialize(
                _find_affected_episodes(candidate_episodes, keys)
            )
        merged_episodes = _merge_episodes(new_spans.unionByName(affected_episodes))
        self.episodes.replace(
            affected_episodes, merged_episodes, [CODE, "first_hour"], batch_id
        )
        self._counted.append(new_keys)

    def result(self) -> DataFrame:
        return self.episodes.read()


class RegionalWind(StreamJob):
    """Aggregates wind per region over six-hour windows that slide every three hours.

    Late readings are routed to a side table. Lateness is based on each reading's own arrival time,
    so the results do not depend on processing time. Each window stores running sums and counts,
    which are updated only with readings that have not already been processed.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._timely = self.table("timely_readings", partition_by_day("hour_start"))
        self.late = self.table("late_readings", partition_by_month("received_at"))
        self.windows = self.table("windows", partition_by_month("window_start"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return readings_with_duplicates(stream, "region", "wind_speed", "wind_gust")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = col("received_at") > plus_hours("hour_start", LATE_AFTER_HOURS)
        self.late.add_missing(batch_df.filter(is_late).distinct(), ["report_id"])
        new_readings = self._timely.missing(
            batch_df.filter(~is_late).distinct(), ["report_id"]
        )
        terms = new_readings.select(
            "region",
            window("hour_start", "6 hours", "3 hours")["start"].alias("window_start"),
            lit(1).alias("readings"),
            col("wind_gust").alias("max_gust"),
            col("wind_speed").alias("speed_total"),
            isnotnull("wind_speed").cast("long").alias("speed_count"),
        )
        self.windows.merge(
            _aggregate_window_metrics(terms), _aggregate_window_metrics, batch_id
        )
        # Mark readings as processed last so that a retry of an interrupted batch still sees them as new.
        self._timely.append(new_readings.select("report_id", "hour_start"), batch_id)

    def result(self) -> DataFrame:
        return self.windows.read().drop("speed_total", "speed_count")


def _find_affected_episodes(episodes: DataFrame, gale_hours: DataFrame) -> DataFrame:
    max_gap = hours_interval(GALE_MAX_GAP_HOURS)
    within_gap = col("hour").between(
        col("first_hour") - max_gap, col("last_hour") + max_gap
    )
    same_station = col("station") == col(CODE)
    return episodes.join(
        gale_hours.toDF("station", "hour"), same_station & within_gap, "left_semi"
    )


def _merge_episodes(spans: DataFrame) -> DataFrame:
    return (
        with_span_start(
            spans, [CODE], "first_hour", hours_interval(GALE_MAX_GAP_HOURS), "last_hour"
        )
        .groupBy(CODE, col("span_start").alias("first_hour"))
        .agg(
            F.max("last_hour").alias("last_hour"),
            F.sum("gale_hours").alias("gale_hours"),
            F.max("peak_speed").alias("peak_speed"),
            F.max("peak_gust").alias("peak_gust"),
        )
    )


def _aggregate_window_metrics(terms: DataFrame) -> DataFrame:
    return terms.groupBy("region", "window_start").agg(
        F.sum("readings").alias("readings"),
        try_divide(F.sum("speed_total"), F.sum("speed_count")).alias("mean_wind_speed"),
        F.max("max_gust").alias("max_gust"),
        F.sum("speed_total").alias("speed_total"),
        F.sum("speed_count").alias("speed_count"),
    )
