"""Health monitoring for the live feed: silent stations, volume and invalid reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from skyledger.functions.times import truncate_to_hour
from skyledger.operators.cleaning import clean
from skyledger.operators.computed import with_computed
from skyledger.operators.spans import hours_interval, with_span_start
from skyledger.operators.validation import is_valid_row, nullify_invalid
from skyledger.preset import CODE, TEMPERATURE
from skyledger.sources.stored_table import partition_by_day, partition_by_month
from skyledger.streaming.job import StreamJob
from skyledger.workspace import materialize

SILENT_AFTER_HOURS = 6
ALERT_MIN_REPORTS = 2
ALERT_ABOVE_PERCENT = 2

_ALERT_COLUMNS = (CODE, "last_heard_at", "resumed_at")
# Partition value for open alerts. It sorts after every month partition.
_OPEN = "open"


class SilentStations(StreamJob):
    """Opens an alert when a station is silent for over six hours, and closes it when data resumes.

    The state holds each station's first and last arrival time. Each micro-batch rewrites the state,
    the open alerts, and the month partition of any closed alert that a late arrival falls into.
    The current time is the latest arrival time of any row, not the wall clock, so rows without a
    valid station code are also tracked, under a null code.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._stations = self.table("stations")
        partition_expr = (
            f"coalesce(string({partition_by_month('resumed_at')}), '{_OPEN}')"
        )
        self.alerts = self.table("alerts", partition_expr)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return nullify_invalid(clean(stream)).select(CODE, "received_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        hourly_activity = batch_df.groupBy(
            CODE, truncate_to_hour("received_at").alias("hour")
        ).agg(
            F.min("received_at").alias("first_heard_at"),
            F.max("received_at").alias("last_heard_at"),
        )
        spans = materialize(_merge_activity_spans(hourly_activity))
        existing_stations = spans.limit(0)
        alerts = spans.toDF(*_ALERT_COLUMNS).limit(0)
        if self._stations.exists():
            min_date = spans.agg(
                F.min("first_heard_at").cast("date").cast("string")
            ).first()[0]
            existing_stations = self._stations.read()
            alerts = self.alerts.read(self.alerts.partitions_since(min_date or _OPEN))

        gaps = materialize(
            _find_overlapping_gaps(
                spans, existing_stations, alerts.dropna(subset="resumed_at")
            )
        )
        stations = materialize(
            existing_stations.union(spans)
            .groupBy(CODE)
            .agg(F.min("first_heard_at"), F.max("last_heard_at"))
            .toDF(*spans.columns)
        )
        retracted_alerts = gaps.select(CODE, "after", "before").dropna()
        stale_alerts = alerts.filter(isnull("resumed_at")).union(retracted_alerts)
        updated_alerts = _compute_remaining_gaps(gaps).union(_get_open_alerts(stations))
        self.alerts.replace(stale_alerts, updated_alerts, _ALERT_COLUMNS, batch_id)
        # Write the state last so that a retry of an interrupted batch starts from the same state.
        self._stations.overwrite(stations)

    def result(self) -> DataFrame:
        return self.alerts.read()


class QualityMonitor(StreamJob):
    """Tracks volume and quality metrics per arrival hour, alerting on too many invalid reports."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._deliveries = self.table("deliveries", partition_by_day("arrival_hour"))
        self.metrics = self.table("metrics", partition_by_month("arrival_hour"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        cleaned = clean(stream)
        return with_computed(cleaned, "invalid", ~is_valid_row(cleaned)).select(
            truncate_to_hour("received_at").alias("arrival_hour"),
            "report_id",
            "invalid",
            isnull(TEMPERATURE).alias("no_temperature"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        report_columns = batch_df.columns
        delivery_counts = materialize(batch_df.groupBy(report_columns).count())
        self._deliveries.append(delivery_counts, batch_id)

        affected_hours = materialize(delivery_counts.select("arrival_hour").distinct())
        report_count = count("*")
        invalid_count = count_if("invalid")
        should_alert = (invalid_count >= ALERT_MIN_REPORTS) & (
            invalid_count * 100 > report_count * ALERT_ABOVE_PERCENT
        )
        metrics = (
            self._deliveries.read(self._deliveries.partitions_of(affected_hours))
            .join(affected_hours, "arrival_hour")
            .groupBy(report_columns)
            .agg(F.sum("count").alias("copies"))
            .groupBy("arrival_hour")
            .agg(
                F.sum("copies").alias("rows_received"),
                report_count.alias("reports"),
                invalid_count.alias("invalid_reports"),
                count_if("no_temperature").alias("no_temperature"),
                should_alert.alias("alert"),
            )
        )
        self.metrics.upsert(metrics, ["arrival_hour"])

    def result(self) -> DataFrame:
        return self.metrics.read()


def _merge_activity_spans(spans: DataFrame) -> DataFrame:
    max_gap = hours_interval(SILENT_AFTER_HOURS)
    return (
        with_span_start(spans, [CODE], "first_heard_at", max_gap, "last_heard_at")
        .groupBy(CODE, col("span_start").alias("first_heard_at"))
        .agg(F.max("last_heard_at").alias("last_heard_at"))
    )


def _find_overlapping_gaps(
    spans: DataFrame, stations: DataFrame, closed_alerts: DataFrame
) -> DataFrame:
    """Join each new activity span to every reporting gap (`after` to `before`) that it overlaps.

    The periods before a station's first arrival and after its last are gaps with a null bound.
    """
    unbounded_gaps = (
        spans.select(CODE)
        .join(stations, CODE, "left")
        .selectExpr(
            CODE,
            "stack(2, NULL, first_heard_at, last_heard_at, NULL) AS (after, before)",
        )
        .distinct()
    )
    return spans.join(unbounded_gaps.union(closed_alerts), CODE).filter(
        "(after IS NULL OR last_heard_at > after) AND (before IS NULL OR first_heard_at < before)"
    )


def _compute_remaining_gaps(overlapping_gaps: DataFrame) -> DataFrame:
    """Split each gap around its activity spans and return the long enough parts as closed alerts."""
    bounds_expr = "stack(3, after, after, first_heard_at, last_heard_at, before, before) AS (first, last)"
    gap_window = Window.partitionBy(CODE, "after", "before").orderBy("first")
    previous_end = F.max("last").over(
        gap_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        overlapping_gaps.selectExpr(CODE, "after", "before", bounds_expr)
        .select(CODE, previous_end, "first")
        .toDF(*_ALERT_COLUMNS)
        .filter(
            col("resumed_at")
            > col("last_heard_at") + hours_interval(SILENT_AFTER_HOURS)
        )
    )


def _get_open_alerts(stations: DataFrame) -> DataFrame:
    latest_arrival = stations.agg(F.max("last_heard_at")).scalar()
    is_silent = isnotnull(CODE) & (
        col("last_heard_at") + hours_interval(SILENT_AFTER_HOURS) < latest_arrival
    )
    return stations.filter(is_silent).select(CODE, "last_heard_at", lit(None))
