"""Point-in-time morning bulletins, using only the reports received by each bulletin's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lead,
    sequence,
    struct,
    year,
)

from skyledger.functions.times import at_hour, epoch_hours
from skyledger.operators.ordered import cumulative_counts
from skyledger.operators.readings import (
    ARRIVAL_ORDER,
    STATION_HOUR,
    readings_with_duplicates,
    latest,
)
from skyledger.preset import CODE, TEMPERATURE
from skyledger.workspace import materialize


def point_in_time_bulletins(
    observations: DataFrame, bulletin_hour: int = 9
) -> DataFrame:
    """Return the latest reading available as of `bulletin_hour` for each observed day and station.

    To avoid comparing every reading with every bulletin, each reading is assigned to its first
    eligible bulletin and forward-filled until a newer reading supersedes it.
    """
    available_at = greatest("received_at", "hour_start")
    day_offset = (available_at > at_hour(available_at, bulletin_hour)).cast("int")
    first_eligible_day = available_at.cast("date") + day_offset
    df = readings_with_duplicates(observations, TEMPERATURE).withColumn(
        "day", first_eligible_day
    )
    df = materialize(latest(df, [*STATION_HOUR, "day"], [*ARRIVAL_ORDER, TEMPERATURE]))

    calendar = _numbered_days(df)
    station_window = Window.partitionBy(CODE).orderBy("number")
    reading = struct("hour_start", *ARRIVAL_ORDER, TEMPERATURE)
    next_number = coalesce(lead("number").over(station_window), "bulletins")
    validity_ranges = (
        df.join(calendar.filter("number < bulletins"), "day")
        .groupBy(CODE, "number", "bulletins")
        .agg(F.max(reading).alias("reading"))
        .withColumns(
            {"reading": F.max("reading").over(station_window), "last": next_number - 1}
        )
        .select(CODE, "reading.*", "number", "last")
    )

    final_ids = latest(df, STATION_HOUR, ["report_id"]).withColumnRenamed(
        "report_id", "final_id"
    )
    bulletins = calendar.filter("count = 1").select(
        "number", at_hour("day", bulletin_hour).alias("bulletin_at")
    )
    return (
        validity_ranges.join(final_ids, list(STATION_HOUR))
        .withColumn("number", explode(sequence("number", "last")))
        .join(bulletins, "number")
        .select(
            "bulletin_at",
            CODE,
            "report_id",
            "hour_start",
            TEMPERATURE,
            (epoch_hours("bulletin_at") - epoch_hours("hour_start")).alias("age_hours"),
            (col("report_id") != col("final_id")).alias("later_revised"),
        )
    )


def _numbered_days(readings_df: DataFrame) -> DataFrame:
    """Return each `day` with its bulletin `count` (0 or 1) and the next due bulletin's `number`."""
    days = readings_df.selectExpr(
        "stack(2, date(hour_start), 1, day, 0) AS (day, count)"
    )
    counts = days.groupBy("day").agg(F.max("count").alias("count"))
    numbered = cumulative_counts(counts, [], ["day"], block=year("day"))
    column_mapping = {"rows_before": "number", "group_rows": "bulletins"}
    return materialize(numbered.withColumnsRenamed(column_mapping))
