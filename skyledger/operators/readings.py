"""Time series views of the feed: readings, station-hours, daily means and station positions.

A *reading* is a report with a valid code, date and hour; other invalid values are set to null.
A *station-hour* is the latest reading for a given station and hour.

A station has at most 8,784 station-hours a year regardless of report volume, and skewed
station-hours are reduced with a map-side combine. This makes per-station windows over hours safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, isnotnull, struct

from skyledger.functions.exact import mean_hundredths
from skyledger.functions.times import at_hour, month_start
from skyledger.operators.cleaning import cast_fields, clean
from skyledger.operators.computed import with_computed
from skyledger.operators.curation import correct_names
from skyledger.operators.spreading import split_skewed_keys
from skyledger.operators.validation import nullify_invalid
from skyledger.preset import CODE, SOURCE_FIELDS, TEMPERATURE
from skyledger.workspace import materialize

STATION_HOUR = (CODE, "hour_start")
STATION_DAY = (CODE, "obs_day")
ARRIVAL_ORDER = ("received_at", "report_id")

_KEY_COLUMNS = (CODE, "observation_date", "observation_time")


def readings_with_duplicates(observations: DataFrame, *columns: str) -> DataFrame:
    """Return each reading's arrival time, id, station, hour and `columns`, keeping duplicates."""
    fields = [
        field for field in SOURCE_FIELDS if field.name in (*_KEY_COLUMNS, *columns)
    ]
    raw_df = observations.select(*ARRIVAL_ORDER, *(field.name for field in fields))
    typed_df = correct_names(
        cast_fields(nullify_invalid(clean(raw_df, fields), fields), fields)
    )
    has_valid_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in _KEY_COLUMNS))
    hour_start = at_hour("observation_date", col("observation_time"))
    readings_df = with_computed(typed_df, "hour_start", hour_start, where=has_valid_key)
    return readings_df.select(*ARRIVAL_ORDER, *STATION_HOUR, *columns)


def readings(observations: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate `readings_with_duplicates` and add `obs_day` and `obs_month`."""
    return with_calendar(readings_with_duplicates(observations, *columns).distinct())


def station_hours(observations: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` for each station-hour. Nulls are not filled from earlier readings."""
    return with_calendar(
        latest(readings_with_duplicates(observations, *columns), STATION_HOUR, columns)
    )


def hourly_temperatures(observations: DataFrame, *columns: str) -> DataFrame:
    """Return the station-hours with a non-null temperature."""
    return station_hours(observations, TEMPERATURE, *columns).filter(
        isnotnull(TEMPERATURE)
    )


def daily_means(observations: DataFrame) -> DataFrame:
    """Average temperature per station-day, as unrounded `daily_mean` and integer `hundredths`."""
    return aggregate_daily_means(hourly_temperatures(observations))


def aggregate_daily_means(hours: DataFrame) -> DataFrame:
    """Compute `daily_means` from the output of `hourly_temperatures`."""
    return hours.groupBy(*STATION_DAY).agg(
        avg(TEMPERATURE).alias("daily_mean"),
        mean_hundredths(TEMPERATURE).alias("hundredths"),
    )


def station_positions(observations: DataFrame) -> DataFrame:
    """Return each station's position from its latest reading with both coordinates."""
    coords = ["latitude", "longitude"]
    return latest(
        readings_with_duplicates(observations, *coords).dropna(subset=coords),
        [CODE],
        coords,
    )


def temperatures_and_positions(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Eagerly compute `hourly_temperatures` and `station_positions` in one scan of the feed.

    Selecting the latest reading requires a sort, so each partition holds a small range of hours.
    Skewed station-hours use a map-side combine instead.
    """
    coords = ["latitude", "longitude"]
    readings_df = materialize(
        readings_with_duplicates(observations, TEMPERATURE, *coords)
    )
    non_skewed_df, skewed_df = (
        latest(df, STATION_HOUR, [TEMPERATURE])
        for df in split_skewed_keys(readings_df.drop(*coords), ["hour_start", CODE])
    )
    hourly_df = materialize(
        non_skewed_df.union(skewed_df).filter(isnotnull(TEMPERATURE))
    )
    positions_df = latest(
        _latest_arrivals(readings_df.dropna(subset=coords)), [CODE], coords
    )
    return with_calendar(hourly_df), materialize(positions_df)


def latest(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return `columns` from the latest row per key, as determined by `order`.

    Spark uses a sort-based aggregation here. The keys are reversed to put a trailing time column
    first, because the feed is already nearly sorted by time.
    """
    latest_record = F.max(
        struct(*order, *(name for name in columns if name not in order))
    )
    latest_df = rows.groupBy(*reversed(keys)).agg(latest_record.alias("newest"))
    return latest_df.select(*keys, *(f"newest.{name}" for name in columns))


def with_calendar(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "obs_day": col("hour_start").cast("date"),
            "obs_month": month_start("hour_start"),
        }
    )


def broadcast_per_station(rows: DataFrame) -> DataFrame:
    """Broadcast a table with a few narrow rows per station.

    Its size is bounded regardless of feed volume: validation allows only 99,000 station codes.
    """
    return broadcast(rows)


def _latest_arrivals(rows: DataFrame) -> DataFrame:
    """Return all rows with their station's maximum `received_at`, without sorting."""
    max_received = rows.groupBy(CODE).agg(F.max("received_at").alias("last_at"))
    joined_df = rows.join(broadcast_per_station(max_received), CODE)
    return joined_df.filter("received_at <=> last_at").drop("last_at")
