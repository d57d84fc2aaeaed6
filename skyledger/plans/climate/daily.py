"""Daily station aggregates, extremes, record values and warm spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    mode,
    rank,
    struct,
    when,
    year,
)

from skyledger.functions.exact import MILLION, to_millionths, rounded_mean
from skyledger.functions.times import month_start
from skyledger.operators import curation
from skyledger.operators.readings import (
    STATION_DAY,
    daily_means,
    hourly_temperatures,
    station_hours,
)
from skyledger.operators.spans import with_span_start
from skyledger.preset import CODE, MEASURES, TEMPERATURE


def station_summaries(observations: DataFrame) -> DataFrame:
    """Aggregate by station and day. The main weather code is the mode, or the highest if tied."""
    hour = F.hour("hour_start")
    warmest_sort_key = when(isnotnull(TEMPERATURE), struct(-col(TEMPERATURE), hour))
    modal_code = -mode(-col("significant_weather_code"), deterministic=True)
    return (
        station_hours(
            observations, *(name for name in MEASURES if name != "wind_direction")
        )
        .repartition(*STATION_DAY)
        .groupBy(*STATION_DAY)
        .agg(
            count("*").alias("hours"),
            count(TEMPERATURE).alias("temperature_hours"),
            F.min(TEMPERATURE).alias("min_temperature"),
            F.max(TEMPERATURE).alias("max_temperature"),
            avg(TEMPERATURE).alias("mean_temperature"),
            min_by(hour, warmest_sort_key).alias("warmest_hour"),
            avg("wind_speed").alias("mean_wind_speed"),
            F.max("wind_gust").alias("max_gust"),
            F.min("visibility").alias("min_visibility"),
            avg("pressure").alias("mean_pressure"),
            modal_code.alias("main_weather_code"),
        )
    )


def hottest_days_by_region(observations: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the hottest site-days per region and month. Ties share a rank and are all kept."""
    averages = curation.daily_averages(
        curation.distinct_rows(curation.valid_reports(observations))
    )
    with_month = averages.withColumn("obs_month", month_start("observation_date"))
    return curation.rank_hottest_days(
        with_month, ["region", "obs_month"], top_n
    ).select("obs_month", "heat_rank", *curation.SITE_DAY, curation.DAILY_AVERAGE)


def extreme_full_days(
    observations: DataFrame, region_countries: DataFrame
) -> DataFrame:
    """Return each country's most extreme station-days for five temperature metrics.

    Only days with all 24 hourly temperatures are ranked.
    """
    max_temp = F.max(TEMPERATURE)
    min_temp = F.min(TEMPERATURE)
    metrics = {
        "highest_mean": rounded_mean(TEMPERATURE),
        "lowest_mean": rounded_mean(TEMPERATURE),
        "highest_maximum": max_temp,
        "highest_minimum": min_temp,
        "widest_range": (to_millionths(max_temp) - to_millionths(min_temp)) / MILLION,
    }
    full_days = (
        hourly_temperatures(observations, "region")
        .groupBy(*STATION_DAY)
        .agg(
            count("*").alias("hours"),
            F.max(when(F.hour("hour_start") == 12, col("region"))).alias("region"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .filter("hours = 24")
    )
    score = when(col("measure") == "lowest_mean", -1).otherwise(1) * to_millionths(
        "degrees"
    )
    rank_window = Window.partitionBy("country", "measure").orderBy(score.desc())
    return (
        curation.with_country(full_days, region_countries)
        .unpivot(["country", *STATION_DAY], list(metrics), "measure", "degrees")
        .withColumn("place", rank().over(rank_window))
        .filter("place = 1")
        .select("country", "measure", *STATION_DAY, "degrees")
    )


def station_records(observations: DataFrame) -> DataFrame:
    """Return the days a station set a record high or low for four metrics. Ties do not count."""
    metrics = {
        "highest_temperature": F.max(TEMPERATURE),
        "lowest_temperature": F.min(TEMPERATURE),
        "highest_gust": F.max("wind_gust"),
        "lowest_pressure": F.min("pressure"),
    }
    daily_metrics = (
        station_hours(observations, TEMPERATURE, "wind_gust", "pressure")
        .groupBy(*STATION_DAY)
        .agg(*(metric.cast("double").alias(name) for name, metric in metrics.items()))
        .unpivot(list(STATION_DAY), list(metrics), "record_kind", "record_value")
        .dropna()
    )
    sign = when(col("record_kind").startswith("lowest"), -1).otherwise(1)
    score = sign * to_millionths("record_value")
    record_window = Window.partitionBy(CODE, "record_kind").orderBy("obs_day")
    previous_best = F.max(score).over(
        record_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_metrics.withColumn(
            "is_record", previous_best.isNull() | (score > previous_best)
        )
        .filter("is_record")
        .select(
            CODE,
            "record_kind",
            "obs_day",
            "record_value",
            lag("record_value").over(record_window).alias("previous_value"),
            lag("obs_day").over(record_window).alias("previous_day"),
            lead("obs_day").over(record_window).isNull().alias("still_stands"),
        )
    )


def warm_spells(observations: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive days, each warmer than at least 75% of the station's days."""
    station_window = Window.partitionBy(CODE)
    cooler_day_count = rank().over(station_window.orderBy("hundredths")) - 1
    is_warm = cooler_day_count * 4 >= count("*").over(station_window) * 3
    warm_days = (
        daily_means(observations).withColumn("is_warm", is_warm).filter("is_warm")
    )
    return (
        with_span_start(warm_days, [CODE], "obs_day", max_gap=1)
        .groupBy(CODE, col("span_start").alias("first_day"))
        .agg(
            F.max("obs_day").alias("last_day"),
            count("*").alias("days"),
            min_by("obs_day", struct(-col("hundredths"), "obs_day")).alias("peak_day"),
            (F.max("hundredths") / 100).alias("peak_mean"),
        )
        .filter(col("days") >= min_days)
    )


def degree_days(
    observations: DataFrame,
    heating_base: float = 15.5,
    growing_base: float = 5,
    min_hours: int = 18,
) -> DataFrame:
    """Compute heating and growing degree days and a frost flag, with year-to-date totals."""
    mean_temp = avg(TEMPERATURE)
    daily_metrics = (
        hourly_temperatures(observations)
        .groupBy(*STATION_DAY)
        .agg(
            count("*").alias("hours"),
            greatest(heating_base - mean_temp, lit(0.0)).alias("heating"),
            greatest(mean_temp - growing_base, lit(0.0)).alias("growing"),
            (F.min(TEMPERATURE) < 0).alias("frost"),
        )
        .filter(col("hours") >= min_hours)
    )
    ytd_window = Window.partitionBy(CODE, year("obs_day")).orderBy("obs_day")
    return daily_metrics.drop("hours").withColumns(
        {
            "heating_to_date": F.sum("heating").over(ytd_window),
            "growing_to_date": F.sum("growing").over(ytd_window),
            "frost_days_to_date": count_if("frost").over(ytd_window),
        }
    )
