"""Weather type and visibility distributions, weather transitions and fog episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hour,
    isnotnull,
    isnull,
    lead,
    max_by,
    when,
)

from skyledger.functions import labels
from skyledger.functions.times import plus_hours
from skyledger.operators.curation import with_country
from skyledger.operators.readings import station_hours
from skyledger.operators.spans import hours_interval, with_span_start
from skyledger.preset import (
    CODE,
    FOG_BELOW_M,
    TEMPERATURE,
    VISIBILITY_BANDS,
    WEATHER_CODE,
)


def weather_type_shares(
    observations: DataFrame, region_countries: DataFrame
) -> DataFrame:
    """Compute each weather type's share of station-hours per country and month."""
    hourly_weather = station_hours(observations, "region", WEATHER_CODE, TEMPERATURE)
    month_hours = F.sum(count("*")).over(Window.partitionBy("country", "obs_month"))
    return (
        with_country(hourly_weather, region_countries)
        .groupBy("country", "obs_month", labels.weather_type().alias("weather_type"))
        .agg(
            count("*").alias("hours"),
            count_distinct(CODE).alias("stations"),
            (count("*") / month_hours).alias("share"),
            avg(TEMPERATURE).alias("mean_temperature"),
        )
    )


def weather_transitions(observations: DataFrame) -> DataFrame:
    """Compute transition frequencies per region between weather codes exactly one hour apart."""
    station_window = Window.partitionBy(CODE).orderBy("hour_start")
    has_next_hour = lead("hour_start").over(station_window) == plus_hours(
        "hour_start", 1
    )
    from_code_total = F.sum("transitions").over(
        Window.partitionBy("region", "from_code")
    )
    return (
        station_hours(observations, "region", WEATHER_CODE)
        .filter(isnotnull(WEATHER_CODE))
        .withColumn(
            "to_code", when(has_next_hour, lead(WEATHER_CODE).over(station_window))
        )
        .filter(isnotnull("to_code"))
        .groupBy("region", col(WEATHER_CODE).alias("from_code"), "to_code")
        .agg(count("*").alias("transitions"))
        .withColumn("probability", col("transitions") / from_code_total)
    )


def visibility_by_hour(observations: DataFrame) -> DataFrame:
    """Count station-hours per region and hour of day, with one column per visibility band."""
    band_counts = (
        count_if(col("band") == label).alias(label.lower().replace(" ", "_"))
        for label in VISIBILITY_BANDS.values()
    )
    return (
        station_hours(observations, "region", "visibility")
        .withColumn("band", labels.visibility_description())
        .groupBy("region", hour("hour_start").cast("long").alias("observation_time"))
        .agg(*band_counts, count_if(isnull("band")).alias("not_measured"))
    )


def fog_episodes(
    observations: DataFrame,
    max_gap_hours: int = 2,
    min_hours: int = 3,
    min_clear_m: int = 4_000,
) -> DataFrame:
    """Sessionize each station's foggy hours into episodes.

    `cleared_at` is the first clear hour after the episode, with no limit on the lookahead.
    """
    is_foggy = col("visibility") < FOG_BELOW_M
    is_clear = col("visibility") >= min_clear_m
    reverse_window = Window.partitionBy(CODE).orderBy(desc("hour_start"))
    foggy_hours = (
        station_hours(observations, "visibility")
        .filter(is_foggy | is_clear)
        .withColumn(
            "next_clear", F.min(when(is_clear, col("hour_start"))).over(reverse_window)
        )
        .filter(is_foggy)
    )
    return (
        with_span_start(
            foggy_hours, [CODE], "hour_start", hours_interval(max_gap_hours)
        )
        .groupBy(CODE, col("span_start").alias("first_hour"))
        .agg(
            F.max("hour_start").alias("last_hour"),
            count("*").alias("foggy_hours"),
            F.min("visibility").alias("min_visibility"),
            max_by("next_clear", "hour_start").alias("cleared_at"),
        )
        .filter(col("foggy_hours") >= min_hours)
    )
