"""Transform valid source rows into the 19-column curated table and compute daily averages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    isnotnull,
    isnull,
    min_by,
    rank,
    struct,
    when,
)

from skyledger import preset
from skyledger.functions import labels
from skyledger.functions.exact import rounded_mean
from skyledger.functions.text import drop_code_suffix, title_case
from skyledger.functions.times import with_hour
from skyledger.operators.cleaning import cast_fields, clean
from skyledger.operators.spreading import (
    deduplicate_balanced,
    deduplicate_range_partitioned,
)
from skyledger.operators.validation import filter_valid_rows
from skyledger.preset import CODE, CURATED_COLUMNS, SOURCE_COLUMNS, TEMPERATURE

# Deduplication key. The other five curated columns are derived from these.
IDENTITY_COLUMNS = tuple(name for name in SOURCE_COLUMNS if name != "country")
SITE_DAY = ("observation_date", "region", "site_name")
DAILY_AVERAGE = "daily_average_temperature"


def valid_reports(observations: DataFrame) -> DataFrame:
    """Return cleaned, typed rows whose 15 source columns pass validation. Duplicates are kept."""
    return cast_fields(filter_valid_rows(clean(observations)))


def curate(
    valid_df: DataFrame,
    region_countries: DataFrame,
    group_cols: Sequence[str] = (),
    gathered: bool = False,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Correct, deduplicate and enrich valid, typed rows.

    `group_cols` extend the deduplication key and come first in the output schema.
    Rows with conflicting values for the same hour are all kept.
    """
    deduplicated_df = distinct_rows(valid_df, group_cols, gathered, order)
    return enrich(deduplicated_df, region_countries).select(
        *group_cols, *CURATED_COLUMNS
    )


def distinct_rows(
    valid_df: DataFrame,
    group_cols: Sequence[str] = (),
    gathered: bool = False,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Correct names and deduplicate, omitting derived columns to reduce the shuffle size.

    If `gathered` is true, range-partition by date for writing to a date-partitioned table.
    Otherwise, range-partition by `order`, if given, in preparation for sorting by it.
    """
    df = correct_names(valid_df).select(*group_cols, *IDENTITY_COLUMNS)
    if gathered:
        return deduplicate_range_partitioned(df, ["observation_date"])
    return deduplicate_balanced(df, order)


def correct_names(
    df: DataFrame, region_overrides: Mapping[int, str] = preset.REGION_OVERRIDES
) -> DataFrame:
    """Format `site_name` and override `region` for stations known to misreport it.

    Either column may be absent.
    """
    if "site_name" in df.columns:
        df = df.withColumn("site_name", format_site_name("site_name"))
    if "region" in df.columns:
        df = df.withColumn("region", labels.override("region", CODE, region_overrides))
    return df


def format_site_name(name_col: str) -> Column:
    return title_case(drop_code_suffix(name_col, CODE))


def enrich(df: DataFrame, region_countries: DataFrame) -> DataFrame:
    """Add the country, observation timestamp, and visibility, wind and weather labels."""
    return with_country(df, region_countries).withColumns(
        {
            "observation_date_time": with_hour("observation_date", "observation_time"),
            "visibility_description": labels.visibility_description(),
            "wind_compass": labels.wind_compass(),
            "weather_type": labels.weather_type(),
        }
    )


def with_country(df: DataFrame, region_countries: DataFrame) -> DataFrame:
    """Look up `country` by exact match on `region`. Unmatched regions get null.

    No join hint is used: Spark broadcasts the lookup automatically if it is small enough.
    """
    return df.drop("country").join(
        region_countries.select("region", "country"), "region", "left"
    )


def default_region_countries(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        preset.REGION_COUNTRIES.items(), "region string, country string"
    )


def publication_order() -> list[Column]:
    """Return the sort keys: date, hour, region and site name, ascending with nulls last."""
    return [asc_nulls_last(name) for name in preset.PUBLICATION_ORDER]


def daily_averages(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Average temperature by date, region and site name, to two decimals. Includes partial days."""
    return df.groupBy(*group_cols, *SITE_DAY).agg(
        rounded_mean(TEMPERATURE).alias(DAILY_AVERAGE)
    )


def hottest_days(averages: DataFrame) -> DataFrame:
    """Return all site-days tied for the highest daily average."""
    non_null = averages.filter(isnotnull(DAILY_AVERAGE))
    return non_null.filter(
        col(DAILY_AVERAGE) == non_null.agg(F.max(DAILY_AVERAGE)).scalar()
    )


def rank_hottest_days(
    averages: DataFrame, group_cols: Sequence[str], places: int
) -> DataFrame:
    """Return each group's site-days with `heat_rank` at most `places`. Ties share a rank.

    Spark pushes the limit below the shuffle, so even large groups shuffle few rows.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(desc(DAILY_AVERAGE))
    return (
        averages.filter(isnotnull(DAILY_AVERAGE))
        .withColumn("heat_rank", rank().over(rank_window))
        .filter(col("heat_rank") <= places)
    )


def first_hottest() -> Column:
    """Aggregate to the hottest site-day, breaking ties by ascending date, region and site name."""
    sort_key = struct(
        -col(DAILY_AVERAGE), "observation_date", isnull("region"), "region", "site_name"
    )
    site_day = struct(*SITE_DAY, DAILY_AVERAGE)
    return min_by(site_day, when(isnotnull(DAILY_AVERAGE), sort_key))


def first_hottest_day(averages: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the single hottest site-day per group, omitting groups with no temperature."""
    hottest_df = averages.groupBy(*group_cols).agg(first_hottest().alias("winner"))
    return hottest_df.filter(isnotnull("winner")).select(*group_cols, "winner.*")
