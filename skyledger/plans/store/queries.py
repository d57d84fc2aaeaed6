"""Queries that run the store jobs on the full feed and write to temporary directories."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.times import timestamp
from skyledger.operators import curation
from skyledger.operators.readings import readings_with_duplicates
from skyledger.plans.store import history, maintenance, publication
from skyledger.preset import CODE, MEASURES, PUBLICATION_ORDER, TEMPERATURE
from skyledger.sources.archive import read_archive
from skyledger.sources.exports import write_parquet
from skyledger.sources.tables import read_observations, read_region_countries
from skyledger.sources.waves import split_feed_at, split_feed_evenly
from skyledger.workspace import new_folder

LAST_REFRESH = datetime(2024, 4, 1)
EXTRACT_PERIOD = (datetime(2024, 3, 30), datetime(2024, 4, 2))


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed incrementally and return the latest row per station and hour."""
    store = maintenance.LatestReadingsStore(spark, new_folder(spark, "hours"))
    for increment_df in split_feed_evenly(spark, data_dir):
        store.upsert(readings_with_duplicates(increment_df, *MEASURES))
    return store.read()


def refresh_daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored daily averages with later reports and return the changed rows."""
    initial_df, increment_df = split_feed_at(spark, data_dir, [timestamp(LAST_REFRESH)])
    store = maintenance.DailyAveragesStore(spark, new_folder(spark, "averages"))
    store.refresh(initial_df)
    return store.refresh(increment_df)


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each station's name, coordinates and region."""
    history_df = history.build_station_history(read_observations(spark, data_dir))
    return write_parquet(history_df, new_folder(spark, "history"))


def publish_all_weather_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive and the feed as one plain Parquet table, and read it back by path."""
    return publication.publish(
        read_archive(spark, data_dir),
        read_observations(spark, data_dir),
        read_region_countries(spark, data_dir),
        new_folder(spark, "publication"),
    )
