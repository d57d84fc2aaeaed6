"""Entry points that replay recorded data in batches, restarting the stream between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.archive import unpack_archive
from skyledger.sources.tables import read_csv_lines, read_region_countries
from skyledger.sources.waves import split_batches_evenly, split_feed_evenly
from skyledger.streaming.conditions import DailyMeans, LatestConditions, RevisionFeed
from skyledger.streaming.curation import CurateFeed, HottestDays
from skyledger.streaming.file_ingest import FileIngest
from skyledger.streaming.job import StreamJob, replay
from skyledger.streaming.monitoring import QualityMonitor, SilentStations
from skyledger.streaming.wind import GaleEpisodes, RegionalWind
from skyledger.workspace import new_folder


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder, and validate, curate and store each monthly file once as it arrives."""
    input_dir = new_folder(spark, "inbox")
    job = FileIngest(
        spark,
        _new_output_folder(spark),
        input_dir,
        read_region_countries(spark, data_dir),
    )
    for batch in split_batches_evenly(read_csv_lines(spark, data_dir)):
        unpack_archive(batch, input_dir)
        job.start(job.watch()).awaitTermination()
    return job.result()


def stream_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, enrich and deduplicate the live feed continuously into the curated table."""
    job = CurateFeed(
        spark, _new_output_folder(spark), read_region_countries(spark, data_dir)
    )
    return _replay_feed(job, data_dir)


def stream_hottest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally track the hottest day in each region."""
    return _replay_feed(HottestDays(spark, _new_output_folder(spark)), data_dir)


def stream_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily temperature aggregates as late reports and corrections arrive."""
    return _replay_feed(DailyMeans(spark, _new_output_folder(spark)), data_dir)


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of every station's current weather."""
    return _replay_feed(LatestConditions(spark, _new_output_folder(spark)), data_dir)


def stream_revision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a change record whenever a new report revises a published temperature."""
    return _replay_feed(RevisionFeed(spark, _new_output_folder(spark)), data_dir)


def stream_gale_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize live gale reports into episodes, merging episodes bridged by a late report."""
    return _replay_feed(GaleEpisodes(spark, _new_output_folder(spark)), data_dir)


def stream_regional_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind per region over six-hour sliding windows, storing late reports separately."""
    return _replay_feed(RegionalWind(spark, _new_output_folder(spark)), data_dir)


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alert when a station is silent for over six hours, and close it when data resumes."""
    return _replay_feed(SilentStations(spark, _new_output_folder(spark)), data_dir)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed's hourly volume, redeliveries and invalid report rate."""
    return _replay_feed(QualityMonitor(spark, _new_output_folder(spark)), data_dir)


def _new_output_folder(spark: SparkSession) -> str:
    return new_folder(spark, "stream")


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, split_feed_evenly(job.spark, data_dir))
