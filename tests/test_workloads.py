"""Tests for total shuffle volume and per-task shuffle reads in the expensive jobs."""

from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4

import pytest
from support import (
    HEADER,
    timestamp_at,
    make_feed,
    make_csv_record,
    make_report,
    collect_sorted_tuples,
    write_file,
)

from skyledger.catalog import all_queries
from skyledger.operators import curation, readings, spreading
from skyledger.plans.models import forecasts, homogenisation
from skyledger.plans.spatial import cross_checks
from skyledger.plans.store import maintenance, publication
from skyledger.sources.csv_files import read_files
from skyledger.sources.stored_table import StoredTable
from skyledger.sources.tables import read_observations
from skyledger.streaming.curation import HottestDays
from skyledger.workspace import materialize


@contextmanager
def workload(spark):
    """Collect task metrics for the Spark jobs run inside the block.

    The yielded object is populated on exit with the total input rows (`scanned`), the total
    shuffle rows written (`shuffled`) and the maximum shuffle rows read by a task (`one_task`).
    """
    sc, job_group = spark.sparkContext, uuid4().hex
    metrics = SimpleNamespace(scanned=0, shuffled=0, one_task=0)
    status_store = sc._jsc.sc().statusStore()

    def run_marker_job():
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        spark.range(1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return max(sc.statusTracker().getJobIdsForGroup(job_group))

    start_job_id = run_marker_job()
    yield metrics
    jobs = filter(
        None, map(sc.statusTracker().getJobInfo, range(start_job_id, run_marker_job()))
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = status_store.taskList(stage_id, 0, 1000)
        for index in range(tasks.size()):
            if (task_metrics := tasks.apply(index).taskMetrics()).isDefined():
                metrics.scanned += task_metrics.get().inputMetrics().recordsRead()
                metrics.shuffled += (
                    task_metrics.get().shuffleWriteMetrics().recordsWritten()
                )
                shuffle_records_read = (
                    task_metrics.get().shuffleReadMetrics().recordsRead()
                )
                metrics.one_task = max(metrics.one_task, shuffle_records_read)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 200)


@pytest.fixture
def shuffles_per_report(spark, medium_dir):
    def measure_shuffle_ratio(query_name):
        with workload(spark) as metrics:
            all_queries()[query_name](spark, medium_dir)
        return metrics.shuffled / read_observations(spark, medium_dir).count()

    return measure_shuffle_ratio


def network(spark, num_stations, hours):
    """Build a feed with one report per station and hour, with stations along a meridian."""
    reports = [
        make_report(
            2000 + n, hour, latitude=n / 10, screen_temperature=float(n % 5 + hour % 7)
        )
        for hour in hours
        for n in range(num_stations)
    ]
    return make_feed(spark, reports)


def test_homogenisation_scales_tasks_with_row_count(spark, small_tasks):
    adjusted_df = homogenisation.homogenise_temperatures(network(spark, 10, range(240)))
    with workload(spark) as metrics:
        assert collect_sorted_tuples(adjusted_df, "adjustment") == [(0.0,)] * 2400
    assert 0 < metrics.one_task < 600


def test_stream_curation_uses_single_shuffle(shuffles_per_report):
    assert shuffles_per_report("stream_curate") < 1.3


def test_add_missing_skips_join_for_new_partitions(spark, tmp_path, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = StoredTable(spark, str(tmp_path), "id DIV 1000")
    table.append(spark.range(990, 995))
    with workload(spark) as metrics:
        assert table.add_missing(spark.range(992, 3000), ["id"], gathered=True) == [
            "0",
            "1",
            "2",
        ]
    assert collect_sorted_tuples(table.read()) == [(n,) for n in range(990, 3000)]
    assert table.unused_folders() == []
    assert metrics.shuffled < 50


def test_missing_compares_only_rows_in_existing_partitions(spark, tmp_path, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = StoredTable(spark, str(tmp_path), "id DIV 1000")
    table.append(spark.range(990, 995))
    with workload(spark) as metrics:
        missing_rows = collect_sorted_tuples(
            table.missing(spark.range(992, 3000), ["id"])
        )
    assert missing_rows == [(n,) for n in range(995, 3000)]
    assert metrics.shuffled < 50


def test_hottest_days_scans_batch_once_after_merge(spark, tmp_path):
    job = HottestDays(spark, str(tmp_path))
    job.apply(job.prepare(network(spark, 10, range(12))), 0)
    batch_df = job.prepare(materialize(network(spark, 10, range(6, 486))))
    with workload(spark) as metrics:
        job.apply(batch_df, 1)
    assert metrics.scanned < 3.5 * 4800


def test_refresh_scales_tasks_with_report_count(spark, tmp_path, setting, monkeypatch):
    reports_df = materialize(network(spark, 10, range(240)))
    setting("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    averages_store = maintenance.DailyAveragesStore(spark, str(tmp_path))
    with workload(spark) as metrics:
        assert averages_store.refresh(reports_df).count() == 10
    assert metrics.one_task < 600


def test_deduplication_scales_tasks_with_file_size(
    spark, tmp_path, small_tasks, setting
):
    reports_df = network(spark, 10, range(240))
    path = f"{tmp_path}/100% of the feed"
    reports_df.union(reports_df).write.parquet(path)
    setting("spark.sql.shuffle.partitions", "1")
    with workload(spark) as metrics:
        deduplicated_df = curation.distinct_rows(
            curation.valid_reports(spark.read.parquet(path))
        )
        assert deduplicated_df.count() == 2400
    assert metrics.one_task < 1200


def test_publish_balances_skewed_data_in_single_shuffle(
    spark, tmp_path, region_countries, small_tasks, setting
):
    skewed_df = make_feed(
        spark, [make_report(2010, 7, screen_temperature=n / 100) for n in range(1200)]
    )
    reports_df = materialize(
        network(spark, 10, range(120)).union(skewed_df).coalesce(1)
    )
    lines_df = read_files(
        spark, [write_file(tmp_path / "a.csv", HEADER, make_csv_record(2011))]
    )
    setting("spark.sql.shuffle.partitions", "1")
    with workload(spark) as metrics:
        published_df = publication.publish(
            lines_df, reports_df, region_countries, f"{tmp_path}/all"
        )
    assert published_df.count() == 2401
    assert metrics.shuffled < 1.1 * 2401
    assert metrics.one_task < 600


def test_neighbour_agreement_distributes_hours_across_tasks(spark, small_tasks):
    agreement_df = cross_checks.neighbour_agreement(network(spark, 6, range(400)))
    with workload(spark) as metrics:
        assert collect_sorted_tuples(agreement_df, "shared_hours") == [(400,)] * 30
    assert metrics.one_task < 1200


def test_forecast_windows_distribute_stations_across_tasks(
    spark, small_tasks, monkeypatch
):
    def stub_fit_and_score(features_df, *_):
        return features_df.withColumn("prediction", features_df.label)

    monkeypatch.setattr(forecasts, "_fit_and_score", stub_fit_and_score)
    forecast_df = forecasts.forecast_temperature(
        network(spark, 100, range(24)), timestamp_at(0), "unused"
    )
    with workload(spark) as metrics:
        assert len(forecast_df.collect()) == 100 * 18
    assert metrics.one_task < 600


@pytest.mark.parametrize("hours", [400, 1600])
def test_neighbour_agreement_bounds_task_size_as_feed_grows(
    spark, small_tasks, setting, hours
):
    setting("spark.sql.shuffle.partitions", "1")
    reports_df = network(spark, 3, range(hours)).coalesce(4)
    with workload(spark) as metrics:
        agreement_df = cross_checks.neighbour_agreement(reports_df)
        assert collect_sorted_tuples(agreement_df, "shared_hours") == [(hours,)] * 6
    assert metrics.one_task < 400


def test_skewed_station_hour_is_split_across_tasks(spark, small_tasks):
    skewed_reports = [
        make_report(2000, 7, 10 + n, screen_temperature=n / 100) for n in range(1001)
    ]
    reports_df = (
        network(spark, 3, range(400))
        .union(make_feed(spark, skewed_reports + skewed_reports[:1] * 1000))
        .coalesce(4)
    )
    with workload(spark) as metrics:
        hourly_df, _ = readings.temperatures_and_positions(reports_df)
    expected = {
        (2000 + n, timestamp_at(h)): float(n + h % 7)
        for n in range(3)
        for h in range(400)
    }
    expected[2000, timestamp_at(7)] = 10.0
    actual = collect_sorted_tuples(
        hourly_df, *readings.STATION_HOUR, "screen_temperature"
    )
    assert actual == [(*key, value) for key, value in expected.items()]
    assert metrics.one_task < 400


def test_position_lookup_sorts_only_latest_received_reports(spark, monkeypatch):
    position_updates = [
        make_report(2000, 3, received_at=timestamp_at(200), latitude=7.0),
        make_report(2000, 2, received_at=timestamp_at(200), latitude=6.0),
        make_report(2000, 2, received_at=timestamp_at(201), latitude=None),
        make_report(2001, 5, received_at=None, latitude=8.0),
        make_report(2002, 5, received_at=None, latitude=9.0),
    ]
    original_latest = readings.latest
    sorted_row_counts = {}

    def spy_latest(df, keys, columns):
        sorted_row_counts[tuple(columns)] = df.count()
        return original_latest(df, keys, columns)

    monkeypatch.setattr(readings, "latest", spy_latest)
    reports_df = network(spark, 2, range(100)).union(make_feed(spark, position_updates))
    _, positions_df = readings.temperatures_and_positions(reports_df)
    assert collect_sorted_tuples(positions_df) == [
        (2000, 6.0, 10.0),
        (2001, 0.1, 10.0),
        (2002, 9.0, 10.0),
    ]
    assert sorted_row_counts["latitude", "longitude"] == 4
