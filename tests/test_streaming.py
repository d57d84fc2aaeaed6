"""Tests for streaming correctness with out-of-order reports and crashes between writes."""

import random
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from support import (
    HEADER,
    START,
    make_feed,
    make_csv_record,
    make_report,
    collect_sorted_tuples,
    write_file,
)

from skyledger.catalog import all_queries
from skyledger.sources.storage import Storage
from skyledger.sources.stored_table import RETAINED_VERSIONS, MAX_FOLDERS, StoredTable
from skyledger.streaming import queries
from skyledger.streaming.conditions import arrival_bucket
from skyledger.streaming.curation import CurateFeed, HottestDays
from skyledger.streaming.file_ingest import FileIngest
from skyledger.streaming.job import replay
from skyledger.streaming.monitoring import QualityMonitor, SilentStations
from skyledger.streaming.wind import GaleEpisodes, RegionalWind
from skyledger.workspace import new_folder

FEED_STREAMS = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ == queries.__name__ and query is not queries.stream_file_ingest
}


def run_with_crash_and_restart(job, stream_df, monkeypatch):
    """Simulate a crash right after the job's first table commit, then restart the job."""
    original_publish = Storage.publish_text

    def publish_and_crash(storage, path, text):
        original_publish(storage, path, text)
        raise OSError("killed by the test")

    with monkeypatch.context() as patch:
        patch.setattr(Storage, "publish_text", publish_and_crash)
        with pytest.raises(StreamingQueryException, match="killed by the test"):
            job.start(stream_df).awaitTermination()
    job.start(stream_df).awaitTermination()


def test_late_gale_report_merges_episodes_across_month_boundary(spark, tmp_path):
    hours_by_batch = [[160, 163, 165], [171], [168, 171]]
    batches = [
        make_feed(spark, [make_report(hour=h, wind_speed=40.0) for h in hours])
        for hours in hours_by_batch
    ]
    episodes_df = replay(GaleEpisodes(spark, str(tmp_path)), batches)
    start_time = START + timedelta(hours=160)
    end_time = START + timedelta(hours=171)
    assert collect_sorted_tuples(episodes_df) == [
        (2000, start_time, end_time, 5, 40, None)
    ]


def test_hottest_day_is_replaced_when_its_average_drops(spark, tmp_path):
    initial_reports = [
        make_report(hour=0, screen_temperature=20.0),
        make_report(hour=24, screen_temperature=15.0),
    ]
    batches = [
        make_feed(spark, initial_reports),
        make_feed(spark, [make_report(hour=1, screen_temperature=0.0)]),
    ]
    hottest_days_df = replay(HottestDays(spark, str(tmp_path)), batches)
    assert collect_sorted_tuples(hottest_days_df, "daily_average_temperature") == [
        (15.0,)
    ]


def test_hottest_days_deduplicates_rows_with_nulls_across_crashes_and_replays(
    spark, tmp_path, monkeypatch
):
    def process_batch(batch_id, reports):
        job = HottestDays(spark, str(tmp_path))
        job.apply(job.prepare(make_feed(spark, reports)), batch_id)
        return collect_sorted_tuples(
            job.result(), "region", "site_name", "daily_average_temperature"
        )

    def crash(*_, **__):
        raise OSError("killed by the test")

    first_batch = [
        make_report(region=None, site_name="X"),
        make_report(2001, screen_temperature=None),
    ]
    second_batch = [
        *first_batch,
        make_report(hour=1, region=None, site_name="X", screen_temperature=11.0),
    ] * 2
    assert process_batch(0, []) == []
    assert process_batch(1, first_batch) == [(None, "", 8.0)]
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="killed by the test"
    ):
        patch.setattr(StoredTable, "append", crash)
        process_batch(2, second_batch)
    for batch_id, reports in [
        (2, second_batch),
        (2, second_batch),
        (3, second_batch[2:3]),
        (4, []),
    ]:
        assert process_batch(batch_id, reports) == [(None, "", 9.5)]


def test_silent_station_alert_opens_and_closes_as_stream_advances(spark, tmp_path):
    job = SilentStations(spark, str(tmp_path))

    def generate_batches():
        yield make_feed(spark, [make_report(2000, 0, 0), make_report(1, 6, 0)])
        assert job.result().isEmpty()
        yield make_feed(spark, [make_report(1, 6, 1)])
        assert collect_sorted_tuples(job.result()) == [(2000, START, None)]
        yield make_feed(spark, [make_report(2000, 8, 0)])

    assert collect_sorted_tuples(replay(job, generate_batches())) == [
        (2000, START, START + timedelta(hours=8))
    ]


def test_metrics_for_unaffected_hours_are_preserved(spark, tmp_path):
    first = make_report(hour=0)
    second = make_report(hour=1)
    batches = [make_feed(spark, [first, second]), make_feed(spark, [second])]
    metrics_df = replay(QualityMonitor(spark, str(tmp_path)), batches)
    assert collect_sorted_tuples(metrics_df, "rows_received", "reports") == [
        (1, 1),
        (2, 1),
    ]


def test_invalid_and_late_reports_are_quarantined_once(
    spark, tmp_path, region_countries
):
    reports = [
        make_report(),
        make_report(report_id=1, pressure=1.0),
        make_report(report_id=2, delay_minutes=181),
    ]
    batches = [make_feed(spark, reports)] * 2
    curation_job = CurateFeed(spark, f"{tmp_path}/curating", region_countries)
    wind_job = RegionalWind(spark, f"{tmp_path}/wind")
    for job in (curation_job, wind_job):
        replay(job, batches)
    assert collect_sorted_tuples(curation_job.quarantine.read(), "report_id") == [(1,)]
    assert collect_sorted_tuples(wind_job.late.read(), "report_id") == [(2,)]


def test_each_file_is_ingested_or_rejected_exactly_once(
    spark, tmp_path, region_countries, monkeypatch
):
    inbox = tmp_path / "inbox"
    job = FileIngest(spark, f"{tmp_path}/out", str(inbox), region_countries)
    write_file(inbox / "1" / "good.csv", HEADER, make_csv_record(), make_csv_record())
    write_file(
        inbox / "1" / "bad.csv",
        HEADER,
        make_csv_record(),
        make_csv_record(wind_speed="x"),
    )
    write_file(inbox / "1" / "blank.csv", "")
    job.start(job.watch()).awaitTermination()

    # The undecodable bytes are synthetic test data.
    write_file(inbox / "2" / "undecodable.csv", b"\xff\xfe\xfd")
    write_file(inbox / "2" / "mark.csv", b"\xef\xbb\xbf")
    write_file(inbox / "2" / "good.csv", HEADER, make_csv_record())
    run_with_crash_and_restart(job, job.watch(), monkeypatch)

    assert collect_sorted_tuples(job.result(), "batch_id", "stored_rows") == [
        (1, 1),
        (2, 1),
    ]
    assert collect_sorted_tuples(job.rejected.read()) == [
        (1, "bad.csv", "validation_failed"),
        (1, "blank.csv", "empty"),
        (2, "mark.csv", "empty"),
        (2, "undecodable.csv", "bad_encoding"),
    ]


def test_multipart_file_is_validated_as_a_whole_when_name_marker_arrives(
    spark, tmp_path, region_countries
):
    inbox = tmp_path / "inbox"
    job = FileIngest(spark, f"{tmp_path}/out", str(inbox), region_countries)
    final_records = {
        "good": make_csv_record(hour=1),
        "bad": make_csv_record(wind_speed="x"),
    }
    for name in final_records:
        write_file(inbox / "1" / f"{name}.pieces" / "line1", HEADER, make_csv_record())
    job.start(job.watch()).awaitTermination()
    assert job.result().isEmpty() and job.rejected.read().isEmpty()

    for name, final_record in final_records.items():
        write_file(inbox / "1" / f"{name}.pieces" / "line3", "", final_record)
        write_file(inbox / "1" / f"{name}.pieces" / "name", f"{name}.csv")
    write_file(inbox / "1" / "_hidden.csv", HEADER, make_csv_record())
    job.start(job.watch()).awaitTermination()
    assert collect_sorted_tuples(job.result(), "file_name", "stored_rows") == [
        ("good.csv", 2)
    ]
    expected_rejections = [
        (1, "_hidden.csv", "hidden_name"),
        (1, "bad.csv", "validation_failed"),
    ]
    assert collect_sorted_tuples(job.rejected.read()) == expected_rejections


def test_repeated_triggers_clean_up_scratch_data_and_bound_folder_count(
    spark, tmp_path, region_countries
):
    inbox = tmp_path / "inbox"
    scratch_dir = Path(urlparse(new_folder(spark, "probe")).path).parent
    for batch_id in range(20):
        write_file(
            inbox / str(batch_id) / "a.csv", HEADER, make_csv_record(hour=batch_id)
        )
    job = FileIngest(spark, f"{tmp_path}/out", str(inbox), region_countries)
    initial_entries = set(scratch_dir.iterdir())
    query = job.start(job.watch(max_files=1))
    query.awaitTermination()

    assert query.lastProgress.batchId == 19
    assert job.curated.read().count() == 20
    assert set(scratch_dir.iterdir()) == initial_entries
    assert (
        len({Path(uri).parent for uri in job.curated.read().inputFiles()})
        <= MAX_FOLDERS
    )
    assert (
        len(list(tmp_path.glob("out/*/data/*"))) <= MAX_FOLDERS + RETAINED_VERSIONS + 1
    )


def test_gale_report_after_clock_reset_does_not_rewrite_other_months(spark, tmp_path):
    job = GaleEpisodes(spark, str(tmp_path))
    job.apply(
        job.prepare(
            make_feed(spark, [make_report(hour=h, wind_speed=40.0) for h in (0, 500)])
        ),
        0,
    )
    existing_files = set(job.result().inputFiles())
    clock_reset_report = make_report(
        observation_date="2000-01-01T00:00:00", wind_speed=40.0
    )
    job.apply(job.prepare(make_feed(spark, [clock_reset_report])), 1)
    assert existing_files < set(job.result().inputFiles())
    assert job.result().count() == 3


def test_silent_stations_handles_out_of_order_reports_without_rewriting_closed_gaps(
    spark, tmp_path
):
    job = SilentStations(spark, str(tmp_path))
    report_hours = random.Random(0).sample(range(1200), 150)
    for batch_id in range(3):
        job.apply(
            job.prepare(
                make_feed(
                    spark, [make_report(2000, h, 0) for h in report_hours[batch_id::3]]
                )
            ),
            batch_id,
        )
    closed_gap_files = set(job.result().inputFiles())
    job.apply(job.prepare(make_feed(spark, [make_report(2000, 1210, 0)])), 3)

    timestamps = [
        START + timedelta(hours=hour) for hour in sorted([*report_hours, 1210])
    ]
    expected_gaps = [
        (2000, start, end)
        for start, end in pairwise(timestamps)
        if end - start > timedelta(hours=6)
    ]
    assert collect_sorted_tuples(job.result()) == expected_gaps
    assert closed_gap_files < set(job.result().inputFiles())


def test_skewed_station_hour_is_spread_across_arrival_buckets(spark):
    skewed_df = make_feed(
        spark, [make_report(delay_minutes=i / 100) for i in range(1000)]
    )
    assert (
        max(
            row["count"]
            for row in skewed_df.groupBy(arrival_bucket()).count().collect()
        )
        <= 2
    )
