from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, current_timezone, spark_partition_id
from support import (
    HEADER,
    make_feed,
    make_csv_record,
    make_report,
    collect_sorted_tuples,
    write_file,
)
from skyledger.operators.readings import readings_with_duplicates
from skyledger.plans.store import maintenance, publication, queries
from skyledger.preset import MEASURES
from skyledger.sources.csv_files import read_files
from skyledger.sources.exports import write_parquet
from skyledger.sources.storage import Storage
from skyledger.sources.stored_table import StoredTable
from skyledger.workspace import materialize, new_folder


@pytest.fixture
def numbers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id DIV 10")
    table.append(spark.range(0, 30, 5))
    return table


def ids(df):
    return [row_id for (row_id,) in collect_sorted_tuples(df)]


def read_column_in_file_order(df, column):
    parts = (
        pq.ParquetFile(urlparse(uri).path).read() for uri in sorted(df.inputFiles())
    )
    return [value for part in parts for value in part[column].to_pylist()]


def test_overwrite_rewrites_only_affected_partitions(spark, numbers):
    unaffected_files = numbers.read(["0"]).inputFiles()
    snapshot_df = numbers.read()
    numbers.overwrite_partitions(spark.range(11, 13), partitions=["2"])
    assert ids(numbers.read()) == [0, 5, 11, 12]
    assert numbers.read(["0"]).inputFiles() == unaffected_files
    assert ids(snapshot_df) == [0, 5, 10, 15, 20, 25]
    assert sorted(Path(folder).name for folder in numbers.unused_folders()) == [
        "part=1",
        "part=2",
    ]


def test_read_by_file_uses_one_task_per_file_and_preserves_session_config(
    spark, numbers, setting
):
    setting("spark.sql.files.openCostInBytes", "0")
    setting("spark.sql.session.timeZone", "Asia/Tokyo")
    numbers.append(spark.range(30, 300))
    df = numbers.read_by_file(numbers.partitions())
    assert (
        df.select(spark_partition_id()).distinct().count() == len(df.inputFiles()) == 30
    )
    assert df.select(current_timezone()).first()[0] == "Asia/Tokyo"
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "0"


def test_failed_write_leaves_table_unchanged(spark, numbers):
    failing_df = spark.range(30).filter(assert_true(col("id") < 29, "stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        numbers.overwrite(failing_df)
    assert StoredTable(spark, numbers.path).read().count() == 6


def test_append_is_idempotent_per_batch_id(spark, numbers):
    for batch_id in (0, 0, 1, 0):
        numbers.append(spark.range(40, 41), batch_id)
    assert ids(numbers.read(["4"])) == [40, 40]


def test_staged_rows_are_invisible_until_appended_and_not_rewritten(spark, numbers):
    existing_files = set(numbers.read().inputFiles())
    staged_df = numbers.missing(spark.range(24, 200, 1, 1), ["id"], gathered=True)
    assert ids(staged_df) == [24, *range(26, 200)]
    assert set(numbers.read().inputFiles()) == existing_files
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    numbers.append(staged_df)
    assert set(numbers.read().inputFiles()) == existing_files.union(
        staged_df.inputFiles()
    )
    assert numbers.unused_folders() == []


def test_table_rejects_writes_with_mismatched_partitioning(spark, numbers):
    with pytest.raises(ValueError, match="partitioned by"):
        StoredTable(spark, numbers.path, "id % 2").append(spark.range(1))


def test_replacing_row_rewrites_only_its_partition(spark, numbers):
    unaffected_files = numbers.read(["0", "2"]).inputFiles()
    numbers.replace(spark.range(10, 11), spark.range(21, 22), ["id"])
    assert ids(numbers.read()) == [0, 5, 15, 20, 21, 25]
    assert set(unaffected_files) < set(numbers.read().inputFiles())


def test_writer_compacts_and_expires_only_its_own_folders(spark, numbers):
    snapshot_df = numbers.read()
    table = StoredTable(
        spark, numbers.path, "id DIV 10", max_folders=2, kept_versions=1
    )
    for row_id in range(1, 5):
        table.append(spark.range(row_id, row_id + 1))
    assert ids(numbers.read(["0"])) == [0, 1, 2, 3, 4, 5]
    assert len(numbers.read(["0"]).inputFiles()) <= 2
    assert len(table.unused_folders()) <= 4
    assert ids(snapshot_df) == [0, 5, 10, 15, 20, 25]


def test_export_replaces_existing_output_only_in_overwrite_mode(spark, tmp_path):
    path = f"{tmp_path}/export"
    write_parquet(spark.range(0, 9, 1, 3), path)
    with pytest.raises(FileExistsError):
        write_parquet(spark.range(1), path)
    for df in (spark.range(20, 22, 1, 1), spark.range(30, 35, 1, 5), spark.range(0)):
        assert ids(write_parquet(df, path, mode="overwrite")) == ids(df)
        assert pq.read_table(path)["id"].to_pylist() == ids(df)
    assert [entry.name for entry in tmp_path.iterdir()] == ["export"]


def test_export_preserves_unrelated_files_and_survives_failed_overwrite(
    spark, tmp_path
):
    path = f"{tmp_path}/export"
    write_parquet(spark.range(2), path)
    with pytest.raises(FileExistsError, match="not an earlier export"):
        write_parquet(spark.range(1), str(tmp_path), mode="overwrite")
    failing_df = spark.range(3).filter(assert_true(col("id") < 2, "stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        write_parquet(failing_df, path, mode="overwrite")
    assert ids(spark.read.parquet(path)) == [0, 1]


def test_storage_refuses_to_delete_paths_it_did_not_create(spark, tmp_path):
    with pytest.raises(PermissionError):
        Storage(spark).remove_own(str(tmp_path))


def test_publish_overwrites_previous_output_and_is_readable_by_path(
    spark, tmp_path, region_countries
):
    path = f"{tmp_path}/all"
    csv_path = write_file(
        tmp_path / "a.csv", HEADER, make_csv_record(), make_csv_record(2001)
    )
    for codes in ([2000, 2002, 2003], [2000, 2004, 1]):
        feed_df = make_feed(spark, [make_report(code) for code in codes])
        publication.publish(
            read_files(spark, [csv_path]), feed_df, region_countries, path
        )
    published_table = pq.read_table(path)
    derived_columns = [
        "ObservationDateTime",
        "VisibilityDescription",
        "WindCompass",
        "WeatherType",
    ]
    assert published_table.column_names == [*HEADER.split(","), *derived_columns]
    assert sorted(published_table["ForecastSiteCode"].to_pylist()) == [2000, 2001, 2004]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_publish_deduplicates_and_sorts_nulls_last(
    spark, tmp_path, region_countries, setting, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    sorted_reports = [
        make_report(2005, region="Kelder"),
        make_report(2004, site_name="X"),
        make_report(2003),
        make_report(2003, screen_temperature=None),
        make_report(2002, region=None),
        make_report(2001, hour=1, region="Kelder"),
        make_report(2000, hour=24, region=None),
    ]
    csv_path = write_file(
        tmp_path / "a.csv",
        HEADER,
        make_csv_record(2002, region=None),
        make_csv_record(2003),
    )
    lines_df = read_files(spark, [csv_path])
    feed_df = make_feed(spark, sorted_reports[::-1] * 2)
    published_df = publication.publish(
        lines_df, feed_df, region_countries, f"{tmp_path}/all"
    )
    expected_codes = [row["forecast_site_code"] for row in sorted_reports]
    assert read_column_in_file_order(published_df, "ForecastSiteCode") == expected_codes


def test_publish_writes_empty_output_when_no_rows_are_valid(
    spark, tmp_path, region_countries
):
    lines_df = read_files(spark, [write_file(tmp_path / "a.csv", HEADER)])
    publication.publish(
        lines_df,
        make_feed(spark, [make_report(1)]),
        region_countries,
        f"{tmp_path}/all",
    )
    assert pq.read_table(f"{tmp_path}/all").shape == (0, 19)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in uri for uri in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    original = make_report()
    correction = make_report(delay_minutes=90, screen_temperature=None)
    store = maintenance.LatestReadingsStore(spark, str(tmp_path))
    for batch in ([correction], [original, make_report(hour=30)], [correction], []):
        store.upsert(readings_with_duplicates(make_feed(spark, batch), *MEASURES))
    assert collect_sorted_tuples(store.read(), "screen_temperature") == [
        (None,),
        (8.0,),
    ]


def test_late_correction_does_not_rewrite_existing_files(spark, tmp_path):
    store = maintenance.LatestReadingsStore(spark, str(tmp_path))
    store.upsert(
        readings_with_duplicates(
            make_feed(spark, [make_report(2000), make_report(2001)]), *MEASURES
        )
    )
    existing_files = set(store.table.read().inputFiles())
    correction = make_report(delay_minutes=9000, screen_temperature=1.0)
    store.upsert(readings_with_duplicates(make_feed(spark, [correction]), *MEASURES))
    assert existing_files < set(store.table.read().inputFiles())
    assert store.table.read().count() == 3
    assert collect_sorted_tuples(store.read(), "screen_temperature") == [(1.0,), (8.0,)]


def test_daily_averages_refresh_is_idempotent(spark, tmp_path):
    store = maintenance.DailyAveragesStore(spark, str(tmp_path))
    store.refresh(make_feed(spark, [make_report(region=None)]))
    updates_df = make_feed(
        spark,
        [
            make_report(region=None),
            make_report(hour=1, region=None, screen_temperature=9.0),
        ],
    )
    changes = collect_sorted_tuples(
        store.refresh(updates_df), "change_kind", "old_average", "new_average"
    )
    assert changes == [("updated", 8.0, 8.5)]
    assert store.refresh(updates_df).isEmpty()
    assert collect_sorted_tuples(store.table.read(), "daily_average_temperature") == [
        (8.5,)
    ]
