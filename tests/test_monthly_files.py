"""Test reading, validating and loading CSV batches. The corrupt files are synthetic test data."""

from urllib.parse import unquote, urlparse

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from support import (
    HEADER,
    START,
    assert_same_rows,
    duckdb_on,
    make_df,
    make_csv_record,
    collect_sorted_tuples,
    write_file,
)
from skyledger.operators import csv_records
from skyledger.plans.ingest import monthly_load
from skyledger.plans.ingest.drifted_files import align_drifted_files
from skyledger.plans.ingest.reissues import ReissuedStore
from skyledger.plans.ingest.resumable_load import BatchLoader
from skyledger.sources.archive import unpack_archive
from skyledger.sources.csv_files import read_files, read_inbox
from skyledger.sources.stored_table import read_table
from skyledger.sources.tables import TABLE_SCHEMAS, read_csv_lines


def reassemble_files(inbox):
    """Concatenate each file's chunks and return the bytes keyed by (batch ID, file name)."""
    files = {}
    for name_path in inbox.glob("*/*.pieces/name"):
        chunks = sorted(
            name_path.parent.glob("line*"), key=lambda chunk: int(chunk.name[4:])
        )
        key = int(name_path.parents[1].name), unquote(name_path.read_text().strip())
        files[key] = b"".join(chunk.read_bytes() for chunk in chunks)
    return files


def test_audit_assigns_expected_file_statuses(spark, tmp_path):
    files = {
        "blank.csv": ("empty", [""]),
        "header-only.csv": ("empty", [HEADER, ""]),
        "undecodable.csv": ("bad_encoding", [HEADER, b"\xff\xfe\x00"]),
        "no-header.csv": ("unexpected_columns", [make_csv_record(), make_csv_record()]),
        "lower-case.csv": ("unexpected_columns", [HEADER.lower(), make_csv_record()]),
        "fewer-names.csv": (
            "missing_columns",
            [HEADER.replace("Pressure,", ""), make_csv_record()],
        ),
        "more-names.csv": ("extra_columns", [HEADER + ",Humidity", make_csv_record()]),
        "long-record.csv": (
            "long_rows",
            [HEADER, make_csv_record(), make_csv_record() + ","],
        ),
        "short-record.csv": ("ok", [HEADER, "2000,1"]),
        "quoted-comma.csv": (
            "ok",
            [HEADER, make_csv_record(region='"Kelder, Strathorn"')],
        ),
    }
    for name, (_, lines) in files.items():
        write_file(tmp_path / "1" / name, *lines)
    audit_df = csv_records.audit_files(read_inbox(spark, str(tmp_path)))
    expected = {name: status for name, (status, _) in files.items()}
    assert dict(collect_sorted_tuples(audit_df, "file_name", "status")) == expected


def test_missing_path_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_files(spark, [str(tmp_path / "absent.csv")])


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    path = write_file(
        tmp_path / "big.csv",
        "",
        HEADER,
        *(make_csv_record(1000 + n) for n in range(3, 200)),
    )
    lines_df = read_files(spark, [path])
    records_df = csv_records.extract_records(
        lines_df, csv_records.check_files(lines_df)
    )
    expected = [(n, str(1000 + n)) for n in range(3, 200)]
    assert (
        collect_sorted_tuples(records_df, "line_no", "forecast_site_code") == expected
    )


def test_archived_files_are_restored_byte_for_byte(
    spark, awkward_dir, tmp_path, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    archive = duckdb_on(awkward_dir).sql(
        "SELECT batch_id, file_name, list(raw_line ORDER BY line_no) FROM csv_lines GROUP BY ALL"
    )
    expected = {
        (batch_id, name): b"\n".join(lines)
        for batch_id, name, lines in archive.fetchall()
    }
    inbox = tmp_path / "in box"
    unpack_archive(read_csv_lines(spark, awkward_dir), str(inbox))
    assert reassemble_files(inbox) == expected


def test_chunked_and_unchunked_files_read_identically(spark, awkward_dir, tmp_path):
    archive_df = read_csv_lines(spark, awkward_dir).filter("batch_id > 100")
    unpack_archive(archive_df, f"{tmp_path}/whole")
    unpack_archive(archive_df, f"{tmp_path}/cut", lines_per_piece=1)

    assert len(list(tmp_path.glob("cut/103/*/line*"))) == 8
    assert reassemble_files(tmp_path / "cut") == reassemble_files(tmp_path / "whole")

    chunked_df, unchunked_df = (
        read_inbox(spark, f"{tmp_path}/{name}") for name in ("cut", "whole")
    )
    assert_same_rows(chunked_df.filter("width > 0"), unchunked_df.filter("width > 0"))
    assert_same_rows(
        csv_records.audit_files(chunked_df), csv_records.audit_files(unchunked_df)
    )


def test_chunks_without_name_file_are_skipped(spark, tmp_path):
    inbox = tmp_path / "in box ж"
    write_file(inbox / "1" / "a.csv", HEADER, make_csv_record(2000))
    write_file(inbox / "1" / "b.pieces" / "line1", HEADER, make_csv_record(2001))
    lines_df = read_inbox(spark, str(inbox))
    files_df = csv_records.check_files(lines_df)
    assert collect_sorted_tuples(files_df, "file_name", "batch_status") == [
        ("a.csv", "accepted")
    ]
    assert collect_sorted_tuples(
        monthly_load.get_accepted_records(lines_df, files_df), "forecast_site_code"
    ) == [(2000,)]


def test_accepted_records_skip_line_numbering_and_shuffle_when_position_is_unused(
    spark, tmp_path, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    write_file(
        tmp_path / "1" / "a.csv",
        "",
        HEADER,
        make_csv_record(2000),
        " ",
        make_csv_record(2001),
    )
    write_file(
        tmp_path / "2" / "two headers.csv", HEADER, make_csv_record(2002), HEADER
    )
    lines_df = read_inbox(spark, str(tmp_path))
    records_df = monthly_load.get_accepted_records(
        lines_df, csv_records.check_files(lines_df)
    )
    assert collect_sorted_tuples(records_df, *csv_records.LINE_KEY) == [
        (1, "a.csv", 3),
        (1, "a.csv", 5),
    ]

    pruned_df = records_df.drop("file_name", "line_no")
    pruned_df.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan and "split_start" not in plan
    assert collect_sorted_tuples(pruned_df, "batch_id", "forecast_site_code") == [
        (1, 2000),
        (1, 2001),
    ]


def test_unpack_archive_preserves_arbitrary_file_names(spark, tmp_path):
    names = ["ж" * 300 + ".csv", "", "name", "_a/..b%41+.pieces"]
    lines = [
        (1, name, n, line.encode())
        for name in names
        for n, line in [(1, HEADER), (2, "x")]
    ]
    unpack_archive(make_df(spark, TABLE_SCHEMAS["csv_lines"], lines), str(tmp_path))
    audit_df = csv_records.audit_files(read_inbox(spark, str(tmp_path)))
    assert collect_sorted_tuples(audit_df, "file_name", "data_rows") == [
        (name, 1) for name in sorted(names)
    ]


def test_batch_is_written_sorted_in_small_row_groups(spark, tmp_path, region_countries):
    def write_monthly_file(name, hours):
        regions = {
            code: (None, "Westrow", "Drummack")[code % 3] for code in range(2000, 2030)
        }
        lines = (
            make_csv_record(c, hour, region=regions[c])
            for c in regions
            for hour in reversed(hours)
        )
        return write_file(tmp_path / name, HEADER, *lines)

    paths = [
        write_monthly_file("a.csv", range(400, 800)),
        write_monthly_file("b.csv", range(401)),
    ]
    summary_df = monthly_load.load_monthly_files(
        spark, paths, f"{tmp_path}/out", region_countries
    )
    assert collect_sorted_tuples(summary_df) == [
        (1, "stored", 24_000, START, "Drummack", "Test Site", 8.0)
    ]

    uris = sorted(read_table(spark, f"{tmp_path}/out/curated").inputFiles())
    part_files = [pq.ParquetFile(urlparse(uri).path) for uri in uris]
    row_group_sizes = [
        p.metadata.row_group(i).num_rows
        for p in part_files
        for i in range(p.num_row_groups)
    ]
    assert max(row_group_sizes) == 10_000
    sort_keys = [
        (row["observation_date_time"], row["region"] is None, row["region"])
        for part_file in part_files
        for row in part_file.read().to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)


def test_rerun_overwrites_only_its_own_batch(spark, tmp_path, region_countries):
    output_dir = f"{tmp_path}/out"
    for batch_id, code in ((1, 2001), (2, 2002), (1, 2003)):
        path = write_file(tmp_path / f"{code}.csv", HEADER, make_csv_record(code))
        monthly_load.load_monthly_files(
            spark, [path], output_dir, region_countries, batch_id
        )
    stored_df = spark.read.parquet(f"{output_dir}/curated")
    assert collect_sorted_tuples(stored_df, "batch_id", "forecast_site_code") == [
        (1, 2003),
        (2, 2002),
    ]
    glob_query = (
        f"SELECT batch_id, forecast_site_code FROM '{output_dir}/curated/**/*.parquet'"
    )
    assert sorted(duckdb.sql(glob_query).fetchall()) == [(1, 2003), (2, 2002)]


def test_inbox_files_with_schema_drift_are_aligned(spark, tmp_path):
    header = "observationtime,Humidity, FORECASTSITECODE,ObservationDate"
    write_file(
        tmp_path / "1" / "a.csv", header, "5,80, 2000 ,NA", "6", "7,80,2000,x,surplus"
    )
    aligned = align_drifted_files(
        read_inbox(spark, str(tmp_path), parse=csv_records.split_lines)
    )
    actual = collect_sorted_tuples(
        aligned.records, "observation_time", "forecast_site_code", "observation_date"
    )
    assert actual == [("5", "2000", None), ("6", None, None)]
    assert collect_sorted_tuples(aligned.over_long, "file_name", "line_no") == [
        ("a.csv", 4)
    ]


def test_load_interrupted_before_ledger_write_resumes_without_duplicates(
    spark, tmp_path, region_countries
):
    inbox = tmp_path / "inbox"
    write_file(
        inbox / "9" / "a.csv", HEADER, make_csv_record(hour=0), make_csv_record(hour=1)
    )
    write_file(
        inbox / "10" / "a.csv", HEADER, make_csv_record(hour=1), make_csv_record(hour=2)
    )
    write_file(
        inbox / "11" / "a.csv",
        HEADER,
        make_csv_record(hour=3),
        make_csv_record(wind_speed=-1),
    )

    BatchLoader(str(inbox), f"{tmp_path}/out", region_countries).store([9])
    loader = BatchLoader(str(inbox), f"{tmp_path}/out", region_countries)
    assert loader.run() == [9, 10, 11]
    assert loader.run() == []
    expected = [(9, "loaded", 2), (10, "loaded", 1), (11, "rejected", 0)]
    assert (
        collect_sorted_tuples(loader.summary(), "batch_id", "outcome", "added_rows")
        == expected
    )


def test_reissues_overwrite_matching_station_months_regardless_of_order(
    spark, tmp_path, region_countries
):
    inbox = tmp_path / "inbox"
    write_file(
        inbox / "1" / "a.csv",
        HEADER,
        make_csv_record(2000, 0),
        make_csv_record(2000, 1),
        make_csv_record(2001, 0),
    )
    write_file(inbox / "2" / "a.csv", HEADER, make_csv_record(2000, 5))
    store = ReissuedStore(f"{tmp_path}/out", region_countries)
    lines_df = read_inbox(spark, str(inbox))
    for batch_id in (2, 1, 2):
        store.apply(lines_df.filter(f"batch_id = {batch_id}"))
    summary_df = store.summary().drop("obs_month", "mean_temperature")
    assert collect_sorted_tuples(summary_df) == [(2000, 2, 1, 1), (2001, 1, 0, 1)]
