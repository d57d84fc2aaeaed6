from support import (
    HEADER,
    read_csv_text,
    make_df,
    make_csv_record,
    collect_sorted_tuples,
    write_file,
)

from skyledger.catalog import all_queries
from skyledger.cli import main


def test_load_query_and_geocode_end_to_end(spark, tmp_path, capsys):
    march_csv = write_file(
        tmp_path / "march.csv", HEADER, make_csv_record(region="Wales")
    )
    april_csv = write_file(
        tmp_path / "april.csv",
        HEADER,
        make_csv_record(hour=200, screen_temperature=14.25),
    )
    assert main(["load", march_csv, april_csv, "--output", f"{tmp_path}/out"]) == 0
    assert "2024-04-02 00:00:00|Westrow|Test Site|14.25" in capsys.readouterr().out

    table_path = f"{tmp_path}/out/curated"
    statement = "SELECT concat(SiteName, '/', Country) FROM weather"
    assert main(["sql", table_path, statement, "--header-names"]) == 0
    assert "Test Site/Wales" in capsys.readouterr().out

    places_path = f"{tmp_path}/places"
    points_path = f"{tmp_path}/points"
    schema = "place_id bigint, lat double, lon double, town string"
    make_df(spark, schema, [(1, 10.01, 10.0, "Holm")]).write.parquet(places_path)
    other_csv = write_file(tmp_path / "other.csv", HEADER, make_csv_record(2001))
    for files in ([other_csv], [march_csv, april_csv]):
        assert main(["coordinates", *files, "--output", points_path]) == 0
        assert (
            main(
                [
                    "geocode",
                    points_path,
                    "--places",
                    places_path,
                    f"--output={tmp_path}/addresses",
                ]
            )
            == 0
        )
    assert read_csv_text(tmp_path / "addresses")[1:] == ["2000,Holm,,,"]


def test_invalid_header_is_reported_by_audit_and_fails_load(spark, tmp_path, capsys):
    path = write_file(tmp_path / "march.csv", HEADER.lower(), make_csv_record())
    assert main(["audit", path]) == 0
    assert "unexpected_columns" in capsys.readouterr().out
    assert main(["load", path, "--output", f"{tmp_path}/out"]) == 1
    assert "error_log" in capsys.readouterr().err


def test_coordinates_export_logs_every_invalid_file_and_field(spark, tmp_path, capsys):
    write_file(tmp_path / "in" / "a.csv", HEADER.lower(), make_csv_record())
    write_file(tmp_path / "in" / "b.csv")
    write_file(
        tmp_path / "in" / "c.csv",
        HEADER,
        make_csv_record(),
        make_csv_record(wind_speed="x", latitude=None),
    )
    assert (
        main(["coordinates", f"{tmp_path}/in", "--output", f"{tmp_path}/points"]) == 1
    )
    assert "points_error_log" in capsys.readouterr().err
    assert not (tmp_path / "points").exists()
    error_log = spark.read.parquet(f"{tmp_path}/points_error_log")
    errors = error_log.selectExpr(
        "right(file_name, 5)", "* EXCEPT (file_name, logged_at, batch_id)"
    )
    assert collect_sorted_tuples(errors) == [
        ("a.csv", None, None, "unexpected_columns", None),
        ("b.csv", None, None, "empty", None),
        ("c.csv", 3, "Latitude", "required", None),
        ("c.csv", 3, "WindSpeed", "type,range", "x"),
    ]


def test_named_queries_are_listed_and_run(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    assert (
        main(["run", "column_profile", small_dir, "--output", f"{tmp_path}/profile"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 15
