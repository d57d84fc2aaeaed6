"""Tests for spatial and geocoding queries against hand-calculated results.

A tenth of a degree of latitude is 11,119.49 m. Geocoder responses are synthetic.
"""

import json

from support import (
    HEADER,
    timestamp_at,
    read_csv_text,
    date_at,
    make_df,
    make_csv_record,
    make_report,
    make_temperature_series,
    collect_sorted_tuples,
    write_file,
)

from skyledger.plans.geocoding import queries as geocoding
from skyledger.plans.geocoding.batch_addresses import geocode_batches
from skyledger.plans.spatial import queries as spatial
from skyledger.sources.csv_files import read_inbox
from skyledger.sources.tables import TABLE_SCHEMAS


def make_place_row(place_id, latitude, county=None, state=None):
    return (place_id, latitude, 10.0, None, None, None, county, None, state, None)


def make_geocode_response_row(reply_id, site_code=2000, status=200, **address):
    body = json.dumps({"address": address}) if status == 200 else "<html>"
    return (reply_id, site_code, 10.0, 10.0, timestamp_at(0), status, body)


def test_place_matches_nearest_station_with_temperature_data(answer):
    reports = make_temperature_series({0: 1, 24: 9, 48: 9}) + make_temperature_series(
        [None], 2001, latitude=10.1
    )
    places = [make_place_row(1, 10.1), make_place_row(2, 10.5), make_place_row(3, None)]
    assert answer(spatial.place_hottest_day, reports, places=places) == [
        (1, 2000, 11119, date_at(1), 9.0),
        (2, None, None, None, None),
        (3, None, None, None, None),
    ]


def test_relocated_station_changes_county(answer):
    reports = make_temperature_series([2, 4]) + make_temperature_series(
        {2: 9}, latitude=10.2
    )
    places = [
        make_place_row(2, 10.05, "Later", "Westland"),
        make_place_row(1, 10.05, "Holm", "Westland"),
    ]
    assert answer(spatial.county_daily_temperature, reports, places=places) == [
        (None, None, date_at(0), 1, 1, 9.0, 9.0),
        ("Westland", "Holm", date_at(0), 1, 2, 3.0, 4.0),
    ]


def test_grid_nodes_weight_stations_by_inverse_squared_distance(answer):
    reports = make_temperature_series([10], latitude=0.0) + make_temperature_series(
        [20], 2001, latitude=0.375
    )
    nodes = answer(spatial.gridded_daily_temperature, reports)
    assert [
        (lat, count, round(mean, 2)) for lat, lon, _, count, mean in nodes if lon == 10
    ] == [
        (-0.25, 1, 10.0),
        (0.0, 2, 10.01),
        (0.25, 2, 18.0),
        (0.5, 1, 20.0),
        (0.75, 1, 20.0),
    ]


def test_neighbour_check_accepts_six_degree_deviation_from_median(answer):
    temperatures_by_site = {
        2000: [8.5, 8.6, 30],
        2001: [1, 1, 1],
        2002: [2, 2, 2],
        2003: [3, 3],
        2004: [4, 4],
    }
    reports = [
        row
        for code, values in temperatures_by_site.items()
        for row in make_temperature_series(values, code)
    ]
    assert answer(spatial.neighbour_temperature_check, reports) == [
        (2000, timestamp_at(1), 8.6, 4, 2.5, 6.1)
    ]


def test_correlation_requires_24_overlapping_hours(answer):
    reports = make_temperature_series([0, 4] * 12) + make_temperature_series(
        [1, -3] * 12, 2001
    )
    reports += make_temperature_series(
        [0, 4] * 11 + [0], 2002
    ) + make_temperature_series({30: 1}, 2003)
    assert answer(spatial.neighbour_correlation, reports)[:3] == [
        (2000, 2001, 24, 3.0, 5.0, -1.0),
        (2000, 2002, 23, 0.0, 0.0, None),
        (2000, 2003, 0, None, None, None),
    ]


def test_country_check_ignores_case_and_uses_latest_valid_response(answer):
    reports = [make_report(country="WESTLAND"), make_report(2001)]
    responses = [
        make_geocode_response_row(1, state="Old"),
        make_geocode_response_row(2, state="Westland", county="Holm"),
    ]
    responses += [make_geocode_response_row(3, status=500)]
    assert answer(
        geocoding.verify_station_countries, reports, geocode_replies=responses
    ) == [
        (
            2000,
            "Westrow",
            "WESTLAND",
            "Westland",
            "Holm",
            "Westland",
            True,
            True,
            False,
        ),
        (2001, "Westrow", "WESTROW", "Westland", None, None, None, None, None),
    ]


def test_geocode_backlog_excludes_points_with_any_valid_response(answer):
    reports = [
        make_report(),
        make_report(2001),
        make_report(2001, 1),
        make_report(2002),
    ] * 2
    responses = [
        make_geocode_response_row(1),
        make_geocode_response_row(2, status=500),
        make_geocode_response_row(3, 2001, 500),
        make_geocode_response_row(4, 2001, 429),
    ]
    assert answer(geocoding.geocode_backlog, reports, geocode_replies=responses) == [
        (2001, 10.0, 10.0, 2, timestamp_at(0), 429, 2),
        (2002, 10.0, 10.0, 0, None, None, 1),
    ]


def test_field_profile_counts_null_and_empty_values_as_missing(answer):
    responses = [
        make_geocode_response_row(1, town="A", Town=""),
        make_geocode_response_row(2, town="A"),
        make_geocode_response_row(3, town=None),
        make_geocode_response_row(4),
    ]
    responses += [make_geocode_response_row(5, status=500)]
    profile = answer(geocoding.reply_field_profile, geocode_replies=responses)
    assert profile == [("Town", 1, 0, 0, 0.0), ("town", 3, 2, 1, 0.5)]


def test_geocode_batches_rerun_overwrites_exports_and_log(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    responses_df = make_df(
        spark,
        TABLE_SCHEMAS["geocode_replies"],
        [make_geocode_response_row(1, town="Ø", postcode="007")],
    )
    for valid_batch_id, invalid_batch_id in ((2, 1), (1, 2)):
        write_file(
            inbox / str(valid_batch_id) / "a.csv",
            HEADER,
            make_csv_record(),
            make_csv_record(hour=1),
            make_csv_record(2001),
        )
        write_file(
            inbox / str(invalid_batch_id) / "a.csv",
            HEADER,
            *[make_csv_record(wind_speed="x")] * 2
        )
        result_df = geocode_batches(
            read_inbox(spark, str(inbox)), responses_df, str(output_dir)
        )
    assert collect_sorted_tuples(result_df) == [
        (1, "addressed", 0, 2000, 10.0, 10.0, "Ø", "", None, "007"),
        (1, "unanswered", 0, 2001, 10.0, 10.0, None, None, None, None),
        (2, "rejected", 2, *[None] * 7),
    ]
    header = "ForecastSiteCode,Locality,Region,Country,Postcode"
    assert read_csv_text(output_dir / "addresses/batch_id=1") == [
        header,
        "2000,Ø,,,007",
    ]
    assert read_csv_text(output_dir / "coordinates/batch_id=2") == [
        "ForecastSiteCode,Latitude,Longitude"
    ]
