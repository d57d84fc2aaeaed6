from support import (
    START,
    read_csv_text,
    make_feed,
    make_df,
    make_report,
    collect_sorted_tuples,
)

from skyledger.operators import addresses
from skyledger.operators.curation import valid_reports
from skyledger.plans.geocoding import station_addresses
from skyledger.sources.tables import TABLE_SCHEMAS


def test_coordinates_round_trip_through_csv(spark, tmp_path):
    reports = [make_report(latitude=lat) for lat in (0.1 + 0.2, 0.0001, 0.0001, 95.0)]
    valid_df = valid_reports(make_feed(spark, reports))
    points_df = station_addresses.export_coordinates(valid_df, f"{tmp_path}/points")
    assert collect_sorted_tuples(points_df) == [
        (2000, 0.0001, 10.0),
        (2000, 0.1 + 0.2, 10.0),
    ]
    assert (
        read_csv_text(tmp_path / "points")[0] == "ForecastSiteCode,Latitude,Longitude"
    )


def test_address_export_uses_latest_valid_reply(spark, tmp_path):
    # The geocoder replies are synthetic test data.
    bodies = [
        (2000, '{"address": {"town": "Outdated"}}'),
        (
            2000,
            '{"address": {"town": "\\u00c5s", "village": " \\"Old\\"", "postcode": "007"}}',
        ),
        (2000, "<html>try later</html>"),
        (
            2001,
            '{"address": {"county": "Kelder, North", "state": "Norvane", "country": "Isles"}}',
        ),
        (2002, '{"error": "no address"}'),
    ]
    reply_rows = [
        (i, code, 1.0, 2.0, START, 200, body) for i, (code, body) in enumerate(bodies)
    ]
    replies_df = make_df(spark, TABLE_SCHEMAS["geocode_replies"], reply_rows)
    geocoded_df = station_addresses.geocode_from_replies(
        station_addresses.get_station_points(replies_df), replies_df
    )
    station_addresses.export_addresses(geocoded_df, f"{tmp_path}/addresses")
    assert read_csv_text(tmp_path / "addresses") == [
        "ForecastSiteCode,Locality,Region,Country,Postcode",
        '2000,"Ås ""Old""",,,007',
        '2001,,"Kelder, North",Norvane,',
    ]


def test_handles_missing_address_columns(spark):
    parts_df = spark.sql(
        "SELECT 2000 AS forecast_site_code, 'Holm' AS city, 'Tarn' AS village"
    )
    assert collect_sorted_tuples(addresses.to_addresses(parts_df)) == [
        (2000, "HolmTarn", "", None, None)
    ]
    assert collect_sorted_tuples(
        parts_df.select(addresses.locality(parts_df, ", "))
    ) == [("Holm, Tarn",)]
