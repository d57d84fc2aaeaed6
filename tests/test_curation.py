from datetime import datetime

from support import START, make_feed, make_report, collect_sorted_tuples

from skyledger.operators import curation, readings
from skyledger.preset import CURATED_COLUMNS


def curated(spark, region_countries, *reports):
    return curation.curate(
        curation.valid_reports(make_feed(spark, reports)), region_countries
    )


def test_report_is_corrected_and_labelled(spark, region_countries):
    raw_report = make_report(
        3204,
        observation_date="2024-03-31T00:50:07",
        observation_time=1,
        site_name=" ORM'S 2ND (N. MAST) (3204)",
        significant_weather_code=-99.0,
    )
    (row,) = curated(spark, region_countries, raw_report).collect()
    assert tuple(row.asDict()) == CURATED_COLUMNS
    assert (row.site_name, row.region) == ("Orm'S 2Nd (N. Mast)", "Isle of Man")
    assert row.country == "Isle of Man"
    assert row.observation_date_time == datetime(2024, 3, 31, 1, 50, 7)
    assert row[-3:] == ("Very good", "E", "Not available")


def test_removes_duplicates_and_keeps_conflicting_rows(spark, region_countries):
    duplicates = [
        make_report(),
        make_report(country=None),
        make_report(site_name="test site (2000)"),
    ]
    curated_df = curated(
        spark, region_countries, *duplicates, make_report(screen_temperature=9.0)
    )
    assert collect_sorted_tuples(curated_df, "screen_temperature") == [(8.0,), (9.0,)]


def test_country_lookup_requires_exact_region_match(spark):
    regions = ["London & South East", "London & South East England", "wales", None]
    lookup_df = curation.default_region_countries(spark)
    curated_df = curated(
        spark, lookup_df, *(make_report(region=region) for region in regions)
    )
    countries = dict(collect_sorted_tuples(curated_df, "region", "country"))
    assert countries == dict.fromkeys(regions) | {regions[0]: "England"}


def test_hottest_day_tie_handling(spark, region_countries):
    curated_df = curated(
        spark,
        region_countries,
        make_report(2000, 0, screen_temperature=20.004, region=None),
        make_report(2001, 0, screen_temperature=19.995),
        make_report(2002, 24, screen_temperature=20.0, region="Aldermere"),
        make_report(2003, 48, screen_temperature=19.994),
        make_report(2004, 72, screen_temperature=None),
    )
    averages_df = curation.daily_averages(curated_df)
    hottest_df = curation.hottest_days(averages_df)
    assert collect_sorted_tuples(hottest_df, "region") == [
        (None,),
        ("Aldermere",),
        ("Westrow",),
    ]
    assert collect_sorted_tuples(curation.first_hottest_day(averages_df)) == [
        (START, "Westrow", "Test Site", 20.0)
    ]


def test_hottest_days_are_empty_when_all_temperatures_are_null(spark, region_countries):
    curated_df = curated(spark, region_countries, make_report(screen_temperature=None))
    averages_df = curation.daily_averages(curated_df)
    assert curation.hottest_days(averages_df).isEmpty()
    assert curation.first_hottest_day(averages_df).isEmpty()


def test_correction_replaces_entire_station_hour_record(spark):
    reports = [
        make_report(
            delay_minutes=9, report_id=2, screen_temperature=99.0, wind_speed=3.0
        ),
        make_report(delay_minutes=9, report_id=1),
        make_report(delay_minutes=5, report_id=3),
        make_report(delay_minutes=60, observation_time=24),
    ]
    hourly_df = readings.station_hours(
        make_feed(spark, reports), "screen_temperature", "wind_speed"
    )
    assert collect_sorted_tuples(
        hourly_df, "hour_start", "screen_temperature", "wind_speed"
    ) == [(START, None, 3)]
