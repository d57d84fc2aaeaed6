"""Tests for data quality queries against hand-calculated results."""

from support import (
    APRIL,
    MARCH,
    timestamp_at,
    date_at,
    make_report,
    make_series,
    make_temperature_series,
)

from skyledger.plans.quality import queries


def test_profile_counts_sentinels_as_missing_and_long_names_as_invalid(answer):
    reports = make_temperature_series([-99, float("nan"), 50, -50])
    reports += make_series("site_name", ["A" * 50, "A" * 51, " "])
    profile = {
        name: tuple(stats) for name, *stats in answer(queries.column_profile, reports)
    }
    assert profile["screen_temperature"] == (2, 1, 4, 2, -50.0, 8.0)
    assert profile["site_name"] == (1, 1, 5, 2, None, None)
    assert profile["wind_gust"] == (7, 0, 0, 0, None, None)


def test_frequent_bad_values_exclude_missing_and_rare_values(answer):
    reports = [make_report(pressure=1085.0)] * 150 + make_series(
        "region", [" a#b", "a#b ", "A#B", "NA"]
    )
    expected = [("pressure", 1085.0, None, 150), ("region", None, "a#b", 2)]
    assert answer(queries.approx_frequent_bad_values, reports) == expected


def test_duplicate_reports_do_not_inflate_completeness(answer):
    reports = (
        make_temperature_series([1] * 93)
        + make_temperature_series({30: None, 168: 1}, delay_minutes=50) * 2
    )
    assert answer(queries.station_completeness, reports) == [
        (2000, MARCH, 94, 93, 744, 92, 2, 0.125),
        (2000, APRIL, 1, 1, 720, 1, 0, 0.001389),
    ]


def test_gaps_are_bounded_by_reports_and_ignore_daylight_saving(answer):
    gaps = answer(
        queries.reporting_gaps, make_temperature_series({5: 1, 6: None, 8: 1, 170: 1})
    )
    assert gaps == [
        (2000, timestamp_at(7), timestamp_at(7), 1),
        (2000, timestamp_at(9), timestamp_at(169), 161),
    ]


def test_hour_and_day_delay_thresholds_are_exclusive(answer):
    delays_minutes = [-0.001, *[0] * 15, 60, 60.01, 1440, 1441]
    actual = answer(
        queries.arrival_delays,
        [make_report(delay_minutes=delay) for delay in delays_minutes],
    )
    assert actual == [("Westrow", date_at(0), 20, 1, 2, 1, 86_400, 86_460)]


def test_conflict_detection_compares_only_measure_columns(answer):
    reports = [
        make_report(),
        make_report(site_name="OTHER (2000)"),
        make_report(hour=1, report_id=1),
    ]
    reports += [
        make_report(hour=1, report_id=3),
        make_report(hour=1, report_id=2, screen_temperature=None),
    ]
    assert answer(queries.conflicting_reports, reports) == [
        (2000, timestamp_at(1), 3, 2, 8.0, 8.0, 3)
    ]


def test_stuck_sensor_run_requires_six_consecutive_hours(answer):
    reports = make_temperature_series(
        [4] * 5 + [None] + [4] * 6 + [4.1] * 5
    ) + make_temperature_series([4])
    assert answer(queries.stuck_sensor_runs, reports) == [
        (2000, timestamp_at(6), timestamp_at(11), 6, 4.0)
    ]


def test_five_degree_spike_threshold_is_exclusive(answer):
    reports = make_temperature_series(
        {0: 3.3, 1: 8.3, 2: 3.3, 3: 8.4, 4: 3.3, 5: 9, 7: 0}
    )
    assert answer(queries.temperature_spikes, reports) == [
        (2000, timestamp_at(3), 8.4, 3.3, 3.3, "up"),
        (2000, timestamp_at(4), 3.3, 8.4, 9.0, "down"),
    ]


def test_cross_field_checks_at_boundary_values(answer):
    boundary_cases = [
        {"wind_gust": 10.0},
        {"wind_gust": 9.0},
        {"significant_weather_code": 6.0, "visibility": 999.0},
        {"significant_weather_code": 6.0, "visibility": 1000.0},
        {"significant_weather_code": 22.0, "screen_temperature": 6.0},
        {"significant_weather_code": 27.0, "screen_temperature": 6.1},
        {"significant_weather_code": 15.0, "screen_temperature": -5.0},
        {"significant_weather_code": 9.0, "screen_temperature": -5.1},
        {"delay_minutes": 0},
        {"delay_minutes": -1},
    ]
    reports = [
        make_report(report_id=n, **overrides)
        for n, overrides in enumerate(boundary_cases)
    ]
    assert [row[:2] for row in answer(queries.cross_field_checks, reports)] == [
        (1, "gust_below_speed"),
        (3, "fog_with_clear_view"),
        (5, "snow_when_warm"),
        (7, "frozen_rain"),
        (9, "received_before_observed"),
    ]


def test_country_corrections_classify_each_outcome(answer):
    reports = make_series("country", [None, " ", "WESTLAND", "OTHER"])
    reports += make_series("country", [None, "OTHER"], region=None)
    assert answer(queries.country_corrections, reports * 2) == [
        (None, None, None, "unknown", 1, 1),
        (None, "OTHER", None, "lost", 1, 1),
        ("Westrow", None, "Westland", "filled", 2, 1),
        ("Westrow", "OTHER", "Westland", "corrected", 1, 1),
        ("Westrow", "WESTLAND", "Westland", "confirmed", 1, 1),
    ]


def test_site_name_audit_flags_mismatched_suffixes_and_duplicate_names(answer):
    reports = make_series(
        "site_name", ["HOLM (2000)", " HOLM (2000)", "HOLM", "A" * 50, "B" * 51]
    )
    reports += make_series("site_name", ["HOLM (12346)"], 12345)
    assert answer(queries.site_name_audit, reports) == [
        (2000, "A" * 50, "A" + "a" * 42, False, 1, 1),
        (2000, "HOLM", "", False, 1, 1),
        (2000, "HOLM (2000)", "Holm", True, 2, 2),
        (12345, "HOLM (12346)", "Holm", False, 1, 2),
    ]
