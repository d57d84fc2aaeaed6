"""Test climate queries against hand-computed results. Hour 168 falls on April 1."""

from support import (
    APRIL,
    MARCH,
    timestamp_at,
    date_at,
    make_report,
    make_series,
    make_temperature_series,
)

from skyledger.plans.climate import queries


def test_daily_summary_breaks_ties_by_earliest_peak_and_highest_code(answer):
    reports = [
        make_report(hour=0, screen_temperature=30.0),
        make_report(
            hour=0,
            delay_minutes=9,
            screen_temperature=None,
            significant_weather_code=2.0,
        ),
        make_report(
            hour=1, screen_temperature=6.0, wind_gust=30.0, significant_weather_code=2.0
        ),
        make_report(hour=2, screen_temperature=6.0, wind_speed=14.0, pressure=1000.0),
        make_report(hour=3, screen_temperature=3.0, visibility=900.0),
    ]
    expected = (2000, date_at(0), 4, 3, 3.0, 6.0, 5.0, 1, 11.0, 30, 900, 1007.5, 7)
    assert answer(queries.daily_station_summary, reports) == [expected]


def test_tied_hottest_days_share_rank_and_leave_gap(answer):
    reports = make_temperature_series(
        {0: 9, 24: 9, 48: 8, 72: 8, 96: 7, 168: 1, 192: None}
    )
    ranks = [
        (*row[:3], row[-1]) for row in answer(queries.hottest_days_by_region, reports)
    ]
    assert ranks == [
        (MARCH, 1, timestamp_at(0), 9.0),
        (MARCH, 1, timestamp_at(24), 9.0),
        (MARCH, 3, timestamp_at(48), 8.0),
        (MARCH, 3, timestamp_at(72), 8.0),
        (APRIL, 1, timestamp_at(168), 1.0),
    ]


def test_extremes_exclude_incomplete_days(answer):
    reports = make_temperature_series([5] * 24 + [0] * 23 + [12] + [40] * 23)
    assert answer(queries.extreme_full_days, reports) == [
        ("Westland", "highest_maximum", 2000, date_at(1), 12.0),
        ("Westland", "highest_mean", 2000, date_at(0), 5.0),
        ("Westland", "highest_minimum", 2000, date_at(0), 5.0),
        ("Westland", "lowest_mean", 2000, date_at(1), 0.5),
        ("Westland", "widest_range", 2000, date_at(1), 12.0),
    ]


def test_tied_value_does_not_set_new_station_record(answer):
    assert answer(
        queries.station_records, make_temperature_series({0: 5, 24: 5, 48: 6})
    ) == [
        (2000, "highest_temperature", date_at(0), 5.0, None, None, False),
        (2000, "highest_temperature", date_at(2), 6.0, 5.0, date_at(0), True),
        (2000, "lowest_pressure", date_at(0), 1010.0, None, None, True),
        (2000, "lowest_temperature", date_at(0), 5.0, None, None, True),
    ]


def test_warm_spell_requires_three_consecutive_days_in_top_quartile(answer):
    def make_daily_series(code, means):
        return make_temperature_series(
            {24 * day: mean for day, mean in enumerate(means)}, code
        )

    reports = make_daily_series(2000, [1] * 9 + [7, 8, 8]) + make_daily_series(
        2001, [1] * 8 + [7, 8, 8]
    )
    reports += make_daily_series(2002, [1] * 9 + [7, 8, None, 8])
    assert answer(queries.warm_spells, reports) == [
        (2000, date_at(9), date_at(11), 3, date_at(10), 8.0)
    ]


def test_degree_days_require_eighteen_hourly_readings(answer):
    reports = make_temperature_series(
        [-0.5] * 18 + [None] * 13 + [-9] * 17 + [0] * 12 + [20] * 12
    )
    assert answer(queries.degree_days, reports) == [
        (2000, date_at(0), 16.0, 0.0, True, 16.0, 0.0, 1),
        (2000, date_at(2), 5.5, 5.0, False, 21.5, 5.0, 1),
    ]


def test_rolling_windows_use_time_ranges(answer):
    reports = make_temperature_series({0: 2, 23: 4, 24: 9, 167: None, 168: None})
    assert answer(queries.rolling_temperature, reports) == [
        (2000, timestamp_at(0), 1, 2.0, 2.0, 2.0, 2.0),
        (2000, timestamp_at(23), 2, 3.0, 2.0, 4.0, 3.0),
        (2000, timestamp_at(24), 2, 6.5, 4.0, 9.0, 5.0),
        (2000, timestamp_at(167), 0, None, None, None, 5.0),
        (2000, timestamp_at(168), 0, None, None, None, 6.5),
    ]


def test_anomaly_z_score_requires_five_samples(answer):
    reports = make_temperature_series({0: 3, 24: 3, 48: 5, 72: 7, 96: 7, 168: 20})
    assert [row[2:] for row in answer(queries.temperature_anomalies, reports)] == [
        *[(3.0, 5, 5.0, -2.0, -1.0)] * 2,
        (5.0, 5, 5.0, 0.0, 0.0),
        *[(7.0, 5, 5.0, 2.0, 1.0)] * 2,
        (20.0, 1, 20.0, 0.0, None),
    ]


def test_interpolates_only_gaps_up_to_six_hours(answer):
    filled = answer(
        queries.fill_hourly_gaps,
        make_temperature_series({20: 0, 22: None, 27: 7, 35: 1}),
    )
    interpolated = [
        (2000, timestamp_at(20 + step), step, True) for step in (1, 2, 3, 4, 5, 6)
    ]
    observed = [
        (2000, timestamp_at(27), 7.0, False),
        (2000, timestamp_at(35), 1.0, False),
    ]
    assert filled == [(2000, timestamp_at(20), 0.0, False), *interpolated, *observed]


def test_rollup_distinguishes_null_region_from_total(answer):
    reports = make_temperature_series([1, 3]) + make_temperature_series(
        [8], 2001, region=None
    )
    assert answer(queries.temperature_rollup, reports) == [
        (MARCH, "all", None, None, None, 2, 3, 4.0, 1.0, 8.0),
        (MARCH, "country", None, None, None, 1, 1, 8.0, 8.0, 8.0),
        (MARCH, "country", "Westland", None, None, 1, 2, 2.0, 1.0, 3.0),
        (MARCH, "region", None, None, None, 1, 1, 8.0, 8.0, 8.0),
        (MARCH, "region", "Westland", "Westrow", None, 1, 2, 2.0, 1.0, 3.0),
        (MARCH, "station", None, None, 2001, 1, 1, 8.0, 8.0, 8.0),
        (MARCH, "station", "Westland", "Westrow", 2000, 1, 2, 2.0, 1.0, 3.0),
    ]


def test_percentiles_interpolate_and_count_ties(answer):
    actual = answer(
        queries.temperature_percentiles, make_temperature_series([10, 0, 10, 30, None])
    )
    assert actual == [("Westrow", MARCH, 4, 1.5, 7.5, 10.0, 15.0, 27.0)]


def test_wind_rose_merges_north_codes_and_uses_null_direction_for_calm(answer):
    winds = [
        (0, 1),
        (16, 12),
        (4, 0),
        (4, 13),
        (4, 24),
        (4, 25),
        (4, 38),
        (4, 39),
        (4, None),
    ]
    reports = [
        make_report(hour=h, wind_direction=d, wind_speed=s)
        for h, (d, s) in enumerate(winds)
    ]
    assert answer(queries.wind_rose, reports) == [
        (2000, None, "calm", 1, 0.125),
        (2000, "E", "gale", 1, 0.125),
        (2000, "E", "moderate", 2, 0.25),
        (2000, "E", "strong", 2, 0.25),
        (2000, "N", "light", 2, 0.25),
    ]


def test_bearing_wraps_at_360_and_is_null_for_opposing_winds(answer):
    reports = make_series("wind_direction", {0: 16, 24: 4, 25: 12, 48: 0, 49: 12})
    assert answer(queries.daily_wind_vector, reports) == [
        (2000, date_at(0), 1, 10.0, 10.0, 0.0),
        (2000, date_at(1), 2, 10.0, 0.0, None),
        (2000, date_at(2), 2, 10.0, 7.071068, 315.0),
    ]


def test_four_hpa_drop_triggers_warning_with_twelve_hour_lookahead(answer):
    reports = make_series("pressure", {0: 1010, 3: 1006, 6: 1003})
    reports += make_series("wind_speed", {15: 39, 16: 70}, pressure=None)
    assert answer(queries.pressure_fall_warnings, reports) == [
        (2000, timestamp_at(3), 1006, 4, 39, 12)
    ]


def test_weather_shares_group_night_and_day_separately(answer):
    reports = make_series("significant_weather_code", [2, 3, None])
    reports += make_temperature_series(
        [10], 2001, significant_weather_code=3, region="Kelder"
    )
    assert answer(queries.weather_type_shares, reports) == [
        ("Westland", MARCH, "Not available", 1, 1, 0.25, 8.0),
        ("Westland", MARCH, "Partly cloudy (day)", 2, 2, 0.5, 9.0),
        ("Westland", MARCH, "Partly cloudy (night)", 1, 1, 0.25, 8.0),
    ]


def test_transitions_require_consecutive_hours(answer):
    reports = make_series(
        "significant_weather_code", {0: 7, 1: 7, 2: 8, 4: 1, 5: None, 6: 2}
    )
    expected = [("Westrow", 7, 7, 1, 0.5), ("Westrow", 7, 8, 1, 0.5)]
    assert answer(queries.weather_transitions, reports) == expected


def test_visibility_bands_include_lower_bound(answer):
    visibilities = [999, 1000, 3999, 4000, 20000, 39999, 40000, None, 125000]
    reports = [
        make_report(2000 + i, 5, visibility=metres)
        for i, metres in enumerate(visibilities)
    ]
    assert answer(queries.visibility_by_hour, reports) == [
        ("Westrow", 5, 1, 2, 1, 0, 2, 1, 2)
    ]


def test_fog_episode_allows_gap_of_at_most_one_clear_hour(answer):
    reports = make_series(
        "visibility", [999, 9000, 200, 300, 1000, 3999, 100, 100, 4000]
    )
    assert answer(queries.fog_episodes, reports) == [
        (2000, timestamp_at(0), timestamp_at(3), 3, 200, timestamp_at(8))
    ]


def test_bulletin_includes_report_received_exactly_at_cutoff(answer):
    reports = [
        make_report(hour=8, delay_minutes=60, report_id=1, screen_temperature=1.0),
        make_report(hour=8, delay_minutes=60.001, report_id=2, screen_temperature=2.0),
        make_report(hour=34, delay_minutes=-120, report_id=3),
    ]
    assert answer(queries.morning_bulletin_as_known, reports) == [
        (timestamp_at(9), 2000, 1, timestamp_at(8), 1.0, 1, True),
        (timestamp_at(33), 2000, 2, timestamp_at(8), 2.0, 25, False),
    ]
